"""What the trains' own stop lists show: the line map, and rides that the route files lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from railyard.functions.text import train_key
from railyard.operators.extract import explode_mentions, ok_pages
from railyard.operators.outcomes import PAIR, as_timestamp, with_outcome
from railyard.operators.stops import station_by_name


def calls_in_order(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """``train_no, calls``: each named train's latest stop list with station ids."""
    stops = station_by_name(latest.where(F.col("train_no").isNotNull()).select("train_no", F.inline("stops")), stations)
    return stops.groupBy("train_no").agg(F.sort_array(F.collect_list(F.struct("stop_seq", "station_id", "arrival", "departure"))).alias("calls"))


def line_map(lists: DataFrame, segments: DataFrame, merged: DataFrame) -> DataFrame:
    """Stations that are neighbours on the track, from ``calls_in_order``, ``train_segments`` and the merged route rows.

    Fast trains skip stations, so two stations that some train calls at in a
    row are neighbours only if no train calls anywhere between them.
    """
    def link(x: str, y: str):
        return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")

    hops = segments.where("train_no IS NOT NULL AND from_id <> to_id")
    links = hops.groupBy(*link("from_id", "to_id")).agg(F.count_distinct("train_no").alias("n_trains"), F.min("minutes").alias("minutes"))

    ids = F.transform("calls", lambda c: c["station_id"])
    later = lists.select(ids.alias("ids")).select("ids", F.posexplode("ids").alias("i", "x")).where("x IS NOT NULL")
    later = later.select("x", F.slice("ids", F.col("i") + 2, F.size("ids")).alias("rest"))
    later = later.select("x", F.array_position("rest", F.col("x")).alias("again"), "rest", F.posexplode("rest").alias("j", "y"))
    # Stops lie between the two, and neither station is among them.
    skips = (F.col("j") > 0) & (F.col("x") != F.col("y")) & (F.array_position("rest", F.col("y")) == F.col("j") + 1) & ((F.col("again") == 0) | (F.col("again") > F.col("j")))
    shortcuts = later.where(skips).select(*link("x", "y")).distinct()

    far = merged.where("total_distance_km > 0 AND start_station_id <> end_station_id")
    km = far.groupBy(*link("start_station_id", "end_station_id")).agg(F.min("total_distance_km").alias("km"))
    return links.join(shortcuts, ["a", "b"], "left_anti").join(km, ["a", "b"], "left").select("a", "b", "n_trains", "minutes", "km")


def missing_routes(lists: DataFrame, shard_rows: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Rides that the stop lists of ``calls_in_order`` show and no route file has, with the reason.

    Only pages of pairs with such a ride are parsed.
    """
    starts = lists.select("train_no", "calls", F.posexplode("calls").alias("i", "s"))
    rides = starts.select("train_no", "s", F.explode(F.slice("calls", F.col("i") + 2, F.size("calls"))).alias("e")).where("s.station_id <> e.station_id")
    first = F.min(F.struct(F.col("s.stop_seq").alias("i"), F.col("e.stop_seq").alias("j"), "s.departure", "e.arrival")).alias("ride")
    rides = rides.groupBy("train_no", F.col("s.station_id").alias("start_id"), F.col("e.station_id").alias("end_id")).agg(first)
    known = shard_rows.select(train_key("train_no").alias("key"), F.col("start_station_id").alias("start_id"), F.col("end_station_id").alias("end_id")).distinct()
    gaps = rides.withColumn("key", train_key("train_no")).join(known, ["key", *PAIR], "left_anti")

    tried = responses.where(F.col("fetched_at") <= as_timestamp(as_of))
    answers = with_outcome(tried).groupBy(*PAIR).agg(F.max("parse").alias("answered"))
    pages = ok_pages(tried.join(gaps.select(*PAIR).distinct(), PAIR, "left_semi"), *PAIR)
    shown = explode_mentions(pages, *PAIR).select(train_key("train_no").alias("key"), *PAIR, F.lit(True).alias("shown")).distinct()
    reason = (
        F.when(F.col("answered").isNull(), "never_tried").when(~F.col("answered"), "failed")
        .when(F.col("shown"), "lost").otherwise("not_shown")
    )
    return gaps.join(answers, PAIR, "left").join(shown, ["key", *PAIR], "left").select(
        "train_no", *PAIR, "ride.departure", "ride.arrival", reason.alias("reason"))
