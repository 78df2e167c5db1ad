"""A timetable feed in the general transit layout: linked tables that journey planners read.

``stop_times`` lists each train's calls, ``stops`` the stations it names,
``trips`` the trains and ``calendar`` their running days.  ``unused_stops``
keeps the calls that could not be published, with the reason.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from railyard.functions.text import is_valid_time, train_key
from railyard.operators.extract import station_names
from railyard.operators.outcomes import as_timestamp
from railyard.operators.stops import station_by_name
from railyard.operators.timetable import DAYS, running_days
from railyard.session import cut_lineage
from railyard.sources.csv_io import publish_csv

STOP_TIMES = "trip_id string, stop_sequence int, stop_id int, arrival_time string, departure_time string"
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _seconds(clock: str) -> Column:
    h, m, s = (F.substring(clock, at, 2).cast("int") for at in (1, 4, 7))
    return h * 3600 + m * 60 + s


def _since_first_day(clock: str, day: Column) -> Column:
    """``HH:MM:SS`` with 24 hours added for each day gone by; hours may have three digits."""
    hours = (F.substring(clock, 1, 2).cast("int") + 24 * day).cast("string")
    return F.concat(F.when(F.length(hours) < 2, F.concat(F.lit("0"), hours)).otherwise(hours), F.substring(clock, 3, 6))


def calls(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Every call of the trains' latest stop lists: its station's id, its times, and why it is left out, if it is."""
    stops = latest.where(F.col("train_no").isNotNull()).select(F.col("train_no").alias("trip_id"), F.inline("stops"))
    stops = station_by_name(stops, stations)
    arrival, departure = (F.when(is_valid_time(c), F.col(c)) for c in ("arrival", "departure"))
    stops = stops.select(
        "trip_id", F.col("stop_seq").alias("stop_sequence"), "station", F.col("station_id").alias("stop_id"),
        F.coalesce(arrival, departure).alias("arrives"), F.coalesce(departure, arrival).alias("departs"), "n_matches",
    )
    reason = (
        F.when(F.col("n_matches") == 0, "unknown station").when(F.col("n_matches") > 1, "ambiguous station")
        .when(F.col("arrives").isNull(), "no valid time")
    )
    stops = stops.withColumn("reason", reason)
    used = F.count_if(F.col("reason").isNull()).over(Window.partitionBy("trip_id"))
    return stops.withColumn("reason", F.when(F.col("reason").isNull() & (used < 2), "only stop of its train").otherwise(F.col("reason"))).drop("n_matches")


def stop_times(used: DataFrame) -> DataFrame:
    """Times since midnight of each trip's first day.

    In the order arrival, departure, next arrival and so on, a clock time
    earlier than the one before it belongs to the next day.
    """
    in_order = Window.partitionBy("trip_id").orderBy("stop_sequence")
    overnight = (F.col("_arr") < F.lag("_dep").over(in_order)).cast("int")
    waits = (F.col("_dep") < F.col("_arr")).cast("int")
    t = used.withColumn("_arr", _seconds("arrives")).withColumn("_dep", _seconds("departs"))
    t = t.withColumn("_waits", waits).withColumn("_days", F.coalesce(overnight, F.lit(0)) + F.col("_waits"))
    t = t.withColumn("_day", F.sum("_days").over(in_order))
    return t.select(
        "trip_id", "stop_sequence", "stop_id",
        _since_first_day("arrives", F.col("_day") - F.col("_waits")).alias("arrival_time"),
        _since_first_day("departs", F.col("_day")).alias("departure_time"),
    )


def calendar(trips: DataFrame, merged: DataFrame) -> DataFrame:
    """Days on which each trip runs, by any route row of its train; a train without a readable phrase has none set."""
    days = merged.groupBy(train_key("train_no").alias("_k")).agg(F.array_distinct(F.flatten(F.collect_set(running_days(F.col("frequency"))))).alias("_days"))
    on = F.coalesce(F.col("_days"), F.array().cast("array<string>"))
    flags = [F.array_contains(on, d).cast("int").alias(name) for d, name in zip([*DAYS, "holiday"], [*WEEKDAYS, "public_holidays"])]
    return trips.withColumn("_k", train_key("trip_id")).join(days, "_k", "left").select(F.col("trip_id").alias("service_id"), *flags, "start_date", "end_date")


def timetable_feed(latest: DataFrame, stations: DataFrame, merged: DataFrame, as_of) -> dict[str, DataFrame]:
    """The feed's tables by name, from ``latest_stop_list``, the station list and the merged route rows.

    A service is valid from the day its stop list was captured to ``as_of``.
    """
    found = cut_lineage(calls(latest, stations))
    used = found.where("reason IS NULL")
    times = stop_times(used)

    def date(c: Column) -> Column:
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyyMMdd")

    captured = latest.select(F.col("train_no").alias("trip_id"), date(F.col("fetched_at")).alias("start_date"), date(as_timestamp(as_of)).alias("end_date"))
    trips = captured.join(used.select("trip_id").distinct(), "trip_id")
    unknown = F.lit(None).cast("double")
    return {
        "stop_times": times,
        "stops": station_names(stations).join(used.select(F.col("stop_id").alias("station_id")).distinct(), "station_id").select(
            F.col("station_id").alias("stop_id"), F.col("station_name").alias("stop_name"), unknown.alias("stop_lat"), unknown.alias("stop_lon")),
        "trips": trips.select("trip_id", F.col("trip_id").alias("service_id"), F.col("trip_id").alias("route_id")),
        "calendar": calendar(trips, merged),
        "unused_stops": found.where("reason IS NOT NULL").select("trip_id", "stop_sequence", "station", "reason"),
    }


def publish_feed(feed: dict[str, DataFrame], path: str) -> str:
    """Write all tables of a feed as CSV into one new folder under ``path``, and return it; earlier feeds stay as they are."""
    target = f"{path.rstrip('/')}/feed-{time.time_ns():020d}"
    for name, table in feed.items():
        publish_csv(table, f"{target}/{name}")
    return target


def read_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """The stop times of a published feed."""
    return spark.read.schema(STOP_TIMES).option("header", "true").csv(f"{folder}/stop_times")
