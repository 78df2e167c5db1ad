"""Quickest journeys with one change of trains.

At each station where one can change, arriving and departing trains are brought
together by time of day.  For every arriving minute and every destination only
the best departing train is looked up, so the pairs of trains that meet at a
busy station are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from railyard.functions.text import minute_of_day, train_key
from railyard.operators.dedup import MERGED_SQL, TRAIN_KEY_SQL
from railyard.operators.timetable import minute_sql

DAY = 1440
#: Parts into which the destinations of each station are dealt, so that a busy station is spread over tasks.
PARTS = 16
JOURNEY = "start_id int, end_id int, via_id int, train_1 string, train_2 string, departure string, arrival string, wait int, minutes int"


def _legs(merged: DataFrame) -> DataFrame:
    """Rides with a known running time: their stations, both clock times as minutes, and how long they take."""
    dep, arr = minute_of_day("start_departure_time"), minute_of_day("dest_time")
    legs = merged.select(
        F.col("start_station_id").alias("s"), F.col("end_station_id").alias("e"), F.col("train_no").alias("train"), train_key("train_no").alias("train_key"),
        "start_departure_time", "dest_time", dep.alias("dep"), arr.alias("arr"), F.pmod(arr - dep, F.lit(DAY)).cast("int").alias("takes"),
    )
    return legs.where("takes IS NOT NULL AND s <> e")


def _best_two(legs: DataFrame, station: str, via: str, minute: str, clock: str) -> DataFrame:
    """Per station pair and minute at ``via``, the two quickest trains: the second serves where the first is the other leg's train."""
    order = Window.partitionBy(station, via, minute).orderBy("takes", "train")
    best = legs.withColumn("_n", F.row_number().over(order)).where("_n <= 2")
    return best.select(F.col(station).alias("station"), F.col(via).alias("via"), F.col(minute).alias("minute"), "takes", "train", "train_key", F.col(clock).alias("clock"))


def _change(first: pd.DataFrame, second: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The best journeys through one station to some destinations, one per start and destination."""
    _, ranks = np.unique(np.concatenate([first["train"], second["train"]]).astype(str), return_inverse=True)
    n_trains = int(ranks.max()) + 1
    first, second = first.assign(rank=ranks[: len(first)]), second.assign(rank=ranks[len(first) :])
    first = first.sort_values("station", ignore_index=True)
    starts, begins = np.unique(first["station"], return_index=True)
    minutes, at = np.unique(first["minute"], return_inverse=True)
    for end, onward in second.groupby("station"):
        # Minutes from each arrival to the destination, then the train's place in order.
        wait = (onward["minute"].to_numpy()[None] - minutes[:, None]) % DAY
        cost = (wait + onward["takes"].to_numpy()) * n_trains + onward["rank"].to_numpy()
        best = cost.argmin(axis=1)
        rest = cost.copy()
        rest[np.arange(len(minutes)), best] = np.iinfo(np.int64).max
        other = rest.argmin(axis=1)
        same = onward["train_key"].to_numpy()[best[at]] == first["train_key"].to_numpy()
        choice = np.where(same, other[at], best[at])
        possible = (~same | (len(onward) > 1)) & (first["station"].to_numpy() != end)
        onward_cost = cost[at, choice]
        total = first["takes"].to_numpy() + onward_cost // n_trains
        key = (total * n_trains + first["rank"].to_numpy()) * n_trains + onward_cost % n_trains
        key[~possible] = np.iinfo(np.int64).max
        least = np.minimum.reduceat(key, begins)
        hits = np.flatnonzero((key == np.repeat(least, np.diff(begins, append=len(first)))) & possible)
        if len(hits):
            # Equal keys name the same trains; one of them is enough.
            hits = hits[np.unique(first["station"].to_numpy()[hits], return_index=True)[1]]
            a, b = first.iloc[hits], onward.iloc[choice[hits]]
            yield pd.DataFrame({
                "start_id": a["station"].to_numpy(), "end_id": end, "via_id": a["via"].to_numpy(), "train_1": a["train"].to_numpy(), "train_2": b["train"].to_numpy(),
                "departure": a["clock"].to_numpy(), "arrival": b["clock"].to_numpy(), "wait": wait[at[hits], choice[hits]], "minutes": total[hits],
            })


def one_change_journeys(merged: DataFrame) -> DataFrame:
    """For each station pair without a direct train, the journey with one change that takes the fewest minutes.

    Changing takes no time and running days are ignored.  Ties go by the
    smallest station of change, then by the trains' numbers as text.
    """
    legs = _legs(merged)
    first = _best_two(legs, "s", "e", "arr", "start_departure_time").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    second = _best_two(legs, "e", "s", "dep", "dest_time").withColumn("part", F.pmod("station", F.lit(PARTS)))
    names = JOURNEY.replace(",", "").split()[::2]

    def change(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = list(_change(a, b)) if len(a) and len(b) else []
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=names)

    through = first.groupBy("via", "part").cogroup(second.groupBy("via", "part")).applyInPandas(change, JOURNEY)
    best = F.min_by(F.struct(*names), F.struct("minutes", "via_id", "train_1", "train_2"))
    direct = merged.select(F.col("start_station_id").alias("start_id"), F.col("end_station_id").alias("end_id")).distinct()
    return through.groupBy("start_id", "end_id").agg(best.alias("b")).select("b.*").join(direct, ["start_id", "end_id"], "left_anti")


# ---------------------------------------------------------------- reference SQL (DuckDB)

ONE_CHANGE_JOURNEYS_SQL = f"""
WITH m AS ({MERGED_SQL}),
l AS (SELECT start_station_id AS s, end_station_id AS e, train_no, {TRAIN_KEY_SQL} AS k, start_departure_time, dest_time,
             {minute_sql('start_departure_time')} AS dep, {minute_sql('dest_time')} AS arr FROM m),
legs AS (SELECT *, (arr - dep + 1440) % 1440 AS takes FROM l WHERE arr IS NOT NULL AND dep IS NOT NULL),
j AS (SELECT a.s AS start_id, b.e AS end_id, a.e AS via_id, a.train_no AS train_1, b.train_no AS train_2,
             a.start_departure_time AS departure, b.dest_time AS arrival, (b.dep - a.arr + 1440) % 1440 AS wait,
             a.takes + (b.dep - a.arr + 1440) % 1440 + b.takes AS minutes
      FROM legs a JOIN legs b ON a.e = b.s AND a.k <> b.k AND a.s <> b.e AND a.s <> a.e AND b.s <> b.e
      WHERE NOT EXISTS (SELECT 1 FROM m WHERE start_station_id = a.s AND end_station_id = b.e))
SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY start_id, end_id ORDER BY minutes, via_id, train_1, train_2) = 1
"""
