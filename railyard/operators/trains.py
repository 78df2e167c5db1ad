"""What many route rows say about one train: its directory entry and its stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from railyard.functions.text import is_valid_time, train_key
from railyard.operators.dedup import MERGED_SQL
from railyard.sources.csv_io import publish_csv

DIRECTORY_COLUMNS = ["train_name", "train_type", "frequency", "available_classes", "train_ends_at"]


def train_directory(merged: DataFrame) -> DataFrame:
    """One entry per train; each column has the value that most of the train's merged route rows show.

    Ties go to the smallest text.  ``disputed`` names the columns in which
    the rows disagree.  Rows without a train number are left out.
    """
    rows = merged.where(F.col("train_no").isNotNull()).withColumn("train_no", train_key("train_no"))
    shown = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in DIRECTORY_COLUMNS]))
    counts = rows.select("train_no", shown).where("value IS NOT NULL").groupBy("train_no", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    fields = counts.groupBy("train_no", "field").agg(F.min(F.struct(-F.col("n"), "value")).alias("best"), F.count(F.lit(1)).alias("n_values"))
    settled = fields.groupBy("train_no").agg(
        *[F.max(F.when(F.col("field") == c, F.col("best.value"))).alias(c) for c in DIRECTORY_COLUMNS],
        F.sort_array(F.collect_list(F.when(F.col("n_values") > 1, F.col("field")))).alias("disputed"),
    )
    stations = F.array_distinct(F.concat(F.collect_set("start_station_id"), F.collect_set("end_station_id")))
    sizes = rows.groupBy("train_no").agg(F.count(F.lit(1)).alias("n_rows"), F.size(stations).cast("long").alias("n_stations"))
    return sizes.join(settled, "train_no", "left").select(
        "train_no", *DIRECTORY_COLUMNS, F.coalesce("disputed", F.array().cast("array<string>")).alias("disputed"), "n_rows", "n_stations")


def publish_directory(directory: DataFrame, path: str) -> None:
    """The directory as CSV with a header; the disputed columns are joined by commas."""
    publish_csv(directory.withColumn("disputed", F.array_join("disputed", ",")), path)


def stops_from_routes(merged: DataFrame) -> DataFrame:
    """Each train's stop list, rebuilt from the times that its merged route rows show at their two stations.

    The times shown most often count, ties to the earliest.  A trip starts
    after the longest part of the day without a stop, so that trips past
    midnight stay in order.
    """
    def seen(station: str, kind: str, time: str, n_rows):
        return F.struct(F.col(station).alias("station_id"), F.lit(kind).alias("kind"), F.col(time).alias("time"), n_rows.cast("long").alias("n_rows"))

    elsewhere = ~F.col("start_station_id").eqNullSafe(F.col("end_station_id"))
    at_stations = F.array(
        seen("start_station_id", "arrival", "start_arrival_time", F.lit(1)),
        seen("start_station_id", "departure", "start_departure_time", F.lit(0)),
        seen("end_station_id", "arrival", "dest_time", elsewhere),
    )
    shown = merged.where(F.col("train_no").isNotNull()).select(train_key("train_no").alias("train_no"), F.inline(at_stations)).where("station_id IS NOT NULL")
    shown = shown.withColumn("time", F.when(is_valid_time("time"), F.col("time")))
    counts = shown.groupBy("train_no", "station_id", "kind", "time").agg(F.count(F.lit(1)).alias("n"), F.sum("n_rows").alias("n_rows"))

    def usual(kind: str):
        return F.min(F.when((F.col("kind") == kind) & F.col("time").isNotNull(), F.struct(-F.col("n"), "time")))["time"].alias(kind)

    stops = counts.groupBy("train_no", "station_id").agg(usual("arrival"), usual("departure"), F.sum("n_rows").alias("n_rows"))
    stops = stops.withColumn("clock", F.coalesce("departure", "arrival")).where("clock IS NOT NULL")

    # A train has one row per station here, so its window is small.
    train = Window.partitionBy("train_no")
    in_day = train.orderBy("clock", "station_id")
    second = F.unix_timestamp(F.concat(F.lit("1970-01-01 "), "clock")) - F.unix_timestamp(F.lit("1970-01-01 00:00:00"))
    stops = stops.withColumn("second", second)
    stops = stops.withColumn("pos", F.row_number().over(in_day)).withColumn("free", F.col("second") - F.coalesce(F.lag("second").over(in_day), F.max("second").over(train) - 86400))
    first = F.min(F.struct(-F.col("free"), "pos")).over(train)["pos"]
    seq = F.pmod(F.col("pos") - first, F.count(F.lit(1)).over(train)).cast("int")
    return stops.select("train_no", seq.alias("stop_seq"), "station_id", "arrival", "departure", "n_rows")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BEST_SQL = ", ".join(
    f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM m WHERE m.k = t.k AND {c} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS {c}" for c in DIRECTORY_COLUMNS)
_DISPUTED_SQL = ", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in sorted(DIRECTORY_COLUMNS))

TRAIN_DIRECTORY_SQL = f"""
WITH m AS (SELECT *, regexp_replace(train_no, '^0+(.)', '\\1') AS k FROM ({MERGED_SQL}) WHERE train_no IS NOT NULL),
t AS (SELECT k, list_filter([{_DISPUTED_SQL}], lambda x: x IS NOT NULL) AS disputed, count(*) AS n_rows FROM m GROUP BY k),
s AS (SELECT k, count(DISTINCT s) AS n_stations FROM (SELECT k, unnest([start_station_id, end_station_id]) AS s FROM m) GROUP BY k)
SELECT t.k AS train_no, {_BEST_SQL}, disputed, n_rows, n_stations FROM t JOIN s USING (k)
"""

_CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

STOPS_FROM_ROUTES_SQL = f"""
WITH m AS (SELECT *, regexp_replace(train_no, '^0+(.)', '\\1') AS k FROM ({MERGED_SQL}) WHERE train_no IS NOT NULL),
seen AS (SELECT k, start_station_id AS s, 'a' AS kind, start_arrival_time AS t FROM m UNION ALL
         SELECT k, start_station_id, 'd', start_departure_time FROM m UNION ALL SELECT k, end_station_id, 'a', dest_time FROM m),
best AS (SELECT k, s, kind, t, row_number() OVER (PARTITION BY k, s, kind ORDER BY count(*) DESC, t) AS r
         FROM seen WHERE regexp_full_match(t, '{_CLOCK}') AND s IS NOT NULL GROUP BY k, s, kind, t),
stops AS (SELECT k, s, max(t) FILTER (kind = 'a') AS arrival, max(t) FILTER (kind = 'd') AS departure FROM best WHERE r = 1 GROUP BY k, s),
timed AS (SELECT *, coalesce(departure, arrival) AS clock, epoch(CAST(coalesce(departure, arrival) AS TIME)) AS sec FROM stops),
gaps AS (SELECT *, row_number() OVER w AS pos, sec - coalesce(lag(sec) OVER w, max(sec) OVER (PARTITION BY k) - 86400) AS free
         FROM timed WINDOW w AS (PARTITION BY k ORDER BY clock, s)),
firsts AS (SELECT *, first_value(pos) OVER (PARTITION BY k ORDER BY free DESC, pos) AS start, count(*) OVER (PARTITION BY k) AS n FROM gaps)
SELECT k AS train_no, CAST((pos - start + n) % n AS INTEGER) AS stop_seq, s AS station_id, arrival, departure,
       (SELECT count(*) FROM m WHERE m.k = firsts.k AND (start_station_id = s OR end_station_id = s)) AS n_rows
FROM firsts
"""
