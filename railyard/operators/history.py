"""Every version of each train's route row, from all shard files in the order of their runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from railyard.functions.text import train_key
from railyard.operators.dedup import ROUTE_KEY, select_files, with_shard_tag
from railyard.schemas import ROUTE_COLUMNS

#: Shard counts of the runs, oldest first; each run used another number of shards.
RUNS = (4, 16)
#: Lines of a file that one task puts in order for a key.
LINES_PER_BUCKET = 10_000
#: What a version is told by: old files lack the train type, and a number is the same with or without leading zeros.
TOLD_BY = [c for c in ROUTE_COLUMNS if c not in (*ROUTE_KEY, "train_no", "train_type")]


def run_rank(runs) -> Column:
    """Position of a row's run, by the shard count in its path; -1 for files of no listed run."""
    rank = F.lit(-1)
    for i, shards in enumerate(runs):
        rank = F.when(F.col("shards") == shards, i).otherwise(rank)
    return rank


def route_history(shard_rows: DataFrame, runs=RUNS, pattern: str | None = None) -> DataFrame:
    """One row per version of each train and station pair: the last of consecutive rows that agree, and their number.

    A key's rows are taken by run, file and line.  A key can hold a large
    share of all rows, so its rows are compared within blocks of lines first;
    blocks are then joined by what their ends show.  Fails when no file matches.
    """
    rows = select_files(shard_rows, pattern)
    if rows.isEmpty():
        raise FileNotFoundError(f"no shard file matches {pattern or '*'!r}")
    key = ["_train", *ROUTE_KEY]
    block = F.struct(run_rank(runs).alias("run"), "file_path", F.floor(F.col("line_no") / LINES_PER_BUCKET).alias("lines"))
    rows = with_shard_tag(rows).select(
        train_key("train_no").alias("_train"), *ROUTE_KEY, block.alias("_block"), "line_no",
        F.struct(*TOLD_BY).alias("_told"), F.struct(*ROUTE_COLUMNS, "file_path", "line_no").alias("_row"),
    )
    in_block = Window.partitionBy(*key, "_block").orderBy("line_no")
    differs = (F.row_number().over(in_block) > 1) & ~F.col("_told").eqNullSafe(F.lag("_told").over(in_block))
    rows = rows.withColumn("_new", differs.cast("long")).withColumn("_nth", F.sum("_new").over(in_block))
    spells = rows.groupBy(*key, "_block", "_nth").agg(
        F.count(F.lit(1)).alias("n"), F.first("_told").alias("_told"), F.max_by("_row", "line_no").alias("_row"))

    ends = spells.groupBy(*key, "_block").agg(
        F.max("_nth").alias("_last"), F.min_by("_told", "_nth").alias("_first_told"), F.max_by("_told", "_nth").alias("_last_told"))
    over_blocks = Window.partitionBy(*key).orderBy("_block")
    # A block opens a version of its own unless it goes on as the one before it ended.
    opens = (F.row_number().over(over_blocks) == 1) | ~F.col("_first_told").eqNullSafe(F.lag("_last_told").over(over_blocks))
    ends = ends.withColumn("_opens", opens.cast("long"))
    ends = ends.withColumn("_upto", F.sum(F.col("_last") + F.col("_opens")).over(over_blocks))
    ends = ends.select(*key, "_block", "_last", F.lead("_last").over(over_blocks).isNull().alias("_ends"), (F.col("_upto") - F.col("_last")).alias("_from"))

    numbered = spells.join(ends, [*key, "_block"]).withColumn("version", (F.col("_from") + F.col("_nth")).cast("int"))
    versions = numbered.groupBy(*key, "version").agg(
        F.sum("n").alias("n_rows"), F.max(F.col("_ends") & (F.col("_nth") == F.col("_last"))).alias("is_current"),
        F.max_by("_row", F.struct("_block", "_nth")).alias("_row"))
    return versions.select(*[F.col(f"_row.{c}") for c in ROUTE_COLUMNS], "version", "n_rows", "is_current", "_row.file_path", "_row.line_no")


def current_routes(history: DataFrame) -> DataFrame:
    """The merged route table: each train and pair with its latest values."""
    return history.where("is_current").select(*ROUTE_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEY_SQL = "regexp_replace(train_no, '^0+(.)', '\\1'), start_station_id, end_station_id"
_TOLD_SQL = f"row({', '.join(TOLD_BY)})"

ROUTE_HISTORY_SQL = f"""
WITH r AS (SELECT *, CASE regexp_extract(file_path, 'shard_[0-9]+_of_([0-9]+)/[^/]*$', 1) WHEN '4' THEN 0 WHEN '16' THEN 1 ELSE -1 END AS run
           FROM shard_rows),
d AS (SELECT *, row_number() OVER w AS pos, CAST(row_number() OVER w = 1 OR {_TOLD_SQL} IS DISTINCT FROM lag({_TOLD_SQL}) OVER w AS INTEGER) AS new
      FROM r WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY run, file_path, line_no)),
v AS (SELECT *, CAST(sum(new) OVER (PARTITION BY {_KEY_SQL} ORDER BY pos) AS INTEGER) AS version FROM d),
k AS (SELECT *, count(*) OVER p AS n_rows, row_number() OVER (p ORDER BY pos DESC) AS back,
             version = max(version) OVER (PARTITION BY {_KEY_SQL}) AS is_current
      FROM v WINDOW p AS (PARTITION BY {_KEY_SQL}, version))
SELECT {', '.join(ROUTE_COLUMNS)}, version, n_rows, is_current, file_path, line_no FROM k WHERE back = 1
"""
