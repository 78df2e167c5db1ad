"""Moving a crawl's files to another number of shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from railyard.operators.ordered import running_totals
from railyard.operators.planning import _RANKS_SQL, number_pairs
from railyard.session import cut_lineage
from railyard.sources.shard_folders import write_by_shard

#: Lines of an old file that one task puts in order for a new shard.
LINES_PER_BUCKET = 10_000


def place_lines(rows: DataFrame, stations: DataFrame, shards: int, file: str, line: str = "line_no",
                start: str = "start_id", end: str = "end_id") -> DataFrame:
    """``rows`` with the ``shard`` of their station pair and their line there (``new_line``, from 1), in the order of old files and lines.

    Both are null for rows whose pair the station list lacks.
    """
    pairs = number_pairs(stations, shards).select(F.col("start_id").alias("_start"), F.col("end_id").alias("_end"), "shard")
    placed = rows.join(pairs, (rows[start] == F.col("_start")) & (rows[end] == F.col("_end")), "left").drop("_start", "_end")
    bucket = F.struct(file, F.floor(F.col(line) / LINES_PER_BUCKET).alias("b"))
    known = running_totals(placed.where("shard IS NOT NULL"), ["shard"], [file, line], bucket, {}, position="new_line")
    return known.unionByName(placed.where("shard IS NULL").withColumn("new_line", F.lit(None).cast("long")))


def reshard_crawl(shard_rows: DataFrame, journal: DataFrame, stations: DataFrame, path: str, shards: int = 16) -> DataFrame:
    """Write route rows and journal lines anew under ``path`` for ``shards`` shards, and return where each line went.

    ``routes`` and ``journal`` there hold one folder per shard as Parquet, with
    all columns; ``new_line`` gives the order of lines.  Lines of unknown pairs
    go to ``unplaced/routes`` and ``unplaced/journal``.  No line is dropped or
    merged, so a merge and the next crawl plan come out as before.
    """
    moved = []
    for kind, folder, rows, file, ids in (
        ("route", "routes", shard_rows, "file_path", ("start_station_id", "end_station_id")),
        ("journal", "journal", journal, "journal_file", ("start_id", "end_id")),
    ):
        placed = cut_lineage(place_lines(rows, stations, shards, file, "line_no", *ids))
        known = placed.where("shard IS NOT NULL").repartitionByRange("shard", "new_line").sortWithinPartitions("shard", "new_line")
        write_by_shard(known, f"{path}/{folder}", shards, "parquet")
        placed.where("shard IS NULL").write.mode("append").parquet(f"{path}/unplaced/{folder}")
        moved.append(placed.select(F.lit(kind).alias("kind"), F.col(file).alias("old_file"), F.col("line_no").alias("old_line"), "shard", "new_line"))
    return moved[0].unionAll(moved[1])


# ---------------------------------------------------------------- reference SQL (DuckDB)

RESHARD_CRAWL_SQL = f"""
WITH {_RANKS_SQL},
lines AS (SELECT 'route' AS kind, file_path AS old_file, line_no AS old_line, start_station_id AS start_id, end_station_id AS end_id FROM shard_rows
          UNION ALL SELECT 'journal', journal_file, line_no, start_id, end_id FROM crawl_journal),
placed AS (SELECT kind, old_file, old_line, CAST(pair_idx % 16 AS INTEGER) AS shard FROM lines LEFT JOIN numbered USING (start_id, end_id))
SELECT *, CASE WHEN shard IS NOT NULL THEN row_number() OVER (PARTITION BY kind, shard ORDER BY old_file, old_line) END AS new_line FROM placed
"""
