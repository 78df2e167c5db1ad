"""Shard merge: ordered union of shard rows and keep-first deduplication.

Row order decides which duplicate survives.  A merge ranks rows by file path
(code-point order, so ``shard_10`` precedes ``shard_2``) and then line number.
Keep-first is an aggregation (``min_by`` on that order) rather than a window,
so duplicates are combined map-side and a hot key never lands in one task as
a whole group.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F

from railyard.functions.text import train_key
from railyard.schemas import ROUTE_COLUMNS

ROUTE_KEY = ["start_station_id", "end_station_id"]
SHARD_DIR_RX = r"shard_([0-9]+)_of_([0-9]+)/[^/]*$"


def glob_to_regex(pattern: str) -> str:
    """A file glob (``*``, ``?``, ``[...]``; ``*`` stays inside one folder) as an anchored regex."""
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            if pattern[i:i + 2] == "**":
                out.append(".*")
                i += 2
                continue
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j + 1
                continue
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def select_files(rows: DataFrame, pattern: str | None) -> DataFrame:
    if pattern is None or pattern in ("*", "**"):
        return rows
    return rows.filter(F.col("file_path").rlike(glob_to_regex(pattern)))


def with_shard_tag(rows: DataFrame) -> DataFrame:
    """``shard`` and ``shards`` read from a ``shard_<i>_of_<N>`` folder name, else null."""
    def part(i):
        return F.nullif(F.regexp_extract("file_path", SHARD_DIR_RX, i), F.lit("")).cast("int")
    return rows.withColumn("shard", part(1)).withColumn("shards", part(2))


def ingest_rank(rows: DataFrame, lines_per_bucket: int = 10_000) -> DataFrame:
    """1-based rank of every row by (file_path, line_no) without a global sort.

    Rows are ranked inside buckets of ``lines_per_bucket`` lines of a file;
    each bucket adds the row count of all buckets before it, taken from the
    small table of one row per bucket.  A large file is spread over many tasks.
    """
    from railyard.operators.ordered import running_totals

    bucket = F.struct("file_path", F.floor(F.col("line_no") / lines_per_bucket).alias("b"))
    return running_totals(rows, [], ["file_path", "line_no"], bucket, {}, position="ingest_rank")


def union_shards(shard_rows: DataFrame) -> DataFrame:
    ranked = ingest_rank(with_shard_tag(shard_rows))
    return ranked.select("file_path", "line_no", "ingest_rank", "shard", "shards")


def keep_first(rows: DataFrame, key: list, order: list, values: list, keep: str = "first") -> DataFrame:
    """Per key, the ``values`` of the row that is smallest by ``order``, or with ``keep='last'`` largest."""
    agg = {"first": F.min_by, "last": F.max_by}[keep](F.struct(*values), F.struct(*order)).alias("_v")
    return rows.groupBy(*key).agg(agg).select("_v.*")


def merge_routes(shard_rows: DataFrame, pattern: str | None = None, check: bool = True,
                 keep: str = "first") -> DataFrame:
    """One row per route key: the first, or last, by (file_path, line_no), values as written."""
    rows = select_files(shard_rows, pattern)
    if check and pattern is not None and rows.select("file_path").limit(1).count() == 0:
        raise FileNotFoundError(f"no shard file matches {pattern!r}")
    keyed = rows.withColumn("_train_key", train_key("train_no"))
    return keep_first(
        keyed, ["_train_key", *ROUTE_KEY], ["file_path", "line_no"], [*ROUTE_COLUMNS, "file_path", "line_no"], keep
    )


def merged_view(shard_rows: DataFrame) -> DataFrame:
    """``merge_routes`` for queries that need few columns.

    Every column is an aggregate of its own, so the optimizer drops those that
    the query doesn't use, down to the scan.
    """
    order = F.struct("file_path", "line_no")
    values = [F.min_by(c, order).alias(c) for c in ROUTE_COLUMNS if c not in ROUTE_KEY]
    first = shard_rows.groupBy(train_key("train_no").alias("_train_key"), *ROUTE_KEY).agg(*values, F.min(order).alias("_first"))
    return first.select(*ROUTE_COLUMNS, "_first.file_path", "_first.line_no")


def merge_summary(shard_rows: DataFrame, pattern: str | None = None) -> DataFrame:
    """Files read, input rows and merged rows; fails when no file matches."""
    rows = select_files(shard_rows, pattern)
    inputs = rows.agg(
        F.count_distinct("file_path").alias("n_files"), F.count(F.lit(1)).alias("n_input_rows")
    )
    merged = merge_routes(rows, None, check=False).agg(F.count(F.lit(1)).alias("n_rows"))
    out = inputs.crossJoin(merged)
    return out.select(
        F.when(F.col("n_files") > 0, F.col("n_files"))
        .otherwise(F.raise_error(F.lit(f"no shard file matches {pattern!r}")).cast("long"))
        .alias("n_files"),
        "n_input_rows",
        "n_rows",
    )


def refresh_routes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: per key the newest update row, else the base row; no key is removed.

    ``base`` holds the 21 route columns; ``updates`` the 21 columns plus
    response_id, train_pos and fetched_at.  One aggregation by key decides.
    """
    b = base.select(
        *ROUTE_COLUMNS, F.lit("base").alias("origin"), F.lit(None).cast("long").alias("response_id"),
        F.struct(F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("t"),
                 F.lit(None).cast("long").alias("r"), F.lit(0).alias("q")).alias("_prio"),
    )
    u = updates.select(
        *ROUTE_COLUMNS, F.lit("update").alias("origin"), "response_id",
        F.struct(F.lit(1).alias("p"), F.col("fetched_at").alias("t"), F.col("response_id").alias("r"),
                 (F.lit(0) - F.col("train_pos")).alias("q")).alias("_prio"),
    )
    both = b.unionByName(u).withColumn("_train_key", train_key("train_no"))
    agg = F.max_by(F.struct(*ROUTE_COLUMNS, "origin", "response_id"), F.col("_prio")).alias("_v")
    return both.groupBy("_train_key", *ROUTE_KEY).agg(agg).select("_v.*")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRAIN_KEY_SQL = "CASE WHEN regexp_full_match(train_no, '0+') THEN '0' ELSE regexp_replace(train_no, '^0+', '') END"

UNION_SHARDS_SQL = """
SELECT file_path, line_no, row_number() OVER (ORDER BY file_path, line_no) AS ingest_rank,
       CAST(nullif(regexp_extract(file_path, 'shard_([0-9]+)_of_([0-9]+)/[^/]*$', 1), '') AS INTEGER) AS shard,
       CAST(nullif(regexp_extract(file_path, 'shard_([0-9]+)_of_([0-9]+)/[^/]*$', 2), '') AS INTEGER) AS shards
FROM shard_rows
"""

MERGED_SQL = f"""
SELECT * EXCLUDE (k, rn) FROM (
  SELECT *, {TRAIN_KEY_SQL} AS k,
         row_number() OVER (PARTITION BY {TRAIN_KEY_SQL}, start_station_id, end_station_id
                            ORDER BY file_path, line_no) AS rn
  FROM shard_rows) WHERE rn = 1
"""

MERGE_ROUTES_SQL = MERGED_SQL

MERGE_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT file_path) FROM shard_rows) AS n_files,
       (SELECT count(*) FROM shard_rows) AS n_input_rows,
       (SELECT count(*) FROM ({MERGED_SQL})) AS n_rows
"""
