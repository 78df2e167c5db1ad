"""Crawl journal: typed scan, per-pair resume inputs, compaction and reports.

The journal is append-only, one line per processed pair.  Everything here is
an aggregation or window keyed by pair or by journal file; with partial
aggregation a hot pair is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from railyard.functions.text import parse_journal_time
from railyard.operators.outcomes import FAIL_SOURCES, OK_SOURCES, PAIR

JOURNAL_COLUMNS = ["journal_file", "line_no", "logged_ts", "start_id", "end_id", "rows_written", "source"]


def scan_journal(journal: DataFrame | None, spark=None) -> DataFrame:
    """Journal lines with ``logged_at`` read as a UTC timestamp (bad text gives null).

    A missing journal (``None``) reads as an empty table.
    """
    if journal is None:
        schema = "journal_file string, line_no long, logged_ts timestamp, start_id int, end_id int, rows_written long, source string"
        return spark.createDataFrame([], schema)
    return journal.select(
        "journal_file", "line_no", parse_journal_time("logged_at").alias("logged_ts"),
        "start_id", "end_id", "rows_written", "source",
    )


def last_attempt(scanned: DataFrame) -> DataFrame:
    """Latest parseable journal time per pair, whatever the source, and its line count."""
    return scanned.groupBy(*PAIR).agg(
        F.max("logged_ts").alias("last_ts"), F.count(F.lit(1)).alias("n_lines")
    )


def compact_journal(scanned: DataFrame) -> DataFrame:
    """One current entry per pair with attempt counts.

    The current entry is the line with the latest time; ties (and pairs with no
    parseable time) go to the largest (journal_file, line_no).
    """
    order = F.struct(
        F.col("logged_ts").isNotNull().alias("has_ts"), "logged_ts", "journal_file", "line_no"
    )
    last = F.max_by(F.struct("logged_ts", "source", "rows_written"), order)
    return scanned.groupBy(*PAIR).agg(
        last.alias("last"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("source").isin(*OK_SOURCES)).alias("ok_attempts"),
        F.count_if(F.col("source") == "skip-recent").alias("skips"),
    ).select(
        *PAIR,
        F.col("last.logged_ts").alias("last_logged_at"),
        F.col("last.source").alias("last_source"),
        F.col("last.rows_written").alias("last_rows"),
        "attempts", "ok_attempts", "skips",
    )


def _counters(prefix_window=None):
    src = F.col("source")
    defs = [
        ("done", F.lit(1)),
        ("cache", F.when(src.contains("cache"), 1).otherwise(0)),
        ("net", F.when(src == "net", 1).otherwise(0)),
        ("timeout", F.when(src == "timeout", 1).otherwise(0)),
        ("http", F.when(src == "http", 1).otherwise(0)),
        ("err", F.when(src == "error", 1).otherwise(0)),
        ("skipped", F.when(src == "skip-recent", 1).otherwise(0)),
        ("rows", F.coalesce(F.col("rows_written"), F.lit(0))),
    ]
    return defs


def running_progress(journal: DataFrame, every: int = 25, lines_per_bucket: int = 10_000) -> DataFrame:
    """Cumulative counters of each journal file at every ``every``-th line.

    Running sums are taken per bucket of lines and carried across buckets,
    so a large journal file is spread over many tasks.
    """
    from railyard.operators.ordered import running_totals

    sums = {name: expr for name, expr in _counters()}
    bucket = F.floor(F.col("line_no") / lines_per_bucket)
    df = running_totals(journal, ["journal_file"], ["line_no"], bucket, sums, position="idx")
    return df.filter(F.col("idx") % every == 0).select(
        "journal_file", "idx", *[F.col(n).cast("long").alias(n) for n in sums]
    )


def crawl_throughput(scanned: DataFrame) -> DataFrame:
    """Journal lines, rows written and distinct pairs per hour and source."""
    return (
        scanned.filter(F.col("logged_ts").isNotNull())
        .groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("logged_ts") / 3600) * 3600).alias("hour"), "source")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("rows_written"), F.lit(0)).cast("long").alias("rows"),
            F.count_distinct("start_id", "end_id").alias("pairs"),
        )
    )


def retry_candidates(scanned: DataFrame, k: int = 3) -> DataFrame:
    """Pairs whose last ``k`` timed, non-skip journal lines all failed.

    Per pair, lines are ordered by (logged_ts, journal_file, line_no).  The
    trailing failure streak is the number of lines after the last non-failure,
    found with aggregates only (no per-pair sort of all lines in one task).
    """
    lines = scanned.filter(F.col("logged_ts").isNotNull() & (F.col("source") != "skip-recent"))
    order = F.struct("logged_ts", "journal_file", "line_no")
    is_fail = F.col("source").isin(*FAIL_SOURCES)
    per_pair = lines.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(~is_fail, order)).alias("last_good"),
        F.max(F.when(F.col("source").isin(*OK_SOURCES), F.col("logged_ts"))).alias("last_ok_ts"),
        F.max_by("source", order).alias("last_source"),
    )
    # Failure lines after the last non-failure line of the pair.
    streak = (
        lines.join(per_pair.select(*PAIR, "last_good"), PAIR)
        .filter(is_fail & (F.col("last_good").isNull() | (order > F.col("last_good"))))
        .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("fail_streak"))
    )
    return (
        per_pair.join(streak, PAIR)
        .filter((F.col("fail_streak") >= k) & (F.col("n") >= k))
        .select(*PAIR, "fail_streak", "last_ok_ts", "last_source")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCAN_JOURNAL_SQL = """
SELECT journal_file, line_no,
       CASE WHEN regexp_full_match(logged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(logged_at, '%Y-%m-%dT%H:%M:%S') END AS logged_ts,
       start_id, end_id, rows_written, source
FROM crawl_journal
"""

LAST_ATTEMPT_SQL = f"""
SELECT start_id, end_id, max(logged_ts) AS last_ts, count(*) AS n_lines
FROM ({SCAN_JOURNAL_SQL}) GROUP BY start_id, end_id
"""

COMPACT_JOURNAL_SQL = f"""
WITH s AS ({SCAN_JOURNAL_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY start_id, end_id
                 ORDER BY logged_ts DESC NULLS LAST, journal_file DESC, line_no DESC) AS rn FROM s)
SELECT start_id, end_id,
       max(CASE WHEN rn = 1 THEN logged_ts END) AS last_logged_at,
       max(CASE WHEN rn = 1 THEN source END) AS last_source,
       max(CASE WHEN rn = 1 THEN rows_written END) AS last_rows,
       count(*) AS attempts,
       count(*) FILTER (WHERE source IN ('net', 'cache-new', 'cache-old')) AS ok_attempts,
       count(*) FILTER (WHERE source = 'skip-recent') AS skips
FROM o GROUP BY start_id, end_id
"""

RUNNING_PROGRESS_SQL = """
SELECT * FROM (
  SELECT journal_file,
         row_number() OVER w AS idx,
         count(*) OVER w AS done,
         sum(CASE WHEN contains(source, 'cache') THEN 1 ELSE 0 END) OVER w AS cache,
         sum(CASE WHEN source = 'net' THEN 1 ELSE 0 END) OVER w AS net,
         sum(CASE WHEN source = 'timeout' THEN 1 ELSE 0 END) OVER w AS timeout,
         sum(CASE WHEN source = 'http' THEN 1 ELSE 0 END) OVER w AS http,
         sum(CASE WHEN source = 'error' THEN 1 ELSE 0 END) OVER w AS err,
         sum(CASE WHEN source = 'skip-recent' THEN 1 ELSE 0 END) OVER w AS skipped,
         sum(coalesce(rows_written, 0)) OVER w AS rows
  FROM crawl_journal
  WINDOW w AS (PARTITION BY journal_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE idx % 25 = 0
"""

CRAWL_THROUGHPUT_SQL = f"""
SELECT date_trunc('hour', logged_ts) AS hour, source, count(*) AS lines,
       coalesce(sum(rows_written), 0) AS rows, count(DISTINCT (start_id, end_id)) AS pairs
FROM ({SCAN_JOURNAL_SQL}) WHERE logged_ts IS NOT NULL GROUP BY ALL
"""

RETRY_CANDIDATES_SQL = f"""
WITH s AS (SELECT * FROM ({SCAN_JOURNAL_SQL}) WHERE logged_ts IS NOT NULL AND source <> 'skip-recent'),
o AS (SELECT *, row_number() OVER (PARTITION BY start_id, end_id
                 ORDER BY logged_ts DESC, journal_file DESC, line_no DESC) AS rk FROM s),
a AS (SELECT start_id, end_id, count(*) AS n,
             min(CASE WHEN source NOT IN ('timeout', 'http', 'error') THEN rk END) AS good_rk,
             max(CASE WHEN source IN ('net', 'cache-new', 'cache-old') THEN logged_ts END) AS last_ok_ts,
             max(CASE WHEN rk = 1 THEN source END) AS last_source
      FROM o GROUP BY start_id, end_id)
SELECT start_id, end_id, coalesce(good_rk - 1, n) AS fail_streak, last_ok_ts, last_source
FROM a WHERE coalesce(good_rk - 1, n) >= 3 AND n >= 3
"""
