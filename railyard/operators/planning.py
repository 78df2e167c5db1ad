"""Work planning: station pairs, their crawl numbering, shards and due requests.

The pair space is the n(n-1) ordered pairs of distinct stations.  Numbering
uses a closed form on station ranks instead of a global window, so no single
task ever orders all pairs; the left side of the pair join is spread over
tasks before the (small, broadcast) right side is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from railyard.operators.extract import station_names
from railyard.operators.outcomes import FAIL_SOURCES, OK_SOURCES, PAIR, as_timestamp

SEARCH_URL = "https://timetable.example.net/schedule/searchTrain.action"
# Fixed request parameters of a timetable search: language, locale and start time.
SEARCH_PARAMS = [("lang", "en"), ("selectedLocale", "en"), ("searchCriteria.startTime", "00:00:01")]


def ranked_stations(stations: DataFrame) -> DataFrame:
    """Distinct station ids ranked 0..n-1 by their smallest station_pos.

    The station list is a small dimension (hundreds to thousands of rows);
    ranking it in one window is bounded by its size, not by the crawl.
    """
    firsts = stations.groupBy("station_id").agg(F.min("station_pos").alias("first_pos"))
    w = Window.orderBy("first_pos", "station_id")
    return firsts.select("station_id", (F.row_number().over(w) - 1).cast("long").alias("rank"))


def station_pairs(stations: DataFrame) -> DataFrame:
    ids = stations.select("station_id").distinct()
    a = ids.select(F.col("station_id").alias("start_id"))
    b = ids.select(F.col("station_id").alias("end_id"))
    return _pairs_of(a, b)


def _pairs_of(a: DataFrame, b: DataFrame) -> DataFrame:
    # A theta join (start != end) of the station list with itself: the pair
    # space is the feature.  The right side is the bounded station dimension
    # and is broadcast; the left side is spread first so the n(n-1) output
    # rows are produced by all tasks, not one.
    spread = a.repartition(a.sparkSession.sparkContext.defaultParallelism)
    return spread.join(F.broadcast(b), F.col("start_id") != F.col("end_id"), "inner")


def number_pairs(stations: DataFrame, shards: int = 1) -> DataFrame:
    """Every pair with its 0-based crawl position, round-robin shard and position in it."""
    if shards < 1:
        raise ValueError("shard count must be at least 1")
    r = ranked_stations(stations)
    n = r.agg(F.count(F.lit(1)).alias("n"))
    a = r.select(F.col("station_id").alias("start_id"), F.col("rank").alias("a"))
    b = r.select(F.col("station_id").alias("end_id"), F.col("rank").alias("b"))
    pairs = _pairs_of(a.crossJoin(F.broadcast(n)), b)
    idx = F.col("a") * (F.col("n") - 1) + F.col("b") - F.when(F.col("b") > F.col("a"), 1).otherwise(0)
    return pairs.select(
        "start_id", "end_id", idx.cast("long").alias("pair_idx")
    ).select(
        "start_id", "end_id", "pair_idx",
        F.pmod("pair_idx", F.lit(shards)).cast("int").alias("shard"),
        (F.floor(F.col("pair_idx") / shards) + 1).cast("long").alias("shard_pos"),
    )


def check_shard(shards: int, shard_index: int | None) -> None:
    if shards < 1:
        raise ValueError("shard count must be at least 1")
    if shard_index is not None and not (0 <= shard_index < shards):
        raise ValueError(f"shard index {shard_index} outside 0..{shards - 1}")


def assign_shards(stations: DataFrame, shards: int, shard_index: int | None = None) -> DataFrame:
    """Pairs with their round-robin shard; with an index, only that shard's pairs."""
    check_shard(shards, shard_index)
    p = number_pairs(stations, shards)
    if shard_index is not None:
        p = p.filter(F.col("shard") == shard_index)
    return p.select("start_id", "end_id", "pair_idx", "shard")


def recent_pairs(scanned_journal: DataFrame, as_of, ttl_days: float = 7) -> DataFrame:
    """Pairs whose latest parseable journal time is later than ``as_of - ttl``."""
    cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {int(ttl_days * 86400)} SECONDS")
    last = scanned_journal.groupBy(*PAIR).agg(F.max("logged_ts").alias("last_ts"))
    return last.filter(F.col("last_ts") > cutoff).select(*PAIR)


def request_url(start_id, end_id):
    """Search URL carrying the fixed parameters and both station ids."""
    fixed = "&".join(f"{k}={v}" for k, v in SEARCH_PARAMS)
    return F.format_string(
        f"{SEARCH_URL}?{fixed}&searchCriteria.startStationID=%d&searchCriteria.endStationID=%d",
        start_id, end_id,
    )


def request_manifest(pairs: DataFrame) -> DataFrame:
    """Search parameters of each pair as a map, and the request URL carrying them."""
    fixed = F.create_map(*[x for k, v in SEARCH_PARAMS for x in (F.lit(k), F.lit(v))])
    ids = F.create_map(
        F.lit("searchCriteria.startStationID"), F.col("start_id").cast("string"),
        F.lit("searchCriteria.endStationID"), F.col("end_id").cast("string"),
    )
    return pairs.select("*", F.map_concat(fixed, ids).alias("params"),
                        request_url(F.col("start_id"), F.col("end_id")).alias("url"))


def due_pairs(stations: DataFrame, scanned_journal: DataFrame, shards: int,
              shard_index: int | None, as_of, ttl_days: float = 7) -> DataFrame:
    """Numbered pairs of a shard (or of all shards) with a ``recent`` flag."""
    check_shard(shards, shard_index)
    p = number_pairs(stations, shards)
    if shard_index is not None:
        p = p.filter(F.col("shard") == shard_index)
    recent = recent_pairs(scanned_journal, as_of, ttl_days).withColumn("recent", F.lit(True))
    return p.join(recent, PAIR, "left").withColumn("recent", F.coalesce("recent", F.lit(False)))


def plan_requests(stations: DataFrame, scanned_journal: DataFrame, shards: int, shard_index: int,
                  as_of, ttl_days: float = 7) -> DataFrame:
    """Pairs of one shard that are due at ``as_of``, numbered, named, with their URL."""
    check_shard(shards, shard_index)
    p = number_pairs(stations, shards).filter(F.col("shard") == shard_index)
    due = p.join(recent_pairs(scanned_journal, as_of, ttl_days), PAIR, "left_anti")
    names = station_names(stations)
    s = names.select(F.col("station_id").alias("start_id"), F.col("station_name").alias("start_name"))
    e = names.select(F.col("station_id").alias("end_id"), F.col("station_name").alias("end_name"))
    return due.join(s, "start_id", "left").join(e, "end_id", "left").select(
        "pair_idx", "shard_pos", "start_id", "end_id", "start_name", "end_name",
        request_url(F.col("start_id"), F.col("end_id")).alias("url"),
    )


def plan_followup(stations: DataFrame, scanned_journal: DataFrame, as_of, shards: int = 16,
                  done_sources=OK_SOURCES, ttl_days: float = 7) -> DataFrame:
    """All pairs without a journal line of ``done_sources`` later than ``as_of - ttl``, so that failed requests are tried again.

    ``failures`` counts a pair's failed attempts since its last done line.
    """
    check_shard(shards, None)
    cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {int(ttl_days * 86400)} SECONDS")
    lines = scanned_journal.where(F.col("logged_ts").isNotNull())
    done = lines.where(F.col("source").isin(*done_sources)).groupBy(*PAIR).agg(F.max("logged_ts").alias("last_done_ts"))
    failed = lines.where(F.col("source").isin(*FAIL_SOURCES)).groupBy(*PAIR, "logged_ts").agg(F.count(F.lit(1)).alias("n")).join(done, PAIR, "left")
    failed = failed.where(F.col("last_done_ts").isNull() | (F.col("logged_ts") > F.col("last_done_ts"))).groupBy(*PAIR).agg(F.sum("n").alias("failures"))
    due = number_pairs(stations, shards).join(done, PAIR, "left").where(F.col("last_done_ts").isNull() | (F.col("last_done_ts") <= cutoff))
    return due.join(failed, PAIR, "left").select(
        "pair_idx", "shard", *PAIR, "last_done_ts", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        request_url(F.col("start_id"), F.col("end_id")).alias("url"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RANKS_SQL = """ranks AS (SELECT station_id, row_number() OVER (ORDER BY min(station_pos), station_id) - 1 AS rk
                  FROM station_list GROUP BY station_id),
n AS (SELECT count(*) AS n FROM ranks),
numbered AS (SELECT a.station_id AS start_id, b.station_id AS end_id,
                    a.rk * (n.n - 1) + b.rk - CASE WHEN b.rk > a.rk THEN 1 ELSE 0 END AS pair_idx
             FROM ranks a, ranks b, n WHERE a.station_id <> b.station_id)"""

STATION_PAIRS_SQL = """
SELECT a.station_id AS start_id, b.station_id AS end_id
FROM (SELECT DISTINCT station_id FROM station_list) a, (SELECT DISTINCT station_id FROM station_list) b
WHERE a.station_id <> b.station_id
"""

NUMBER_PAIRS_SQL = f"""
WITH {_RANKS_SQL}
SELECT start_id, end_id, pair_idx, pair_idx % 16 AS shard, pair_idx // 16 + 1 AS shard_pos FROM numbered
"""

ASSIGN_SHARDS_SQL = f"""
WITH {_RANKS_SQL}
SELECT start_id, end_id, pair_idx, pair_idx % 16 AS shard FROM numbered
"""

PLAN_REQUESTS_SQL = f"""
WITH {_RANKS_SQL},
scan AS (SELECT start_id, end_id,
                CASE WHEN regexp_full_match(logged_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     THEN try_strptime(logged_at, '%Y-%m-%dT%H:%M:%S') END AS ts FROM crawl_journal),
recent AS (SELECT start_id, end_id FROM scan GROUP BY start_id, end_id
           HAVING max(ts) > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY),
names AS (SELECT station_id, arg_max(station_name, station_pos) AS name FROM station_list GROUP BY station_id)
SELECT p.pair_idx, p.pair_idx + 1 AS shard_pos, p.start_id, p.end_id, s.name AS start_name, e.name AS end_name,
       '{SEARCH_URL}?' || '{"&".join(f"{k}={v}" for k, v in SEARCH_PARAMS)}'
       || '&searchCriteria.startStationID=' || p.start_id || '&searchCriteria.endStationID=' || p.end_id AS url
FROM numbered p
LEFT JOIN names s ON s.station_id = p.start_id LEFT JOIN names e ON e.station_id = p.end_id
WHERE NOT EXISTS (SELECT 1 FROM recent r WHERE r.start_id = p.start_id AND r.end_id = p.end_id)
"""

PLAN_FOLLOWUP_SQL = f"""
WITH {_RANKS_SQL},
scan AS (SELECT start_id, end_id, source, try_strptime(logged_at, '%Y-%m-%dT%H:%M:%S') AS ts FROM crawl_journal
         WHERE regexp_full_match(logged_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
done AS (SELECT start_id, end_id, max(ts) AS last_done_ts FROM scan WHERE source IN ('net', 'cache-new', 'cache-old') GROUP BY ALL)
SELECT p.pair_idx, p.pair_idx % 16 AS shard, p.start_id, p.end_id, d.last_done_ts,
       (SELECT count(*) FROM scan s WHERE s.start_id = p.start_id AND s.end_id = p.end_id AND s.source IN ('timeout', 'http', 'error')
        AND s.ts > coalesce(d.last_done_ts, TIMESTAMP '0001-01-01')) AS failures
FROM numbered p LEFT JOIN done d USING (start_id, end_id)
WHERE d.last_done_ts IS NULL OR d.last_done_ts <= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY
"""
