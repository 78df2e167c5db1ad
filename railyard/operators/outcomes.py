"""Fetch outcomes: classification of stored responses and archive resolution.

A pair may have several stored answers: live attempts (tier 0), the current
archive (tier 1) and the archives of an earlier run (tiers 2-5, looked up in
that order).  These jobs pick, per station pair, the answer a cached crawler
would have used.  Each is one aggregation by pair, which Spark runs with a
map-side partial aggregate, so a hot pair never reaches one task whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, functions as F

PAIR = ["start_id", "end_id"]
OK_SOURCES = ("net", "cache-new", "cache-old")
FAIL_SOURCES = ("timeout", "http", "error")


def as_timestamp(value) -> Column:
    """A parameter (datetime, ISO text or Column) as a timestamp literal."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    text = str(value).replace(" ", "T")
    if not (text.endswith("Z") or "+" in text[10:]):
        text += "Z"
    return F.to_timestamp(F.lit(text))


def outcome_status() -> Column:
    """'ok', 'timeout', 'error' or 'http'; a cached answer is ok whatever its code."""
    return (
        F.when(F.col("from_cache"), "ok")
        .when(F.col("timed_out"), "timeout")
        .when(F.col("code").isNull(), "error")
        .when(F.col("code") >= 400, "http")
        .otherwise("ok")
    )


def outcome_source(status: Column) -> Column:
    """Where an ok answer came from: an earlier run's archive, the current one, or the network."""
    return F.when(
        status == "ok",
        F.when(F.col("tier") >= 2, "cache-old")
        .when((F.col("tier") == 1) | F.col("from_cache"), "cache-new")
        .otherwise("net"),
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``source`` and ``parse`` to response rows."""
    return (
        responses.withColumn("status", outcome_status())
        .withColumn("source", outcome_source(F.col("status")))
        .withColumn("parse", F.col("status") == "ok")
    )


def classify_outcomes(responses: DataFrame) -> DataFrame:
    return with_outcome(responses).select(
        "response_id", "start_id", "end_id", "status", "source", "parse"
    )


def _pick(cond: Column, order: Column, value: Column) -> Column:
    """The ``value`` of the row with the largest ``order`` among rows meeting ``cond``."""
    return F.max_by(F.when(cond, value), F.when(cond, order))


def pair_candidates(responses: DataFrame, as_of) -> DataFrame:
    """Per pair: latest current-archive row, latest live attempt, best old-archive row.

    One aggregation with partial (map-side) combine; only rows fetched at or
    before ``as_of`` take part.
    """
    r = with_outcome(responses).filter(F.col("fetched_at") <= as_timestamp(as_of))
    latest = F.struct("fetched_at", "response_id")
    cand = F.struct("response_id", "fetched_at", "tier", "status", "source")
    usable_old = (F.col("tier").between(2, 5)) & (F.col("code") < 400)
    old_order = F.struct((F.lit(0) - F.col("tier")).alias("t"), "fetched_at", "response_id")
    return r.groupBy(*PAIR).agg(
        _pick(F.col("tier") == 1, latest, cand).alias("archived"),
        _pick(F.col("tier") == 0, latest, cand).alias("live"),
        _pick(usable_old, old_order, cand).alias("old"),
        F.max(F.col("tier").isin(0, 1)).alias("has_current"),
    )


def _fresh_or_stale_choice(c: DataFrame, as_of, lifetime_days: float, offline: bool) -> DataFrame:
    a, live = F.col("archived"), F.col("live")
    lifetime_us = int(round(float(lifetime_days) * 86400 * 1_000_000))
    age_us = F.unix_micros(as_timestamp(as_of)) - F.unix_micros(a["fetched_at"])
    fresh = a.isNotNull() & (age_us < F.lit(lifetime_us))
    if offline:
        choice = (
            F.when(fresh, F.struct(a.alias("c"), F.lit("fresh").alias("reason")))
            .when(a.isNotNull(), F.struct(a.alias("c"), F.lit("stale").alias("reason")))
            .otherwise(F.struct(F.lit(None).alias("c"), F.lit("miss").alias("reason")))
        )
    else:
        choice = (
            F.when(fresh, F.struct(a.alias("c"), F.lit("fresh").alias("reason")))
            .when(live.isNotNull() & (live["status"] == "ok"), F.struct(live.alias("c"), F.lit("live").alias("reason")))
            .when(a.isNotNull(), F.struct(a.alias("c"), F.lit("stale").alias("reason")))
            .when(live.isNotNull(), F.struct(live.alias("c"), F.lit("failed").alias("reason")))
            .otherwise(F.struct(F.lit(None).alias("c"), F.lit("miss").alias("reason")))
        )
    return c.withColumn("fos", choice)


def fresh_or_stale(responses: DataFrame, as_of, lifetime_days: float = 14, offline: bool = False) -> DataFrame:
    """Per pair with a live or current-archive row: the answer a 14-day cache would serve."""
    c = pair_candidates(responses, as_of).filter(F.col("has_current"))
    c = _fresh_or_stale_choice(c, as_of, lifetime_days, offline)
    return c.select(
        *PAIR,
        F.col("fos.c.response_id").alias("response_id"),
        F.col("fos.reason").alias("reason"),
    )


def resolved_responses(responses: DataFrame, as_of, lifetime_days: float = 14, offline: bool = False) -> DataFrame:
    """``resolve_responses`` with the chosen answer's status, source and fetch time kept."""
    c = _fresh_or_stale_choice(pair_candidates(responses, as_of), as_of, lifetime_days, offline)
    chosen = (
        F.when(F.col("old").isNotNull(), F.struct(F.col("old").alias("c"), F.lit("old").alias("reason")))
        .when(F.col("has_current"), F.col("fos"))
        .otherwise(F.struct(F.lit(None).alias("c"), F.lit("miss").alias("reason")))
    )
    return c.withColumn("pick", chosen).select(
        *PAIR,
        F.col("pick.c.response_id").alias("response_id"),
        F.col("pick.c.tier").alias("tier"),
        F.col("pick.reason").alias("reason"),
        F.col("pick.c.status").alias("status"),
        F.col("pick.c.source").alias("source"),
        F.col("pick.c.fetched_at").alias("fetched_at"),
    )


def resolve_responses(responses: DataFrame, as_of, lifetime_days: float = 14, offline: bool = False) -> DataFrame:
    """Per pair: an earlier run's archive first (lowest tier, usable code, any age), else the cache choice."""
    return resolved_responses(responses, as_of, lifetime_days, offline).select(
        *PAIR, "response_id", "tier", "reason"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STATUS_SQL = """CASE WHEN from_cache THEN 'ok' WHEN timed_out THEN 'timeout' WHEN code IS NULL THEN 'error'
            WHEN code >= 400 THEN 'http' ELSE 'ok' END"""

CLASSIFY_OUTCOMES_SQL = f"""
SELECT response_id, start_id, end_id, status,
       CASE WHEN status = 'ok' THEN
            CASE WHEN tier >= 2 THEN 'cache-old' WHEN tier = 1 OR from_cache THEN 'cache-new' ELSE 'net' END
       END AS source,
       status = 'ok' AS parse
FROM (SELECT *, {_STATUS_SQL} AS status FROM route_responses)
"""

_CANDIDATES_SQL = f"""
r AS (SELECT *, {_STATUS_SQL} AS status FROM route_responses
      WHERE fetched_at <= TIMESTAMPTZ '{{as_of}}+00'),
a AS (SELECT start_id, end_id, response_id, fetched_at, tier FROM (
        SELECT *, row_number() OVER (PARTITION BY start_id, end_id ORDER BY fetched_at DESC, response_id DESC) rn
        FROM r WHERE tier = 1) WHERE rn = 1),
l AS (SELECT start_id, end_id, response_id, status, tier FROM (
        SELECT *, row_number() OVER (PARTITION BY start_id, end_id ORDER BY fetched_at DESC, response_id DESC) rn
        FROM r WHERE tier = 0) WHERE rn = 1),
fos AS (
  SELECT p.start_id, p.end_id,
    CASE WHEN a.response_id IS NOT NULL AND TIMESTAMPTZ '{{as_of}}+00' - a.fetched_at < INTERVAL 14 DAY THEN a.response_id
         WHEN l.response_id IS NOT NULL AND l.status = 'ok' THEN l.response_id
         WHEN a.response_id IS NOT NULL THEN a.response_id
         ELSE l.response_id END AS response_id,
    CASE WHEN a.response_id IS NOT NULL AND TIMESTAMPTZ '{{as_of}}+00' - a.fetched_at < INTERVAL 14 DAY THEN a.tier
         WHEN l.response_id IS NOT NULL AND l.status = 'ok' THEN l.tier
         WHEN a.response_id IS NOT NULL THEN a.tier
         ELSE l.tier END AS tier,
    CASE WHEN a.response_id IS NOT NULL AND TIMESTAMPTZ '{{as_of}}+00' - a.fetched_at < INTERVAL 14 DAY THEN 'fresh'
         WHEN l.response_id IS NOT NULL AND l.status = 'ok' THEN 'live'
         WHEN a.response_id IS NOT NULL THEN 'stale'
         WHEN l.response_id IS NOT NULL THEN 'failed'
         ELSE 'miss' END AS reason
  FROM (SELECT DISTINCT start_id, end_id FROM r WHERE tier IN (0, 1)) p
  LEFT JOIN a USING (start_id, end_id) LEFT JOIN l USING (start_id, end_id))
"""

FRESH_OR_STALE_SQL = ("WITH " + _CANDIDATES_SQL + """
SELECT start_id, end_id, response_id, reason FROM fos
""").replace("{as_of}", "2026-07-01 00:00:00")

RESOLVE_RESPONSES_SQL = ("WITH " + _CANDIDATES_SQL + """,
o AS (SELECT start_id, end_id, response_id, tier FROM (
        SELECT *, row_number() OVER (PARTITION BY start_id, end_id ORDER BY tier, fetched_at DESC, response_id DESC) rn
        FROM r WHERE tier BETWEEN 2 AND 5 AND code < 400) WHERE rn = 1)
SELECT p.start_id, p.end_id,
       coalesce(o.response_id, f.response_id) AS response_id,
       CASE WHEN o.response_id IS NOT NULL THEN o.tier ELSE f.tier END AS tier,
       CASE WHEN o.response_id IS NOT NULL THEN 'old' ELSE coalesce(f.reason, 'miss') END AS reason
FROM (SELECT DISTINCT start_id, end_id FROM r) p
LEFT JOIN o USING (start_id, end_id) LEFT JOIN fos f USING (start_id, end_id)
""").replace("{as_of}", "2026-07-01 00:00:00")
