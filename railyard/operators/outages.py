"""Spells in which the timetable site answered no request at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from railyard.operators.outcomes import _STATUS_SQL, PAIR, outcome_status

#: Attempts are put in order within spans of this length, so that no task orders them all.
SPAN_SECONDS = 3600


def site_outages(responses: DataFrame, k: int = 3) -> DataFrame:
    """Longest unbroken runs of at least ``k`` failed live attempts, over all station pairs together.

    Every attempt is named after the last success before it.  The attempts
    that share a name are one run of failures and the success that ends it, so
    one aggregation describes each outage, however long it lasts.
    """
    live = responses.where((F.col("tier") == 0) & ~F.col("from_cache"))
    at = F.struct("fetched_at", "response_id")
    tries = live.select(*PAIR, "code", outcome_status().alias("status"), at.alias("at"), F.floor(F.unix_seconds("fetched_at") / SPAN_SECONDS).alias("span"))
    success = F.when(F.col("status") == "ok", F.col("at"))

    earlier_spans = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = tries.groupBy("span").agg(F.max(success).alias("last_ok"))
    spans = spans.select(F.col("span").alias("_span"), F.max("last_ok").over(earlier_spans).alias("carried"))
    in_span = Window.partitionBy("span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    tries = tries.withColumn("since", F.max(success).over(in_span)).join(spans, F.col("span").eqNullSafe(F.col("_span")))
    tries = tries.withColumn("since", F.coalesce("since", "carried"))

    failed = F.col("status") != "ok"
    ends = (F.col("status") == "ok") & (F.col("since").isNull() | (F.col("at") > F.col("since")))
    runs = tries.groupBy("since").agg(
        F.min(F.when(failed, F.col("at"))).alias("first"),
        F.max(F.when(failed, F.col("at.fetched_at"))).alias("last_failed_at"),
        F.min(F.when(ends, F.col("at.fetched_at"))).alias("ended_at"),
        F.count_if(failed).alias("attempts"),
        *[F.count_if(F.col("status") == s).alias(name) for s, name in (("timeout", "timeouts"), ("http", "http"), ("error", "errors"))],
        F.count_if(failed & (F.col("code") == 429)).alias("throttled"),
        F.count_distinct(F.when(failed, F.struct(*PAIR))).alias("pairs"),
    )
    return runs.where(F.col("attempts") >= k).select(
        F.col("first.response_id").alias("first_response_id"), F.col("first.fetched_at").alias("started_at"), "last_failed_at", "ended_at",
        "attempts", "timeouts", "http", "errors", "throttled", "pairs",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RUNS_SQL = f"""
WITH t AS (SELECT *, {_STATUS_SQL} AS status FROM route_responses WHERE tier = 0 AND NOT from_cache),
r AS (SELECT *, count(*) FILTER (status = 'ok') OVER w AS run, lead(fetched_at) OVER (ORDER BY fetched_at, response_id) AS next_at
      FROM t WINDOW w AS (ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING))
SELECT min_by(response_id, (fetched_at, response_id)) AS first_response_id, min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
       max_by(coalesce(next_at, TIMESTAMPTZ 'infinity'), (fetched_at, response_id)) AS next_at,
       count(*) AS attempts, count(*) FILTER (status = 'timeout') AS timeouts, count(*) FILTER (status = 'http') AS http,
       count(*) FILTER (status = 'error') AS errors, count(*) FILTER (code = 429) AS throttled, count(DISTINCT (start_id, end_id)) AS pairs
FROM r WHERE status <> 'ok' GROUP BY run HAVING count(*) >= 3
"""
SITE_OUTAGES_SQL = f"SELECT * EXCLUDE (next_at), CASE WHEN isfinite(next_at) THEN next_at END AS ended_at FROM ({_RUNS_SQL})"
