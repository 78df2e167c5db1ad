"""The route run: stored responses of a shard to unique route rows, journal and counters.

Steps, all declared lazily so Catalyst sees one plan:

1. Number the pair space and flag pairs done recently (journal aggregate).
2. Resolve every pair to one stored response (one aggregation by pair over
   response metadata only; page bodies are not read here).
3. Read and parse only the chosen pages: a semi join on response id runs
   before the body is decoded, so the costly extraction touches one page per
   pair, not every stored copy.
4. Keep the first row per key.  The key holds the pair, and a pair has one
   chosen page, so keep-first is decided inside the page's marker array with
   no shuffle at all.

``shard_index=None`` runs every shard in one job; results carry ``shard``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from railyard.functions.text import format_journal_time
from railyard.operators.extract import route_columns, route_mentions
from railyard.operators.outcomes import PAIR, as_timestamp, resolved_responses
from railyard.operators.planning import due_pairs
from railyard.session import cut_lineage


@dataclass
class RouteRun:
    pairs: DataFrame        # numbered pairs of the run with ``recent``
    considered: DataFrame   # pairs journaled by the run, with status/source
    mentions: DataFrame     # extracted rows of the chosen pages, before dedup
    routes: DataFrame       # unique route rows (21 columns, pair_idx, train_pos, shard)


def route_run(responses: DataFrame, stations: DataFrame, scanned_journal: DataFrame, *,
              shards: int = 1, shard_index: int | None = 0, as_of,
              ttl_days: float = 7, lifetime_days: float = 14, offline: bool = False) -> RouteRun:
    pairs = due_pairs(stations, scanned_journal, shards, shard_index, as_of, ttl_days)
    resolved = resolved_responses(responses, as_of, lifetime_days, offline).filter(F.col("reason") != "miss")
    fetched = pairs.filter(~F.col("recent")).join(resolved, PAIR)
    skipped = pairs.filter(F.col("recent")).select(
        *pairs.columns, F.lit(None).cast("long").alias("response_id"),
        F.lit("skip").alias("status"), F.lit("skip-recent").alias("source"),
    )
    considered = fetched.select(*pairs.columns, "response_id", "status", "source").unionByName(skipped)

    # One chosen page per pair: bounded by the pair space, so after a size check
    # it is broadcast into the body scan and no page body is shuffled.
    chosen = cut_lineage(fetched.filter(F.col("status") == "ok").select("response_id", "pair_idx", "shard"))
    pages = responses.join(chosen.select("response_id"), "response_id", "left_semi")
    m = route_mentions(pages, stations).join(chosen, "response_id")
    routes = m.filter(F.col("first_of_key")).select(*route_columns(m), "pair_idx", "train_pos", "shard")
    return RouteRun(pairs=pairs, considered=considered, mentions=m, routes=routes)


def build_routes(run: RouteRun) -> DataFrame:
    return run.routes.drop("shard")


def rows_per_pair(run: RouteRun) -> DataFrame:
    """Rows written and markers found per fetched ok pair (0 for a page without trains)."""
    counts = run.mentions.groupBy("response_id").agg(
        F.count_if(F.col("first_of_key")).alias("n_rows"), F.count(F.lit(1)).alias("n_mentions")
    )
    ok = run.considered.filter(F.col("status") == "ok")
    return ok.join(counts, "response_id", "left").select(
        *PAIR,
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_mentions", F.lit(0)).cast("long").alias("n_mentions"),
    )


def journal_entries(run: RouteRun, as_of) -> DataFrame:
    """One journal line per considered pair: its source and rows written."""
    per_pair = rows_per_pair(run).select(*PAIR, "n_rows")
    source = F.when(F.col("status").isin("ok", "skip"), F.col("source")).otherwise(F.col("status"))
    logged = format_journal_time(F.date_trunc("second", as_timestamp(as_of)))
    return run.considered.join(per_pair, PAIR, "left").select(
        logged.alias("logged_at"), *PAIR,
        F.when(F.col("status") == "ok", F.coalesce("n_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_written"),
        source.alias("source"),
        "shard", "pair_idx",
    )


def run_summary(run: RouteRun, entries: DataFrame) -> DataFrame:
    """Counters per shard plus a total row (shard null)."""
    src = F.col("source")
    counters = entries.rollup("shard").agg(
        F.count(F.lit(1)).alias("done"),
        F.count_if(src == "skip-recent").alias("skipped_recent"),
        F.count_if(src.isin("cache-new", "cache-old")).alias("cache_hits"),
        F.count_if(src == "net").alias("net_hits"),
        F.count_if(src == "timeout").alias("timeouts"),
        F.count_if(src == "error").alias("errors"),
        F.count_if(src == "http").alias("http"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("long").alias("rows_written"),
        F.grouping("shard").alias("_total"),
    )
    pairs = run.pairs.rollup("shard").agg(F.count(F.lit(1)).alias("pairs"), F.grouping("shard").alias("_total"))
    cond = pairs["shard"].eqNullSafe(counters["shard"]) & (pairs["_total"] == counters["_total"])
    out = pairs.join(counters, cond, "left").select(pairs["shard"], "pairs", *[counters[c] for c in counters.columns if c not in ("shard", "_total")])
    zero = ["done", "skipped_recent", "cache_hits", "net_hits", "timeouts", "errors", "http", "rows_written"]
    return out.select(
        F.col("shard").cast("int").alias("shard"), F.col("pairs").cast("long").alias("pairs"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero],
    )
