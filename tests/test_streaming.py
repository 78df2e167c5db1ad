"""Streams equal their batch twins over several micro-batches and across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window, functions as F

from railyard import schemas
from railyard.functions.text import train_key
from railyard.operators import dedup as D
from railyard.operators import extract as X
from railyard.operators import journal as J
from railyard.operators import stops as S
from railyard.sources import Tables
from railyard.streaming import jobs as SJ
from railyard.streaming.common import run_to_completion, stream_source
from tests.conftest import rows_of_spark, scale_dir

SCALE = "sf0.001"


def fresh_dirs():
    root = tempfile.mkdtemp(prefix="railyard-stream-")
    return root, os.path.join(root, "in"), os.path.join(root, "out"), os.path.join(root, "ck")


def run_twice(spark, table, order, schema, start, parts=6):
    """Land the first half, drain it, stop; land the rest and resume from the checkpoint."""
    root, src, out, ck = fresh_dirs()
    half = parts // 2
    w = Window.orderBy(*order)
    ranked = table.withColumn("_r", F.row_number().over(w)).cache()
    n = ranked.count()
    step = max(1, -(-n // parts))
    for i in range(parts):
        if i == half:
            run_to_completion(start(stream_source(spark, src, schema, 1), out, ck))
        ranked.filter((F.col("_r") > i * step) & (F.col("_r") <= (i + 1) * step)).drop("_r") \
            .coalesce(1).write.mode("append").parquet(src)
    run_to_completion(start(stream_source(spark, src, schema, 1), out, ck))
    ranked.unpersist()
    return out


def test_stream_dedup_equals_merge(spark):
    t = Tables(spark, scale_dir(SCALE))
    out = run_twice(spark, t.shard_rows, ["file_path", "line_no"], schemas.SHARD_ROWS, SJ.start_stream_dedup)
    got = SJ.read_stream_dedup(spark, out)
    cols = ["start_station_id", "end_station_id", "train_no", "file_path", "line_no"]
    assert rows_of_spark(got, cols) == rows_of_spark(D.merge_routes(t.shard_rows), cols)


def test_stream_routes_equals_batch(spark):
    t = Tables(spark, scale_dir(SCALE))
    st = t.station_list
    out = run_twice(spark, t.route_responses, ["response_id"], schemas.ROUTE_RESPONSES,
                    lambda s, o, c: SJ.start_stream_routes(s, st, o, c))
    got = SJ.read_stream_routes(spark, out)
    pr = X.project_routes(t.route_responses, st).withColumn("_k", train_key("train_no"))
    expected = D.keep_first(pr, ["_k", "start_station_id", "end_station_id"], ["response_id", "train_pos"],
                            list(got.columns))
    assert rows_of_spark(got, got.columns) == rows_of_spark(expected, got.columns)
    journal = spark.read.parquet(os.path.join(out, "journal"))
    assert journal.count() == t.route_responses.count()
    assert journal.agg(F.sum("rows_written")).first()[0] == got.count()


def test_stream_latest_stops_equals_batch(spark):
    t = Tables(spark, scale_dir(SCALE))
    # Repeated identical captures arrive twice.
    details = t.detail_pages
    out = run_twice(spark, details, ["page_id"], schemas.DETAIL_PAGES, SJ.start_stream_latest_stops)
    got = SJ.read_stream_latest_stops(spark, out)
    expected = S.latest_stop_list(S.nest_stops(S.parsed_details(details)))
    cols = ["train_no", "page_id", "fetched_at", "stops"]
    assert rows_of_spark(got, cols) == rows_of_spark(expected, cols)


def test_replayed_and_late_captures_change_nothing(spark):
    details = Tables(spark, scale_dir(SCALE)).detail_pages
    _, _, out, _ = fresh_dirs()
    made = set()
    batches = [details.where(F.col("page_id") % 3 == i) for i in (2, 0, 1)]
    for i, batch in enumerate([*batches, batches[0]]):
        SJ.stops_batch(batch, i, out, made)
    cols = ["train_no", "page_id", "fetched_at", "stops"]
    expected = rows_of_spark(S.latest_stop_list(S.nest_stops(S.parsed_details(details))), cols)
    assert rows_of_spark(SJ.read_stream_latest_stops(spark, out), cols) == expected
    SJ.stops_batch(batches[0], 3, out, made)
    assert rows_of_spark(SJ.read_stream_latest_stops(spark, out), cols) == expected
    # A bucket's current version and the one before it are all that is kept.
    assert max(len(os.listdir(os.path.join(out, b))) for b in os.listdir(out) if b.startswith("bucket=")) <= 2


def test_stream_resume_gate_equals_batch(spark):
    t = Tables(spark, scale_dir(SCALE))
    # Lines arrive in file order, not event-time order, so late lines revise earlier decisions.
    out = run_twice(spark, t.crawl_journal, ["journal_file", "line_no"], schemas.CRAWL_JOURNAL,
                    SJ.start_stream_resume_gate)
    got = SJ.read_stream_resume_gate(spark, out)
    s = J.scan_journal(t.crawl_journal).filter(F.col("logged_ts").isNotNull())
    w = Window.partitionBy("start_id", "end_id").orderBy("logged_ts", "journal_file", "line_no")
    prev = F.lag("logged_ts").over(w)
    expected = s.select(
        "journal_file", "line_no", "start_id", "end_id", "logged_ts",
        F.when(prev.isNotNull() & (prev > F.col("logged_ts") - F.expr("INTERVAL 7 DAYS")), "skip").otherwise("run").alias("decision"),
    )
    cols = ["journal_file", "line_no", "start_id", "end_id", "logged_ts", "decision"]
    assert rows_of_spark(got, cols) == rows_of_spark(expected, cols)


def test_gate_forgets_old_times_and_settles_late_lines(spark):
    _, _, out, _ = fresh_dirs()
    made = set()

    def arrive(batch_id, *lines):
        rows = [("j.csv", n, f"2026-05-{day:02d}T00:00:00", pair, 9, 0, "net") for n, day, pair in lines]
        SJ.gate_batch(spark.createDataFrame(rows, schemas.CRAWL_JOURNAL), batch_id, out, 7 * 86400, made)
        state = SJ.read_buckets(spark, f"{out}/last_times", SJ.newest_buckets(spark, f"{out}/last_times"), SJ.LAST_TIMES)
        live = SJ.read_batches(spark, f"{out}/lines", SJ.GATE_OUT).where(F.col("batch_id") == batch_id)
        return {r.start_id: r.last_ts.day for r in state.collect()}, {r.line_no: r.decision for r in live.collect()}

    assert arrive(0, (1, 1, 1), (2, 2, 1), (3, 3, 2)) == ({1: 2, 2: 3}, {1: "run", 2: "skip", 3: "run"})
    assert arrive(1, (4, 9, 1), (5, 10, 2)) == ({1: 9, 2: 10}, {4: "run", 5: "run"})
    assert arrive(1, (4, 9, 1), (5, 10, 2)) == ({1: 9, 2: 10}, {4: "run", 5: "run"})
    state, decisions = arrive(2, (6, 20, 1), (7, 8, 2))
    assert state[1] == 20 and decisions == {6: "run", 7: "run"}
    settled = {r.line_no: r.decision for r in SJ.read_stream_resume_gate(spark, out).collect()}
    # Line 7 came late: it is recent after line 3, and so is line 5 after it.
    assert settled == {1: "run", 2: "skip", 3: "run", 4: "run", 5: "skip", 6: "run", 7: "skip"}


def test_stream_progress_equals_batch(spark):
    t = Tables(spark, scale_dir(SCALE))
    out = run_twice(spark, t.crawl_journal, ["journal_file", "line_no"], schemas.CRAWL_JOURNAL,
                    SJ.start_stream_progress)
    got = SJ.read_stream_progress(spark, out)
    s = J.scan_journal(t.crawl_journal).filter(F.col("logged_ts").isNotNull())
    src = F.col("source")
    per = s.groupBy("journal_file", F.window("logged_ts", "60 seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("done"), F.count_if(src.contains("cache")).alias("cache"),
        F.count_if(src == "net").alias("net"), F.count_if(src == "timeout").alias("timeout"),
        F.count_if(src == "http").alias("http"), F.count_if(src == "error").alias("err"),
        F.count_if(src == "skip-recent").alias("skipped"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("long").alias("rows"),
    )
    w = Window.partitionBy("journal_file").orderBy("window_start")
    expected = per.select("*", F.sum("done").over(w).alias("cum_done"), F.sum("rows").over(w).alias("cum_rows"))
    cols = expected.columns
    assert rows_of_spark(got, cols) == rows_of_spark(expected, cols)
