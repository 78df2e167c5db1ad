"""The streaming jobs.

* ``stream_routes``       responses -> route rows (keep-first per key) + journal, exactly once
* ``stream_dedup``        shard rows -> first row per route key, keyed state
* ``stream_resume_gate``  journal lines -> run/skip decision per line, last times per pair
* ``stream_progress``     journal lines -> per-minute counters per journal file
* ``stream_latest_stops`` detail captures -> each train's current stop list

Every ``start_*`` function returns a ``DataStreamWriter`` ready to start, so a
caller can choose the trigger; ``run_*`` helpers drain the source with
``availableNow`` and return the resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from railyard import schemas
from railyard.functions.text import parse_journal_time, train_key
from railyard.operators.dedup import keep_first
from railyard.operators.extract import route_columns, route_mentions
from railyard.operators.ordered import previous_row
from railyard.operators.outcomes import with_outcome
from railyard.operators.stops import latest_stop_list, nest_stops
from railyard.schemas import ROUTE_COLUMNS, ROUTE_FIELDS
from railyard.streaming.common import drop_buckets, newest_buckets, read_batches, read_buckets, write_batch, write_buckets

ROUTE_KEY = ["_train_key", "start_station_id", "end_station_id"]

ROUTES_OUT = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ROUTE_FIELDS) + ", response_id long, train_pos int"
STOPS_OUT = (
    "train_no string, page_id long, fetched_at timestamp, "
    "stops array<struct<stop_seq:int,arrival:string,departure:string,station:string>>"
)
KEYS_OUT = "_train_key string, start_station_id int, end_station_id int, key_bucket int"


# ---------------------------------------------------------------- stream_routes


def routes_batch(batch: DataFrame, batch_id: int, stations: DataFrame, out_dir: str) -> None:
    """One micro-batch of responses: new route rows first, then one journal line per response.

    Keys already written by earlier batches are removed with an anti join on
    the key columns of the route table (Parquet reads only those columns).
    Both outputs go to this batch's own partition, so a replay is idempotent.
    """
    spark = batch.sparkSession
    routes_dir = os.path.join(out_dir, "routes")
    journal_dir = os.path.join(out_dir, "journal")
    keys_dir = os.path.join(out_dir, "keys")
    m = route_mentions(batch, stations)
    rows = m.filter(F.col("first_of_key")).select(
        *route_columns(m), "response_id", "train_pos", train_key("train_no").alias("_train_key")
    )
    firsts = keep_first(rows, ROUTE_KEY, ["response_id", "train_pos"], [*ROUTE_COLUMNS, "response_id", "train_pos", "_train_key"])
    firsts = firsts.withColumn("key_bucket", _key_bucket()).cache()
    # Only the key buckets this batch touches are read (at most KEY_BUCKETS values).
    touched = [r[0] for r in firsts.select("key_bucket").distinct().collect()]
    seen = read_batches(spark, keys_dir, KEYS_OUT, before=batch_id).filter(F.col("key_bucket").isin(touched))
    firsts = firsts.join(seen.select(*ROUTE_KEY, "key_bucket"), [*ROUTE_KEY, "key_bucket"], "left_anti")
    new_rows = firsts.drop("_train_key", "key_bucket")
    write_batch(new_rows, routes_dir, batch_id)
    # What this batch committed, read back from its partition.
    mine = read_batches(spark, routes_dir, ROUTES_OUT).filter(F.col("batch_id") == batch_id)
    mine_keys = mine.select(
        train_key("train_no").alias("_train_key"), "start_station_id", "end_station_id"
    ).withColumn("key_bucket", _key_bucket())
    (
        mine_keys.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .repartition("key_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "key_bucket").parquet(keys_dir)
    )
    firsts.unpersist()
    written = mine.groupBy("response_id").agg(F.count(F.lit(1)).alias("n"))
    entries = with_outcome(batch).join(written, "response_id", "left").select(
        "response_id", F.col("start_id"), F.col("end_id"),
        F.when(F.col("status") == "ok", F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_written"),
        F.when(F.col("status") == "ok", F.col("source")).otherwise(F.col("status")).alias("source"),
        "fetched_at",
    )
    write_batch(entries, journal_dir, batch_id)


KEY_BUCKETS = 64


def _key_bucket():
    return F.pmod(F.xxhash64(*ROUTE_KEY), F.lit(KEY_BUCKETS)).cast("int")


def start_stream_routes(responses_stream: DataFrame, stations: DataFrame, out_dir: str, checkpoint: str):
    return (
        responses_stream.writeStream
        .foreachBatch(lambda df, bid: routes_batch(df, bid, stations, out_dir))
        .option("checkpointLocation", checkpoint)
    )


def read_stream_routes(spark: SparkSession, out_dir: str) -> DataFrame:
    df = read_batches(spark, os.path.join(out_dir, "routes"), ROUTES_OUT)
    return df.select(*ROUTE_COLUMNS, "response_id", F.col("train_pos").cast("int"))


# ---------------------------------------------------------------- stream_dedup

DEDUP_OUT = "start_station_id int, end_station_id int, train_no string, file_path string, line_no long"


def first_seen(shard_stream: DataFrame) -> DataFrame:
    """Each route key's first row (smallest file_path, line_no), in the micro-batch that brings the key first.

    The state keeps a key's first row and the times of the earliest and latest
    batch that held the key.  A batch's time is fixed in the checkpoint, so a
    replay decides alike; the key is new when both times are the running
    batch's, even if the clock was set back in between.
    """
    now = F.current_timestamp()
    timed = shard_stream.select("*", train_key("train_no").alias("_train_key"), now.alias("_at"))
    found = timed.groupBy(*ROUTE_KEY).agg(
        F.min(F.struct("file_path", "line_no", "train_no")).alias("first"), F.min("_at").alias("_since"), F.max("_at").alias("_until")
    )
    return found.where((F.col("_since") == now) & (F.col("_until") == now)).select(
        "start_station_id", "end_station_id", "first.train_no", "first.file_path", "first.line_no"
    )


def start_stream_dedup(shard_stream: DataFrame, out_dir: str, checkpoint: str):
    return (
        first_seen(shard_stream).writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, out_dir, bid))
        .option("checkpointLocation", checkpoint)
    )


def read_stream_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, DEDUP_OUT).select("start_station_id", "end_station_id", "train_no", "file_path", "line_no")


# ---------------------------------------------------------------- stream_resume_gate

GATE_OUT = "journal_file string, line_no long, start_id int, end_id int, logged_ts timestamp, decision string"
LAST_TIMES = "start_id int, end_id int, last_ts timestamp"
PAIR = ["start_id", "end_id"]
PAIR_BUCKETS = 64


def _pair_bucket():
    return F.pmod(F.xxhash64(*PAIR), F.lit(PAIR_BUCKETS)).cast("int").alias("bucket")


def _recent(before: Column, ttl_seconds: int) -> Column:
    """Whether a pair was tried so short a time before a line that the line's request is skipped."""
    age = F.unix_micros("logged_ts") - F.unix_micros(before)
    return F.coalesce((age >= 0) & (age < ttl_seconds * 1_000_000), F.lit(False))


def _with_line_before(lines: DataFrame) -> DataFrame:
    """``lines`` with ``prev_logged_ts``, the time of the pair's line before; a busy pair is spread over tasks by day."""
    tied = lines.withColumn("_tie", F.struct("journal_file", "line_no"))
    return previous_row(tied, PAIR, "logged_ts", "_tie", ["logged_ts"]).drop("_tie")


def gate_batch(batch: DataFrame, batch_id: int, out_dir: str, ttl_seconds: int, made: set[tuple[int, int]]) -> None:
    """Decide the lines of one micro-batch from each other and from the pairs' last times, then bring those up to date.

    The last times are a table in buckets of pairs, of which a batch rewrites
    those that it touches.  A time goes once it is ``ttl_seconds`` older than
    the batch's newest line that isn't dated in the future.
    """
    spark = batch.sparkSession
    lines = batch.select("journal_file", "line_no", *PAIR, parse_journal_time("logged_at").alias("logged_ts"))
    lines = lines.where("logged_ts IS NOT NULL").dropDuplicates(["journal_file", "line_no"]).persist()
    try:
        latest = lines.groupBy(*PAIR, _pair_bucket()).agg(F.max("logged_ts").alias("last_ts"))
        touched = [r[0] for r in latest.select("bucket").distinct().collect()]
        state_dir = os.path.join(out_dir, "last_times")
        before = newest_buckets(spark, state_dir, before=batch_id)
        known = read_buckets(spark, state_dir, {b: v for b, v in before.items() if b in touched}, LAST_TIMES)
        decided = _with_line_before(lines).join(known.drop("bucket"), PAIR, "left")
        skip = _recent(F.col("prev_logged_ts"), ttl_seconds) | _recent(F.col("last_ts"), ttl_seconds)
        write_batch(decided.select("journal_file", "line_no", *PAIR, "logged_ts", F.when(skip, "skip").otherwise("run").alias("decision")), os.path.join(out_dir, "lines"), batch_id)

        now = lines.where(F.col("logged_ts") <= F.current_timestamp()).agg(F.max("logged_ts").alias("_now"))
        times = latest.unionByName(known).groupBy(*PAIR, "bucket").agg(F.max("last_ts").alias("last_ts")).crossJoin(F.broadcast(now))
        old = F.col("last_ts") <= F.col("_now") - F.expr(f"INTERVAL {ttl_seconds} SECONDS")
        write_buckets(times.where(~F.coalesce(old, F.lit(False))).drop("_now"), state_dir, batch_id)
        made |= {(b, batch_id) for b in touched}
        drop_buckets(spark, state_dir, {b: before[b] for b in touched if b in before}, made)
    finally:
        lines.unpersist()


def start_stream_resume_gate(journal_stream: DataFrame, out_dir: str, checkpoint: str, ttl_days: float = 7):
    """Run/skip per journal line as it arrives.

    A line that arrives late can change its own decision and its successor's;
    ``read_stream_resume_gate`` settles both.
    """
    made: set[tuple[int, int]] = set()
    return (
        journal_stream.writeStream.foreachBatch(lambda df, bid: gate_batch(df, bid, out_dir, int(ttl_days * 86400), made))
        .option("checkpointLocation", checkpoint)
    )


def read_stream_resume_gate(spark: SparkSession, out_dir: str, ttl_days: float = 7) -> DataFrame:
    """The settled decision of every line: ``skip`` if the pair's previous line is less than ``ttl_days`` older."""
    lines = read_batches(spark, os.path.join(out_dir, "lines"), GATE_OUT).dropDuplicates(["journal_file", "line_no"])
    skip = _recent(F.col("prev_logged_ts"), int(ttl_days * 86400))
    return _with_line_before(lines).select(
        "journal_file", "line_no", *PAIR, "logged_ts", F.when(skip, "skip").otherwise("run").alias("decision"),
    )


# ---------------------------------------------------------------- stream_progress


def start_stream_progress(journal_stream: DataFrame, out_dir: str, checkpoint: str):
    """Per-minute counters per journal file, updated as lines arrive (no line dropped as late)."""
    src = F.col("source")
    lines = journal_stream.select(
        "journal_file", parse_journal_time("logged_at").alias("ts"), "source", "rows_written"
    ).filter(F.col("ts").isNotNull())
    agg = lines.groupBy("journal_file", F.window("ts", "60 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("done"),
        F.sum(F.when(src.contains("cache"), 1).otherwise(0)).alias("cache"),
        F.sum(F.when(src == "net", 1).otherwise(0)).alias("net"),
        F.sum(F.when(src == "timeout", 1).otherwise(0)).alias("timeout"),
        F.sum(F.when(src == "http", 1).otherwise(0)).alias("http"),
        F.sum(F.when(src == "error", 1).otherwise(0)).alias("err"),
        F.sum(F.when(src == "skip-recent", 1).otherwise(0)).alias("skipped"),
        F.sum(F.coalesce("rows_written", F.lit(0))).alias("rows"),
    ).select("journal_file", F.col("w.start").alias("window_start"), "done", "cache", "net", "timeout",
             "http", "err", "skipped", "rows")
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, out_dir, bid))
        .option("checkpointLocation", checkpoint)
    )


def read_stream_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest counters per (file, window) with running totals over the file's windows."""
    cols = ["done", "cache", "net", "timeout", "http", "err", "skipped", "rows"]
    df = read_batches(spark, out_dir, "journal_file string, window_start timestamp, " + ", ".join(f"{c} long" for c in cols))
    latest = df.groupBy("journal_file", "window_start").agg(
        F.max_by(F.struct(*cols), "batch_id").alias("c")
    ).select("journal_file", "window_start", *[F.col(f"c.{c}").cast("long").alias(c) for c in cols])
    w = Window.partitionBy("journal_file").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return latest.select(
        "*", F.sum("done").over(w).cast("long").alias("cum_done"), F.sum("rows").over(w).cast("long").alias("cum_rows")
    )


# ---------------------------------------------------------------- stream_latest_stops

STOP_BUCKETS = 64


def stops_batch(batch: DataFrame, batch_id: int, out_dir: str, made: set[tuple[int, int]]) -> None:
    """Upsert the trains of one micro-batch into the stop table.

    The table is cut into buckets of trains.  A batch reads only the buckets
    that its trains fall into and writes each of them anew beside the old one,
    which stays until a later batch has replaced it again.  A replayed batch
    starts from the same old buckets and so changes nothing.  ``made`` keeps
    the bucket versions that this run wrote.
    """
    spark = batch.sparkSession
    new = latest_stop_list(nest_stops(parsed_details_stream(batch)))
    new = new.withColumn("bucket", F.pmod(F.xxhash64("train_no"), F.lit(STOP_BUCKETS)).cast("int")).persist()
    try:
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        before = newest_buckets(spark, out_dir, before=batch_id)
        old = read_buckets(spark, out_dir, {b: v for b, v in before.items() if b in touched}, STOPS_OUT)
        both = new.unionByName(old).withColumn("n_stops", F.size("stops"))
        merged = latest_stop_list(both).withColumn("bucket", F.pmod(F.xxhash64("train_no"), F.lit(STOP_BUCKETS)).cast("int"))
        write_buckets(merged, out_dir, batch_id)
        made |= {(b, batch_id) for b in touched}
        drop_buckets(spark, out_dir, {b: before[b] for b in touched if b in before}, made)
    finally:
        new.unpersist()


def start_stream_latest_stops(detail_stream: DataFrame, out_dir: str, checkpoint: str):
    """Keep each train's newest non-empty stop list in a table with one row per train."""
    made: set[tuple[int, int]] = set()
    return (
        detail_stream.writeStream.foreachBatch(lambda df, bid: stops_batch(df, bid, out_dir, made))
        .option("checkpointLocation", checkpoint)
    )


def parsed_details_stream(detail_stream: DataFrame) -> DataFrame:
    """``parsed_details`` for a stream: repeated rows need no dedup, the max is idempotent."""
    from railyard.functions.pageudfs import table_udf

    return detail_stream.select("page_id", "url", "fetched_at", table_udf("html").alias("t")).select(
        "page_id", "url", "fetched_at", F.col("t.usable").alias("usable"), F.col("t.rows").alias("rows")
    )


def read_stream_latest_stops(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_buckets(spark, out_dir, newest_buckets(spark, out_dir), STOPS_OUT).drop("bucket")
