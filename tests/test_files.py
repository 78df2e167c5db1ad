"""Sinks and file scans: written and read back in fresh folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from railyard import schemas
from railyard.operators import dedup as D
from railyard.operators import journal as J
from railyard.plans import files as PF
from railyard.sources import Tables, csv_io
from tests.conftest import rows_of_spark, scale_dir


def tmp():
    return tempfile.mkdtemp(prefix="railyard-files-")


def test_route_csv_round_trip_by_name(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    rows = t.shard_rows
    out = tmp()
    full = os.path.join(out, "shard_1_of_16")
    older = os.path.join(out, "shard_10_of_16")
    sixteen = rows.filter(F.col("file_path").contains("_of_16/"))
    four = rows.filter(~F.col("file_path").contains("_of_16/"))
    csv_io.publish_csv(sixteen.orderBy("file_path", "line_no").select(*schemas.ROUTE_COLUMNS).coalesce(1), full)
    # An older layout: columns in another order and no train_type column.
    cols = [c for c in reversed(schemas.ROUTE_COLUMNS) if c != "train_type"]
    csv_io.publish_csv(four.orderBy("file_path", "line_no").select(*cols).coalesce(1), older)
    back = csv_io.scan_route_csv(spark, os.path.join(out, "shard_*", "*.csv"))
    got16 = back.filter(F.col("file_path").contains("shard_1_of_16"))
    got4 = back.filter(F.col("file_path").contains("shard_10_of_16"))
    cmp = schemas.ROUTE_COLUMNS
    assert rows_of_spark(got16, cmp) == rows_of_spark(sixteen, cmp)
    assert got4.filter(F.col("train_type").isNotNull()).count() == 0
    assert rows_of_spark(got4, [c for c in cmp if c != "train_type"]) == rows_of_spark(four, [c for c in cmp if c != "train_type"])
    lines = sorted(r.line_no for r in got16.select("line_no").collect())
    assert lines == list(range(1, sixteen.count() + 1))
    # File order is kept: line numbers follow the written order.
    first = got16.orderBy("line_no").first()
    expect = sixteen.orderBy("file_path", "line_no").first()
    assert (first.train_no, first.start_station_id) == (expect.train_no, expect.start_station_id)


def test_merge_job_from_files(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    out = tmp()
    src = os.path.join(out, "data")
    for tag in ("shard_10_of_16", "shard_2_of_16"):
        csv_io.publish_csv(t.shard_rows.orderBy("file_path", "line_no").select(*schemas.ROUTE_COLUMNS).coalesce(1),
                           os.path.join(src, tag))
    merged_csv = os.path.join(out, "merged")
    summary = PF.run_merge(spark, os.path.join(src, "shard_*", "*.csv"), merged_csv)
    assert summary["n_files"] == 2
    scanned = csv_io.scan_route_csv(spark, os.path.join(src, "shard_*", "*.csv"))
    survivors = D.merge_routes(scanned)
    assert survivors.filter(~F.col("file_path").contains("shard_10_of_16")).count() == 0
    assert summary["n_rows"] == survivors.count()
    with pytest.raises(FileNotFoundError):
        PF.run_merge(spark, os.path.join(src, "nothing_*", "*.csv"), os.path.join(out, "x"))


def test_append_empty_writes_nothing(spark):
    out = os.path.join(tmp(), "t")
    empty = spark.createDataFrame([], schemas.JOURNAL_CSV)
    assert csv_io.append_rows(empty, out) == 0
    assert not os.path.exists(out)
    one = spark.createDataFrame([("2026-01-01T00:00:00", 1, 2, 3, "net")], schemas.JOURNAL_CSV)
    assert csv_io.append_rows(one, out) == 1
    assert csv_io.append_rows(one, out) == 1
    assert csv_io.scan_journal_csv(spark, os.path.join(out, "*", "*.csv")).count() == 2


def test_missing_journal_is_empty(spark):
    scanned = csv_io.scan_journal_csv(spark, os.path.join(tmp(), "none", "*.csv"))
    assert scanned.count() == 0
    assert J.scan_journal(None, spark).count() == 0


def test_stop_files_replace_only_their_trains(spark):
    out = os.path.join(tmp(), "stops")
    a = spark.createDataFrame([("1", 0, "", "05:00:00", "A"), ("2", 0, "", "06:00:00", "B")],
                              "train_no string, stop_seq int, arrival string, departure string, station string")
    csv_io.write_stops_by_train(a, out)
    b = spark.createDataFrame([("2", 0, "", "07:00:00", "C"), ("2", 1, "07:30:00", "", "D")], a.schema)
    csv_io.write_stops_by_train(b, out)
    back = spark.read.schema("stop_seq int, arrival string, departure string, station string, train_no string") \
        .option("header", True).csv(out)
    got = sorted((r.train_no, r.stop_seq, r.station) for r in back.collect())
    assert got == [("1", 0, "A"), ("2", 0, "C"), ("2", 1, "D")]


def test_versioned_publish(spark):
    out = os.path.join(tmp(), "routes")
    csv_io.publish_versioned(spark.range(3), out)
    csv_io.publish_versioned(spark.range(5), out)
    assert csv_io.read_versioned(spark, out).count() == 5


def test_route_shard_job(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    out = tmp()
    summary = PF.run_route_shard(t.route_responses, t.station_list, J.scan_journal(t.crawl_journal), out,
                                 shards=4, shard_index=1, as_of="2026-07-01T00:00:00").collect()
    assert len(summary) == 1 and summary[0].shard == 1
    s = summary[0]
    assert s.done == s.skipped_recent + s.cache_hits + s.net_hits + s.timeouts + s.errors + s.http
    base = os.path.join(out, "shard_1_of_4")
    journal = csv_io.scan_journal_csv(spark, os.path.join(base, "journal", "*", "*.csv"))
    assert journal.count() == s.done
    final = csv_io.scan_route_csv(spark, os.path.join(base, "routes", "*.csv"))
    assert final.count() == s.rows_written


def test_validate_split(spark):
    t = Tables(spark, scale_dir("odd"))
    out = tmp()
    PF.run_validate_routes(t.shard_rows, os.path.join(out, "clean"), os.path.join(out, "quarantine"))
    clean = spark.read.parquet(os.path.join(out, "clean")).count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert clean + quarantine.count() == t.shard_rows.count()
    assert quarantine.filter(F.size("reasons") == 0).count() == 0


def test_compaction_publish(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    out = os.path.join(tmp(), "compact")
    PF.run_compact_journal(J.scan_journal(t.crawl_journal), out)
    PF.run_compact_journal(J.scan_journal(t.crawl_journal), out)
    assert csv_io.read_versioned(spark, out).count() == J.compact_journal(J.scan_journal(t.crawl_journal)).count()


def test_station_csv_keeps_file_order(spark):
    out = os.path.join(tmp(), "stations")
    rows = spark.createDataFrame([("502", "BOBO"), ("x", "BAD ID"), ("64", "BODAHA  JUNCTION"), ("7", "Arivial Nagar")],
                                 "station_id string, station_name string")
    csv_io.publish_csv(rows.coalesce(1), out)
    got = [(r.station_id, r.station_name, r.station_pos)
           for r in csv_io.scan_stations_csv(spark, os.path.join(out, "*.csv")).orderBy("station_pos").collect()]
    assert got == [(502, "BOBO", 0), (64, "BODAHA  JUNCTION", 2), (7, "Arivial Nagar", 3)]


def test_station_positions_run_over_part_files(spark):
    out = os.path.join(tmp(), "stations")
    rows = spark.range(40).select(F.col("id").cast("string").alias("station_id"), F.lit("X").alias("station_name"))
    csv_io.publish_csv(rows.repartitionByRange(4, F.col("station_id").cast("int")), out)
    got = csv_io.scan_stations_csv(spark, os.path.join(out, "*.csv")).collect()
    assert len(got) == 40 and all(r.station_id == r.station_pos for r in got)


def test_quoted_newlines_and_wide_files(spark):
    out = os.path.join(tmp(), "wide")
    wide = [F.lit(str(i)).alias(f"extra_{i}") for i in range(80)]
    rows = spark.createDataFrame([("1", 'A\nB, "C"'), ("2", "\n\nD")], "station_id string, station_name string")
    csv_io.publish_csv(rows.coalesce(1).select(*wide, "station_id", "station_name"), out)
    got = csv_io.scan_stations_csv(spark, os.path.join(out, "*.csv")).orderBy("station_pos").collect()
    assert [(r.station_id, r.station_name) for r in got] == [(1, 'A\nB, "C"'), (2, "\n\nD")]


def test_appends_keep_their_order(spark):
    out = os.path.join(tmp(), "routes")
    for name in ("first", "second", "third"):
        row = spark.range(1).select(*[F.lit({"train_no": "7", "start_station_id": "1", "end_station_id": "2", "train_name": name}.get(c)).cast("string").alias(c) for c in schemas.ROUTE_COLUMNS])
        csv_io.append_rows(row, out)
    rows = csv_io.scan_route_csv(spark, os.path.join(out, "*", "*.csv"))
    assert [r.train_name for r in D.merge_routes(rows).collect()] == ["first"]
    assert [r.train_name for r in D.merge_routes(rows, keep="last").collect()] == ["third"]


def test_request_manifest(spark):
    from railyard.operators import planning as P

    pairs = spark.createDataFrame([(1, 2)], "start_id int, end_id int")
    r = P.request_manifest(pairs).first()
    assert r.params["searchCriteria.startStationID"] == "1" and r.params["lang"] == "en"
    assert r.url.endswith("searchCriteria.startStationID=1&searchCriteria.endStationID=2")
