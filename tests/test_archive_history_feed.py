"""The page archive, route versions and the timetable feed."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from railyard import jobs, schemas
from railyard.operators import feed, history, outcomes
from railyard.operators.stops import latest_stop_list
from railyard.sources import Tables, csv_io, shard_folders as SF
from tests.conftest import assert_matches_sql, rows_of_spark, scale_dir

ARCHIVED = "SELECT tier - 2 AS shard, response_id, url, start_id, end_id, code, fetched_at, body FROM route_responses WHERE tier BETWEEN 2 AND 5"


def tmp():
    return tempfile.mkdtemp(prefix="railyard-archive-")


# ------------------------------------------------------------ page archive


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_gives_back_what_was_stored(spark, scale):
    assert_matches_sql(jobs.scan_page_archive(spark, scale_dir(scale)), ARCHIVED, scale_dir(scale))
    some = jobs.scan_page_archive(spark, scale_dir(scale), [3, 1], "2026-04-01T00:00:00", "2026-05-01T00:00:00")
    chosen = f"{ARCHIVED} AND tier IN (3, 5) AND fetched_at BETWEEN '2026-04-01 00:00:00' AND '2026-05-01 00:00:00'"
    assert_matches_sql(some, chosen, scale_dir(scale))


def test_archive_opens_only_chosen_folders(spark):
    at = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
    rows = [(i, "u", 1, 2, tier, 404, True, False, None, 0.1, at, None, body) for i, (tier, body) in enumerate([(1, b"a"), (2, b"\x00\xff"), (2, None), (4, b""), (6, b"b")])]
    path = tmp()
    SF.write_page_archive(spark.createDataFrame(rows, schemas.ROUTE_RESPONSES), path)
    found = SF.scan_page_archive(spark, path)
    assert {(r.shard, r.response_id, r.code, r.fetched_at, r.body and bytes(r.body)) for r in found.collect()} == {(0, 1, 404, at, b"\x00\xff"), (0, 2, 404, at, None), (2, 3, 404, at, b"")}
    assert SF.scan_page_archive(spark, path, until=at).count() == 3 and SF.scan_page_archive(spark, path, since=at + dt.timedelta(microseconds=1)).count() == 0
    one = SF.scan_page_archive(spark, path, shards=[2, 3, 9])
    assert one.count() == 1 and all("/shard_2_of_4/" in f for f in one.inputFiles())
    assert SF.scan_page_archive(spark, path, shards=[1]).count() == 0


def test_archived_pages_serve_a_new_run(spark):
    """Pairs resolve alike whether the earlier run's pages come from the table or from its archive."""
    t = Tables(spark, scale_dir("sf0.01"))
    path = tmp()
    SF.write_page_archive(t.route_responses, path)
    mixed = t.route_responses.where("tier < 2").unionByName(SF.as_responses(SF.scan_page_archive(spark, path)))
    whole, again = (outcomes.resolve_responses(r, jobs.AS_OF, 14, False) for r in (t.route_responses, mixed))
    assert rows_of_spark(whole, whole.columns) == rows_of_spark(again, whole.columns)


def test_shard_folders_hold_route_files(spark):
    rows = Tables(spark, scale_dir("sf0.001")).shard_rows.select(*schemas.ROUTE_COLUMNS)
    path = tmp()
    for _ in range(2):
        SF.write_by_shard(rows.withColumn("shard", F.col("start_station_id") % 3), path, 5)
    back = csv_io.scan_route_csv(spark, f"{path}/shard_*_of_5/*.csv")
    assert rows_of_spark(back, schemas.ROUTE_COLUMNS) == rows_of_spark(rows.unionAll(rows), schemas.ROUTE_COLUMNS)
    assert back.where(~F.col("file_path").contains(F.concat(F.lit("shard_"), F.col("start_station_id") % 3, F.lit("_of_5/")))).count() == 0
    with pytest.raises(Exception, match="shard is not from 0 to 1"):
        SF.write_by_shard(rows.withColumn("shard", F.lit(2)), path, 2)


# ------------------------------------------------------------ route history


@pytest.mark.parametrize("lines", [10_000, 3])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql(spark, monkeypatch, scale, lines):
    monkeypatch.setattr(history, "LINES_PER_BUCKET", lines)
    assert_matches_sql(jobs.route_history(spark, scale_dir(scale)), history.ROUTE_HISTORY_SQL, scale_dir(scale))


def test_values_that_return_make_a_new_version(spark, monkeypatch):
    monkeypatch.setattr(history, "LINES_PER_BUCKET", 2)
    lines = [
        ("d/shard_0_of_16/a.csv", 1, "7", "10:00:00", None), ("d/shard_0_of_16/a.csv", 2, "07", "10:00:00", "MIXED"), ("d/shard_0_of_16/a.csv", 3, "7", "11:00:00", None),
        ("d/shard_3_of_4/z.csv", 1, "7", "09:00:00", None), ("d/shard_3_of_4/z.csv", 9, "7", "10:00:00", None), ("d/other.csv", 1, "7", "09:00:00", None),
        ("d/shard_0_of_16/b.csv", 1, "7", "10:00:00", None),
    ]
    rows = [dict.fromkeys(schemas.SHARD_ROWS.names) | dict(file_path=f, line_no=n, train_no=t, dest_time=d, train_type=k, start_station_id=1, end_station_id=2) for f, n, t, d, k in lines]
    found = history.route_history(spark.createDataFrame(rows, schemas.SHARD_ROWS))
    seen = [(r.version, r.dest_time, r.n_rows, r.is_current, r.train_no, r.file_path[2:], r.line_no) for r in found.orderBy("version").collect()]
    assert seen == [
        (1, "09:00:00", 2, False, "7", "shard_3_of_4/z.csv", 1), (2, "10:00:00", 3, False, "07", "shard_0_of_16/a.csv", 2),
        (3, "11:00:00", 1, False, "7", "shard_0_of_16/a.csv", 3), (4, "10:00:00", 1, True, "7", "shard_0_of_16/b.csv", 1),
    ]
    path = tmp()
    csv_io.publish_csv(history.current_routes(found), path)
    assert [r.dest_time for r in csv_io.scan_route_csv(spark, f"{path}/*.csv").collect()] == ["10:00:00"]
    with pytest.raises(FileNotFoundError):
        history.route_history(spark.createDataFrame([], schemas.SHARD_ROWS))


# ------------------------------------------------------------ timetable feed


def since_first_day(stops):
    """Adds whole days to each clock time until it does not precede the one before."""
    last, out = 0, []
    for seq, station, *clocks in stops:
        times = []
        for c in clocks:
            h, m, s = map(int, c.split(":"))
            while h * 3600 + m * 60 + s < last:
                h += 24
            last = h * 3600 + m * 60 + s
            times.append(f"{h:02d}:{m:02d}:{s:02d}")
        out.append((seq, station, *times))
    return out


def valid(c):
    try:
        return c if c and len(c) == 8 and dt.time.fromisoformat(c) and c[2] == c[5] == ":" else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_times_follow_the_stop_lists(spark, scale):
    base = scale_dir(scale)
    ids = {r.station: r.station_id for r in jobs.resolve_stop_stations(spark, base).collect()}
    expected = set()
    for train in jobs.latest_stop_list(spark, base).collect():
        stops = [(s.stop_seq, ids[s.station], valid(s.arrival) or valid(s.departure), valid(s.departure) or valid(s.arrival)) for s in train.stops]
        stops = [s for s in stops if s[1] is not None and s[2]]
        if train.train_no is not None and len(stops) > 1:
            expected |= {(train.train_no, *s) for s in since_first_day(stops)}
    assert {tuple(r) for r in jobs.timetable_feed(spark, base).collect()} == expected and expected


def test_feed_tables_are_linked(spark):
    def stop(seq, arrival, departure, station):
        return (seq, arrival, departure, station)

    lists = [
        ("0042", 1, dt.datetime(2026, 5, 1), [stop(0, "", "22:00:00", "Fort"), stop(1, "23:50:00", "00:10:00", "straße"), stop(2, "x", "", "Fort"), stop(3, "00:05:00", None, "FORT"), stop(4, "01:00:00", "", "Nowhere"), stop(5, "01:00:00", "", "Twin")]),
        ("7", 2, dt.datetime(2026, 5, 2), [stop(0, "", "10:00:00", "Fort")]), (None, 3, dt.datetime(2026, 5, 2), [stop(0, "", "10:00:00", "Fort"), stop(1, "11:00:00", "", "Fort")]),
    ]
    latest = spark.createDataFrame(lists, "train_no string, page_id long, fetched_at timestamp, stops array<struct<stop_seq:int,arrival:string,departure:string,station:string>>")
    stations = spark.createDataFrame([(1, "FORT", 0), (2, "STRASSE", 1), (3, "TWIN", 2), (4, "TWIN", 3)], schemas.STATION_LIST)
    merged = spark.createDataFrame([("42", "Weekdays"), ("00042", "Sunday"), ("7", "Daily")], "train_no string, frequency string")
    tables = {name: [tuple(r) for r in t.collect()] for name, t in feed.timetable_feed(latest, stations, merged, "2026-07-01T00:00:00").items()}
    assert sorted(tables["stop_times"]) == [("0042", 0, 1, "22:00:00", "22:00:00"), ("0042", 1, 2, "23:50:00", "24:10:00"), ("0042", 3, 1, "48:05:00", "48:05:00")]
    assert sorted(tables["stops"]) == [(1, "FORT", None, None), (2, "STRASSE", None, None)]
    assert tables["trips"] == [("0042", "0042", "0042")]
    assert tables["calendar"] == [("0042", 1, 1, 1, 1, 1, 0, 1, 0, "20260501", "20260701")]
    assert sorted(tables["unused_stops"]) == [("0042", 2, "Fort", "no valid time"), ("0042", 4, "Nowhere", "unknown station"), ("0042", 5, "Twin", "ambiguous station"), ("7", 0, "Fort", "only stop of its train")]
