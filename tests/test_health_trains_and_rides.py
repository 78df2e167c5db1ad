"""Outages, extraction health, resharding, train entries, the line map and missing rides."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from railyard import jobs, schemas
from railyard.operators import dedup, health, journal, outages, planning, reshard, rides, trains
from railyard.sources import Tables
from tests.conftest import assert_matches_sql, rows_of_spark, scale_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", [
    (jobs.site_outages, outages.SITE_OUTAGES_SQL), (jobs.train_directory, trains.TRAIN_DIRECTORY_SQL),
    (jobs.stops_from_routes, trains.STOPS_FROM_ROUTES_SQL), (jobs.reshard_crawl, reshard.RESHARD_CRAWL_SQL),
])
def test_jobs_match_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, scale_dir(scale)), sql, scale_dir(scale))


def test_outages_cross_hours_and_may_be_open(spark):
    codes = [200, 500, None, 429, 500, 200, 500, 500, 200, 429, 500, 503]
    t0 = dt.datetime(2026, 3, 2, 10, 30, tzinfo=dt.timezone.utc)
    rows = [(i, 1, i % 2, 0, c, False, False, t0 + dt.timedelta(minutes=20 * i)) for i, c in enumerate(codes)]
    responses = spark.createDataFrame(rows, "response_id long, start_id int, end_id int, tier int, code int, from_cache boolean, timed_out boolean, fetched_at timestamp")
    found = {r.first_response_id: r for r in outages.site_outages(responses).collect()}
    assert set(found) == {1, 9}
    assert (found[1].attempts, found[1].http, found[1].errors, found[1].throttled, found[1].pairs) == (4, 3, 1, 1, 2)
    assert found[1].ended_at is not None and found[9].ended_at is None
    assert outages.site_outages(responses.limit(0)).count() == 0


def test_trip_past_midnight_starts_after_the_longest_break(spark):
    rows = [(1, 2, "07", None, "22:00:00", "23:30:00"), (2, 3, "7", "23:30:00", "23:40:00", "00:50:00"), (3, 3, "7", None, "25:00:00", None)]
    merged = spark.createDataFrame(rows, "start_station_id int, end_station_id int, train_no string, start_arrival_time string, start_departure_time string, dest_time string")
    got = sorted(tuple(r)[1:] for r in trains.stops_from_routes(merged).collect())
    assert got == [(0, 1, None, "22:00:00", 1), (1, 2, "23:30:00", "23:40:00", 2), (2, 3, "00:50:00", None, 2)]


def test_resharded_crawl_merges_and_resumes_as_before(spark, tmp_path):
    base = scale_dir("sf0.001")
    t = Tables(spark, base)
    jobs.reshard_crawl(spark, base, shards=3, path=str(tmp_path))

    def moved(folder, file):
        files = spark.read.option("pathGlobFilter", "*.parquet").parquet(*[str(p) for p in (tmp_path / folder).iterdir()])
        return files.withColumn(file, F.concat(F.lit("shard_"), "shard", F.lit("_of_3/rows.csv"))).withColumn("line_no", F.col("new_line"))

    known = t.shard_rows.join(planning.number_pairs(t.station_list), (F.col("start_station_id") == F.col("start_id")) & (F.col("end_station_id") == F.col("end_id")), "left_semi")
    expected = dedup.merge_routes(known)
    assert rows_of_spark(dedup.merge_routes(moved("routes", "file_path")), schemas.ROUTE_COLUMNS) == rows_of_spark(expected, schemas.ROUTE_COLUMNS)
    plans = [planning.plan_requests(t.station_list, journal.scan_journal(j), 1, 0, "2026-06-20T00:00:00") for j in (t.crawl_journal, moved("journal", "journal_file"))]
    assert rows_of_spark(plans[0], ["start_id", "end_id"]) == rows_of_spark(plans[1], ["start_id", "end_id"])
    n_unplaced = spark.read.parquet(str(tmp_path / "unplaced" / "routes")).count()
    assert n_unplaced == t.shard_rows.count() - known.count()


@pytest.mark.parametrize("scale", SCALES)
def test_extraction_health_matches_counting(spark, scale):
    base = scale_dir(scale)
    responses = Tables(spark, base).route_responses
    ok = jobs.classify_outcomes(spark, base).where("parse").select("response_id").distinct()
    day = {}
    totals, filled = collections.Counter(), collections.Counter()
    for r in responses.where("body IS NOT NULL").join(ok, "response_id", "left_semi").select("response_id", "fetched_at").collect():
        day[r.response_id] = r.fetched_at and r.fetched_at.date()
        totals[day[r.response_id], "train_no"] += 1
    for r in jobs.project_routes(spark, base).collect():
        d = day[r.response_id]
        filled[d, "train_no"] += r.train_pos == 0
        for c in health.PAGE_FIELDS:
            totals[d, c] += 1
            filled[d, c] += r[c] is not None
    got = {(r.day, r.field): r for r in jobs.extraction_health(spark, base).collect()}
    assert set(got) == {(d, f) for d in set(day.values()) for f in ["train_no", *health.PAGE_FIELDS]} and len(health.PAGE_FIELDS) == 16
    for (d, f), r in got.items():
        assert (r.total, r.filled) == (totals[d, f], filled[d, f])
        week = [(d - dt.timedelta(days=i), f) for i in range(1, 8)] if d else []
        usual = sum(filled[w] for w in week) / n if (n := sum(totals[w] for w in week)) else None
        assert d is None or r.usual_share == usual
        assert d is None or r.alarm == (r.share is not None and usual is not None and usual - r.share > 0.1)


def listed(spark, base):
    """Each named train's latest list as (seq, station id, arrival, departure)."""
    ids = {r.station: r.station_id for r in jobs.resolve_stop_stations(spark, base).collect()}
    return {r.train_no: [(s.stop_seq, ids.get(s.station), s.arrival, s.departure) for s in r.stops] for r in jobs.latest_stop_list(spark, base).collect() if r.train_no is not None}


@pytest.mark.parametrize("scale", SCALES)
def test_line_map_matches_all_pairs_of_stops(spark, scale):
    base = scale_dir(scale)
    links, shortcuts = collections.defaultdict(set), set()
    for train, stops in listed(spark, base).items():
        at = [s[1] for s in stops]
        for i, x in enumerate(at):
            for j in range(i + 1, len(at)):
                y = at[j]
                if x is None or y is None or x == y:
                    continue
                if j == i + 1:
                    links[min(x, y), max(x, y)].add(train)
                elif x not in at[i + 1:j] and y not in at[i + 1:j]:
                    shortcuts.add((min(x, y), max(x, y)))
    km, minutes = {}, {}
    for r in jobs.merge_routes(spark, base).where("total_distance_km > 0").collect():
        if r.start_station_id is not None and r.end_station_id is not None:
            k = tuple(sorted((r.start_station_id, r.end_station_id)))
            km[k] = min(km.get(k, r.total_distance_km), r.total_distance_km)
    for r in jobs.train_segments(spark, base).where("train_no IS NOT NULL AND from_id <> to_id AND minutes IS NOT NULL").collect():
        k = tuple(sorted((r.from_id, r.to_id)))
        minutes[k] = min(minutes.get(k, r.minutes), r.minutes)
    expected = {(*k, len(v), minutes.get(k), km.get(k)) for k, v in links.items() if k not in shortcuts}
    assert {tuple(r) for r in jobs.line_map(spark, base).collect()} == expected


def test_fast_trains_make_no_neighbours(spark):
    lists = spark.createDataFrame([("1", [1, 2, 3]), ("2", [1, 3]), ("3", [4, 5, 4, 6]), ("4", [5, None, 6])], "train_no string, ids array<int>")
    lists = lists.select("train_no", F.transform("ids", lambda i: F.struct(i.alias("station_id"))).alias("calls"))
    segments = spark.createDataFrame([("1", 1, 2, 5), ("1", 2, 3, 6), ("2", 1, 3, 9), ("3", 4, 5, 1), ("3", 5, 4, 2), ("3", 4, 6, 3)], "train_no string, from_id int, to_id int, minutes int")
    merged = spark.createDataFrame([(3, 2, 8.5), (2, 3, 8.0), (2, 3, 0.0)], "start_station_id int, end_station_id int, total_distance_km double")
    assert sorted(tuple(r) for r in rides.line_map(lists, segments, merged).collect()) == [(1, 2, 1, 5, None), (2, 3, 1, 6, 8.0), (4, 5, 1, 1, None), (4, 6, 1, 3, None)]


@pytest.mark.parametrize("scale", SCALES)
def test_missing_routes_match_all_rides(spark, scale):
    base = scale_dir(scale)

    def key(no):
        return no and (no.lstrip("0") or no and "0")

    t = Tables(spark, base)
    known = {(key(r.train_no), r.start_station_id, r.end_station_id) for r in t.shard_rows.collect()}
    ok = {r.response_id: r.parse for r in jobs.classify_outcomes(spark, base).collect()}
    mentioned = collections.defaultdict(set)
    for r in jobs.train_mentions(spark, base).collect():
        mentioned[r.response_id].add(key(r.train_no))
    tried, answered, shown = set(), set(), set()
    for r in t.route_responses.where("fetched_at IS NOT NULL").select("response_id", "start_id", "end_id").collect():
        tried.add((r.start_id, r.end_id))
        if ok[r.response_id]:
            answered.add((r.start_id, r.end_id))
        shown |= {(k, r.start_id, r.end_id) for k in mentioned[r.response_id]}
    expected = {}
    for train, stops in listed(spark, base).items():
        for i, a in enumerate(stops):
            for b in stops[i + 1:]:
                ride = (key(train), a[1], b[1])
                if None in ride or a[1] == b[1] or ride in known:
                    continue
                reason = "never_tried" if ride[1:] not in tried else "failed" if ride[1:] not in answered else "lost" if ride in shown else "not_shown"
                expected.setdefault((train, a[1], b[1]), (a[3], b[2], reason))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.missing_routes(spark, base).collect()} == expected
