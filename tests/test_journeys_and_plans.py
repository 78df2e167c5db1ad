"""Journeys with a change, route times against stop lists, and what to crawl next."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from railyard import jobs, schemas
from railyard.operators import connections, planning, stops
from railyard.operators.journal import scan_journal
from railyard.sources import Tables
from tests import bruteforce as B
from tests.conftest import assert_matches_sql, rows_of_spark, scale_dir

UTC_END = dt.datetime(2026, 7, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_journeys_match_all_pairs_of_trains(spark, scale):
    assert_matches_sql(jobs.one_change_journeys(spark, scale_dir(scale)), connections.ONE_CHANGE_JOURNEYS_SQL, scale_dir(scale))


def test_journeys_ties_and_same_train(spark):
    legs = [
        (1, 5, "9", "08:00:00", "09:00:00"), (5, 2, "09", "09:00:00", "10:00:00"),  # one train, so no change
        (5, 2, "8", "09:30:00", "10:00:00"), (1, 4, "7", "08:00:00", "09:00:00"), (4, 2, "61", "09:10:00", "10:00:00"),
        (4, 2, "6", "09:20:00", "10:00:00"), (1, 4, "70", "08:00:00", "09:00:00"), (2, 3, "5", "09:59:00", "00:30:00"), (2, 1, "5", None, "10:00:00"),
    ]
    merged = spark.createDataFrame(legs, "start_station_id int, end_station_id int, train_no string, start_departure_time string, dest_time string")
    found = {(r.start_id, r.end_id): tuple(r)[2:] for r in connections.one_change_journeys(merged).collect()}
    assert found[1, 2] == (4, "7", "6", "08:00:00", "10:00:00", 20, 120)
    assert found[5, 3] == (2, "8", "5", "09:30:00", "00:30:00", 1439, 30 + 1439 + 871)
    assert (2, 1) not in found and all(s != e for s, e in found)


def rides(row, listed):
    """All pairs of stops in which the train goes from the row's start to its end."""
    return [(a, b) for a in listed for b in listed if a[0] < b[0] and a[1] == row.start_station_id and b[1] == row.end_station_id]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_route_times_match_stop_lists(spark, scale):
    base = scale_dir(scale)
    ids = {r.station: r.station_id for r in jobs.resolve_stop_stations(spark, base).collect()}
    lists = {r.train_no: [(s.stop_seq, ids[s.station], s.arrival, s.departure) for s in r.stops] for r in jobs.latest_stop_list(spark, base).collect()}
    expected = {}
    for r in jobs.merge_routes(spark, base).collect():
        found = rides(r, lists.get(r.train_no, []))
        same = [(a, b) for a, b in found if a[3] == r.start_departure_time and b[2] == r.dest_time]
        status = "no_list" if r.train_no not in lists else "no_ride" if not found else "no_time" if r.start_departure_time is None or r.dest_time is None else "agrees" if same else "differs"
        first = sorted(found, key=lambda ride: (ride[0][0], ride[1][0]))
        a, b = (same if status == "agrees" else first or [((None,) * 4,) * 2])[0]
        expected[r.start_station_id, r.end_station_id, r.train_no] = (status, a[3], b[2])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.check_route_times(spark, base).collect()}
    assert got == expected


def test_route_times_of_a_train_that_calls_twice(spark):
    listed = [(0, "", "08:00:00", "A"), (1, "09:00:00", "09:05:00", "B"), (2, "10:00:00", "10:05:00", "A"), (3, "11:00:00", "", "B")]
    latest = spark.createDataFrame([("1", listed)], "train_no string, stops array<struct<stop_seq:int,arrival:string,departure:string,station:string>>")
    stations = spark.createDataFrame([(1, "A", 0), (2, "B", 1)], schemas.STATION_LIST)
    rows = [(1, 2, "1", "10:05:00", "11:00:00"), (1, 2, "1", "10:05:00", "09:00:00"), (2, 1, "1", None, "10:00:00"), (2, 2, "1", "x", "y"), (3, 1, "1", "x", "y"), (1, 2, "01", "x", "y")]
    merged = spark.createDataFrame(rows, "start_station_id int, end_station_id int, train_no string, start_departure_time string, dest_time string")
    found = [tuple(r)[3:] for r in stops.check_route_times(merged.coalesce(1), latest, stations).collect()]
    assert sorted(found, key=str) == sorted([
        ("agrees", "10:05:00", "11:00:00"), ("differs", "08:00:00", "09:00:00"), ("no_time", "09:05:00", "10:00:00"),
        ("differs", "09:05:00", "11:00:00"), ("no_ride", None, None), ("no_list", None, None)], key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_followup_matches_sql(spark, scale):
    assert_matches_sql(jobs.plan_followup(spark, scale_dir(scale)), planning.PLAN_FOLLOWUP_SQL, scale_dir(scale))


def test_followup_with_every_source_done_is_the_plain_plan(spark):
    t = Tables(spark, scale_dir("sf0.01"))
    sources = [r.source for r in t.crawl_journal.select("source").distinct().collect()]
    found = jobs.plan_followup(spark, scale_dir("sf0.01"), done_sources=sources)
    plain = jobs.plan_requests(spark, scale_dir("sf0.01"))
    assert rows_of_spark(found, ["pair_idx", "start_id", "end_id", "url"]) == rows_of_spark(plain, ["pair_idx", "start_id", "end_id", "url"])
    assert planning.plan_followup(t.station_list, scan_journal(None, spark), jobs.AS_OF).where("failures = 0 AND last_done_ts IS NULL").count() == jobs.station_pairs(spark, scale_dir("sf0.01")).count()
