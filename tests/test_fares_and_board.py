"""Fare changes and the board of stop times, against plain-Python compositions of simpler jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from railyard import jobs
from tests.conftest import scale_dir

CLASSES = {"1st": "price_1st_rs", "2nd": "price_2nd_rs", "3rd": "price_3rd_rs"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fare_changes(spark, scale):
    folder = scale_dir(scale)
    responses = spark.read.parquet(f"{folder}/route_responses.parquet").select("response_id", "start_id", "end_id", "fetched_at").distinct()
    captures = {r.response_id: r for r in responses.collect()}
    shown = defaultdict(set)
    for r in jobs.page_fares(spark, folder).collect():
        c = captures[r.response_id]
        for name, column in CLASSES.items():
            if r[column] is not None:
                shown[c.start_id, c.end_id, name].add((c.fetched_at, r.response_id, r[column]))
    expected = set()
    for key, fares in shown.items():
        fares = sorted(fares)
        for (_, before_id, before), (at, after_id, after) in zip(fares, fares[1:]):
            if before != after:
                expected.add((*key, at.date(), before, after, before_id, after_id))
    found = jobs.fare_changes(spark, folder)
    assert found.columns == ["start_id", "end_id", "class", "change_date", "fare_before", "fare_after", "prev_response_id", "response_id"]
    rows = [tuple(r) for r in found.collect()]
    assert Counter(rows) == Counter(expected)
    assert all(isinstance(r[3], dt.date) for r in rows)
    assert rows or scale == "odd"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stop_times_board(spark, scale):
    folder = scale_dir(scale)
    ids = {r.station: r.station_id for r in jobs.resolve_stop_stations(spark, folder).collect()}
    expected = Counter(
        (ids[s.station], s.station, r.train_no, s.stop_seq, s.arrival, s.departure)
        for r in jobs.latest_stop_list(spark, folder).collect() if r.train_no is not None for s in r.stops
    )
    assert Counter(tuple(r) for r in jobs.stop_times_board(spark, folder).collect()) == expected
    assert expected
