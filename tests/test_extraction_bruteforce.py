"""Route extraction compared row by row with the plain-Python rules in ``bruteforce``."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard import jobs, schemas
from railyard.operators import extract as X
from railyard.operators import rule_changes as RC
from railyard.operators.outcomes import with_outcome
from railyard.sources import Tables
from tests import bruteforce as B
from tests.conftest import scale_dir

FIELDS = ["train_no", "available_classes", "train_ends_at", "train_ends_time", "your_station",
          "start_arrival_time", "start_departure_time", "dest_station", "dest_time", "end_arrival_time",
          "frequency", "train_name", "train_type", "price_1st_rs", "price_2nd_rs", "price_3rd_rs",
          "total_distance_km"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_text_matches_tokenizer(spark, scale):
    t = Tables(spark, scale_dir(scale))
    got = {r.response_id: r.text for r in X.page_text(t.route_responses).collect()}
    raw = t.route_responses.filter(F.col("body").isNotNull()).select("response_id", "body").collect()
    bad = [r.response_id for r in raw if got[r.response_id] != B.page_text(B.decode(bytes(r.body)))]
    assert not bad, f"{len(bad)} pages differ, e.g. {bad[:5]}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_bodies(spark, scale):
    t = Tables(spark, scale_dir(scale))
    got = {r.response_id: r.text for r in X.decode_bodies(t.route_responses).collect()}
    raw = t.route_responses.filter(F.col("body").isNotNull()).select("response_id", "body").collect()
    bad = [r.response_id for r in raw if got[r.response_id] != B.decode(bytes(r.body))]
    assert not bad, f"{len(bad)} bodies differ, e.g. {bad[:5]}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_project_routes_matches_rules(spark, scale):
    t = Tables(spark, scale_dir(scale))
    got = {
        (r.response_id, r.train_pos): r
        for r in X.project_routes(t.route_responses, t.station_list).collect()
    }
    names = {}
    for r in t.station_list.collect():
        if r.station_id not in names or r.station_pos > names[r.station_id][0]:
            names[r.station_id] = (r.station_pos, r.station_name)
    ok = with_outcome(t.route_responses).filter(F.col("parse") & F.col("body").isNotNull()).select(
        "response_id", "start_id", "body").collect()
    expected = {}
    for r in ok:
        text = B.page_text(B.decode(bytes(r.body)))
        f = B.fares(text)
        start = names.get(r.start_id, (None, None))[1]
        for row in B.routes(text, start):
            row.update(f)
            expected[(r.response_id, row["train_pos"])] = row
    assert set(got) == set(expected)
    bad = []
    for k, e in expected.items():
        g = got[k]
        for c in FIELDS:
            if g[c] != e[c]:
                bad.append((k, c, g[c], e[c]))
    assert not bad, f"{len(bad)} fields differ, e.g. {bad[:8]}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_fares_one_row_per_ok_response(spark, scale):
    t = Tables(spark, scale_dir(scale))
    ok = with_outcome(t.route_responses).filter(F.col("parse")).select("response_id", "body").collect()
    got = {r.response_id: r for r in jobs.page_fares(spark, scale_dir(scale)).collect()}
    assert set(got) == {r.response_id for r in ok}
    for r in ok:
        if r.body is None:
            assert got[r.response_id].total_distance_km is None
        else:
            f = B.fares(B.page_text(B.decode(bytes(r.body))))
            g = got[r.response_id]
            assert (g.price_1st_rs, g.price_2nd_rs, g.price_3rd_rs, g.total_distance_km) == (
                f["price_1st_rs"], f["price_2nd_rs"], f["price_3rd_rs"], f["total_distance_km"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_earlier_rules_and_what_they_read_differently(spark, scale):
    t = Tables(spark, scale_dir(scale))
    starts = {r.station_id: r.station_name for r in X.station_names(t.station_list).collect()}
    expected = {}
    for r in with_outcome(t.route_responses).filter("parse AND body IS NOT NULL").select("response_id", "start_id", "body").collect():
        text = B.page_text(B.decode(bytes(r.body)))
        name = starts.get(r.start_id)
        for old, new in zip(B.routes(text, name, earlier=True), B.routes(text, name)):
            old, new = old | B.fares(text, earlier=True), new | B.fares(text)
            expected[r.response_id, old["train_pos"]] = [old[c] for c in FIELDS] + [sorted(c for c in FIELDS if old[c] != new[c])]
    got = {(r.response_id, r.train_pos): [r[c] for c in FIELDS] + [r.changed_columns] for r in jobs.extraction_rule_changes(spark, scale_dir(scale)).collect()}
    assert set(got) == set(expected)
    bad = [(k, got[k], e) for k, e in expected.items() if got[k] != e]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
    assert any(e[-1] for e in expected.values())


def test_earlier_rules_on_a_page_with_two_trains(spark):
    page = (
        "Direct Trains A HALT 02 08:00:00 08:05:00 B TOWN 09:00:00 C CITY 10:00:00 Daily RIVER Train No: 0042 "
        "Available Classes: 2nd Class , 3rd Class Train ends at C CITY at 10:00:00 "
        "X FORT 11:00:00 11:05:00 Y BAY 12:00:00 Z BAY 13:00:00 Weekdays HILL Train No: 7 "
        "Ticket Prices 1st Class 1,200.00 2nd Class 3rd Class 90 Total Distance: 1,200 km"
    )
    rows = [(1, "u", 1, 2, 0, 200, False, False, None, 0.1, None, None, f"<p>{page}</p>".encode())]
    responses = spark.createDataFrame(rows, schemas.ROUTE_RESPONSES)
    stations = spark.createDataFrame([(1, "FORT", 0)], schemas.STATION_LIST)
    first, second = RC.extraction_rule_changes(responses, stations).orderBy("train_pos").collect()
    # The name with a digit word hides the first train's row from the earlier rules.
    assert (first.your_station, first.price_1st_rs, first.price_2nd_rs, first.price_3rd_rs, first.total_distance_km) == (None, 1.0, 3.0, 90.0, None)
    assert "your_station" in first.changed_columns and "train_no" not in first.changed_columns
    assert (second.your_station, second.dest_station, second.train_name) == ("X FORT", "Y BAY", "HILL")
    assert second.changed_columns == ["price_1st_rs", "total_distance_km", "your_station"]
    # Narrower windows and other phrases are parameters.
    narrow = RC.extraction_rule_changes(responses, stations, phrases=["Week"], head_chars=40, tail_chars=10).orderBy("train_pos").collect()
    assert narrow[0].available_classes is None and narrow[1].your_station is None
