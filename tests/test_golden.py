"""Worked cases with small hand-made inputs and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railyard import schemas
from railyard.functions import htmltree
from railyard.operators import dedup as D
from railyard.operators import extract as X
from railyard.operators import journal as J
from railyard.operators import planning as P
from railyard.operators import stations as ST
from railyard.operators import stops as S
from railyard.plans import routes as R

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 1, 12, 0, 0, tzinfo=UTC)

# An invented result page with two trains laid out as a table of row and marker lines.
TWO_TRAINS = """
<h3>Direct Trains:</h3>
<table>
<tr><td>ALPHA</td><td>05:00:00</td><td>05:05:00</td><td>BETA 07:00:00</td><td>GAMMA 08:00:00</td>
    <td>Daily</td><td>Morning Star</td><td>EXPRESS TRAIN</td></tr>
<tr><td>Train No:&nbsp;1001</td><td>Available Classes: <b>2nd Class</b>, 3rd Class</td>
    <td>Train ends at GAMMA at 08:00:00</td></tr>
<tr><td>ALPHA</td><td>09:00:00</td><td>09:02:00</td><td>BETA 11:30:00</td><td>BETA 11:30:00</td>
    <td>monday to friday</td><td>-</td><td>LOCAL TRAINS</td></tr>
<tr><td>Train No: 1002</td><td>Available Classes: 3rd Class</td><td>Train ends at BETA at 11:30:00</td></tr>
</table>
<h3>Ticket Prices</h3><p>2nd Class 250.00</p><p>3rd Class 120.00</p><p>Total Distance: 98.5 km</p>
"""


def responses(spark, pages):
    """pages: list of (response_id, start_id, end_id, html, extra dict)."""
    rows = []
    for rid, s, e, html, extra in pages:
        row = dict(response_id=rid, url=f"https://example.test/s?a={s}&b={e}", start_id=s, end_id=e, tier=0,
                   code=200, from_cache=False, timed_out=False, error=None, elapsed=1.0,
                   fetched_at=T0, content_type="text/html", body=html.encode("utf-8") if html is not None else None)
        row.update(extra)
        rows.append(row)
    return spark.createDataFrame(rows, schemas.ROUTE_RESPONSES)


def stations(spark, names):
    return spark.createDataFrame([(i, n, p) for p, (i, n) in enumerate(names)], schemas.STATION_LIST)


def test_two_train_page(spark):
    r = responses(spark, [(1, 1, 2, TWO_TRAINS, {})])
    st = stations(spark, [(1, "ALPHA"), (2, "BETA")])
    rows = {x.train_no: x for x in X.project_routes(r, st).collect()}
    a, b = rows["1001"], rows["1002"]
    assert (a.your_station, a.dest_station, a.start_arrival_time, a.start_departure_time) == ("ALPHA", "BETA", "05:00:00", "05:05:00")
    assert (a.dest_time, a.end_arrival_time, a.frequency, a.train_type, a.train_name) == ("07:00:00", "08:00:00", "Daily", "EXPRESS TRAIN", "Morning Star")
    assert (a.available_classes, a.train_ends_at, a.train_ends_time) == ("2nd Class, 3rd Class", "GAMMA", "08:00:00")
    assert (b.start_arrival_time, b.start_departure_time, b.dest_time, b.end_arrival_time) == ("09:00:00", "09:02:00", "11:30:00", "11:30:00")
    assert (b.frequency, b.train_type, b.train_name, b.available_classes) == ("Monday to Friday", "LOCAL TRAINS", None, "3rd Class")
    assert (b.train_ends_at, b.train_ends_time) == ("BETA", "11:30:00")
    for x in (a, b):
        assert (x.price_1st_rs, x.price_2nd_rs, x.price_3rd_rs, x.total_distance_km) == (None, 250.0, 120.0, 98.5)
        assert (x.start_station_name, x.end_station_name) == ("ALPHA", "BETA")


def _one(spark, html, start="ALPHA"):
    r = responses(spark, [(1, 1, 2, html, {})])
    st = stations(spark, [(1, start), (2, "BETA")])
    return X.route_mentions(r, st).orderBy("train_pos").collect()


def test_edge_rows(spark):
    assert _one(spark, "<p>Direct Trains: nothing today</p>") == []
    only_marker = _one(spark, "<p>Train No: 7</p>")
    assert len(only_marker) == 1 and only_marker[0].your_station is None and only_marker[0].start_arrival_time is None
    header = _one(spark, "<p>Name Type ALPHA 05:00:00 05:01:00 BETA 06:00:00 GAMMA 07:00:00 Daily X</p><p>Train No: 1</p>")
    assert header[0].your_station == "ALPHA"
    halt = _one(spark, "<p>HALT 01 05:00:00 05:01:00 BETA 06:00:00 GAMMA 07:00:00 Daily X</p><p>Train No: 1</p>", start="HALT 01")
    assert (halt[0].your_station, halt[0].start_arrival_time) == ("HALT 01", "05:00:00")
    sundays = _one(spark, "<p>A 05:00:00 05:01:00 B 06:00:00 C 07:00:00 Sundays</p><p>Train No: 1</p>")
    assert (sundays[0].frequency, sundays[0].train_name) == ("Sunday", "s")
    typed = _one(spark, "<p>A 05:00:00 05:01:00 B 06:00:00 C 07:00:00 Daily Intercity Star EXPRESS TRAIN</p><p>Train No: 1</p>")
    assert (typed[0].train_type, typed[0].frequency, typed[0].train_name) == ("Intercity", "Daily", "Star")
    coast = _one(spark, "<p>A 05:00:00 05:01:00 B 06:00:00 C 07:00:00 Saturday and Sunday Coast -</p><p>Train No: 1</p>")
    assert (coast[0].frequency, coast[0].train_name) == ("Saturday and Sunday", "Coast")


def test_fares(spark):
    thousands = _one(spark, "<p>Train No: 1</p><h3>Ticket Prices</h3><p>1st Class 1,200.00</p><p>Total Distance: 1,234.5 km</p>")
    assert (thousands[0].price_1st_rs, thousands[0].total_distance_km) == (1200.0, 1234.5)
    upper = _one(spark, "<p>Train No: 1</p><h3>TICKET PRICES</h3><p>1st Class 100</p><p>Total Distance: 12 km</p>")
    assert (upper[0].price_1st_rs, upper[0].total_distance_km) == (None, 12.0)
    listed = _one(spark, "<p>Train No: 1 Available Classes: 2nd Class 3rd Class Train ends at B at 01:00:00</p>"
                         "<h3>Ticket Prices</h3><p>2nd Class 50</p>")
    assert listed[0].price_2nd_rs == 50.0


def test_no_borrowing_from_next_train(spark):
    rows = _one(spark, "<p>Train No: 1</p><p>Train No: 2 Available Classes: 3rd Class Train ends at B at 01:00:00</p>")
    assert rows[0].available_classes is None and rows[0].train_ends_at is None
    assert rows[1].available_classes == "3rd Class"


def test_leading_zero_trains_keep_first(spark):
    page = "<p>Train No: 0042</p><p>Train No: 42</p><p>Train No: 43</p>"
    r = responses(spark, [(1, 1, 2, page, {})])
    st = stations(spark, [(1, "ALPHA"), (2, "BETA")])
    journal = J.scan_journal(None, spark)
    run = R.route_run(r, st, journal, shards=1, shard_index=0, as_of="2026-06-01T00:00:00")
    got = sorted(x.train_no for x in R.build_routes(run).collect())
    assert got == ["0042", "43"]
    counts = R.rows_per_pair(run).collect()
    assert [(c.n_rows, c.n_mentions) for c in counts] == [(2, 3)]


def test_shard_membership(spark):
    st = stations(spark, [(1, "A"), (2, "B"), (3, "C")])
    got = {(r.start_id, r.end_id): (r.pair_idx, r.shard) for r in P.assign_shards(st, 2).collect()}
    assert {k for k, v in got.items() if v[1] == 0} == {(1, 2), (2, 1), (3, 1)}
    assert {k for k, v in got.items() if v[1] == 1} == {(1, 3), (2, 3), (3, 2)}
    assert sorted(v[0] for v in got.values()) == list(range(6))
    with pytest.raises(ValueError):
        P.assign_shards(st, 2, 2)
    with pytest.raises(ValueError):
        P.plan_requests(st, J.scan_journal(None, spark), 2, -1, "2026-06-01T00:00:00")


def test_resume_boundary(spark):
    st = stations(spark, [(1, "A"), (2, "B"), (3, "C")])
    journal = spark.createDataFrame([
        ("j.csv", 1, "2026-05-25T00:00:00", 1, 2, 0, "net"),         # exactly 7 days old: due
        ("j.csv", 2, "2026-05-31T00:00:00", 1, 3, 0, "timeout"),     # a failure yesterday: skipped
        ("j.csv", 3, "2026-07-31T00:00:00", 2, 1, 0, "net"),         # in the future: recent
        ("j.csv", 4, "nan", 2, 3, 0, "net"),                         # no time: due
        ("j.csv", 5, "2026-02-30T00:00:00", 3, 1, None, "net"),      # impossible date: due
    ], schemas.CRAWL_JOURNAL)
    due = {(r.start_id, r.end_id) for r in P.plan_requests(st, J.scan_journal(journal), 1, 0, "2026-06-01T00:00:00").collect()}
    assert due == {(1, 2), (2, 3), (3, 1), (3, 2)}


def test_merge_precedence(spark):
    cols = ["file_path", "line_no"] + schemas.ROUTE_COLUMNS
    def row(path, line, train, dest):
        r = dict.fromkeys(cols)
        r.update(file_path=path, line_no=line, start_station_id=1, end_station_id=2, train_no=train, dest_station=dest)
        return r
    rows = spark.createDataFrame([
        row("d/shard_2_of_16/r.csv", 1, "42", "two"),
        row("d/shard_10_of_16/r.csv", 5, "0042", "ten"),
        row("d/shard_1_of_16/r.csv", 1, "42", "one"),
        row("d/shard_10_of_16/r.csv", 9, "42", "ten-later"),
    ], schemas.SHARD_ROWS)
    merged = D.merge_routes(rows).collect()
    assert [(m.train_no, m.dest_station) for m in merged] == [("0042", "ten")]
    ranks = {(r.file_path, r.line_no): r.ingest_rank for r in D.union_shards(rows).collect()}
    assert ranks[("d/shard_10_of_16/r.csv", 5)] == 1 and ranks[("d/shard_2_of_16/r.csv", 1)] == 4
    assert D.merge_summary(rows).first().asDict() == {"n_files": 3, "n_input_rows": 4, "n_rows": 1}
    with pytest.raises(Exception):
        D.merge_summary(rows, "nothing/*.csv").collect()
    with pytest.raises(FileNotFoundError):
        D.merge_routes(rows, "nothing/*.csv")


def test_options(spark):
    # An invented search form with dirty options, a commented-out select and a script holding tag text.
    form = ('<script>if(a<b){x="<select>"}</script><!-- <select id="startStation"> --><select id="startStation">'
            '<option value="-1">--- Select ---</option><option value=""></option><option value="x">X</option>'
            '<option value=" 7 ">  SEVEN  STARS </option><option value="8">   </option><option value="9">A &amp; B'
            '<option value="9">A &amp; B</option></select>')
    forms = spark.createDataFrame([(1, "u", T0, form)], schemas.FORM_CAPTURES)
    opts = ST.select_options(forms).orderBy("option_pos").collect()
    assert [(o.value, o.label) for o in opts] == [
        ("-1", "--- Select ---"), ("", ""), ("x", "X"), (" 7 ", "  SEVEN  STARS "), ("8", "   "),
        ("9", "A & B"), ("9", "A & B")]
    clean = ST.clean_station_options(ST.select_options(forms)).orderBy("option_pos").collect()
    assert [(c.station_id, c.station_name) for c in clean] == [(7, "SEVEN  STARS"), (9, "A & B"), (9, "A & B")]
    built = ST.build_stations(forms).orderBy("station_pos").collect()
    assert [(b.station_id, b.station_name, b.station_pos) for b in built] == [(9, "A & B", 0), (7, "SEVEN  STARS", 1)]


def test_stop_rows_and_latest_capture(spark):
    def page(rows):
        body = "".join(rows)
        return f"<table><tr><th>Arrival Time</th><th>Departure Time</th><th>Station</th></tr>{body}</table>"
    stops3 = page(["<tr><td></td><td> 05:00:00 </td><td> A </td></tr>",
                   "<tr><td>05:10:00</td><td>05:11:00</td><td>B</td><td>Platform 2</td></tr>",
                   "<tr><td colspan=2>note</td></tr>",
                   "<tr><td>Arrival</td><td>x</td><td>y</td></tr>",
                   "<tr><td>05:20:00</td><td></td><td>C</td></tr>"])
    stops2 = page(["<tr><td></td><td>06:00:00</td><td>A</td></tr>", "<tr><td>06:10:00</td><td></td><td>B</td></tr>"])
    none = "<p>Schedule not available</p>"
    url = "https://example.test/trainDetail.action?trainNo=77&x=1"
    det = spark.createDataFrame([
        (1, url, T0, stops3), (2, url, T0 + dt.timedelta(days=1), stops2),
        (3, url, T0 + dt.timedelta(days=2), none), (3, url, T0 + dt.timedelta(days=2), none),
    ], schemas.DETAIL_PAGES)
    parsed = S.parsed_details(det)
    rows = {r.page_id: r.cells for r in S.table_rows(parsed).filter("row_pos = 0").collect()}
    assert rows[1] == []
    stops = S.filter_stop_rows(parsed).orderBy("page_id", "stop_seq").collect()
    assert [(s.page_id, s.stop_seq, s.arrival, s.station) for s in stops][:3] == [(1, 0, "", "A"), (1, 1, "05:10:00", "B"), (1, 2, "05:20:00", "C")]
    assert all(s.train_no == "77" for s in stops)
    nested = S.nest_stops(parsed)
    assert {r.page_id: r.n_stops for r in nested.collect()} == {1: 3, 2: 2, 3: 0}
    latest = S.latest_stop_list(nested).collect()
    assert len(latest) == 1 and latest[0].page_id == 2 and len(latest[0].stops) == 2
    assert S.all_stops(parsed).count() == 5


def test_tree_builder_tolerance():
    rows = htmltree.first_table_rows("<table><tr><td>a<td>b<tr><td>c</table><table><tr><td>z</td></tr></table>")[1]
    assert rows == [["a", "b"], ["c"]]
    cards = htmltree.train_cards('<section><div>Train No: <b>5</b> <a href="x?a=1&amp;b=2">View</a></div></section>')
    assert cards == [("5", "x?a=1&b=2")]
    assert htmltree.select_options("<select id=startStation><option value=1>A<option value=2>B</select>") == [("1", "A"), ("2", "B")]


def test_resolve_url(spark):
    base = "http://a/b/c/d;p?q"
    cases = {"g": "http://a/b/c/g", "./g": "http://a/b/c/g", "/g": "http://a/g", "//g": "http://g",
             "?y": "http://a/b/c/d;p?y", "#s": "http://a/b/c/d;p?q#s", "../..": "http://a/",
             "../../../g": "http://a/g", "g;x=1/../y": "http://a/b/c/y", "": "http://a/b/c/d;p?q",
             "https://x.test/p?q=1&r=2": "https://x.test/p?q=1&r=2"}
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "ref string, exp string")
    for r in df.select("exp", S.resolve_url(F.lit(base), F.col("ref")).alias("got")).collect():
        assert r.got == r.exp


def test_retry_streaks(spark):
    lines = [
        ("a.csv", 1, "2026-05-01T00:00:00", 1, 2, 0, "net"),
        ("a.csv", 2, "2026-05-02T00:00:00", 1, 2, 0, "timeout"),
        ("a.csv", 3, "2026-05-03T00:00:00", 1, 2, 0, "skip-recent"),   # skips are ignored
        ("a.csv", 4, "2026-05-04T00:00:00", 1, 2, 0, "http"),
        ("b.csv", 1, "2026-05-05T00:00:00", 1, 2, 0, "error"),
        ("a.csv", 5, "nan", 1, 2, 0, "net"),                           # no time: ignored
        ("a.csv", 6, "2026-05-01T00:00:00", 2, 1, 0, "timeout"),
        ("a.csv", 7, "2026-05-02T00:00:00", 2, 1, 0, "timeout"),
        ("a.csv", 8, "2026-05-03T00:00:00", 3, 1, 0, "timeout"),
        ("a.csv", 9, "2026-05-04T00:00:00", 3, 1, 0, "timeout"),
        ("a.csv", 10, "2026-05-05T00:00:00", 3, 1, 0, "cache-new"),
    ]
    j = spark.createDataFrame(lines, schemas.CRAWL_JOURNAL)
    got = {(r.start_id, r.end_id): r for r in J.retry_candidates(J.scan_journal(j), 2).collect()}
    assert set(got) == {(1, 2), (2, 1)}
    assert (got[(1, 2)].fail_streak, got[(1, 2)].last_source) == (3, "error")
    assert got[(1, 2)].last_ok_ts == dt.datetime(2026, 5, 1, 0, 0)
    assert got[(2, 1)].fail_streak == 2 and got[(2, 1)].last_ok_ts is None
    assert set(r.start_id for r in J.retry_candidates(J.scan_journal(j), 3).collect()) == {1}


def test_refresh_newest_capture_wins(spark):
    cols = schemas.ROUTE_COLUMNS

    def route(train, dest, **kw):
        r = dict.fromkeys(cols)
        r.update(start_station_id=1, end_station_id=2, train_no=train, dest_station=dest, **kw)
        return r

    base = spark.createDataFrame([route("42", "old"), route("7", "keep")], schemas.ROUTE_CSV)
    from pyspark.sql import types as T

    upd_schema = T.StructType(schemas.ROUTE_FIELDS + [
        T.StructField("response_id", T.LongType()), T.StructField("train_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ])
    updates = spark.createDataFrame([
        {**route("0042", "newer"), "response_id": 10, "train_pos": 0, "fetched_at": T0 + dt.timedelta(days=2)},
        {**route("42", "newer-second-on-page"), "response_id": 10, "train_pos": 3, "fetched_at": T0 + dt.timedelta(days=2)},
        {**route("42", "older"), "response_id": 11, "train_pos": 0, "fetched_at": T0 + dt.timedelta(days=1)},
        {**route("9", "fresh"), "response_id": 12, "train_pos": 0, "fetched_at": T0},
    ], upd_schema)
    got = {(r.train_no, r.dest_station, r.origin, r.response_id) for r in D.refresh_routes(base, updates).collect()}
    assert got == {("0042", "newer", "update", 10), ("7", "keep", "base", None), ("9", "fresh", "update", 12)}


def test_comment_inside_a_word_leaves_no_gap(spark):
    from railyard.functions.html import html_to_text

    pages = ["Ka<!-- x -->ndy", "a<script>var t='<!--';</script>b --> c", "a<style>p{}</style>b", "x<!-- <script> -->y</p>z"]
    got = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string").orderBy("i").select(html_to_text("html"))
    assert [r[0] for r in got.collect()] == ["Kandy", "a b --> c", "a b", "xy z"]
