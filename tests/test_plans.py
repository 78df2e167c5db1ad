"""Physical plan checks: Python only where needed, filters in the scan, map-side combining."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railyard import jobs, schemas
from railyard.functions import htmltree
from railyard.operators import extract, stops
from railyard.streaming.jobs import first_seen
from tests.conftest import scale_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_is_jvm_side_with_pushed_filter(spark):
    plan = plan_of(jobs.project_routes(spark, scale_dir("sf0.001")))
    assert plan.count("ArrowEvalPython") == 1 and "_unescape" in plan
    assert "BatchEvalPython" not in plan
    scan = plan_of(jobs.decode_bodies(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(body)]" in scan
    assert "ReadSchema: struct<response_id:bigint,body:binary>" in scan


def test_merge_combines_before_the_shuffle(spark):
    plan = plan_of(jobs.merge_routes(spark, scale_dir("sf0.001")))
    assert "partial_min_by" in plan
    assert "Window" not in plan


def test_route_run_never_shuffles_page_bodies(spark):
    plan = plan_of(jobs.build_routes(spark, scale_dir("sf0.001")))
    # Every shuffle in the plan sits below a projection without the body column.
    for line in plan.split("\n"):
        if "Exchange hashpartitioning" in line or "Exchange RoundRobin" in line:
            assert "body" not in line
    assert "BroadcastHashJoin" in plan


def test_journal_aggregates_partially(spark):
    plan = plan_of(jobs.compact_journal(spark, scale_dir("sf0.001")))
    assert "partial_max_by" in plan and "partial_count" in plan


def one_response(spark):
    """A stored page made up for the test, with one train card."""
    html = b"<p>Direct Trains</p><div><b>Train No: 12</b> <a href='x?a=1&amp;b=2'>Details</a></div>"
    row = dict.fromkeys(schemas.ROUTE_RESPONSES.names)
    row |= dict(response_id=1, url="http://x.example/", start_id=1, end_id=2, tier=0, code=200, from_cache=False, timed_out=False,
                elapsed=1.0, fetched_at=dt.datetime(2026, 1, 1), body=html)
    return spark.createDataFrame([tuple(row[c] for c in schemas.ROUTE_RESPONSES.names)], schemas.ROUTE_RESPONSES)


def test_first_seen_keys_need_no_python(spark):
    rows = spark.sql("SELECT * FROM VALUES (1, 2, '07', 'b', 1L), (1, 2, '7', 'a', 9L), (1, 3, '7', 'a', 2L) "
                     "AS t(start_station_id, end_station_id, train_no, file_path, line_no)")
    found = first_seen(rows)
    assert "Python" not in plan_of(found) and "Pandas" not in plan_of(found)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, "7", "a", 9), (1, 3, "7", "a", 2)]


def test_timetable_row_is_matched_once(spark):
    heads = one_response(spark).select(F.col("url").alias("head"))
    assert plan_of(heads.select(extract.packed_row(F.col("head")).alias("row"))).count("regexp_replace(") == 1


def test_pages_reach_the_nested_parse_in_small_batches(spark):
    cards = stops.train_cards(stops.card_pages(one_response(spark)).select("response_id", "html"))
    assert "BatchEvalPython [cards_udf" in plan_of(cards) and "ArrowEvalPython [cards_udf" not in plan_of(cards)
    assert [tuple(r) for r in cards.collect()] == [(1, 0, "12", "x?a=1&b=2")]
    pages = spark.createDataFrame([(1, "u", "<table><tr><td>Arrival Time<td>b</table>")], "page_id long, url string, html string")
    tables = stops.parsed_details(pages.withColumn("fetched_at", F.lit(None).cast("timestamp")))
    assert "BatchEvalPython [table_udf" in plan_of(tables)
    assert [(r.usable, r.rows) for r in tables.collect()] == [(True, [["Arrival Time", "b"]])]


def test_markup_is_stripped_once_to_choose_usable_pages(spark):
    plan = plan_of(stops.card_pages(one_response(spark)))
    assert plan.count("<(script|style)") == 1


def test_plain_markup_gives_the_same_tree():
    def shape(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [shape(c) for c in node.children])

    page = ("<!DOCTYPE html><title>a &amp; b</title><script>if (a</p>b) {}</script><!-- x --><table class=\"t\"><tr><td>1<td>2 &nbsp;3"
            "<tr><TD Id='q' id='r'>4<br/>5</table></i><a href='u?a=1&amp;b=2'>c</a> d &lt")
    plain = htmltree._plain_tree(page)
    full = htmltree._TreeBuilder()
    full.feed(page)
    full.close()
    assert shape(plain) == shape(full.root)
    for other in ("a < b", "<a href=x>", "<a href='?a&lt=1'>", "<script><!-- </script>", "<textarea><b></textarea>", "<b"):
        assert htmltree._plain_tree(other) is None
