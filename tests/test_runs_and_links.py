"""Route-run counters, upserts, cache modes, capture changes, coverage and link resolution."""

from __future__ import annotations

import collections
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from railyard import jobs
from railyard.operators import dedup as D
from railyard.operators import extract as X
from railyard.operators import outcomes as O
from railyard.operators.outcomes import with_outcome
from railyard.schemas import ROUTE_COLUMNS
from railyard.sources import Tables
from tests import bruteforce as B
from tests.conftest import rows_of_spark, scale_dir

SCALE = "sf0.01"


def _key(t):
    k = t.lstrip("0")
    return k if k else ("0" if t else t)


def test_run_summary_laws(spark):
    base = scale_dir(SCALE)
    rows = jobs.run_summary(spark, base).collect()
    shards = [r for r in rows if r.shard is not None]
    total = [r for r in rows if r.shard is None][0]
    assert len(shards) == 16
    for r in rows:
        assert r.done == r.skipped_recent + r.cache_hits + r.net_hits + r.timeouts + r.errors + r.http
    for c in ("pairs", "done", "rows_written", "cache_hits"):
        assert getattr(total, c) == sum(getattr(r, c) for r in shards)
    n = Tables(spark, base).station_list.select("station_id").distinct().count()
    assert total.pairs == n * (n - 1)


def test_journal_matches_rows(spark):
    base = scale_dir(SCALE)
    entries = jobs.journal_entries(spark, base).collect()
    routes = jobs.build_routes(spark, base).collect()
    assert sum(e.rows_written for e in entries) == len(routes)
    assert len({(e.start_id, e.end_id) for e in entries}) == len(entries)
    assert {e.logged_at for e in entries} == {"2026-07-01T00:00:00"}
    per_pair = collections.Counter((r.start_station_id, r.end_station_id) for r in routes)
    for e in entries:
        assert e.rows_written == per_pair.get((e.start_id, e.end_id), 0)


def test_refresh_is_idempotent(spark):
    t = Tables(spark, scale_dir(SCALE))
    base = D.merge_routes(t.shard_rows)
    m = X.route_mentions(t.route_responses.filter(F.col("fetched_at") > F.lit("2026-05-01").cast("timestamp")),
                         t.station_list, "fetched_at")
    updates = m.select(*X.route_columns(m), "response_id", "train_pos", "fetched_at")
    once = D.refresh_routes(base, updates)
    twice = D.refresh_routes(once.select(*ROUTE_COLUMNS), updates)
    assert rows_of_spark(once, ROUTE_COLUMNS) == rows_of_spark(twice, ROUTE_COLUMNS)
    assert once.count() >= base.count()


def test_offline_cache_never_uses_live(spark):
    t = Tables(spark, scale_dir(SCALE))
    got = O.fresh_or_stale(t.route_responses, "2026-07-01T00:00:00", offline=True)
    assert {r.reason for r in got.select("reason").distinct().collect()} <= {"fresh", "stale", "miss"}
    tiers = dict(t.route_responses.select("response_id", "tier").collect())
    assert all(tiers[r.response_id] == 1 for r in got.filter("response_id IS NOT NULL").collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timetable_changes(spark, scale):
    t = Tables(spark, scale_dir(scale))
    names = {}
    for r in t.station_list.collect():
        if r.station_id not in names or r.station_pos > names[r.station_id][0]:
            names[r.station_id] = (r.station_pos, r.station_name)
    ok = with_outcome(t.route_responses).filter("parse").select(
        "response_id", "start_id", "end_id", "fetched_at", "body").collect()
    by_pair = collections.defaultdict(list)
    for r in ok:
        by_pair[(r.start_id, r.end_id)].append(r)
    compared = [c for c in ROUTE_COLUMNS if c not in ("start_station_id", "end_station_id")]
    expected = {}
    for (s, e), rows in by_pair.items():
        rows.sort(key=lambda r: (r.fetched_at, r.response_id))
        prev = None
        for r in rows:
            trains = {}
            if r.body is not None:
                text = B.page_text(B.decode(bytes(r.body)))
                f = B.fares(text)
                for row in B.routes(text, names.get(s, (0, None))[1]):
                    row.update(f)
                    row["start_station_name"] = names.get(s, (0, None))[1]
                    row["end_station_name"] = names.get(e, (0, None))[1]
                    trains.setdefault(_key(row["train_no"]), row)
            if prev is not None:
                pid, ptrains = prev
                for k in set(trains) | set(ptrains):
                    a, b = ptrains.get(k), trains.get(k)
                    if a is None:
                        expected[(r.response_id, k)] = ("added", ())
                    elif b is None:
                        expected[(r.response_id, k)] = ("removed", ())
                    else:
                        diff = tuple(sorted(c for c in compared if a.get(c) != b.get(c)))
                        if diff:
                            expected[(r.response_id, k)] = ("changed", diff)
            prev = (r.response_id, trains)
    got = {(r.response_id, r.train_no): (r.change, tuple(r.changed_columns))
           for r in jobs.timetable_changes(spark, scale_dir(scale)).collect()}
    assert got == expected


def test_crawl_coverage(spark):
    t = Tables(spark, scale_dir(SCALE))
    ids = {r.station_id for r in t.station_list.select("station_id").distinct().collect()}
    rows = with_outcome(t.route_responses).select("start_id", "end_id", "status", "body").collect()
    tried, ok, trains = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(set)
    for r in rows:
        if r.start_id in ids and r.end_id in ids and r.start_id != r.end_id:
            tried[r.start_id].add(r.end_id)
            if r.status == "ok":
                ok[r.start_id].add(r.end_id)
                if r.body is not None and B.MARK.search(B.page_text(B.decode(bytes(r.body)))):
                    trains[r.start_id].add(r.end_id)
    got = {r.station_id: r for r in jobs.crawl_coverage(spark, scale_dir(SCALE)).collect()}
    assert set(got) == ids
    for s in ids:
        g = got[s]
        assert (g.pairs_total, g.pairs_tried, g.pairs_ok, g.pairs_with_trains) == (
            len(ids) - 1, len(tried[s]), len(ok[s]), len(trains[s]))
        assert abs(g.coverage - len(ok[s]) / (len(ids) - 1)) < 1e-12


def test_links_resolve_like_urljoin(spark):
    base = scale_dir(SCALE)
    links = jobs.link_detail_pages(spark, base).collect()
    pages = dict(Tables(spark, base).route_responses.select("response_id", "url").collect())
    hrefs = {(r.response_id, r.card_pos): r.href for r in jobs.detail_links(spark, base).collect()}
    captures = collections.defaultdict(list)
    for d in Tables(spark, base).detail_pages.select("page_id", "url", "fetched_at").collect():
        captures[d.url].append((d.fetched_at, d.page_id))
    assert links
    for r in links:
        href = hrefs[(r.response_id, r.card_pos)]
        assert r.url == (urljoin(pages[r.response_id], href) if href is not None else None)
        caps = [c for c in captures.get(r.url, [])]
        assert r.page_id == (max(caps)[1] if caps else None)


def test_build_stops_matches_plain_python(spark):
    from railyard.functions import htmltree

    base = scale_dir(SCALE)
    t = Tables(spark, base)
    routes = t.stop_routes.collect()
    pairs = {(r.start_id, r.end_id) for r in routes}
    resp = with_outcome(t.route_responses).filter("parse AND body IS NOT NULL").select(
        "response_id", "url", "start_id", "end_id", "fetched_at", "body").collect()
    chosen = {}
    for r in resp:
        if (r.start_id, r.end_id) not in pairs:
            continue
        text = B.page_text(B.decode(bytes(r.body)))
        if "direct trains" not in text.lower():
            continue
        key = (r.fetched_at, r.response_id)
        if (r.start_id, r.end_id) not in chosen or key > chosen[(r.start_id, r.end_id)][0]:
            chosen[(r.start_id, r.end_id)] = (key, r)
    pages = {}
    for d in t.detail_pages.collect():
        pages.setdefault(d.page_id, d)
    by_url = {}
    stops_of = {}
    for d in pages.values():
        usable, rows = htmltree.first_table_rows(d.html)
        kept = [c for c in rows if len(c) >= 3 and not c[0].lower().startswith("arrival") and c[2].lower() != "station"]
        stops_of[d.page_id] = [(i, c[0], c[1], c[2]) for i, c in enumerate(kept)] if usable else []
        if usable:
            k = (d.fetched_at, d.page_id)
            if d.url not in by_url or k > by_url[d.url]:
                by_url[d.url] = k
    best = {}
    for rt in routes:
        if (rt.start_id, rt.end_id) not in chosen:
            continue
        page = chosen[(rt.start_id, rt.end_id)][1]
        for pos, (no, href) in enumerate(htmltree.train_cards(B.decode(bytes(page.body)))):
            link = urljoin(page.url, href) if href is not None else None
            cap = by_url.get(link)
            stops = stops_of[cap[1]] if cap else []
            if stops and (no not in best or (rt.route_pos, pos) > best[no][0]):
                best[no] = ((rt.route_pos, pos), stops)
    got = {r.train_no: ((r.route_pos, r.card_pos), [(s.stop_seq, s.arrival, s.departure, s.station) for s in r.stops])
           for r in jobs.build_stops(spark, base).collect()}
    assert got == best
