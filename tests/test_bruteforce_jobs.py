"""Jobs without a SQL statement, checked against plain-Python versions on real tables."""

from __future__ import annotations

import collections
import heapq
import math

import pytest
from pyspark.sql import functions as F

from railyard import jobs
from railyard.functions.text import train_key
from railyard.operators import dedup as D
from railyard.sources import Tables
from tests.conftest import scale_dir

SCALE = "sf0.01"


def _key(t):
    k = t.lstrip("0")
    return k if k else ("0" if t else t)


@pytest.fixture(scope="module")
def merged(spark):
    return D.merge_routes(Tables(spark, scale_dir(SCALE)).shard_rows).collect()


def _edges(merged):
    return {(r.start_station_id, r.end_station_id) for r in merged if r.start_station_id != r.end_station_id}


def test_fewest_changes(spark, merged):
    adj = collections.defaultdict(set)
    for s, e in _edges(merged):
        adj[s].add(e)
    expected = {}
    for src in list(adj):
        dist = {src: 0}
        queue = collections.deque([src])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        for v, d in dist.items():
            if v != src:
                expected[(src, v)] = d
    got = {(r.source, r.target): (r.trains, r.changes) for r in jobs.fewest_changes(spark, scale_dir(SCALE)).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(c == t - 1 for t, c in got.values())


def test_network_components(spark, merged):
    st = Tables(spark, scale_dir(SCALE)).station_list.select("station_id").distinct().collect()
    nodes = {r.station_id for r in st} | {x for e in _edges(merged) for x in e}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _edges(merged):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.station_id: (r.component, r.component_size) for r in jobs.network_components(spark, scale_dir(SCALE)).collect()}
    assert got == expected


def test_station_hub_rank(spark, merged):
    st = Tables(spark, scale_dir(SCALE)).station_list.select("station_id").distinct().collect()
    w = collections.defaultdict(set)
    for r in merged:
        if r.start_station_id != r.end_station_id:
            w[(r.start_station_id, r.end_station_id)].add(_key(r.train_no))
    nodes = sorted({r.station_id for r in st} | {x for e in w for x in e})
    n = len(nodes)
    out = collections.defaultdict(float)
    for (s, e), trains in w.items():
        out[s] += len(trains)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (s, e), trains in w.items():
            new[e] += 0.85 * rank[s] * len(trains) / out[s]
        rank = new
    got = {r.station_id: r.rank for r in jobs.station_hub_rank(spark, scale_dir(SCALE)).collect()}
    assert set(got) == set(rank)
    assert all(math.isclose(got[v], rank[v], rel_tol=1e-6) for v in nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_earliest_arrival(spark):
    seg = jobs.train_segments(spark, scale_dir(SCALE)).collect()

    def minute(t):
        if t is None or len(t) != 8 or t[2] != ":" or t[5] != ":":
            return None
        h, m, s = t[:2], t[3:5], t[6:]
        if not (h.isdigit() and m.isdigit() and s.isdigit()):
            return None
        if int(h) > 23 or int(m) > 59 or int(s) > 59:
            return None
        return int(h) * 60 + int(m)

    conns = []
    for r in seg:
        d, a = minute(r.dep), minute(r.arr)
        if r.from_id is not None and r.to_id is not None and r.minutes is not None and d is not None and a is not None and a >= d:
            conns.append((r.from_id, r.to_id, d, a))
    counts = collections.Counter(c[0] for c in conns)
    source = min(counts, key=lambda s: (-counts[s], s))
    best = {source: 360}
    heap = [(360, source)]
    while heap:
        t, u = heapq.heappop(heap)
        if t > best.get(u, 1 << 30):
            continue
        for f, v, d, a in conns:
            if f == u and t <= d and a < best.get(v, 1 << 30):
                best[v] = a
                heapq.heappush(heap, (a, v))
    expected = {v: t for v, t in best.items() if v != source}
    got = {r.station_id: (r.arrival_minute, r.arrival) for r in jobs.earliest_arrival(spark, scale_dir(SCALE)).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(a == f"{m // 60:02d}:{m % 60:02d}" for m, a in got.values())


def test_approx_distinct_trains(spark):
    rows = Tables(spark, scale_dir(SCALE)).shard_rows.select("start_station_id", "train_no").collect()
    exact = collections.defaultdict(set)
    n_rows = collections.Counter()
    for r in rows:
        exact[r.start_station_id].add(_key(r.train_no))
        n_rows[r.start_station_id] += 1
    got = {r.station_id: (r.est_trains, r.exact_rows) for r in jobs.approx_distinct_trains(spark, scale_dir(SCALE)).collect()}
    assert set(got) == set(exact)
    for s, trains in exact.items():
        est, nr = got[s]
        assert nr == n_rows[s]
        if len(trains) <= 100:
            assert est == len(trains)
        else:
            assert abs(est - len(trains)) <= 0.05 * len(trains)


def test_departure_quantiles(spark, merged):
    per = collections.defaultdict(list)
    for r in merged:
        t = r.start_departure_time
        if t and len(t) == 8 and t[:2].isdigit() and t[3:5].isdigit() and t[6:].isdigit() and t[2] == t[5] == ":" \
                and int(t[:2]) < 24 and int(t[3:5]) < 60 and int(t[6:]) < 60:
            per[r.start_station_id].append(int(t[:2]) * 60 + int(t[3:5]))
    got = {r.station_id: r for r in jobs.departure_quantiles(spark, scale_dir(SCALE)).collect()}
    assert set(got) == set(per)
    for s, vals in per.items():
        vals.sort()
        n = len(vals)
        g = got[s]
        assert g.n == n
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            target = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - target) <= tol for rk in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unchanged_captures(spark, scale):
    from tests import bruteforce as B
    from railyard.operators.outcomes import with_outcome

    t = Tables(spark, scale_dir(scale))
    ok = with_outcome(t.route_responses).filter("parse").select("response_id", "start_id", "end_id", "fetched_at", "body").collect()
    by_pair = collections.defaultdict(list)
    for r in ok:
        by_pair[(r.start_id, r.end_id)].append(r)
    expected = {}
    for rows in by_pair.values():
        rows.sort(key=lambda r: (r.fetched_at, r.response_id))
        prev = None
        for r in rows:
            # An ok response stored without a body has no text and never equals another.
            text = B.page_text(B.decode(bytes(r.body))) if r.body is not None else None
            same = prev is not None and text is not None and prev[1] == text
            expected[r.response_id] = (prev[0] if prev else None, same)
            prev = (r.response_id, text)
    got = {r.response_id: (r.prev_response_id, r.unchanged) for r in jobs.unchanged_captures(spark, scale_dir(scale)).collect()}
    assert got == expected


def test_station_renames(spark):
    from railyard.operators import stations as ST

    t = Tables(spark, scale_dir(SCALE))
    forms = t.form_captures.select("page_id", "fetched_at").collect()
    cleaned = ST.clean_station_options(ST.select_options(t.form_captures)).collect()
    versions = collections.defaultdict(lambda: collections.defaultdict(set))
    for c in cleaned:
        versions[c.page_id][c.station_id].add(c.station_name)
    prev = collections.defaultdict(set)
    for r in t.station_list.collect():
        prev[r.station_id].add(r.station_name)
    expected = {}
    for f in sorted(forms, key=lambda f: (f.fetched_at, f.page_id)):
        cur = versions[f.page_id]
        for sid in set(prev) | set(cur):
            old, new = prev.get(sid), cur.get(sid)
            change = "added" if not old else "removed" if not new else "renamed" if old != new else None
            if change:
                expected[(f.page_id, sid)] = (change, min(old) if old else None, min(new) if new else None)
        prev = cur
    got = {(r.page_id, r.station_id): (r.change, r.old_name, r.new_name)
           for r in jobs.station_renames(spark, scale_dir(SCALE)).collect()}
    assert got == expected
