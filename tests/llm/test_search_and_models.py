"""Ranked search, hard negatives and the language model against plain-Python versions, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railyard.llm import hard_negatives, language_model, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(seed, n, vocabulary=60):
    rng = random.Random(seed)
    words = [f"W{i}é" if i % 9 == 0 else f"w{i}" for i in range(vocabulary)]
    weights = [1 / (i + 1) for i in range(vocabulary)]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=rng.choice([1, 3, 20, 90]))) for _ in range(n)]


def ranked(docs, items, k):
    """Scores every document for every query."""
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    n_docs, n_terms = len(terms), sum(sum(c.values()) for _, c in terms)
    held = Counter(t for _, c in terms for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = set()
    for item, wanted in queries.items():
        scores = []
        for doc, c in terms:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            scores += [(-s, doc is None, doc or 0)] if s > 0 else []
        out |= {(item, r, None if no_id else d, -s) for r, (s, no_id, d) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("at_once", [50, 1 << 21])
def test_search_matches_scoring_of_all_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "POSTINGS_AT_ONCE", at_once)
    texts = made_up_texts(1, 300)
    docs = [*enumerate(texts), *((1000 + i, texts[5]) for i in range(40)), (None, texts[7]), (7, texts[8]), (2000, None), (2001, ""), (2002, " ,.\n"), (2003, "w1 " * 30_000)]
    items = [*((i, t) for i, t in enumerate(made_up_texts(2, 12))), (3, "w5 w58"), (50, None), (51, "unheard"), (None, "w4"), (52, texts[5])]
    found = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3),
        spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("clash")), 10,
    )
    assert {tuple(r) for r in found.collect()} == ranked(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def mined(rows, anchors):
    """Compares every anchor with every row."""
    rows = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, own in rows:
        if a % anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, l) for i, l, v in rows if i != a)
        for p, positive in [(-s, i) for s, i, l in scored if l == label][:5]:
            near = [(-s, i) for s, i, l in scored if l != label and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(a, positive, r, i, p, s) for r, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("index_rows, cell_rows", [(1 << 16, 256), (100, 4)])
def test_negatives_match_comparison_of_all_rows(spark, monkeypatch, index_rows, cell_rows):
    monkeypatch.setattr(hard_negatives, "INDEX_ROWS", index_rows)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(4, 7))
    rows = [(i, i % 4, [float(np.float32(x)) for x in middles[i % 4] / 2 + rng.normal(size=7) / 2]) for i in range(600)]
    rows += [(700 + i, i % 2, rows[3][2]) for i in range(30)]
    rows += [(800, None, rows[0][2]), (801, 1, None), (802, 1, [math.nan] * 7), (803, 1, [math.inf] * 7), (804, 1, [None] * 7), (810, 2, [0.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("clash"))
    found = {tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    assert found == mined(rows, 10) and len(found) > 300
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_large_components_are_exact(spark):
    rows = [(0, 0, [100_000.5, 1.0]), (1, 0, [120_000.0, 3.0]), (2, 1, [70_000.0, 2.0]), (3, 1, [70_000.0, 1.0]), (4, 1, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = {tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()}
    assert found == mined(rows[:1] + [(i + 0, l, v) for i, l, v in rows[1:4]], 4)


def token_lists(docs):
    return [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), "\n"]) for i, t in docs]


@pytest.mark.parametrize("filter_bytes", [1 << 28, 1])
def test_model_matches_exact_counts(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(language_model, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 3000)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    docs = [*enumerate(made_up_texts(5, 200, 400)), (900, None), (901, ""), (None, "w1 W1 unheard"), (3, "w2"), (902, "w7 " * 20_000)]
    training = [t for i, t in token_lists(docs) if i is not None and i % 3]
    words = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip(["\n", *t], t))
    n, v = sum(words.values()), len(words)
    expected = []
    for i, tokens in token_lists(docs):
        model = 0
        for before, w in zip(["\n", *tokens], tokens):
            mix = language_model.SPREAD * math.sqrt(words[before] + 1)
            model += math.log10((pairs[before, w] + mix * (words[w] + 1) / (n + v + 1)) / (words[before] + mix))
        expected.append((i or -1, len(tokens), sum(w in words for w in tokens), sum(math.log10((words[w] + 1) / (n + v + 1)) for w in tokens), model))
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit("clash"))
    found = language_model.model_scores(table, F.col("doc_id") % 3 != 0).collect()
    assert {r.train_tokens for r in found} == {n}
    found = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in found)
    for got, want in zip(found, sorted(expected), strict=True):
        assert got[:3] == want[:3] and got[3] == pytest.approx(want[3])
        # Counts are rounded, and the filter's rare false hits each raise one pair's probability.
        assert got[4] == pytest.approx(want[4], rel=0.05, abs=1.5 + 0.005 * got[1])
    assert sum(f[4] for f in found) == pytest.approx(sum(e[4] for e in expected), rel=0.03)


def test_levels_grow_with_counts():
    counts = np.array([1, 2, 3, 4, 9, 100, 5000, 10**9])
    keys = language_model.word_keys([b"a b c d e f g h"])[0][:8]
    only = language_model.filter_range(keys, counts)
    held = language_model.CountFilter(iter([(0, only.tobytes())]), np.array([len(only)]))
    middle = language_model._MIDDLE[held.levels(keys)]
    assert np.all(np.abs(middle - counts) <= 0.25 * counts) and list(middle[:2]) == [1, 2]
    strange = language_model.word_keys([b" ".join(b"x%d" % i for i in range(20_000))])[0]
    assert (held.levels(strange) > 0).mean() < 0.02


def test_model_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert language_model.model_scores(docs.limit(0), F.lit(True)).count() == 0
    rows = language_model.model_scores(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score, r.score) for r in rows] == [(0, 0, 0, 0)] * 2


def test_words_are_counted_in_pieces_of_bounded_size(monkeypatch):
    class Texts:
        def mapInArrow(self, work, schema):
            self.work = work
            return self

        def groupBy(self, *columns):
            return self

        applyInArrow = groupBy

    monkeypatch.setattr(language_model, "cut_lineage", lambda table: table)
    monkeypatch.setattr(language_model, "_WORDS_AT_ONCE", 1000)
    monkeypatch.setattr(language_model, "_BYTES_AT_ONCE", 2000)
    batch = pa.RecordBatch.from_pydict({"text": [b" ".join(b"w%d" % (i + j) for j in range(99)) for i in range(100)]})
    pieces = list(language_model._counted(Texts(), 1).work(iter([batch])))
    counts = [np.frombuffer(n, np.int64).sum() for piece in pieces for n in piece.column("counts").to_pylist()]
    # Words and pairs, with an end for each text.
    assert sum(counts) == 2 * 100 * 100 and max(counts) <= 2 * 1500
