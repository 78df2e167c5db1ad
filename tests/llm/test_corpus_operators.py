"""Operators that compare documents with each other or with labels, on small made-up corpora."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.llm import decontaminate, line_dedup, ngram_join, substring_dedup, toxicity
from tests.conftest import scale_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    return [f"w{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n)]


def corpus(spark, texts, source=lambda i: f"s{i}"):
    return spark.createDataFrame([(i, t, "en", source(i), None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)


def edited(text, places):
    out = text.split()
    for p in places:
        out[p] = f"new{p}"
    return " ".join(out)


def shingles(text, k):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + k]) for i in range(len(found) - k + 1)} if len(found) >= k else {tuple(found)} - {()}


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80), (1, 50)])
def test_jaccard_components_match_all_pairs(spark, k, percent):
    base = " ".join(words(1, 120))
    chain = [edited(base, range(5, 5 + 2 * i)) for i in range(12)]
    texts = [None, "", " \n", "one two", "ONE  two", "one", *chain, base, *(" ".join(words(s, 80)) for s in range(2, 12)), "a " * 500]
    sets = [shingles(t, k) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in ngram_join.jaccard_groups(corpus(spark, texts), k, percent).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_jaccard_of_empty_table_and_null_ids(spark):
    assert ngram_join.jaccard_groups(corpus(spark, []).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "x y z")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in ngram_join.jaccard_groups(docs).collect()) == ["7", "7", "None"]


def test_spread_lines_go_and_copies_stay(spark):
    own = [" ".join(words(i, 40)) for i in range(30)]
    texts = [f"Share this page\n{t}\n\nall rights reserved {i % 3}" for i, t in enumerate(own)]
    copies = ["same line one\nsame line two"] * 12
    docs = corpus(spark, [*texts, *copies, None, ""]).withColumn("pos", F.lit("kept"))
    got = {r.doc_id: r for r in line_dedup.remove_spread_lines(docs, 10).collect()}
    for i, t in enumerate(own):
        assert got[i].text == f"{t}\n" and got[i].n_chars == len(t) + 1 and got[i].pos == "kept"
    assert all(got[30 + i].text == copies[0] for i in range(12))
    assert got[42].text is None and got[43].text == ""
    one_site = docs.withColumn("source", F.lit("only"))
    assert line_dedup.remove_spread_lines(one_site, 10).exceptAll(one_site).count() == 0


def test_boilerplate_goes_from_short_pages_and_near_copies_stay(spark):
    notice = " ".join(words(70, 30))
    short = [" ".join(words(100 + i, 12)) for i in range(12)]
    article = [" ".join(words(80 + i, 12)) for i in range(10)]
    copies = ["\n".join(edited(t, [3]) if j == i % 10 else t for j, t in enumerate(article)) for i in range(14)]
    long = [" ".join(words(120 + i, 40)) for i in range(5)]
    copies += ["\n".join(["A short heading", *(edited(t, [5 + i, 22 + i]) for t in long)]) for i in range(14)]
    docs = corpus(spark, [*(f"{t}\n{notice}" for t in short), notice, *(f"{t}\n{notice}" for t in copies)])
    got = {r.doc_id: r.text for r in line_dedup.remove_spread_lines(docs, 10).collect()}
    assert [got[i] for i in range(41)] == [*short, "", *copies]


def test_edit_distance_matches_dynamic_programming():
    rng = random.Random(3)
    for _ in range(200):
        pattern = "".join(rng.choices("ab ", k=rng.randint(1, 12)))
        text = "".join(rng.choices("ab ", k=rng.randint(0, 25)))
        column = list(range(len(pattern) + 1))
        least = len(pattern)
        for c in text:
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(column[i] + (p != c), column[i + 1] + 1, new[i] + 1))
            column = new
            least = min(least, column[-1])
        assert decontaminate.best_match(pattern, text)[0] == least


def test_leaks_with_few_edits_are_found(spark):
    item = " ".join(words(5, 40))
    near = item.replace("w1", "W2", 2).replace(" ", ",\n", 5)
    texts = [f"before {item} after", f"x {near} y", " ".join(words(6, 300)), None, "", item[: len(item) // 2]]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, " ".join(words(9, 30)))], "item_id long, text string")
    found = decontaminate.find_leaks(corpus(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1)} and min(r.distance for r in found) == 0
    assert {r.doc_id for r in decontaminate.remove_leaking(corpus(spark, texts), items).collect()} == {2, 3, 4, 5}


def test_repeated_passages_resist_shifts(spark):
    passage = " ".join(words(20, 90))
    texts = [f"{' '.join(words(21 + i, 30 + 7 * i))} {passage} {' '.join(words(40 + i, 20))}" for i in range(4)]
    docs = corpus(spark, [*texts, " ".join(words(60, 200)), None, ""])
    found = substring_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 3} and {r.first_doc_id for r in found} == {0}
    for r in found:
        cut = texts[r.doc_id].encode()[r.start : r.start + r.n_bytes].decode().strip()
        assert cut in passage and len(cut.split()) == r.n_words >= 25


def test_passages_stand_in_the_named_document(spark):
    texts, planted = [], {}
    for i in range(120):
        own, other = words(300 + i, 120), words(500 + i, 90)
        n = 25 + i % 26
        texts += [" ".join(own), " ".join([*other[:40], *own[30 : 30 + n], *other[40:]])]
        planted[2 * i + 1] = (" ".join(own[30 : 30 + n]), 2 * i)
    texts += [None, "", "again " * 60, "é " + texts[0]]
    docs = corpus(spark, texts).withColumn("start", F.lit("clash"))
    found = substring_dedup.repeated_passages(docs).collect()
    for r in found:
        passage = texts[r.doc_id].encode()[r.start : r.start + r.n_bytes]
        assert passage in texts[r.first_doc_id].encode() and len(passage.split()) == r.n_words >= 25 and r.first_doc_id <= r.doc_id
    got = {r.doc_id: (texts[r.doc_id].encode()[r.start : r.start + r.n_bytes].decode(), r.first_doc_id) for r in found}
    # A neighbouring word can happen to agree as well, so the passage may be longer than planted.
    hits = sum(d in got and text in got[d][0] and first == got[d][1] for d, (text, first) in planted.items())
    assert hits >= 0.97 * len(planted) and got[243][1] == 0
    assert substring_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    base = scale_dir("sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.toxicity_scores(spark, base)
    assert scored.count() == spark.read.parquet(f"{base}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    found = [r.predicted for r in rows if r.toxic]
    assert right >= 0.93 and sum(found) / len(found) >= 0.7 and all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_labels(spark):
    docs = corpus(spark, ["a b", None, ""])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.remove_toxic(docs, none).count() == 3


def test_sets_with_a_rare_token_in_common_meet_one_pivot(spark):
    # Fifty sets with different least hashes that share token 7: 49 comparisons, not one for each pair.
    sets = spark.range(1, 51).selectExpr("id AS set_id", "array(1000 + id, 2000 + id) AS least", "array(7L, 3000 + id) AS prefix")
    met = ngram_join._pivot_visits(sets).collect()
    assert sorted(r.set_id for r in met if r.visitor) == list(range(2, 51))
    assert [r.set_id for r in met if r.member] == [1]


def test_a_set_meets_only_its_closest_pivot(spark):
    # Sets 3 to 20 share one token with set 1 and two with set 2.
    prefix = "CASE id WHEN 1 THEN array(7L, 101L) WHEN 2 THEN array(8L, 9L) ELSE array(7L, 8L, 9L) END"
    sets = spark.range(1, 21).selectExpr("id AS set_id", "array(1000 + id, 2000 + id) AS least", f"{prefix} AS prefix")
    met = ngram_join._pivot_visits(sets).collect()
    assert sorted((r.set_id, r.group) for r in met if r.visitor) == [(i, 2) for i in range(3, 21)]


def test_sets_meet_only_sets_of_like_size(spark):
    # All share token 7; of these sizes, only neighbours from 90 to 109 and from 1000 can be 90 per cent alike.
    sizes = {1: 10, 2: 90, 3: 99, 4: 109, 5: 500, 6: 1000, 7: 1000}
    sets = spark.createDataFrame([(i, n, [7, 100 + i]) for i, n in sizes.items()], "set_id long, n_shingles long, prefix array<long>")
    hits = ngram_join._hits(sets, 90).collect()
    assert sorted((r.set_id, r.pivot, r["rank"]) for r in hits) == [(2, 2, 0), (3, 2, 0), (4, 2, 0), (6, 6, 0), (7, 6, 0)]
    assert len({r.token for r in hits}) == 2


def test_bitmaps_rule_out_sets_of_other_sizes_but_no_linked_ones():
    rng = np.random.default_rng(5)
    large = np.unique(rng.integers(0, 1 << 63, 5000, np.uint64))
    sets = [large, large[:4600], large[:100], np.unique(rng.integers(0, 1 << 63, 120, np.uint64))]
    bits, sizes = [ngram_join.bitmap(s) for s in sets], np.array([len(s) for s in sets])
    assert ngram_join.may_link(bits, bits, sizes, sizes, 90).tolist() == [[True, True, False, False], [True, True, False, False], [False, False, True, False], [False, False, False, True]]


def test_links_in_a_crowd_match_set_intersections():
    rng = random.Random(8)
    common = range(1, 200)
    sets = [np.array(sorted({*rng.sample(common, 170), *rng.sample(range(1000, 9000), i % 9)}), np.uint64) for i in range(120)]
    members, visitors = sets[:70], sets[50:]
    alike = {(v, m) for v, a in enumerate(visitors) for m, b in enumerate(members) if 100 * len({*a} & {*b}) >= 76 * len({*a} | {*b})}
    found = set(ngram_join.open_group(members, visitors, 76))
    assert found <= alike and {v for v, _ in found} == {v for v, _ in alike} and 0 < len(alike) < len(members) * len(visitors)
