"""Operators on single texts, checked against plain-Python versions on small, odd rows."""

import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from railyard.llm import bpe, licenses, quality_rules, sharding, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up texts: empty, blank, long, repetitive and non-Latin ones.
TEXTS = [
    None, "", " \n\t ", "one", "a b a b a b a b", "x\nx\n\nx \nX", "the the the", "# * $ % & | < > é#",
    "Licensed under CC BY-NC 4.0. MIT License, mit\nlicense; CC-BY", "GNU General Public License\x0b GNU general  public license",
    "SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Apache-2.0 */",
    "Ünïcode 😀 wörds ΑΣ Σ. İstanbul it's I'LL 1234 ½ <|endoftext|>x", "ab " * 3000, "w" * 5000, "1 2 3 4 1 2 3 9 2 3 4",
    "same\u00a0word\u2003gap same\u00a0word\u2003gap", " ".join(str(i % 70) for i in range(200)),
]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}", None) for i, t in enumerate(texts)], DOCS)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_url_rules(spark):
    urls = [
        None, "", "no scheme/en/", "http://net/", "http://net", "http://a.net/x", "http://anet/", "https://EXAMPLE.net/en/1?q#f",
        "http://b.example.net/EN/", "http://b.example.net/en", "ftp://x.example.com/de/", "http://x.example.com/de/a/b.html", "http://w.org/fr/1",
        "http://w.org?x=/fr/", "http://org/fr/", "http://evil.com/http://net/", "http://net/", "http://a.b.c.d.e.net/en/#", "x\n://net/y",
    ]
    rules = url_filter.CRAWL_RULES
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, key string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, listed).collect()}
    assert len(got) == len(urls) and got[3].key == "old"
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url


def test_url_list_of_many_entries(spark):
    listed = spark.range(5000).selectExpr("concat('h', id, '.example') host", "'/' path", "'block' verdict")
    pages = spark.range(10000).selectExpr("id page_id", "concat('http://www.h', id, '.example/a/', id) url")
    judged = url_filter.judge_urls(pages, listed)
    assert judged.where("(verdict = 'block') = (page_id < 5000)").count() == 10000
    assert url_filter.judge_urls(pages, listed.limit(0)).where("verdict = 'allow'").count() == 10000


def test_license_places_match_word_search(spark):
    got = by_id(licenses.scan_licenses(documents(spark)))
    for i, text in enumerate(TEXTS):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(n, label) for phrase, label in licenses.NOTICES.items() for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()]
        assert got[i].n_words == len(words)
        assert got[i].n_base == len(places)
        assert (got[i].first_word, got[i].last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert got[i].base_labels == ",".join(sorted({x for _, x in places}))
        assert set(got[i].base_labels.split(",")) - {""} <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1
    assert got[10].permissive is True and got[0].permissive is None


@pytest.mark.parametrize(
    "text, postfix, permissive",
    [
        ("MIT", ["mit"], True),
        ("MIT OR GPL-2.0 AND BSD-3-Clause", ["mit", "gpl-2.0", "bsd-3-clause", "and", "or"], True),
        ("(MIT OR GPL-2.0) AND GPL-3.0", ["mit", "gpl-2.0", "or", "gpl-3.0", "and"], False),
        ("GPL-2.0 WITH x OR MIT trailing words", ["gpl-2.0", "x", "with", "mit", "or"], True),
        ("MIT OR", [], None),
        ("(MIT", [], None),
        ("", [], None),
    ],
)
def test_license_expressions(text, postfix, permissive):
    assert licenses.parse_expression(text) == postfix
    assert licenses.is_permissive(postfix) is permissive


@pytest.mark.parametrize("n", [0, 1, 2, 15, 16, 17, 1000])
def test_shards_are_even_and_gapless(spark, n):
    rows = spark.range(n).selectExpr("if(id % 3 = 0, null, id div 7) doc_id", "'x' shard_name")
    got = sharding.shuffled_shards(rows, 16)
    shards = Counter(r.shard for r in got.collect())
    assert sum(shards.values()) == n and (not n or max(shards.values()) - min(shards.get(s, 0) for s in range(16)) <= 1)
    slots = {}
    for r in got.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffled_shards(rows.repartition(3), 16)
    assert Counter(again.collect()) == Counter(got.collect())


def test_permutation_is_one_to_one(spark):
    for n in (1, 5, 99, 4097):
        places = spark.range(n).select(sharding.feistel(sharding.F.col("id"), n, 3).alias("p"))
        assert sorted(r.p for r in places.collect()) == list(range(n))


def test_quality_measures(spark):
    got = by_id(quality_rules.apply_rules(quality_rules.measured(documents(spark)), {}))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {p + j for p, w in enumerate(windows) if w in often for j in range(3)}
        lines = [l for l in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
        m = got[i].m
        assert (m.counts.n_words, m.counts.n_repeat_words) == (len(words), len(repeated)), text
        assert m.word_chars == sum(map(len, words)) and m.n_dup_lines == len(lines) - len(set(lines))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_share_one_bound(spark):
    # 3,000 good documents of which 1 per cent fail each measure, never two at once: no two cutoffs are safe together.
    m = "struct<word_chars:long,n_symbols:long,n_dup_lines:long,counts:struct<n_words:long,n_repeat_words:long>>"
    rows = [("en", (100, 90 * (i % 100 == 0), 90 * (i % 100 == 1), (100, 90 * (i % 100 == 2)))) for i in range(3000)]
    good = spark.createDataFrame(rows, f"lang string, m {m}")
    poor = spark.createDataFrame([("en", (100, 0, 0, (100, 90)))], good.schema)
    assert quality_rules.choose_cutoffs(good, poor) == {"en": {"repeats": 1}}
    assert quality_rules.choose_cutoffs(good.limit(0), poor) == {} and quality_rules.choose_cutoffs(good.limit(100)) == {}
    assert quality_rules.most_failures(149, 0.02, 0.05) == 0 and quality_rules.most_failures(148, 0.02, 0.05) == -1


def test_cutoffs_hold_their_bound():
    # P(X <= 0) = 0.98 ** n falls below 0.05 at n = 149.
    assert quality_rules.upper_bound_holds(0, 149, 0.02, 0.05) and not quality_rules.upper_bound_holds(0, 148, 0.02, 0.05)
    # P(X <= 2) with 10 trials at one half is 56 / 1024.
    assert quality_rules.upper_bound_holds(2, 10, 0.5, 56.01 / 1024) and not quality_rules.upper_bound_holds(2, 10, 0.5, 55.9 / 1024)


def test_rules_spare_good_documents(spark):
    # Made-up corpus: good texts have few symbols, one language has too few rows for a proof.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60)) + (" #" * 40 if i % 100 == 0 else ""), "en" if i > 20 else "xx", "s", None) for i in range(3000)]
    m = quality_rules.measured(spark.createDataFrame(rows, DOCS))
    cutoffs = quality_rules.choose_cutoffs(m)
    assert set(cutoffs) == {"en"} and cutoffs["en"]["symbols"] >= 1
    kept = quality_rules.apply_rules(m, cutoffs).where("kept").count()
    assert kept >= 3000 * (1 - quality_rules.MAX_FALSE_REJECTION)


def test_bpe_equals_the_tokenizer_library(spark):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    texts = [*TEXTS, "thththaninontion" * 30, "!!??..,," * 40, "<|STARTOFTEXT|><|startoftext|>", "ﬁ ß ẞ ΰ \x1c\x85b​d", "𝕳ello مرحبا 你好 Ⅷ"]
    for text, row in zip(texts, [by_id(bpe.encode_documents(documents(spark, texts), path))[i] for i in range(len(texts))]):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.tokens == ids and row.n_tokens == len(ids)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == bpe.hashlib.sha256(decoded.encode()).hexdigest()
