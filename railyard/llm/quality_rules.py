"""Quality filters whose cutoffs carry a guarantee against rejecting good documents.

For each language, cutoffs are chosen at which the share of good documents
that fail any of them is provably small: an exact binomial bound on a labelled
holdout, at a confidence divided among all sequences of tests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, takewhile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import table
from railyard.session import cut_lineage

#: At most this share of a language's good documents may fail any cutoff.
MAX_FALSE_REJECTION = 0.02
#: All guarantees hold together with this confidence.
CONFIDENCE = 0.95
#: Cutoffs tried for each measure: rejection starts above so many per cent.
CUTOFFS = (1, 2, 3, 5, 8, 12, 18, 25, 35, 50, 70)

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """How many of ``words`` stand in a three-word window that occurs twice or more."""

    def places(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")))

        def repeated(s: Column) -> Column:
            last = F.size(s) - 1
            same = lambda x, j: ((j > 0) & (x["h"] == s[F.greatest(j - 1, F.lit(0))]["h"])) | ((j < last) & (x["h"] == s[F.least(j + 1, last)]["h"]))
            return F.array_sort(F.transform(F.filter(s, same), lambda x: x["i"]))

        return _let(F.sort_array(windows), repeated)

    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    # A window adds the words that the one before it doesn't reach.
    add = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(3))).alias("n"))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(F.aggregate(_let(words, places), start, add, lambda a: a["n"]))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with word counts of ``text`` in a struct ``m``; a null text counts as empty.

    Words lie between white space.  ``n_dup_lines`` counts lines with a word
    that equal an earlier line of the text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda l: F.translate(l, _SPACE, "") != "")
    counts = _let(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")),
    )
    lines = _let(lines, lambda l: (F.size(l) - F.size(F.array_distinct(l))).cast("long"))
    m = F.struct(
        F.length(F.translate(text, _SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("n_dup_lines"),
        counts.alias("counts"),
    )
    return docs.withColumn("m", m)


def _rates(m: str = "m") -> dict[str, Column]:
    """The measures that get cutoffs, in per cent."""
    words = F.greatest(F.col(f"{m}.counts.n_words"), F.lit(1))
    return {
        "symbols": 100 * F.col(f"{m}.n_symbols") / F.greatest(F.col(f"{m}.word_chars"), F.lit(1)),
        "repeats": 100 * F.col(f"{m}.counts.n_repeat_words") / words,
        "duplicate_lines": 100 * F.col(f"{m}.n_dup_lines") / words,
    }


def upper_bound_holds(failures: int, trials: int, rate: float, error: float) -> bool:
    """Whether ``failures`` of ``trials`` prove a failure rate below ``rate``: P(X <= failures) at that rate is at most ``error``."""
    log_terms: list[float] = []
    most = -math.inf
    for k in range(failures, -1, -1):
        term = math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        log_terms.append(term)
        most = max(most, term)
        # Below the expected number, terms only shrink; the rest no longer counts.
        if k < rate * trials and term < most - 40:
            break
    return bool(log_terms) and most + math.log(sum(math.exp(t - most) for t in log_terms)) <= math.log(error)


def most_failures(trials: int, rate: float, error: float) -> int:
    """The largest number of failures that still proves a rate below ``rate``; -1 if none does."""
    proven, unproven = -1, math.ceil(rate * trials) + 1
    while unproven - proven > 1:
        middle = (proven + unproven) // 2
        if upper_bound_holds(middle, trials, rate, error):
            proven = middle
        else:
            unproven = middle
    return proven


def _passing(docs: DataFrame) -> dict[str, np.ndarray]:
    """For each language, how many documents pass each combination of cutoffs; the last place of an axis stands for no cutoff."""
    levels = {name: sum((rate > c).cast("int") for c in CUTOFFS) for name, rate in _rates().items()}
    rows = docs.where("lang is not null").groupBy("lang", *[level.alias(name) for name, level in levels.items()]).agg(F.count("*").alias("n"))
    tables: dict[str, np.ndarray] = {}
    for row in rows.collect():
        counts = tables.setdefault(row.lang, np.zeros((len(CUTOFFS) + 1,) * len(levels), np.int64))
        counts[tuple(row[name] for name in levels)] += row.n
    for counts in tables.values():
        for axis in range(counts.ndim):
            np.cumsum(counts, axis, out=counts)
    return tables


def _tightening(left: np.ndarray, measures: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
    """Ever stricter combinations of cutoffs for some measures; each step leaves the fewest poor documents, ties go to the loosest measure."""
    at = tuple(size - 1 for size in left.shape)
    yield at
    while any(at[m] for m in measures):
        steps = [(at[:m] + (at[m] - 1,) + at[m + 1 :], m) for m in measures if at[m]]
        at = min(steps, key=lambda step: (left[step[0]], -at[step[1]], step[1]))[0]
        yield at


def choose_cutoffs(good: DataFrame, poor: DataFrame | None = None, max_rejection: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE) -> dict[str, dict[str, int]]:
    """For each language, the cutoffs by measure that reject most poor documents among those proven safe for good ones.

    Both tables have ``lang`` and ``m``.  The proof is for all measures
    together: at most ``max_rejection`` of a language's good documents fail any
    cutoff.  For each set of measures, the poor documents alone fix an order of
    ever stricter cutoffs, which are tested up to the first that isn't proven;
    so the error is divided among these sequences, not among all cutoffs.  A
    language with too few good documents for a proof has no cutoffs.
    """
    passing = _passing(good)
    rejected = {} if poor is None else _passing(poor)
    chosen: dict[str, dict[str, int]] = {}
    for lang, kept in passing.items():
        left = rejected.get(lang, np.zeros_like(kept))
        sets = [measures for size in range(1, kept.ndim + 1) for measures in combinations(range(kept.ndim), size)]
        n = int(kept[(-1,) * kept.ndim])
        allowed = most_failures(n, max_rejection, (1 - confidence) / (len(passing) * len(sets)))
        proven = [at for measures in sets for at in takewhile(lambda at: n - kept[at] <= allowed, _tightening(left, measures))]
        if proven:
            best = min(proven, key=lambda at: (left[at], sum(at), at))
            chosen[lang] = {name: CUTOFFS[i] for name, i in zip(_rates(), best) if i < len(CUTOFFS)}
    return chosen


def apply_rules(docs: DataFrame, cutoffs: dict[str, dict[str, int]]) -> DataFrame:
    """``docs``, which has ``lang`` and ``m``, with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in
    repeated windows.  Languages without cutoffs, and rows without a language,
    are judged by that alone.
    """
    words, repeats = F.col("m.counts.n_words"), F.col("m.counts.n_repeat_words")
    failed = (words < 50) | (100 * repeats > 50 * words)
    rejected = F.lit(False)
    rates = _rates()
    for lang, own in cutoffs.items():
        above = F.lit(False)
        for name, cutoff in own.items():
            above = above | (rates[name] > cutoff)
        rejected = rejected | (F.col("lang").eqNullSafe(F.lit(lang)) & above)
    return docs.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document; cutoffs come from the labelled documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    rows = cut_lineage(measured(docs).drop("text"))
    labels = table(spark, sf_dir, "labels")
    good, poor = (rows.join(labels.where(F.col("quality") == q), "doc_id", "left_semi") for q in (1, 0))
    judged = apply_rules(rows, choose_cutoffs(good, poor))
    return judged.select("doc_id", "m.counts.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.counts.n_repeat_words", "base_failed", "kept")
