"""Ranked lexical search: the best documents for each query text, with exact scores.

Postings of the query terms are scored term at a time, rarest first.  Once the
terms that are left could not lift a new document to the k-th best score, no
further accumulators are created; those that exist are still completed, so
every returned score is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import table
from railyard.session import cut_lineage

#: Characters of query texts whose terms are searched for in one pass; more queries take further passes.
QUERY_CHARS = 8_000_000
#: Postings that are scored together; each such part is searched for all queries of a pass.
POSTINGS_AT_ONCE = 1 << 21

# A-Z to lower case; other ASCII characters than letters and digits to spaces.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of UTF-8 text in order: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or b"").translate(_TERM_BYTES).split()


def _queries(items: DataFrame) -> Iterator[tuple[list, list[list[int]], dict[bytes, int]]]:
    """``ids, terms of each id, number of each term`` for blocks of query texts of bounded size."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // QUERY_CHARS
    for b in range(n_blocks):
        numbers: dict[bytes, int] = {}
        terms: dict[int | None, set[int]] = {}
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == b)
        for row in block.select("item_id", F.col("text").cast("binary").alias("text")).distinct().collect():
            terms.setdefault(row.item_id, set()).update(numbers.setdefault(t, len(numbers)) for t in terms_of(row.text))
        yield list(terms), [sorted(t) for t in terms.values()], numbers


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times`` per document: its length in terms, and the wanted terms that it holds how often."""
    wanted = docs.sparkSession.sparkContext.broadcast(numbers)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = wanted.value.get
        for batch in batches:
            sizes, offsets, terms, times = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = np.fromiter((i for i in map(number, words) if i is not None), np.int32)
                own, often = np.unique(found, return_counts=True)
                sizes.append(len(words)), terms.append(own), times.append(often.astype(np.int32))
                offsets.append(offsets[-1] + len(own))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*x, np.empty(0, np.int32)]), pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return cut_lineage(texts.mapInArrow(read, "doc_id long, n long, terms array<int>, times array<int>"))


def _holders(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; every task reports one sum per term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten(), minlength=n_terms)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["term", "n"])

    found = postings.select("terms").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(n_terms, np.int64)
    held[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return held


def term_weights(held: np.ndarray, n_docs: int) -> np.ndarray:
    """A term's weight by the number of documents that hold it, in thousandths."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in held], np.int64)


class Part:
    """Postings of some documents, by term, each with what it adds to its document's score."""

    def __init__(self, norms: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.docs = owners[order]
        terms, times = terms[order], times[order].astype(np.int64)
        self.adds = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * norms[self.docs]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        present = np.flatnonzero(np.diff(self.starts))
        if len(present):
            self.most[present] = np.maximum.reduceat(self.adds, self.starts[present])
        self.scores = np.zeros(len(norms), np.int64)

    def search(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, and their scores; none below ``floor``, the k-th score known so far.

        ``terms`` come rarest first.
        """
        scores, reached, growing = self.scores, 0, True
        terms = terms[self.most[terms] > 0]
        left = int(self.most[terms].sum())
        for t in terms:
            at, adds = self.docs[self.starts[t] : self.starts[t + 1]], self.adds[self.starts[t] : self.starts[t + 1]]
            if not growing:
                held = scores[at] > 0
                at, adds = at[held], adds[held]
            scores[at] += adds
            left -= int(self.most[t])
            reached += int(self.most[t])
            if growing and left < max(reached, floor):
                growing = left >= max(floor, _kth(scores[scores > 0], k))
        found = np.flatnonzero(scores)
        found = found[scores[found] >= max(floor, _kth(scores[found], k))]
        best = scores[found]
        scores[:] = 0
        return found, best


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th largest score, 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of postings put together to about ``POSTINGS_AT_ONCE``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten()) + batch.num_rows
        if size >= POSTINGS_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents of each query text, all if fewer score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read.  Each distinct query term counts
    once; its part grows with its rarity and its number in the document and
    falls with the document's length.  Equal scores go by ascending doc_id,
    documents without an id last.

    Null and blank texts hold no terms and are never found.  Rows that share
    an ``item_id`` are one query with the terms of all their texts; rows that
    repeat a ``doc_id`` are documents of their own.  Very long texts count
    whole.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for ids, item_terms, numbers in _queries(items):
        postings = _postings(docs, numbers)
        n_docs, n_terms = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs or not numbers:
            continue
        held = _holders(postings, len(numbers))
        by_rarity = [np.array(sorted(t, key=lambda x: (held[x], x)), np.int64) for t in item_terms]
        shared = docs.sparkSession.sparkContext.broadcast((ids, by_rarity, term_weights(held, n_docs)))

        def rank(batches: Iterator[pa.RecordBatch], shared=shared, n_docs=n_docs, n_terms=n_terms) -> Iterator[pa.RecordBatch]:
            ids, queries, weights = shared.value
            best = [(np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64))] * len(ids)
            for part in _in_parts(b for b in batches if b.num_rows):
                doc, n, terms, times = (c.chunk(0) for c in part.columns)
                no_id = doc.is_null().to_numpy(zero_copy_only=False)
                doc = doc.fill_null(0).to_numpy()
                norms = 50 + 50 * n.to_numpy() * n_docs // n_terms
                owners = np.repeat(np.arange(len(doc)), terms.value_lengths().to_numpy(zero_copy_only=False))
                postings = Part(norms, owners, terms.flatten().to_numpy(), times.flatten().to_numpy(), weights)
                for i, query in enumerate(queries):
                    known = best[i]
                    at, scores = postings.search(query, k, int(known[2][-1]) if len(known[2]) == k else 0)
                    if len(at):
                        merged = [np.concatenate(x) for x in zip(known, (doc[at], no_id[at], scores))]
                        first = np.lexsort((merged[0], merged[1], -merged[2]))[:k]
                        best[i] = tuple(x[first] for x in merged)
            items = [pa.array([x] * len(b[0]), pa.int64()) for x, b in zip(ids, best)]
            for item, (doc, no_id, scores) in zip(items, best):
                if len(doc):
                    yield pa.RecordBatch.from_arrays([item, pa.array(doc, mask=no_id), pa.array(scores)], ["item_id", "doc_id", "score"])

        found = found.unionAll(postings.mapInArrow(rank, found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, sf_dir: str) -> DataFrame:
    """The 50 documents that are lexically closest to each benchmark item."""
    return best_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
