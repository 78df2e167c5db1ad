"""Passages that repeat across or within documents, found by content-defined chunking.

A gear rolling hash over the last bytes of a text decides where chunks end, so
that an insertion shifts no boundary beyond its surroundings.  Chunks are
matched by digest with their first place in the corpus.  Where enough of them
point to one earlier document at one distance, the two texts are compared
there, and what they share is the repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import table
from railyard.session import cut_lineage

#: Chunks end after one in so many words on average.
WORDS_PER_CHUNK = 4
#: Words in matching chunks from which on two texts are compared.
SEED_WORDS = 6
#: Bytes that the rolling hash covers.
REACH = 16
_GEARS = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash ending at each byte: the sum of the last ``REACH`` bytes' gears, each shifted by its distance."""
    rolled = _GEARS[data]
    step = 1
    while step < REACH:
        earlier = rolled[:-step] << np.uint32(step)
        rolled = rolled.copy()
        rolled[step:] += earlier
        step *= 2
    return rolled


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of a text's chunks: after white space that follows a word, where the rolling hash says so."""
    white = _WHITE[data]
    after_word = white.copy()
    after_word[1:] &= ~white[:-1]
    cut = after_word & (gear_hash(data) >> np.uint32(10) & np.uint32(WORDS_PER_CHUNK - 1) == 0)
    ends = np.flatnonzero(cut) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def _chunks(texts: DataFrame) -> DataFrame:
    """``doc_id, start, words, digest`` for every chunk of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                if not text:
                    continue
                data = np.frombuffer(text, np.uint8)
                ends = chunk_ends(data)
                starts = np.append(0, ends[:-1])
                word_ends = np.cumsum(np.diff(_WHITE[data].view(np.int8), append=1) > 0)
                words = np.diff(word_ends[ends - 1], prepend=0)
                digests = [xxhash.xxh3_64_intdigest(text[a:b].rstrip()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc.as_py()] * len(ends), pa.int64()),
                        pa.array(starts.astype(np.int64)),
                        pa.array(words.astype(np.int32)),
                        pa.array(np.array(digests, np.uint64).view(np.int64)),
                    ],
                    ["doc_id", "start", "words", "digest"],
                )

    return texts.mapInArrow(cut, "doc_id long, start long, words int, digest long")


def shared_parts(text: bytes, other: bytes, shift: int, places: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of the longest parts of ``text``, in whole words, that hold one of ``places`` and stand ``shift`` bytes earlier in ``other``."""
    a, b = np.frombuffer(text, np.uint8), np.frombuffer(other, np.uint8)
    low, high = max(0, shift), min(len(a), len(b) + shift)
    breaks = np.concatenate([[low - 1], low + np.flatnonzero(a[low:high] != b[low - shift : high - shift]), [high]])

    def inside_word(at: int) -> bool:
        """Whether a cut at ``at`` would part a word of either text."""
        return any(0 < i < len(x) and not _WHITE[x[i - 1]] and not _WHITE[x[i]] for x, i in ((a, at), (b, at - shift)))

    done = low
    for place in places:
        if place < done or not low <= place < high:
            continue
        i = np.searchsorted(breaks, place, side="right")
        start, end = int(breaks[i - 1]) + 1, int(breaks[i])
        done = max(end, place + 1)
        while start < end and (inside_word(start) or _WHITE[a[start]]):
            start += 1
        while start < end and (inside_word(end) or _WHITE[a[end - 1]]):
            end -= 1
        if start < end:
            yield start, end


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``doc_id, start, n_bytes, n_words, first_doc_id`` for every passage that stands earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same text.
    ``start`` and ``n_bytes`` refer to the UTF-8 text.  Every passage stands
    whole, byte for byte, in the text of ``first_doc_id``, and has at least
    ``min_words`` words; one within another of the same document is left out.
    A short passage can be missed if nearly all its chunks stand in still
    earlier documents.

    Null and empty texts hold none, and rows without an id are left out.  Of
    rows that repeat an id, only the least text counts.
    """
    texts = docs.where("doc_id is not null and text <> ''").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.col("text").cast("binary")).alias("text"))
    # Both uses read the same columns, so that Spark cuts and deals the chunks only once.
    chunks = _chunks(texts).repartition("digest")
    first = chunks.groupBy("digest").agg(F.count("*").alias("places"), F.min(F.struct("doc_id", "start", "words")).alias("first")).where("places > 1")
    repeats = chunks.join(first, "digest").where(F.struct("doc_id", "start", "words") > F.col("first"))
    seeds = repeats.groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id"), (F.col("start") - F.col("first.start")).alias("shift")).agg(
        F.sum("words").alias("words"), F.sort_array(F.collect_list("start")).alias("places")
    )
    seeds = cut_lineage(seeds.where(F.col("words") >= SEED_WORDS).drop("words"))
    both = seeds.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("first_doc_id"), F.col("text").alias("first_text")), "first_doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, shift, places, text, first_text in zip(*batch.columns):
                text = text.as_py()
                for start, end in shared_parts(text, first_text.as_py(), shift.as_py(), places.as_py()):
                    n_words = len(text[start:end].split())
                    if n_words >= min_words:
                        rows.append((doc.as_py(), start, end - start, n_words, other.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], ["doc_id", "start", "n_bytes", "n_words", "first_doc_id"])

    columns = both.select("doc_id", "first_doc_id", "shift", "places", "text", "first_text")
    passages = columns.mapInArrow(compare, "doc_id long, start long, n_bytes long, n_words long, first_doc_id long")
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("n_bytes"), "first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.col("start") + F.col("n_bytes")).over(before)
    return passages.withColumn("reached", reached).where("reached is null or start + n_bytes > reached").drop("reached")


def shared_passages(spark, sf_dir: str) -> DataFrame:
    """Every passage of 25 or more words that an earlier document holds too."""
    return repeated_passages(table(spark, sf_dir, "documents"))
