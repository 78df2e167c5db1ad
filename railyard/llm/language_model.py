"""Scores texts with a word-pair language model learned from the corpus itself.

The counts of all words and word pairs are kept in a log-frequency Bloom
filter: a count is rounded down to one of a few levels, and the filter holds
the key with every level up to its own.  Asking for rising levels until one is
missing gives the count back.  Workers get the filter in pieces of bounded
size; its size grows with the corpus, its rate of errors doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.shingles import words_of
from railyard.llm.tables import table
from railyard.session import cut_lineage, drop_table

#: Counts that the filter tells apart; each is 40 per cent above the one before, or one more.
COUNTS = np.unique((1.4 ** np.arange(110)).astype(np.int64))
#: Bits of the filter for each key and level.
BITS_PER_ENTRY = 12
#: Bytes of text behind one range of the filter, and of the filter sent to workers at once.
RANGE_BYTES, FILTER_BYTES = 1 << 24, 1 << 28
#: Most words whose exact counts are sent to workers; the others' counts are joined.
FREQUENT_WORDS = 1 << 20
#: A word's number of different followers is taken as so many times the root of its count.
SPREAD = 20
#: Words counted, text bytes read, and different words remembered at once by a task.
_WORDS_AT_ONCE, _BYTES_AT_ONCE, _REMEMBERED = 1 << 20, 1 << 20, 1 << 17
#: Stands for the end of a text, and before its first word.
_END = b"\n"
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_ONE = np.uint64(1)

#: Words with up to five bits set, of which a key and level pick one.
_MASKS = np.bitwise_or.reduce(_ONE << np.random.default_rng(11).integers(0, 64, (5, 1 << 15), dtype=np.uint64))
#: Keys looked up together; so few that they stay in the processor's cache.
_KEYS_AT_ONCE = 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values whose bits all depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[1]
    return x ^ (x >> np.uint64(29))


def word_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the texts' words, an end after each text, and each text's number of them.  Words' keys are even."""
    parts = [np.empty(0, np.uint64)]
    for text in texts:
        words = words_of(text or b"") + [_END]
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(parts) & ~_ONE, np.array([len(p) for p in parts[1:]], np.int64)


END_KEY = word_keys([b""])[0][0]


def before(words: np.ndarray) -> np.ndarray:
    """The word before each; texts follow one another, so a text's first word has an end before it."""
    return np.concatenate([[END_KEY], words[:-1]]).astype(np.uint64)


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Keys of each word with the one before it.  Pairs' keys are odd."""
    return _mixed(before(words) * _FACTORS[0] + words) | _ONE


def range_of(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """The filter's range that a key belongs to; greater keys never have a lower one."""
    return ((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)


def _places(keys: np.ndarray, level: int, n_words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """For keys and a level: one of each range's 64-bit words, and the bits to look at there."""
    x = _mixed(keys + np.array([level], np.uint64) * _FACTORS[0])
    return ((x >> np.uint64(32)) * np.asarray(n_words, np.uint64) >> np.uint64(32)).astype(np.int64), _MASKS[x & np.uint64(len(_MASKS) - 1)]


def filter_range(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One range of the filter, holding ``keys`` with their ``counts``."""
    levels = np.searchsorted(COUNTS, counts, side="right")
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _places(keys[levels >= level], level, len(words))
        np.bitwise_or.at(words, at, bits)
    return words


class CountFilter:
    """Some ranges of the filter, put together for lookups; ``sizes`` gives each range's 64-bit words, 0 for those left out."""

    def __init__(self, ranges: Iterator[tuple[int, bytes]], sizes: np.ndarray):
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.words = np.zeros(int(sizes.sum()), np.uint64)
        for r, held in ranges:
            self.words[self.starts[r] : self.starts[r] + sizes[r]] = np.frombuffer(held, np.uint64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key's count; 0 for keys that were not counted, or belong to another range."""
        return np.concatenate([self._levels(keys[i : i + _KEYS_AT_ONCE]) for i in range(0, max(len(keys), 1), _KEYS_AT_ONCE)])

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), np.uint8)
        own = range_of(keys, len(self.sizes))
        at = np.flatnonzero(self.sizes[own])
        keys, starts, sizes = keys[at], self.starts[own[at]], self.sizes[own[at]]
        level = 0
        while len(at):
            level += 1
            word, bits = _places(keys, level, sizes)
            hit = np.flatnonzero(self.words[starts + word] & bits == bits)
            at, keys, starts, sizes = at[hit], keys[hit], starts[hit], sizes[hit]
            found[at] = level
        return found


#: The count that a level stands for: the middle of those rounded to it.
_MIDDLE = np.concatenate([[0], (COUNTS[:-1] + COUNTS[1:] - 1) / 2, [COUNTS[-1]]])


def log_probabilities(word: np.ndarray, previous: np.ndarray, pair: np.ndarray, n_tokens: int, n_words: int) -> np.ndarray:
    """log10 of each word's probability after the one before it, from the levels of the three counts.

    The share of the pair among all that followed the previous word is mixed
    with the word's own smoothed share.
    """
    alone = (_MIDDLE[word] + 1) / (n_tokens + n_words + 1)
    follows = _MIDDLE[previous]
    mix = SPREAD * np.sqrt(follows + 1)
    return np.log10((np.minimum(_MIDDLE[pair], follows) + mix * alone) / (follows + mix))


def _counted(texts: DataFrame, n_ranges: int) -> DataFrame:
    """``range, filter, words, counts``: each range of the filter, and its words' exact counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(range_of(keys, n_ranges), np.arange(n_ranges + 1))
            used = np.flatnonzero(np.diff(cuts))
            parts = [(keys[cuts[r] : cuts[r + 1]].tobytes(), counts[cuts[r] : cuts[r + 1]].astype(np.int64).tobytes()) for r in used]
            return pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x, pa.binary()) for x in zip(*parts))], ["range", "keys", "counts"])

        for batch in _slices(batches):
            words, _ = word_keys(batch.column(0).to_pylist())
            if len(words):
                held += [words, pair_keys(words)]
                size += len(words)
            if size >= _WORDS_AT_ONCE:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    def merge(parts: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in parts[c]]) for c, kind in (("keys", np.uint64), ("counts", np.int64)))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[starts], np.add.reduceat(counts, starts)
        word = keys & _ONE == 0
        return pa.table({
            "range": parts["range"][:1],
            "filter": pa.array([filter_range(keys, counts).tobytes()], pa.binary()),
            "words": pa.array([keys[word].view(np.int64)], pa.list_(pa.int64())),
            "counts": pa.array([counts[word]], pa.list_(pa.int64())),
        })

    parts = texts.mapInArrow(count, "range long, keys binary, counts binary")
    return cut_lineage(parts.groupBy("range").applyInArrow(merge, "range long, filter binary, words array<long>, counts array<long>"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent words' keys, sorted, with their counts; and the least count that all listed words reach."""
    level = F.floor(F.log2("n")).cast("int")
    least, total = 62, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row["level"]
    found = counts.where(F.col("n") >= 1 << least).toArrow()
    keys = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["n"].to_numpy()[order], 1 << least


def _segments(counted: DataFrame, n_ranges: int) -> Iterator[CountFilter]:
    """The filter in parts of up to ``FILTER_BYTES``, or one range; ranges reach the driver one by one."""
    sizes = np.zeros(n_ranges, np.int64)
    for row in counted.select("range", F.length("filter").alias("n")).collect():
        sizes[row.range] = row.n // 8
    part = (np.cumsum(sizes) - 1) * 8 // FILTER_BYTES
    for p in np.unique(part):
        own = np.flatnonzero(part == p)
        found = counted.where(F.col("range").between(int(own[0]), int(own[-1]))).select("range", "filter")
        yield CountFilter(((r.range, r.filter) for r in found.toLocalIterator()), np.where(part == p, sizes, 0))


class Vocabulary(dict):
    """Numbers the words that a task meets, and looks each one up once."""

    def __init__(self, counts: CountFilter, frequent: tuple[np.ndarray, np.ndarray, int]):
        self.counts, self.frequent, self.new = counts, frequent, []
        self.keys_, self.levels_, self.exact_ = np.empty(0, np.uint64), np.empty(0, np.uint8), np.empty(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def read(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys, levels and, where listed as frequent, exact counts of the texts' tokens, and each text's number of them."""
        if len(self) > _REMEMBERED:
            self.__init__(self.counts, self.frequent)
            self.clear()
        numbers = []
        for text in texts:
            words = words_of(text or b"") + [_END]
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
        if self.new:
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, self.new), np.uint64, len(self.new)) & ~_ONE
            listed, often, _ = self.frequent
            exact = np.zeros(len(keys), np.int64)
            if len(listed):
                at = np.minimum(np.searchsorted(listed, keys), len(listed) - 1)
                exact = np.where(listed[at] == keys, often[at], 0)
            self.keys_, self.exact_ = np.append(self.keys_, keys), np.append(self.exact_, exact)
            self.levels_ = np.append(self.levels_, self.counts.levels(keys))
            self.new = []
        at = np.concatenate(numbers)
        return self.keys_[at], self.levels_[at], self.exact_[at], np.array([len(n) for n in numbers], np.int64)


def model_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from all rows where ``is_training`` holds and scores all
    rows.  Tokens are a text's words, A-Z lower-cased, and one end.  ``score``
    is the text's log10 probability by word pairs; ``base_score`` that by
    exact counts of single words, each increased by one.  ``n_known`` counts
    the tokens that training texts hold.

    Null and empty texts are an end alone.  Rows that repeat an id, or have
    none, are scored one by one.  Very long texts count whole.  Without
    training texts every token is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), F.coalesce(is_training, F.lit(False)).alias("_training"))
    training = texts.where("_training").select("text")
    n_ranges = 1 + (training.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_BYTES
    counted = _counted(training, n_ranges)
    words = counted.select(F.inline(F.arrays_zip("words", "counts"))).toDF("word", "n")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = spark.sparkContext.broadcast(_frequent(words))

    # Levels of words and pairs that earlier parts of the filter gave; one part is enough for most corpora.
    state = texts.select("doc_id", "text", F.lit(None).cast("binary").alias("levels"))
    segments = _segments(counted, n_ranges)
    segment = next(segments, CountFilter(iter(()), np.zeros(n_ranges, np.int64)))
    while (later := next(segments, None)) is not None:
        earlier, state = state, cut_lineage(_noted(state, spark.sparkContext.broadcast(segment)))
        if hasattr(earlier, "_written_to"):
            drop_table(earlier)
        segment = later
    scored = cut_lineage(_scored(state, spark.sparkContext.broadcast(segment), frequent, n_tokens, n_words).withColumn("row", F.monotonically_increasing_id()))

    # Exact counts of rarer words, which are too many to send to every worker.
    rare = scored.select("row", F.explode("rare").alias("word"))
    rare = rare.join(words.where(F.col("n") < frequent.value[2]), "word").groupBy("row")
    rare = rare.agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in smaller batches, of about ``_BYTES_AT_ONCE`` of text or one text."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64)) // _BYTES_AT_ONCE
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, [*cuts[1:], batch.num_rows]))


def _combined(word: np.ndarray, pair: np.ndarray, earlier: pa.Array) -> np.ndarray:
    """Levels of tokens and of their pairs, with those that earlier parts of the filter gave."""
    both = np.stack([word, pair])
    if earlier.null_count < len(earlier):
        known = [np.frombuffer(x.as_py(), np.uint8).reshape(2, -1) for x in earlier]
        both = np.maximum(both, np.concatenate(known, axis=1))
    return both


def _noted(state: DataFrame, counts) -> DataFrame:
    """``state`` with the levels that one part of the filter gives."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(counts.value, (np.empty(0, np.uint64), np.empty(0, np.int64), 0))
        for batch in _slices(batches):
            keys, word, _, sizes = vocabulary.read(batch.column(1).to_pylist())
            both = _combined(word, counts.value.levels(pair_keys(keys)), batch.column(2))
            parts = np.split(both, np.cumsum(sizes)[:-1], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([p.tobytes() for p in parts], pa.binary())], ["doc_id", "text", "levels"])

    return state.mapInArrow(note, state.schema)


def _scored(state: DataFrame, counts, frequent, n_tokens: int, n_words: int) -> DataFrame:
    """Each text's model score, and its base score but for the words in ``rare``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(counts.value, frequent.value)
        for batch in _slices(batches):
            keys, word, exact, sizes = vocabulary.read(batch.column(1).to_pylist())
            word, pair = _combined(word, counts.value.levels(pair_keys(keys)), batch.column(2))
            starts = np.cumsum(sizes) - sizes
            # What stands before a text's first word is an end, as at the end of the text before it.
            previous = np.append(word[-1:], word[:-1])
            model = np.add.reduceat(log_probabilities(word, previous, pair, n_tokens, n_words), starts)
            base = np.add.reduceat(np.log10(exact + 1), starts) - sizes * np.log10(n_tokens + n_words + 1)
            # A word that the filter lacks was never counted; any other may have been.
            rare = (exact == 0) & (word > 0)
            offsets = np.append(0, np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(np.add.reduceat(exact > 0, starts, dtype=np.int64)), pa.array(base), pa.array(model), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), keys[rare].view(np.int64))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    return state.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>")


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Every document's probability under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return model_scores(table(spark, sf_dir, "documents"), ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
