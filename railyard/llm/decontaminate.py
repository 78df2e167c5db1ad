"""Finds benchmark items in documents, allowing for a few changed characters.

An item with an error budget of e is cut into e + 1 pieces; a passage within e
edits of the item holds at least one piece unchanged.  An Aho-Corasick
automaton finds the pieces, and a bit-parallel edit distance checks the text
around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import table

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Characters of benchmark items that one automaton holds; more items are searched for in further passes.
AUTOMATON_CHARS = 8_000_000

_WORD_BYTES = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def plain_words(text: str | None) -> str:
    """Lower-cased words joined by single spaces; ASCII punctuation separates words.

    The result has one character for each UTF-8 byte.
    """
    return b" ".join((text or "").lower().encode().translate(_WORD_BYTES).split()).decode("latin-1")


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and that part's end (Myers' bit vectors)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemFinder:
    """Search for a block of benchmark items in one text at a time."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, p, int(len(p) * error_rate)) for i, t in items if (p := plain_words(t))]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, pattern, budget) in enumerate(self.items):
            cuts = [len(pattern) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(pattern[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def leaks(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """``item id, start, distance`` for each item the text holds, at its best place; start counts bytes of the plain words."""
        plain = plain_words(text)
        if not self.items or not plain:
            return
        starts: dict[int, set[int]] = {}
        for end, (size, places) in self.automaton.iter(plain):
            for n, offset in places:
                starts.setdefault(n, set()).add(end + 1 - size - offset)
        for n, found in starts.items():
            item, pattern, budget = self.items[n]
            best, covered = (budget + 1, 0), None
            for start in sorted(found):
                if covered is not None and start <= covered:
                    continue
                # One window serves all hits whose passages start within the budget of this one.
                low, covered = max(0, start - budget), start + budget
                distance, end = best_match(pattern, plain[low : start + len(pattern) + 2 * budget])
                best = min(best, (distance, max(0, low + end - len(pattern))))
                if not distance:
                    break
            if best[0] <= budget:
                yield item, best[1], best[0]


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in lists of bounded size, read one after another."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // AUTOMATON_CHARS
    for b in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b)
        yield [(r.item_id, r.text) for r in block.select("item_id", "text").where("text is not null").distinct().collect()]


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id, item_id, start, distance``: each benchmark item that a document holds within its error budget.

    Letter case, punctuation and line breaks don't count.  Null or blank texts
    and items match nothing; rows that repeat an id are searched one by one.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, distance int")
    for block in _blocks(items):
        held = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(held.value, error_rate)
            for batch in batches:
                rows = [(doc, *leak) for doc, text in zip(*batch.to_pydict().values()) for leak in finder.leaks(text)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.int32()))], ["doc_id", "item_id", "start", "distance"]
                )

        found = found.unionAll(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, found.schema))
    return found


def remove_leaking(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows aren't moved between tasks."""
    for block in _blocks(items):
        held = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(held.value, error_rate)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text"))
                yield batch.filter(pa.array([next(finder.leaks(t.as_py()), None) is None for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
