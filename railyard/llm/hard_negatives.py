"""Hard negatives for contrastive training: rows of another label that are close, but clearly less close than a positive.

An inverted multi-index finds them exactly.  Each half of the vector space has
a codebook, and a pair of codes forms a cell.  For an anchor, a heap yields
cells by falling sum of the two halves' bounds on the inner product, each
code's radius included; the search ends when no cell left can hold a row that
one of the wanted windows of scores still needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import table
from railyard.session import cut_lineage

#: Rows on which the codebooks are fitted; every row is indexed, and results don't depend on the codebooks.
SAMPLE_ROWS = 20_000
#: Rows of one index, and the rows of a cell it aims at.
INDEX_ROWS, CELL_ROWS = 1 << 16, 256
#: Anchors that are searched for in one pass.
ANCHORS_AT_ONCE = 1 << 14
#: Components beyond this could give scores over 64 bits.
LARGEST = 1 << 25


def fit_codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Up to ``size`` centres of ``points``, by k-means from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(rounds):
        code = nearest(points, centres)
        used = np.unique(code)
        centres = np.stack([points[code == c].mean(axis=0) for c in used])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point."""
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class Goal:
    """The ``k`` highest scores from ``low`` to ``high`` that a search has found; equal ones by smaller id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.need, self.high = k, low, high
        self.found: list[tuple[int, int]] = []

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        at = np.flatnonzero((scores >= self.need) & (scores <= self.high))
        if len(at):
            self.found = heapq.nsmallest(self.k, [*self.found, *zip((-scores[at]).tolist(), ids[at].tolist())])
            if len(self.found) == self.k:
                self.need = -self.found[-1][0]


class MultiIndex:
    """Rows in cells of a pair of codebooks, with each code's radius over these rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, books: list[np.ndarray]):
        half = points.shape[1] // 2
        self.halves = slice(0, half), slice(half, None)
        codes, self.centres, self.radii = [], [], []
        for part, book in zip(self.halves, books):
            used, code = np.unique(nearest(points[:, part], book), return_inverse=True)
            far = np.sqrt(((points[:, part] - book[used][code]) ** 2).sum(axis=1))
            radius = np.zeros(len(used))
            np.maximum.at(radius, code, far)
            codes.append(code), self.centres.append(book[used]), self.radii.append(radius)
        cells = codes[0] * len(self.radii[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(self.radii[0]) * len(self.radii[1]) + 1)).tolist()

    def _half_bounds(self, anchor: np.ndarray, h: int) -> tuple[np.ndarray, list[float], list[float]]:
        """Codes of half ``h`` by falling upper bound of their rows' part of the score, with upper and lower bounds."""
        own = anchor[self.halves[h]]
        middle = self.centres[h] @ own
        # A little more than the radius allows for rounding.
        reach = self.radii[h] * np.sqrt(own @ own) * (1 + 1e-9) + 1e-3
        order = np.argsort(-(middle + reach), kind="stable")
        return order.tolist(), (middle + reach)[order].tolist(), (middle - reach)[order].tolist()

    def search(self, anchor: np.ndarray, own_id: int, label: int, same_label: bool, goals: list[Goal]) -> None:
        """Bring all ``goals`` to certainty over these rows: of the anchor's label or of other ones, the anchor's id left out."""
        (first, high1, low1), (second, high2, low2) = (self._half_bounds(anchor, h) for h in (0, 1))
        top = max(g.high for g in goals)
        heap = [(-high1[0] - high2[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound < min(g.need for g in goals):
                return
            if j + 1 < len(second):
                heapq.heappush(heap, (-high1[i] - high2[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-high1[i + 1] - high2[0], i + 1, 0))
            cell = first[i] * len(second) + second[j]
            a, b = self.starts[cell], self.starts[cell + 1]
            if a == b or low1[i] + low2[j] > top:
                continue
            fits = ((self.labels[a:b] == label) == same_label) & (self.ids[a:b] != own_id)
            scores, ids = (self.points[a:b] @ anchor)[fits], self.ids[a:b][fits]
            for goal in goals:
                goal.offer(scores, ids)


def _matrix(points: pa.Array, width: int, kind) -> np.ndarray:
    """Lists as rows of a matrix, filled up with zeros to ``width``."""
    sizes = points.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(points), width), kind)
    out[np.arange(width) < sizes[:, None]] = points.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(points: DataFrame, books, anchors: list[tuple], same_label: bool, width: int, kind) -> DataFrame:
    """``anchor, goal, vec_id, score`` from each task: its rows that fit the goals of ``anchors``.

    An anchor is ``(id, label, vector, goals)``, a goal the arguments of ``Goal``.
    """
    shared = points.sparkSession.sparkContext.broadcast((books, anchors))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, anchors = shared.value
        goals = [[Goal(*g) for g in a[3]] for a in anchors]

        def search_all(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, labels, vectors = (c.chunk(0) for c in rows.columns)
            index = MultiIndex(ids.to_numpy(), labels.to_numpy(), _matrix(vectors, width, kind), books)
            for (own_id, label, vector, _), wanted in zip(anchors, goals):
                if wanted:
                    index.search(vector, own_id, label, same_label, wanted)

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= INDEX_ROWS:
                search_all(held)
                held, size = [], 0
        if held:
            search_all(held)
        found = [(a, g, i, -int(s)) for a, own in enumerate(goals) for g, goal in enumerate(own) for s, i in goal.found]
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "goal", "vec_id", "score"])

    return points.mapInArrow(visit, "anchor long, goal long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scoring rows of each goal over all tasks, with their rank."""
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    not read.  A score is the inner product of two rows' components, each
    rounded down after multiplication by ``scale``.  An anchor's positives are
    its ``positives`` highest-scoring rows of the same label.  For each of them
    the ``negatives`` highest-scoring rows of other labels are returned whose
    score is from ``low`` to ``high`` per cent of the positive's.  Equal scores
    go by smaller vec_id.

    Rows take no part if their id, label, vector or any component is null, or
    a component is not finite or beyond 2^25 after scaling.  Shorter vectors
    count as filled up with zeros.  Rows that repeat an id are rows of their
    own, but no partners of each other.
    """
    spark = vectors.sparkSession
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    rows = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("point"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.forall("point", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))
    rows = rows.withColumn("point", F.transform("point", lambda x: F.floor(x).cast("int")))
    # Small rows, much work: dealt evenly, to all cores at least.
    n_tasks = max(spark.sparkContext.defaultParallelism, 1 + vectors.count() // INDEX_ROWS)
    points = cut_lineage(rows.repartition(n_tasks))
    largest = F.array_max(F.transform("point", lambda x: F.abs(x)))
    n, width, largest, n_anchors = points.agg(F.count("*"), F.max(F.size("point")), F.max(largest), F.count_if("is_anchor")).first()
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not n_anchors or not width:
        return out
    # Doubles hold whole numbers up to 2^53, and their products are much faster.
    kind = np.float64 if width * (largest or 0) ** 2 < 1 << 53 else np.int64
    sample = points.orderBy(F.xxhash64("vec_id", "point")).limit(SAMPLE_ROWS).select("point").toArrow()
    sample = _matrix(sample.combine_chunks().column(0).chunk(0), width, np.float64)
    codes = max(2, int((n / n_tasks / CELL_ROWS) ** 0.5))
    books = [fit_codebook(sample[:, half], codes) for half in (slice(0, width // 2), slice(width // 2, None))]

    data = points.select("vec_id", "label", "point")
    n_blocks = 1 + n_anchors // ANCHORS_AT_ONCE
    for b in range(n_blocks):
        block = points.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id", "point"), F.lit(n_blocks)) == b)).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        own = list(zip(block["vec_id"].to_pylist(), block["label"].to_pylist(), _matrix(block["point"].chunk(0), width, kind)))
        near = _best(_search(data, books, [(*a, [(positives,)]) for a in own], True, width, kind), positives)
        near = near.orderBy("anchor", "rank").select("anchor", "vec_id", "score").collect()
        pairs: list[list] = [[] for _ in own]
        for r in near:
            pairs[r.anchor].append((r.vec_id, r.score))
        # Whole scores s with low * positive <= 100 * s <= high * positive.
        goals = [[(negatives, -(-low * s // 100), high * s // 100) for _, s in p] for p in pairs]
        found = _best(_search(data, books, [(*a, g) for a, g in zip(own, goals)], False, width, kind), negatives)
        named = [(a, g, own[a][0], *pair) for a, p in enumerate(pairs) for g, pair in enumerate(p)]
        named = spark.createDataFrame(named, "anchor long, goal long, anchor_id long, positive_id long, positive_score long")
        found = found.join(named, ["anchor", "goal"])
        out = out.unionAll(found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out


def embedding_negatives(spark, sf_dir: str) -> DataFrame:
    """Hard negatives for one in 50 vectors, under labels of which one in seven is wrong, as in noisy training data."""
    vectors = table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))
