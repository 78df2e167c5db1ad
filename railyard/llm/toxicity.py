"""A toxicity score: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The lexicon, the trees and the calibration are learnt from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from railyard.llm.tables import table
from railyard.session import cut_lineage

#: Most labelled documents that a model is fitted on; they are chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Lengths of the word beginnings that may be terms, so that inflected forms share one.
STEMS = (4, 5, 6, 7)

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = {"you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros"}
#: Signs and digits written in place of letters.
_LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_WORDS = re.compile(r"[^\W_]+(?:[@$!*0-9][^\W_]+)*")
_NEAR = 5

FEATURES = ["hit_density", "hits", "strongest", "near_second_person", "second_person", "capitals", "exclamation", "punctuation", "obfuscated", "length"]


def terms_of(word: str) -> set[str]:
    """A word and its beginnings, marked by a closing asterisk."""
    return {word, *(word[:n] + "*" for n in STEMS if len(word) > n)}


def _plain(word: str) -> str:
    return word if word.isalpha() else word.translate(_LOOKALIKES).replace("*", "")


def features_of(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The ``FEATURES`` of one text; all zero for null and empty ones."""
    text = text or ""
    written = _WORDS.findall(text)
    if not written:
        return [0.0] * (len(FEATURES) - 1) + [math.log1p(len(text))]
    words = [w.lower() for w in written]
    weights: dict[str, float] = {}
    odd = 0
    for w in set(words):
        plain = _plain(w)
        if weight := max((lexicon.get(t, 0.0) for t in terms_of(plain)), default=0.0):
            weights[w] = weight
    hits = [i for i, w in enumerate(words) if w in weights] if weights else []
    addressed = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    odd = sum(not w.isalpha() and not w.isdigit() for w in words)
    near = 0
    if hits and addressed:
        at = np.array(addressed)
        near = sum(int(np.abs(at - i).min()) <= _NEAR for i in hits)
    n = len(words)
    letters = max(1, sum(map(len, words)))
    return [
        len(hits) / n,
        float(len(hits)),
        max(weights.values(), default=0.0),
        near / n,
        len(addressed) / n,
        sum(len(w) > 1 and w.isupper() for w in written) / n,
        text.count("!") / n,
        (len(text) - letters) / len(text),
        odd / n,
        math.log1p(n),
    ]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that mark label 1, with their smoothed log odds, from columns ``text`` and ``label``.

    A term counts once per document.  It needs support from at least three
    toxic documents and 0.5 per cent of them, and five times the share of
    toxic documents that it has of others.  The support bounds the lexicon: it
    holds at most 200 times the terms of an average toxic document.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                words = {_plain(w.lower()) for w in _WORDS.findall(text.as_py() or "")}
                seen[label.as_py()].update(set().union(*map(terms_of, words)))
        terms = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)], ["term", "clean", "toxic"])

    n_clean, n_toxic = labelled.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    counts = labelled.select("text", "label").mapInArrow(counted, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    found = counts.where(F.col("toxic") >= max(3, 0.005 * n_toxic)).select("term", odds.alias("odds")).where(F.col("odds") >= math.log(5))
    return {r.term: r.odds for r in found.collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with the ``FEATURES`` of its texts.

    The texts are a column ``text``, which isn't returned, or a field ``text``
    of a struct column ``row``, which is returned whole.
    """
    held = docs.sparkSession.sparkContext.broadcast(lexicon)
    others = [c for c in docs.columns if c != "text"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text") if "text" in batch.schema.names else pc.struct_field(batch.column("row"), "text")
            table = np.array([features_of(t.as_py(), held.value) for t in texts], np.float64).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *map(pa.array, table.T)], [*others, *FEATURES])

    schema = StructType([*(f for f in docs.schema if f.name != "text"), *(StructField(n, DoubleType()) for n in FEATURES)])
    return docs.mapInArrow(measured, schema)


class ToxicityModel:
    """Fitted on ``labelled (id, text, label)``, of which at most ``MAX_LABELLED`` rows are used.

    Every fifth of these rows, by a hash of the id, is left to the calibration.
    If the rows hold one label only or none, every score is the share of label 1.
    """

    def __init__(self, labelled: DataFrame):
        labelled = labelled.where("label in (0, 1)").select("id", "text", F.col("label").cast("int").alias("label"))
        total = labelled.count()
        if total > MAX_LABELLED:
            labelled = labelled.where(F.pmod(F.xxhash64(F.lit("fit"), "id"), F.lit(1_000_000)) < int(1_000_000 * MAX_LABELLED / total))
        labelled = cut_lineage(labelled)
        self.constant = labelled.agg(F.avg("label")).first()[0] or 0.0
        if self.constant in (0.0, 1.0):
            return
        self.lexicon = learn_lexicon(labelled)
        rows = cut_lineage(with_features(labelled, self.lexicon).withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(5))))
        self.vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        fitted, held = rows.where("part > 0"), rows.where("part = 0")
        if fitted.select("label").distinct().count() < 2 or held.select("label").distinct().count() < 2:
            fitted = held = rows
        trees = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=3, maxIter=15, stepSize=0.3, seed=7)
        self.trees = trees.fit(self.vector.transform(fitted))
        self.steps = IsotonicRegression(labelCol="label", featuresCol="raw", predictionCol="calibrated").fit(self._raw(held))

    def _raw(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(self.vector.transform(rows))
        return scored.withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a ``score`` from 0 to 1; its texts stand where ``with_features`` reads them."""
        kept = [c for c in docs.columns if c != "text"]
        if self.constant in (0.0, 1.0):
            return docs.select(*kept, F.lit(float(self.constant)).alias("score"))
        scored = self.steps.transform(self._raw(with_features(docs, self.lexicon)))
        # The calibrated steps are flat; a hundredth of the raw score keeps the order within a step.
        return scored.select(*kept, (0.99 * F.col("calibrated") + 0.01 * F.col("raw")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents, by CRC-32 of the id as text, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels.toxic`` from the labelled documents that aren't held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")).where("label in (0, 1)")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return ToxicityModel(texts.join(_bounded(known), "id"))


def _bounded(known: DataFrame) -> DataFrame:
    """About ``MAX_LABELLED`` of the labels, chosen before their texts are fetched."""
    share = MAX_LABELLED / max(1, known.count())
    return known if share >= 1 else known.where(F.pmod(F.xxhash64(F.lit("fit"), "id"), F.lit(1_000_000)) < int(1_000_000 * share))


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; null and empty texts are scored too."""
    docs = table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    scored = fit_toxicity(docs, labels).score(docs.select(F.struct("*").alias("row")))
    return scored.where(F.col("score") < threshold).select("row.*")
