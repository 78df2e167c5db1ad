"""Removal of boilerplate lines: lines that many different sites show beside different text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import table
from railyard.session import cut_lineage, drop_table

#: log2 of the sketch's registers: a relative error of 1.6 per cent; small counts are nearly exact.
SKETCH_LG_K = 12
#: Estimates within this share of the threshold are counted exactly: six standard errors.
NEAR = 0.1
#: How many lines above and below a line are looked at for text of its own page.
AROUND = 3
#: Weights of surroundings are whole numbers of this fraction, so that sums don't depend on their order.
WHOLE = 1_000_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _split_lines(docs: DataFrame) -> DataFrame:
    """``id, text_hash, site, pos, words`` for every line that isn't blank; ``words`` is the trimmed line."""
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.col("source").alias("site"), F.split("text", "\n").alias("parts"))
    lines = texts.select("id", "text_hash", "site", F.posexplode("parts").alias("pos", "words"))
    return lines.withColumn("words", F.trim("words")).where("words <> ''")


def _lines(docs: DataFrame) -> DataFrame:
    """``id, text_hash, site, pos, line`` for every line that isn't blank; ``line`` is a hash."""
    return _split_lines(docs).select("id", "text_hash", "site", "pos", F.xxhash64("words").alias("line"))


def _widespread(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line``: lines of at least ``min_sites`` sites.

    One HyperLogLog sketch of sites per line is merged by aggregation.  Where
    its estimate is near the threshold, the sites are counted exactly.
    """
    sites = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG_K))).alias("sites"))
    candidates = cut_lineage(sites.where(F.col("sites") >= min_sites * (1 - NEAR)))
    clear = candidates.where(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = candidates.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line", "left_semi").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return clear.unionAll(exact.where(F.col("sites") >= min_sites).select("line"))


def _surroundings(docs: DataFrame, widespread: DataFrame) -> DataFrame:
    """``line, p0 .. p3``: the different surroundings in which each widespread line stands.

    They are four short pieces of the nearest line that isn't widespread
    itself, from its beginning and its end.  They are null where the line
    stands within a longer run of widespread lines, as in a copied article,
    or has no other text near.
    """
    start, end = F.substring_index("words", " ", 6), F.substring_index("words", " ", -6)
    pieces = [F.substring_index(start, " ", 3), F.substring_index(start, " ", -3), F.substring_index(end, " ", 3), F.substring_index(end, " ", -3)]
    lines = _split_lines(docs).select("text_hash", "pos", F.xxhash64("words").alias("line"), F.struct(*[F.hash(p).alias(f"p{i}") for i, p in enumerate(pieces)]).alias("own"))
    # Equal texts count once; grouping by position too keeps a text with many copies from filling one task.
    lines = lines.groupBy("text_hash", "pos").agg(F.first("line").alias("line"), F.first("own").alias("own"))
    lines = lines.join(widespread.select("line", F.lit(True).alias("spread")), "line", "left").withColumn("own", F.when(F.col("spread").isNull(), F.col("own")))
    in_text = Window.partitionBy("text_hash").orderBy("pos")
    above, below = in_text.rowsBetween(-AROUND, -1), in_text.rowsBetween(1, AROUND)
    lines = lines.select(
        "line", "spread",
        F.last("own", ignorenulls=True).over(above).alias("above"), F.count("line").over(above).alias("n_above"),
        F.first("own", ignorenulls=True).over(below).alias("below"), F.count("line").over(below).alias("n_below"),
    ).where("spread")
    within = (F.col("above").isNull() & (F.col("n_above") == AROUND)) | (F.col("below").isNull() & (F.col("n_below") == AROUND))
    near = lines.select("line", F.when(~within, F.coalesce("above", "below")).alias("near"))
    return near.select("line", "near.*").distinct()


def spread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``line``: hashes of the trimmed lines that at least ``min_sites`` distinct ``source`` values show, in as many different surroundings.

    A notice stands beside other text on every page, while the lines of an
    article that many sites copied stand beside each other, so only the notice
    is boilerplate.  Surroundings that share a piece are versions of one
    another, as after edits: each counts as one over the number that share its
    most frequent piece.  A run of more than ``AROUND`` widespread lines is
    copied text and never boilerplate by itself.  A null source is no site;
    blank lines are no lines; null texts and empty tables have none.
    """
    widespread = cut_lineage(_widespread(_lines(docs), min_sites))
    found = _surroundings(docs, widespread)
    pieces = [c for c in found.columns if c != "line"]
    for piece in pieces:
        found = found.withColumn(f"n_{piece}", F.count(F.lit(1)).over(Window.partitionBy("line", piece)))
    weight = F.floor(F.lit(WHOLE) / F.greatest(*[f"n_{piece}" for piece in pieces]))
    different = found.groupBy("line").agg(F.sum(weight).alias("different"))
    boilerplate = cut_lineage(different.where(F.col("different") >= min_sites * WHOLE).select("line"))
    drop_table(widespread)
    return boilerplate


def _without_lines(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` with the lines of ``gone`` taken out of ``text``."""
    found = _lines(docs).join(gone, "line", "left_semi")
    found = found.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("gone"))

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    rows = rows.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    text = F.col("row.text")

    def kept(parts: Column) -> Column:
        # Cut the runs of lines between removed positions, so that the work is linear in the lines.
        cuts = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size(parts[0])))
        return _let(cuts, lambda c: F.flatten(F.transform(F.sequence(F.lit(1), F.size(c) - 1), lambda i: F.slice(parts[0], F.element_at(c, i) + 2, F.element_at(c, i + 1) - F.element_at(c, i) - 1))))

    shorter = F.array_join(_let(F.array(F.split(text, "\n")), kept), "\n")
    rows = rows.select("row", F.when(F.col("gone").isNotNull(), shorter).otherwise(text).alias("new_text"))
    columns = []
    for name in docs.columns:
        value = {"text": F.col("new_text"), "n_chars": F.when(F.col("row.text").eqNullSafe(F.col("new_text")), F.col("row.n_chars")).otherwise(F.length("new_text")) if "n_chars" in docs.columns else None}.get(name)
        columns.append((F.col("row")[name] if value is None else value).cast(docs.schema[name].dataType).alias(name))
    return rows.select(*columns)


def remove_spread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; every row and column stays.

    The lines go from every document, however much of it they make up; one
    that holds nothing else is left with an empty text.  A null text stays
    null.  Rows that repeat an id are each treated by their own text.
    ``n_chars``, where there is such a column, keeps describing the text.
    """
    return _without_lines(docs, spread_lines(docs, min_sites))


def site_wide_lines(spark, sf_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sites show beside different text."""
    return remove_spread_lines(table(spark, sf_dir, "documents"))
