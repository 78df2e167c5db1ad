"""A reproducible shuffle into shards, by a Feistel permutation of row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import table

ROUNDS = 4
#: Rows numbered together in one task, on average.
ROWS_PER_BUCKET = 1 << 16
#: Most steps of a cycle walk.  Fewer than sqrt(n) numbers of the domain lie outside the n rows, so
#: for n < 4096 no walk is longer; beyond, one is with a probability below (1/64) ** 64.
WALK = 64


def feistel(number: Column, n: int, seed: int) -> Column:
    """The place of row ``number`` in a seeded permutation of 0 to ``n`` - 1.

    A number is written as two digits, ``high`` below ``a`` and ``low`` below
    ``b``, with a * b barely above n.  Each round adds a hash of one digit to
    the other, which can be undone.  A result of n or more is permuted again
    until it falls below n.
    """
    a = max(1, int(n**0.5))
    b = -(-n // a)

    def permuted(x: Column) -> Column:
        low = x % b
        digits = F.struct(((x - low) / b).cast("long").alias("high"), low.alias("low"))

        def turned(d: Column, r: Column) -> Column:
            high = F.pmod(d["high"] + F.pmod(F.xxhash64(F.lit(seed), r, d["low"]), F.lit(a)), F.lit(a))
            low = F.pmod(d["low"] + F.pmod(F.xxhash64(F.lit(seed), r, d["high"]), F.lit(b)), F.lit(b))
            even = r % 2 == 0
            return F.struct(F.when(even, d["high"]).otherwise(high).alias("high"), F.when(even, low).otherwise(d["low"]).alias("low"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), digits, turned, lambda d: d["high"] * b + d["low"])

    walk = F.sequence(F.lit(1), F.lit(WALK))
    return F.aggregate(walk, permuted(number), lambda x, _: F.when(x < n, x).otherwise(permuted(x)))


def numbered(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` ``rows`` with a gapless ``row_number`` from 0 that depends on the rows alone, not on their partitions.

    Equal rows are numbered as one row with a count, so that many copies of a
    row don't meet in one task's sort.
    """
    columns = rows.columns
    copies = rows.groupBy(*columns).agg(F.count("*").alias("__copies"))
    n_buckets = max(1, n // ROWS_PER_BUCKET)
    digest = F.xxhash64(F.lit("order"), *columns)
    copies = copies.withColumn("__order", digest).withColumn("__bucket", F.pmod(F.col("__order"), F.lit(n_buckets)))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = copies.groupBy("__bucket").agg(F.sum("__copies").alias("__size")).select("__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__bucket").orderBy("__order", *columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = copies.withColumn("__before", F.coalesce(F.sum("__copies").over(inside), F.lit(0))).join(offsets, "__bucket")
    first = F.col("__offset") + F.col("__before")
    return placed.select(*columns, F.explode(F.sequence(first, first + F.col("__copies") - 1)).alias("row_number"))


def shuffled_shards(rows: DataFrame, n_shards: int = 16, seed: int = 1) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: a random-looking order, the same at every run.

    Shards' row counts differ by one at most, and slots are gapless from 0.
    Shard and slot of row number r follow from r, the row count and the seed
    alone.  Nulls, equal rows and an empty table are fine.
    """
    n = rows.count()
    place = feistel(F.col("row_number"), max(n, 1), seed)
    placed = numbered(rows, n).withColumn("row_number", place)
    return placed.select(*rows.columns, (F.col("row_number") % n_shards).cast("int").alias("shard"), F.floor(F.col("row_number") / n_shards).cast("long").alias("slot"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All documents, by id, size and checksum, in 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffled_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
