"""Ordered neighbours per key without gathering a key's rows in one task.

``previous_row`` gives each row the row before it in (ts, tie) order within
its key.  A window partitioned by key alone would put a hot key — one pair can
hold a large share of all captures — into a single task.  Instead each key's
timeline is cut into time buckets (a salt derived from the order itself):
the window runs per (key, bucket), and the first row of a bucket takes the
last row of the nearest earlier bucket, found on the much smaller table of
one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def previous_row(df: DataFrame, keys: list[str], ts: str, tie: str, values: list[str],
                 bucket_seconds: int = 86400) -> DataFrame:
    """Add ``prev_<v>`` for each value column: that of the previous row of the key."""
    b = F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).alias("_bucket")
    rows = df.withColumn("_bucket", b)
    order = F.struct(ts, tie)
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts, tie)
    inner = rows
    for v in values:
        inner = inner.withColumn(f"prev_{v}", F.lag(v).over(w))
    inner = inner.withColumn("_first_in_bucket", F.row_number().over(w) == 1)

    last_per_bucket = rows.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*values), order).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last_per_bucket.select(
        *keys, "_bucket", F.lag("_last").over(wb).alias("_carry")
    )
    out = inner.join(carried, [*keys, "_bucket"], "left")
    for v in values:
        out = out.withColumn(
            f"prev_{v}",
            F.when(F.col("_first_in_bucket"), F.col(f"_carry.{v}")).otherwise(F.col(f"prev_{v}")),
        )
    return out.drop("_bucket", "_first_in_bucket", "_carry")


def running_totals(df: DataFrame, partition: list[str], order: list[str], bucket: Column,
                   sums: dict[str, Column], position: str | None = None) -> DataFrame:
    """Running sums (and a 1-based position) in ``order`` within ``partition``, without one task per partition.

    ``bucket`` must grow with ``order`` inside a partition (for example
    ``line_no div 10000``).  Rows are summed per (partition, bucket) window;
    each bucket then adds the totals of all earlier buckets, taken from the
    small table of one row per bucket.
    """
    from pyspark.sql import functions as F

    b = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(*partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b
    names = list(sums)
    for name, expr in sums.items():
        inner = inner.withColumn(f"_in_{name}", F.sum(expr).over(w_in))
    if position:
        inner = inner.withColumn("_in_pos", F.count(F.lit(1)).over(w_in))
    per_bucket = b.groupBy(*partition, "_bucket").agg(
        *[F.sum(expr).alias(f"_b_{name}") for name, expr in sums.items()],
        F.count(F.lit(1)).alias("_b_pos"),
    )
    w_b = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *partition, "_bucket",
        *[F.coalesce(F.sum(f"_b_{n}").over(w_b), F.lit(0)).alias(f"_c_{n}") for n in names],
        F.coalesce(F.sum("_b_pos").over(w_b), F.lit(0)).alias("_c_pos"),
    )
    out = inner.join(carry, [*partition, "_bucket"])
    for n in names:
        out = out.withColumn(n, F.col(f"_c_{n}") + F.col(f"_in_{n}"))
    if position:
        out = out.withColumn(position, (F.col("_c_pos") + F.col("_in_pos")).cast("long"))
    drop = [c for c in out.columns if c.startswith(("_in_", "_c_", "_b_"))] + ["_bucket"]
    return out.drop(*drop)
