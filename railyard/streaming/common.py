"""Stream sources, idempotent batch sinks, and running a query until its source is drained."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from railyard.session import file_system


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder as a stream; new files in the folder arrive as new data."""
    r = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    target, fs = file_system(spark, path)
    if fs.exists(target) and fs.getFileStatus(target).isFile():
        # A single file is watched through a glob that matches only itself.
        r = r.option("basePath", os.path.dirname(path))
        path = path[:-1] + "[" + path[-1] + "]"
    return r.load(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output into its own partition, replacing a replayed attempt."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder)
    )


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """All batch partitions written so far, or those before ``before``; empty where none was written.

    Any other failure to read raises, so that no batch takes written rows for missing.
    """
    schema = f"{schema}, batch_id long"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(folder)
    return df if before is None else df.filter(F.col("batch_id") < before)


def write_buckets(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write whole buckets (column ``bucket``) as this batch's version of them."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).repartition("bucket")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(folder)
    )


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """Bucket and batch of every version that lies in ``folder``."""
    target, fs = file_system(spark, f"{folder}/bucket=*/batch_id=*")
    found = [f.getPath() for f in fs.globStatus(target) or []]
    return [(int(p.getParent().getName().split("=")[1]), int(p.getName().split("=")[1])) for p in found]


def newest_buckets(spark: SparkSession, folder: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each bucket, among those before ``before``."""
    newest: dict[int, int] = {}
    for bucket, batch in _versions(spark, folder):
        if before is None or batch < before:
            newest[bucket] = max(batch, newest.get(bucket, batch))
    return newest


def read_buckets(spark: SparkSession, folder: str, versions: dict[int, int], schema: str) -> DataFrame:
    """Rows of the given versions of buckets, with their ``bucket``."""
    schema = f"{schema}, bucket int"
    if not versions:
        return spark.createDataFrame([], schema)
    paths = [f"{folder}/bucket={b}/batch_id={v}" for b, v in versions.items()]
    return spark.read.schema(f"{schema}, batch_id long").option("basePath", folder).parquet(*paths).drop("batch_id")


def drop_buckets(spark: SparkSession, folder: str, replaced: dict[int, int], made: set[tuple[int, int]]) -> None:
    """Remove versions older than those in ``replaced``, which a replay of the running batch would still read.

    Only versions in ``made``, which this run wrote itself, are removed.
    """
    for bucket, batch in [m for m in made if m[1] < replaced.get(m[0], m[1])]:
        target, fs = file_system(spark, f"{folder}/bucket={bucket}/batch_id={batch}")
        fs.delete(target, True)
        made.discard((bucket, batch))


def run_to_completion(writer) -> None:
    """Start a query with ``trigger(availableNow=True)`` and wait until it has drained its source."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
