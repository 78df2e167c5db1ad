"""Tables kept in one folder per shard, and the archive of an earlier run's pages.

A shard's rows lie under ``shard_<i>_of_<N>``, so a reader that wants some
shards opens only their folders.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from railyard.operators.outcomes import as_timestamp
from railyard.sources.csv_io import CSV_WRITE_OPTIONS

#: Shards of the earlier run whose pages are archived, and the tier of its first shard among stored responses.
ARCHIVE_SHARDS, FIRST_TIER = 4, 2
ARCHIVE = "shard int, response_id long, url string, start_id int, end_id int, code int, fetched_at timestamp, body binary"


def shard_folder(shard: int, shards: int) -> str:
    return f"shard_{shard}_of_{shards}"


def write_by_shard(df: DataFrame, path: str, shards: int, fmt: str = "csv") -> None:
    """Add rows to the folders of their shards (column ``shard``, which stays in the rows).

    One pass writes the files of all shards aside; complete files then move
    into the folders, under names that sort by time.  A row whose shard isn't
    one of 0 to ``shards`` - 1 raises before anything moves.
    """
    spark = df.sparkSession
    root, written_at = path.rstrip("/"), f"{time.time_ns():020d}"
    aside = f"{root}/_{written_at}-{uuid.uuid4().hex[:8]}"
    known = F.when(F.col("shard").between(0, shards - 1), F.col("shard")).otherwise(F.raise_error(F.lit(f"shard is not from 0 to {shards - 1}")).cast("int"))
    writer = df.withColumn("_folder", known).write.partitionBy("_folder").format(fmt)
    writer.options(**(CSV_WRITE_OPTIONS if fmt == "csv" else {})).save(aside)
    new_path, fs = _files(spark, root)
    for shard in range(shards):
        folder = new_path(f"{root}/{shard_folder(shard, shards)}")
        for file in fs.globStatus(new_path(f"{aside}/_folder={shard}/*")) or []:
            fs.mkdirs(folder)
            if not fs.rename(file.getPath(), new_path(folder, f"{written_at}-{file.getPath().getName()}")):
                raise OSError(f"cannot move {file.getPath()} to {folder}")
    fs.delete(new_path(aside), True)


def _files(spark: SparkSession, path: str):
    """The path type and the file system of ``path``."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path, new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def shard_folders(spark: SparkSession, path: str, shards: int, wanted: list[int] | None = None) -> list[str]:
    """Folders of the ``wanted`` shards (default all) that exist under ``path``."""
    new_path, fs = _files(spark, path)
    folders = [f"{path.rstrip('/')}/{shard_folder(s, shards)}" for s in sorted(set(range(shards) if wanted is None else wanted))]
    return [f for f in folders if fs.exists(new_path(f))]


def write_page_archive(responses: DataFrame, path: str, shards: int = ARCHIVE_SHARDS) -> None:
    """Store the pages that an earlier run of ``shards`` shards left among ``responses``, as Parquet in one folder per shard."""
    shard = F.col("tier") - FIRST_TIER
    own = responses.where(F.col("tier").between(FIRST_TIER, FIRST_TIER + shards - 1)).withColumn("shard", shard)
    write_by_shard(own.select("shard", "response_id", "url", "start_id", "end_id", "code", "fetched_at", "body"), path, shards, "parquet")


def scan_page_archive(spark: SparkSession, path: str, shards: list[int] | None = None, since=None, until=None,
                      of: int = ARCHIVE_SHARDS) -> DataFrame:
    """Archived pages of the chosen ``shards`` (default all), fetched from ``since`` to ``until``, both included.

    Every response counts, whatever its code or age.  Only the folders of
    chosen shards are opened; a shard without one gives no rows.
    """
    folders = shard_folders(spark, path, of, shards)
    pages = spark.read.schema(ARCHIVE).parquet(*folders) if folders else spark.createDataFrame([], ARCHIVE)
    if since is not None:
        pages = pages.where(F.col("fetched_at") >= as_timestamp(since))
    if until is not None:
        pages = pages.where(F.col("fetched_at") <= as_timestamp(until))
    return pages


def as_responses(pages: DataFrame) -> DataFrame:
    """Archived pages as stored responses again, so that a new run can reuse them like its own."""
    return pages.select(
        "response_id", "url", "start_id", "end_id", (F.col("shard") + FIRST_TIER).alias("tier"), "code",
        F.lit(True).alias("from_cache"), F.lit(False).alias("timed_out"), F.lit(None).cast("string").alias("error"),
        F.lit(0.0).alias("elapsed"), "fetched_at", F.lit(None).cast("string").alias("content_type"), "body",
    )
