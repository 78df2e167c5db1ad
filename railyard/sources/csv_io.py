"""Route and journal CSV files: scans that keep file order, and writers.

Shard CSV files differ in their headers (older runs lack ``train_type``), so a
scan takes each file's first row as its header and picks fields by column
name; a column a file lacks is null.  Row numbers come from the running row
id of the task that reads the file, so nothing is sorted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from railyard import schemas
from railyard.operators.dedup import ingest_rank

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_route_csv(spark: SparkSession, pattern: str, schema: T.StructType = schemas.ROUTE_CSV,
                   require_match: bool = True) -> DataFrame:
    """Rows of route CSV files matching ``pattern``: file_path, line_no (1-based data row), typed columns.

    Fields are matched by header name; empty fields read as null.  A quoted
    field may hold newlines, so each file is read by one task.  With
    ``require_match`` a pattern that matches no file raises.
    """
    try:
        physical = spark.read.text(pattern)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        if require_match:
            raise FileNotFoundError(f"no route file matches {pattern!r}") from e
        empty = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
                              *schema.fields])
        return spark.createDataFrame([], empty)
    # Every header that matters names a wanted column, so these lines bound the width.
    names_one = F.lit(False)
    for name in schema.names:
        names_one = names_one | F.col("value").contains(name)
    width = physical.filter(names_one).agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    columns = [f"c{i}" for i in range(width)]
    records = (
        spark.read.schema(", ".join(f"{c} STRING" for c in columns))
        .options(escape='"', multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(pattern)
        .select(F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("mid"),
                F.array(*columns).alias("fields"))
    )
    headers = records.groupBy("file_path").agg(F.min("mid").alias("first"), F.min_by("fields", "mid").alias("header"))
    data = records.join(headers, "file_path").filter(F.col("mid") > F.col("first"))
    cols = []
    for field in schema.fields:
        pos = F.array_position(F.col("header"), F.lit(field.name))
        text = F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))
        text = F.nullif(text, F.lit(""))
        cols.append((text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)).alias(field.name))
    return data.select("file_path", (F.col("mid") - F.col("first")).alias("line_no"), *cols)


def scan_journal_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Journal CSV lines as crawl_journal rows; a missing journal reads as an empty table."""
    rows = scan_route_csv(spark, pattern, schemas.JOURNAL_CSV, require_match=False)
    if "journal_file" in rows.columns:
        return rows
    return rows.select(F.col("file_path").alias("journal_file"), "line_no", *[f.name for f in schemas.JOURNAL_CSV.fields])


def publish_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV table at ``path``: header row, no index column, text as written."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def publish_versioned(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a new version under ``path``; readers switch to it when it is complete.

    Version folders sort by time, and the writer's success marker appears in
    one step, so there is no moment without a current version.
    """
    target = f"{path.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).options(**(CSV_WRITE_OPTIONS if fmt == "csv" else {})).save(target)
    return target


def read_versioned(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version that ``publish_versioned`` wrote."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v-*/_SUCCESS")
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root)
    if not found:
        raise FileNotFoundError(f"no complete version under {path}")
    newest = max(f.getPath().getParent().toString() for f in found)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(newest)


def append_rows(df: DataFrame, path: str, fmt: str = "csv") -> int:
    """Append rows to a table; an empty batch writes nothing.  Returns the rows written.

    Each batch gets a folder named by its time, ``<path>/append-<time>/``, so
    that file paths sort in the order of writing.  The count is observed while the rows are written, not by a second pass.
    """
    if df.isEmpty():
        return 0
    obs = Observation("append_rows")
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.format(fmt).save(f"{path.rstrip('/')}/append-{time.time_ns():020d}")
    return int(obs.get["n"])


def write_stops_by_train(stops: DataFrame, path: str) -> None:
    """One CSV folder per train; a new capture replaces only the trains it holds."""
    (
        stops.repartition("train_no").sortWithinPartitions("train_no", "stop_seq")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("train_no").options(**CSV_WRITE_OPTIONS).csv(path)
    )


STATION_CSV = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
])


def scan_stations_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """A published station CSV in file order: station_pos is the 0-based data row, counted over its part files.

    Ids that are not plain integers are left out; names are kept as written.
    """
    rows = ingest_rank(scan_route_csv(spark, pattern, STATION_CSV))
    sid = F.when(F.col("station_id").rlike(r"^\s*[0-9]+\s*$"), F.trim("station_id").try_cast("int"))
    return rows.select(
        sid.alias("station_id"), "station_name", (F.col("ingest_rank") - 1).alias("station_pos")
    ).filter(F.col("station_id").isNotNull())
