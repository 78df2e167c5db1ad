"""Session helpers: where jobs keep checkpoints and working tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``, or else the context's.

    Where neither is set, a local session gets a temporary folder; on a
    cluster, whose machines share no such folder, this raises.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local[") and context.master != "local":
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="railyard-checkpoints-"))
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "railyard", f"{name}-{uuid.uuid4().hex[:12]}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A ``work_dir`` that goes when the application ends."""
    path = work_dir(spark, name)
    target, fs = file_system(spark, path)
    fs.mkdirs(target)
    fs.deleteOnExit(target)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps start from the written files, so a lost executor never replays
    the plan that produced them.  Writing a table computes the plan once (an
    unpersisted reliable checkpoint would compute it twice).  The table goes
    when the application ends; ``drop_table`` removes it earlier.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/railyard/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    target, fs = file_system(spark, path)
    fs.deleteOnExit(target)
    table = spark.read.schema(df.schema).parquet(path)
    table._written_to = path
    return table


def drop_table(table: DataFrame) -> None:
    """Remove the files of a table that ``cut_lineage`` returned; nothing may read it afterwards."""
    target, fs = file_system(table.sparkSession, table._written_to)
    fs.delete(target, True)


def file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def add_to_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers (``addPyFile`` of a zip), once per context.

    Jobs with Arrow UDFs need the package importable on executors; a cluster
    deployment would pass the same zip with ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_railyard_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="railyard-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    sc._railyard_shipped = True
