"""Scans of the captured tables, always with a declared schema.

A declared schema keeps every scan stable (no inference pass over the data)
and lets Parquet prune columns and push filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railyard import schemas
from railyard.session import add_to_workers


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a ``.parquet`` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).route_responses``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        add_to_workers(spark)
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
