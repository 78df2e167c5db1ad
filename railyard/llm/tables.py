"""Reads the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.session import add_to_workers


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, with this package at hand on the Python workers."""
    add_to_workers(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
