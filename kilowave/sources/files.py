"""Reading the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one input table stored as ``<source_dir>/<name>.parquet``.

    Parquet gives column pruning and filter pushdown to every query on top.
    """
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
