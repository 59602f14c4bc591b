"""Reading source tables.

A source folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Reads are lazy: Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def train_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched runs: one row per run per day fetch, with the nested event array."""
    return read_table(spark, source_dir, "train_runs")
