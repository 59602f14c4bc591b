"""Bronze layer: every fetched run, keyed, unchanged and not deduplicated.

The run key ``route_sk`` hashes train number, departure date and operator. A
run fetched several times keeps one bronze row per fetch; repeats are left for
the uniqueness check to report rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions import surrogate_key
from railhouse.schema import RUN_FIELDS, RUN_FLAT_FIELDS
from railhouse.sources.lake import Lake
from railhouse.sources.tables import train_runs

BRONZE_COLUMNS = ["route_sk"] + RUN_FLAT_FIELDS


def route_key() -> F.Column:
    """Run key: MD5 of train number, departure date and operator id."""
    return surrogate_key("trainNumber", "departureDate", "operatorUICCode")


def bronze_runs(runs: DataFrame) -> DataFrame:
    """Key every run row; the feed fields and what tells where a row came from (fetch time or day file) pass through."""
    extra = [c for c in ["fetched_at", "file_path", "file_place"] if c in runs.columns]
    return runs.select(route_key().alias("route_sk"), *RUN_FIELDS, *extra)


def build_bronze(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write the bronze table from the fetched runs, replacing the previous one."""
    lake = lake or Lake.for_source(spark, source_dir)
    return lake.replace_table("bronze", "bronze_runs", bronze_runs(train_runs(spark, source_dir)))


def bronze_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze runs over every fetched row: route_sk and the twelve flat feed fields."""
    return build_bronze(spark, source_dir).select(*BRONZE_COLUMNS)
