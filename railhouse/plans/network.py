"""Network jobs: which stations reach which, and the network's connected parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railhouse.operators.graph import connected_components, reachability, station_links
from railhouse.sources.tables import train_runs


def station_reachability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations reachable from each station by scheduled links, with the fewest links."""
    return reachability(station_links(train_runs(spark, source_dir)))


def station_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected parts of the network formed by scheduled links."""
    return connected_components(station_links(train_runs(spark, source_dir)))
