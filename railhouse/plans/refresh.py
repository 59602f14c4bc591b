"""Incremental refresh: apply newly fetched days and refresh only what they change.

A batch of fetched rows replaces the staged days for which it brings a later
fetch or more rows of the same one. The layers then change as follows, and nothing else is rewritten:

- bronze and stop facts are stored by departure day, and a stop belongs to
  one run and so to one day: only the replaced days' folders are rewritten;
- train routes and gold span all days. They follow from summaries by day (see
  ``day_summaries``), of which only those of the replaced days are made anew.
  Routes are put together when they are read; gold is written.

Staging is written last. A run that was stopped before that finds the same
changes again and repeats every step with the same result; a run after it finds
nothing new to stage, so repeating a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.plans.bronze import bronze_runs
from railhouse.plans.day_summaries import DAY, DaySummaries
from railhouse.plans.silver import keyed_stops
from railhouse.schema import FETCHED_RUN_SCHEMA
from railhouse.sources import folders
from railhouse.sources.lake import Lake
from railhouse.sources.staging import staging_winners, write_staged_days
from railhouse.sources.tables import train_runs


class IncrementalLayers:
    """Bronze, silver and gold kept current batch by batch in one lake."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.bronze_dir = lake.path("bronze", "bronze_runs")
        self.facts_dir = lake.path("silver", "stop_facts_by_day")
        self.summaries = DaySummaries(spark, lake.path("silver", "day_summaries"))

    def bronze(self, days: list[str] | None = None) -> DataFrame | None:
        """Bronze runs, of given departure days only if named."""
        runs = folders.read_days(self.spark, self.bronze_dir, DAY)
        if runs is None:
            return None
        return (runs if days is None else runs.filter(F.col(DAY).isin(days))).drop(DAY)

    def stop_facts(self) -> DataFrame | None:
        facts = folders.read_days(self.spark, self.facts_dir, DAY)
        return None if facts is None else facts.drop(DAY).unionByName(self.summaries.null_stop())

    def train_routes(self) -> DataFrame:
        return self.summaries.train_routes()

    def gold(self) -> DataFrame:
        return self.lake.read("gold", "corridor_timeliness")

    def apply(self, batch: DataFrame, batch_id: str | None = None) -> int:
        """Apply one batch of fetched rows; return the number of replaced days.

        ``batch_id`` tells a batch that is applied again from one that brings
        more copies of the same rows; without it, batches of equal content are one.
        """
        winners = staging_winners(self.spark, batch, self.lake, batch_id)
        days = [r[0] for r in winners.select("departureDate").distinct().collect()]
        if days:
            runs = bronze_runs(winners)
            folders.replace_days(runs.withColumn(DAY, F.col("departureDate")), self.bronze_dir, DAY, days, True)
            keyed = keyed_stops(runs, extra_keys=["departureDate"])
            folders.replace_days(keyed.withColumnRenamed("departureDate", DAY), self.facts_dir, DAY, days)
            self.summaries.update(days, self.bronze)
            self.lake.replace_table("gold", "corridor_timeliness", self.summaries.gold())
            write_staged_days(winners, self.lake)
        return len(days)


def refresh_batch(spark: SparkSession, batch: DataFrame, lake: Lake, batch_id: str | None = None) -> DataFrame:
    """Apply one batch of fetched rows and return the refreshed gold rows."""
    layers = IncrementalLayers(spark, lake)
    layers.apply(batch, batch_id)
    return layers.gold()


def incremental_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the fetches not yet processed, then return the refreshed gold table.

    The source holds whole fetches, so what it holds of a day's latest fetch
    replaces what an earlier run of this job found of it.
    """
    lake = Lake.for_source(spark, source_dir, "incremental")
    runs = train_runs(spark, source_dir).select(*FETCHED_RUN_SCHEMA.fieldNames())
    return refresh_batch(spark, runs, lake, "whole source")
