"""Reports that explain and audit a corridor's punctuality figures.

- which causes were reported on the days a train arrived late;
- how often each train category arrives within three minutes;
- which published figures changed when days were fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.config import cut_lineage
from railhouse.operators.versions import current_runs
from railhouse.plans.bronze import bronze_runs
from railhouse.plans.gold import corridor_pairs, corridor_timeliness_from_bronze, stop_day, stop_facts_of
from railhouse.plans.monitoring import first_staged_runs, latest_staged_runs
from railhouse.plans.silver import train_route_ends
from railhouse.sources.tables import read_table, train_runs

PUNCTUAL_MINUTES = 3


def corridor_delay_causes(gold: DataFrame, facts: DataFrame) -> DataFrame:
    """Per cause category: the late train-days it was reported on and their arrival minutes.

    ``gold`` is a corridor's timeliness and ``facts`` the stop facts of its
    trains. A train-day with several categories counts in full in each; late
    train-days without any form one row with a NULL category.
    """
    late = gold.filter("HKI_arrival_timeliness > 0").select(
        "train_id", "day", F.col("HKI_arrival_timeliness").alias("minutes")
    )
    reported = (
        facts.select("train_id", stop_day().alias("day"), F.explode("lateness_causes").alias("c"))
        .filter("c.categoryCode is not null")
        .groupBy(F.col("train_id").alias("_train"), F.col("day").alias("_day"), F.col("c.categoryCode").alias("category_code"))
        .agg(F.max("c.categoryName").alias("name"))
    )
    same_day = (F.col("train_id") == F.col("_train")) & F.col("day").eqNullSafe(F.col("_day"))
    return late.join(reported, same_day, "left").groupBy("category_code").agg(
        F.max("name").alias("category_name"),
        F.count(F.lit(1)).alias("train_days"),
        F.sum("minutes").alias("arrival_minutes"),
    )


def corridor_punctuality_by_category(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per corridor and train category: runs that call at the destination, and the punctual share of the measured ones.

    ``current`` holds the current version of every run, ``pairs`` the trains
    of each corridor. A run that arrives at the destination several times
    counts with its greatest delay.
    """
    runs = current.join(pairs, F.col("trainNumber") == F.col("train_id"))
    arrivals = F.filter(
        "timeTableRows", lambda e: (e["type"] == "ARRIVAL") & (e["stationShortCode"] == F.col("_destination"))
    )
    arrived = runs.withColumn("_arrivals", arrivals).filter(F.size("_arrivals") > 0)
    delay = F.array_max(F.col("_arrivals")["differenceInMinutes"])
    return (
        arrived.select("corridor_id", F.col("trainCategory").alias("train_category"), delay.alias("delay"))
        .groupBy("corridor_id", "train_category")
        .agg(
            F.count(F.lit(1)).alias("train_days"),
            F.count("delay").alias("measured"),
            F.count_if(F.col("delay") <= PUNCTUAL_MINUTES).alias("punctual"),
        )
        .withColumn("punctual_share", F.try_divide("punctual", "measured"))
    )


def restated_timeliness(runs: DataFrame) -> DataFrame:
    """Train-days whose corridor figures differ between each day's first and latest fetch.

    Gold is built once from either set of fetches. A train-day that only one
    of them has shows NULL for the other.
    """
    builds = {"first": first_staged_runs(runs), "latest": latest_staged_runs(runs)}
    first, latest = [
        corridor_timeliness_from_bronze(bronze_runs(staged)).withColumn("build", F.lit(name)) for name, staged in builds.items()
    ]
    figures = [("departure", "KAJ_departure_timeliness"), ("arrival", "HKI_arrival_timeliness")]
    both = first.unionByName(latest).groupBy("train_id", "day").agg(
        *[
            F.max(F.when(F.col("build") == build, F.col(column))).alias(f"{build}_{figure}")
            for figure, column in figures
            for build in builds
        ]
    )
    return both.filter(
        ~F.col("first_departure").eqNullSafe(F.col("latest_departure"))
        | ~F.col("first_arrival").eqNullSafe(F.col("latest_arrival"))
    )


def corridor_delay_causes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Causes behind the default corridor's late arrivals, over every fetched run."""
    bronze = bronze_runs(train_runs(spark, source_dir))
    gold = cut_lineage(corridor_timeliness_from_bronze(bronze))
    return corridor_delay_causes(gold, stop_facts_of(bronze, gold))


def corridor_punctuality_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Punctuality of every corridor's trains by category, from the current version of every run."""
    runs = train_runs(spark, source_dir)
    pairs = corridor_pairs(train_route_ends(bronze_runs(runs)), read_table(spark, source_dir, "corridors"))
    current = current_runs(runs, ["trainCategory"], ["stationShortCode", "type", "differenceInMinutes"])
    return corridor_punctuality_by_category(current, pairs)


def restated_timeliness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default corridor figures that changed between first and latest fetches."""
    return restated_timeliness(train_runs(spark, source_dir))
