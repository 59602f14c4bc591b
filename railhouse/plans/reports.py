"""Reports over the gold and silver layers.

The punctuality report's figures (train list, means and totals), its chart
series, a top-ten list, weekly summaries, the corridor's qualifying trains,
per-cause rows and a data preview. All read layer outputs, which are small
compared with the feed, and reduce them with built-in aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.config import cut_lineage
from railhouse.plans.bronze import BRONZE_COLUMNS, bronze_runs
from railhouse.plans.gold import (
    DEFAULT_CATEGORY,
    DEFAULT_DESTINATION,
    DEFAULT_ORIGIN,
    candidate_trains,
    corridor_timeliness_from_bronze,
    qualifying_routes,
)
from railhouse.plans.silver import stop_facts, train_routes
from railhouse.sources.tables import train_runs

DEP, ARR = "KAJ_departure_timeliness", "HKI_arrival_timeliness"


def timeliness_summary(gold: DataFrame) -> DataFrame:
    """One row: sorted train list, means and totals of both timeliness columns.

    Means are also given in whole minutes, halves rounded to even.
    """
    agg = gold.agg(
        F.array_sort(F.collect_set("train_id")).alias("trains"),
        F.avg(DEP).alias("departure_mean"),
        F.avg(ARR).alias("arrival_mean"),
        F.coalesce(F.sum(DEP), F.lit(0)).cast("long").alias("departure_total"),
        F.coalesce(F.sum(ARR), F.lit(0)).cast("long").alias("arrival_total"),
    )
    return agg.withColumn("departure_mean_minutes", F.bround("departure_mean", 0).cast("long")).withColumn(
        "arrival_mean_minutes", F.bround("arrival_mean", 0).cast("long")
    )


def report_daily_series(gold: DataFrame) -> DataFrame:
    """Bar heights per (day, train): mean timeliness, ordered by day (NULL first) then train."""
    series = gold.groupBy("day", "train_id").agg(
        F.avg(DEP).alias("departure_timeliness"), F.avg(ARR).alias("arrival_timeliness")
    )
    return series.orderBy(F.col("day").asc_nulls_first(), F.col("train_id").asc())


def worst_corridor_trains_topk(gold: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` trains by total arrival timeliness, ties to the smaller train id.

    Totals are one row per train; the top-k is a global sort with a limit,
    which Spark plans as a per-task top-k followed by a final merge.
    """
    totals = gold.groupBy("train_id").agg(
        F.sum(ARR).cast("long").alias("total_arrival"),
        F.sum(DEP).cast("long").alias("total_departure"),
        F.count(F.lit(1)).alias("days"),
    )
    top = totals.orderBy(F.col("total_arrival").desc_nulls_last(), F.col("train_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_arrival").desc_nulls_last(), F.col("train_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "train_id", "total_arrival", "total_departure", "days")


def weekly_corridor_summary(gold: DataFrame) -> DataFrame:
    """Per train and Monday-started week: days, totals and means of both columns."""
    week_start = F.date_trunc("week", F.col("day")).cast("date")
    return (
        gold.filter(F.col("day").isNotNull())
        .groupBy("train_id", week_start.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum(DEP).cast("long").alias("departure_total"),
            F.sum(ARR).cast("long").alias("arrival_total"),
            F.avg(DEP).alias("departure_mean"),
            F.avg(ARR).alias("arrival_mean"),
        )
    )


def corridor_trains(
    routes: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    destination: str = DEFAULT_DESTINATION,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Train-dimension rows qualifying for a corridor, with route string and stop count."""
    return qualifying_routes(routes, origin, destination, category).select(
        "train_id", "train_category", "stop_names_string", F.size("stop_names").alias("stops")
    )


def stop_cause_details(facts: DataFrame) -> DataFrame:
    """One row per cause attached to a silver stop, repeats kept."""
    return facts.select("stop_sk", "train_id", "station_name", F.explode("lateness_causes").alias("c")).select(
        "stop_sk",
        "train_id",
        "station_name",
        F.col("c")["id"].alias("cause_id"),
        F.col("c")["categoryCode"].alias("category_code"),
        F.col("c")["detailedCategoryCode"].alias("detailed_category_code"),
        F.col("c")["thirdCategoryCode"].alias("third_category_code"),
        F.col("c")["passengerTerm"]["en"].alias("cause_text_en"),
    )


def preview_runs(bronze: DataFrame, n: int = 5) -> DataFrame:
    """A few bronze rows to look at; which ones is left to the scan."""
    return bronze.select(*BRONZE_COLUMNS).limit(n)


def _gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return corridor_timeliness_from_bronze(bronze_runs(train_runs(spark, source_dir)))


def timeliness_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeliness_summary(_gold(spark, source_dir))


def report_daily_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_daily_series(_gold(spark, source_dir))


def worst_corridor_trains_topk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return worst_corridor_trains_topk(_gold(spark, source_dir))


def weekly_corridor_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_corridor_summary(_gold(spark, source_dir))


def corridor_trains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = bronze_runs(train_runs(spark, source_dir))
    candidates = cut_lineage(candidate_trains(bronze, DEFAULT_ORIGIN, DEFAULT_CATEGORY))
    subset = bronze.join(candidates, "trainNumber", "left_semi")
    return corridor_trains(train_routes(subset))


def stop_cause_details_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stop_cause_details(stop_facts(bronze_runs(train_runs(spark, source_dir))))


def preview_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_runs(bronze_runs(train_runs(spark, source_dir)))
