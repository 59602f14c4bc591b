"""Gold layer: daily punctuality of the trains on a corridor.

A train belongs to a corridor when one of its train-dimension rows has the
corridor's category and a stop list running from the origin to the
destination. Every stop of such a train then counts, whatever the stop's
date or category. Per train and day the gold row holds the departure delay at
the origin and the arrival delay at the destination; other stations and
missing delays count as 0, so early running shows only when nothing else was
recorded that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.config import cut_lineage
from railhouse.functions import route_matches, route_string, utc_date
from railhouse.plans.bronze import bronze_runs
from railhouse.plans.silver import (
    aggregate_stops,
    keyed_stops,
    keyless_events,
    order_columns,
    stop_facts,
    train_route_ends,
    train_routes,
)
from railhouse.sources.lake import Lake
from railhouse.sources.tables import read_table, train_runs

# The default corridor: Kajaani to Pasila, long-distance trains.
DEFAULT_ORIGIN = "KAJ"
DEFAULT_DESTINATION = "PSL"
DEFAULT_CATEGORY = "Long-distance"

GOLD_COLUMNS = ["train_id", "day", "KAJ_departure_timeliness", "HKI_arrival_timeliness"]


def qualifying_routes(routes: DataFrame, origin, destination, category) -> DataFrame:
    """Train-dimension rows that qualify for a corridor (values or columns)."""
    cat = F.lit(category) if isinstance(category, str) else category
    return routes.filter(
        (F.col("train_category") == cat) & route_matches(route_string("stop_names", ","), origin, destination)
    )


def stop_day() -> F.Column:
    """The day a stop counts for: its scheduled arrival's, or its departure's where it has no arrival."""
    return utc_date(F.coalesce(F.col("arrival_schedule"), F.col("departure_schedule")))


def _timeliness(facts: DataFrame, origin, destination) -> DataFrame:
    o = F.lit(origin) if isinstance(origin, str) else origin
    d = F.lit(destination) if isinstance(destination, str) else destination
    dep = F.when(F.col("station_name") == o, F.coalesce(F.col("departure_lateness"), F.lit(0))).otherwise(F.lit(0))
    arr = F.when(F.col("station_name") == d, F.coalesce(F.col("arrival_lateness"), F.lit(0))).otherwise(F.lit(0))
    return facts.withColumn("_dep", dep.cast("long")).withColumn("_arr", arr.cast("long")).withColumn("day", stop_day())


def corridor_timeliness(
    facts: DataFrame,
    routes: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    destination: str = DEFAULT_DESTINATION,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Per qualifying train and day: origin departure and destination arrival timeliness.

    The qualifying train ids are a semi-join filter on the stop facts. Their
    number is bounded by the number of train numbers, not by history; adaptive
    execution turns the join into a broadcast when the filtered side is small
    at run time and keeps a shuffle join otherwise.
    """
    trains = qualifying_routes(routes, origin, destination, category).select("train_id")
    return train_day_delays(facts.join(trains, on="train_id", how="left_semi"), (), origin, destination)


def train_day_delays(
    facts: DataFrame, extra_keys: Sequence[str] = (), origin: str = DEFAULT_ORIGIN, destination: str = DEFAULT_DESTINATION
) -> DataFrame:
    """Per train and day (and ``extra_keys``), on the corridor or not: the gold columns."""
    return _timeliness(facts, origin, destination).groupBy("train_id", "day", *extra_keys).agg(
        F.max("_dep").alias("KAJ_departure_timeliness"),
        F.max("_arr").alias("HKI_arrival_timeliness"),
    )


def candidate_trains(bronze: DataFrame, origin: str, category: str) -> DataFrame:
    """Train numbers that can qualify for a corridor: a superset, cheap to find.

    A qualifying train has a row of the corridor's category, and its route
    string starts with the origin, so some event's station code starts with
    the origin. Both conditions are checked with narrow scans and distinct
    train numbers; the exact rule is applied afterwards on these trains only.
    """
    with_category = bronze.filter(F.col("trainCategory") == F.lit(category)).select("trainNumber").distinct()
    stations = F.col("timeTableRows")["stationShortCode"]
    at_origin = (
        bronze.filter(F.exists(stations, lambda s: s.startswith(F.lit(origin))))
        .select("trainNumber")
        .distinct()
    )
    return with_category.join(at_origin, "trainNumber", "left_semi")


def stop_facts_of(bronze: DataFrame, trains: DataFrame, causes: bool = True) -> DataFrame:
    """Stop facts of the given trains (column train_id), plus the NULL-keyed stop, which may belong to any train."""
    subset = bronze.join(trains, F.col("trainNumber") == F.col("train_id"), "left_semi")
    null_keyed = aggregate_stops(keyless_events(bronze, causes), order_columns(bronze))
    return keyed_stops(subset, causes).unionByName(null_keyed)


def corridor_timeliness_from_bronze(
    bronze: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    destination: str = DEFAULT_DESTINATION,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Gold straight from bronze, doing the per-stop and per-train work only for candidate trains.

    Equal to ``corridor_timeliness(stop_facts(bronze), train_routes(bronze))``:
    every row of a candidate train is kept, so its route ends are exact, and
    the one stop that mixes trains (events with a NULL key) is collapsed over
    all of bronze. Neither cause texts nor stop lists are read or built. The
    qualifying train numbers are checkpointed, so they are found once.
    """
    candidates = cut_lineage(candidate_trains(bronze, origin, category))
    ends = train_route_ends(bronze.join(candidates, "trainNumber", "left_semi"))
    trains = cut_lineage(qualifying_routes(ends, origin, destination, category))
    return corridor_timeliness(stop_facts_of(bronze, trains, causes=False), trains, origin, destination, category)


def corridor_pairs(routes: DataFrame, corridors: DataFrame) -> DataFrame:
    """Each corridor with each of its trains: corridor_id, train_id, _origin, _destination.

    Corridors are matched to train-dimension rows by category (an equi-join)
    and then by route ends.
    """
    c = corridors.select(
        "corridor_id",
        F.col("origin").alias("_origin"),
        F.col("destination").alias("_destination"),
        F.col("train_category").alias("_category"),
    )
    return (
        routes.join(c, routes["train_category"] == c["_category"], "inner")
        .filter(route_matches(route_string("stop_names", ","), F.col("_origin"), F.col("_destination")))
        .select("corridor_id", "train_id", "_origin", "_destination")
        .dropDuplicates(["corridor_id", "train_id"])
    )


def corridor_timeliness_all(facts: DataFrame, routes: DataFrame, corridors: DataFrame) -> DataFrame:
    """Gold for every corridor at once, one row per (corridor, train, day)."""
    pairs = corridor_pairs(routes, corridors)
    rows = _timeliness(facts.join(pairs, on="train_id", how="inner"), F.col("_origin"), F.col("_destination"))
    return rows.groupBy("corridor_id", "train_id", "day").agg(
        F.max("_dep").alias("departure_timeliness"),
        F.max("_arr").alias("arrival_timeliness"),
    )


def build_layers(
    spark: SparkSession, runs: DataFrame, lake: Lake | None = None, write_bronze: bool = True
) -> dict[str, DataFrame]:
    """Write bronze, both silver tables and gold from fetched runs; return them read back.

    Each layer is read back from its written table before the next one is
    built, so no layer is computed twice and lineage stays short. With
    ``write_bronze=False`` bronze stays a plan over the runs (it is the runs
    plus a key, so reading it costs the same as reading a copy of it).
    """
    lake = lake or Lake(spark)
    bronze = (
        lake.replace_table("bronze", "bronze_runs", bronze_runs(runs)) if write_bronze else bronze_runs(runs)
    )
    facts, routes = (
        lake.replace_table("silver", "stop_facts", stop_facts(bronze)),
        lake.replace_table("silver", "train_routes", train_routes(bronze)),
    )
    gold = lake.replace_table("gold", "corridor_timeliness", corridor_timeliness(facts, routes))
    return {"bronze_runs": bronze, "stop_facts": facts, "train_routes": routes, "corridor_timeliness": gold}


def corridor_timeliness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold for the default corridor over every fetched run, written to the gold layer."""
    lake = Lake.for_source(spark, source_dir)
    gold = corridor_timeliness_from_bronze(bronze_runs(train_runs(spark, source_dir)))
    return lake.replace_table("gold", "corridor_timeliness", gold)


def corridor_timeliness_all_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold for every corridor of the corridors table."""
    bronze = bronze_runs(train_runs(spark, source_dir))
    return corridor_timeliness_all(stop_facts(bronze, causes=False), train_route_ends(bronze), read_table(spark, source_dir, "corridors"))
