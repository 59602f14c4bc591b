"""Silver layer: stop facts and the train dimension.

``stop_facts`` collapses a run's events to one row per run and station, with
arrival and departure delays, schedules, actual times and causes side by side.
``train_routes`` gives each train number and category its operator, timetable
type and ordered list of departure stations across every loaded day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions import surrogate_key, zoneless
from railhouse.operators.events import EVENTS, explode_events, pruned_events
from railhouse.operators.route_days import order_columns, route_days, route_ends_from_days, routes_from_days
from railhouse.plans.bronze import bronze_runs
from railhouse.sources.lake import Lake
from railhouse.sources.tables import train_runs

STOP_FACT_COLUMNS = [
    "stop_sk",
    "train_id",
    "station_id",
    "station_name",
    "arrival_lateness",
    "departure_lateness",
    "arrival_schedule",
    "departure_schedule",
    "arrival_actual",
    "departure_actual",
]

TRAIN_ROUTE_COLUMNS = [
    "train_id",
    "train_category",
    "operator_id",
    "operator_code",
    "timetable_type",
    "stop_ids",
    "stop_names",
    "stop_names_string",
]


STOP_FIELDS = ["stationShortCode", "stationUICCode", "type", "scheduledTime", "actualTime", "differenceInMinutes"]


def stop_events(bronze: DataFrame, causes: bool = True) -> DataFrame:
    """Events of bronze runs with their stop key and ordering columns; causes only where asked for."""
    fields = [*STOP_FIELDS, "causes"] if causes else STOP_FIELDS
    return explode_events(bronze, fields, keep=["route_sk", *order_columns(bronze)]).withColumn(
        "stop_sk", surrogate_key("route_sk", "stationShortCode")
    )


def keyed_stops(bronze: DataFrame, causes: bool = True, extra_keys: list[str] = ()) -> DataFrame:
    """The stops that have a key, as ``aggregate_stops`` gives them.

    A stop belongs to one run. So a run's fetches are brought together whole
    and divided into stops in place: a run crosses the shuffle once, with one
    key, and its events are never sorted among those of other runs.
    """
    fields = [*STOP_FIELDS, "causes"] if causes else STOP_FIELDS
    order_cols = order_columns(bronze)
    runs = bronze.filter(F.col("route_sk").isNotNull() & F.col(EVENTS).isNotNull())
    runs = runs.select("route_sk", *order_cols, pruned_events(fields).alias(EVENTS)).repartition("route_sk")

    def events(fetch: F.Column) -> F.Column:
        order = [fetch[c].alias(c) for c in order_cols]
        return F.transform(fetch[EVENTS], lambda e, i: F.struct(i.alias("position"), *order, *[e[f].alias(f) for f in fields]))

    fetches = F.collect_list(F.struct(*order_cols, EVENTS))
    merged = runs.groupBy("route_sk", *extra_keys).agg(F.array_sort(F.flatten(F.transform(fetches, events))).alias("_events"))
    stations = F.array_compact(F.array_distinct(F.transform("_events", lambda e: e["stationShortCode"])))
    stops = merged.select(
        "route_sk",
        *extra_keys,
        F.explode(F.transform(stations, lambda s: F.filter("_events", lambda e: e["stationShortCode"] == s))).alias("_stop"),
    )
    first = F.col("_stop")[0]

    def greatest(field: str, kind: str) -> F.Column:
        return F.array_max(F.transform(F.filter("_stop", lambda e: e["type"] == kind), lambda e: e[field]))

    lists = F.transform(F.filter("_stop", lambda e: F.size(e["causes"]) > 0), lambda e: e["causes"]) if causes else None
    return stops.select(
        surrogate_key("route_sk", first["stationShortCode"]).alias("stop_sk"),
        *extra_keys,
        first["trainNumber"].alias("train_id"),
        first["stationUICCode"].alias("station_id"),
        first["stationShortCode"].alias("station_name"),
        greatest("differenceInMinutes", "ARRIVAL").alias("arrival_lateness"),
        greatest("differenceInMinutes", "DEPARTURE").alias("departure_lateness"),
        F.when(first["type"] == "ARRIVAL", zoneless(first["scheduledTime"])).alias("arrival_schedule"),
        F.when(first["type"] == "DEPARTURE", zoneless(first["scheduledTime"])).alias("departure_schedule"),
        greatest("actualTime", "ARRIVAL").alias("arrival_actual"),
        greatest("actualTime", "DEPARTURE").alias("departure_actual"),
        *([F.flatten(lists).alias("lateness_causes")] if causes else []),
    )


def keyless_events(bronze: DataFrame, causes: bool = True) -> DataFrame:
    """The events without a stop key, which are rare: their run has no key or they name no station."""
    unnamed = F.exists(F.col(EVENTS)["stationShortCode"], lambda s: s.isNull())
    return stop_events(bronze.filter(F.col("route_sk").isNull() | unnamed), causes).filter(F.col("stop_sk").isNull())


def stop_facts(bronze: DataFrame, causes: bool = True) -> DataFrame:
    """One row per run and station (``stop_sk``), arrival and departure pivoted.

    A run fetched several times shares its ``route_sk``, so all fetches of a
    run and station fall into one stop. Events are ordered by array position,
    then train number, departure date, fetch time and version; the first event
    gives the train, station and schedule columns (a schedule is kept only when
    the first event has that type). Delays and actual times are the greatest
    reported; causes are concatenated in event order, NULL lists skipped.
    Events whose station or run key is NULL share one NULL-keyed stop.
    """
    return keyed_stops(bronze, causes).unionByName(aggregate_stops(keyless_events(bronze, causes), order_columns(bronze)))


def aggregate_stops(ev: DataFrame, order_cols: list[str], extra_keys: list[str] = ()) -> DataFrame:
    """Collapse stop events (from ``stop_events``) to one row per ``stop_sk`` (and ``extra_keys``).

    One scan and one shuffle, with partial aggregation before it. Cause lists
    are collected in the same aggregate, only from events that carry any; the
    result has ``lateness_causes`` when the events have ``causes``.
    """
    keys = ["stop_sk", *extra_keys]
    order = F.struct("position", *order_cols)
    is_arr = F.col("type") == "ARRIVAL"
    is_dep = F.col("type") == "DEPARTURE"
    aggregates = [
        F.min_by(
            F.struct(
                F.col("trainNumber").alias("train_id"),
                F.col("stationUICCode").alias("station_id"),
                F.col("stationShortCode").alias("station_name"),
                F.col("type").alias("type"),
                F.col("scheduledTime").alias("scheduled"),
            ),
            order,
        ).alias("first"),
        F.max(F.when(is_arr, F.col("differenceInMinutes"))).alias("arrival_lateness"),
        F.max(F.when(is_dep, F.col("differenceInMinutes"))).alias("departure_lateness"),
        F.max(F.when(is_arr, F.col("actualTime"))).alias("arrival_actual"),
        F.max(F.when(is_dep, F.col("actualTime"))).alias("departure_actual"),
    ]
    causes = []
    if "causes" in ev.columns:
        reported = F.when(F.size("causes") > 0, F.struct(order.alias("o"), F.col("causes").alias("c")))
        aggregates.append(F.collect_list(reported).alias("_lists"))
        causes = [F.flatten(F.transform(F.array_sort("_lists"), lambda x: x["c"])).alias("lateness_causes")]
    first = F.col("first")
    return ev.groupBy(*keys).agg(*aggregates).select(
        *keys,
        first["train_id"].alias("train_id"),
        first["station_id"].alias("station_id"),
        first["station_name"].alias("station_name"),
        "arrival_lateness",
        "departure_lateness",
        F.when(first["type"] == "ARRIVAL", zoneless(first["scheduled"])).alias("arrival_schedule"),
        F.when(first["type"] == "DEPARTURE", zoneless(first["scheduled"])).alias("departure_schedule"),
        "arrival_actual",
        "departure_actual",
        *causes,
    )


def train_routes(bronze: DataFrame) -> DataFrame:
    """One row per (train number, category) with the train's departure-station list.

    A train's events are numbered across all its rows and days (see
    ``number_train_events``) and the odd-numbered ones kept: in a normal run
    these are the departures, so the terminus is not listed. The list is the
    train's kept events in number order, cut after the category's last kept
    event, so each category sees the train's list up to there. Operator and
    timetable type come from the category's lowest-numbered kept event.
    """
    return routes_from_days(route_days(bronze))


def train_route_ends(bronze: DataFrame) -> DataFrame:
    """The first and last named station of every row of ``train_routes``, without building its lists."""
    return route_ends_from_days(route_days(bronze))


def stop_facts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver stop facts over every fetched run; the written table also keeps causes."""
    lake = Lake.for_source(spark, source_dir)
    facts = lake.replace_table("silver", "stop_facts", stop_facts(bronze_runs(train_runs(spark, source_dir))))
    return facts.select(*STOP_FACT_COLUMNS)


def train_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver train dimension over every fetched run."""
    lake = Lake.for_source(spark, source_dir)
    return lake.replace_table("silver", "train_routes", train_routes(bronze_runs(train_runs(spark, source_dir))))
