"""Operational analytics over the current version of every run.

Each job starts from one current row per run (``latest_versions``) and
unnests only the event fields it needs. Groupings are hash aggregates with
map-side partial merge, so a hot station or day is pre-aggregated in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions import epoch_seconds, utc_date, zoneless
from railhouse.operators.events import event_count, explode_events, with_next
from railhouse.operators.versions import current_runs
from railhouse.sources.tables import train_runs


def _current(spark: SparkSession, source_dir: str, columns: list[str], event_fields: list[str] | None) -> DataFrame:
    return current_runs(train_runs(spark, source_dir), columns, event_fields)


def station_daily_delays(current: DataFrame) -> DataFrame:
    """Per station and UTC day of scheduled arrival: arrivals, measured, late, mean and max delay."""
    ev = explode_events(current, ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"]).filter(
        (F.col("type") == "ARRIVAL") & F.col("stationShortCode").isNotNull() & F.col("scheduledTime").isNotNull()
    )
    d = F.col("differenceInMinutes")
    return ev.groupBy(
        F.col("stationShortCode").alias("station"), utc_date(zoneless("scheduledTime")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(d).alias("measured"),
        F.count(F.when(d > 0, F.lit(1))).alias("late"),
        F.avg(d).alias("mean_delay"),
        F.max(d).alias("max_delay"),
    )


def station_hourly_delays(current: DataFrame) -> DataFrame:
    """Per station and hour of scheduled arrival: arrivals, measured arrivals and mean delay."""
    ev = explode_events(current, ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"]).filter(
        (F.col("type") == "ARRIVAL") & F.col("stationShortCode").isNotNull() & F.col("scheduledTime").isNotNull()
    )
    ts = zoneless("scheduledTime")
    hour = ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))
    d = F.col("differenceInMinutes")
    return ev.groupBy(F.col("stationShortCode").alias("station"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count(d).alias("measured"), F.avg(d).alias("mean_delay")
    )


def cause_category_counts(current: DataFrame) -> DataFrame:
    """Per cause category code: causes, events and runs that carry one, and a category name."""
    ev = explode_events(current, ["causes"], keep=["trainNumber", "departureDate"], position="event_pos")
    causes = ev.select(
        "trainNumber", "departureDate", "event_pos", F.explode("causes").alias("c")
    ).select(
        "trainNumber",
        "departureDate",
        "event_pos",
        F.col("c")["categoryCode"].alias("categoryCode"),
        F.col("c")["categoryName"].alias("categoryName"),
    )
    return causes.groupBy("categoryCode").agg(
        F.max("categoryName").alias("category_name"),
        F.count(F.lit(1)).alias("causes"),
        F.countDistinct("trainNumber", "departureDate", "event_pos").alias("events"),
        F.countDistinct("trainNumber", "departureDate").alias("runs"),
    )


def cancellation_share_by_category_day(current: DataFrame) -> DataFrame:
    """Per departure day and stored category: runs, cancelled runs and their share."""
    agg = current.groupBy("departureDate", "trainCategory").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("cancelled"), F.lit(1))).alias("cancelled_runs"),
    )
    return agg.withColumn("cancelled_share", F.col("cancelled_runs") / F.col("runs"))


def operator_daily_runs(current: DataFrame) -> DataFrame:
    """Per operator and day: runs, distinct trains, ad hoc runs and events."""
    return current.groupBy("operatorUICCode", "operatorShortCode", "departureDate").agg(
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct("trainNumber").alias("trains"),
        F.count(F.when(F.col("timetableType") == "ADHOC", F.lit(1))).alias("adhoc_runs"),
        F.sum(event_count()).cast("long").alias("events"),
    )


def overnight_runs(current: DataFrame) -> DataFrame:
    """Runs whose scheduled events span more than one UTC date (computed inside each row)."""
    times = F.filter(F.transform(F.col("timeTableRows")["scheduledTime"], lambda t: zoneless(t)), lambda t: t.isNotNull())
    spans = current.select(
        "trainNumber", "departureDate", "trainCategory", F.array_min(times).alias("first_time"), F.array_max(times).alias("last_time")
    )
    return spans.select(
        "trainNumber",
        "departureDate",
        "trainCategory",
        utc_date("first_time").alias("first_date"),
        utc_date("last_time").alias("last_date"),
        "first_time",
        "last_time",
    ).filter(F.col("first_date") < F.col("last_date"))


def repeated_station_visits(current: DataFrame) -> DataFrame:
    """Runs calling at a station more than once (arrivals, plus a departure at position 1)."""
    ev = explode_events(current, ["stationShortCode", "type"], keep=["trainNumber", "departureDate"])
    visits = ev.filter(
        F.col("stationShortCode").isNotNull()
        & ((F.col("type") == "ARRIVAL") | ((F.col("position") == 1) & (F.col("type") == "DEPARTURE")))
    )
    per = visits.groupBy("trainNumber", "departureDate", F.col("stationShortCode").alias("station")).agg(
        F.count(F.lit(1)).alias("visits"), F.array_sort(F.collect_list("position")).alias("positions")
    )
    return per.filter(F.col("visits") > 1)


def run_routes(current: DataFrame) -> DataFrame:
    """Per run: ordered station list (origin, then every arrival), ends, stop count and times."""
    ev = F.col("timeTableRows")
    indexed = F.transform(ev, lambda e, i: F.struct(i.alias("i"), e.alias("e")))
    stations = F.transform(
        F.filter(indexed, lambda x: (x["i"] == 0) | (x["e"]["type"] == "ARRIVAL")), lambda x: x["e"]["stationShortCode"]
    )
    runs = current.filter(ev.isNotNull() & (F.size(ev) > 0)).select(
        "trainNumber",
        "departureDate",
        "trainCategory",
        stations.alias("stations"),
        zoneless(F.element_at(ev, 1)["scheduledTime"]).alias("departure_time"),
        zoneless(F.element_at(ev, -1)["scheduledTime"]).alias("arrival_time"),
    )
    return runs.select(
        "trainNumber",
        "departureDate",
        "trainCategory",
        F.element_at("stations", 1).alias("origin"),
        F.element_at("stations", -1).alias("terminus"),
        "stations",
        F.size("stations").alias("stops"),
        "departure_time",
        "arrival_time",
    )


def route_variants(current: DataFrame) -> DataFrame:
    """Per train number, each distinct station sequence it ran and on how many days.

    Built on ``run_routes``: one partial aggregate keyed by (train, sequence),
    so a train with a long history is pre-aggregated in every task.
    """
    routes = run_routes(current)
    return routes.groupBy("trainNumber", "stations").agg(
        F.countDistinct("departureDate").alias("days"),
        F.min("departureDate").alias("first_day"),
        F.max("departureDate").alias("last_day"),
    ).select(
        "trainNumber",
        F.array_join("stations", "-").alias("route"),
        "stations",
        "days",
        "first_day",
        "last_day",
    )


def delay_gain_by_section(current: DataFrame) -> DataFrame:
    """Where trains lose and regain time: per line section and per station stop, how the delay changes.

    A departure followed by the next arrival is a ``section``, an arrival
    followed by the departure from the same station a ``stop``; only pairs
    with both delays measured count.
    """
    pairs = current.select(F.explode(with_next(F.col("timeTableRows"))).alias("p")).select("p.a", "p.b")
    same_station = F.col("a.stationShortCode") == F.col("b.stationShortCode")
    kind = F.when((F.col("a.type") == "DEPARTURE") & (F.col("b.type") == "ARRIVAL"), F.lit("section")).when(
        (F.col("a.type") == "ARRIVAL") & (F.col("b.type") == "DEPARTURE") & same_station, F.lit("stop")
    )
    changes = pairs.select(
        kind.alias("kind"),
        F.col("a.stationShortCode").alias("from_station"),
        F.col("b.stationShortCode").alias("to_station"),
        (F.col("b.differenceInMinutes") - F.col("a.differenceInMinutes")).alias("change"),
    ).dropna()
    return changes.groupBy("kind", "from_station", "to_station").agg(
        F.count(F.lit(1)).alias("passages"),
        F.sum(F.greatest("change", F.lit(0))).alias("lost_minutes"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("regained_minutes"),
        F.avg("change").alias("mean_change"),
    )


def segment_run_times(current: DataFrame) -> DataFrame:
    """Per consecutive (departure station, arrival station): scheduled running-time statistics."""
    pairs = current.select(F.explode(with_next(F.col("timeTableRows"))).alias("p")).select(
        F.col("p")["a"].alias("a"), F.col("p")["b"].alias("b")
    )
    seg = pairs.filter(
        (F.col("a")["type"] == "DEPARTURE")
        & (F.col("b")["type"] == "ARRIVAL")
        & F.col("a")["stationShortCode"].isNotNull()
        & F.col("b")["stationShortCode"].isNotNull()
        & F.col("a")["scheduledTime"].isNotNull()
        & F.col("b")["scheduledTime"].isNotNull()
    ).select(
        F.col("a")["stationShortCode"].alias("from_station"),
        F.col("b")["stationShortCode"].alias("to_station"),
        (
            (epoch_seconds(zoneless(F.col("b")["scheduledTime"])) - epoch_seconds(zoneless(F.col("a")["scheduledTime"])))
            / 60.0
        ).alias("minutes"),
    )
    return seg.groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("segments"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.avg("minutes").alias("mean_minutes"),
    )


def terminus_delays(current: DataFrame) -> DataFrame:
    """Per run whose last event is an arrival: terminus, scheduled arrival and final delay."""
    last = F.element_at(F.col("timeTableRows"), -1)
    runs = current.filter(F.col("timeTableRows").isNotNull() & (F.size("timeTableRows") > 0)).select(
        "trainNumber", "departureDate", "trainCategory", "cancelled", last.alias("e")
    )
    return runs.filter(F.col("e")["type"] == "ARRIVAL").select(
        "trainNumber",
        "departureDate",
        "trainCategory",
        F.col("e")["stationShortCode"].alias("terminus"),
        zoneless(F.col("e")["scheduledTime"]).alias("scheduled_arrival"),
        F.col("e")["differenceInMinutes"].alias("delay"),
        "cancelled",
    )


def delay_regression_fit(current: DataFrame) -> DataFrame:
    """Per category: least-squares line from origin departure delay to terminus arrival delay.

    Uses Spark's built-in regression aggregates, so each category is one
    partial aggregate with no per-group collection.
    """
    first = F.element_at(F.col("timeTableRows"), 1)
    last = F.element_at(F.col("timeTableRows"), -1)
    pts = (
        current.filter(~F.col("cancelled") & F.col("timeTableRows").isNotNull() & (F.size("timeTableRows") > 0))
        .select("trainCategory", first.alias("f"), last.alias("l"))
        .filter(
            (F.col("f")["type"] == "DEPARTURE")
            & (F.col("l")["type"] == "ARRIVAL")
            & F.col("f")["differenceInMinutes"].isNotNull()
            & F.col("l")["differenceInMinutes"].isNotNull()
        )
        .select(
            "trainCategory",
            F.col("f")["differenceInMinutes"].cast("double").alias("x"),
            F.col("l")["differenceInMinutes"].cast("double").alias("y"),
        )
    )
    fit = pts.groupBy("trainCategory").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("regr_slope(y, x)").alias("slope"),
        F.expr("regr_intercept(y, x)").alias("intercept"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.corr("x", "y").alias("_r"),
    )
    return fit.filter((F.col("n") >= 2) & (F.col("_vx") > 0)).select(
        "trainCategory",
        "n",
        "slope",
        "intercept",
        F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r")).alias("r2"),
    )


def approx_distinct_trains_per_day(runs: DataFrame) -> DataFrame:
    """Per departure day: HyperLogLog++ estimate of distinct train numbers (1% target error)."""
    return runs.groupBy(F.to_date("departureDate").alias("day")).agg(
        F.approx_count_distinct("trainNumber", rsd=0.01).cast("double").alias("trains_estimate")
    )


def approx_delay_quantiles_by_station(current: DataFrame) -> DataFrame:
    """Per station: exact arrival count and approximate 50th, 90th and 99th percentile delays."""
    ev = explode_events(current, ["stationShortCode", "type", "differenceInMinutes"]).filter(
        (F.col("type") == "ARRIVAL") & F.col("stationShortCode").isNotNull() & F.col("differenceInMinutes").isNotNull()
    )
    q = ev.groupBy(F.col("stationShortCode").alias("station")).agg(
        F.count(F.lit(1)).alias("measured"),
        F.percentile_approx("differenceInMinutes", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return q.select(
        "station",
        "measured",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def timetable_events(runs: DataFrame) -> DataFrame:
    """One row per timetable event of every fetched row, times parsed."""
    ev = explode_events(
        runs,
        [
            "stationShortCode",
            "stationUICCode",
            "type",
            "scheduledTime",
            "actualTime",
            "liveEstimateTime",
            "differenceInMinutes",
            "cancelled",
            "causes",
        ],
        keep=["trainNumber", "departureDate", "fetched_at", "version"],
    )
    return ev.select(
        "trainNumber",
        "departureDate",
        "fetched_at",
        "version",
        "position",
        F.col("stationShortCode").alias("station"),
        F.col("stationUICCode").alias("station_id"),
        F.col("type").alias("event_type"),
        zoneless("scheduledTime").alias("scheduled_time"),
        zoneless("actualTime").alias("actual_time"),
        zoneless("liveEstimateTime").alias("live_estimate_time"),
        F.col("differenceInMinutes").alias("delay"),
        "cancelled",
        F.when(F.col("causes").isNull(), F.lit(0)).otherwise(F.size("causes")).cast("int").alias("cause_count"),
    )


def station_daily_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_daily_delays(_current(spark, source_dir, [], ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"]))


def station_hourly_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_hourly_delays(
        _current(spark, source_dir, [], ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"])
    )


def cause_category_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    runs = train_runs(spark, source_dir)
    ev = F.col("timeTableRows")
    # Carry only the two cause fields the report reads through the version pick.
    cause_pairs = F.transform(
        ev["causes"],
        lambda cs: F.transform(cs, lambda c: F.struct(c["categoryCode"].alias("categoryCode"), c["categoryName"].alias("categoryName"))),
    )
    narrowed = runs.select(
        "trainNumber", "departureDate", "version", "fetched_at", F.arrays_zip(cause_pairs.alias("causes")).alias("timeTableRows")
    )
    return cause_category_counts(current_runs(narrowed, ["timeTableRows"]))


def cancellation_share_by_category_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellation_share_by_category_day(_current(spark, source_dir, ["trainCategory", "cancelled"], None))


def operator_daily_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return operator_daily_runs(
        _current(spark, source_dir, ["operatorUICCode", "operatorShortCode", "timetableType"], ["type"])
    )


def overnight_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overnight_runs(_current(spark, source_dir, ["trainCategory"], ["scheduledTime"]))


def repeated_station_visits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_station_visits(_current(spark, source_dir, [], ["stationShortCode", "type"]))


def run_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_routes(_current(spark, source_dir, ["trainCategory"], ["stationShortCode", "type", "scheduledTime"]))


def route_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_variants(_current(spark, source_dir, ["trainCategory"], ["stationShortCode", "type", "scheduledTime"]))


def segment_run_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_run_times(_current(spark, source_dir, [], ["stationShortCode", "type", "scheduledTime"]))


def delay_gain_by_section_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_gain_by_section(_current(spark, source_dir, [], ["stationShortCode", "type", "differenceInMinutes"]))


def terminus_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return terminus_delays(_current(spark, source_dir, ["trainCategory", "cancelled"], ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"]))


def delay_regression_fit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_regression_fit(_current(spark, source_dir, ["trainCategory", "cancelled"], ["type", "differenceInMinutes"]))


def approx_distinct_trains_per_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_trains_per_day(train_runs(spark, source_dir))


def approx_delay_quantiles_by_station_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_delay_quantiles_by_station(_current(spark, source_dir, [], ["stationShortCode", "type", "differenceInMinutes"]))


def timetable_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return timetable_events(train_runs(spark, source_dir))
