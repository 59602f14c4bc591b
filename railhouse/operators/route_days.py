"""Train routes from summaries by train and day.

A train's events are numbered across all its days, and the odd ones make its
route. Numbering a whole history at once would sort it in one task, so it is
done in two levels: events are numbered within their train and day, and a day's
first number follows from how many events the days before it have.

``route_days`` keeps what a day adds to its train's route: how many events it
has, its stops, and for each category and either parity what would be kept. As
days are put together in order, a day that changes leaves all others' summaries
as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.functions import zoneless
from railhouse.operators.events import explode_events, pruned_events

#: The day that an event is numbered with. Days sort as text; events without a time come last, by departure day.
PART = "route_day"


def order_columns(bronze: DataFrame) -> list[str]:
    """Columns that order a run's rows: by fetch and version, or by place where runs come from day files."""
    arrival = ["file_path", "file_place"] if "file_path" in bronze.columns else ["fetched_at", "version"]
    return [c for c in ["trainNumber", "departureDate", *arrival] if c in bronze.columns]


def part_of_event(scheduled: Column) -> Column:
    day = F.date_format(zoneless(scheduled), "yyyy-MM-dd")
    return F.coalesce(F.concat(F.lit("d"), day), F.concat(F.lit("x"), "departureDate"), F.lit("x"))


def _numbered_in_day(bronze: DataFrame, fields: list[str], run_cols: list[str]) -> DataFrame:
    """Events with their day and their number within it and their train, from 1."""
    order_cols = [c for c in order_columns(bronze) if c != "trainNumber"]
    fields = list(dict.fromkeys([*fields, "scheduledTime"]))
    events = explode_events(bronze, fields, keep=["trainNumber", *order_cols, *run_cols]).withColumn(
        PART, part_of_event(F.col("scheduledTime"))
    )
    within = Window.partitionBy("trainNumber", PART).orderBy(zoneless("scheduledTime"), *order_cols, "position")
    return events.withColumn("local_no", F.row_number().over(within))


def _earlier(column: str | Column) -> Column:
    """Total over the train's days before this one."""
    before = Window.partitionBy("trainNumber").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


def number_train_events(bronze: DataFrame, fields: list[str], run_cols: list[str]) -> DataFrame:
    """Number each train's events across all its rows and days, from 1, as ``event_no``.

    Order: scheduled time (NULLs last), departure date, fetch time, version,
    array position. Only the counts by train and day are added up over a
    train's history; its events are spread over as many tasks as it has days.
    """
    numbered = _numbered_in_day(bronze, fields, run_cols)
    times = explode_events(bronze, ["scheduledTime"], keep=["trainNumber", "departureDate"])
    counts = times.groupBy("trainNumber", part_of_event(F.col("scheduledTime")).alias(PART)).count()
    offsets = counts.select("trainNumber", PART, _earlier("count").alias("_offset"))
    return (
        numbered.join(offsets, ["trainNumber", PART])
        .withColumn("event_no", (F.col("local_no") + F.col("_offset")).cast("long"))
        .drop("local_no", "_offset", PART)
    )


def route_days(bronze: DataFrame, parts: list[str] | None = None) -> DataFrame:
    """One row per train and day (only those in ``parts``, if given) with what it adds to the train's route.

    n: events. stops: each with local_no, id and name. odd and even: the first
    and last named stop with such a number. categories: for either parity the
    first and last number of the category, the operator at the first, and the
    last named stop up to the last. One shuffle, by train and day, which a
    run's events cross together: what describes the run is moved once, not
    with each event.
    """
    order_cols = [c for c in order_columns(bronze) if c != "trainNumber"]
    run = F.struct(
        F.col("operatorUICCode").alias("operator_id"),
        F.col("operatorShortCode").alias("operator_code"),
        F.col("timetableType").alias("timetable_type"),
    )

    def timed(e: Column, i: Column) -> Column:
        at = e["scheduledTime"]
        return F.struct(
            part_of_event(at).alias("part"),
            F.struct(zoneless(at).alias("at"), i.alias("position"), e["stationUICCode"].alias("id"), e["stationShortCode"].alias("name")).alias("stop"),
        )

    events = F.transform(pruned_events(["stationShortCode", "stationUICCode", "scheduledTime"]), timed)
    runs = bronze.select("trainNumber", *order_cols, "trainCategory", run.alias("run"), events.alias("_events"))
    runs = runs.withColumn(PART, F.explode(F.array_distinct(F.col("_events")["part"])))
    if parts is not None:
        runs = runs.filter(F.col(PART).isin(parts))
    own_day = F.filter("_events", lambda e: e["part"] == F.col(PART))["stop"]
    together = (
        runs.withColumn("_events", own_day)
        .repartition("trainNumber", PART)
        .groupBy("trainNumber", PART)
        .agg(F.collect_list(F.struct(*order_cols, "trainCategory", "run", "_events")).alias("_runs"))
    )

    def stops_of(r: Column) -> Column:
        order = [r[c].alias(c) for c in order_cols]
        return F.transform(
            r["_events"],
            lambda e: F.struct(
                e["at"].alias("at"),
                *order,
                e["position"].alias("position"),
                r["trainCategory"].alias("category"),
                r["run"].alias("run"),
                e["id"].alias("id"),
                e["name"].alias("name"),
            ),
        )

    in_order = F.sort_array(F.flatten(F.transform("_runs", stops_of)))
    numbered = F.transform(
        in_order, lambda e, i: F.struct((i + 1).alias("local_no"), *[e[f].alias(f) for f in ("id", "name", "category", "run")])
    )
    parity = {"odd": 1, "even": 0}

    def ends(category: Column, name: str) -> list[Column]:
        own = F.filter("_numbered", lambda s: (s["local_no"] % 2 == parity[name]) & s["category"].eqNullSafe(category))
        first, last = F.try_element_at(own, F.lit(1)), F.try_element_at(own, F.lit(-1))
        return [first["local_no"].alias(f"first_{name}"), last["local_no"].alias(f"last_{name}"), first["run"].alias(f"run_{name}")]

    def kept(category: Column) -> Column:
        return F.struct(category.alias("trainCategory"), *ends(category, "odd"), *ends(category, "even"))

    days = together.select("trainNumber", PART, numbered.alias("_numbered")).select(
        "trainNumber",
        PART,
        F.size("_numbered").cast("long").alias("n"),
        F.transform("_numbered", lambda s: F.struct(*[s[f].alias(f) for f in ("local_no", "id", "name")])).alias("stops"),
        F.transform(F.array_distinct(F.col("_numbered")["category"]), kept).alias("_categories"),
    )

    def named(name: str) -> Column:
        return F.filter("stops", lambda s: (s["local_no"] % 2 == parity[name]) & s["name"].isNotNull())

    def summary(c: Column) -> Column:
        def side(name: str) -> Column:
            last = c[f"last_{name}"]
            upto = F.array_max(F.filter(named(name), lambda s: s["local_no"] <= last))
            return F.struct(c[f"first_{name}"].alias("first"), last.alias("last"), c[f"run_{name}"].alias("run"), upto.alias("stop"))

        return F.struct(c["trainCategory"].alias("category"), side("odd").alias("odd"), side("even").alias("even"))

    return days.select(
        "trainNumber",
        PART,
        "n",
        "stops",
        *[F.struct(F.array_min(named(name)).alias("first"), F.array_max(named(name)).alias("last")).alias(name) for name in parity],
        F.transform("_categories", summary).alias("categories"),
    )


def _in_order(days: DataFrame) -> DataFrame:
    """Add each day's ``_offset``, the number of the train's events before it. An even one keeps the odd local numbers."""
    return days.withColumn("_offset", _earlier("n"))


def _chosen(odd: Column, even: Column) -> Column:
    return F.when(F.col("_offset") % 2 == 0, odd).otherwise(even)


def routes_from_days(days: DataFrame) -> DataFrame:
    """Train routes (see ``plans.silver.train_routes``) from ``route_days``: the days' lists, put together in order."""
    ordered = _in_order(days)
    kept = F.filter("stops", lambda s: (s["local_no"] + F.col("_offset")) % 2 == 1)

    def part(c: Column) -> Column:
        k = _chosen(c["odd"], c["even"])
        first = F.struct((F.col("_offset") + k["first"]).alias("no"), k["run"].alias("run"))
        return F.struct(c["category"].alias("category"), (F.col("_offset") + k["last"]).alias("last"), first.alias("first"))

    # Lists and categories come from one aggregate, so the days are worked out once.
    trains = ordered.groupBy("trainNumber").agg(
        F.array_sort(F.collect_list(F.struct(PART, kept.alias("stops")))).alias("_days"),
        F.filter(F.flatten(F.collect_list(F.transform("categories", part))), lambda p: p["last"].isNotNull()).alias("_parts"),
    )
    trains = trains.select("trainNumber", F.flatten(F.transform("_days", lambda d: d["stops"])).alias("_all"), "_parts")
    each = trains.withColumn("train_category", F.explode(F.array_distinct(F.transform("_parts", lambda p: p["category"]))))
    own = F.filter("_parts", lambda p: p["category"].eqNullSafe(F.col("train_category")))
    last = F.array_max(F.transform(own, lambda p: p["last"]))
    routes = each.select(
        F.col("trainNumber").alias("train_id"),
        "train_category",
        F.array_min(F.transform(own, lambda p: p["first"]))["run"].alias("run"),
        F.slice("_all", 1, ((last + 1) / 2).cast("int")).alias("_stops"),
    ).select("train_id", "train_category", "run.*", "_stops")
    return routes.select(
        "train_id",
        "train_category",
        "operator_id",
        "operator_code",
        "timetable_type",
        F.transform("_stops", lambda s: s["id"]).alias("stop_ids"),
        F.transform("_stops", lambda s: s["name"]).alias("stop_names"),
        F.array_join(F.transform("_stops", lambda s: s["name"]), "-").alias("stop_names_string"),
    )


def route_ends_from_days(days: DataFrame) -> DataFrame:
    """The first and last named station of every train route, from ``route_days`` without its lists.

    Columns: train_id, train_category and stop_names, which holds the first
    and last non-NULL name of the full list (one name if there is only one,
    none if there is none). That is all a corridor looks at.
    """

    def numbered(stop: Column) -> Column:
        return F.when(stop.isNotNull(), F.struct((F.col("_offset") + stop["local_no"]).alias("no"), stop["name"].alias("name")))

    before = Window.partitionBy("trainNumber").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    ordered = _in_order(days.select("trainNumber", PART, "n", "odd", "even", "categories")).withColumn(
        "_ends", _chosen(F.col("odd"), F.col("even"))
    )
    ordered = ordered.withColumn("_first", F.first(numbered(F.col("_ends.first")), ignorenulls=True).over(before)).withColumn(
        "_last", F.last(numbered(F.col("_ends.last")), ignorenulls=True).over(before)
    )
    parts = ordered.withColumn("c", F.explode("categories")).withColumn("k", _chosen(F.col("c.odd"), F.col("c.even")))
    own_first = F.when(F.col("_ends.first.local_no") <= F.col("k.last"), numbered(F.col("_ends.first")))
    ends = F.array(F.coalesce("_first", own_first), F.coalesce(numbered(F.col("k.stop")), F.col("_last")))
    return (
        parts.filter("k.last is not null")
        .groupBy(F.col("trainNumber").alias("train_id"), F.col("c.category").alias("train_category"))
        .agg(F.max_by(ends, PART).alias("_found"))
        .select("train_id", "train_category", F.transform(F.array_compact(F.array_distinct("_found")), lambda s: s["name"]).alias("stop_names"))
    )
