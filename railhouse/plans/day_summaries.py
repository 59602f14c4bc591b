"""What gold needs to know of each day, kept so that a changed day is read alone.

A train's route spans all its days, and whether it belongs to the corridor
depends on its whole route. Instead of reading every run again, each day leaves
summaries behind:

- by day of events: what the day adds to each train's route;
- by departure day: each train's delays at the corridor's ends, the events of
  stops without a key, and the days on which its runs have events.

When departure days change, their runs are read, and those of departure days
that have events on the same days. Gold follows from the summaries alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.config import cut_lineage
from railhouse.operators.events import explode_events
from railhouse.operators.route_days import PART, order_columns, part_of_event, route_days, route_ends_from_days, routes_from_days
from railhouse.plans.gold import GOLD_COLUMNS, qualifying_routes, train_day_delays
from railhouse.plans.gold import DEFAULT_CATEGORY, DEFAULT_DESTINATION, DEFAULT_ORIGIN
from railhouse.plans.silver import aggregate_stops, keyed_stops, keyless_events
from railhouse.sources import folders

DAY = "stage_day"


class DaySummaries:
    """Summaries of bronze runs under one folder, and the default corridor's gold from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.routes_dir = f"{root}/route_days"
        self.delays_dir = f"{root}/train_day_delays"
        self.null_events_dir = f"{root}/null_key_stop_events"
        self.spans_dir = f"{root}/event_days"

    def update(self, days: list[str], runs_of: Callable[[list[str]], DataFrame]) -> None:
        """Follow the runs of some departure days; ``runs_of`` reads the bronze runs of given ones.

        The days' old event days are forgotten last, so an update that was
        stopped can be repeated.
        """
        runs = runs_of(days)
        times = explode_events(runs, ["scheduledTime"], keep=["departureDate"])
        spans = cut_lineage(times.select(F.col("departureDate").alias(DAY), part_of_event(F.col("scheduledTime")).alias(PART)).distinct())
        held = folders.read_days(self.spark, self.spans_dir, DAY)
        changed, beside = spans.select(PART), []
        if held is not None:
            changed = changed.unionByName(held.filter(F.col(DAY).isin(days)).select(PART))
        # Both lists are bounded by the calendar, not by the number of runs.
        parts = sorted(r[0] for r in changed.distinct().collect())
        if held is not None:
            others = held.filter(F.col(PART).isin(parts) & ~F.col(DAY).isin(days))
            beside = [r[0] for r in others.select(DAY).distinct().collect()]
        folders.replace_days(route_days(runs_of([*days, *beside]), parts), self.routes_dir, PART, parts)

        keyed = keyed_stops(runs, causes=False, extra_keys=["departureDate"])
        delays = train_day_delays(keyed.withColumnRenamed("departureDate", DAY), [DAY])
        folders.replace_days(delays, self.delays_dir, DAY, days)
        null_events = keyless_events(runs).withColumn(DAY, F.col("departureDate"))
        folders.replace_days(null_events, self.null_events_dir, DAY, days)
        folders.replace_days(spans, self.spans_dir, DAY, days)

    def null_stop(self) -> DataFrame:
        """The one stop, over all days, of events without a stop key; they are rare."""
        events = folders.read_days(self.spark, self.null_events_dir, DAY).drop(DAY)
        return aggregate_stops(events, order_columns(events))

    def train_routes(self) -> DataFrame:
        """Train routes as ``plans.silver.train_routes`` gives them."""
        return routes_from_days(folders.read_days(self.spark, self.routes_dir, PART))

    def gold(self) -> DataFrame | None:
        """Daily timeliness on the default corridor, or None before any update."""
        days = folders.read_days(self.spark, self.routes_dir, PART)
        delays = folders.read_days(self.spark, self.delays_dir, DAY)
        if days is None or delays is None:
            return None
        trains = qualifying_routes(route_ends_from_days(days), DEFAULT_ORIGIN, DEFAULT_DESTINATION, DEFAULT_CATEGORY)
        all_delays = delays.drop(DAY).unionByName(train_day_delays(self.null_stop()))
        return (
            all_delays.join(trains.select("train_id"), "train_id", "left_semi")
            .groupBy("train_id", "day")
            .agg(*[F.max(c).alias(c) for c in GOLD_COLUMNS[2:]])
            .select(*GOLD_COLUMNS)
        )
