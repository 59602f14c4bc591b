"""Analyses for travellers and planners: journeys, broken changes, live estimates and the history of trains."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.config import cut_lineage
from railhouse.functions import zoneless
from railhouse.operators.events import explode_events
from railhouse.operators.versions import RUN_KEY, VERSION_ORDER, current_runs
from railhouse.sources.lake import Lake
from railhouse.sources.tables import read_table, train_runs

#: Longest planned wait, in minutes, that still makes an arrival and a departure a connection.
CHANGE_MINUTES = 15

#: Calls at a station, of all days, above which its trains are cut into blocks.
BLOCK_CALLS = 500_000

#: Connections that a task holds while it counts them.
PAIRS_HELD = 1 << 19

#: What is known of a call or a connection; the greater of two calls' states is their connection's.
_MEASURED, _UNMEASURED, _OFF, _MISSED = range(4)
_NEVER = (-(1 << 63), (1 << 63) - 1)

#: What a train keeps over a period of its history.
TRAIN_ATTRIBUTES = ["operatorUICCode", "operatorShortCode", "trainType", "trainCategory", "commuterLineID", "timetableType"]


def missed_connections(current: DataFrame, minutes: int = CHANGE_MINUTES, block_calls: int = BLOCK_CALLS) -> DataFrame:
    """Per station and pair of trains: planned connections, and those cancelled, measured and missed.

    There are far more connections than calls, so no connection is shuffled:
    all calls that a pair of trains makes at a station meet in one group, which
    counts them. A station with more than ``block_calls`` calls has its trains
    cut into blocks, and a group for each two of them.
    """
    calls = explode_events(
        current,
        ["stationShortCode", "type", "commercialStop", "cancelled", "scheduledTime", "actualTime"],
        keep=["trainNumber", "run_cancelled"],
    ).filter(
        F.col("commercialStop")
        & F.col("type").isin("ARRIVAL", "DEPARTURE")
        & F.col("stationShortCode").isNotNull()
        & F.col("scheduledTime").isNotNull()
        & F.col("trainNumber").isNotNull()
    )
    calls = cut_lineage(
        calls.select(
            F.col("stationShortCode").alias("station"),
            (F.col("type") == "ARRIVAL").alias("arrives"),
            F.col("trainNumber").alias("train"),
            zoneless("scheduledTime").alias("planned"),
            zoneless("actualTime").alias("actual"),
            (F.coalesce("run_cancelled", F.lit(False)) | F.coalesce("cancelled", F.lit(False))).alias("off"),
        )
    )
    # A row for each station.
    stations = calls.groupBy("station").agg((F.count(F.lit(1)) / block_calls).cast("int").alias("last_block"))
    own = F.pmod(F.xxhash64("train"), F.col("last_block") + 1).cast("int")
    dealt = calls.join(F.broadcast(stations), "station").select(
        *calls.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), "last_block")).alias("other")
    )
    return (
        dealt.select(
            *calls.columns,
            F.when(F.col("arrives"), F.col("own")).otherwise(F.col("other")).alias("from_block"),
            F.when(F.col("arrives"), F.col("other")).otherwise(F.col("own")).alias("to_block"),
        )
        .groupBy("station", "from_block", "to_block")
        .applyInArrow(
            _count_connections(minutes * 60_000_000),
            "station string, from_train long, to_train long, connections long, cancelled long, measured long, missed long",
        )
    )


def _count_connections(longest: int):
    """Counts the connections between the arrivals and the departures of a group, some arriving trains at a time."""

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calls = pa.Table.from_batches(batches)
        arrives, train, off = (calls[c].to_numpy() for c in ["arrives", "train", "off"])
        planned, actual = (pc.fill_null(calls[c].cast(pa.int64()), 0).to_numpy() for c in ["planned", "actual"])
        state = np.where(off, _OFF, np.where(calls["actual"].is_null().to_numpy(), _UNMEASURED, _MEASURED)).astype(np.int8)
        # Without a measured time, an arrival is too early to miss anything and a departure too late to be missed.
        actual = np.where(state == _MEASURED, actual, np.where(arrives, *_NEVER))
        a, d = np.flatnonzero(arrives), np.flatnonzero(~arrives)
        a, d = a[np.lexsort((planned[a], train[a]))], d[np.argsort(planned[d])]
        to_trains, to = np.unique(train[d], return_inverse=True)
        from_trains, begins, of = np.unique(train[a], return_index=True, return_inverse=True)
        # The departures that an arrival connects to stand in a row.
        first = np.searchsorted(planned[d], planned[a], "left")
        met = np.searchsorted(planned[d], planned[a] + longest, "right") - first
        before = np.concatenate([[0], np.cumsum(met)])
        begins = np.append(begins, len(a))
        one = 0
        while one < len(from_trains):
            end = max(one + 1, np.searchsorted(before[begins], before[begins[one]] + PAIRS_HELD, "right") - 1)
            some = slice(begins[one], begins[end])
            one = end
            n = met[some]
            other = np.arange(n.sum()) + np.repeat(first[some] - (before[some] - before[some.start]), n)
            kind = np.maximum(np.repeat(state[a[some]], n), state[d][other])
            kind[actual[d][other] < np.repeat(actual[a[some]], n)] = _MISSED
            # Equal pairs of trains come together, by kind of connection.
            pairs = np.sort((np.repeat(of[some] * len(to_trains), n) + to[other] << 2) | kind)
            kinds = np.flatnonzero(np.diff(pairs, prepend=-1))
            counts = np.diff(kinds, append=len(pairs))
            pairs, kind = pairs[kinds] >> 2, pairs[kinds] & 3
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            if not len(starts):
                continue
            total, cancelled, unmeasured, missed = (
                np.add.reduceat(c, starts) for c in [counts, *(counts * (kind == k) for k in [_OFF, _UNMEASURED, _MISSED])]
            )
            source, target = np.divmod(pairs[starts], len(to_trains))
            columns = [from_trains[source], to_trains[target], total, cancelled, total - cancelled - unmeasured, missed]
            change = columns[0] != columns[1]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(key[0], int(change.sum())), *(pa.array(c[change]) for c in columns)],
                ["station", "from_train", "to_train", "connections", "cancelled", "measured", "missed"],
            )

    return count


def missed_connections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connections of the current version of every run of a source folder."""
    runs = train_runs(spark, source_dir).withColumn("run_cancelled", F.col("cancelled"))
    fields = ["stationShortCode", "type", "commercialStop", "cancelled", "scheduledTime", "actualTime"]
    return missed_connections(current_runs(runs, ["run_cancelled"], fields))


def rides(current: DataFrame) -> DataFrame:
    """Every way to board a run and leave it later: departureDate, start, leaves, station and arrival.

    Only served, timed stops of runs that aren't cancelled count.
    """
    stops = F.filter(
        F.transform(
            "timeTableRows",
            lambda e, i: F.struct(
                i.alias("i"),
                e["type"].alias("type"),
                e["stationShortCode"].alias("station"),
                F.when(e["commercialStop"] & ~F.coalesce(e["cancelled"], F.lit(False)), zoneless(e["scheduledTime"])).alias("at"),
            ),
        ),
        lambda e: e["station"].isNotNull() & e["at"].isNotNull(),
    )
    boarded = current.filter(~F.coalesce("run_cancelled", F.lit(False))).select("departureDate", stops.alias("stops"))
    boarded = boarded.select("departureDate", "stops", F.explode("stops").alias("b")).filter("b.type = 'DEPARTURE'")
    later = F.filter("stops", lambda e: (e["type"] == "ARRIVAL") & (e["i"] > F.col("b.i")) & (e["at"] >= F.col("b.at")))
    return boarded.select("departureDate", "b", F.explode(later).alias("e")).select(
        "departureDate",
        F.col("b.station").alias("start"),
        F.col("b.at").alias("leaves"),
        F.col("e.station").alias("station"),
        F.col("e.at").alias("arrival"),
    )


def earliest_arrivals(all_rides: DataFrame, origins: DataFrame) -> DataFrame:
    """Earliest scheduled arrival at each station that a day's journeys from an origin reach, with and without changes.

    Each turn rides on from the stations whose arrival the turn before made
    earlier, until none gets earlier. It takes as many turns as the longest
    useful journey has rides; only the small table of arrivals is carried on.
    """
    key = ["origin", "departureDate", "station"]
    all_rides = cut_lineage(all_rides.distinct())
    direct = all_rides.join(origins.withColumnRenamed("origin", "start").distinct(), "start").filter("station != start")
    best = direct.groupBy(F.col("start").alias("origin"), "departureDate", "station").agg(
        F.min("arrival").alias("earliest_arrival"), F.min("arrival").alias("direct_arrival"), F.lit(True).alias("earlier")
    )
    best = cut_lineage(best)
    while not (reached := best.filter("earlier")).isEmpty():
        reached = reached.select("origin", "departureDate", F.col("station").alias("start"), F.col("earliest_arrival").alias("since"))
        onward = (
            reached.join(all_rides, ["departureDate", "start"])
            .filter("leaves >= since and station != origin")
            .groupBy(*key)
            .agg(F.min("arrival").alias("onward"))
        )
        earlier = F.col("onward").isNotNull() & F.coalesce(F.col("onward") < F.col("earliest_arrival"), F.lit(True))
        best = best.join(onward, key, "full").select(
            *key, F.least("earliest_arrival", "onward").alias("earliest_arrival"), "direct_arrival", earlier.alias("earlier")
        )
        best = cut_lineage(best)
    return best.drop("earlier")


def earliest_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys from every corridor's origin by the current version of every run."""
    runs = train_runs(spark, source_dir).withColumn("run_cancelled", F.col("cancelled"))
    fields = ["stationShortCode", "type", "commercialStop", "cancelled", "scheduledTime"]
    origins = read_table(spark, source_dir, "corridors").select("origin")
    return earliest_arrivals(rides(current_runs(runs, ["run_cancelled"], fields)), origins)


def _micros(text: str) -> Column:
    """Microseconds since 1970 of a UTC feed time, with or without its Z."""
    return F.unix_micros(F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z")).cast("timestamp"))


def estimate_accuracy(fetched: DataFrame) -> DataFrame:
    """Errors of live estimates against times measured later, by event type and hours ahead.

    Each fetch of a run counts, copies of a fetched row once. The measured
    time is that of the run's current version, if the event is still the same.
    """
    event = ["stationShortCode", "type", "scheduledTime"]
    estimates = (
        explode_events(fetched, [*event, "liveEstimateTime"], keep=[*RUN_KEY, *VERSION_ORDER])
        .filter(F.col("liveEstimateTime").isNotNull())
        .dropDuplicates()
    )
    measured = explode_events(current_runs(fetched, event_fields=[*event, "actualTime"]), [*event, "actualTime"], keep=RUN_KEY)
    both = estimates.join(measured.filter(F.col("actualTime").isNotNull()), [*RUN_KEY, "position", *event])
    error = _micros("actualTime") - _micros("liveEstimateTime")
    delay = _micros("actualTime") - _micros("scheduledTime")
    ahead = _micros("scheduledTime") - F.unix_micros("fetched_at")
    return both.groupBy(
        F.col("type").alias("event_type"), F.floor(ahead / 3_600_000_000).cast("int").alias("lead_hours")
    ).agg(
        F.count(F.lit(1)).alias("estimates"),
        (F.avg(error) / 1e6).alias("mean_error"),
        (F.avg(F.abs(error)) / 1e6).alias("mean_abs_error"),
        (F.avg(F.abs(delay)) / 1e6).alias("mean_abs_delay"),
    )


def estimate_accuracy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the live estimates in every fetch of a source folder."""
    return estimate_accuracy(train_runs(spark, source_dir))


def train_history(current: DataFrame) -> DataFrame:
    """Periods in which a train number kept its attributes, NULL being equal to NULL.

    Days without a run don't end a period; attributes that return start a new
    one. A train has one current run a day, so even its whole history is small.
    """
    by_day = Window.partitionBy("trainNumber").orderBy("departureDate")
    attributes = F.struct(*TRAIN_ATTRIBUTES)
    ordered = current.select(
        "trainNumber",
        "departureDate",
        *TRAIN_ATTRIBUTES,
        F.lag(attributes).over(by_day).eqNullSafe(attributes).alias("same"),
        F.row_number().over(by_day).alias("nth"),
        F.count(F.lit(1)).over(Window.partitionBy("trainNumber")).alias("all_runs"),
    )
    next_start = F.lead("departureDate").over(by_day)
    return ordered.filter(~F.col("same")).select(
        "trainNumber",
        F.col("departureDate").alias("valid_from"),
        next_start.alias("valid_to"),
        next_start.isNull().alias("is_current"),
        (F.coalesce(F.lead("nth").over(by_day), F.col("all_runs") + 1) - F.col("nth")).alias("runs"),
        *TRAIN_ATTRIBUTES,
    )


def train_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of every train as a silver table, replacing the previous one, and return it."""
    current = current_runs(train_runs(spark, source_dir), TRAIN_ATTRIBUTES)
    return Lake.for_source(spark, source_dir).replace_table("silver", "train_history", train_history(current))
