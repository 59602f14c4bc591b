"""Streaming ingest of fetched runs: bronze append, current run state, hourly delays, gold."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions import zoneless
from railhouse.operators.events import explode_events
from railhouse.operators.versions import RunVersionTable, current_runs, latest_versions
from railhouse.plans.bronze import bronze_runs
from railhouse.plans.day_summaries import DAY, DaySummaries
from railhouse.schema import FETCHED_RUN_SCHEMA


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Fetched-run files in a landing folder, as a stream."""
    reader = spark.readStream.schema(FETCHED_RUN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run_until_caught_up(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_bronze_append(
    spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append every landed row to bronze exactly once; return the bronze table.

    The file sink records each committed micro-batch in its own log, and the
    checkpoint records the source offsets, so a restart neither loses nor
    repeats rows. Readers of the folder see only committed files.
    """
    stream = bronze_runs(read_landing(spark, landing_dir, files_per_batch))
    _run_until_caught_up(
        stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", bronze_dir)
    )
    return spark.read.parquet(bronze_dir)


def stream_latest_run_state(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert landed rows into the run-version table after each micro-batch; return current rows."""
    table = RunVersionTable(spark, table_dir)
    writer = (
        read_landing(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    _run_until_caught_up(writer)
    return table.current()


#: What the hourly delays read of an event.
ARRIVAL_FIELDS = ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"]


def _arrival_contributions(runs: DataFrame, sign: int) -> DataFrame:
    ev = explode_events(runs, ARRIVAL_FIELDS).filter(
        (F.col("type") == "ARRIVAL") & F.col("stationShortCode").isNotNull() & F.col("scheduledTime").isNotNull()
    )
    ts = zoneless("scheduledTime")
    hour = (ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))).alias("hour")
    d = F.col("differenceInMinutes")
    return ev.select(
        F.col("stationShortCode").alias("station"),
        hour,
        F.lit(sign).cast("long").alias("arrivals"),
        F.when(d.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("measured"),
        (F.coalesce(d, F.lit(0)) * sign).cast("long").alias("delay_sum"),
    )


class HourlyDelayState:
    """Per (station, hour) sums kept as signed per-batch deltas.

    When a batch brings a newer version of a run, the run's previous arrivals
    are subtracted and the new ones added, so the sums always follow the
    current version of every run, however late a row arrives.
    """

    def __init__(self, spark: SparkSession, runs_dir: str, deltas_dir: str):
        self.spark = spark
        self.runs = RunVersionTable(spark, runs_dir)
        self.deltas_dir = deltas_dir

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key = ["trainNumber", "departureDate"]
        incoming = current_runs(batch, event_fields=ARRIVAL_FIELDS)
        # The batch's departure days: a short list (a fetch covers one day).
        days = [r[0] for r in batch.select("departureDate").distinct().collect()]
        before = self.runs.current(before_batch=batch_id, days=days, event_fields=ARRIVAL_FIELDS)
        if before is None:
            old = incoming.limit(0)
        else:
            old = before.join(incoming.select(*key), on=key, how="left_semi")
        merged = latest_versions(old.unionByName(incoming))
        stamp = F.struct("version", "fetched_at")
        changed = merged.alias("m").join(old.select(*key, stamp.alias("_old")), on=key, how="left").filter(
            F.col("_old").isNull() | (F.col("_old") != stamp)
        ).select("m.*")
        retired = old.join(changed.select(*key), on=key, how="left_semi")
        delta = (
            _arrival_contributions(changed, 1)
            .unionByName(_arrival_contributions(retired, -1))
            .groupBy("station", "hour")
            .agg(F.sum("arrivals").alias("arrivals"), F.sum("measured").alias("measured"), F.sum("delay_sum").alias("delay_sum"))
            .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        )
        delta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.deltas_dir
        )
        self.runs.merge(batch, batch_id)

    def result(self) -> DataFrame:
        try:
            deltas = self.spark.read.parquet(self.deltas_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], "station string, hour timestamp_ntz, arrivals bigint, measured bigint, mean_delay double")
        sums = deltas.groupBy("station", "hour").agg(
            F.sum("arrivals").alias("arrivals"), F.sum("measured").alias("measured"), F.sum("delay_sum").alias("delay_sum")
        )
        return sums.filter(F.col("arrivals") > 0).select(
            "station",
            "hour",
            "arrivals",
            "measured",
            F.when(F.col("measured") > 0, F.col("delay_sum") / F.col("measured")).alias("mean_delay"),
        )


def stream_station_hourly_delays(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep per-station hourly arrival counts and mean delay current as fetches arrive."""
    state = HourlyDelayState(spark, f"{state_dir}/runs", f"{state_dir}/deltas")
    writer = (
        read_landing(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    _run_until_caught_up(writer)
    return state.result()


class CorridorGoldState:
    """Default-corridor gold kept current by day.

    Each batch appends its rows to bronze, by departure day and batch, and then
    brings the summaries of its days up to date (see ``plans.day_summaries``),
    from which gold follows. So a batch reads the runs of its own days and of
    those beside them, however long the history. A batch that is repeated
    after a stop rewrites its own rows and summaries.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.bronze_dir = f"{state_dir}/bronze"
        self.summaries = DaySummaries(spark, f"{state_dir}/summaries")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        runs = bronze_runs(batch)
        days = [r[0] for r in runs.select("departureDate").distinct().collect()]
        if not days:
            return
        stored = runs.withColumn(DAY, F.col("departureDate")).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        stored.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            DAY, "batch_id"
        ).parquet(self.bronze_dir)

        def runs_of(days: list[str]) -> DataFrame:
            seen = self.spark.read.parquet(self.bronze_dir)
            return seen.filter(F.col(DAY).cast("string").isin(days) & (F.col("batch_id") <= batch_id)).drop(DAY, "batch_id")

        self.summaries.update(days, runs_of)

    def result(self) -> DataFrame:
        gold = self.summaries.gold()
        if gold is None:
            return self.spark.createDataFrame([], "train_id bigint, day date, KAJ_departure_timeliness bigint, HKI_arrival_timeliness bigint")
        return gold


def stream_corridor_timeliness(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the default corridor's gold current as fetched runs arrive."""
    state = CorridorGoldState(spark, state_dir)
    writer = (
        read_landing(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    _run_until_caught_up(writer)
    return state.result()
