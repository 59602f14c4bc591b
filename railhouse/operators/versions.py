"""Current run versions.

A run (train number, departure day) is fetched many times. Its current row is
the one with the greatest ``version``, the later fetch winning ties. Rows are
dealt out by run before the pick: whole runs are wide and most are fetched only
once or twice, so a pick before the shuffle would sort all of a task's input on
disk to drop few of them.

``RunVersionTable`` keeps that pick as an upsertable table. Each merged batch
writes its own winners into ``day_key=<run day>/batch_id=<n>`` partitions
(rewriting only those), and the table's current content is the winner over
all batches. Reading the runs of some days prunes to those days' folders.
Rows are dealt out by day for the pick, a large day in several shares, so the
winners already lie as they are written and whole runs are moved once.
Re-merging a batch rewrites the same partition with the same rows, and the
winner rule is order-free, so batches may arrive in any order, be repeated,
or be replayed after a stop without changing the result.

Every so many batches, the winners so far are written as a snapshot beside the
batches. Reads then start from the last snapshot and fold only later batches,
so their cost does not grow with the number of batches ever merged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_KEY = ["trainNumber", "departureDate"]
VERSION_ORDER = ["version", "fetched_at"]
#: Batches between two snapshots.
SNAPSHOT_EVERY = 50
#: Fetched rows of a day that are picked and written together; a day with more is divided by run.
SHARE_ROWS = 25_000


def latest_versions(rows: DataFrame, key: list[str] = RUN_KEY, order: list[str] = VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, all columns kept.

    Rows that tie have to be copies. Each column is picked for itself, so that
    those a caller doesn't select are neither read nor shuffled.
    """
    return rows.repartition(*key).groupBy(*key).agg(*_picked(rows, key, order)).select(*rows.columns)


def _picked(rows: DataFrame, key: list[str], order: list[str]) -> list[F.Column]:
    return [F.max_by(c, F.struct(*order)).alias(c) for c in rows.columns if c not in key]


def latest_versions_by_day(rows: DataFrame, key: list[str] = RUN_KEY, share_rows: int = SHARE_ROWS) -> DataFrame:
    """``latest_versions`` with each row's ``day_key``, dealt out and sorted by it.

    The largest day's rows are counted first, which reads one column.
    """
    largest = rows.groupBy("departureDate").count().agg(F.max("count")).first()[0] or 0
    share = F.pmod(F.xxhash64(*key), F.lit(largest // share_rows + 1))
    dealt = rows.select(day_key(F.col("departureDate")).alias("day_key"), share.alias("_share"), *rows.columns)
    winners = dealt.repartition("day_key", "_share").groupBy("day_key", "_share", *key)
    return winners.agg(*_picked(rows, key, VERSION_ORDER)).select(*rows.columns, "day_key")


def current_runs(
    runs: DataFrame, columns: list[str] = (), event_fields: list[str] | None = None, key: list[str] = RUN_KEY
) -> DataFrame:
    """Current row per run, carrying only ``columns`` and the named event fields.

    Projecting before the pick keeps the shuffle to the columns a job uses.
    """
    from railhouse.operators.events import pruned_events

    keep = list(dict.fromkeys([*key, *VERSION_ORDER, *columns]))
    cols = [F.col(c) for c in keep]
    if event_fields is not None:
        cols.append(pruned_events(event_fields).alias("timeTableRows"))
    return latest_versions(runs.select(*cols), key)


def day_key(departure_date: F.Column) -> F.Column:
    """Folder key of a run's departure day; the prefix keeps it text when folders are read back."""
    return F.concat(F.lit("d"), F.coalesce(departure_date, F.lit("none")))


def _day_key_text(day: str | None) -> str:
    return "d" + (day if day is not None else "none")


class RunVersionTable:
    """Upsert table holding one current row per run, merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str, key: list[str] = RUN_KEY, snapshot_every: int = SNAPSHOT_EVERY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshots_path = f"{self.path}_snapshots"
        self.key = key
        self.snapshot_every = snapshot_every

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of fetched rows; re-merging the same batch changes nothing."""
        self._write(latest_versions_by_day(batch, self.key), batch_id, "dynamic")
        if batch_id and batch_id % self.snapshot_every == 0:
            self.snapshot(batch_id)

    def replace(self, rows: DataFrame) -> None:
        """Make the table hold the current runs of ``rows`` and nothing else, as its batch 0.

        For a table loaded whole each time, not batch by batch. Snapshots of
        what it held before no longer count.
        """
        if self._read(f"{self.snapshots_path}/listed") is not None:
            nothing = self.spark.range(0).select(F.col("id").alias("before_batch"))
            nothing.write.mode("overwrite").parquet(f"{self.snapshots_path}/listed")
        self._write(latest_versions_by_day(rows, self.key), 0, "static")

    def _write(self, winners: DataFrame, batch_id: int, overwrite: str) -> None:
        (
            winners.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy("day_key", "batch_id")
            .parquet(self.path)
        )

    def snapshot(self, before_batch: int) -> None:
        """Write the current runs as they stood before a batch, so that it can still be replayed.

        A snapshot counts from the moment it is listed, after all its files are written.
        """
        state = self.current(before_batch)
        if state is None:
            return
        (
            state.withColumn("day_key", day_key(F.col("departureDate")))
            .hint("rebalance", "day_key")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("day_key")
            .parquet(f"{self.snapshots_path}/before-{before_batch}")
        )
        listed = self.spark.range(1).select(F.lit(int(before_batch)).cast("long").alias("before_batch"))
        listed.write.mode("append").parquet(f"{self.snapshots_path}/listed")

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def _log(self) -> DataFrame | None:
        return self._read(self.path)

    def _last_snapshot(self, before_batch: int | None) -> int | None:
        """The latest listed snapshot that holds no batch from ``before_batch`` on."""
        listed = self._read(f"{self.snapshots_path}/listed")
        if listed is None:
            return None
        if before_batch is not None:
            listed = listed.filter(F.col("before_batch") <= before_batch)
        return listed.agg(F.max("before_batch")).first()[0]

    def merged_batches(self) -> list[int]:
        """Ids of the batches merged so far (a small list: one entry per batch)."""
        log = self._log()
        if log is None:
            return []
        return sorted(r[0] for r in log.select("batch_id").distinct().collect())

    def current(
        self, before_batch: int | None = None, days: list[str] | None = None, event_fields: list[str] | None = None
    ) -> DataFrame | None:
        """Current row per run, optionally as it stood before batch ``before_batch``.

        ``days`` restricts the read to runs departing on those days; the
        filter is on the partition column, so other days' folders are not read.
        With ``event_fields``, only the run's key, version and these fields of its events are read.
        """
        log = self._log()
        if log is None:
            return None
        if before_batch is not None:
            log = log.filter(F.col("batch_id") < before_batch)
        last = self._last_snapshot(before_batch)
        if last is not None:
            held = self.spark.read.parquet(f"{self.snapshots_path}/before-{last}")
            log = log.filter(F.col("batch_id") >= last).drop("batch_id").unionByName(held)
        if days is not None:
            log = log.filter(F.col("day_key").isin([_day_key_text(d) for d in days]))
        if event_fields is not None:
            return current_runs(log, event_fields=event_fields, key=self.key)
        return latest_versions(log.drop("batch_id", "day_key"), self.key)
