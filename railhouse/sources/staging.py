"""Staging: the latest fetch of every departure day.

The staging table holds, per departure day, the rows of that day's latest
fetch, in one folder per day. Applying a batch of fetched rows replaces only
the days for which the batch brings a later fetch than the one staged, or more
rows of it; other days are not touched.

Each staged row keeps the id of the batch that brought it. That tells a batch
that is applied again, which changes nothing, from a batch that brings another
copy of a row, which counts. So a fetch may arrive in any number of batches, and
a load resume after a stop, without loss or double counting.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railhouse.config import cut_lineage
from railhouse.schema import FETCHED_RUN_SCHEMA
from railhouse.sources.lake import Lake

DAY_PARTITION = "stage_day"
BATCH = "staged_by"


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def staging_path(lake: Lake) -> str:
    return lake.path("staging", "latest_runs")


def _staged_rows(spark: SparkSession, lake: Lake) -> DataFrame | None:
    added = [T.StructField(BATCH, T.StringType(), True), T.StructField(DAY_PARTITION, T.StringType(), True)]
    return _read_or_none(spark, staging_path(lake), T.StructType(FETCHED_RUN_SCHEMA.fields + added))


def read_staging(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """The staged rows (latest fetch per day), or None before anything is staged."""
    staged = _staged_rows(spark, lake)
    return None if staged is None else staged.drop(DAY_PARTITION, BATCH)


def _content() -> F.Column:
    """Number and checksum of rows."""
    return F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("departureDate", "fetched_at", "trainNumber", "version").cast("decimal(20,0)")))


def staging_winners(spark: SparkSession, batch: DataFrame, lake: Lake, batch_id: str | None = None) -> DataFrame:
    """Whole new content of each day that ``batch`` changes, checkpointed, with the batch that brought each row.

    A later fetch replaces a day's staged rows. Rows of the staged fetch join
    those of other batches, and replace what the batch of the same id had
    brought before. An older fetch changes nothing. A batch without an id is
    known by its content.

    The rows are dealt out by day, so that tables with a folder for each day
    can be written from them as they are.

    Only the folders of the batch's days are read. The result is computed from
    the staged folders it replaces, so its lineage is cut before anything is
    overwritten.
    """
    columns = [*FETCHED_RUN_SCHEMA.fieldNames(), BATCH]
    batch = batch.select(*columns[:-1])
    if batch_id is None:
        batch_id = "rows-" + "-".join(str(v) for v in batch.agg(_content().alias("c")).first().c)
    rows = batch.withColumn(BATCH, F.lit(batch_id))
    by_fetch = rows.groupBy("departureDate", "fetched_at").agg(_content().alias("content"))
    days = by_fetch.groupBy("departureDate").agg(F.max(F.struct("fetched_at", "content")).alias("f")).select(
        "departureDate", F.col("f.fetched_at").alias("latest"), F.col("f.content").alias("content")
    )
    staged = _staged_rows(spark, lake)
    if staged is None:
        changed = days.withColumn("joins", F.lit(False))
    else:
        days = cut_lineage(days)
        # A short list: departure days, not runs.
        staged = staged.filter(F.col(DAY_PARTITION).isin([r[0] for r in days.select("departureDate").collect()])).select(*columns)
        held = staged.groupBy("departureDate").agg(F.max("fetched_at").alias("_staged"))
        own = staged.filter(F.col(BATCH) == batch_id).groupBy("departureDate").agg(_content().alias("_held"))
        compared = days.join(held, "departureDate", "left").join(own, "departureDate", "left")
        joins = F.coalesce(F.col("latest") == F.col("_staged"), F.lit(False))
        later = F.col("_staged").isNull() | (F.col("latest") > F.col("_staged"))
        changed = cut_lineage(
            compared.filter(later | (joins & ~F.col("content").eqNullSafe(F.col("_held")))).select("departureDate", "latest", joins.alias("joins"))
        )
    winners = rows.join(F.broadcast(changed), "departureDate").filter(F.col("fetched_at") == F.col("latest")).select(*columns)
    if staged is not None:
        others = staged.filter(~F.col(BATCH).eqNullSafe(batch_id))
        winners = winners.unionByName(others.join(F.broadcast(changed.filter("joins")), "departureDate", "left_semi"))
    # Not cached, as a day that is too large for a task is only divided when the plan runs by itself.
    return cut_lineage(winners.hint("rebalance", "departureDate"), persist=False)


def _partitioned(rows: DataFrame) -> DataFrameWriter:
    return (
        rows.withColumn(DAY_PARTITION, F.col("departureDate"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(DAY_PARTITION)
    )


def write_staged_days(winners: DataFrame, lake: Lake) -> None:
    """Replace the staged folders of the days present in ``winners``."""
    _partitioned(winners).option("partitionOverwriteMode", "dynamic").parquet(staging_path(lake))


def apply_fetch_batch(spark: SparkSession, batch: DataFrame, lake: Lake, batch_id: str | None = None) -> int:
    """Stage one batch of fetched rows; return the number of day folders rewritten."""
    winners = staging_winners(spark, batch, lake, batch_id)
    days = winners.select("departureDate").distinct().count()
    if days:
        write_staged_days(winners, lake)
    return days


def stage_latest_fetches(spark: SparkSession, runs: DataFrame, lake: Lake) -> DataFrame:
    """Make the staging table hold exactly the latest fetch of each day in ``runs``, and return it."""
    rows = runs.select(*FETCHED_RUN_SCHEMA.fieldNames())
    latest = rows.groupBy("departureDate").agg(F.max("fetched_at").alias("_latest"))
    kept = rows.join(F.broadcast(latest), "departureDate").filter(F.col("fetched_at") == F.col("_latest")).drop("_latest")
    _partitioned(kept.hint("rebalance", "departureDate")).parquet(staging_path(lake))
    staged = read_staging(spark, lake)
    return staged if staged is not None else spark.createDataFrame([], FETCHED_RUN_SCHEMA)
