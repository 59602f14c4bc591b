"""Staging a day's fetched feed as one file under year and month folders.

Each requested day's answer is written, unparsed, to ``YYYY/MM/YYYY-MM-DD.json``,
a line of JSON for each page with its text in ``body``. Files are written aside
and then put in place one by one, so a rerun for some days leaves the others
alone, and a reader never meets half a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railhouse.sources.lake import Lake
from railhouse.sources.requests import date_spine
from railhouse.sources.tables import read_table


def day_payloads(requested_days: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages answering each requested day (days requested twice count once)."""
    days = requested_days.select("day").distinct()
    answer = pages.withColumn("day", F.to_date("feed_date"))
    return answer.join(days, on="day", how="left_semi")


def _put_in_place(spark: SparkSession, written: str, staging_root: str) -> None:
    """Move each day's only file from its partition folder to its path under the staging root.

    Renames run one after another: there is one for each day, whatever a day holds.
    """
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    source = fs.Path(written)
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    context = fs.FileContext.getFileContext(source.toUri(), files.getConf())
    replace = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    replace[0] = fs.Options.Rename.OVERWRITE
    for part in files.globStatus(fs.Path(f"{written}/stage_day=*/part-*")) or []:
        day = part.getPath().getParent().getName().removeprefix("stage_day=")
        target = fs.Path(f"{staging_root}/{day[:4]}/{day[5:7]}/{day}.json")
        files.mkdirs(target.getParent())
        context.rename(part.getPath(), target, replace)
    files.delete(source, True)


def stage_feed_days(requested_days: DataFrame, pages: DataFrame, staging_root: str) -> DataFrame:
    """Write each day's pages to its file; return one summary row per staged day."""
    spark, staging_root = pages.sparkSession, staging_root.rstrip("/")
    payloads = day_payloads(requested_days, pages)
    written = f"{staging_root}/_writing-{uuid.uuid4().hex}"
    (
        payloads.select(
            F.date_format("day", "yyyy-MM-dd").alias("stage_day"),
            *[c for c in ["page_id"] if c in payloads.columns],
            "page_no",
            "fetched_at",
            "body",
        )
        # A day is one file and so one task's work.
        .repartition("stage_day")
        .sortWithinPartitions("stage_day", "fetched_at", "page_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("stage_day")
        .json(written)
    )
    _put_in_place(spark, written, staging_root)
    return payloads.groupBy("day").agg(
        F.count(F.lit(1)).cast("int").alias("pages"), F.sum(F.char_length("body")).cast("long").alias("payload_chars")
    ).select(
        "day",
        F.date_format("day", "yyyy").alias("year"),
        F.date_format("day", "MM").alias("month"),
        F.date_format("day", "yyyy/MM/yyyy-MM-dd'.json'").alias("path"),
        "pages",
        "payload_chars",
    )


def stage_plain_days(requested_days: DataFrame, answers: DataFrame, staging_root: str) -> None:
    """Write each requested day's answer (day, body), as it is, to ``YYYY/MM/YYYY-MM-DD.json``.

    A day has one answer, usually one JSON array of runs, which
    ``day_files.read_day_files`` reads back. A day that is requested twice is
    written once; one without an answer leaves no file. Other days' files stay.
    """
    staging_root = staging_root.rstrip("/")
    written = f"{staging_root}/_writing-{uuid.uuid4().hex}"
    (
        answers.join(requested_days.select("day").distinct(), "day", "left_semi")
        .select(F.date_format("day", "yyyy-MM-dd").alias("stage_day"), "body")
        .repartition("stage_day")
        .write.partitionBy("stage_day")
        .text(written)
    )
    _put_in_place(answers.sparkSession, written, staging_root)


# A line of a staged day file.
STAGED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def read_staged_days(spark: SparkSession, staging_root: str) -> DataFrame:
    """Every staged page under a staging root, whatever days were staged last.

    Returns feed-page columns: page_id, path, feed_date, fetched_at, page_no, body.
    """
    staged = spark.read.schema(STAGED_PAGE_SCHEMA).json(f"{staging_root.rstrip('/')}/*/*/*.json")
    path = F.substring_index("_metadata.file_path", "/", -3)
    return staged.select(
        "page_id",
        path.alias("path"),
        F.substring(path, 9, 10).alias("feed_date"),
        "fetched_at",
        "page_no",
        "body",
    )


def stage_feed_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    spine = date_spine(read_table(spark, source_dir, "fetch_requests"))
    pages = read_table(spark, source_dir, "feed_pages")
    root = Lake.for_source(spark, source_dir).path("staging", "feed_days")
    return stage_feed_days(spine, pages, root)
