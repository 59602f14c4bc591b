"""Requested date ranges: the days to fetch and stage.

A request is valid when both ends are real dates written ``YYYY-MM-DD`` and
the start is not after the end. Valid requests expand to one row per day with
``sequence`` + ``explode``; rejected ones are reported with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.sources.lake import Lake
from railhouse.sources.tables import read_table, train_runs

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strict_date(text: F.Column) -> F.Column:
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    ok = text.rlike(ISO_DAY) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == text)
    return F.when(ok, parsed)


def request_verdicts(requests: DataFrame) -> DataFrame:
    """Requests with parsed ``start``/``end`` dates and ``reason`` (NULL when valid)."""
    r = requests.withColumn("start", _strict_date(F.col("start_date"))).withColumn("end", _strict_date(F.col("end_date")))
    reason = (
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing"))
        .when(F.col("start").isNull() | F.col("end").isNull(), F.lit("malformed"))
        .when(F.col("start") > F.col("end"), F.lit("reversed"))
    )
    return r.withColumn("reason", reason)


def date_spine(requests: DataFrame) -> DataFrame:
    """One row per valid request and day of its inclusive range."""
    valid = request_verdicts(requests).filter(F.col("reason").isNull())
    return valid.select(
        "request_id", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    return request_verdicts(requests).filter(F.col("reason").isNotNull()).select(
        "request_id", "start_date", "end_date", "reason"
    )


def date_spine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand requests into days; rejected requests go to a table with their reason."""
    requests = read_table(spark, source_dir, "fetch_requests")
    Lake.for_source(spark, source_dir).replace_table("staging", "rejected_requests", rejected_requests(requests))
    return date_spine(requests)


def missing_feed_days(spine: DataFrame, runs: DataFrame) -> DataFrame:
    """Requested days with no fetched run, and how many valid requests cover each."""
    have = runs.select(F.to_date("departureDate").alias("day")).distinct()
    wanted = spine.groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    return wanted.join(have, on="day", how="left_anti")


def missing_feed_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    spine = date_spine(read_table(spark, source_dir, "fetch_requests"))
    return missing_feed_days(spine, train_runs(spark, source_dir))


def fetch_failure_report(spine: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per requested day, how often it was tried and how its latest attempt ended.

    An attempt failed when it has no status, a status of 400 or more, or an
    error. ``outcome`` is that of the latest attempt: ``ok``, ``failed`` or,
    without any attempt, ``not tried``.
    """
    failed = F.col("status").isNull() | (F.col("status") >= 400) | F.col("error").isNotNull()
    by_day = attempts.withColumn("failed", failed).groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("failed").alias("failed_attempts"),
        F.max_by(F.struct("attempted_at", "status", "error", "failed"), F.struct("attempted_at", "attempt_id")).alias("last"),
    )
    wanted = spine.groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    return wanted.join(by_day, F.date_format("day", "yyyy-MM-dd") == F.col("feed_date"), "left").select(
        "day",
        "requests",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"),
        F.col("last.attempted_at").alias("last_attempt"),
        F.col("last.status").alias("last_status"),
        F.col("last.error").alias("last_error"),
        F.when(F.col("last").isNull(), F.lit("not tried"))
        .when(F.col("last.failed"), F.lit("failed"))
        .otherwise(F.lit("ok"))
        .alias("outcome"),
    )


def fetch_failure_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    spine = date_spine(read_table(spark, source_dir, "fetch_requests"))
    return fetch_failure_report(spine, read_table(spark, source_dir, "fetch_attempts"))
