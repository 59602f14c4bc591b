"""The declared checks of every layer, the quality report and the full refresh.

``full_refresh`` is the whole batch job: stage the latest fetch of each day,
build bronze, run its checks, and build each later layer only when every
check on the layers it reads passed. It reports all 23 checks, with
``skipped`` for those whose layer was not built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.operators.quality import Check, failures_after_writing, run_checks, watched
from railhouse.plans.bronze import bronze_runs
from railhouse.plans.gold import build_layers, corridor_timeliness
from railhouse.plans.silver import stop_facts, train_routes
from railhouse.schema import ACCEPTED_TIMETABLE_TYPES
from railhouse.sources.day_files import day_file_runs, read_day_files
from railhouse.sources.lake import Lake
from railhouse.sources.requests import date_spine
from railhouse.sources.stage_days import stage_plain_days
from railhouse.sources.staging import stage_latest_fetches
from railhouse.sources.tables import read_table, train_runs

_ACC = tuple(ACCEPTED_TIMETABLE_TYPES)


def _nn(layer: str, table: str, *cols: str) -> list[Check]:
    return [Check(layer, table, c, "not_null") for c in cols]


# The 23 declared checks, by table.
DECLARED_CHECKS: dict[str, list[Check]] = {
    "bronze_runs": _nn("bronze", "bronze_runs", "route_sk", "trainNumber", "operatorUICCode", "operatorShortCode")
    + [
        Check("bronze", "bronze_runs", "route_sk", "unique"),
        Check("bronze", "bronze_runs", "timetableType", "accepted_values", _ACC),
    ],
    "stop_facts": _nn("silver", "stop_facts", "stop_sk", "train_id", "station_id", "station_name")
    + [Check("silver", "stop_facts", "stop_sk", "unique")],
    "train_routes": _nn(
        "silver",
        "train_routes",
        "train_id",
        "train_category",
        "operator_id",
        "operator_code",
        "stop_ids",
        "stop_names",
        "stop_names_string",
    )
    + [Check("silver", "train_routes", "timetable_type", "accepted_values", _ACC)],
    "corridor_timeliness": _nn(
        "gold", "corridor_timeliness", "train_id", "day", "KAJ_departure_timeliness", "HKI_arrival_timeliness"
    ),
}

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]
REFRESH_COLUMNS = ["layer", "table_name", "column_name", "check_name", "status", "failures"]


GOLD_SCHEMA = "train_id bigint, day date, KAJ_departure_timeliness bigint, HKI_arrival_timeliness bigint"


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Failures and pass flag of every declared check on the given layer tables."""
    parts = [run_checks(tables[name], checks) for name, checks in DECLARED_CHECKS.items()]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer from all fetched rows, then check each written table."""
    lake = Lake.for_source(spark, source_dir, "quality")
    return quality_report(build_layers(spark, train_runs(spark, source_dir), lake, write_bronze=False))


def _results(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = "layer string, table_name string, column_name string, check_name string, status string, failures bigint"
    return spark.createDataFrame(rows, schema)


def full_refresh(spark: SparkSession, runs: DataFrame, lake: Lake) -> DataFrame:
    """Stage the latest fetches, then build and check each layer; one row per declared check."""
    return build_checked_layers(spark, stage_latest_fetches(spark, runs, lake), lake)


def refresh_from_day_files(spark: SparkSession, files: DataFrame, lake: Lake) -> DataFrame:
    """Build and check every layer from day files (path, body) and return gold.

    The result of every check is written to the table ``quality.checks``. When
    a bronze or silver check fails, gold is not built and no rows come back.
    """
    checks = lake.replace_table("quality", "checks", build_checked_layers(spark, day_file_runs(files), lake))
    if checks.filter("status = 'skipped'").isEmpty():
        return lake.read("gold", "corridor_timeliness")
    return spark.createDataFrame([], GOLD_SCHEMA)


def build_checked_layers(spark: SparkSession, staged: DataFrame, lake: Lake) -> DataFrame:
    """Build and check each layer in order, stopping below a failed check.

    Most checks are counted while a layer is written. Their results are a
    handful of counts, which decide whether the next layer may be built.
    """
    out: list[tuple] = []

    def build(layer: str, name: str, table: DataFrame) -> tuple[DataFrame, bool]:
        checks = DECLARED_CHECKS[name]
        table, seen = watched(table, checks)
        written = lake.replace_table(layer, name, table)
        results = failures_after_writing(written, checks, seen)
        out.extend((c.layer, c.table_name, c.column_name, c.check_name, "fail" if n else "pass", n) for c, n in results)
        return written, not any(n for _, n in results)

    def skip(*names: str) -> None:
        for name in names:
            for c in DECLARED_CHECKS[name]:
                out.append((c.layer, c.table_name, c.column_name, c.check_name, "skipped", None))

    bronze, passed = build("bronze", "bronze_runs", bronze_runs(staged))
    if not passed:
        skip("stop_facts", "train_routes", "corridor_timeliness")
        return _results(spark, out)
    facts, facts_passed = build("silver", "stop_facts", stop_facts(bronze))
    routes, routes_passed = build("silver", "train_routes", train_routes(bronze))
    if facts_passed and routes_passed:
        build("gold", "corridor_timeliness", corridor_timeliness(facts, routes))
    else:
        skip("corridor_timeliness")
    return _results(spark, out)


def full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the lake from every fetched row; one row per declared check."""
    return full_refresh(spark, train_runs(spark, source_dir), Lake.for_source(spark, source_dir, "full_refresh"))


def refresh_from_day_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every layer from the day files of a source; returns the default corridor's gold."""
    lake = Lake.for_source(spark, source_dir, "day_files")
    return refresh_from_day_files(spark, read_table(spark, source_dir, "day_files"), lake)


def fetch_and_refresh(spark: SparkSession, requested_days: DataFrame, answers: DataFrame, staging_root: str, lake: Lake) -> DataFrame:
    """Stage the answers (day, body) to requested days as plain day files, then build every layer from that folder.

    Returns gold, or no rows if a check keeps it from being built. Running it
    again replaces the requested days' files and then all layers.
    """
    stage_plain_days(requested_days, answers, staging_root)
    return refresh_from_day_files(spark, read_day_files(spark, staging_root), lake)


def fetch_and_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every layer from the days that a source's requests ask for; its day files stand for the feed's answers."""
    lake = Lake.for_source(spark, source_dir, "fetch_and_refresh")
    answers = read_table(spark, source_dir, "day_files").select(F.to_date(F.substring("path", 9, 10)).alias("day"), "body")
    requested = date_spine(read_table(spark, source_dir, "fetch_requests"))
    return fetch_and_refresh(spark, requested, answers, lake.path("staging", "plain_days"), lake)
