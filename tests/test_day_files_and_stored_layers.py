"""Existing day files load into every layer, and stored layers answer SQL without being built again."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from railhouse.plans.adhoc import query_stored_layers
from railhouse.plans.bronze import bronze_runs
from railhouse.plans.gold import build_layers, corridor_timeliness
from railhouse.plans.quality import fetch_and_refresh, refresh_from_day_files
from railhouse.plans.silver import stop_facts, train_routes
from railhouse.sources.day_files import read_day_files
from railhouse.sources.lake import Lake
from tests.fixtures import frame, golden_runs
from tests.helpers import rows


def _write_day_files(folder, runs, indent=None):
    by_day = {}
    for run in runs:
        record = {k: v for k, v in run.items() if k != "fetched_at"}
        by_day.setdefault(run["departureDate"], []).append(record)
    for day, records in by_day.items():
        path = f"{folder}/{day[:4]}/{day[5:7]}"
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/{day}.json", "w") as out:
            out.write(json.dumps(records, indent=indent) + "\n")


def _clean():
    return [r for r in golden_runs() if r["timeTableRows"]]


def test_plain_day_files_build_the_same_gold_as_fetched_runs(spark, scratch_dir):
    _write_day_files(f"{scratch_dir}/staged", _clean(), indent=2)
    files = read_day_files(spark, f"{scratch_dir}/staged")
    assert sorted(r.path for r in files.collect()) == ["2024/03/2024-03-04.json", "2024/03/2024-03-05.json"]
    lake = Lake(spark, root=f"{scratch_dir}/lake")
    bronze = bronze_runs(frame(spark, _clean()))
    want = corridor_timeliness(stop_facts(bronze), train_routes(bronze))
    assert rows(refresh_from_day_files(spark, files, lake).collect()) == rows(want.collect())
    assert lake.read("quality", "checks").filter("status = 'pass'").count() == 23


def test_fetched_days_are_staged_and_loaded_back(spark, scratch_dir):
    # Made-up answers for two days, of which one is requested, twice.
    bodies = {}
    for run in _clean():
        bodies.setdefault(run["departureDate"], []).append({k: v for k, v in run.items() if k != "fetched_at"})
    answers = spark.createDataFrame([(d, json.dumps(b, indent=1)) for d, b in bodies.items()], "day string, body string")
    answers = answers.withColumn("day", F.to_date("day"))
    requested = spark.createDataFrame([("2024-03-04",), ("2024-03-04",), ("2024-05-01",)], "day string").withColumn("day", F.to_date("day"))
    held = bronze_runs(frame(spark, [r for r in _clean() if r["departureDate"] == "2024-03-04"]))
    want = rows(corridor_timeliness(stop_facts(held), train_routes(held)).collect())
    lake = Lake(spark, root=f"{scratch_dir}/lake")
    for _ in range(2):
        assert rows(fetch_and_refresh(spark, requested, answers, f"{scratch_dir}/staged", lake).collect()) == want
    assert [r.path for r in read_day_files(spark, f"{scratch_dir}/staged").collect()] == ["2024/03/2024-03-04.json"]


def test_a_run_in_two_day_files_keeps_gold_from_being_built(spark, scratch_dir):
    body = json.dumps([{k: v for k, v in _clean()[0].items() if k != "fetched_at"}])
    files = spark.createDataFrame([("2024/03/2024-03-04.json", body), ("2024/03/2024-03-05.json", body)], "path string, body string")
    assert refresh_from_day_files(spark, files, Lake(spark, root=f"{scratch_dir}/lake")).collect() == []


def test_a_broken_day_file_fails_the_job_by_name(spark, scratch_dir):
    files = spark.createDataFrame([("2024/03/2024-03-04.json", '[{"trainNumber": 1}')], "path string, body string")
    with pytest.raises(Exception, match="2024-03-04.json cannot be loaded: malformed"):
        refresh_from_day_files(spark, files, Lake(spark, root=f"{scratch_dir}/lake"))


def test_stored_layers_answer_sql_as_they_were_stored(spark, scratch_dir):
    lake = Lake(spark, root=f"{scratch_dir}/lake")
    build_layers(spark, frame(spark, golden_runs()), lake)
    late = {r.station_name: (r.stops, r.trains, r.measured, r.late) for r in query_stored_layers(spark, lake).collect()}
    # Seven runs of the five corridor trains; one PSL arrival is unmeasured and two are early.
    assert late["KAJ"] == (7, 5, 0, 0) and late["PSL"] == (7, 5, 6, 4)
    assert query_stored_layers(spark, lake, "SELECT count(*) AS n FROM bronze_runs").first().n == 10
