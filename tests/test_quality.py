"""Declared checks pass on clean runs and each kind fails on its own bad row."""

from __future__ import annotations

import copy

from railhouse.operators.quality import Check, failures_after_writing, run_checks, watched
from railhouse.plans.bronze import bronze_runs
from railhouse.plans.gold import corridor_timeliness
from railhouse.plans.quality import full_refresh, quality_report
from railhouse.plans.silver import stop_facts, train_routes
from railhouse.sources.lake import Lake
from tests.fixtures import frame, golden_runs


def _report(spark, records):
    bronze = bronze_runs(frame(spark, records))
    facts, routes = stop_facts(bronze), train_routes(bronze)
    tables = {
        "bronze_runs": bronze,
        "stop_facts": facts,
        "train_routes": routes,
        "corridor_timeliness": corridor_timeliness(facts, routes),
    }
    return {(r.table_name, r.column_name, r.check_name): r.failures for r in quality_report(tables).collect()}


def _failing(report):
    return {k: v for k, v in report.items() if v}


def _clean():
    # The golden runs minus the one with no events (its category row would be missing).
    return [r for r in golden_runs() if r["timeTableRows"]]


def test_clean_runs_pass_every_check(spark):
    report = _report(spark, _clean())
    assert len(report) == 23 and _failing(report) == {}


def test_each_check_kind_fails_on_its_bad_row(spark):
    runs = _clean()
    repeated = runs + [copy.deepcopy(runs[0])]
    assert _failing(_report(spark, repeated)) == {("bronze_runs", "route_sk", "unique"): 1}

    no_operator = copy.deepcopy(runs)
    no_operator[1]["operatorUICCode"] = None
    failing = _failing(_report(spark, no_operator))
    assert failing[("bronze_runs", "operatorUICCode", "not_null")] == 1
    assert failing[("bronze_runs", "route_sk", "not_null")] == 1
    assert failing[("stop_facts", "stop_sk", "not_null")] == 1

    special = copy.deepcopy(runs)
    special[2]["timetableType"] = "SPECIAL"
    assert ("bronze_runs", "timetableType", "accepted_values") in _failing(_report(spark, special))

    unknown = copy.deepcopy(runs)
    unknown[2]["timetableType"] = None
    assert ("bronze_runs", "timetableType", "accepted_values") not in _failing(_report(spark, unknown))

    no_station = copy.deepcopy(runs)
    no_station[3]["timeTableRows"][1]["stationShortCode"] = None
    failing = _failing(_report(spark, no_station))
    assert failing[("stop_facts", "stop_sk", "not_null")] == 1
    assert failing[("stop_facts", "station_name", "not_null")] == 1


def test_full_refresh_builds_every_layer_on_clean_runs(spark, scratch_dir):
    lake = Lake(spark, root=f"{scratch_dir}/lake")
    rows = full_refresh(spark, frame(spark, _clean()), lake).collect()
    assert len(rows) == 23
    assert {r.status for r in rows} == {"pass"}
    assert lake.read("gold", "corridor_timeliness").count() == 9


def test_full_refresh_stops_below_a_failed_check(spark, scratch_dir):
    runs = _clean()
    lake = Lake(spark, root=f"{scratch_dir}/lake")
    rows = full_refresh(spark, frame(spark, runs + [copy.deepcopy(runs[0])]), lake).collect()
    status = {(r.layer, r.table_name, r.column_name, r.check_name): (r.status, r.failures) for r in rows}
    assert status[("bronze", "bronze_runs", "route_sk", "unique")] == ("fail", 1)
    assert {s for (layer, *_), (s, _) in status.items() if layer != "bronze"} == {"skipped"}
    assert all(f is None for (layer, *_), (_, f) in status.items() if layer != "bronze")


def test_checks_counted_while_writing_equal_those_of_the_written_table(spark, scratch_dir):
    rows = [(1, "a"), (1, "b"), (2, "x"), (None, "x"), (None, "y"), (3, None)]
    checks = [
        Check("l", "t", "k", "not_null"),
        Check("l", "t", "k", "unique"),
        Check("l", "t", "v", "accepted_values", ("a", "b")),
        Check("l", "t", "v", "not_null"),
    ]
    for name, kept, want in (("some", rows, [2, 1, 2, 1]), ("good", rows[:1], [0, 0, 0, 0]), ("none", [], [0, 0, 0, 0])):
        table, seen = watched(spark.createDataFrame(kept, "k int, v string"), checks)
        table.write.parquet(f"{scratch_dir}/{name}")
        written = spark.read.parquet(f"{scratch_dir}/{name}")
        assert [n for _, n in failures_after_writing(written, checks, seen)] == want
        again = {(r.column_name, r.check_name): r.failures for r in run_checks(written, checks).collect()}
        assert [again[c.column_name, c.check_name] for c in checks] == want


def test_report_counts_the_stop_without_a_key_once(spark, scratch_dir):
    from railhouse.plans.gold import build_layers
    from railhouse.plans.quality import quality_report
    from railhouse.sources.lake import Lake
    from tests.fixtures import event, frame, golden_runs, run, ts

    # Made-up runs without an operator: all their events share one stop.
    keyless = [run(n, "2024-03-04", "Commuter", [event("HKI", "DEPARTURE", ts(4, "10:00"))], operator=None) for n in (71, 72)]
    layers = build_layers(spark, frame(spark, golden_runs() + keyless), Lake(spark, scratch_dir), write_bronze=False)
    failures = {(r.table_name, r.column_name, r.check_name): r.failures for r in quality_report(layers).collect()}
    assert failures["stop_facts", "stop_sk", "not_null"] == 1
    assert failures["stop_facts", "stop_sk", "unique"] == 0


def test_unique_tells_keys_from_values_that_look_like_them(spark):
    key = "0123456789abcdef" * 2
    values = [key, key, key.upper(), key + "\n", key[:-1], "", "", "x", "x", None, None]
    table = spark.createDataFrame([(v, len(v or "")) for v in values], "k string, n int")
    checks = [Check("silver", "t", name, "unique") for name in ("k", "n")]
    assert {r.column_name: r.failures for r in run_checks(table, checks).collect()} == {"k": 3, "n": 3}
