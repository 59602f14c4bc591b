"""Run-version merges and day staging are order-free, repeatable and resumable."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from railhouse.operators.versions import RunVersionTable, latest_versions, latest_versions_by_day
from railhouse.sources.lake import Lake
from railhouse.sources.staging import apply_fetch_batch, read_staging, stage_latest_fetches
from railhouse.sources.tables import train_runs


def _fetch_batches(runs):
    fetches = sorted(r[0] for r in runs.select("fetched_at").distinct().collect())
    cut1, cut2 = fetches[len(fetches) // 3], fetches[2 * len(fetches) // 3]
    return [
        runs.filter(F.col("fetched_at") < cut1),
        runs.filter((F.col("fetched_at") >= cut1) & (F.col("fetched_at") < cut2)),
        runs.filter(F.col("fetched_at") >= cut2),
    ]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_versions_any_order_and_replay(spark, data_dir, scratch_dir):
    runs = train_runs(spark, f"{data_dir}/odd").drop("timeTableRows")
    want = latest_versions(runs)
    table = RunVersionTable(spark, f"{scratch_dir}/runs")
    batches = _fetch_batches(runs)
    for batch_id, batch in [(0, batches[2]), (1, batches[0]), (2, batches[1]), (2, batches[1])]:
        table.merge(batch, batch_id)
    assert _same(table.current(), want)
    assert table.merged_batches() == [0, 1, 2]


def test_run_versions_read_from_the_last_snapshot(spark, data_dir, scratch_dir):
    runs = train_runs(spark, f"{data_dir}/odd").drop("timeTableRows")
    batches = _fetch_batches(runs)
    table = RunVersionTable(spark, f"{scratch_dir}/runs", snapshot_every=2)
    for batch_id, batch in enumerate([batches[1], batches[0], batches[2], batches[1]]):
        table.merge(batch, batch_id)
    # The batch after which the snapshot was written may be replayed.
    table.merge(batches[2], 2)
    assert _same(table.current(), latest_versions(runs))
    assert _same(table.current(before_batch=1), latest_versions(batches[1]))
    plan = table.current()._jdf.queryExecution().executedPlan().toString()
    assert "before-2" in plan and "batch_id" in plan and ">= 2" in plan


def test_run_versions_of_a_whole_table_follow_it(spark, data_dir, scratch_dir):
    runs = train_runs(spark, f"{data_dir}/odd").drop("timeTableRows")
    table = RunVersionTable(spark, f"{scratch_dir}/runs")
    first_day = runs.agg(F.min("departureDate")).first()[0]
    for held in (runs, runs.filter(F.col("departureDate") != first_day)):
        table.replace(held)
        assert _same(table.current(), latest_versions(held))


def test_a_replaced_run_table_forgets_its_snapshots(spark, data_dir, scratch_dir):
    runs = train_runs(spark, f"{data_dir}/odd").drop("timeTableRows")
    batches = _fetch_batches(runs)
    table = RunVersionTable(spark, f"{scratch_dir}/runs", snapshot_every=1)
    for batch_id, batch in enumerate(batches[:2]):
        table.merge(batch, batch_id)
    table.replace(batches[2])
    assert _same(table.current(), latest_versions(batches[2]))
    table.merge(batches[0], 1)
    assert _same(table.current(), latest_versions(batches[2].unionByName(batches[0])))


def test_one_fetch_in_several_batches(spark, scratch_dir):
    from tests.fixtures import event, frame, run, ts

    rows = [
        run(train, f"2024-03-0{day}", "Commuter", [event("A", "DEPARTURE", ts(day, "10:00"))])
        for day in (4, 5)
        for train in (1, 2, 2)
    ]
    whole = frame(spark, rows)
    for name, part in {"train": F.col("trainNumber") == 1, "day": F.col("departureDate") == "2024-03-04"}.items():
        lake = Lake(spark, root=f"{scratch_dir}/{name}")
        for batch in [whole.filter(part), whole.filter(~part), whole.filter(part)]:
            apply_fetch_batch(spark, batch, lake)
        assert _same(read_staging(spark, lake), whole)
        assert apply_fetch_batch(spark, whole.filter(~part), lake) == 0


def test_a_fetch_split_between_copies_of_a_row(spark, scratch_dir):
    from tests.fixtures import event, frame, run, ts

    # Made-up runs; the second one is in the fetch twice.
    rows = [run(train, "2024-03-04", "Commuter", [event("A", "DEPARTURE", ts(4, "10:00"))]) for train in (1, 2, 2)]
    lake = Lake(spark, root=f"{scratch_dir}/lake")
    parts = {"first": rows[:2], "second": rows[2:]}
    for name in ("first", "second", "first", "second"):
        apply_fetch_batch(spark, frame(spark, parts[name]), lake, name)
        assert name == "first" and len(read_staging(spark, lake).collect()) in (2, 3) or _same(read_staging(spark, lake), frame(spark, rows))
    for name, held in parts.items():
        assert apply_fetch_batch(spark, frame(spark, held), lake, name) == 0
    # A batch that is applied again with more rows replaces what it had brought.
    assert apply_fetch_batch(spark, frame(spark, [rows[2], rows[2]]), lake, "second") == 1
    assert read_staging(spark, lake).count() == 4


def test_staging_a_whole_table_follows_it(spark, scratch_dir):
    from tests.fixtures import event, frame, run, ts

    rows = [run(train, "2024-03-04", "Commuter", [event("A", "DEPARTURE", ts(4, "10:00"))]) for train in (1, 2, 3)]
    lake = Lake(spark, root=f"{scratch_dir}/lake")
    for held in (rows[:1], rows, rows[1:]):
        assert _same(stage_latest_fetches(spark, frame(spark, held), lake), frame(spark, held))


def test_staging_does_not_shuffle_runs_to_find_their_latest_fetch(spark, scratch_dir, monkeypatch, capsys):
    from railhouse.sources import staging
    from tests.fixtures import frame, golden_runs

    monkeypatch.setattr(staging, "cut_lineage", lambda df, **_: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staging.staging_winners(spark, frame(spark, golden_runs()), Lake(spark, scratch_dir), "first").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_current_runs_move_only_selected_columns_and_once(spark, scratch_dir, capsys):
    from tests.fixtures import frame, golden_runs

    frame(spark, golden_runs()).write.parquet(f"{scratch_dir}/runs")
    latest_versions(spark.read.parquet(f"{scratch_dir}/runs")).select("trainNumber", "cancelled").explain()
    plan = capsys.readouterr().out
    assert "timeTableRows" not in plan
    # Nothing is sorted or picked before rows are dealt out by run.
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_flat_columns_of_the_run_table_are_read_without_events(spark, scratch_dir, capsys):
    from tests.fixtures import frame, golden_runs

    table = RunVersionTable(spark, f"{scratch_dir}/runs")
    table.replace(frame(spark, golden_runs()))
    table.current().select("trainNumber", "version").explain()
    assert "timeTableRows" not in capsys.readouterr().out


def test_run_table_reads_single_event_fields(spark, scratch_dir):
    from tests.fixtures import frame, golden_runs

    table = RunVersionTable(spark, f"{scratch_dir}/runs")
    table.merge(frame(spark, golden_runs()), 0)
    got = table.current(event_fields=["type", "scheduledTime"])
    assert got.schema["timeTableRows"].dataType.elementType.names == ["type", "scheduledTime"]
    want = {(r["trainNumber"], r["departureDate"]): [(e["type"], e["scheduledTime"]) for e in r["timeTableRows"]] for r in golden_runs()}
    assert {(r.trainNumber, r.departureDate): [tuple(e) for e in r.timeTableRows] for r in got.collect()} == want


def test_current_runs_are_moved_once_to_be_picked_and_written_by_day(spark, capsys):
    from tests.fixtures import frame, run

    # Made-up runs of two days, each fetched in three versions.
    rows = [run(train, f"2024-03-0{day}", "Commuter", [], version=v) for day in (4, 5) for train in range(20) for v in (2, 3, 1)]
    runs = frame(spark, rows)
    for share_rows in (7, 1000):
        by_day = latest_versions_by_day(runs, share_rows=share_rows)
        got = [(r.trainNumber, r.departureDate, r.version, r.day_key) for r in by_day.collect()]
        assert sorted(got) == sorted((train, f"2024-03-0{day}", 3, f"d2024-03-0{day}") for day in (4, 5) for train in range(20))
    capsys.readouterr()
    by_day.sortWithinPartitions("day_key").explain()
    plan = capsys.readouterr().out
    # One shuffle and one sort serve the pick and the folders of the days.
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
