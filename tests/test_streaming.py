"""Streaming jobs: exactly-once bronze, restart after a stop, late versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from railhouse.operators.versions import latest_versions
from railhouse.plans.bronze import bronze_runs
from railhouse.schema import FETCHED_RUN_SCHEMA
from railhouse.sources.tables import train_runs
from railhouse.streaming import runs as streams


def _land(runs, path, parts):
    runs.select(*FETCHED_RUN_SCHEMA.fieldNames()).repartitionByRange(parts, "fetched_at").write.mode("append").parquet(path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_append_resumes_without_loss_or_duplicates(spark, data_dir, scratch_dir):
    runs = train_runs(spark, f"{data_dir}/odd")
    fetches = sorted(r[0] for r in runs.select("fetched_at").distinct().collect())
    cut = fetches[len(fetches) // 2]
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt"
    _land(runs.filter(F.col("fetched_at") < cut), landing, 2)
    streams.stream_bronze_append(spark, landing, out, ckpt, files_per_batch=1)
    # The job stops; more fetches land; the job restarts from its checkpoint.
    _land(runs.filter(F.col("fetched_at") >= cut), landing, 2)
    got = streams.stream_bronze_append(spark, landing, out, ckpt, files_per_batch=1)
    # A rerun with nothing new changes nothing.
    got = streams.stream_bronze_append(spark, landing, out, ckpt, files_per_batch=1)
    want = bronze_runs(runs)
    assert got.count() == runs.count()
    assert _same(got.select(*want.columns), want)


def test_latest_state_and_hourly_delays_follow_current_versions(spark, data_dir, scratch_dir):
    runs = train_runs(spark, f"{data_dir}/odd")
    landing = f"{scratch_dir}/landing"
    # Land newest fetches first so that older versions arrive late.
    fetches = sorted(r[0] for r in runs.select("fetched_at").distinct().collect())
    cut = fetches[len(fetches) // 2]
    _land(runs.filter(F.col("fetched_at") >= cut), landing, 2)
    _land(runs.filter(F.col("fetched_at") < cut), landing, 2)
    current = streams.stream_latest_run_state(spark, landing, f"{scratch_dir}/state", f"{scratch_dir}/c1", files_per_batch=1)
    want = latest_versions(runs)
    assert _same(current.select(*want.columns), want)
    hourly = streams.stream_station_hourly_delays(spark, landing, f"{scratch_dir}/hourly", f"{scratch_dir}/c2", files_per_batch=1)
    from railhouse.operators.events import explode_events
    from railhouse.functions import zoneless

    ev = explode_events(want, ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"]).filter(
        (F.col("type") == "ARRIVAL") & F.col("stationShortCode").isNotNull() & F.col("scheduledTime").isNotNull()
    )
    exact = ev.groupBy(
        F.col("stationShortCode").alias("station"),
        F.date_trunc("hour", zoneless("scheduledTime")).cast("timestamp_ntz").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("arrivals"), F.count("differenceInMinutes").alias("measured"), F.avg("differenceInMinutes").alias("mean_delay"))
    got = {(r.station, r.hour): (r.arrivals, r.measured, None if r.mean_delay is None else round(r.mean_delay, 9)) for r in hourly.collect()}
    ref = {(r.station, r.hour): (r.arrivals, r.measured, None if r.mean_delay is None else round(r.mean_delay, 9)) for r in exact.collect()}
    assert got == ref


def test_streaming_gold_keeps_the_null_keyed_stop_global(spark, scratch_dir):
    import copy

    from railhouse.plans.gold import corridor_timeliness
    from railhouse.plans.silver import stop_facts, train_routes
    from tests.fixtures import event, frame, golden_runs, run, ts

    # Made-up runs whose operator is missing: their events share the NULL-keyed stop.
    late62 = run(62, "2024-03-06", "Long-distance", [
        event("KAJ", "DEPARTURE", ts(6, "05:00"), 20),
        event("PSL", "ARRIVAL", ts(6, "09:00"), 3),
        event("PSL", "DEPARTURE", ts(6, "09:01"), 3),
        event("HKI", "ARRIVAL", ts(6, "09:06"), 3),
    ], operator=None)
    early61 = run(61, "2024-03-07", "Long-distance", [
        event("KAJ", "DEPARTURE", ts(7, "06:00"), 9),
        event("PSL", "ARRIVAL", ts(7, "12:00"), 1),
        event("PSL", "DEPARTURE", ts(7, "12:01"), 1),
        event("HKI", "ARRIVAL", ts(7, "12:06"), 1),
    ], operator=None)
    first = [r for r in golden_runs() if r["timeTableRows"]] + [late62]
    second = [copy.deepcopy(early61)]
    landing = f"{scratch_dir}/landing"
    frame(spark, first).coalesce(1).write.mode("append").parquet(landing)
    streams.stream_corridor_timeliness(spark, landing, f"{scratch_dir}/state", f"{scratch_dir}/ckpt")
    frame(spark, second).coalesce(1).write.mode("append").parquet(landing)
    got = streams.stream_corridor_timeliness(spark, landing, f"{scratch_dir}/state", f"{scratch_dir}/ckpt")
    bronze = bronze_runs(frame(spark, first + second))
    want = corridor_timeliness(stop_facts(bronze), train_routes(bronze))
    # The NULL-keyed stop moved from train 62 to train 61 and carries the larger delay.
    assert {(r.train_id, str(r.day)): r.KAJ_departure_timeliness for r in want.collect()}[(61, "2024-03-07")] == 20
    assert _same(got, want)


def test_streaming_gold_copies_no_whole_batch(spark, scratch_dir, monkeypatch):
    from tests.fixtures import frame, golden_runs

    runs = frame(spark, golden_runs())
    copied, checkpoint = [], type(runs).checkpoint
    monkeypatch.setattr(type(runs), "checkpoint", lambda df, eager=True: copied.append(df.columns) or checkpoint(df, eager))
    streams.CorridorGoldState(spark, scratch_dir).apply(runs, 0)
    assert copied and not any("timeTableRows" in columns for columns in copied)
