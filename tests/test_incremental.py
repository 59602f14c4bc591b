"""Incremental refresh equals a full build over each day's latest fetch, however the fetches arrive."""

from __future__ import annotations

import pytest

from railhouse.plans.bronze import bronze_runs
from railhouse.plans.gold import corridor_timeliness
from railhouse.plans.refresh import IncrementalLayers
from railhouse.plans.silver import stop_facts, train_routes
from railhouse.sources.lake import Lake


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _moving_null_stop():
    """Made-up runs whose operator is missing, so their events share the NULL-keyed stop; the second batch moves it."""
    import datetime

    from tests.fixtures import event, golden_runs, run, ts

    late62 = run(62, "2024-03-06", "Long-distance", [
        event("KAJ", "DEPARTURE", ts(6, "05:00"), 20),
        event("HKI", "ARRIVAL", ts(6, "09:06"), 3),
    ], operator=None)
    early61 = run(61, "2024-03-05", "Long-distance", [
        event("KAJ", "DEPARTURE", ts(5, "06:00"), 9),
        event("HKI", "ARRIVAL", ts(5, "12:06"), 1),
    ], operator=None, fetched=datetime.datetime(2024, 3, 11, 6, 0))
    return [r for r in golden_runs() if r["timeTableRows"] and r["departureDate"] != "2024-03-05"] + [late62], [early61]


def test_a_changed_day_reads_only_the_days_beside_it(spark, scratch_dir, monkeypatch):
    import datetime

    from tests.fixtures import event, frame, run, ts

    def night_train(day, minutes, fetched=None):
        # Made-up runs that arrive on the day after their departure.
        return run(61, f"2024-03-{day:02d}", "Long-distance", [
            event("KAJ", "DEPARTURE", ts(day, "20:00"), minutes),
            event("PSL", "ARRIVAL", ts(day + 1, "05:00"), 1),
            event("PSL", "DEPARTURE", ts(day + 1, "05:01"), 1),
            event("HKI", "ARRIVAL", ts(day + 1, "05:06"), 1),
        ], fetched=fetched or datetime.datetime(2024, 3, 11, 6, 0))

    rows = [night_train(day, day) for day in range(1, 10)]
    layers = IncrementalLayers(spark, Lake(spark, root=f"{scratch_dir}/lake"))
    layers.apply(frame(spark, rows))
    read = []
    bronze = layers.bronze
    monkeypatch.setattr(layers, "bronze", lambda days=None: read.append(days) or bronze(days))
    again = night_train(5, 50, datetime.datetime(2024, 3, 12, 6, 0))
    layers.apply(frame(spark, [again]))
    assert {day for days in read for day in days} == {"2024-03-04", "2024-03-05", "2024-03-06"}
    held = bronze_runs(frame(spark, [r for r in rows if r["departureDate"] != "2024-03-05"] + [again]))
    want = corridor_timeliness(stop_facts(held), train_routes(held))
    assert want.count() and _same(layers.gold(), want)


def test_null_keyed_stop_moving_between_trains(spark, scratch_dir):
    import datetime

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
    ], operator=None, fetched=datetime.datetime(2024, 3, 11, 6, 0))
    first = [r for r in golden_runs() if r["timeTableRows"]] + [late62]
    layers = IncrementalLayers(spark, Lake(spark, root=f"{scratch_dir}/lake"))
    layers.apply(frame(spark, first))
    layers.apply(frame(spark, [early61]))
    bronze = bronze_runs(frame(spark, first + [early61]))
    want = corridor_timeliness(stop_facts(bronze), train_routes(bronze))
    assert _same(layers.gold(), want)
