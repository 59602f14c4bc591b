"""Hot keys: many copies of one run and one train with a long history.

The rows are made up for the test. Results are compared with a plain Python
reading of the train-route rule.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from railhouse.plans.bronze import bronze_runs
from railhouse.operators.route_days import number_train_events
from railhouse.plans.silver import train_routes
from tests.fixtures import event, frame, run, ts


def _skewed_runs():
    rows = []
    # One run fetched once but repeated 600 times in the feed.
    hot = run(7, "2024-03-04", "Commuter", [
        event("A", "DEPARTURE", ts(4, "08:00"), uic=1),
        event("B", "ARRIVAL", ts(4, "08:10"), uic=2),
        event("B", "DEPARTURE", ts(4, "08:11"), uic=2),
        event("C", "ARRIVAL", ts(4, "08:20"), uic=3),
    ])
    rows += [hot] * 600
    # A train with a long history and a category change half way.
    for day in range(4, 28):
        cat = "Commuter" if day < 16 else "Long-distance"
        for fetch in range(3):
            rows.append(run(9, f"2024-03-{day:02d}", cat, [
                event("X", "DEPARTURE", ts(day, "06:00"), uic=10),
                event(None, "ARRIVAL", ts(day, "06:30"), uic=11),
                event("Y", "DEPARTURE", None, uic=11),
                event("Z", "ARRIVAL", ts(day, "07:00"), uic=12),
            ], fetched=datetime.datetime(2024, 3, day, 9, fetch), version=fetch))
    return rows


def _brute_force(rows):
    events = []
    for r in rows:
        for pos, e in enumerate(r["timeTableRows"], start=1):
            t = e["scheduledTime"]
            key = (t is None, t or "", r["departureDate"], r["fetched_at"], r["version"], pos)
            events.append((r["trainNumber"], key, r["trainCategory"], e["stationShortCode"], e["stationUICCode"]))
    out = {}
    for train in {e[0] for e in events}:
        evs = sorted((e for e in events if e[0] == train), key=lambda e: e[1])
        kept = [(i + 1, e) for i, e in enumerate(evs) if (i + 1) % 2 == 1]
        for cat in {e[2] for _, e in kept}:
            last = max(n for n, e in kept if e[2] == cat)
            names = [e[3] for n, e in kept if n <= last]
            out[(train, cat)] = "-".join(x for x in names if x is not None)
    return out


def test_train_routes_with_hot_copies_and_long_history(spark):
    rows = _skewed_runs()
    runs = frame(spark, rows).repartition(7)
    got = {(r.train_id, r.train_category): r.stop_names_string for r in train_routes(bronze_runs(runs)).collect()}
    assert got == _brute_force(rows)


def test_numbering_is_a_permutation_per_train(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        runs = frame(spark, _skewed_runs()).repartition(7)
        numbered = number_train_events(bronze_runs(runs), ["stationShortCode", "scheduledTime"], [])
        per_train = numbered.groupBy("trainNumber").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("event_no").alias("d"), F.max("event_no").alias("m")
        )
        assert all(r.n == r.d == r.m for r in per_train.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
