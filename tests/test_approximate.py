"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from railhouse.operators.versions import current_runs
from railhouse.plans import operations
from railhouse.sources.tables import train_runs


def test_distinct_trains_within_five_percent(spark, data_dir):
    runs = train_runs(spark, f"{data_dir}/sf0.1")
    exact = {r.day: r.n for r in runs.groupBy(F.to_date("departureDate").alias("day")).agg(F.countDistinct("trainNumber").alias("n")).collect()}
    got = {r.day: r.trains_estimate for r in operations.approx_distinct_trains_per_day(runs).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_delay_quantiles_within_rank_bound(spark, data_dir):
    runs = train_runs(spark, f"{data_dir}/sf0.01")
    current = current_runs(runs, [], ["stationShortCode", "type", "differenceInMinutes"])
    got = {r.station: r for r in operations.approx_delay_quantiles_by_station(current).collect()}
    values = {}
    for e in current.select(F.explode("timeTableRows").alias("e")).select("e.*").collect():
        if e.type == "ARRIVAL" and e.stationShortCode is not None and e.differenceInMinutes is not None:
            values.setdefault(e.stationShortCode, []).append(e.differenceInMinutes)
    assert got.keys() == values.keys()
    for station, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[station]
        assert row.measured == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)
