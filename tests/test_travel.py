"""Travel analyses and folders by train on a few made-up runs, with results worked out by hand."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from railhouse.operators.versions import latest_versions
from railhouse.plans import travel
from tests.fixtures import event, frame, run, ts
from tests.helpers import rows

FETCH = datetime.datetime(2024, 3, 4, 6, 30)


def _stop(station, typ, hm, actual=None, **fields):
    served = {"commercialStop": True, "actualTime": actual and ts(4, actual)}
    return event(station, typ, ts(4, hm)) | served | fields


def _run(train, *events, **fields):
    return run(train, "2024-03-04", "Commuter", list(events), fetched=FETCH, **fields)


def _current(spark, records):
    return latest_versions(frame(spark, records)).withColumn("run_cancelled", F.col("cancelled"))


def test_missed_connections(spark):
    records = [
        _run(1, _stop("KV", "ARRIVAL", "10:00", "10:20"), _stop("KV", "DEPARTURE", "10:01", "10:21")),
        # Exactly 15 minutes later, and gone before train 1 came; the second departure is a minute too late.
        _run(2, _stop("KV", "DEPARTURE", "10:15", "10:16"), _stop("KV", "DEPARTURE", "10:16", "10:16")),
        _run(3, _stop("KV", "DEPARTURE", "10:00", "10:20"), _stop("KV", "DEPARTURE", "10:05"), _stop("KV", "DEPARTURE", "09:59")),
        _run(4, _stop("KV", "DEPARTURE", "10:10", "10:10"), cancelled=True),
        _run(5, _stop("KV", "DEPARTURE", "10:10", "10:10", commercialStop=None), _stop(None, "DEPARTURE", "10:10")),
        _run(6),
    ]
    got = travel.missed_connections(_current(spark, records))
    assert rows(got.collect()) == [("KV", 1, 2, 1, 0, 1, 1), ("KV", 1, 3, 2, 0, 1, 0), ("KV", 1, 4, 1, 1, 0, 0)]


def test_connections_of_a_busy_station_are_counted_by_blocks_of_trains(spark):
    def minute(m):
        return f"{10 + m // 60}:{m % 60:02d}"

    # Trains 0 to 39 arrive and leave every few minutes, mostly late, some without a measured time.
    times = {t: (t * 7 % 90, t * 7 % 90 + t % 5, t * 11 % 20) for t in range(40)}
    records = [
        _run(t, _stop("KV", "ARRIVAL", minute(a), minute(a + late) if t % 6 else None), _stop("KV", "DEPARTURE", minute(d), minute(d + late)), cancelled=t % 9 == 4)
        for t, (a, d, late) in times.items()
    ]
    expected = []
    for t, (arrival, _, late) in times.items():
        for u, (_, departure, later) in times.items():
            if t != u and 0 <= departure - arrival <= 15:
                off = t % 9 == 4 or u % 9 == 4
                measured = not off and t % 6 > 0
                expected.append(("KV", t, u, 1, int(off), int(measured), int(measured and departure + later < arrival + late)))
    got = travel.missed_connections(_current(spark, records), block_calls=20)
    assert rows(got.collect()) == rows(expected)


def test_earliest_arrivals(spark):
    records = [
        _run(1, _stop("A", "DEPARTURE", "08:00"), _stop("B", "ARRIVAL", "09:00"), _stop("B", "DEPARTURE", "09:05"), _stop("C", "ARRIVAL", "12:00")),
        _run(2, _stop("B", "DEPARTURE", "09:00"), _stop("C", "ARRIVAL", "10:00"), _stop("C", "DEPARTURE", "10:00"), _stop("A", "ARRIVAL", "11:00")),
        _run(3, _stop("C", "DEPARTURE", "10:00"), _stop("D", "ARRIVAL", "10:30")),
        # Leaves before anyone can be there, or doesn't run.
        _run(4, _stop("B", "DEPARTURE", "08:59"), _stop("E", "ARRIVAL", "09:30")),
        _run(5, _stop("A", "DEPARTURE", "08:00"), _stop("E", "ARRIVAL", "08:30"), cancelled=True),
    ]
    origins = spark.createDataFrame([("A",), ("A",), (None,)], "origin string")
    got = travel.earliest_arrivals(travel.rides(_current(spark, records)), origins)

    def at(h, m=0):
        return datetime.datetime(2024, 3, 4, h, m)

    day = "2024-03-04"
    assert rows(got.collect()) == rows([("A", day, "B", at(9), at(9)), ("A", day, "C", at(10), at(12)), ("A", day, "D", at(10, 30), None)])


def test_estimate_accuracy(spark):
    early = _run(1, _stop("KV", "ARRIVAL", "08:00", liveEstimateTime=ts(4, "08:02")), _stop("PSL", "ARRIVAL", "09:00", liveEstimateTime=ts(4, "09:00")))
    late = _run(1, _stop("KV", "ARRIVAL", "08:00", "08:05"), _stop("HKI", "ARRIVAL", "09:00", "09:00"), version=2)
    got = travel.estimate_accuracy(frame(spark, [early, early, late]))
    # Fetched at 06:30, 90 minutes ahead; the second stop became another station.
    assert rows(got.collect()) == [("ARRIVAL", 1, 1, 180.0, 180.0, 300.0)]


def test_train_history(spark):
    kinds = [("2024-03-01", None), ("2024-03-03", None), ("2024-03-04", 5), ("2024-03-09", None)]
    records = [run(7, day, "Commuter", [], operator=operator) for day, operator in reversed(kinds)]
    got = travel.train_history(frame(spark, records)).select("trainNumber", "valid_from", "valid_to", "is_current", "runs", "operatorUICCode")
    assert rows(got.collect()) == [
        (7, "2024-03-01", "2024-03-04", False, 2, None),
        (7, "2024-03-04", "2024-03-09", False, 1, 5),
        (7, "2024-03-09", None, True, 1, None),
    ]
