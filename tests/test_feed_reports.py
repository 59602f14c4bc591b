"""Monitoring and operations reports on a few made-up runs, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from railhouse.operators.versions import latest_versions
from railhouse.plans import operations
from tests.fixtures import cause, event, frame, run, ts
from tests.helpers import rows

EARLY, LATE = datetime.datetime(2024, 3, 5, 6), datetime.datetime(2024, 3, 7, 6)
DAY, NEXT_DAY = datetime.date(2024, 3, 4), datetime.date(2024, 3, 5)


def _at(day, hour, minute=0):
    return datetime.datetime(2024, 3, day, hour, minute)


def _round_trip(delays, causes, **fetch):
    """Train 1 to PSL and back, over midnight."""
    return run(1, "2024-03-04", "Commuter", [
        event("HKI", "DEPARTURE", ts(4, "23:00"), delays[0]),
        event("PSL", "ARRIVAL", ts(4, "23:30"), delays[1], causes),
        event("PSL", "DEPARTURE", ts(4, "23:35"), delays[2]),
        event("HKI", "ARRIVAL", ts(5, "00:05"), delays[3]),
    ], **fetch)


@pytest.fixture(scope="module")
def runs(spark):
    newer = _round_trip([1, 4, 6, 5], [cause(7), cause(8)], fetched=LATE, version=2)
    cargo = run(2, "2024-03-04", "Cargo", [
        # Left five minutes late, but reports no delay.
        event("KV", "DEPARTURE", ts(4, "10:00"), 0) | {"actualTime": ts(4, "10:05")},
        event("KUO", "ARRIVAL", ts(4, "09:50")),
    ], fetched=LATE, cancelled=True, tt="ADHOC")
    empty = run(2, "2024-03-05", "Commuter", [], fetched=LATE, operator=None, tt="SPECIAL")
    return frame(spark, [_round_trip([1, 2, 2, 0], [cause(7)], fetched=EARLY), newer, newer, cargo, empty]).cache()

OPERATIONS = {
    "station_daily_delays": [("PSL", DAY, 1, 1, 1, 4.0, 4), ("HKI", NEXT_DAY, 1, 1, 1, 5.0, 5), ("KUO", DAY, 1, 0, 0, None, None)],
    "station_hourly_delays": [("PSL", _at(4, 23), 1, 1, 4.0), ("HKI", _at(5, 0), 1, 1, 5.0), ("KUO", _at(4, 9), 1, 0, None)],
    "cause_category_counts": [("L", "late", 2, 1, 1)],
    "cancellation_share_by_category_day": [
        ("2024-03-04", "Commuter", 1, 0, 0.0), ("2024-03-04", "Cargo", 1, 1, 1.0), ("2024-03-05", "Commuter", 1, 0, 0.0),
    ],
    "operator_daily_runs": [(10, "op", "2024-03-04", 2, 2, 1, 6), (None, None, "2024-03-05", 1, 1, 0, 0)],
    "overnight_runs": [(1, "2024-03-04", "Commuter", DAY, NEXT_DAY, _at(4, 23), _at(5, 0, 5))],
    "repeated_station_visits": [(1, "2024-03-04", "HKI", 2, [1, 4])],
    "run_routes": [
        (1, "2024-03-04", "Commuter", "HKI", "HKI", ["HKI", "PSL", "HKI"], 3, _at(4, 23), _at(5, 0, 5)),
        (2, "2024-03-04", "Cargo", "KV", "KUO", ["KV", "KUO"], 2, _at(4, 10), _at(4, 9, 50)),
    ],
    "segment_run_times": [("HKI", "PSL", 1, 30.0, 30.0, 30.0), ("PSL", "HKI", 1, 30.0, 30.0, 30.0), ("KV", "KUO", 1, -10.0, -10.0, -10.0)],
    "terminus_delays": [
        (1, "2024-03-04", "Commuter", "HKI", _at(5, 0, 5), 5, False), (2, "2024-03-04", "Cargo", "KUO", _at(4, 9, 50), None, True),
    ],
    "delay_gain_by_section": [
        ("section", "HKI", "PSL", 1, 3, 0, 3.0), ("stop", "PSL", "PSL", 1, 2, 0, 2.0), ("section", "PSL", "HKI", 1, 0, 1, -1.0),
    ],
}


@pytest.mark.parametrize("report", OPERATIONS)
def test_operations(runs, report):
    assert rows(getattr(operations, report)(latest_versions(runs)).collect()) == rows(OPERATIONS[report])


def test_hours_ignore_fractions_of_seconds(spark):
    arrival = event("HKI", "ARRIVAL", "2024-03-04T10:20:30.250Z", 2)
    assert rows(operations.station_hourly_delays(frame(spark, [run(1, "2024-03-04", "Commuter", [arrival])])).collect()) == [
        ("HKI", _at(4, 10), 1, 1, 2.0)
    ]


def test_delay_line(spark):
    points = [(0, 1), (1, 3), (4, 9)]
    fitted = operations.delay_regression_fit(frame(spark, [
        run(i, "2024-03-04", "Commuter", [event("HKI", "DEPARTURE", ts(4, "10:00"), x), event("PSL", "ARRIVAL", ts(4, "10:05"), y)])
        for i, (x, y) in enumerate(points)
    ]))
    assert rows(fitted.collect()) == [("Commuter", 3, 2.0, 1.0, 1.0)]
