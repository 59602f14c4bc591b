"""Small hand-written runs covering the layers' edge cases.

All rows are made up for the tests. Station codes and times follow the feed's
format; times are UTC strings ending in Z.
"""

from __future__ import annotations

import datetime

from railhouse.schema import FETCHED_RUN_SCHEMA

FETCH = datetime.datetime(2024, 3, 10, 6, 0, 0)


# Made-up station ids for the fixture stations.
STATION_IDS = {"HKI": 1, "PSL": 2, "KV": 3, "KUO": 4, "ILM": 5, "KAJ": 6, "OL": 7, "TKL": 8, "LEN": 9}


def event(station, typ, time, delay=None, causes=None, uic=None):
    return {
        "stationShortCode": station,
        "stationUICCode": uic if uic is not None else STATION_IDS.get(station),
        "type": typ,
        "scheduledTime": time,
        "actualTime": None,
        "differenceInMinutes": delay,
        "causes": causes if causes is not None else [],
    }


def cause(cid, code="L"):
    return {"id": cid, "categoryCode": code, "categoryName": "late", "passengerTerm": {"fi": None, "en": "Late", "sv": None}}


def run(train, date, category, events, fetched=FETCH, version=1, operator=10, cancelled=False, tt="REGULAR"):
    return {
        "trainNumber": train,
        "departureDate": date,
        "operatorUICCode": operator,
        "operatorShortCode": "op" if operator is not None else None,
        "trainType": "IC",
        "trainCategory": category,
        "commuterLineID": "",
        "runningCurrently": False,
        "cancelled": cancelled,
        "version": version,
        "timetableType": tt,
        "timetableAcceptanceDate": "2024-01-01T00:00:00.000Z",
        "timeTableRows": events,
        "fetched_at": fetched,
    }


def ts(day, hm):
    return f"2024-03-{day:02d}T{hm}:00.000Z"


def golden_runs():
    """Ten runs: repeated stations, overnight runs, negative delays, two categories, empty arrays."""
    return [
        run(61, "2024-03-04", "Long-distance", [
            event("KAJ", "DEPARTURE", ts(4, "06:00"), 3),
            event("KUO", "ARRIVAL", ts(4, "08:00"), 5, [cause(1)]),
            event("KUO", "DEPARTURE", ts(4, "08:05"), 4, [cause(2)]),
            event("PSL", "ARRIVAL", ts(4, "12:00"), 7),
            event("PSL", "DEPARTURE", ts(4, "12:01"), 7),
            event("HKI", "ARRIVAL", ts(4, "12:06"), 6),
        ]),
        run(61, "2024-03-05", "Long-distance", [
            event("KAJ", "DEPARTURE", ts(5, "06:00"), -2),
            event("KUO", "ARRIVAL", ts(5, "08:00"), -1),
            event("KUO", "DEPARTURE", ts(5, "08:05"), 0),
            event("PSL", "ARRIVAL", ts(5, "12:00"), -4),
            event("PSL", "DEPARTURE", ts(5, "12:01"), -4),
            event("HKI", "ARRIVAL", ts(5, "12:06"), -3),
        ]),
        run(62, "2024-03-04", "Long-distance", [
            event("KAJ", "DEPARTURE", ts(4, "20:00"), 9),
            event("KUO", "ARRIVAL", ts(4, "22:00"), 1),
            event("KUO", "DEPARTURE", ts(4, "22:05"), 1),
            event("PSL", "ARRIVAL", ts(5, "02:00"), -5),
            event("PSL", "DEPARTURE", ts(5, "02:01"), -5),
            event("HKI", "ARRIVAL", ts(5, "02:06"), -5),
        ]),
        run(63, "2024-03-04", "Long-distance", [
            event("KAJ", "DEPARTURE", ts(4, "23:00"), -2),
            event("PSL", "ARRIVAL", ts(5, "05:00"), 8),
            event("PSL", "DEPARTURE", ts(5, "05:01"), 8),
            event("HKI", "ARRIVAL", ts(5, "05:06"), 8),
        ]),
        run(64, "2024-03-04", "Long-distance", [
            event("KAJ", "DEPARTURE", ts(4, "07:00"), 1),
            event("KUO", "ARRIVAL", ts(4, "09:00"), 1),
            event("KUO", "DEPARTURE", ts(4, "09:05"), 1),
            event("PSL", "ARRIVAL", ts(4, "13:00"), 2),
        ]),
        run(65, "2024-03-04", "Commuter", [
            event("HKI", "DEPARTURE", ts(4, "10:00"), 0),
            event("PSL", "ARRIVAL", ts(4, "10:05"), 1),
            event("PSL", "DEPARTURE", ts(4, "10:06"), 1),
            event("LEN", "ARRIVAL", ts(4, "10:30"), 2),
            event("LEN", "DEPARTURE", ts(4, "10:30"), 2),
            event("PSL", "ARRIVAL", ts(4, "10:55"), 4),
            event("PSL", "DEPARTURE", ts(4, "10:56"), 3),
            event("HKI", "ARRIVAL", ts(4, "11:01"), 5),
        ]),
        run(66, "2024-03-04", "Long-distance", [
            {**event("KAJ", "DEPARTURE", ts(4, "09:00")), "causes": None},
            {**event("PSL", "ARRIVAL", ts(4, "15:00")), "causes": None},
            {**event("PSL", "DEPARTURE", ts(4, "15:01")), "causes": None},
            {**event("HKI", "ARRIVAL", ts(4, "15:06")), "causes": None},
        ], cancelled=True),
        run(67, "2024-03-04", "Long-distance", [
            event("KAJ", "DEPARTURE", ts(4, "05:00"), 1),
            event("PSL", "ARRIVAL", ts(4, "11:00"), 2),
            event("PSL", "DEPARTURE", ts(4, "11:01"), 2),
            event("HKI", "ARRIVAL", ts(4, "11:06"), 2),
        ]),
        run(67, "2024-03-05", "Cargo", [
            event("KAJ", "DEPARTURE", ts(5, "05:00"), 3),
            event("PSL", "ARRIVAL", ts(5, "11:00"), 4),
            event("PSL", "DEPARTURE", ts(5, "11:01"), 4),
            event("HKI", "ARRIVAL", ts(5, "11:06"), 4),
        ]),
        run(68, "2024-03-04", "Long-distance", []),
    ]


def frame(spark, records):
    return spark.createDataFrame(records, FETCHED_RUN_SCHEMA)
