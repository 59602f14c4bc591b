"""Declared schemas of the train-run feed.

A feed record is one run of a numbered train on a departure day. Its
``timeTableRows`` array holds the run's timetable events (a departure at the
origin, an arrival and a departure at each intermediate station, an arrival at
the terminus), each with its list of delay causes. All time values stay text in
the feed and are parsed where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Delay cause attached to a timetable event, in feed field order.
CAUSE_SCHEMA = _struct(
    ("passengerTerm", _struct(("fi", S), ("en", S), ("sv", S))),
    ("categoryCode", S),
    ("categoryName", S),
    ("validFrom", S),
    ("validTo", S),
    ("id", I),
    ("detailedCategoryCode", S),
    ("detailedCategoryName", S),
    ("thirdCategoryCode", S),
    ("thirdCategoryName", S),
    ("description", S),
    ("categoryCodeId", I),
    ("detailedCategoryCodeId", I),
    ("thirdCategoryCodeId", I),
)

# Timetable event, in feed field order.
EVENT_SCHEMA = _struct(
    ("stationShortCode", S),
    ("stationUICCode", I),
    ("countryCode", S),
    ("type", S),
    ("trainStopping", B),
    ("commercialStop", B),
    ("commercialTrack", S),
    ("cancelled", B),
    ("scheduledTime", S),
    ("liveEstimateTime", S),
    ("estimateSource", S),
    ("unknownDelay", B),
    ("actualTime", S),
    ("differenceInMinutes", L),
    ("causes", T.ArrayType(CAUSE_SCHEMA, True)),
    ("trainReady", _struct(("source", S), ("accepted", B), ("timestamp", S))),
)

# A feed record: the twelve flat run fields and the nested event array.
RUN_SCHEMA = _struct(
    ("trainNumber", L),
    ("departureDate", S),
    ("operatorUICCode", I),
    ("operatorShortCode", S),
    ("trainType", S),
    ("trainCategory", S),
    ("commuterLineID", S),
    ("runningCurrently", B),
    ("cancelled", B),
    ("version", L),
    ("timetableType", S),
    ("timetableAcceptanceDate", S),
    ("timeTableRows", T.ArrayType(EVENT_SCHEMA, True)),
)

# A fetched run as stored: the feed record plus the time its day was fetched.
FETCHED_RUN_SCHEMA = T.StructType(RUN_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampType(), True)])

# Names of the thirteen feed fields and of the twelve flat ones, in feed order.
RUN_FIELDS = RUN_SCHEMA.fieldNames()
RUN_FLAT_FIELDS = RUN_FIELDS[:-1]

# Timetable types the feed may carry.
ACCEPTED_TIMETABLE_TYPES = ["ADHOC", "REGULAR"]
