"""Feed time strings.

Feed times are UTC text such as ``2024-03-04T06:00:00.000Z``. Jobs read them
as zoneless timestamps: the trailing ``Z`` is dropped and the wall-clock value
kept, so day boundaries are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zoneless(text: str | Column) -> Column:
    """Parse a feed time string as TIMESTAMP_NTZ; NULL stays NULL, bad text raises."""
    return F.regexp_replace(_col(text), "Z$", "").cast("timestamp_ntz")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a zoneless UTC timestamp."""
    return _col(ts).cast("date")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 of a zoneless UTC timestamp, independent of session zone."""
    c = _col(ts)
    return (
        F.unix_date(c.cast("date")).cast("long") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    )
