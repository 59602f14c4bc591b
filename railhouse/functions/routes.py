"""Route strings and corridor matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_string(stop_names: str | Column, sep: str) -> Column:
    """Join a stop-name list with ``sep``; NULL names are skipped."""
    return F.array_join(_col(stop_names), sep)


def route_matches(route: str | Column, origin: str | Column, destination: str | Column) -> Column:
    """True when a comma-joined route runs from ``origin`` to ``destination``.

    The route either is the two codes written back to back, or starts with the
    origin and a comma and ends with the destination. Only the two ends are
    looked at, so a last code that merely ends with the destination's letters
    also matches; that is the corridor rule the gold layer has always used.
    Codes compare exactly, case and spaces included.
    """
    r = _col(route)
    o = F.lit(origin) if isinstance(origin, str) else origin
    d = F.lit(destination) if isinstance(destination, str) else destination
    return (r == F.concat(o, d)) | (r.startswith(F.concat(o, F.lit(","))) & r.endswith(d))
