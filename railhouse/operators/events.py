"""Unnesting timetable events.

``explode_events`` turns the nested ``timeTableRows`` array into one row per
event with its 1-based array position. It zips only the event fields a job
asks for, so the Parquet scan reads just those leaf columns of the nested
array instead of the whole event struct (causes and all).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENTS = "timeTableRows"


def explode_events(
    runs: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = (),
    position: str = "position",
    array_col: str = EVENTS,
) -> DataFrame:
    """One row per element of the event array, NULL or empty arrays giving none.

    ``fields`` are event fields to expose as columns, ``keep`` run columns to
    carry along, and ``position`` names the 1-based array position column.
    """
    zipped = F.arrays_zip(*[F.col(array_col)[f].alias(f) for f in fields])
    exploded = runs.select(*[F.col(k) for k in keep], F.posexplode(zipped).alias("_pos", "_ev"))
    return exploded.select(
        *[F.col(k) for k in keep],
        (F.col("_pos") + 1).cast("int").alias(position),
        *[F.col("_ev")[f].alias(f) for f in fields],
    )


def event_count(array_col: str = EVENTS):
    """Number of events in a run's array; a NULL array counts 0."""
    arr = F.col(array_col)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def pruned_events(fields: Sequence[str], array_col: str = EVENTS):
    """The event array narrowed to ``fields`` (same length, NULL when the array is NULL).

    Only the named leaf columns of the nested array are read from Parquet, so
    wide fields such as cause texts are never scanned or shuffled.
    """
    return F.arrays_zip(*[F.col(array_col)[f].alias(f) for f in fields])


def with_next(arr):
    """Pair each element with the next one: array of struct<a, b>, b NULL for the last."""
    return F.transform(arr, lambda x, i: F.struct(x.alias("a"), F.get(arr, i + 1).alias("b")))
