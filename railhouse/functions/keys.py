"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts' text concatenated with no separator.

    Integers are written in plain decimal. The key is NULL when any part is
    NULL (``concat`` propagates NULL, unlike ``concat_ws``), so rows with an
    incomplete key stay visible to the not-null checks instead of colliding.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat(*[c.cast("string") for c in cols]))
