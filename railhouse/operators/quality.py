"""Declarative data-quality checks.

A check counts offending values and passes when the count is 0:

- ``not_null``: rows where the column is NULL;
- ``unique``: distinct non-NULL values that occur more than once;
- ``accepted_values``: distinct non-NULL values outside an accepted list.

All not-null and accepted-value checks of a table run in one aggregation
pass; each uniqueness check is one grouped count (partially aggregated per
task before the shuffle).

A table that is about to be written can be watched instead: its not-null and
accepted-value checks are then counted by the tasks that write it, and only
what they can't decide is read again.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@dataclass(frozen=True)
class Check:
    layer: str
    table_name: str
    column_name: str
    check_name: str
    accepted: tuple[str, ...] = field(default=())


def _failure_exprs(checks: list[Check]):
    exprs = []
    for i, c in enumerate(checks):
        col = F.col(c.column_name)
        if c.check_name == "not_null":
            exprs.append(F.count_if(col.isNull()).alias(f"_c{i}"))
        elif c.check_name == "accepted_values":
            bad = F.when(col.isNotNull() & ~col.isin(list(c.accepted)), col)
            exprs.append(F.count_distinct(bad).alias(f"_c{i}"))
    return exprs


def _result_row(c: Check, failures) -> F.Column:
    return F.struct(
        F.lit(c.layer).alias("layer"),
        F.lit(c.table_name).alias("table_name"),
        F.lit(c.column_name).alias("column_name"),
        F.lit(c.check_name).alias("check_name"),
        failures.cast("long").alias("failures"),
    )


def _short_key(table: DataFrame, name: str) -> list[F.Column]:
    """Columns that are equal exactly where ``name`` is; MD5 keys take half their length, which is most of what a count moves."""
    col = F.col(name)
    if table.schema[name].dataType != StringType():
        return [col]
    is_md5 = col.rlike("\\A[0-9a-f]{32}\\z")
    return [F.when(is_md5, F.unhex(col)).alias("_md5"), F.when(~is_md5, col).alias("_other")]


def run_checks(table: DataFrame, checks: list[Check]) -> DataFrame:
    """Failures of each check on one table: (layer, table_name, column_name, check_name, failures)."""
    parts = []
    scalar = [c for c in checks if c.check_name in ("not_null", "accepted_values")]
    if scalar:
        agg = table.agg(*_failure_exprs(scalar))
        rows = [_result_row(c, F.col(f"_c{i}")) for i, c in enumerate(scalar)]
        parts.append(agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    for c in checks:
        if c.check_name == "unique":
            col = F.col(c.column_name)
            dupes = table.filter(col.isNotNull()).groupBy(*_short_key(table, c.column_name)).count().filter(F.col("count") > 1)
            parts.append(dupes.agg(F.count(F.lit(1)).alias("n")).select(_result_row(c, F.col("n")).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def watched(table: DataFrame, checks: list[Check]) -> tuple[DataFrame, Observation]:
    """``table``, and an observation of the rows that fail its not-null and accepted-value checks, filled once it is written."""
    seen = Observation()
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(checks):
        col = F.col(c.column_name)
        if c.check_name == "not_null":
            counts.append(F.count_if(col.isNull()).alias(f"_c{i}"))
        elif c.check_name == "accepted_values":
            counts.append(F.count_if(col.isNotNull() & ~col.isin(list(c.accepted))).alias(f"_c{i}"))
    return table.observe(seen, *counts), seen


def failures_after_writing(written: DataFrame, checks: list[Check], seen: Observation) -> list[tuple[Check, int]]:
    """Failures of each check of a table that was watched while it was written.

    The written table is read again only to find repeated values, and to count
    the distinct values outside an accepted list if there were any.
    """
    rows = seen.get
    open_checks = [c for i, c in enumerate(checks) if c.check_name == "unique" or c.check_name == "accepted_values" and rows[f"_c{i}"]]
    found = run_checks(written, open_checks).collect() if open_checks else []
    counted = {(r.column_name, r.check_name): r.failures for r in found}
    return [(c, counted.get((c.column_name, c.check_name), rows.get(f"_c{i}"))) for i, c in enumerate(checks)]
