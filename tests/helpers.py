"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime


def norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return str([norm(v) for v in value])
    if isinstance(value, dict):
        return str({k: norm(v) for k, v in value.items()})
    if hasattr(value, "asDict"):
        return str(norm(value.asDict()))
    return value


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
