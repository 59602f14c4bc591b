"""Feed page parsing, validation and schema drift."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from railhouse.schema import RUN_SCHEMA
from railhouse.sources import feed

PAGE_SCHEMA = "page_id bigint, path string, feed_date string, fetched_at timestamp, page_no int, body string"


def _pages(spark, bodies):
    rows = [(i, f"2024/03/2024-03-0{i}.json", f"2024-03-0{i}", None, 1, b) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


# Made-up feed pages: good, empty, pretty-printed, truncated, mistyped, non-object.
BODIES = [
    '[{"trainNumber": 1, "departureDate": "2024-03-01", "extra": 5}]',
    "[]",
    '[\n  {\n    "trainNumber": 2,\n    "trainCategory": null,\n    "timeTableRows": [{"stationShortCode": "HKI", "differenceInMinutes": 3}]\n  }\n]',
    '[{"trainNumber": 3, "departureDate": "2024-03-0',
    '[{"trainNumber": "IC 80005", "departureDate": "2024-03-05"}]',
    "[1, 2]",
    '[{"trainNumber": 7, "timeTableRows": [{"differenceInMinutes": "late"}]}]',
]


def test_page_verdicts(spark):
    got = {r.page_id: r.reason for r in feed.unparsable_pages(_pages(spark, BODIES)).collect()}
    assert got == {4: "malformed", 5: "type", 6: "malformed", 7: "type"}


def test_good_pages_give_one_row_per_record(spark):
    rows = feed.parse_pages(_pages(spark, BODIES)).orderBy("page_id", "element").collect()
    assert [(r.page_id, r.element, r.trainNumber) for r in rows] == [(1, 1, 1), (3, 1, 2)]
    assert rows[1].trainCategory is None and rows[1].timeTableRows[0].differenceInMinutes == 3
    assert "extra" not in rows[0].asDict()


def test_line_breaks_around_a_page_are_no_fault(spark):
    bodies = ['[{"trainNumber": 1}]\n', '\r\n\t[{"trainNumber": 2}] \n']
    assert [r.trainNumber for r in feed.parse_pages(_pages(spark, bodies)).orderBy("page_id").collect()] == [1, 2]


def test_a_page_is_one_array_of_objects_with_text_in_text_fields(spark):
    # Made-up bodies, each with one fault.
    bodies = [
        '[{"trainNumber": 1}][{"trainNumber": 2}]',
        '[{"trainNumber": 1}] trailing ]',
        '[{"trainNumber": 1}], [{"trainNumber": 2}]',
        '["{\\"trainNumber\\": 1}"]',
        "[null]",
        "[{'trainNumber': 1}]",
        '[{"trainCategory": 5}]',
        '[{"trainType": {"a": 1}}]',
        '[{"timeTableRows": [{"causes": [{"passengerTerm": {"en": 1}}]}]}]',
    ]
    got = [r.reason for r in feed.classify_pages(_pages(spark, bodies)).orderBy("page_id").collect()]
    assert got == ["malformed"] * 6 + ["type"] * 3
    good = ['[{"trainNumber": 1, "trainNumber": 2, "trainType": ""}]', '[{"trainType": null, "timeTableRows": [null, {"causes": null}]}]']
    assert [r.reason for r in feed.classify_pages(_pages(spark, good)).collect()] == [None, None]


def test_parsing_pages_moves_no_data(spark):
    plan = feed.parse_pages(_pages(spark, BODIES))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_custom_schema_checks_only_its_fields(spark):
    bodies = ['[{"trainNumber": 1, "deprecated": true, "trainJunction": {"id": 4}, "version": "x"}]', '[{"deprecated": "no"}]']
    rows = feed.parse_pages(_pages(spark, bodies), feed.CUSTOM_SCHEMA).collect()
    assert len(rows) == 1 and rows[0].deprecated is True and rows[0].trainJunction.id == 4


def test_schema_drift_counts_records_and_pages(spark):
    bodies = ['[{"a": 1, "trainNumber": 1}, {"a": 2, "b": 1}]', '[7, "{}", {"a": 3}]', "[{broken", '[{"c": 1}] [{"c": 1}]']
    got = {r.field: (r.records, r.pages) for r in feed.schema_drift_fields(_pages(spark, bodies)).collect()}
    assert got == {"a": (3, 2), "b": (1, 1)}


def _ok_type(value, typ) -> bool:
    if value is None:
        return True
    if isinstance(typ, (T.LongType, T.IntegerType)):
        bits = 63 if isinstance(typ, T.LongType) else 31
        return isinstance(value, int) and not isinstance(value, bool) and -(2**bits) <= value < 2**bits
    if isinstance(typ, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(typ, T.StringType):
        return isinstance(value, str)
    if isinstance(typ, T.ArrayType):
        return isinstance(value, list) and all(_ok_type(v, typ.elementType) for v in value)
    return isinstance(value, dict) and all(_ok_type(value.get(f.name), f.dataType) for f in typ.fields)


def _brute_force_reason(body: str):
    try:
        records = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        return "malformed"
    return None if all(_ok_type(r, RUN_SCHEMA) for r in records) else "type"


def test_verdicts_match_brute_force_on_feed_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/feed_pages.parquet")
    want = {}
    for p in pages.select("page_id", "body").collect():
        reason = _brute_force_reason(p.body)
        if reason:
            want[p.page_id] = reason
    got = {r.page_id: r.reason for r in feed.unparsable_pages(pages).collect()}
    assert got == want and want


def test_json_lines_round_trip(spark, data_dir):
    from railhouse.plans.bronze import bronze_runs
    from railhouse.sources.tables import train_runs

    bronze = bronze_runs(train_runs(spark, f"{data_dir}/odd")).select("route_sk", *RUN_SCHEMA.fieldNames())
    lines = feed.runs_to_json_lines(bronze)
    assert lines.filter(F.col("json").contains("\n")).count() == 0
    back = lines.select("route_sk", F.from_json("json", RUN_SCHEMA).alias("r")).select("route_sk", "r.*")
    assert back.exceptAll(bronze).count() == 0 and bronze.exceptAll(back).count() == 0


def test_staged_days_read_back_and_load_like_the_pages(spark, data_dir, scratch_dir):
    from railhouse.sources.requests import date_spine
    from railhouse.sources.stage_days import read_staged_days, stage_feed_days

    source = f"{data_dir}/sf0.01"
    pages = spark.read.parquet(f"{source}/feed_pages.parquet")
    spine = date_spine(spark.read.parquet(f"{source}/fetch_requests.parquet"))
    root = f"{scratch_dir}/staged"
    summary = stage_feed_days(spine, pages, root)
    staged = read_staged_days(spark, root)
    days = [r.day.isoformat() for r in summary.collect()]
    for day in summary.collect():
        with open(f"{root}/{day.path}", encoding="utf-8") as file:
            assert sum(len(json.loads(line)["body"]) for line in file) == day.payload_chars
    expected = pages.filter(F.col("feed_date").isin(days))
    cols = ["page_id", "path", "feed_date", "page_no", "body"]
    assert staged.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(staged.select(*cols)).count() == 0
    got = feed.parse_pages(staged).select("page_id", "element", "trainNumber")
    want = feed.parse_pages(expected).select("page_id", "element", "trainNumber")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_staging_some_days_again_replaces_only_their_files(spark, scratch_dir):
    from railhouse.sources.stage_days import read_staged_days, stage_feed_days

    def stage(rows):
        pages = spark.createDataFrame(rows, "feed_date string, page_no int, fetched_at timestamp, body string")
        stage_feed_days(pages.select(F.to_date("feed_date").alias("day")), pages, f"{scratch_dir}/staged")
        return sorted((r.path, r.page_no, r.body) for r in read_staged_days(spark, f"{scratch_dir}/staged").collect())

    stage([("2024-03-04", 1, None, "[1]"), ("2024-03-04", 2, None, "[2]"), ("2024-04-01", 1, None, "[3]")])
    assert stage([("2024-03-04", 1, None, "[4")]) == [("2024/03/2024-03-04.json", 1, "[4"), ("2024/04/2024-04-01.json", 1, "[3]")]
