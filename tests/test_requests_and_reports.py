"""Date ranges, validation splits and the preview."""

from __future__ import annotations

import datetime

from railhouse.plans.bronze import BRONZE_COLUMNS, bronze_runs
from railhouse.plans.reports import preview_runs
from railhouse.sources.requests import date_spine, rejected_requests
from railhouse.sources.tables import train_runs

REQUEST_SCHEMA = "request_id bigint, start_date string, end_date string, api_path string, requested_at timestamp"


def test_date_ranges_and_rejections(spark):
    now = datetime.datetime(2024, 3, 1)
    rows = [
        (1, "2023-12-30", "2024-01-02", "/api/v1/trains/", now),
        (2, "2024-03-05", "2024-03-05", "/api/v1/trains/", now),
        (3, "2024-03-09", "2024-03-01", "/api/v1/trains/", now),
        (4, "2024-02-28", "2024-02-30", "/api/v1/trains/", now),
        (5, "2024-03-01", "2024/03/09", "/api/v1/trains/", now),
        (6, "2024-03-01", None, "/api/v1/trains/", now),
        (7, "2024-03-01", "", "/api/v1/trains/", now),
        (8, "2024-02-28", "2024-03-01", "api/v1/trains", now),
    ]
    requests = spark.createDataFrame(rows, REQUEST_SCHEMA)
    days = {}
    for r in date_spine(requests).collect():
        days.setdefault(r.request_id, []).append(r.day.isoformat())
    assert days == {
        1: ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-02"],
        2: ["2024-03-05"],
        8: ["2024-02-28", "2024-02-29", "2024-03-01"],
    }
    reasons = {r.request_id: r.reason for r in rejected_requests(requests).collect()}
    assert reasons == {3: "reversed", 4: "malformed", 5: "malformed", 6: "missing", 7: "malformed"}


def test_preview_is_a_few_bronze_rows(spark, data_dir):
    bronze = bronze_runs(train_runs(spark, f"{data_dir}/odd")).select(*BRONZE_COLUMNS)
    preview = preview_runs(bronze)
    assert preview.count() == 5
    assert preview.exceptAll(bronze).count() == 0
