"""The distributed fetcher: URLs, one call per distinct day, and failures that fail the job."""

from __future__ import annotations

import datetime
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from railhouse.sources.fetch import fetch_and_stage, fetch_days


class EchoFeed:
    """Made-up transport: answers each URL with two pages naming the URL."""

    def __call__(self, url: str) -> list[str]:
        return [f'[{{"u": "{url}", "p": 1}}]', f'[{{"u": "{url}", "p": 2}}]']


class BrokenFeed:
    def __call__(self, url: str) -> list[str]:
        raise OSError(f"feed unavailable for {url}")


# Ship this module's transports to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _requests(spark):
    rows = [
        (datetime.date(2023, 12, 31), "/api/v1/trains/"),
        (datetime.date(2023, 12, 31), "/api/v1/trains/"),
        (datetime.date(2024, 1, 1), "api/v1/trains"),
        (datetime.date(2024, 1, 2), "/api/v1/trains/2024-01-05"),
    ]
    return spark.createDataFrame(rows, "day date, api_path string")


def test_urls_and_pages(spark):
    got = fetch_days(_requests(spark), EchoFeed(), "https://feed.example/", partitions=3).collect()
    urls = sorted({r.url for r in got})
    assert urls == [
        "https://feed.example/api/v1/trains/2023-12-31",
        "https://feed.example/api/v1/trains/2024-01-01",
        "https://feed.example/api/v1/trains/2024-01-05",
    ]
    assert sorted((r.day.isoformat(), r.page_no) for r in got) == [
        ("2023-12-31", 1), ("2023-12-31", 2), ("2024-01-01", 1), ("2024-01-01", 2), ("2024-01-05", 1), ("2024-01-05", 2)
    ]


def test_staging_splits_year_and_month(spark, scratch_dir):
    summary = fetch_and_stage(spark, _requests(spark), EchoFeed(), "https://feed.example", f"{scratch_dir}/staged")
    rows = sorted((r.day.isoformat(), r.year, r.month, r.path, r.pages) for r in summary.collect())
    assert rows[0] == ("2023-12-31", "2023", "12", "2023/12/2023-12-31.json", 2)
    assert rows[1][:4] == ("2024-01-01", "2024", "01", "2024/01/2024-01-01.json")


def test_a_failed_fetch_fails_the_job(spark):
    with pytest.raises(Exception, match="feed unavailable"):
        fetch_days(_requests(spark), BrokenFeed(), "https://feed.example").select(F.count(F.lit(1))).collect()
