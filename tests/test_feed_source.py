"""The feed as a data source: failed days are tried again, given up and reported, and others still come in."""

from __future__ import annotations

import datetime
import sys
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle

from railhouse.config import cut_lineage
from railhouse.sources.feed_source import FeedSource, attempts_of, pages_of
from railhouse.sources.requests import fetch_failure_report


class UnsteadyFeed:
    """Made-up service: the 2nd works at the second try, the 3rd never, the 4th answers with no JSON, the 5th has no pages."""

    def __init__(self):
        self.calls = 0

    def __call__(self, url: str) -> list[str]:
        self.calls += 1
        day = int(url[-2:])
        if day == 3 or day == 2 and self.calls == 1:
            raise HTTPError(url, 503, "busy", None, None)
        return {4: ["<html>"], 5: []}.get(day, [f'[{{"day": {day}}}]', "[]"])


class UnsteadySource(FeedSource):
    transport = UnsteadyFeed()


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read(spark, **options):
    spark.dataSource.register(UnsteadySource)
    return spark.read.format("railfeed").options(url="https://feed.example/trains/", wait="0", **options).load()


def test_failed_days_are_tried_again_and_reported(spark):
    fetched = cut_lineage(_read(spark, start="2024-03-01", end="2024-03-05", attempts="2"))
    pages = sorted((r.feed_date[-2:], r.page_no, r.body) for r in pages_of(fetched).collect())
    assert pages == [("01", 1, '[{"day": 1}]'), ("01", 2, "[]"), ("02", 1, '[{"day": 2}]'), ("02", 2, "[]")]
    spine = spark.createDataFrame([(datetime.date(2024, 3, d),) for d in range(1, 7)], "day date")
    report = {r.day.day: r for r in fetch_failure_report(spine, attempts_of(fetched)).collect()}
    assert {d: (r.outcome, r.attempts, r.failed_attempts, r.last_status) for d, r in report.items()} == {
        1: ("ok", 1, 0, 200),
        2: ("ok", 2, 1, 200),
        3: ("failed", 2, 2, 503),
        4: ("failed", 2, 2, 200),
        5: ("ok", 1, 0, 200),
        6: ("not tried", 0, 0, None),
    }


def test_each_day_is_a_partition(spark):
    assert _read(spark, start="2024-02-28", end="2024-03-01").rdd.getNumPartitions() == 3


def test_a_reversed_range_fails(spark):
    with pytest.raises(Exception, match="reversed"):
        _read(spark, start="2024-03-02", end="2024-03-01").collect()
