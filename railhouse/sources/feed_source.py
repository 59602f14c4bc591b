"""The feed service as a Spark data source: a partition for each day, every attempt on record.

    spark.dataSource.register(FeedSource)
    fetched = spark.read.format("railfeed").options(url=..., start="2024-03-04", end="2024-03-10").load()

A day whose fetch fails is tried again a few times and then given up, so one bad
day does not lose the others. The result holds a row for each page of an answer
and a row for each failed attempt; :func:`pages_of` and :func:`attempts_of` take
them apart. Write it to a table before using it twice, as each reading calls the
service anew.
"""

from __future__ import annotations

import datetime
import json
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from railhouse.sources.fetch import HttpTransport

SOURCE_SCHEMA = "feed_date string, attempt int, attempted_at timestamp, status int, error string, page_no int, body string"


@dataclass
class Day(InputPartition):
    date: str


class FeedReader(DataSourceReader):
    """Reads the days from ``start`` to ``end`` below ``url``, each in its own task.

    ``attempts`` bounds the tries of a day (3); the pause before the next one
    starts at ``wait`` seconds (1) and doubles.
    """

    def __init__(self, options, transport):
        self.url = options["url"].rstrip("/")
        self.start, self.end = (datetime.date.fromisoformat(options[name]) for name in ("start", "end"))
        if self.end < self.start:
            raise ValueError(f"The range from {self.start} to {self.end} is reversed")
        self.attempts, self.wait = int(options.get("attempts", 3)), float(options.get("wait", 1))
        self.transport = transport

    def partitions(self) -> list[Day]:
        return [Day(str(self.start + datetime.timedelta(n))) for n in range((self.end - self.start).days + 1)]

    def read(self, day: Day) -> Iterator[tuple]:
        for attempt in range(1, self.attempts + 1):
            status = None
            try:
                pages = self.transport(f"{self.url}/{day.date}")
                status = 200
                for page in pages:
                    json.loads(page)
            except (OSError, ValueError) as failure:
                # An HTTP error carries its status as ``code``; an answer that is no JSON came with a good one.
                yield day.date, attempt, _now(), getattr(failure, "code", status), str(failure) or type(failure).__name__, None, None
                if attempt < self.attempts:
                    time.sleep(self.wait * 2 ** (attempt - 1))
                continue
            stamp = _now()
            for number, page in enumerate(pages or [None], start=1):
                yield day.date, attempt, stamp, status, None, number, page
            return


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


class FeedSource(DataSource):
    """Data source ``railfeed``. Subclasses may set another ``transport`` (url -> list of page bodies)."""

    transport = HttpTransport()

    @classmethod
    def name(cls) -> str:
        return "railfeed"

    def schema(self) -> str:
        return SOURCE_SCHEMA

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options, self.transport)


def pages_of(fetched: DataFrame) -> DataFrame:
    """The pages that came in, as staging takes them: feed_date, page_no, fetched_at, body."""
    return fetched.filter("body is not null").select("feed_date", "page_no", F.col("attempted_at").alias("fetched_at"), "body")


def attempts_of(fetched: DataFrame) -> DataFrame:
    """One row for each attempt, as the report of failed fetches takes them."""
    first = fetched.filter("page_no is null or page_no = 1")
    return first.select(F.col("attempt").cast("long").alias("attempt_id"), "feed_date", "attempted_at", "status", "error")
