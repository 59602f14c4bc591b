"""Fetching a day's runs from the feed service, as a distributed job.

Requested days are deduplicated and spread over ``partitions`` tasks; each
task calls the transport for its days inside ``mapInPandas``, so concurrency
is bounded by the partition count and no payload passes through the driver.
A transport is any picklable callable ``url -> list of page bodies`` that
raises on failure; a failed fetch fails its task and, after Spark's retries,
the job. Requests are plain GETs, so a retried task fetches the same day again
without side effects.
"""

from __future__ import annotations

import datetime
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = "day date, url string, page_no int, body string, fetched_at timestamp"


def day_url(base_url: str, api_path, day) -> F.Column:
    """URL of a day's feed: base, path (leading slash added) and the day, unless the path already ends in a date."""
    path = F.when(api_path.startswith("/"), api_path).otherwise(F.concat(F.lit("/"), api_path))
    with_day = F.concat(F.lit(base_url.rstrip("/")), F.regexp_replace(path, "/$", ""), F.lit("/"), F.date_format(day, "yyyy-MM-dd"))
    return F.when(path.rlike(r"[0-9]{4}-[0-9]{2}-[0-9]{2}/?$"), F.concat(F.lit(base_url.rstrip("/")), path)).otherwise(with_day)


def fetched_day(api_path, day) -> F.Column:
    """The day a request is answered for: the date its path ends in, else the requested day."""
    in_path = F.try_to_date(F.regexp_extract(api_path, r"([0-9]{4}-[0-9]{2}-[0-9]{2})/?$", 1), "yyyy-MM-dd")
    return F.coalesce(in_path, day)


class HttpTransport:
    """GET a URL and return its body as the single page of that day."""

    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def __call__(self, url: str) -> list[str]:
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            return [response.read().decode("utf-8")]


def fetch_days(requested: DataFrame, transport=None, base_url: str = "", partitions: int = 8) -> DataFrame:
    """Fetch every distinct (day, url) of ``requested`` (columns day, api_path) through ``transport``.

    A path that already ends in a date is answered for that date, so the
    fetched rows carry that day; a URL reached by several requests is
    fetched once.

    URLs are built with column expressions; the task function only calls the
    transport (``HttpTransport`` when none is given), so executors need
    nothing beyond the transport itself.
    """
    transport = transport or HttpTransport()
    wanted = requested.select(
        fetched_day(F.col("api_path"), F.col("day")).alias("day"),
        day_url(base_url, F.col("api_path"), F.col("day")).alias("url"),
    ).distinct()

    def fetch(batches):
        for pdf in batches:
            for day, url in zip(pdf["day"], pdf["url"]):
                stamp = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                # A task holds one day's pages at a time.
                out = [(day, url, page_no, body, stamp) for page_no, body in enumerate(transport(url), start=1)]
                yield pd.DataFrame(out, columns=["day", "url", "page_no", "body", "fetched_at"])

    return wanted.repartition(partitions).mapInPandas(fetch, FETCHED_SCHEMA)


def fetch_and_stage(spark, requested: DataFrame, transport, base_url: str, staging_root: str, partitions: int = 8) -> DataFrame:
    """Fetch the requested days once, stage them under year and month folders, return the day summary.

    The fetched pages are checkpointed to the shared checkpoint folder first,
    so the service is called once per day even though staging reads the
    pages twice (files and summary).
    """
    from railhouse.config import cut_lineage
    from railhouse.sources.stage_days import stage_feed_days

    fetched = cut_lineage(fetch_days(requested, transport, base_url, partitions))
    pages = fetched.select(F.date_format("day", "yyyy-MM-dd").alias("feed_date"), "page_no", "fetched_at", "body")
    return stage_feed_days(fetched.select("day"), pages, staging_root)
