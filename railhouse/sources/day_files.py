"""Day files of an existing staging folder: one plain JSON array of runs per departure day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railhouse.schema import RUN_SCHEMA
from railhouse.sources.feed import classify_pages


def read_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``YYYY/MM/YYYY-MM-DD.json`` under a folder: its path within the folder and its whole text."""
    texts = spark.read.text(f"{folder.rstrip('/')}/*/*/*.json", wholetext=True)
    return texts.select(F.substring_index("_metadata.file_path", "/", -3).alias("path"), F.col("value").alias("body"))


def day_file_runs(files: DataFrame) -> DataFrame:
    """The runs of day files (path, body), with ``file_path`` and their place in the file, ``file_place``.

    A file that is not one JSON array of well-typed runs fails the job, naming
    the file: leaving it out would lose a day without a word.
    """
    checked = classify_pages(files)
    fault = F.concat(F.lit("Day file "), F.col("path"), F.lit(" cannot be loaded: "), F.col("reason"))
    body = F.when(F.col("reason").isNull(), F.col("body")).otherwise(F.raise_error(fault))
    return checked.select(
        F.col("path").alias("file_path"), F.posexplode(F.from_json(body, T.ArrayType(RUN_SCHEMA))).alias("file_place", "r")
    ).select("r.*", "file_path", "file_place")
