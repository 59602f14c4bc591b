"""Tables with a folder for each day, of which single days are replaced.

A day that is left without rows still has to be rewritten, so each replaced day
also gets a marker row, which readers skip.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_marker"


def replace_days(rows: DataFrame, path: str, by: str, days: list[str], dealt: bool = False) -> None:
    """Make the folders of ``days`` hold ``rows`` (whose column ``by`` names only these days); leave all others.

    Rows are dealt out by day first, unless they already are.
    """
    markers = rows.sparkSession.createDataFrame([(d, True) for d in days], f"{by} string, {_MARKER} boolean")
    marked = rows.withColumn(_MARKER, F.lit(False)).unionByName(markers.coalesce(1), allowMissingColumns=True)
    marked = marked if dealt else marked.hint("rebalance", by)
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def read_days(spark: SparkSession, path: str, by: str) -> DataFrame | None:
    """The table's rows, or None if it was never written. A filter on ``by``, a text here, prunes folders."""
    try:
        return spark.read.parquet(path).filter(f"not {_MARKER}").drop(_MARKER).withColumn(by, F.col(by).cast("string"))
    except AnalysisException:
        return None
