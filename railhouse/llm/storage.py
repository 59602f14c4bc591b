"""Intermediate results in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from railhouse.config import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's checkpoint folder and read it from there.

    Later steps neither recompute it nor depend on the executors that made it.
    The files stay until the folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/railhouse-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
