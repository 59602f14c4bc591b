"""The lake: layer namespaces holding Parquet tables.

Each layer (staging, bronze, silver, gold, ...) is a catalog database named
``<prefix>_<layer>``; each table is an external Parquet table under
``<root>/<layer>/<name>``. Replacing a table rewrites its folder whole, and the
catalog entry is (re)pointed at it, so ad-hoc SQL sees the new data at once.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from railhouse.config import lake_root


class Lake:
    """Layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "rail"):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, job: str = "layers") -> "Lake":
        """The lake a job builds from one source folder, kept apart from other lakes.

        Incremental state (staged days, processed fetches, merged batches)
        belongs to the source and job it came from, so two sources or two
        jobs with their own state never share it.
        """
        clean = source_dir.rstrip("/")
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1])
        digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
        return cls(spark, root=f"{lake_root(spark)}/{tag}-{digest}/{job}", prefix=f"rail_{job}")

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def replace_table(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the whole new content of a layer table and return it read back."""
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(layer, name))
        self.register(layer, name)
        return self.read(layer, name)

    def register(self, layer: str, name: str) -> None:
        """Point the catalog entry of a layer table at this lake's folder.

        The entry is external: dropping it to re-point it never touches data.
        """
        db = self.database(layer)
        full = self.table_name(layer, name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        self.spark.catalog.createTable(full, path=self.path(layer, name), source="parquet")

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a layer table straight from its folder."""
        return self.spark.read.parquet(self.path(layer, name))
