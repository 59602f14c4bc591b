"""From raw documents to an ordered training corpus.

Each stage takes the documents that the one before kept, and returns documents
with the same columns; the last one adds their place in the mix. ``run`` applies
all of them to a source folder, writing each stage's result before the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm.decontamination import benchmark_hits
from railhouse.llm.near_copies import copies_by_number
from railhouse.llm.personal_data import personal_data
from railhouse.llm.quality_votes import ACCEPT, fit, quality_score
from railhouse.llm.source_mix import damped_weights, mix_sources
from railhouse.llm.storage import saved
from railhouse.sources.tables import read_table


def _with_text(found: DataFrame, text: Column) -> DataFrame:
    """The documents in column ``doc`` of ``found`` with another text and, where they carry it, its length.

    As one value, a document's own columns can't clash with what a stage found about it.
    """
    doc = F.col("doc").withField("text", text)
    if "n_chars" in found.select("doc.*").columns:
        doc = doc.withField("n_chars", F.length(text).cast("long"))
    return found.select(doc.alias("doc")).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the labelled ones vote to be good."""
    model = fit(docs, read_table(spark, source_dir, "labels"))
    return docs.filter(quality_score(F.col("text"), model, spark) >= ACCEPT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest doc_id, of each class of near copies.

    Rows are told apart by a number of their own, as a doc_id may be repeated or missing.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    classes = copies_by_number(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    members = saved(classes.select("row", "class_id").join(rows.select("row", "doc.doc_id"), "row"))
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = members.groupBy("class_id").agg(F.min(by_id).alias("first")).select("first.row")
    others = members.join(first, "row", "left_anti").select("row")
    return rows.join(others, "row", "left_anti").select("doc.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts; a document of which no word is left goes."""
    hits = benchmark_hits(F.col("text"), read_table(spark, source_dir, "benchmark"))
    found = docs.select(F.struct("*").alias("doc"), hits.alias("hits")).filter("hits.n_hit = 0 or hits.n_hit < hits.n_words")
    return _with_text(found, F.coalesce("hits.cleaned", "doc.text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    found = docs.select(F.struct("*").alias("doc"), personal_data(F.col("text"), spark).alias("found"))
    return _with_text(found, F.when(F.col("doc.text").isNotNull(), F.col("found.masked")))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Order the documents so that sources appear in proportion to their damped size."""
    return mix_sources(docs, damped_weights(docs)).orderBy("slot", "place")


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the documents of a source folder."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir))
    return docs
