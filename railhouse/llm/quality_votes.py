"""Text quality by the votes of the most similar labelled documents.

A text is described by how often each pair of neighbouring character kinds
occurs in it (letters by case, digits, white space, each punctuation mark) and
how much it repeats its words, so the description follows how a text is written
and not what it says. Weighted counts of labelled documents are reduced to a few latent dimensions; their
vectors and labels go to every task. There each document is compared with all
of them, block by block, and the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from railhouse.llm.text import words_of
from railhouse.sources.tables import read_table

#: Labelled documents to learn from; of more, those with the smallest key hashes are taken.
MAX_LABELLED = 4000
DIMENSIONS = 48
NEIGHBOURS = 25
#: Documents compared with all labelled vectors at a time.
BLOCK = 512
ACCEPT = 0.7


def _kinds() -> np.ndarray:
    """Kind of each byte: letters, digits, spaces and other characters share one, punctuation marks don't."""
    kinds = np.zeros(256, np.int64)
    for b in range(256):
        c = chr(b)
        if b >= 128:
            kinds[b] = 1 if b >= 192 else 2
        elif c.isalpha():
            kinds[b] = 3 if c.islower() else 4
        elif c.isdigit():
            kinds[b] = 5
        elif c == "\n":
            kinds[b] = 6
        elif c.isprintable() and c != " ":
            kinds[b] = 8 + "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~".index(c)
        else:
            kinds[b] = 7
    return kinds


_KINDS = _kinds()
_COUNT = int(_KINDS.max()) + 1
_TERMS = _COUNT * _COUNT + 2
#: Repetition is two terms among hundreds; this lets it weigh as much as a text's common pairs together.
_REPEAT_WEIGHT = 4


def describe(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: damped counts, by its length, of character kind pairs, words said twice in a row and word repeats."""
    rows = np.zeros((len(texts), _TERMS), np.float32)
    for i, text in enumerate(texts):
        if text and len(text) > 1:
            kinds = _KINDS[np.frombuffer(text, np.uint8)]
            counts = np.bincount(kinds[:-1] * _COUNT + kinds[1:], minlength=_COUNT * _COUNT)
            rows[i, :-2] = np.log1p(counts * (1000.0 / len(text)))
            words = words_of(text)
            if words:
                twice = sum(map(eq, words, islice(words, 1, None)))
                again = 1 - len(set(words)) / len(words)
                rows[i, -2:] = _REPEAT_WEIGHT * np.log1p(50 * twice / len(words)), _REPEAT_WEIGHT * again
    return rows


@F.pandas_udf(BinaryType())
def _described(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: describe([text]).tobytes(), na_action=None)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class QualityModel:
    """Latent vectors of labelled texts, and the projection that places others among them."""

    def __init__(self, described: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS):
        self.base = float(labels.mean()) if len(labels) else 0.5
        self.labels = labels.astype(np.float32)
        held = (described > 0).sum(axis=0)
        self.weights = np.log((1 + len(labels)) / (1 + held)).astype(np.float32) + 1
        weighted = _unit(described * self.weights)
        self.centre = weighted.mean(axis=0) if len(labels) else np.zeros(described.shape[1], np.float32)
        weighted -= self.centre
        _, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.projection = vectors[:, ::-1][:, :dimensions].astype(np.float32)
        self.vectors = self._place(described)

    def _place(self, described: np.ndarray) -> np.ndarray:
        return _unit((_unit(described * self.weights) - self.centre) @ self.projection).astype(np.float32)

    def scores(self, texts: list[bytes | None], neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of the nearest labelled texts' similarity that belongs to good ones."""
        out = np.full(len(texts), self.base)
        if not len(self.labels):
            return out
        near = min(neighbours, len(self.labels))
        for begin in range(0, len(texts), BLOCK):
            block = texts[begin : begin + BLOCK]
            alike = self._place(describe(block)) @ self.vectors.T
            nearest = np.argpartition(-alike, near - 1, axis=1)[:, :near]
            votes = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0) ** 4 + 1e-6
            out[begin : begin + BLOCK] = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return out


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from at most ``max_labelled`` labelled documents outside the held-out quarter.

    Labels other than 0 and 1, and labels without a document, are passed over.
    Without any labels, every text later scores 0.5.
    """
    chosen = (
        labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", _described("text").alias("described"))
        .orderBy("doc_id")
        .collect()
    )
    described = np.frombuffer(b"".join(r["described"] for r in rows), np.float32).reshape(-1, _TERMS)
    return QualityModel(described, np.array([r["quality"] for r in rows], np.float32))


def quality_score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """Score of each whole text, 0 to 1; higher means that label 1 is likelier. NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(list(texts)))

    return score(text.cast("binary"))


def quality_votes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) for each row of ``docs``."""
    model = fit(docs, labels)
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model, docs.sparkSession).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def quality_votes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of every document of a source folder, learned from its labels."""
    return quality_votes(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
