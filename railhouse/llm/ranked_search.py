"""Ranked search for the documents that best match some queries, through a bit-sliced index.

The index describes each document by a Bloom signature of its terms. A term sets
a few bits, and a few more for each of several counts that it reaches in the
document. Signatures of documents of similar size lie side by side in a block,
cut into slices: slice i holds bit i of every document. So the slices of a term,
combined, tell for all documents of a block at once which may hold it.

A signature may claim a term that isn't there but never misses one. The summed
weights of the terms that a document seems to hold are therefore an upper bound
of its score:

1. The documents with the highest bounds are scored on their texts. The lowest
   of the wanted number of scores is one that a result must reach.
2. Every document whose bound reaches it is scored on its text.

Documents that can't be among the results are never read again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.llm.storage import saved
from railhouse.llm.text import words_of
from railhouse.sources.tables import read_table

#: Results for each query.
RESULTS = 50
#: Counts of a term in a document that the signature tells apart.
COUNTS = (1, 2, 3, 4, 6, 9, 14, 25)
#: Signature bits for each term and count of a document, and how many of them it sets.
BITS_PER_ENTRY, BITS_SET = 16, 6
#: Bytes of text that one task indexes at a time, and most bits in a block.
TEXT_HELD, BLOCK_BITS = 4_000_000, 1 << 24
BLOCK_DOCS = 1024
#: Distinct terms whose document counts a task holds, and candidates that it holds.
TERMS_HELD, CANDIDATES_HELD = 200_000, 200_000
#: Query terms that tasks hold at a time; more queries are searched for in several sets.
TERMS_PER_SET = 200_000

_INDEX = (
    "docs long, length long, terms array<binary>, holding array<long>,"
    " doc_ids array<long>, texts array<long>, lengths array<long>, width int, slices binary"
)


def _hashes(terms) -> np.ndarray:
    return pd.util.hash_array(np.array(terms, object), categorize=False)


def _bits(hashes: np.ndarray, level: int, width: int) -> Iterator[np.ndarray]:
    """The bits that a term sets when it reaches a level of :data:`COUNTS`."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)
    step = (mixed >> np.uint64(33)) | np.uint64(1)
    for i in range(BITS_SET):
        yield ((mixed & np.uint64(0xFFFFFFFF)) + np.uint64(i) * step) % np.uint64(width)


def _blocks(doc_ids: list, texts: list[int], words: list[list[bytes]], held: Counter) -> Iterator[tuple]:
    """Index some documents: add the documents that hold each term to ``held``, and return blocks of signatures."""
    lengths = np.array([len(w) for w in words], np.int64)
    term_of, terms = pd.factorize(np.array([w for own in words for w in own], object))
    doc_of = np.repeat(np.arange(len(words)), lengths)
    pairs, counts = np.unique(doc_of * len(terms) + term_of, return_counts=True)
    doc_of, term_of = np.divmod(pairs, len(terms))
    held.update(dict(zip(terms.tolist(), np.bincount(term_of, minlength=len(terms)).tolist(), strict=True)))
    hashes = _hashes(terms)[term_of]
    entries = np.bincount(doc_of, np.searchsorted(COUNTS, counts, side="right"), len(words)).astype(np.int64)
    named = np.array([i is not None for i in doc_ids])
    order = np.argsort(-entries, kind="stable")
    order = order[named[order]]
    while len(order):
        width = int(entries[order[0]]) * BITS_PER_ENTRY
        block, order = np.split(order, [max(8, min(BLOCK_DOCS, BLOCK_BITS // width))])
        column = np.full(len(words), -1)
        column[block] = np.arange(len(block))
        inside = column[doc_of] >= 0
        slices = np.zeros((width, -(-len(block) // 8) * 8), bool)
        for level, least in enumerate(COUNTS):
            reached = inside & (counts >= least)
            for bits in _bits(hashes[reached], level, width):
                slices[bits.astype(np.int64), column[doc_of[reached]]] = True
        yield (
            [doc_ids[i] for i in block], [texts[i] for i in block], lengths[block], width, np.packbits(slices, axis=1).tobytes()
        )


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["docs", "length", "terms", "holding", "doc_ids", "texts", "lengths", "width", "slices"]
    held: Counter[bytes] = Counter()

    def counted(docs: int, length: int) -> pd.DataFrame:
        row = (docs, length, list(held), list(held.values()), None, None, None, None, None)
        held.clear()
        return pd.DataFrame([row], columns=names)

    def blocks(waiting: list) -> Iterator[pd.DataFrame]:
        for block in _blocks(*map(list, zip(*waiting, strict=True)), held):
            yield pd.DataFrame([(None, None, None, None, *block)], columns=names)

    docs = length = size = 0
    waiting: list[tuple] = []
    for batch in batches:
        for doc_id, text_id, text in zip(batch["doc_id"].astype(object), batch["text_id"], batch["text"], strict=True):
            words = words_of(text)
            if not words:
                continue
            docs, length, size = docs + 1, length + len(words), size + len(text)
            waiting.append((None if pd.isna(doc_id) else int(doc_id), text_id, words))
            if size > TEXT_HELD:
                yield from blocks(waiting)
                waiting, size = [], 0
            if len(held) > TERMS_HELD:
                yield counted(docs, length)
                docs = length = 0
    if waiting:
        yield from blocks(waiting)
    yield counted(docs, length)


def build_index(docs: DataFrame) -> DataFrame:
    """Index the documents' texts, written to the checkpoint folder; see :func:`search`."""
    return saved(_keyed(docs).mapInPandas(_index, _INDEX))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a hash of it, which together name a document where ids repeat."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text")
    )


@dataclass
class _Queries:
    """Queries as (term, weight) lists, with the size of the corpus that their weights come from."""

    weights: list[dict[bytes, int]]
    docs: int
    length: int

    def damping(self, lengths):
        """What a document's length adds below the line of a term's part in the score."""
        return 20 * (50 + 50 * lengths * self.docs // self.length)

    def score(self, counts: Counter[bytes], query: int) -> int:
        damping = self.damping(counts.total())
        return sum(
            weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + damping))
            for term, weight in self.weights[query].items()
            if term in counts
        )


def _bounds(queries: _Queries, lengths: np.ndarray, width: int, slices: bytes, terms: "_Terms") -> np.ndarray:
    """Upper bounds of the scores of a block's documents: a row for each query."""
    bits = np.frombuffer(slices, np.uint8).reshape(width, -1)
    damping = queries.damping(lengths)
    bounds = np.zeros((len(queries.weights), len(lengths)))
    part = np.zeros(len(lengths), np.int64)
    seen = None
    for level, _ in enumerate(COUNTS):
        for at in _bits(terms.hashes, level, width):
            found = bits[at.astype(np.int64)]
            seen = found if seen is None else seen & found
        # The term may occur as often as doesn't yet reach the next level.
        if level + 1 < len(COUNTS):
            most = COUNTS[level + 1] - 1
            whole = 1_000_000_000 * most // (1000 * most + damping)
        else:
            whole = np.full(len(lengths), 1_000_000)
        gain, part = whole - part, whole
        there = np.unpackbits(seen, axis=1, count=len(lengths))
        for query, (numbers, weights) in enumerate(terms.of_query):
            bounds[query] += (weights @ there[numbers]) * gain
    return bounds


class _Terms:
    """The distinct terms of some queries as numbers."""

    def __init__(self, queries: _Queries):
        number = {term: i for i, term in enumerate(dict.fromkeys(t for w in queries.weights for t in w))}
        self.hashes = _hashes(list(number))
        self.of_query = [
            (np.array([number[t] for t in w], np.int64), np.array(list(w.values()), np.float64)) for w in queries.weights
        ]


def _first_copies(found: pd.DataFrame, results: int) -> pd.DataFrame:
    """Equal texts have equal scores, of which only the smallest ids can be results."""
    found = found.sort_values("doc_id").drop_duplicates()
    return found[found.groupby(["query", "text_id"]).cumcount() < results]


def _candidates(index: DataFrame, shared, results: int, least: list[int] | None) -> DataFrame:
    """query, doc_id, text_id and bound of the documents that may reach ``least``; without it, each task's highest bounds."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = shared.value
        terms = _Terms(queries)
        held, size = [], 0

        def kept() -> pd.DataFrame:
            found = _first_copies(pd.concat(held), results)
            return found if least else found.sort_values("bound", ascending=False).groupby("query").head(results)

        for batch in batches:
            for row in batch.itertuples():
                bounds = _bounds(queries, np.asarray(row.lengths), row.width, row.slices, terms)
                if least:
                    query, doc = np.nonzero((bounds >= np.array(least)[:, None]) & (bounds > 0))
                else:
                    top = np.argsort(-bounds, axis=1)[:, :results]
                    query, doc = np.repeat(np.arange(len(top)), top.shape[1]), top.ravel()
                held.append(
                    pd.DataFrame(
                        {
                            "query": query,
                            "doc_id": np.asarray(row.doc_ids)[doc],
                            "text_id": np.asarray(row.texts)[doc],
                            "bound": bounds[query, doc],
                        }
                    )
                )
                size += len(query)
                if size > CANDIDATES_HELD:
                    found = kept()
                    held, size = [], 0
                    if least:
                        yield found
                    else:
                        held, size = [found], len(found)
        if held:
            yield kept()

    blocks = index.filter("slices is not null").select("doc_ids", "texts", "lengths", "width", "slices")
    return blocks.mapInPandas(find, "query int, doc_id long, text_id long, bound double")


def _scored(docs: DataFrame, found: DataFrame, shared, results: int) -> DataFrame:
    """query, doc_id and score of the best of some candidates, scored on their texts."""

    @F.pandas_udf("array<long>")
    def score(texts: pd.Series, asked: pd.Series) -> pd.Series:
        counts = (Counter(words_of(text)) for text in texts)
        return pd.Series([[shared.value.score(c, q) for q in queries] for c, queries in zip(counts, asked, strict=True)])

    copies = Window.partitionBy("query", "text_id").orderBy("doc_id")
    asked = saved(
        found.select("query", "doc_id", "text_id")
        .distinct()
        .withColumn("_copy", F.row_number().over(copies))
        .filter(F.col("_copy") <= results)
        .groupBy("doc_id", "text_id")
        .agg(F.collect_list("query").alias("asked"))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return saved(
        _keyed(docs)
        .join(asked, ["doc_id", "text_id"])
        .select("doc_id", "asked", score("text", "asked").alias("scores"))
        .select("doc_id", F.inline(F.arrays_zip(F.col("asked").alias("query"), F.col("scores").alias("score"))))
        .filter("score > 0")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= results)
    )


def _query_sets(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries with their terms, read partition by partition, in sets of bounded size."""
    held, size = [], 0
    for key, text in queries.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        terms = list(dict.fromkeys(words_of(text)))
        if terms:
            held.append((key, terms))
            size += len(terms)
        if size >= TERMS_PER_SET:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(docs: DataFrame, queries: DataFrame, results: int = RESULTS, index: DataFrame | None = None) -> DataFrame:
    """For each query (item_id, text) the documents with the highest scores: item_id, rank, doc_id, score.

    A term that df of N documents hold weighs floor(1000 ln((2N + 2) / (2df +
    1))). A document with tf occurrences gets that weight times 10^9 tf div
    (1000 tf + 20m), where m is 50 plus 50 times its length over the mean
    length. Only scores above 0 count; equal ones rank by ascending doc_id.

    NULL and empty texts hold no terms and are in no count. A document without
    doc_id counts in the statistics but can't be a result. Repeated documents
    rank one by one, repeated queries count once, and other columns are ignored.
    """
    spark = docs.sparkSession
    index = build_index(docs) if index is None else index
    size = index.agg(F.sum("docs").alias("docs"), F.sum("length").alias("length")).first()
    key = queries.schema["item_id"].dataType.simpleString()
    answers = spark.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")
    for asked in _query_sets(queries) if size.docs else ():
        terms = pd.DataFrame({"term": list({t for _, terms in asked for t in terms})})
        holding = dict(
            index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), "holding")))
            .join(F.broadcast(spark.createDataFrame(terms, "term binary")), "term")
            .groupBy("term")
            .agg(F.sum("holding"))
            .collect()
        )
        holding = {bytes(term): n for term, n in holding.items()}
        weights = [
            {t: math.floor(1000 * math.log((2 * size.docs + 2) / (2 * holding[t] + 1))) for t in terms if t in holding}
            for _, terms in asked
        ]
        shared = spark.sparkContext.broadcast(_Queries(weights, size.docs, size.length))
        promising = _candidates(index, shared, results, None)
        top = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
        promising = promising.withColumn("_place", F.row_number().over(top)).filter(F.col("_place") <= results)
        reached = _scored(docs, promising.drop("_place"), shared, results)
        least = [0] * len(asked)
        for query, score in reached.filter(F.col("rank") == results).select("query", "score").collect():
            least[query] = score
        found = _scored(docs, _candidates(index, shared, results, least), shared, results)
        keys = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(asked)], f"query int, item_id {key}")
        answers = answers.unionByName(found.join(F.broadcast(keys), "query").select("item_id", "rank", "doc_id", "score"))
    return answers


def search_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a source folder that come closest to each item of its benchmark."""
    return search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
