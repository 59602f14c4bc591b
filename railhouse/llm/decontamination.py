"""Benchmark passages in training documents, found by their word n-grams.

The benchmark's word windows are hashed into a set that every task gets by
broadcast. A task hashes all windows of its documents with a rolling hash,
looks them up, and compares the words of each hit, so a hash collision never
counts. Items with fewer words than a window are one window of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm.text import FOLD, words_of
from railhouse.sources.tables import read_table

WINDOW = 10
#: Benchmark words in one broadcast set; a larger benchmark is broadcast in several sets.
WORDS_PER_SET = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, cleaned string"


def _rolling(ids: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` word numbers."""
    count = len(ids) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * _BASE + ids[i : i + count]
    return total


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the given runs of words, each cut up to the start of the word after it."""
    held = np.frombuffer(text.translate(FOLD), np.uint8) != 32
    starts = np.flatnonzero(held & ~np.concatenate([[False], held[:-1]]))
    edges = [*starts.tolist(), len(text)]
    kept, end = [], 0
    for first, stop in spans:
        kept.append(text[end : edges[first]])
        end = edges[stop]
    return b"".join([*kept, text[end:]]).decode()


class WindowSet:
    """The windows of some benchmark items: for each width, sorted hashes with their words and items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        for _, words in items:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        found: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, words in items:
            width = min(window, len(words))
            ids = [self.numbers[w] for w in words]
            for i in range(len(ids) - width + 1 if width else 0):
                found.setdefault(width, {}).setdefault(tuple(ids[i : i + width]), set()).add(item)
        self.by_width = {}
        for width, windows in found.items():
            grams = np.array(list(windows), np.uint64).reshape(-1, width)
            hashes = np.array([_rolling(g, width)[0] for g in grams], np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.by_width[width] = (hashes[order], grams[order], [windows[tuple(map(int, grams[i]))] for i in order])

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, width, items) of every window that occurs in ``words``."""
        get = self.numbers.get
        ids = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        for width, (hashes, grams, items) in self.by_width.items():
            if len(ids) < width:
                continue
            # Only runs in which every word is known to the benchmark can match.
            unknown = np.concatenate([[0], np.cumsum(ids == 0)])
            starts = np.flatnonzero(unknown[width:] == unknown[:-width])
            if not len(starts):
                continue
            rolled = _rolling(ids, width)[starts]
            at = np.searchsorted(hashes, rolled)
            last = np.searchsorted(hashes, rolled, side="right")
            for k in np.flatnonzero(at < last):
                start = int(starts[k])
                for g in range(at[k], last[k]):
                    if (grams[g] == ids[start : start + width]).all():
                        yield start, width, items[g]


def window_sets(benchmark: DataFrame, window: int = WINDOW, words_per_set: int = WORDS_PER_SET) -> list:
    """Broadcast the benchmark's windows, in sets of bounded size."""
    context = benchmark.sparkSession.sparkContext
    sets, items, held = [], [], 0
    # The benchmark is read one partition at a time and never held whole.
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = words_of(row[1])
        if row[0] is None or not words:
            continue
        items.append((row[0], words))
        held += len(words)
        if held >= words_per_set:
            sets.append(context.broadcast(WindowSet(items, window)))
            items, held = [], 0
    if items:
        sets.append(context.broadcast(WindowSet(items, window)))
    return sets


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """Struct column of what ``text`` shares with the benchmark.

    n_words; n_hit (words inside any occurring window); n_items and
    items_sha256 (the items whose windows occur: their number, and the hash of
    their ids as strings, sorted and joined by commas); contaminated; and
    cleaned, the text without its hit words (NULL if it has none). A NULL or empty text, or
    an empty benchmark, has no hits. Benchmark rows without id or words are
    skipped; repeated items count once.
    """
    sets = window_sets(benchmark, window)

    @F.pandas_udf(_RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words = [words_of(t) for t in texts]
            hit = [None] * len(words)
            found: list[set[str]] = [set() for _ in words]
            for windows in sets:
                for i, own in enumerate(words):
                    for start, width, items in windows.value.hits(own):
                        if hit[i] is None:
                            hit[i] = np.zeros(len(own) + 2, np.int8)
                        hit[i][start + 1 : start + width + 1] = 1
                        found[i] |= items
            rows = []
            for text, own, mask, items in zip(texts, words, hit, found, strict=True):
                spans = []
                if mask is not None:
                    edges = np.flatnonzero(np.diff(mask))
                    spans = list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
                digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
                cleaned = _without(text, spans) if spans else None
                rows.append((len(own), sum(b - a for a, b in spans), len(items), digest, bool(spans), cleaned))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "cleaned"])

    return scan(text.cast("binary"))


def decontamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document of a source folder shares with its benchmark."""
    docs = read_table(spark, source_dir, "documents")
    hits = benchmark_hits(F.col("text"), read_table(spark, source_dir, "benchmark"))
    return docs.select("doc_id", hits.alias("_hits")).select("doc_id", "_hits.*").drop("cleaned")
