"""Remove passages that occur more than once in a corpus, byte for byte.

A passage of fixed length is repeated if the same bytes also start anywhere
else. Sorting every suffix of a large corpus to find them would move a rank
for each byte, so the suffixes are sorted into buckets that are refined only
where a finer look can change the outcome:

1. Each passage belongs to the q-gram within it that has the smallest hash.
   Neighbouring passages share theirs, so a bucket entry stands for a run of
   about a hundred passages. A q-gram that occurs once settles its run.
2. In a bucket with several runs, the run's identifier at later offsets, a hash
   of all the bytes its passages span, splits the bucket. Runs that stay
   together are repeated as a whole.
3. Only runs that are still alone, those at the edges of repeated text, are
   refined to single passages, again by bucket and later bytes, together with
   one run of each kind that their bucket holds.

Each level reuses the buckets of the one before, and its counts are summed
before they are shuffled, so text that is repeated a million times costs no
task more than any other.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from railhouse.llm.storage import saved
from railhouse.sources.tables import read_table

PASSAGE = 400
#: Bytes of the q-grams that name the first buckets. Shorter ones make longer runs but meet in text too short to repeat.
GRAM = 256
#: Bytes hashed at a time; the running position must fit the low bits of an order key.
PIECE = 1 << 19
#: Rows that a task gathers before it hands them on.
ROWS_HELD = 50_000
_POSITION = np.uint64((1 << 20) - 1)

_RANDOM = np.random.default_rng(20)
#: Two independent hashes: (a random number for each byte, an odd multiplier).
_FIRST, _SECOND = (
    (_RANDOM.integers(0, 1 << 63, 256, np.uint64), np.uint64(m)) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
)


class _Hashes:
    """Hashes of any stretch of some bytes, from running sums."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, kind: tuple[np.ndarray, np.uint64]):
        values, base = kind
        up, self.down = self._tables(int(base))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, base: int) -> tuple[np.ndarray, np.ndarray]:
        if base not in cls._powers:
            size = PIECE + PASSAGE
            tables = []
            for factor in (base, pow(base, -1, 1 << 64)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            cls._powers[base] = tuple(tables)
        return cls._powers[base]

    def of(self, start, stop) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.down[start])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def passage_runs(text: bytes, passage: int = PASSAGE, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring passages that share a bucket, as arrays (start, stop, bucket, context).

    ``start`` and ``stop`` bound the passages' first bytes; ``context`` hashes
    the bytes from the run's first to its last passage and their place in the bucket.
    """
    whole = np.frombuffer(text, np.uint8)
    for begin in range(0, len(whole) - passage + 1, PIECE):
        data = whole[begin : begin + PIECE + passage - 1]
        first, second = _Hashes(data, _FIRST), _Hashes(data, _SECOND)
        at = np.arange(len(data) - gram + 1)
        grams = first.of(at, at + gram)
        chosen = _smallest((grams & ~_POSITION) | at.astype(np.uint64), passage - gram + 1) & _POSITION
        edges = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
        starts = np.concatenate([[0], edges])
        stops = np.concatenate([edges, [len(chosen)]])
        anchor = chosen[starts].astype(np.int64)
        context = second.of(starts, stops + passage - 1)
        place = ((anchor - starts) << 20 | (stops - starts)).astype(np.uint64)
        yield starts + begin, stops + begin, grams[anchor], _mixed(context ^ _mixed(place))


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Texts for a shuffle, which is most of what this operator moves."""
    return texts.map(lambda text: zlib.compress(text, 1))


def _runs_schema(key: str) -> str:
    return f"doc_id {key}, start int, stop int, bucket long, context long"


def _frame(ids: list, parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64) for _ in names]
    signed = [c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int32) for c in columns]
    return pd.DataFrame({"doc_id": np.repeat(np.array(ids, object), [len(p[0]) for p in parts])} | dict(zip(names, signed, strict=True)))


def _all_runs(passage: int, gram: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, parts, held = [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                for found in passage_runs(text, passage, gram):
                    ids.append(doc)
                    parts.append(found)
                    held += len(found[0])
                if held > ROWS_HELD:
                    yield _frame(ids, parts, ["start", "stop", "bucket", "context"])
                    ids, parts, held = [], [], 0
            yield _frame(ids, parts, ["start", "stop", "bucket", "context"])

    return find


def _single_passages(passage: int):
    """Every passage of the listed runs with the hash of its bucket and bytes."""

    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
                data = np.frombuffer(zlib.decompress(text), np.uint8)
                parts = []
                for run in runs:
                    span = _Hashes(data[run["start"] : run["stop"] + passage - 1], _SECOND)
                    at = np.arange(run["stop"] - run["start"])
                    bucket = _mixed(np.array([run["bucket"]], np.int64).view(np.uint64))
                    parts.append((at + run["start"], _mixed(bucket ^ span.of(at, at + passage))))
                if parts:
                    yield _frame([doc] * len(parts), parts, ["start", "bytes"])

    return refine


def _cut(passage: int):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
                data = np.frombuffer(zlib.decompress(text), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                for run in runs if runs is not None else ():
                    depth[run["start"]] += 1
                    depth[run["stop"] + passage - 1] -= 1
                gone = np.cumsum(depth[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = data[~gone].tobytes()
                rows.append((doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return apply


def repeated_runs(texts: DataFrame, passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """Where the repeated passages of ``texts`` (doc_id, text as bytes) start: doc_id, start, stop (exclusive)."""
    key = dict(texts.dtypes)["doc_id"]
    runs = texts.mapInPandas(_all_runs(passage, gram), _runs_schema(key))
    # Counts are written before they are joined: Spark splits a hot bucket of a join only if no aggregate is in it.
    shared = saved(
        runs.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .filter("n > 1")
        .select("bucket", (F.col("low") == F.col("high")).alias("alike"))
    )
    met = saved(runs.join(shared, "bucket"))
    here = F.struct("doc_id", "start")
    together = saved(
        met.filter("not alike")
        .groupBy("bucket", "context")
        .agg(F.count(F.lit(1)).alias("n"), F.min(here).alias("first"))
        .filter("n > 1")
    )
    split = saved(
        met.join(together, ["bucket", "context"], "left").select(
            "doc_id",
            "start",
            "stop",
            "bucket",
            (F.col("alike") | F.col("n").isNotNull()).alias("settled"),
            # One run of each kind stands for it when the bucket's single runs are refined.
            (~F.col("alike") & (F.col("n").isNull() | (F.col("first") == here))).alias("refined"),
        )
    )
    open_runs = split.filter("refined").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "bucket")).alias("runs"))
    single = saved(
        texts.select("doc_id", _packed("text").alias("text"))
        .join(open_runs, "doc_id")
        .mapInPandas(_single_passages(passage), f"doc_id {key}, start int, bytes long")
    )
    again = saved(single.groupBy("bytes").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bytes"))
    return (
        split.filter("settled")
        .select("doc_id", "start", "stop")
        .unionByName(
            single.join(again, "bytes").select("doc_id", "start", (F.col("start") + 1).alias("stop"))
        )
    )


def remove_repeats(docs: DataFrame, passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """Remove from each document every byte that lies in a repeated passage of ``passage`` bytes.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept (the remaining bytes, joined). Passages are judged on
    the given texts, so every copy is removed, and none crosses documents.
    NULL texts count as empty; texts shorter than a passage stay whole. Rows
    are told apart by a number of their own, so a doc_id may be repeated or
    missing, and the texts of repeated rows are repeats. Other columns are ignored.
    """
    key = dict(docs.dtypes)["doc_id"]
    rows = saved(
        docs.select(
            F.monotonically_increasing_id().alias("_row"), "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
        )
    )
    runs = repeated_runs(rows.select(F.col("_row").alias("doc_id"), "text"), passage, gram)
    found = runs.groupBy(F.col("doc_id").alias("_row")).agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    return rows.select("_row", "doc_id", _packed("text").alias("text")).join(found, "_row", "left").mapInPandas(
        _cut(passage), f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def remove_repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document of a source folder.

    ``text`` is what is left as text; a character that a passage's edge cuts in two becomes U+FFFD.
    """
    cleaned = remove_repeats(read_table(spark, source_dir, "documents"))
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
