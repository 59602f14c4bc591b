"""Documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

Documents with equal shingle sets are reduced to one representative. The rest
works on representatives only:

1. Each gets a MinHash signature, cut into bands. Two documents that agree on
   a band are candidates.
2. Candidates are compared value by value. After every few values, pairs whose
   posterior probability of reaching the threshold has become negligible are
   dropped (a uniform prior, so the posterior is a beta distribution).
3. The groups that the surviving pairs form are read again and every pair in
   them is verified on the exact shingle sets.

Groups of any size are compared in blocks, each a task of bounded size that
returns a row per document, never a row per pair.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from railhouse.llm.storage import saved
from railhouse.llm.text import words_of
from railhouse.operators.graph import connected_components
from railhouse.sources.tables import read_table

WORDS = 5
#: Similarity that makes a link, as a fraction so that it is compared exactly.
THRESHOLD = (4, 5)
VALUES, BANDS = 128, 32
#: Values compared between two looks at the posterior, and the probability at which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
#: Documents of one side of a block.
BLOCK = 800

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 63, VALUES, np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, VALUES, np.uint64)


def shingles(text: bytes | None, width: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one shingle."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, object), categorize=False)
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashed[i : i + len(total)]
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits each) of a non-empty set."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[i : i + 1024, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` with which a pair may still reach the threshold.

    With m matches of n and a uniform prior, the similarity exceeds t with the
    probability that at most m of n + 1 draws with chance t succeed.
    """
    below = 0.0
    for matches in range(compared + 1):
        below += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if below >= tolerance:
            return matches
    return compared


@F.pandas_udf(StructType().add("digest", BinaryType()).add("signature", BinaryType()))
def _described(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        rows.append(
            (hashlib.blake2b(found.tobytes(), digest_size=16).digest(), signature(found).tobytes()) if len(found) else (None, None)
        )
    return pd.DataFrame(rows, columns=["digest", "signature"])


def _in_blocks(members: DataFrame, group: str, member: str) -> DataFrame:
    """Deal each group out so that any two of its members meet in a block of at most two sides.

    Adds ``low`` and ``high`` (the block's sides) and ``side``. A group of one
    side's size is one block; a larger one's members go to a block for each side.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_sides"))
    side = F.pmod(F.xxhash64(member), F.col("_sides")).cast("int")
    return (
        members.join(sizes, group)
        .withColumn("side", side)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_sides") - 1)))
        .withColumn("low", F.least("side", "_other"))
        .withColumn("high", F.greatest("side", "_other"))
        .drop("_sides", "_other")
    )


def _least_linked(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest name in its connected part."""
    least = names.copy()
    while True:
        offered = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        lower = np.minimum(least, offered)
        if (lower == least).all():
            return least
        least = lower


def _comparable(block: pd.DataFrame) -> np.ndarray:
    """Which pairs of a block are its to compare: all of a single side, else only those across."""
    side = block["side"].to_numpy()
    if block["low"].iat[0] == block["high"].iat[0]:
        return ~np.eye(len(block), dtype=bool)
    return side[:, None] != side[None, :]


def _surviving(block: pd.DataFrame) -> pd.DataFrame:
    """Link each document of a block to the smallest one that its surviving candidates lead to."""
    values = np.frombuffer(b"".join(block["signature"]), "<u4").reshape(len(block), VALUES)
    names = block["rep"].to_numpy(np.int64)
    a, b = np.nonzero(np.triu(_comparable(block)))
    matches = np.zeros(len(a), np.int32)
    for begin in range(0, VALUES, STEP):
        for i in range(begin, begin + STEP):
            matches += values[a, i] == values[b, i]
        alive = matches >= least_matches(begin + STEP, THRESHOLD[0] / THRESHOLD[1])
        a, b, matches = a[alive], b[alive], matches[alive]
    linked = np.zeros((len(block), len(block)), bool)
    linked[a, b] = linked[b, a] = True
    least = _least_linked(linked, names)
    joined = least != names
    return pd.DataFrame({"src": names[joined], "dst": least[joined]})


def _verified(block: pd.DataFrame) -> pd.DataFrame:
    """Count each document's links in a block on exact shingle sets, and lead it to the smallest linked one."""
    block = block.drop_duplicates("rep")
    sets = [shingles(t) for t in block["text"]]
    names, copies = block["rep"].to_numpy(np.int64), block["copies"].to_numpy(np.int64)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single document add nothing to what two have in common.
    shared = count > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(shared.sum()), 4096):
        first, last = np.searchsorted(column, [begin, begin + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[first:last], column[first:last] - begin] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    either = sizes[:, None] + sizes[None, :] - common
    linked = _comparable(block) & (common * THRESHOLD[1] >= either * THRESHOLD[0])
    return pd.DataFrame({"rep": names, "least": _least_linked(linked, names), "links": linked @ copies})


def _components(edges: DataFrame) -> DataFrame:
    """(rep, class_id): the smallest document that a chain of edges leads to."""
    return connected_components(edges).select(F.col("station").alias("rep"), F.col("component").alias("class_id"))


def _band_keys(values: Column) -> Column:
    width = 4 * VALUES // BANDS
    return F.array(*[F.xxhash64(F.lit(i), F.substring(values, i * width + 1, width)) for i in range(BANDS)])


def copies_by_number(docs: DataFrame) -> DataFrame:
    """Each row's class of near copies and its number of links, for rows whose integer ``doc_id`` is unique.

    Returns doc_id, class_id (the smallest doc_id that a chain of links leads
    to, its own if it has none) and n_links, as :func:`near_copies` does.
    """
    described = saved(
        docs.select(F.col("doc_id").cast("long"), _described(F.col("text").cast("binary")).alias("d")).select("doc_id", "d.*")
    )
    worded = described.filter("digest is not null")
    reps = saved(
        worded.groupBy("digest").agg(
            F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")
        )
    )
    banded = reps.select("rep", F.posexplode(_band_keys(F.col("signature"))).alias("band", "bucket"))
    # Copies of the same text part ways in few bands, so most buckets repeat another one's members.
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("rep").cast("decimal(20,0)")).alias("members"))
        .filter("n > 1")
        .groupBy("n", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    candidates = saved(banded.join(buckets, "bucket").select("bucket", "rep"))
    surviving = (
        _in_blocks(candidates, "bucket", "rep")
        .join(reps.select("rep", "signature"), "rep")
        .groupBy("bucket", "low", "high")
        .applyInPandas(_surviving, "src long, dst long")
        .distinct()
    )
    groups = _components(surviving)
    verified = saved(
        _in_blocks(groups.join(reps.select("rep", "copies"), "rep"), "class_id", "rep")
        .join(docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("binary")), "rep")
        .groupBy("class_id", "low", "high")
        .applyInPandas(_verified, "rep long, least long, links long")
    )
    classes = _components(verified.filter("rep != least").select(F.col("rep").alias("src"), F.col("least").alias("dst")))
    links = verified.groupBy("rep").agg(F.sum("links").alias("links"))
    known = reps.select("digest", "rep", "copies").join(links, "rep", "left").join(classes, "rep", "left")
    return described.select("doc_id", "digest").join(known, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "rep", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """Each document's class of near copies and its number of links.

    Returns one row for each row of ``docs``: doc_id, class_id (the smallest
    doc_id that a chain of links leads to, its own if it has none) and n_links
    (rows with a similarity of 0.8 or more over shingles of five words, exact
    copies included). A text of fewer than five words is a single shingle; NULL
    texts and texts without words have no links.

    doc_id is an integer that may repeat or be missing, as rows are told apart
    by numbers of their own. Rows that share a doc_id are linked only if their
    texts are alike; a class in which no row has a doc_id has class_id NULL.
    Other columns are ignored.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"))
    classes = copies_by_number(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    members = saved(classes.join(rows.select("row", "doc_id"), "row"))
    # Most documents are alone in their class and need no look at the others.
    shared = members.filter("n_links > 0")
    least = shared.groupBy("class_id").agg(F.min("doc_id").alias("least"))
    return (
        shared.join(least, "class_id")
        .select("doc_id", F.col("least").alias("class_id"), "n_links")
        .unionByName(members.filter("n_links = 0").select("doc_id", F.col("doc_id").alias("class_id"), "n_links"))
    )


def near_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of near copies among the documents of a source folder."""
    return near_copies(read_table(spark, source_dir, "documents"))
