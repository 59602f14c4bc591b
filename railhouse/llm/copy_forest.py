"""Near copies of documents, found with a forest of sorted MinHash signatures.

Each document's signature is read in several orders. Sorted by one of them,
similar documents become neighbours with a long common prefix, so a sorted order
is a prefix tree and the orders are a forest. The documents below one node are
each other's candidates. How deep that node lies depends on its region: where
few documents share a short prefix it stays shallow and so finds more; where
many do, a longer prefix has to be shared.

Candidates whose signatures differ too much are dropped. What is left forms
groups, in which links are decided on the exact sets of shingles. Only which
documents hang together is asked for, not every link, so a large group is first
joined up in parts, and then only documents that are still outside its main part
are compared with all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from railhouse.llm.components import components
from railhouse.llm.storage import saved
from railhouse.sources.tables import read_table

WORDS = 5
#: Shingles in common, of all shingles of two documents, that make a link.
SHARED, OF = 85, 100
#: Sorted orders, and the values that each reads. Two documents at the threshold share
#: the first four in some order but for a chance of 1e-9, and all six but for 2e-6.
ORDERS, SHALLOW, DEEP = 28, 4, 6
#: Documents that may share a short prefix, and that one task compares with each other.
REGION = 800
#: Rows that a task holds while it reads a sorted order, and rows of a task that compares.
ROWS_HELD, ROWS_COMPARED = 100_000, 4000
#: Chance at which a pair is taken to be below the threshold by its signatures alone.
TOLERANCE = 1e-6

_VALUES = ORDERS * DEEP
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 1 << 63, _VALUES, np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, _VALUES, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of each run of five words; fewer words are one shingle.

    Words lie between ASCII white space, with A-Z in lower case.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, object), categorize=False)
    width = min(WORDS, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = _mixed(total + hashed[i : i + len(total)])
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set, 16 bits each."""
    least = np.full(_VALUES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 512):
        np.minimum(least, (hashes[i : i + 512, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return (least >> np.uint64(24)).astype(">u2")


def _fewest_equal() -> int:
    """Fewest equal values with which a pair at the threshold is still to be expected."""
    chance, equal = 0.0, -1
    while chance < TOLERANCE:
        equal += 1
        chance += comb(_VALUES, equal) * (SHARED / OF) ** equal * (1 - SHARED / OF) ** (_VALUES - equal)
    return equal


@F.pandas_udf(StructType().add("n_shingles", LongType()).add("digest", BinaryType()).add("signature", BinaryType()))
def _described(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
        rows.append((len(found), digest, signature(found).tobytes() if len(found) else None))
    return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])


def _in_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each set's place in every order: its first values as one number, and those after."""
    for batch in batches:
        for i in range(0, len(batch), 2000):
            part = batch.iloc[i : i + 2000]
            values = np.frombuffer(b"".join(part["signature"]), ">u2").reshape(-1, DEEP)
            yield pd.DataFrame(
                {
                    "tree": np.tile(np.arange(ORDERS, dtype=np.int32), len(part)),
                    "prefix": np.ascontiguousarray(values[:, :SHALLOW]).view(">i8").ravel().astype(np.int64),
                    "rest": np.ascontiguousarray(values[:, SHALLOW:]).view(">i4").ravel().astype(np.int32),
                    "member": np.repeat(part["member"].to_numpy(), ORDERS),
                }
            )


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _regions(most: int, rows_held: int):
    """Cut a sorted order into regions of up to ``most`` candidates: region, member, and whether its members are joined unseen.

    A region is cut deeper if it holds too many documents, or if it may go on
    in the sorted rows of another task; then both tasks cut it alike. Too many
    documents below even the deepest node are chained up, and compared later.
    """

    def cut(rows: pd.DataFrame, first_is_deep: bool, last_is_deep: bool) -> pd.DataFrame:
        tree, prefix, rest = (rows[c].to_numpy() for c in ("tree", "prefix", "rest"))
        member = rows["member"].to_numpy()
        starts = _starts(tree, prefix)
        sizes = np.diff([*starts, len(rows)])
        deep = sizes > most
        deep[0] |= first_is_deep
        deep[-1] |= last_is_deep
        # Equal sets of candidates, as copies form them in many orders, get equal names.
        shallow = np.repeat(np.add.reduceat(_mixed(member.view(np.uint64)), starts), sizes)
        keep = np.repeat(~deep & (sizes > 1), sizes)
        parts = [(shallow[keep], member[keep], np.zeros(keep.sum(), bool))]
        below = np.flatnonzero(np.repeat(deep, sizes))
        if len(below):
            tree, prefix, rest, member = tree[below], prefix[below], rest[below], member[below]
            starts = _starts(tree, prefix, rest)
            sizes = np.diff([*starts, len(below)])
            name = _mixed(_mixed(prefix.view(np.uint64) + tree.astype(np.uint64)) + rest.astype(np.uint64))
            few = np.repeat(sizes <= most, sizes)
            parts.append((name[few], member[few], np.zeros(few.sum(), bool)))
            for start, size in zip(starts[sizes > most], sizes[sizes > most], strict=True):
                # The first one also meets what other tasks hold of this node.
                parts.append((name[start : start + 1], member[start : start + 1], np.ones(1, bool)))
                for i in range(start, start + size, most):
                    chained = member[i : min(i + most + 1, start + size)]
                    link = _mixed(name[i : i + 1] + chained[:1].view(np.uint64))
                    parts.append((np.repeat(link, len(chained)), chained, np.ones(len(chained), bool)))
        region, member, joined = (np.concatenate(c) for c in zip(*parts, strict=True))
        return pd.DataFrame({"region": region.view(np.int64), "member": member, "joined": joined})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The first region may have begun in another task's rows.
        held, size, begun = [], 0, True
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size < rows_held:
                continue
            rows = pd.concat(held, ignore_index=True)
            starts = _starts(rows["tree"].to_numpy(), rows["prefix"].to_numpy())
            # The last region is held back until it ends or is known to be cut deeper.
            goes_on = len(rows) - starts[-1] > most or (begun and len(starts) == 1)
            done = len(rows) if goes_on else starts[-1]
            if done:
                yield cut(rows.iloc[:done], begun, goes_on)
                begun = goes_on
            held = [rows.iloc[done:]]
            size = len(held[0])
        if size:
            yield cut(pd.concat(held, ignore_index=True), begun, True)

    return find


def _parts(count: int, near) -> np.ndarray:
    """For each of ``count`` members, the first member that links lead to; ``near(i, others)`` tells which are linked to i."""
    part = np.arange(count)
    left = np.arange(count)
    while len(left):
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            linked = near(waiting.pop(), left)
            part[left[linked]] = first
            waiting.extend(left[linked])
            left = left[~linked]
    return part


def _edges(members: np.ndarray, part: np.ndarray) -> np.ndarray:
    joined = part != np.arange(len(part))
    return np.stack([members[joined], members[part[joined]]], axis=1)


def _frame(found: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])


def _resembling(rows: pd.DataFrame) -> pd.DataFrame:
    """Join the candidates of each region whose signatures may belong to linked documents."""
    fewest = _fewest_equal()
    found = []
    for _, region in rows.groupby("region", sort=False):
        members = region["member"].to_numpy()
        if region["joined"].any():
            found.append(_edges(members, np.zeros(len(members), np.int64)))
            continue
        values = np.frombuffer(b"".join(region["signature"]), ">u2").reshape(len(members), -1)
        part = _parts(len(members), lambda i, others: (values[others] == values[i]).sum(axis=1) >= fewest)
        found.append(_edges(members, part))
    return _frame(found)


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Join the documents of each block that links between their exact shingle sets connect."""
    found = []
    for _, block in rows.groupby("block", sort=False):
        block = block.drop_duplicates("member")
        sets = [shingles(text) for text in block["text"]]
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        _, number = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros(number.max() + 1, bool)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            own = number[ends[i] - sizes[i] : ends[i]]
            # Sizes alone rule out most documents that aren't linked.
            close = np.minimum(sizes[others], sizes[i]) * OF >= np.maximum(sizes[others], sizes[i]) * SHARED
            linked = np.zeros(len(others), bool)
            held[own] = True
            for k in np.flatnonzero(close):
                other = others[k]
                both = int(np.count_nonzero(held[number[ends[other] - sizes[other] : ends[other]]]))
                linked[k] = both * OF >= (sizes[i] + sizes[other] - both) * SHARED
            held[own] = False
            return linked

        found.append(_edges(block["member"].to_numpy(), _parts(len(block), near)))
    return _frame(found)


def _among(texts: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """The rows of ``texts`` that are members, and few others, found without a shuffle.

    Members mark bits of a map, 16 bits for each, that every task gets.
    """
    place = F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(16 * max(1, count)))
    marks = members.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return texts.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_part")).filter(marked).select(*texts.columns)


def _compared(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the members of each block; blocks are dealt out to tasks of bounded size."""
    count = blocks.count()
    tasks = max(1, count // ROWS_COMPARED)
    # Most texts are in no block, so they are left out before texts are dealt out.
    texts = _among(texts, blocks, count)
    same = blocks["doc_id"].eqNullSafe(texts["doc_id"]) & (blocks["text_id"] == texts["text_id"])
    return saved(
        blocks.join(texts, same)
        .select("block", "member", "text")
        .groupBy(F.pmod(F.xxhash64("block"), F.lit(tasks)))
        .applyInPandas(_linked, "a long, b long")
    )


def _links(grouped: DataFrame, texts: DataFrame, most: int) -> DataFrame:
    """Links that connect the members of each group (grp, member, doc_id, text_id) as all its links do."""
    sizes = saved(grouped.groupBy("grp").agg(F.count("*").alias("n")))
    sized = grouped.join(sizes, "grp")
    links = _compared(saved(sized.filter(F.col("n") <= most).withColumn("block", F.col("grp"))), texts)
    if sizes.filter(F.col("n") > most).isEmpty():
        return links
    half = most // 2
    large = saved(
        sized.filter(F.col("n") > most)
        .withColumn("chunks", F.ceil(F.col("n") / half).cast("int"))
        .withColumn("chunk", F.pmod(F.xxhash64("member"), F.col("chunks")).cast("int"))
    )
    # Every chunk is compared together with the first one, which joins most of the group.
    everywhere = F.when(F.col("chunk") == 0, F.sequence(F.lit(1), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    first = _compared(saved(large.withColumn("with", F.explode(everywhere)).withColumn("block", F.xxhash64("grp", "with"))), texts)
    part = large.join(components(first).withColumnRenamed("node", "member"), "member", "left").withColumn(
        "part", F.coalesce("root", "member")
    )
    part = saved(part.drop("root"))
    main = (
        part.groupBy("grp", "part").agg(F.count("*").alias("held")).groupBy("grp").agg(F.max_by("part", F.struct("held", "part")).alias("main"))
    )
    outside = saved(part.join(main, "grp").filter("part != main").drop("main", "part"))
    sides = outside.groupBy("grp").agg(F.ceil(F.count("*") / half).cast("int").alias("sides"))
    # Documents outside the main part meet every other one of the group.
    inner = large.join(sides, "grp").withColumn("side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
    outer = (
        outside.join(sides, "grp")
        .withColumn("side", F.pmod(F.xxhash64(F.lit(1), "member"), F.col("sides")).cast("int"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    )
    met = inner.unionByName(outer).withColumn("block", F.xxhash64("grp", "side", "chunk"))
    return links.unionByName(first).unionByName(_compared(saved(met), texts))


def connected_copies(docs: DataFrame, most: int = REGION, rows_held: int = ROWS_HELD) -> DataFrame:
    """Which documents are connected by links between near copies.

    Two documents are linked if they share at least 85 of 100 of their distinct
    shingles of five words. Returns doc_id; n_shingles; component_id, the
    smallest doc_id that a chain of links leads to, its own included; and kept,
    true where both ids are equal.

    A text of one to four words is a single shingle. NULL texts and texts
    without words have no shingles and no links. Repeated rows are linked like
    other copies and share their doc_id, so all of them are kept. A row without
    doc_id belongs to its component, which is NULL if no row of it has one, and
    is not kept. Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), F.col("text").cast("binary"))
    described = saved(keyed.select("doc_id", "text_id", _described("text").alias("_d")).select("doc_id", "text_id", "_d.*"))
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    sets = saved(
        described.filter("digest is not null")
        .groupBy("digest")
        .agg(F.min(named).alias("row"), F.first("signature").alias("signature"))
        .select(
            F.monotonically_increasing_id().alias("member"),
            "digest",
            "signature",
            "row.doc_id",
            "row.text_id",
        )
    )
    order = ["tree", "prefix", "rest", "member"]
    regions = saved(
        sets.select("member", "signature")
        .mapInPandas(_in_orders, "tree int, prefix long, rest int, member long")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_regions(most, rows_held), "region long, member long, joined boolean")
        .groupBy("region", "member")
        .agg(F.max("joined").alias("joined"))
    )
    tasks = max(1, regions.count() // ROWS_COMPARED)
    resembling = (
        regions.join(sets.select("member", "signature"), "member")
        .groupBy(F.pmod(F.xxhash64("region"), F.lit(tasks)))
        .applyInPandas(_resembling, "a long, b long")
    )
    groups = components(resembling).select(F.col("node").alias("member"), F.col("root").alias("grp"))
    grouped = saved(groups.join(sets.select("member", "doc_id", "text_id"), "member"))
    connected = components(_links(grouped, keyed, most))
    roots = sets.select("digest", "member", "doc_id").join(connected.withColumnRenamed("node", "member"), "member", "left")
    roots = saved(roots.select("digest", "doc_id", F.coalesce("root", "member").alias("root")))
    least = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (
        described.select("doc_id", "n_shingles", "digest")
        .join(roots.select("digest", "root").join(least, "root"), "digest", "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
    )


def connected_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected near copies among the documents of a source folder."""
    return connected_copies(read_table(spark, source_dir, "documents"))
