"""SimHash fingerprints of texts, and a search for fingerprints that differ in few bits.

A text's terms are its words, each taken with the word before it. Every term
is hashed to 64 bits and votes on each bit with its weight: for the bit where
its hash has a one, against it where it has a zero. Texts with most terms in
common therefore get fingerprints that differ in few bits.

To vote on 64 bits at once, each hash is spread over 32 sums whose two halves
count one bit each, so voting is a plain grouped sum over exploded words.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.llm.storage import saved
from railhouse.llm.text import spaced_words
from railhouse.sources.tables import read_table

BITS = 64
_HALF = BITS // 2
_LANES = (1 << _HALF) | 1

#: Blocks into which a fingerprint is cut for the search, for the default radius.
SEARCH_BLOCKS = 6
RADIUS = 3


def simhash(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``key`` with its ``fingerprint`` (bigint) of column ``text``.

    The key should name one text; rows that share a key vote together. Texts
    without words get fingerprint 0. Equal texts get equal fingerprints.
    """
    words = F.split(spaced_words(F.col(text)), " ")
    terms = texts.select(*key, words.alias("_words")).select(
        *key, F.inline(F.arrays_zip(F.col("_words").alias("word"), F.concat(F.array(F.lit("")), "_words").alias("before")))
    )
    # The last pair has no word of its own, as the list of previous words is one longer.
    hashed = terms.withColumn("_hash", F.when(F.col("word") != "", F.xxhash64("before", "word"))).withColumn(
        # Common words are short and say little about a text.
        "_weight", F.when(F.col("_hash").isNotNull(), F.least(F.length("word") + F.length("before"), F.lit(16))).cast("long")
    )
    votes = hashed.groupBy(*key).agg(
        F.coalesce(F.sum("_weight"), F.lit(0)).alias("_all"),
        *[
            F.coalesce(F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_LANES)) * F.col("_weight")), F.lit(0)).alias(f"_v{i}")
            for i in range(_HALF)
        ],
    )
    bits: Column = F.lit(0).cast("long")
    for i in range(_HALF):
        low = F.col(f"_v{i}").bitwiseAND(F.lit((1 << _HALF) - 1))
        high = F.shiftrightunsigned(f"_v{i}", _HALF)
        for at, count in ((i, low), (i + _HALF, high)):
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("_all"), F.shiftleft(F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long")))
    return votes.select(*key, bits.alias("fingerprint"))


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def _block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """The fingerprint's key in each permuted table: which blocks are compared, and their bits."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for table, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = 0
        for i in chosen:
            mask |= ((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1)
        mask = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(table).alias("table"), fingerprint.bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    return F.array(*keys)


def within_radius(
    queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS, blocks: int = SEARCH_BLOCKS
) -> DataFrame:
    """All pairs of a query's and another table's fingerprint that differ in at most ``radius`` bits.

    Both tables hold distinct values in ``fingerprint``. Each fingerprint is cut
    into ``blocks`` blocks; two within the radius agree on at least ``blocks -
    radius`` of them, and so meet in the table for those blocks. A pair counts
    only in the first table where it meets. Returns (fingerprint, other, bits).
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"radius {radius} needs more than {radius} and at most {BITS} blocks, not {blocks}")
    a = queries.select("fingerprint", F.inline(_block_keys(F.col("fingerprint"), radius, blocks)))
    b = fingerprints.select(F.col("fingerprint").alias("other"), F.inline(_block_keys(F.col("fingerprint"), radius, blocks)))
    met = a.join(b, ["table", "bits"]).withColumn("differing", differing_bits(F.col("fingerprint"), F.col("other")))
    # The first table in which two fingerprints agree.
    first = F.array_position(
        F.zip_with(
            _block_keys(F.col("fingerprint"), radius, blocks),
            _block_keys(F.col("other"), radius, blocks),
            lambda x, y: x["bits"] == y["bits"],
        ),
        True,
    )
    return met.filter((F.col("differing") <= radius) & (first == F.col("table") + 1)).select(
        "fingerprint", "other", F.col("differing").cast("int").alias("bits")
    )


def with_next(rows: DataFrame, key: str, ties: list[str], value: str) -> DataFrame:
    """Add as ``_next`` the ``value`` of the next row by ascending key (and ``ties``); the last row gets the first one's.

    Also adds ``_at``, which tells rows of equal key and ties apart, in their
    order. The table is dealt out by ranges of its integer key, so each task
    looks ahead within its own range; only the first row of each range is
    fetched from another one. A NULL key comes first. ``value`` must not be NULL.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    edges = rows.agg(F.percentile_approx(key, shares, 100 * ranges)).first()[0] or []
    above = F.lit(0)
    if edges:
        above = F.size(F.filter(F.lit(sorted(set(edges))), lambda edge: edge <= F.col(key)))
    ranged = rows.withColumn("_range", above)
    # One row for each range that holds rows.
    first = F.broadcast(ranged.groupBy("_range").agg(F.min(F.struct(key, *ties)).alias("_first")))
    by_range = Window.orderBy("_range")
    opening = (
        ranged.join(first, "_range")
        .filter(F.struct(key, *ties).eqNullSafe(F.col("_first")))
        .groupBy("_range")
        .agg(F.first(value).alias("_opening"))
        .select(
            "_range", F.coalesce(F.lead("_opening").over(by_range), F.first("_opening").over(by_range)).alias("_following")
        )
    )
    in_order = Window.partitionBy("_range").orderBy(key, *ties)
    return (
        ranged.select("*", F.lead(value).over(in_order).alias("_ahead"), F.row_number().over(in_order).alias("_number"))
        .join(F.broadcast(opening), "_range")
        .select(*rows.columns, F.coalesce("_ahead", "_following").alias("_next"), F.col("_number").alias("_at"))
    )


def close_counts(fingerprints: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """For each fingerprint with a row for which ``asked`` holds: how many rows lie within ``radius`` bits, itself included."""
    held = fingerprints.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.coalesce(asked, F.lit(False))).alias("_asked")
    )
    met = within_radius(held.filter("_asked"), held, radius)
    return (
        met.join(held.select(F.col("fingerprint").alias("other"), "_rows"), "other")
        .groupBy("fingerprint")
        .agg(F.sum("_rows").alias("n_close"))
    )


def edited_fingerprints(docs: DataFrame, asked: Column | None = None) -> DataFrame:
    """Fingerprint each text, and itself with its last quarter replaced, to show how likeness follows an edit.

    The last quarter of a text's code points gives way to as many from the
    start of the next document by doc_id (after the last comes the first).
    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint
    (16 hex digits), near_edited and near_next (likeness to the edited text and
    to the next document), and n_close: for documents for which ``asked``
    holds, how many others lie within the search radius, else NULL.

    A NULL text counts as empty, and all texts without words share one
    fingerprint. Each row of ``docs`` gives one row, exact repeats too: rows that
    share a doc_id follow each other by a hash of their text, and rows without
    one come before all others. Other columns are ignored.
    """
    quarter = "int(floor(length(_text) / 4))"
    edited = F.expr(f"concat(substring(_text, 1, length(_text) - {quarter}), substring(_next, 1, {quarter}))")
    texts = (
        with_next(
            docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).withColumn("_own", F.xxhash64("_text")),
            "doc_id",
            ["_own"],
            "_text",
        )
        .withColumn("_edited", edited)
        .select(
            "doc_id",
            "_own",
            F.col("_at").alias("_copy"),
            F.length("_text").cast("long").alias("n_chars"),
            F.sha2("_edited", 256).alias("edited_sha256"),
            F.posexplode(F.array("_text", "_edited")).alias("_which", "_text"),
        )
    )
    key = ["doc_id", "_own", "_copy", "n_chars", "edited_sha256"]
    prints = saved(
        simhash(texts, [*key, "_which"], "_text")
        .groupBy(*key)
        .agg(
            F.max(F.when(F.col("_which") == 0, F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("_which") == 1, F.col("fingerprint"))).alias("_edited"),
        )
    )
    asked = F.lit(False) if asked is None else asked
    close = close_counts(prints, asked)
    return (
        with_next(prints, "doc_id", ["_own", "_copy"], "fingerprint")
        .withColumn("_sought", F.when(asked, F.col("fingerprint")))
        .join(close.withColumnRenamed("fingerprint", "_sought"), "_sought", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
            F.lower(F.lpad(F.hex("_edited"), 16, "0")).alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("_edited")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
            (F.col("n_close") - 1).alias("n_close"),
        )
    )


def edited_fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document of a source folder; every twentieth is searched for among all."""
    return edited_fingerprints(read_table(spark, source_dir, "documents"), F.col("doc_id") % 20 == 0)
