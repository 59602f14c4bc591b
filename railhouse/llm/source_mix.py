"""Order a corpus so that its sources appear in proportion to target weights.

Each source's documents are cut into blocks of about equal length. Block n of
a source with share w may not start before slot n / w and must be placed by
slot (n + 1) / w; in every slot the released block with the earliest deadline
goes next. So after any number of slots each source is less than one block
from its target, however many sources there are and however long the corpus.

Only the number of blocks of each source is needed for that, so the order is
made in one place, in a step for each block, while the documents stay where
they are and find their block's slot by a join. When a source runs out, its
slots stay empty and the others go on in their own proportions; no document is
dropped or repeated.
"""

from __future__ import annotations

import math
from array import array
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.llm.storage import saved
from railhouse.sources.tables import read_table

#: Characters in a block.
BLOCK_CHARS = 100_000
#: Documents whose running lengths one task adds up.
DOCS_PER_CHUNK = 2000


def damped_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weight of each source: its total length to ``power``, so that large sources dominate less."""
    return docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.pow(F.sum(F.length(F.coalesce("text", F.lit("")))) + 1.0, F.lit(power)).alias("weight")
    )


def block_order(weights: list[float], blocks: list[int]) -> dict[str, array]:
    """Every block in its order: the number of its source, its own number there, slot, release and deadline.

    ``weights`` are positive; source i has ``blocks[i]`` blocks.
    """
    total = math.fsum(weights)
    order = {name: array("q") for name in ("source", "block", "slot", "release", "deadline")}
    add = [column.append for column in order.values()]
    # A source's next block waits for its release, then for its turn by deadline.
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]
    due: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or due:
        if not due:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, n = heappop(waiting)
            heappush(due, (int(-(-(n + 1) * total // weights[i])), i, n, release))
        deadline, i, n, release = heappop(due)
        for put, value in zip(add, (i, n, slot, release, deadline)):
            put(value)
        if n + 1 < blocks[i]:
            heappush(waiting, (int((n + 1) * total // weights[i]), i, n + 1))
        slot += 1
    return order


#: What mixing adds to each document.
ADDED = ["block", "slot", "release", "deadline", "place"]


def mix_sources(docs: DataFrame, weights: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to each document the place that mixing gives it; sort by (slot, place) to read the mix.

    Adds block (number within its source), slot, release and deadline (the
    slots between which the block must lie) and place (order within the
    block); columns of these names, in any case, are replaced, all others kept. Within a
    source, documents are shuffled by a hash of key and text, so repeated rows
    stay together. A NULL source counts as the source ''; NULL and empty texts
    have length 0 and stay with their neighbours. Sources without a positive
    weight in ``weights`` raise no error but have no slot (NULL) and so come
    first when sorted.

    Only keys and lengths are shuffled to cut the blocks. Each document then
    looks its block up by its place, so texts move only when the mix is sorted.
    """
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    lengths = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.count("*").alias("docs"), F.sum(F.length(F.coalesce("text", F.lit("")))).alias("chars")
    )
    sources = lengths.join(weights.select("source", "weight"), "source", "left").collect()
    # Each source is added up in many chunks, so that a dominant source is no single task's work.
    chunks = max(1, sum(s.docs for s in sources) // DOCS_PER_CHUNK)
    placed = sorted((s.source, float(s.weight), s.chars // block_chars + 1) for s in sources if s.weight and s.weight > 0)
    order = block_order([weight for _, weight, _ in placed], [blocks for _, _, blocks in placed])
    table = {name: pa.array(memoryview(column), pa.int64()) for name, column in order.items()}
    table["_source"] = pa.array([source for source, _, _ in placed], pa.string()).take(table.pop("source"))
    slots = docs.sparkSession.createDataFrame(pa.table(table))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    keys = [F.coalesce("source", F.lit("")).alias("_source"), place.alias("_place")]
    chunk = F.shiftright(F.shiftright("_place", 32) * F.lit(chunks), 31)
    keyed = docs.select(*keys, F.length(F.coalesce("text", F.lit(""))).cast("long").alias("_length")).withColumn("_chunk", chunk)
    before = (
        keyed.groupBy("_source", "_chunk")
        .agg(F.sum("_length").alias("_total"))
        .select(
            "_source",
            "_chunk",
            (F.sum("_total").over(Window.partitionBy("_source").orderBy("_chunk")) - F.col("_total")).alias("_before"),
        )
    )
    within = Window.partitionBy("_source", "_chunk").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    begun = (
        keyed.withColumn("_upto", F.sum("_length").over(within) - F.col("_length"))
        .join(before, ["_source", "_chunk"])
        .groupBy("_source", "_chunk", F.floor((F.col("_before") + F.col("_upto")) / block_chars).alias("block"))
        .agg(F.min("_place").alias("first"))
        .join(slots, ["_source", "block"], "left")
        .groupBy("_source", "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct("first", *ADDED[:-1]))).alias("_blocks"))
    )
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    own = F.element_at(F.filter("_blocks", lambda block: block["first"] <= F.col("_place")), -1)
    return (
        # As one value, the document's own columns can't clash with those that place it.
        docs.select(F.struct(*kept).alias("_doc"), *keys)
        .withColumn("_chunk", chunk)
        .join(saved(begun), ["_source", "_chunk"])
        .withColumn("_own", own)
        .select("_doc.*", *[F.col(f"_own.{name}").alias(name) for name in ADDED[:-1]], F.col("_place").alias("place"))
    )


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document of a source folder stands in the mix, with damped source weights."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, damped_weights(docs))
    return mixed.select("doc_id", "source", "block", "slot", "release", "deadline", "place")
