"""The rail network as a graph of scheduled links between stations.

A link A -> B exists when a run departs A and its next event is an arrival at
B. Links are reduced to distinct station pairs right after the scan, so the
graph's size follows the network (stations and lines), not the feed volume.

Closure and components are computed level by level with joins, the way
graph engines on Spark do it: each step is one join against the link table,
and each step's new rows are checkpointed to the shared checkpoint folder so
the lineage stays one step deep and a lost executor recomputes only that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.config import cut_lineage
from railhouse.operators.events import pruned_events, with_next


def _checkpoint(df: DataFrame) -> DataFrame:
    # Each level is a small join; recomputing it while writing is cheaper than caching it.
    return cut_lineage(df, persist=False)


def station_links(runs: DataFrame) -> DataFrame:
    """Distinct directed links (src, dst) between different, non-NULL station codes."""
    pairs = runs.select(F.explode(with_next(pruned_events(["stationShortCode", "type"]))).alias("p"))
    a, b = F.col("p")["a"], F.col("p")["b"]
    return (
        pairs.filter(
            (a["type"] == "DEPARTURE")
            & (b["type"] == "ARRIVAL")
            & a["stationShortCode"].isNotNull()
            & b["stationShortCode"].isNotNull()
            & (a["stationShortCode"] != b["stationShortCode"])
        )
        .select(a["stationShortCode"].alias("src"), b["stationShortCode"].alias("dst"))
        .distinct()
    )


def reachability(links: DataFrame) -> DataFrame:
    """Every ordered pair of different stations joined by a path, with the fewest links.

    Breadth-first: level k extends the pairs first reached at level k - 1 by
    one link and keeps those not reached before, so a pair's level is its
    shortest path length. Stops when a level adds nothing.
    """
    links = cut_lineage(links)
    known = links.select(F.col("src").alias("from_station"), F.col("dst").alias("to_station"), F.lit(1).alias("hops"))
    frontier = known
    hops = 1
    while True:
        hops += 1
        step = (
            frontier.alias("f")
            .join(links.alias("l"), F.col("f.to_station") == F.col("l.src"), "inner")
            .select(F.col("f.from_station").alias("from_station"), F.col("l.dst").alias("to_station"))
            .filter(F.col("from_station") != F.col("to_station"))
            .distinct()
        )
        new = _checkpoint(
            step.join(known, ["from_station", "to_station"], "left_anti").withColumn("hops", F.lit(hops))
        )
        if new.isEmpty():
            return known
        # A union of checkpointed levels: its lineage stays one step deep.
        known = known.unionByName(new)
        frontier = new


def connected_components(links: DataFrame) -> DataFrame:
    """Per station of the undirected link graph: its component (smallest code) and size.

    Minimum-label propagation: every station starts labelled with itself and
    repeatedly takes the smallest label among itself and its neighbours, until
    no label changes.
    """
    edges = cut_lineage(
        links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = _checkpoint(edges.select(F.col("src").alias("station")).distinct().withColumn("component", F.col("station")))
    while True:
        offered = edges.join(labels, edges["src"] == labels["station"], "inner").select(
            edges["dst"].alias("station"), labels["component"]
        )
        updated = _checkpoint(
            labels.unionByName(offered).groupBy("station").agg(F.min("component").alias("component"))
        )
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "station").filter(
            F.col("component") != F.col("_old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("station", "component", "size")
