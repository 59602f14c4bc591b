"""Ad-hoc SQL over the layer tables.

The layers are registered as temporary views under their table names
(``bronze_runs``, ``stop_facts``, ``train_routes``, ``corridor_timeliness``)
next to the source's ``corridors`` table, and the user's statement runs on
Spark SQL against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railhouse.plans.gold import build_layers
from railhouse.sources.lake import Lake
from railhouse.sources.tables import read_table, train_runs

# Example statement: per category of the corridor's trains, gold rows and mean timeliness.
EXAMPLE_QUERY = """
SELECT r.train_category,
       count(*) AS train_days,
       avg(g.KAJ_departure_timeliness) AS mean_departure_timeliness,
       avg(g.HKI_arrival_timeliness) AS mean_arrival_timeliness,
       max(c.corridor_id) AS corridor_id
FROM corridor_timeliness g
JOIN train_routes r ON r.train_id = g.train_id
JOIN corridors c ON c.origin = 'KAJ' AND c.destination = 'PSL' AND c.train_category = r.train_category
GROUP BY r.train_category
"""


# Example statement over stored layers: where the default corridor's trains run late.
LATE_STATIONS_QUERY = """
SELECT station_name,
       count(*) AS stops,
       count(DISTINCT train_id) AS trains,
       count(arrival_lateness) AS measured,
       count_if(arrival_lateness > 0) AS late,
       avg(arrival_lateness) AS mean_arrival_lateness,
       max(arrival_lateness) AS max_arrival_lateness
FROM stop_facts
WHERE train_id IN (SELECT train_id FROM corridor_timeliness)
GROUP BY station_name
"""

# The tables a build stores, by layer.
STORED_LAYERS = {
    "bronze_runs": "bronze",
    "stop_facts": "silver",
    "train_routes": "silver",
    "corridor_timeliness": "gold",
}


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, statement: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register ``tables`` as views and run ``statement`` with Spark SQL."""
    register_views(spark, tables)
    return spark.sql(statement)


def query_stored_layers(spark: SparkSession, lake: Lake, statement: str = LATE_STATIONS_QUERY) -> DataFrame:
    """Run a statement over the layer tables a lake already holds; nothing is built or written."""
    return run_sql(spark, statement, {name: lake.read(layer, name) for name, layer in STORED_LAYERS.items()})


def adhoc_sql_job(spark: SparkSession, source_dir: str, statement: str = EXAMPLE_QUERY) -> DataFrame:
    """Build the layers from every fetched row and run a statement over them."""
    layers = build_layers(spark, train_runs(spark, source_dir), Lake.for_source(spark, source_dir, "adhoc"))
    return run_sql(spark, statement, {**layers, "corridors": read_table(spark, source_dir, "corridors")})
