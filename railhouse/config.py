"""Session settings and storage locations.

Every job is written against whatever SparkSession the caller passes in. The
settings below are the ones the jobs' results depend on (UTC session time zone)
or that make them scale (adaptive execution, skew-join splitting). Storage
locations are read from the session so that a cluster can point them at shared
storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Conf key naming the root folder of the lake's tables.
LAKE_DIR_KEY = "spark.railhouse.lake.dir"
# Conf key naming the shared folder used to cut long lineages.
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    # Feed times are UTC; parsing and day boundaries assume a UTC session.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove a checkpoint's files once nothing references it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Starting points for a large cluster reading the whole feed history. Nested
# run rows are wide, so input splits stay moderate; shuffles start with many
# partitions and adaptive execution merges small ones and splits skewed ones.
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "railhouse", conf: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: the lake conf key, else a folder in the warehouse."""
    root = spark.conf.get(LAKE_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/railhouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder inside the lake (shared storage,
    like the tables themselves) is used and set as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None:
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for checkpoints")
        root = lake_root(spark) + "/_checkpoints"
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df, persist: bool = True):
    """Reliably checkpoint ``df`` into the shared checkpoint folder and return it.

    With ``persist`` the frame is cached while the checkpoint is written, so
    the files are written from the computed result instead of computing the
    plan a second time (needed when the plan is costly or must run once, such
    as a fetch); cheap plans skip the cache. The returned frame reads the
    checkpoint files only.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    if not persist:
        return df.checkpoint(eager=True)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
