"""Learned models over the current version of every run (Spark MLlib).

Both models train on the earlier departure days and score every row; the
split is by day, so the later days are a held-out test of the model.

- ``predict_arrival_delay``: linear regression of an arrival's delay on the
  delay reported at the event before it, the delay at the origin, the
  scheduled running time from the previous event, the position in the run,
  the hour and weekday, and the station and category (one-hot).
- ``cancellation_risk_model``: logistic regression of a run's cancellation on
  its category, train type, timetable type, operator, weekday, start hour and
  length; the score is the predicted probability of cancellation.

Fitting runs as distributed MLlib jobs (treeAggregate over partitions); only
the small category vocabularies and the model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.config import cut_lineage
from railhouse.functions import epoch_seconds, zoneless
from railhouse.operators.versions import current_runs
from railhouse.sources.tables import train_runs

TRAIN_SHARE = 0.8


def _split(rows: DataFrame) -> DataFrame:
    """Tag rows 'train' (earlier departure days) or 'test' (the later ones)."""
    day = F.unix_date(F.to_date("departureDate"))
    cutoff = rows.agg(F.percentile_approx(day, TRAIN_SHARE, 10000).alias("c")).first()["c"]
    return rows.withColumn("split", F.when(day <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")))


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=f"{c}_s", outputCol=f"{c}_i", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_i", outputCol=f"{c}_v", handleInvalid="keep"))
    return stages


def _as_text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(f"{c}_s")


def arrival_examples(current: DataFrame) -> DataFrame:
    """One row per arrival with its features; ``delay`` is NULL where it was not measured."""
    ev = F.col("timeTableRows")
    paired = F.transform(ev, lambda x, i: F.struct(x.alias("e"), F.get(ev, i - 1).alias("p"), (i + 1).alias("position")))
    rows = current.select(
        "trainNumber",
        "departureDate",
        "trainCategory",
        F.element_at(ev, 1)["differenceInMinutes"].alias("origin_delay"),
        F.explode(paired).alias("x"),
    )
    e, p = F.col("x")["e"], F.col("x")["p"]
    sched = zoneless(e["scheduledTime"])
    run_minutes = (epoch_seconds(sched) - epoch_seconds(zoneless(p["scheduledTime"]))) / 60.0
    return rows.filter(e["type"] == "ARRIVAL").select(
        "trainNumber",
        "departureDate",
        F.col("x")["position"].cast("int").alias("position"),
        e["stationShortCode"].alias("station"),
        e["differenceInMinutes"].cast("double").alias("delay"),
        F.coalesce(p["differenceInMinutes"], F.col("origin_delay"), F.lit(0)).cast("double").alias("previous_delay"),
        F.coalesce(F.col("origin_delay"), F.lit(0)).cast("double").alias("origin_delay_f"),
        F.coalesce(run_minutes, F.lit(0.0)).cast("double").alias("run_minutes"),
        F.coalesce(F.hour(sched), F.lit(12)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek(sched).cast("string"), F.lit("(none)")).alias("weekday_s"),
        F.coalesce(e["stationShortCode"], F.lit("(none)")).alias("station_s"),
        _as_text("trainCategory"),
    )


def predict_arrival_delay(current: DataFrame) -> DataFrame:
    """Fit on the measured arrivals of earlier days, predict every arrival's delay in minutes.

    The examples are checkpointed: fitting reads them once per vocabulary and
    once for the regression.
    """
    examples = _split(cut_lineage(arrival_examples(current)))
    features = VectorAssembler(
        inputCols=["previous_delay", "origin_delay_f", "run_minutes", "position_d", "hour", "station_v", "trainCategory_v", "weekday_v"],
        outputCol="features",
    )
    pipeline = Pipeline(
        stages=_categorical(["station", "trainCategory", "weekday"])
        + [features, LinearRegression(featuresCol="features", labelCol="delay", predictionCol="predicted_delay", regParam=0.01)]
    )
    examples = examples.withColumn("position_d", F.col("position").cast("double"))
    model = pipeline.fit(examples.filter((F.col("split") == "train") & F.col("delay").isNotNull()))
    return model.transform(examples).select(
        "trainNumber", "departureDate", "position", "station", F.col("delay").cast("long").alias("delay"), "predicted_delay", "split"
    )


def run_examples(current: DataFrame) -> DataFrame:
    """One row per run with its cancellation label and features."""
    ev = F.col("timeTableRows")
    first = zoneless(F.element_at(ev, 1)["scheduledTime"])
    has_events = ev.isNotNull() & (F.size(ev) > 0)
    return current.select(
        "trainNumber",
        "departureDate",
        "trainCategory",
        "cancelled",
        F.col("cancelled").cast("double").alias("label"),
        _as_text("trainCategory"),
        _as_text("trainType"),
        _as_text("timetableType"),
        _as_text("operatorShortCode"),
        F.dayofweek(F.to_date("departureDate")).cast("string").alias("weekday_s"),
        F.coalesce(F.when(has_events, F.hour(first)), F.lit(-1)).cast("double").alias("start_hour"),
        F.when(has_events, F.size(ev)).otherwise(F.lit(0)).cast("double").alias("events"),
    )


def cancellation_risk_model(current: DataFrame) -> DataFrame:
    """Fit on earlier days, score every run's probability of being cancelled."""
    examples = _split(cut_lineage(run_examples(current)))
    cats = ["trainCategory", "trainType", "timetableType", "operatorShortCode", "weekday"]
    features = VectorAssembler(inputCols=["start_hour", "events"] + [f"{c}_v" for c in cats], outputCol="features")
    pipeline = Pipeline(
        stages=_categorical(cats) + [features, LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)]
    )
    model = pipeline.fit(examples.filter(F.col("split") == "train"))
    return model.transform(examples).select(
        "trainNumber",
        "departureDate",
        "trainCategory",
        "cancelled",
        vector_to_array("probability")[1].alias("risk"),
        "split",
    )


def predict_arrival_delay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    current = current_runs(
        train_runs(spark, source_dir), ["trainCategory"], ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"]
    )
    return predict_arrival_delay(current)


def cancellation_risk_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    current = current_runs(
        train_runs(spark, source_dir),
        ["trainCategory", "trainType", "timetableType", "operatorShortCode", "cancelled"],
        ["scheduledTime"],
    )
    return cancellation_risk_model(current)
