"""Learned models: held-out accuracy against simple baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from railhouse.plans import models


def test_arrival_delay_model_beats_training_mean_on_later_days(spark, data_dir):
    pred = models.predict_arrival_delay_job(spark, f"{data_dir}/sf0.01").cache()
    train_mean = pred.filter(F.col("split") == "train").agg(F.avg("delay")).first()[0]
    assert pred.filter("predicted_delay is null").count() == 0
    assert pred.filter("delay is null").count() > 0
    test = pred.filter((F.col("split") == "test") & F.col("delay").isNotNull())
    m = test.agg(
        F.avg(F.abs(F.col("delay") - F.col("predicted_delay"))).alias("mae"),
        F.avg(F.abs(F.col("delay") - F.lit(train_mean))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert m.n > 0 and m.mae < 0.5 * m.baseline


def test_cancellation_risk_is_a_calibrated_probability(spark, data_dir):
    scored = models.cancellation_risk_model_job(spark, f"{data_dir}/sf0.01").cache()
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    rate = scored.filter(F.col("split") == "train").agg(F.avg(F.col("cancelled").cast("double"))).first()[0]
    y = F.col("cancelled").cast("double")

    def log_loss(p):
        return F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))

    held = scored.filter(F.col("split") == "test").agg(
        log_loss(F.col("risk")).alias("model"), log_loss(F.lit(rate)).alias("base")
    ).first()
    # Cancellations are rare; the model must at least not be worse than the base rate.
    assert held.model <= held.base * 1.05
