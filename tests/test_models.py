"""Learned models evaluated on held-out months."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from flightops.operators.materialize import Scratch
from flightops.plans import facts, models
from flightops.sources.files import read_table
from tests.conftest import folder


@pytest.fixture(scope="module")
def clean(spark):
    raw = read_table(spark, folder("sf0.01"), "flight_legs")
    return facts.clean_legs(raw, extra_columns=models.RAW_FEATURES).checkpoint()


def test_cancellation_risk_ranks_held_out_flights(clean):
    scores = models.cancellation_risk(clean).checkpoint()
    held_out = clean.where(F.col("scheduled_departure") >= F.lit(models.DEFAULT_CUTOFF))
    assert scores.count() == held_out.count()
    labelled = scores.join(held_out.select("leg_id", (F.col("status") == "CANCELLED").cast("double").alias("label")), "leg_id")
    assert labelled.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.65
    again = models.cancellation_risk(clean)
    diff = scores.join(again.withColumnRenamed("cancel_probability", "p2"), "leg_id").where(F.col("cancel_probability") != F.col("p2"))
    assert diff.count() == 0


def test_delay_prediction_beats_the_training_mean(clean):
    preds = models.delay_prediction(clean)
    cutoff = F.lit(models.DEFAULT_CUTOFF)
    observed = (F.col("status") == "FLOWN") & F.col("delay_minutes").isNotNull()
    mean = clean.where(observed & (F.col("scheduled_departure") < cutoff)).agg(F.avg("delay_minutes")).first()[0]
    test = clean.where(observed & (F.col("scheduled_departure") >= cutoff)).join(preds, "leg_id")
    errors = test.agg(
        F.avg((F.col("predicted_delay") - F.col("delay_minutes")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("delay_minutes")) ** 2).alias("baseline"),
    ).first()
    assert errors.model < errors.baseline


def test_statistics_too_large_to_broadcast_give_the_same_features_without_sorting(spark, clean, monkeypatch):
    rows = models.schedule_features(clean).withColumn("label", F.col("delay_minutes").cast("double")).where("label IS NOT NULL")

    def features(scratch):
        found, names = models.apply_encoding(models.learn_encoding(rows, "label", scratch), rows, out_of_fold=True)
        return found.select("leg_id", "recorded_at", *names)

    with Scratch(spark) as scratch:
        broadcast = features(scratch)
        monkeypatch.setattr(models, "STATS_BROADCAST_ROWS", 100)
        shuffled = features(scratch)
        limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            plan = shuffled._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        assert broadcast.exceptAll(shuffled).count() == 0 == shuffled.exceptAll(broadcast).count()
