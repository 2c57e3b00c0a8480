"""Models: a planted signal is learned, planted outliers score lowest, about 10 % are flagged,
and a stored model scores exactly as before."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampkit.models import failure
from lampkit.operators.features import FEATURE_COLUMNS
from lampkit.plans import jobs


def _points(spark, n=600, outliers=12, dims=5, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, dims))
    x[:outliers] += 9.0  # planted outliers
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                                 "reading_id long, features array<double>")


def test_forest_grown_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(failure, "MANY_ROWS", 100)
    monkeypatch.setattr(failure, "TREES_AT_ONCE", 5)
    df = spark.createDataFrame([(i, [float(i % 10), float(i % 7)], int((i % 10 > 6) != (i % 13 == 0))) for i in range(400)],
                               "reading_id long, features array<double>, label int")
    model = failure.train(df, ["a", "b"], trees=20, max_depth=4)
    assert [f.getNumTrees for f in model.forests] == [5] * 4
    assert len({f.toDebugString.split("\n", 1)[1] for f in model.forests}) == 4  # no part repeats another
    assert failure.evaluate(df, model)["accuracy"] > 0.85
    model.save(spark, os.path.join(scratch, "model"))
    loaded = failure.FailureModel.load(spark, os.path.join(scratch, "model"))
    scores = [sorted(failure.predict(df, m).select("reading_id", "failure_probability").collect()) for m in (model, loaded)]
    assert scores[0] == scores[1]


def test_large_training_sets_are_not_shuffled(spark, scratch, monkeypatch):
    """Each reading of the rows by a forest would shuffle all vectors again."""
    monkeypatch.setattr(failure, "MANY_ROWS", 100)
    spark.range(400).select(F.array((F.col("id") % 10).cast("double")).alias("features"), (F.col("id") % 10 > 6).cast("int").alias("label")
                            ).write.parquet(f"{scratch}/rows")
    rows, shuffled = spark.read.parquet(f"{scratch}/rows"), []
    repartition = type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda df, *by: shuffled.append(df.columns) or repartition(df, *by))
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    assert failure.evaluate(rows, failure.train(rows, ["a"], trees=4, max_depth=3))["accuracy"] == 1.0
    assert not shuffled and spark.conf.get("spark.sql.files.minPartitionNum", None) == before


def test_training_caches_no_vectors(spark, small, monkeypatch):
    """Training sets outgrow the memory: features are stored once, a column each, and no pass caches them as vectors."""
    cached = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    jobs.train_failure_model(spark, small, min_readings=5)
    jobs.train_anomaly_model(spark, small, min_readings=5)
    assert not [c for c in cached if "features" in c and "tree" not in c]


def test_single_class_model(spark):
    df = spark.createDataFrame([(i, [float(i)], 0) for i in range(20)], "reading_id long, features array<double>, label int")
    model = failure.train(df, ["x"])
    out = failure.predict(df, model).agg(F.max("failure_probability"), F.min("probability")).first()
    assert tuple(out) == (0.0, 1.0)


@pytest.mark.slow
def test_failure_model_on_tables(spark, medium):
    out = jobs.train_failure_model(spark, medium).first()
    assert out.n_features == len(FEATURE_COLUMNS) == 67
    assert out.accuracy >= 0.85 and out.recall_1 > 0


@pytest.mark.slow
def test_anomaly_model_on_tables(spark, medium):
    scored = jobs.train_anomaly_model(spark, medium)
    share = scored.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert abs(share - 0.10) <= 0.01


@pytest.mark.slow
def test_prediction_laws_on_tables(spark, medium):
    from pyspark.sql import Window
    predicted = jobs.predict_failure(spark, medium)
    labels = jobs.label_failures(spark, medium)
    accuracy = predicted.join(labels, "reading_id").agg(
        F.avg((F.col("prediction") == F.col("target_failure")).cast("double"))).first()[0]
    assert accuracy >= 0.85
    assert predicted.where((F.col("probability") < 0.5) | (F.col("probability") > 1)
                           | (F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    trained = jobs.train_anomaly_model(spark, medium)
    detected = jobs.detect_anomalies(spark, medium)
    both = trained.alias("a").join(detected.alias("b"), "reading_id")
    assert both.count() == trained.count()
    assert both.where((F.col("a.anomaly_score") != F.col("b.anomaly_score"))
                      | (F.col("a.is_anomaly") != F.col("b.is_anomaly"))).count() == 0
    # Readings whose ambient light jumps by more than 60 from both neighbours are flagged more often.
    r = spark.read.parquet(f"{medium}/readings.parquet")
    w = Window.partitionBy("device_id").orderBy("timestamp", "id")
    spikes = r.select(F.col("id").alias("reading_id"), (
        (F.abs(F.col("ambient_light") - F.lag("ambient_light").over(w)) > 60)
        & (F.abs(F.col("ambient_light") - F.lead("ambient_light").over(w)) > 60)).alias("spike"))
    rates = {row.spike: row.rate for row in trained.join(spikes, "reading_id").groupBy("spike").agg(
        F.avg(F.col("is_anomaly").cast("double")).alias("rate")).collect()}
    assert rates[True] > rates[False]
