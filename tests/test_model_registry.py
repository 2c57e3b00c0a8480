"""Model versions: retraining keeps the better one, and scoring uses the version in service."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from lampkit.models.registry import ModelRegistry
from lampkit.plans import jobs


def _save(text):
    return lambda spark, path: spark.createDataFrame([(text,)], "t string").write.text(path)


def test_service_record(spark, scratch):
    registry = ModelRegistry(spark, scratch, "failure")
    assert registry.in_service() is None
    may, june = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1)
    first, second = registry.save(_save("a"), may, 10), registry.save(_save("b"), june, 20)
    assert registry.in_service() is None
    registry.put_in_service(first)
    registry.put_in_service(second)
    assert registry.in_service().path == second and registry.in_service(may).path == first
    assert registry.in_service(may - dt.timedelta(days=1)) is None
    assert os.path.isdir(first) and ModelRegistry(spark, scratch, "failure").in_service().train_rows == 20


@pytest.mark.slow
def test_retraining_and_scoring(spark, medium):
    first, again = ({r.model: r for r in jobs.retrain_failure_model(spark, medium).collect()} for _ in range(2))
    assert first == again  # the second run judges the same two models
    assert first["candidate"].train_rows > first["current"].train_rows > 0
    assert sum(r.in_service for r in first.values()) == 1 and first["candidate"].accuracy >= 0.85 and first["candidate"].recall_1 > 0
    better = first["candidate"].f1_1 > first["current"].f1_1
    assert first["candidate"].in_service == better
    registry = jobs._registry(spark, medium, "failure")
    versions = len(registry.entries())
    assert jobs.predict_failure(spark, medium).limit(1).count() == 1
    assert len(registry.entries()) == versions  # scoring has trained nothing
