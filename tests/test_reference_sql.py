"""Every query with reference SQL returns what the SQL returns, on the small table set and on
the table set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from lampkit.oracle import all_reference_sql
from lampkit.plans import jobs

from .oracle import assert_same, duck

SQL = all_reference_sql()
#: Queries that train models before answering are covered in test_models.py.
SLOW = {"train_failure_model", "train_anomaly_model", "predict_failure", "detect_anomalies", "score_readings",
        "scoring_stream"}
NAMES = sorted(n for n in SQL if n not in SLOW)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), duck(small), SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), SQL[name])


def test_every_sql_names_a_job():
    assert all(hasattr(jobs, n) for n in SQL)


def test_ansi_off_does_not_matter(spark, small):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for name in ["count_lamps", "daily_fleet_health", "lamp_fault_rate_by_location", "change_features",
                     "energy_suggestions"]:
            assert_same(getattr(jobs, name)(spark, small), duck(small), SQL[name])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
