"""Physical plans: filters reach the Parquet scan, columns are pruned, per-device windows share
one shuffle, and no Python runs outside the model and stream code."""

from __future__ import annotations

import re

from lampkit.operators.features import build_features
from lampkit.operators.readings import latest_readings
from lampkit.plans import jobs

from .fixtures import golden_rows, reading, readings_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_energy_summary_plan(spark, small):
    plan = _plan(jobs.energy_summary(spark, small))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    scanned = {c.split("#")[0] for c in re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1).split(",")}
    assert scanned == {"id", "device_id", "timestamp", "active_lights_count"}
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_feature_windows_share_one_shuffle(spark, small):
    plan = _plan(jobs.build_features(spark, small))
    assert plan.count("Exchange hashpartitioning(device_id") == 1
    assert "PythonUDF" not in plan


def test_feature_columns_fit_the_compiler(spark, capsys):
    """The JVM runs methods above 8,000 bytes interpreted, also those that Spark writes for a wide projection."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after it has run
    try:
        build_features(readings_df(spark, golden_rows())).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_latest_readings_aggregates_partially(spark, small):
    plan = _plan(jobs.latest_readings(spark, small))
    assert "Window" not in plan
    # One partial row per device and input partition crosses the shuffle, however hot the device.
    assert "partial_max_by" in plan


def test_newest_readings_are_picked_before_they_are_sorted(spark):
    """Only the readings of each device's newest time, found without the lamps, reach the sort of whole readings."""
    rows = readings_df(spark, [*golden_rows(), reading(8, "dev-2", None, 10, None), reading(9, "dev-2", None, 20, None)])
    newest = latest_readings(rows)
    plan = _plan(newest)
    assert plan.rindex("SortAggregate") < plan.index("BroadcastHashJoin")
    assert {(r.device_id, r.id) for r in newest.collect()} == {("dev-1", 7), ("dev-2", 9)}
