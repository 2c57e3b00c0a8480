"""A worked example: every figure below was computed by hand from the formulas."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lampkit import schemas
from lampkit.operators import devices, energy, features, notifications, traffic

from .fixtures import golden_rows, readings_df

AS_OF = dt.datetime(2024, 1, 8)


@pytest.fixture(scope="module")
def golden(spark):
    return readings_df(spark, golden_rows())


def test_energy(golden):
    row = energy.energy_summary(golden, AS_OF, 7).first()
    assert (row.total_energy_kwh, row.total_cost, row.average_daily_energy, row.average_daily_cost,
            row.estimated_monthly_cost) == (1.01, 0.12, 0.14, 0.02, 0.52)
    hours = {r.hour: r.energy_kwh for r in energy.energy_by_hour(golden, AS_OF, 7).collect()}
    assert hours == {20: 0.11, 22: 0.5, 23: 0.4}
    intervals = {r.reading_id: round(r.energy_kwh, 6) for r in energy.energy_intervals(golden, AS_OF, 7).collect()}
    assert intervals == {2: 0.01, 3: 0.1, 5: 0.4, 7: 0.5}


def test_traffic(golden):
    hours = {r.hour: r.detections for r in traffic.traffic_by_hour(golden, AS_OF, 7).collect()}
    assert hours == {12: 1, 20: 5, 21: 0, 22: 1, 23: 4}
    days = {r.weekday: r.detections for r in traffic.traffic_by_weekday(golden, AS_OF, 7).collect()}
    assert days == {0: 9, 5: 2}
    s = traffic.traffic_summary(golden, AS_OF, 7).first()
    assert (s.peak_hour, s.total_detections) == (20, 11)
    assert s.average_activity == pytest.approx(11 / 24)


def test_optimisation(golden):
    assert [r.hour for r in traffic.low_traffic_hours(golden, AS_OF, 7).collect()] == [21]
    sugg = traffic.energy_suggestions(golden, AS_OF, 7).orderBy("seq").collect()
    assert [(r.seq, r.type, r.description) for r in sugg] == [
        (1, "dimming", "Reduce brightness during low-traffic hours: [21]"),
        (2, "adaptive_timing", "Optimize activation timing based on peak hour (20:00)")]
    s = traffic.savings_estimate(golden, AS_OF, 7).first()
    assert (s.current_daily_cost, s.estimated_daily_savings, s.estimated_monthly_savings) == (0.02, 0.01, 0.18)


def test_notifications(golden):
    got = notifications.fault_notifications(golden).orderBy("reading_id").collect()
    assert [(r.reading_id, r.light_id) for r in got] == [(3, 2), (7, 2)]
    text = notifications.notification_text(notifications.fault_notifications(golden)).first().message
    assert text == "Fault detected in light: 2 Location: https://maps.google.com/?q=10.500000,70.250000"


def test_sequence_features(golden):
    feats = {r.id: r for r in features.build_features(golden, target="failure").collect()}
    r7 = feats[7]
    assert r7.time_since_start == pytest.approx(143)
    assert r7.ambient_light_rolling_mean == pytest.approx(62.857143, abs=1e-6)
    assert r7.ambient_light_rolling_std == pytest.approx(26.903708, abs=1e-6)
    assert (r7.ambient_light_diff, r7.ambient_light_pct_change) == (40.0, 4.0)
    assert (r7.ambient_light_lag_3, r7.ambient_light_lag_6) == (80.0, 80.0)
    assert [feats[i].target_failure for i in range(1, 8)] == [1, 1, 0, 1, 0, 0, 0]
    labels = features.label_anomalies(golden).agg(F.sum("target_anomaly")).first()[0]
    assert labels == 0
    assert [r.reading_id for r in features.feature_matrix(golden).collect()] == [7]


def test_device_statistics(spark, golden):
    registry = spark.createDataFrame([("dev-1", None, None, None, None, "active", None, None, None),
                                      ("silent", None, None, None, None, "active", None, None, None)], schemas.DEVICES)
    stats = {r.device_id: r for r in devices.device_statistics(registry, golden, AS_OF, 168).collect()}
    s = stats["dev-1"]
    assert (s.total_readings, s.avg_ambient_light, s.max_faulty_lights) == (6, 60.0, 1)
    assert s.avg_active_lights == pytest.approx(10 / 6)
    q = stats["silent"]
    assert (q.total_readings, q.avg_ambient_light, q.max_faulty_lights, q.avg_active_lights) == (0, 0.0, 0, 0.0)
