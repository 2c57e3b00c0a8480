"""Queries without an exact SQL statement: approximate counts and quantiles within their error
bounds, and the combined report agreeing with the reports it is built from."""

from __future__ import annotations

from lampkit.plans import jobs

from .oracle import duck


def test_approx_devices_within_five_percent(spark, medium):
    got = {r.date: (r.readings, r.devices_estimate) for r in jobs.approx_reporting_devices_by_day(spark, medium).collect()}
    exact = {d: (n, k) for d, n, k in duck(medium).execute(
        'SELECT CAST("timestamp" AS DATE), count(*), count(DISTINCT device_id) FROM readings GROUP BY 1').fetchall()}
    assert got.keys() == exact.keys()
    for d, (n, k) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - k) <= 0.05 * k


def test_ambient_quantiles_rank_error(spark, medium):
    con = duck(medium)
    for r in jobs.ambient_quantiles_by_hour(spark, medium).collect():
        values = [v for (v,) in con.execute(
            'SELECT ambient_light FROM readings WHERE ambient_light IS NOT NULL AND hour("timestamp") = ?',
            [r.hour]).fetchall()]
        assert r.readings == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * len(values) and at_most >= (q - 0.01) * len(values)


def test_device_report_agrees_with_sections(spark, medium):
    report = {r.device_id: r for r in jobs.device_report(spark, medium).collect()}
    devices = {r.id for r in jobs.device_lookup(spark, medium).collect()}
    assert set(report) == devices
    traffic = {r.device_id: r for r in jobs.traffic_summary(spark, medium, days=30).collect()}
    energy = {r.device_id: r for r in jobs.energy_summary(spark, medium, days=30).collect()}
    savings = {r.device_id: r for r in jobs.savings_estimate(spark, medium, days=30).collect()}
    faults = {r.device_id: r for r in jobs.fault_uptime(spark, medium).collect()}
    hourly = {}
    for r in jobs.traffic_by_hour(spark, medium, days=30).collect():
        hourly.setdefault(r.device_id, {})[r.hour] = r.detections
    for dev, r in report.items():
        assert r.report_period_days == 30
        t = traffic.get(dev)
        assert (r.peak_hour, r.total_detections) == ((t.peak_hour, t.total_detections) if t else (None, None))
        e = energy.get(dev)
        assert r.total_energy_kwh == (e.total_energy_kwh if e else None)
        s = savings.get(dev)
        assert r.estimated_daily_savings == (s.estimated_daily_savings if s else None)
        assert dict(r.hourly_detections) == hourly.get(dev, {})
        assert (r.fault_count, r.uptime_percent) == (faults[dev].fault_count, faults[dev].uptime_percent)
