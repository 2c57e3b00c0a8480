"""Maintenance reports on hand-made readings, and with busy lamps split into row ranges."""

from __future__ import annotations

import datetime as dt

import pytest

from lampkit import schemas
from lampkit.operators import energy, maintenance
from lampkit.sources.tables import read_table

from .fixtures import D, lamp, reading, readings_df

AS_OF = D(2025, 5, 31)


def lit(ldr, fault=False, light_id=1):
    return lamp(light_id, on=True, ldr=ldr, fault=fault)


def at(hour, *lamps, device="d", id_=None):
    return reading(id_ or hour + 1, device, D(2025, 5, 1) + dt.timedelta(hours=hour), 80, list(lamps))


def alerts_df(spark, rows):
    """Made-up fault alerts: (id, light_id, status, created_at, resolved_at)."""
    return spark.createDataFrame([(i, "d", "fault", "high", "Fault detected", n, None, None, status, created, resolved)
                                  for i, n, status, created, resolved in rows], schemas.ALERTS)


def test_drift_before_each_fault(spark):
    rows = [at(0, lit(10.0)), at(1, lit(12.0)), at(2, lamp(1, on=False, ldr=90.0)), at(3, lit(14.0)), at(4, lit(60.0, True)), at(5, lit(61.0, True)),
            at(6, lit(20.0)), at(7, lit(60.0, True)), at(8, lit(1.0), lit(60.0, True)), at(9, lit(60.0, True), lit(5.0)), at(10, lit(7.0, True))]
    found = {r.reading_id: (r.run_up, r.slope) for r in maintenance.lamp_sensor_drift(readings_df(spark, rows)).collect()}
    assert found == {5: (3, pytest.approx(2.0)), 8: (1, None), 11: (1, None)}
    short = maintenance.lamp_sensor_drift(readings_df(spark, rows), window=2).collect()
    assert {r.reading_id: r.run_up for r in short} == {5: 2, 8: 1, 11: 1}


def test_repairs_that_held_and_failed(spark):
    rows = [at(0, lit(60.0, True)), at(2, lit(10.0)), at(3, lit(10.0)), at(4, lit(60.0, True)), at(4, lit(10.0), id_=50), at(5, lit(10.0))]
    start = D(2025, 5, 1)
    alerts = alerts_df(spark, [(1, 1, "resolved", start, D(2025, 5, 1, 1)), (2, 1, "resolved", start, D(2025, 5, 1, 4)),
                               (3, 2, "resolved", start, D(2025, 5, 1, 1)), (4, 1, "open", start, None), (5, 1, "resolved", start, D(2025, 5, 1, 2))])
    found = {r.alert_id: (r.next_fault_at, r.hours_held, r.healthy_checks) for r in maintenance.repair_outcomes(alerts, readings_df(spark, rows), AS_OF).collect()}
    again = D(2025, 5, 1, 4)
    assert found == {1: (again, 3.0, 2), 2: (None, None, 1), 3: (None, None, 0), 5: (again, 2.0, 1)}


def test_worklist(spark):
    rows = [at(0, lit(60.0, True), lit(60.0, True, 2), lit(10.0, light_id=3)), at(1, lit(10.0), lit(60.0, True, 2)), at(2, lit(60.0, True)), at(3, lit(60.0, True))]
    alerts = alerts_df(spark, [(1, 3, None, D(2025, 5, 1), None), (2, 3, "acknowledged", D(2025, 4, 1), None), (3, 4, "open", D(2025, 5, 2), None),
                               (4, 1, "resolved", D(2025, 5, 1), D(2025, 5, 2))])
    found = {r.light_id: (r.faulty_now, r.faulty_since, r.open_alerts, r.oldest_alert_at) for r in maintenance.maintenance_worklist(
        readings_df(spark, rows), alerts, spark.createDataFrame([], schemas.DEVICES), AS_OF).collect()}
    assert found == {1: (True, D(2025, 5, 1, 2), 0, None), 2: (True, D(2025, 5, 1), 0, None), 3: (False, None, 2, D(2025, 4, 1)), 4: (None, None, 1, D(2025, 5, 2))}


def test_duty_cycle_across_midnight(spark):
    rows = [at(22, lit(10.0)), at(26, lit(10.0)), at(26, lit(10.0), id_=99), at(100, lamp(1, on=False)), at(101, lit(10.0))]
    found = {r.date.day: (r.lit_hours, r.dark_hours, r.daylight_lit_hours) for r in energy.controller_duty_cycle(readings_df(spark, rows)).collect()}
    # From 2 o'clock on the 2nd to 4 o'clock on the 5th the lamp counts as off; the days between have no reading.
    assert found == {1: (2.0, 2.0, 0.0), 2: (2.0, 24.0, 0.0), 5: (1.0, 5.0, 0.0)}


def test_busy_lamps_in_row_ranges(spark, small):
    readings, alerts = read_table(spark, small, "readings"), read_table(spark, small, "alerts")
    for run in (lambda n: maintenance.lamp_sensor_drift(readings, segment_rows=n), lambda n: maintenance.repair_outcomes(alerts, readings, AS_OF, segment_rows=n),
                lambda n: energy.controller_duty_cycle(readings, segment_rows=n)):
        whole, cut = (sorted(map(str, run(n).collect())) for n in (None, 40))
        assert whole == cut
