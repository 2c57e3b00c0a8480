"""Sensor and switching rules at their boundaries, and odd lamp lists."""

from __future__ import annotations

import datetime as dt

from lampkit.operators import lamps, readings

from .fixtures import lamp, reading, readings_df

T = dt.datetime(2025, 5, 1, 12)


def test_scaling_boundaries(spark):
    rows = [reading(1, "d", T, 0, [lamp(1, ldr=0.0, ldr_raw=0)]),
            reading(2, "d", T, 99, [lamp(1, ldr=99.0, ldr_raw=1023)]),
            reading(3, "d", T, 99, [lamp(1, ldr=100.0, ldr_raw=1030)])]
    df = readings_df(spark, rows)
    out = {r.reading_id: r for r in lamps.scale_ldr(df).collect()}
    assert out[1].ldr_scaled == [0] and out[2].ldr_scaled == [99] and out[3].ldr_scaled == [100]
    assert out[2].ambient_scaled == 1019 * 100 // 1030  # the fixture stores raw 1019 for ambient 99


def test_switching_and_fault_rules_at_thresholds(spark):
    lights = [lamp(1, on=True, motion=True, ldr=50.0), lamp(2, on=True, motion=True, ldr=51.0),
              lamp(3, on=False, motion=True, ldr=51.0), lamp(4, on=True, motion=False, ldr=10.0)]
    df = readings_df(spark, [reading(1, "d", T, 20, lights), reading(2, "d", T, 21, lights)])
    faults = {(r.reading_id, r.light_id): r.fault for r in lamps.detect_lamp_faults(df).collect()}
    assert faults[(1, 1)] is False and faults[(1, 2)] is True and faults[(1, 3)] is False
    state = {(r.reading_id, r.light_id): (r.is_dark, r.expected_on, r.matches)
             for r in lamps.expected_lamp_state(df).collect()}
    assert state[(1, 1)] == (False, False, False)      # ambient 20 is not dark, yet the lamp is on
    assert state[(2, 1)] == (True, True, True)
    assert state[(2, 4)] == (True, False, False)       # on without motion


def test_odd_lamp_lists(spark):
    rows = [reading(1, "d", T, 60, None), reading(2, "d", T, 60, []),
            reading(3, "d", T, 60, [lamp(4, on=True), lamp(0, on=True), lamp(5), lamp(4, ldr=77.0)])]
    df = readings_df(spark, rows)
    counts = {r.reading_id: (r.lamps_on, r.lamps_faulty) for r in lamps.count_lamps(df).collect()}
    assert counts == {1: (None, None), 2: (0, 0), 3: (2, 0)}
    wide = {r.id: r for r in readings.widen_lamps(df).collect()}
    assert wide[3].light_4_ldr == 77.0 and wide[3].light_4_state == 0 and wide[3].light_1_ldr is None
    assert wide[1].light_1_state is None and wide[2].light_4_fault is None
    exploded = readings.explode_lamps(df).collect()
    assert sorted((r.reading_id, r.position, r.light_id) for r in exploded) == [(3, 1, 4), (3, 2, 0), (3, 3, 5), (3, 4, 4)]
