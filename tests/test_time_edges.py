"""Time boundaries: inclusive trailing cut-off, no upper bound, night hours, equal timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lampkit.operators import devices, energy, features, readings

from .fixtures import lamp, reading, readings_df

AS_OF = dt.datetime(2025, 5, 31)


def test_trailing_window_bounds(spark):
    lit = [lamp(1, on=True, motion=True)]
    rows = [reading(1, "d", AS_OF - dt.timedelta(days=7, microseconds=1), 60, lit),   # just outside
            reading(2, "d", AS_OF - dt.timedelta(days=7), 60, lit),                     # on the cut-off
            reading(3, "d", AS_OF + dt.timedelta(days=2), 60, lit)]                     # after as_of
    df = readings_df(spark, rows)
    ids = [r.reading_id for r in energy.energy_intervals(df, AS_OF, 7).orderBy("reading_id").collect()]
    assert ids == [2, 3]
    first = energy.energy_intervals(df, AS_OF, 7).where("reading_id = 2").first()
    assert first.hours == 0.1
    ranged = readings.filter_readings(df, start=AS_OF - dt.timedelta(days=7), end=AS_OF)
    assert [r.id for r in ranged.collect()] == [2]


def test_night_hours_and_weekdays(spark):
    times = [dt.datetime(2025, 5, 5, 6, 59), dt.datetime(2025, 5, 5, 7, 0), dt.datetime(2025, 5, 5, 19, 59),
             dt.datetime(2025, 5, 11, 20, 0)]
    df = readings_df(spark, [reading(i, "d", t, 50, []) for i, t in enumerate(times)])
    cal = df.select("id", *features.calendar_columns()).orderBy("id").collect()
    assert [(r.hour, r.day_of_week, r.is_weekend, r.is_night) for r in cal] == [
        (6, 0, 0, 1), (7, 0, 0, 0), (19, 0, 0, 0), (20, 6, 1, 1)]


def test_equal_timestamps_break_ties_on_id(spark):
    t = dt.datetime(2025, 5, 30, 12)
    df = readings_df(spark, [reading(5, "d", t, 30, []), reading(9, "d", t, 40, []), reading(7, "d", t, 50, [])])
    assert readings.latest_readings(df).first().id == 9
    intervals = {r.id: r.micros for r in energy.interval_rows(df).collect()}
    assert intervals == {5: energy.FIRST_INTERVAL_MICROS, 7: 0, 9: 0}
    lags = {r.reading_id: r.ambient_light_lag_1 for r in features.sequence_features(df, "lag").collect()}
    assert lags == {5: None, 7: 30.0, 9: 50.0}


def test_stale_devices_bounds(spark):
    from lampkit import schemas
    registry = spark.createDataFrame([(d, None, None, None, None, "active", None, None, None) for d in ("a", "b", "c")],
                                     schemas.DEVICES)
    df = readings_df(spark, [reading(1, "a", AS_OF - dt.timedelta(hours=2), 50, []),
                             reading(2, "b", AS_OF - dt.timedelta(hours=2, seconds=1), 50, []),
                             reading(3, "c", AS_OF + dt.timedelta(hours=1), 50, [])])
    out = {r.device_id: r.hours_silent for r in devices.stale_devices(registry, df, AS_OF, 2).collect()}
    assert set(out) == {"b", "c"} and out["c"] is None
    assert abs(out["b"] - (2 + 1 / 3600)) < 1e-9
    assert df.where(F.col("device_id") == "a").count() == 1
