"""Inputs that ordinary telemetry seldom has: unusual JSON, stuck clocks, repeated times, padded ids."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lampkit import schemas
from lampkit.operators import energy, features
from lampkit.operators.sequence import SEG, DeviceSequence
from lampkit.sources.tables import read_table

AS_OF = dt.datetime(2025, 5, 31)
#: A made-up message of a controller without lamps.
MESSAGE = {"timestamp": 3_600_000, "time_string": "1:00:00", "ambient_light": 5.0, "ambient_light_raw": 50, "gps": {"valid": False},
           "lights": [], "system": {"is_dark": True, "active_lights": 0, "faulty_lights": 0}}
GOOD = json.dumps(MESSAGE)
RAW = "msg_id long, device_id string, received_at timestamp_ntz, payload string"


def raw(spark, payloads):
    return spark.createDataFrame([(i, "d", AS_OF, p) for i, p in enumerate(payloads)], RAW)


def readings(spark, rows):
    """Rows of (id, device_id, timestamp, active_lights_count); all other columns are null."""
    df = spark.createDataFrame(rows, "id long, device_id string, timestamp timestamp_ntz, active_lights_count int")
    return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.READINGS.fields])


@pytest.mark.parametrize("clock", ["stuck", "mixed"])
def test_segments_hold_their_share_whatever_the_clock(spark, clock):
    start = dt.datetime(1970, 1, 1)
    rows = [(i, "hot", AS_OF if clock == "stuck" else (start if i % 20 == 0 else AS_OF) + dt.timedelta(seconds=i), i) for i in range(2000)]
    seq = DeviceSequence(readings(spark, rows), before=1, segment_rows=100)
    framed = seq.framed().where("_seq_kind = 2")
    assert framed.groupBy(SEG).count().agg(F.max("count")).first()[0] <= 200
    before = seq.apply(lambda w: {"before": F.lag("id").over(w)}).collect()
    order = [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]
    assert {r.id: r.before for r in before} == dict(zip(order, [None, *order]))


def test_lit_hour_without_duration_is_zero(spark):
    at = dt.datetime(2025, 5, 30, 20, 59, 59)
    rows = [(1, "d", at, 0), (2, "d", at + dt.timedelta(hours=0), 2)]
    assert [(r.hour, r.energy_kwh) for r in energy.energy_by_hour(readings(spark, rows), AS_OF).collect()] == [(20, 0.0)]


def test_training_and_scoring_see_the_same_features(spark, small):
    rows = read_table(spark, small, "readings")
    scored = {r.reading_id: r.features for r in features.feature_matrix(rows).collect()}
    trained = features.training_matrix(rows, AS_OF, days=10, min_readings=5).collect()
    assert trained and all(scored[r.reading_id] == r.features for r in trained)


def test_only_complete_feature_rows(spark, small):
    rows = features.build_features(read_table(spark, small, "readings"))
    strict = features.build_features(read_table(spark, small, "readings"), strict_dropna=True)
    ratios = {f"{c}_pct_change": f"{c}_diff" for c in features.SIGNALS}

    def complete(r):
        return all(r[c] is not None or (c in ratios and r[ratios[c]] not in (None, 0)) for c in rows.columns)

    kept = {r.id for r in strict.select("id").collect()}
    assert kept and kept == {r.id for r in rows.collect() if complete(r)}
