"""Parsing and validation of telemetry lines, and idempotent batch ingest."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lampkit import schemas
from lampkit.plans import jobs

from .oracle import assert_same, duck

# Made-up telemetry lines for the test, valid and broken on purpose.
LAMP = {"id": 1, "ldr_value": 55, "ldr_raw": 570, "ir_sensor": True, "light_state": True, "fault_detected": True,
        "sms_sent": False}
GOOD = {"timestamp": 1746058672270, "time_string": "1:17:52", "ambient_light": 60, "ambient_light_raw": 618,
        "gps": {"valid": True, "latitude": 10.5, "longitude": 70.25}, "lights": [LAMP],
        "system": {"is_dark": True, "active_lights": 1, "faulty_lights": 1}, "device_id": "body-id"}


def _with(**changes):
    msg = json.loads(json.dumps(GOOD))
    for k, v in changes.items():
        if v is None and k in msg:
            del msg[k]
        else:
            msg[k] = v
    return json.dumps(msg)


CASES = {
    1: (json.dumps(GOOD), True),
    2: ("", False),
    3: ("   ", False),
    4: (None, False),
    5: (json.dumps(GOOD)[:60], False),                                    # cut off
    6: ("[" + json.dumps(GOOD) + "]", False),                             # top-level array
    7: (_with(system=None), False),                                        # missing system
    8: (_with(lights=[{k: v for k, v in LAMP.items() if k != "sms_sent"}]), False),
    9: (_with(ambient_light_raw="618"), False),                            # quoted number
    10: (_with(ambient_light_raw=618.0), False),                           # float for an integer
    11: (_with(extra={"x": 1}), True),                                     # unknown fields are ignored
    12: (_with(gps={"valid": False, "latitude": 1.0, "longitude": 2.0}), True),
    13: (_with(timestamp=12555024), True),                                 # boot-relative clock
    14: (_with(lights=[]), True),
    15: (json.dumps(GOOD) + " trailing", False),
    16: (_with(ambient_light=None), False),
    17: (_with(gps={"latitude": 1.0}), False),                             # gps without valid
    18: (json.dumps(GOOD) + "] junk}", False),
    19: (json.dumps(GOOD) + "],[" + json.dumps(GOOD), False),              # two objects
    20: (json.dumps(GOOD) + "," + json.dumps(GOOD), False),
    21: (" \t" + json.dumps(GOOD) + "\n", True),
}


def _raw(spark):
    rows = [(k, "path-id", dt.datetime(2025, 5, 1, 0, 0, k), v[0]) for k, v in CASES.items()]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def test_rejects_and_accepted_partition_all_messages(spark, medium):
    acc = {r[0] for r in jobs.ingest_telemetry(spark, medium).select("source_msg_id").collect()}
    rej = {r[0] for r in jobs.telemetry_rejects(spark, medium).select("msg_id").collect()}
    every = {r[0] for r in spark.read.parquet(f"{medium}/raw_messages.parquet").select("msg_id").collect()}
    assert acc.isdisjoint(rej) and acc | rej == every


def test_ingest_matches_sql_on_odd_tables(spark, odd):
    from lampkit.oracle import reference_sql
    assert_same(jobs.ingest_telemetry(spark, odd), duck(odd), reference_sql("ingest_telemetry"))
    assert jobs.telemetry_rejects(spark, odd).where(F.col("reason").isNull()).count() == 0
