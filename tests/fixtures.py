"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

import datetime as dt

from lampkit import schemas

D = dt.datetime


def lamp(i, on=False, motion=False, ldr=20.0, fault=None, ldr_raw=None):
    if fault is None:
        fault = bool(on and ldr > 50)
    return (i, float(ldr), ldr_raw if ldr_raw is not None else int(ldr * 1030 // 100), motion, on, fault, False)


def reading(id_, device, ts, ambient, lamps, created=None, gps=(10.5, 70.25), gps_valid=True):
    active = sum(1 for x in lamps if x[4]) if lamps is not None else None
    faulty = sum(1 for x in lamps if x[4] and x[5]) if lamps is not None else None
    lat, lon = gps if gps_valid else (None, None)
    return (id_, device, ts, float(ambient) if ambient is not None else None,
            int(ambient * 1030 // 100) if ambient is not None else None, lat, lon, gps_valid, lamps,
            ambient > 20 if ambient is not None else None, active, faulty, created or ts)


def golden_rows():
    """One controller, four lamps, seven readings; lamp 2 degrades (its LDR reads dark while lit)."""
    def lamps(motion, on, faulty=()):
        return [lamp(i, on=i in on, motion=i in motion, ldr=60.0 if i in faulty else (10.0 if i in on else 70.0))
                for i in range(1, 5)]
    return [
        reading(1, "dev-1", D(2023, 12, 31, 23), 80, lamps({1, 2, 3, 4}, {1, 2, 3, 4})),
        reading(2, "dev-1", D(2024, 1, 1, 20), 60, lamps({1, 2}, {1, 2})),
        reading(3, "dev-1", D(2024, 1, 1, 20, 40), 70, lamps({1, 2, 3}, {1, 2, 3}, {2})),
        reading(4, "dev-1", D(2024, 1, 1, 21), 80, lamps(set(), set())),
        reading(5, "dev-1", D(2024, 1, 1, 23), 90, lamps({1, 2, 3, 4}, {1, 2, 3, 4}, {2})),
        reading(6, "dev-1", D(2024, 1, 6, 12), 10, lamps({1}, set())),
        reading(7, "dev-1", D(2024, 1, 6, 22), 50, lamps({2}, {2}, {2})),
    ]


def readings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.READINGS)
