"""Streams over several micro-batches, with a stop and restart from the checkpoint, end where
their batch statements end."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lampkit import schemas
from lampkit.operators.features import FEATURE_COLUMNS, feature_matrix
from lampkit.oracle import reference_sql
from lampkit.plans import jobs
from lampkit.streaming import fleet_view
from lampkit.sources.tables import read_table

from .oracle import assert_same, duck


def _land(src: str, landing: str, key: str, parts: int, upto: int) -> None:
    """Copy the first ``upto`` of ``parts`` key-ordered slices of a table into a landing folder."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    os.makedirs(landing, exist_ok=True)
    for i in range(upto):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)


def _land_by_time(src: str, landing: str, column: str, cuts: list, upto: int) -> None:
    """Land the rows of a table whose ``column`` falls in the first ``upto`` time slices."""
    table = pq.read_table(src)
    os.makedirs(landing, exist_ok=True)
    bounds = [None, *cuts, None]
    for i in range(upto):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        if os.path.exists(path):
            continue
        mask = pc.is_valid(table[column])
        if bounds[i] is not None:
            mask = pc.and_(mask, pc.greater_equal(table[column], bounds[i]))
        if bounds[i + 1] is not None:
            mask = pc.and_(mask, pc.less(table[column], bounds[i + 1]))
        pq.write_table(table.filter(mask), path)


def test_fleet_view_restart(spark, small, scratch):
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    # Land in reverse order so late rows with older timestamps arrive after newer ones.
    table = pq.read_table(os.path.join(small, "readings.parquet"))
    table = table.take(pc.sort_indices(pc.multiply(table["id"], -1)))
    os.makedirs(landing)
    devices, as_of, part = read_table(spark, small, "devices"), dt.datetime(2025, 5, 31), table.num_rows // 5
    for i in range(5):
        pq.write_table(table.slice(i * part, part if i < 4 else None), os.path.join(landing, f"part-{i}.parquet"))
        if i in (1, 4):
            view = fleet_view.run_fleet_view(spark, landing, out, ck, 1, devices, as_of, compact_every=2)
    assert_same(view, duck(small), reference_sql("live_fleet_view"))
    assert_same(spark.read.parquet(f"{out}/statistics/batch_id=4"), duck(small), reference_sql("device_statistics"))
    assert_same(spark.read.parquet(f"{out}/chart/batch_id=4"), duck(small), reference_sql("chart_series"))
    # A micro-batch that is written twice counts once.
    log = fleet_view.BatchLog(spark, f"{scratch}/log", ["device_id", "hour"], fleet_view._merged)
    rows = fleet_view.hourly_sums(read_table(spark, small, "readings").withColumnRenamed("id", "reading_id"))
    log.add(rows, 0)
    log.add(rows, 0)
    assert log.rows().agg({"n": "sum"}).first()[0] == table.num_rows


def test_readings_schema_matches_files(small):
    names = [f.name for f in pq.read_schema(os.path.join(small, "readings.parquet"))]
    assert names == schemas.READINGS.fieldNames()


def test_fleet_view_keeps_no_lamps_in_memory(spark, small, monkeypatch):
    kept, frame = [], type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    jobs.live_fleet_view(spark, small)
    assert kept and not [c for c in kept if "lights" in c]
