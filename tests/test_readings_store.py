"""The readings store: each reading once and under the right date, whatever the order and number of runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lampkit.operators import energy
from lampkit.oracle import reference_sql
from lampkit.plans import jobs
from lampkit.sources import readings_store
from lampkit.sources.tables import read_table

from .fixtures import D, golden_rows, lamp, reading, readings_df
from .oracle import assert_same, duck

AS_OF = dt.datetime(2025, 5, 31)


def test_batches_reruns_and_late_rows(spark, odd, scratch):
    readings, path = read_table(spark, odd, "readings"), f"{scratch}/store"
    for part in (2, 0, 1, 0):
        readings_store.add_readings(readings.where(F.pmod(F.hash("id"), F.lit(3)) == part), path)
    files = {r[0] for r in readings_store.read_store(spark, path).select(F.input_file_name()).distinct().collect()}
    store = readings_store.add_readings(readings, path)
    assert_same(store, duck(odd), reference_sql("build_readings_store"))
    assert files == {r[0] for r in store.select(F.input_file_name()).distinct().collect()}  # the last run wrote nothing


def test_wrong_clocks(spark, scratch):
    lamps = [lamp(1, on=True)]
    rows = [reading(1, "boot", D(1970, 1, 1, 3), 80, lamps, created=D(2025, 5, 30, 1)),
            reading(2, "ahead", D(2026, 1, 1), 80, lamps, created=D(2025, 5, 30, 2)),
            reading(3, "late", D(2025, 5, 28, 23), 80, lamps, created=D(2025, 5, 30, 3)),
            reading(4, "a day ahead", D(2025, 5, 31, 4), 80, lamps, created=D(2025, 5, 30, 4)),
            reading(5, "unknown", D(1970, 1, 1, 3), 80, lamps)[:-1] + (None,)]
    store = readings_store.add_readings(readings_df(spark, rows + rows[:1]), f"{scratch}/readings.parquet")
    filed = {r.id: (r.event_time, r.date.isoformat()) for r in store.collect()}
    assert filed == {1: (D(2025, 5, 30, 1), "2025-05-30"), 2: (D(2025, 5, 30, 2), "2025-05-30"), 3: (D(2025, 5, 28, 23), "2025-05-28"),
                     4: (D(2025, 5, 31, 4), "2025-05-31"), 5: (D(1970, 1, 1, 3), "1970-01-01")}
    report = {r.device_id for r in jobs.energy_summary(spark, scratch, as_of=AS_OF, days=2).collect()}
    assert report == {"boot", "ahead", "a day ahead"}


def test_reports_open_only_their_days(spark, small, scratch):
    jobs.build_readings_store(spark, small, f"{scratch}/readings.parquet")
    report = jobs.energy_summary(spark, scratch)
    assert "PartitionFilters: [isnotnull(date" in report._jdf.queryExecution().executedPlan().toString()
    filed = readings_store.with_event_time(read_table(spark, small, "readings"))
    plain = energy.energy_summary(filed.withColumn("timestamp", F.col("event_time")).drop("event_time", "date"), AS_OF)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, plain.collect()))
    for job in (jobs.latest_readings, jobs.filter_readings, jobs.feature_matrix):
        assert job(spark, scratch).count() == job(spark, small).count()


def test_ingest_feeds_the_store(spark, small, scratch):
    path = f"{scratch}/by_date"
    for _ in range(2):
        stored = jobs.ingest_telemetry(spark, small, f"{scratch}/telemetry", by_date=path)
    ids = [r.id for r in readings_store.read_store(spark, path).select("id").collect()]
    assert sorted(ids) == sorted(r[0] for r in stored.select("source_msg_id").collect())


def test_whole_readings_are_compared_only_if_an_id_repeats(spark, scratch, monkeypatch):
    rows = readings_df(spark, golden_rows())
    compared, drop = [], type(rows).dropDuplicates
    monkeypatch.setattr(type(rows), "dropDuplicates", lambda df, *by: compared.append(df.columns) or drop(df, *by))
    assert readings_store.add_readings(rows, f"{scratch}/once").count() == 7 and not compared
    assert readings_store.add_readings(rows.union(rows), f"{scratch}/twice").count() == 7 and compared
