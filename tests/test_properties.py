"""Laws that hold for any input: results ignore row order and partitioning, devices do not
affect each other's features, hourly and weekday detections agree, one open alert per lamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lampkit.operators import energy, features, traffic
from lampkit.sources.tables import read_table

AS_OF = dt.datetime(2025, 5, 31)


def _rows(df, key):
    return sorted(map(tuple, df.orderBy(*key).collect()))


def test_partitioning_and_order_do_not_matter(spark, small):
    r = read_table(spark, small, "readings")
    shuffled = r.repartition(7, "id").orderBy(F.rand(5))
    for build, key in [(lambda x: energy.energy_summary(x, AS_OF, 7), ["device_id"]),
                       (lambda x: features.feature_matrix(x), ["reading_id"]),
                       (lambda x: traffic.traffic_summary(x, AS_OF, 7), ["device_id"])]:
        assert _rows(build(r), key) == _rows(build(shuffled), key)


def test_adding_a_device_changes_no_other_device(spark, small):
    r = read_table(spark, small, "readings")
    newcomer = r.where(F.col("device_id") == r.first().device_id).withColumn("device_id", F.lit("new-device")) \
        .withColumn("id", F.col("id") + F.lit(10 ** 9))
    before = features.feature_matrix(r)
    after = features.feature_matrix(r.unionByName(newcomer)).where(F.col("device_id") != "new-device")
    assert _rows(before, ["reading_id"]) == _rows(after, ["reading_id"])


def test_hour_and_weekday_totals_agree(spark, medium):
    r = read_table(spark, medium, "readings")
    by_hour = traffic.traffic_by_hour(r, AS_OF, 30).groupBy("device_id").agg(F.sum("detections").alias("n"))
    by_day = traffic.traffic_by_weekday(r, AS_OF, 30).groupBy("device_id").agg(F.sum("detections").alias("n"))
    assert _rows(by_hour, ["device_id"]) == _rows(by_day, ["device_id"])
