"""The live fleet view: each controller's newest reading and the dashboard's panels, kept current from a stream.

A micro-batch is reduced to one row for each controller, its newest reading, and one for each controller and hour with what
the panels add up. These rows join two small logs. The view and the panels are merged from them, so no
micro-batch reads stored readings again, and a late reading finds its place whenever it comes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampkit import schemas
from lampkit.functions.columns import epoch_seconds, ts_lit
from lampkit.streaming.common import BatchLog, read_stream

VIEW_COLUMNS = ["reading_id", "timestamp", "ambient_light", "gps_latitude", "gps_longitude", "gps_valid", "is_dark",
                "active_lights_count", "faulty_lights_count", "created_at"]
#: Newest points that a controller's chart shows.
CHART_POINTS = 100


def newest_by_device(readings: DataFrame) -> DataFrame:
    """Each controller's reading with the greatest (timestamp, reading_id)."""
    newest = F.max_by(F.struct(*VIEW_COLUMNS), F.struct("timestamp", "reading_id"))
    return readings.groupBy("device_id").agg(newest.alias("r")).select("device_id", *[F.col(f"r.{c}").alias(c) for c in VIEW_COLUMNS])


def _hour(time: str | Column) -> Column:
    return F.floor(epoch_seconds(time) / 3600)


def hourly_sums(readings: DataFrame) -> DataFrame:
    """What the panels add up, for each controller and hour of the readings' own time."""
    point = F.struct("timestamp", "reading_id", "ambient_light", "active_lights_count", "faulty_lights_count")
    return _merged(readings.select("device_id", _hour("timestamp").alias("hour"), F.lit(1).cast("long").alias("n"),
                                   F.col("ambient_light").alias("ambient"), F.col("ambient_light").isNotNull().cast("long").alias("ambient_n"),
                                   F.col("active_lights_count").cast("long").alias("active"),
                                   F.col("active_lights_count").isNotNull().cast("long").alias("active_n"),
                                   F.col("faulty_lights_count").alias("faulty"), F.array(point).alias("points")))


def _merged(hours: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("n", "ambient", "ambient_n", "active", "active_n")]
    points = F.slice(F.sort_array(F.flatten(F.collect_list("points")), asc=False), 1, CHART_POINTS)
    return hours.groupBy("device_id", "hour").agg(*sums, F.max("faulty").alias("faulty"), points.alias("points"))


def statistics_panel(hours: DataFrame, devices: DataFrame, as_of: dt.datetime, span: int = 24) -> DataFrame:
    """Readings, mean ambient light, worst fault count and mean lamps on of each registered controller since the
    hour ``span`` hours before ``as_of``; a silent one gets zeros."""
    recent = hours.where(F.col("hour") >= _hour(ts_lit(as_of - dt.timedelta(hours=span)))).groupBy("device_id").agg(
        F.sum("n").alias("n"), F.try_divide(F.sum("ambient"), F.sum("ambient_n")).alias("ambient"), F.max("faulty").alias("faulty"),
        F.try_divide(F.sum("active"), F.sum("active_n")).alias("active"))
    return devices.select(F.col("id").alias("device_id")).join(recent, "device_id", "left").select(
        "device_id", F.coalesce("n", F.lit(0)).cast("long").alias("total_readings"), F.coalesce("ambient", F.lit(0.0)).alias("avg_ambient_light"),
        F.coalesce("faulty", F.lit(0)).alias("max_faulty_lights"), F.coalesce("active", F.lit(0.0)).alias("avg_active_lights"))


def chart_panel(hours: DataFrame, as_of: dt.datetime, span: float = 1) -> DataFrame:
    """Each controller's newest points of the last hours, oldest first, nulls as 0."""
    start = as_of - dt.timedelta(hours=span)
    points = F.slice(F.sort_array(F.flatten(F.collect_list("points")), asc=False), 1, CHART_POINTS)
    recent = (hours.where(F.col("hour") >= _hour(ts_lit(start)))
              .withColumn("points", F.filter("points", lambda p: p["timestamp"] >= ts_lit(start))).groupBy("device_id").agg(points.alias("points")))
    return recent.select("device_id", F.posexplode(F.sort_array("points")).alias("at", "p")).select(
        "device_id", (F.col("at") + 1).cast("int").alias("seq"), "p.reading_id", F.date_format("p.timestamp", "HH:mm:ss").alias("label"),
        F.coalesce("p.ambient_light", F.lit(0.0)).alias("ambient_light"), F.coalesce("p.active_lights_count", F.lit(0)).alias("active_lights"),
        F.coalesce("p.faulty_lights_count", F.lit(0)).alias("faulty_lights"))


def run_fleet_view(spark: SparkSession, readings_source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                   devices: DataFrame | None = None, as_of: dt.datetime | None = None, compact_every: int = 20) -> DataFrame:
    """Run until the readings are caught up; returns the view.

    Given the registry ``devices`` and a time ``as_of``, each micro-batch also writes the panels of that time to
    ``{out}/statistics/batch_id=N`` and ``{out}/chart/batch_id=N``.
    """
    newest = BatchLog(spark, f"{out}/newest", ["device_id"], newest_by_device, compact_every)
    hours = BatchLog(spark, f"{out}/hours", ["device_id", "hour"], _merged, compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Neither log needs the lamps, which take most of a reading's room.
        batch = batch.withColumnRenamed("id", "reading_id").select("device_id", *VIEW_COLUMNS).persist()
        newest.add(newest_by_device(batch), batch_id)
        hours.add(hourly_sums(batch), batch_id)
        batch.unpersist()
        if devices is not None and as_of is not None:
            statistics_panel(hours.rows(), devices, as_of).write.mode("ignore").parquet(f"{out}/statistics/batch_id={batch_id}")
            chart_panel(hours.rows(), as_of).write.mode("ignore").parquet(f"{out}/chart/batch_id={batch_id}")

    q = (read_stream(spark, readings_source, schemas.READINGS, max_files_per_trigger).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return newest.rows().select("device_id", *VIEW_COLUMNS)
