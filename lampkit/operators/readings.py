"""Reading selection, lamp explosion, latest/history top-k and the training-set layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampkit.functions.columns import LAMPS_PER_DEVICE, hour, through_lambda, ts_lit, weekday
from lampkit.schemas import LAMP

READING_COLUMNS = ["id", "device_id", "timestamp", "ambient_light", "ambient_light_raw", "gps_latitude",
                   "gps_longitude", "gps_valid", "lights", "is_dark", "active_lights_count",
                   "faulty_lights_count", "created_at"]


def _between(readings: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Readings within inclusive time bounds.

    A store laid out by date files readings with a wrong clock under their ``event_time``, which then counts as their
    time. The same bounds on its ``date`` column prune whole folders.
    """
    if "event_time" in readings.columns:
        readings = readings.withColumn("timestamp", F.col("event_time")).drop("event_time")
    by_date = "date" in readings.columns
    if start is not None:
        readings = readings.where(F.col("timestamp") >= ts_lit(start))
        readings = readings.where(F.col("date") >= F.lit(start.date().isoformat()).cast("date")) if by_date else readings
    if end is not None:
        readings = readings.where(F.col("timestamp") <= ts_lit(end))
        readings = readings.where(F.col("date") <= F.lit(end.date().isoformat()).cast("date")) if by_date else readings
    return readings


def since(readings: DataFrame, as_of: dt.datetime, *, days: float = 0, hours: float = 0) -> DataFrame:
    """Readings at or after ``as_of - span``; like the dashboards, no upper bound."""
    return _between(readings, as_of - dt.timedelta(days=days, hours=hours), None)


def filter_readings(readings: DataFrame, device_id: str | None = None, start: dt.datetime | None = None,
                    end: dt.datetime | None = None) -> DataFrame:
    """Readings of one device (exact id) within inclusive optional time bounds.

    Each bound becomes a plain column predicate, so it reaches the Parquet scan.
    """
    out = _between(readings, start, end)
    return out if device_id is None else out.where(F.col("device_id") == F.lit(device_id))


def explode_lamps(readings: DataFrame) -> DataFrame:
    """One row per lamp entry: position, time of day, weekday and a 0/1 motion flag.

    Null and empty lamp lists give no rows; repeated lamp ids are kept.
    """
    return (readings.select("id", "device_id", "timestamp", F.posexplode("lights").alias("pos", "lamp"))
            .select(F.col("id").alias("reading_id"), (F.col("pos") + 1).cast("int").alias("position"),
                    "device_id", "timestamp", hour("timestamp").alias("hour"),
                    weekday("timestamp").alias("day_of_week"), F.col("lamp.id").alias("light_id"),
                    F.when(F.col("lamp.ir_sensor"), 1).otherwise(0).alias("ir_detected")))


def newest_per_device(readings: DataFrame, key: str = "device_id") -> DataFrame:
    """Each device's reading with the greatest (timestamp, id), however old.

    Each device's newest time is found first, without the other columns: an aggregate that picks whole readings sorts them
    with their lamps, in memory. One short row a device is then broadcast to keep the readings of that time.
    """
    cols = [c for c in readings.columns if c != key]
    newest = readings.groupBy(F.col(key).alias("_key")).agg(F.max("timestamp").alias("_newest"))
    last = readings.join(F.broadcast(newest), F.col(key).eqNullSafe(F.col("_key")) & F.col("timestamp").eqNullSafe(F.col("_newest")), "left_semi")
    one = last.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct("timestamp", "id")).alias("_r"))
    return one.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_readings(readings: DataFrame) -> DataFrame:
    return newest_per_device(readings).select(*READING_COLUMNS)


def newest_k(readings: DataFrame, k: int, rank_name: str = "rank", key: str = "device_id") -> DataFrame:
    """The ``k`` newest rows per device by (timestamp, id), ranked 1 = newest.

    ``row_number() <= k`` is planned as a group limit that also runs before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col("timestamp").desc(), F.col("id").desc())
    return readings.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def reading_history(readings: DataFrame, start: dt.datetime, end: dt.datetime | None = None,
                    limit: int = 1000) -> DataFrame:
    """Per device, the newest ``limit`` readings in ``[start, end]``, newest first."""
    ranged = filter_readings(readings, start=start, end=end)
    return (newest_k(ranged.select("id", "device_id", "timestamp", "ambient_light", "active_lights_count",
                                   "faulty_lights_count"), limit)
            .select("device_id", F.col("rank").cast("int").alias("rank"), "id", "timestamp", "ambient_light",
                    "active_lights_count", "faulty_lights_count"))


def _oldest_first(kept: DataFrame) -> DataFrame:
    # Turn the newest-first rank into an oldest-first sequence without another sort.
    counts = Window.partitionBy("device_id")
    return kept.withColumn("seq", (F.count(F.lit(1)).over(counts) - F.col("_rk") + 1).cast("int"))


def scoring_context(readings: DataFrame, as_of: dt.datetime, hours: float = 1, rows: int = 10) -> DataFrame:
    """The history a prediction sees: each device's last ``rows`` readings of the last hours."""
    recent = since(readings, as_of, hours=hours).select("id", "device_id", "timestamp", "ambient_light",
                                                        "active_lights_count", "faulty_lights_count")
    kept = _oldest_first(newest_k(recent, rows, "_rk"))
    return kept.select(F.col("id").alias("reading_id"), "device_id", "seq", "timestamp", "ambient_light",
                       "active_lights_count", "faulty_lights_count")


def chart_series(readings: DataFrame, as_of: dt.datetime, hours: float = 1, points: int = 100) -> DataFrame:
    """Each device's live chart: newest points of the last hours, oldest first, nulls as 0."""
    recent = since(readings, as_of, hours=hours).select("id", "device_id", "timestamp", "ambient_light",
                                                        "active_lights_count", "faulty_lights_count")
    kept = _oldest_first(newest_k(recent, points, "_rk"))
    return kept.select("device_id", "seq", F.col("id").alias("reading_id"),
                       F.date_format("timestamp", "HH:mm:ss").alias("label"),
                       F.coalesce("ambient_light", F.lit(0.0)).alias("ambient_light"),
                       F.coalesce("active_lights_count", F.lit(0)).alias("active_lights"),
                       F.coalesce("faulty_lights_count", F.lit(0)).alias("faulty_lights"))


def reporting_devices(readings: DataFrame) -> DataFrame:
    """Distinct reporting device ids with row count and first and last timestamp."""
    return readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"),
                                             F.min("timestamp").alias("first_timestamp"),
                                             F.max("timestamp").alias("last_timestamp"))


def eligible_readings(readings: DataFrame, start: dt.datetime, end: dt.datetime, min_readings: int = 100,
                      device_id: str | None = None) -> DataFrame:
    """In-range readings of devices that have at least ``min_readings`` rows in range.

    The list of these devices is short, as each has so many rows, and is broadcast: readings aren't shuffled.
    """
    ranged = filter_readings(readings, device_id=device_id, start=start, end=end)
    eligible = (ranged.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_readings).select("device_id"))
    return ranged.join(F.broadcast(eligible), "device_id", "left_semi")


def _lamps_by_id(n: int) -> Column:
    """One pass over the lamp list: a struct ``l1..ln`` holding, for each lamp id, its last entry."""
    init = F.struct(*[F.lit(None).cast(LAMP).alias(f"l{i}") for i in range(1, n + 1)])
    return F.aggregate("lights", init, lambda acc, lamp: F.struct(
        *[F.when(lamp["id"] == F.lit(i), lamp).otherwise(acc[f"l{i}"]).alias(f"l{i}") for i in range(1, n + 1)]))


def _flag(value: Column, present: Column) -> Column:
    return F.when(~present, F.lit(None).cast("int")).when(value, 1).otherwise(0)


def widened_lamp_names(n: int = LAMPS_PER_DEVICE) -> list[str]:
    return [f"light_{i}_{part}" for i in range(1, n + 1) for part in ("ldr", "ldr_raw", "ir", "state", "fault")]


def widen_lamps(readings: DataFrame, n: int = LAMPS_PER_DEVICE) -> DataFrame:
    """Adds ``light_{i}_{ldr,ldr_raw,ir,state,fault}`` for lamp ids 1..n, looked up by id.

    Ids outside 1..n are ignored; a repeated id takes its last entry; an absent lamp gives
    nulls; a present lamp's null flag counts as 0. A row-local projection, no shuffle.
    """
    cols: list[Column] = []
    for i in range(1, n + 1):
        lamp = F.col("_lamps")[f"l{i}"]
        present = lamp.isNotNull()
        ldr = through_lambda(lamp["ldr_value"]) if i == 1 else lamp["ldr_value"]
        cols += [ldr.alias(f"light_{i}_ldr"), lamp["ldr_raw"].alias(f"light_{i}_ldr_raw"),
                 _flag(lamp["ir_sensor"], present).alias(f"light_{i}_ir"),
                 _flag(lamp["light_state"], present).alias(f"light_{i}_state"),
                 _flag(lamp["fault_detected"], present).alias(f"light_{i}_fault")]
    return readings.withColumn("_lamps", _lamps_by_id(n)).select("*", *cols).drop("_lamps")


def with_context(readings: DataFrame, since_created: dt.datetime) -> DataFrame:
    """New readings (stored at or after ``since_created``) plus the stored history of their devices.

    Every reading appears once, flagged ``is_new``; history of devices without a new reading
    is left out. Window features over the result see each new reading's predecessors.
    """
    flagged = readings.select(F.col("id").alias("reading_id"), "device_id", "timestamp",
                              F.coalesce(F.col("created_at") >= ts_lit(since_created), F.lit(False)).alias("is_new"))
    active = flagged.where("is_new").select("device_id").distinct()
    return flagged.join(active, "device_id", "left_semi").select("reading_id", "device_id", "timestamp", "is_new")
