"""The controller registry: registration, patches, lookups and fleet-level views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.functions.columns import hours_between, ts_lit
from lampkit.operators.readings import newest_per_device, since
from lampkit.schemas import PATCHABLE_DEVICE_FIELDS

DEVICE_COLUMNS = ["id", "name", "location_name", "latitude", "longitude", "status", "created_at", "updated_at",
                  "configuration"]


def _order(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}requested_at"), F.col(f"{prefix}request_id"))


def first_registrations(requests: DataFrame) -> DataFrame:
    """Each id's earliest registration, as a registry row; status defaults to active."""
    regs = requests.where(F.col("action") == "register")
    first = regs.groupBy("device_id").agg(F.min_by(F.struct(*regs.columns), _order()).alias("r"))
    return first.select(
        F.col("device_id").alias("id"), F.col("r.name").alias("name"), F.col("r.location_name").alias("location_name"),
        F.col("r.latitude").alias("latitude"), F.col("r.longitude").alias("longitude"),
        F.coalesce(F.col("r.status"), F.lit("active")).alias("status"),
        F.col("r.requested_at").alias("created_at"), F.col("r.requested_at").alias("updated_at"),
        F.col("r.configuration").alias("configuration"),
        F.col("r.requested_at").alias("_since_at"), F.col("r.request_id").alias("_since_id"))


def register_devices(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """The registry plus one row for each registered id not yet in it; existing rows never change."""
    new = first_registrations(requests).join(devices.select("id"), "id", "left_anti")
    return devices.select(*DEVICE_COLUMNS).unionByName(new.select(*DEVICE_COLUMNS))


def _patch(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply update requests to ``base`` rows in (requested_at, request_id) order.

    For each field the last update that names it wins, null included; ``updated_at`` becomes
    the time of the device's last update. One aggregate per device, no per-row loop.
    """
    aggs = []
    for f in PATCHABLE_DEVICE_FIELDS:
        named = F.array_contains(F.coalesce(F.col("fields"), F.array().cast("array<string>")), F.lit(f))
        aggs.append(F.max_by(F.when(named, F.struct(F.col(f).alias("v"))), F.when(named, _order())).alias(f"_p_{f}"))
    aggs.append(F.max_by(F.col("requested_at"), _order()).alias("_p_updated_at"))
    patches = updates.groupBy("device_id").agg(*aggs).withColumnRenamed("device_id", "id")
    joined = base.join(patches, "id", "left")
    cols = []
    for c in DEVICE_COLUMNS:
        if c in PATCHABLE_DEVICE_FIELDS:
            cols.append(F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_p_updated_at"), F.col("updated_at")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def update_devices(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Patch existing devices from update requests; updates for unknown ids are ignored."""
    updates = requests.where(F.col("action") == "update").join(
        devices.select(F.col("id").alias("device_id")), "device_id", "left_semi")
    return _patch(devices.select(*DEVICE_COLUMNS), updates)


def apply_device_requests(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge the whole request log as an upsert, in request order.

    A registration inserts an id not present at that moment; an update patches an id present
    at that moment. An id therefore exists from the start (registry) or from its first
    registration, and only updates after that point apply to it.
    """
    existing = devices.select(*DEVICE_COLUMNS).withColumn("_since_at", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("_since_id", F.lit(None).cast("long"))
    new = first_registrations(requests).join(devices.select("id"), "id", "left_anti")
    base = existing.unionByName(new.select(*existing.columns))
    since_cols = base.select(F.col("id").alias("device_id"), "_since_at", "_since_id")
    updates = (requests.where(F.col("action") == "update").join(since_cols, "device_id")
               .where(F.col("_since_at").isNull()
                      | (F.struct("requested_at", "request_id") > F.struct("_since_at", "_since_id"))))
    return _patch(base.drop("_since_at", "_since_id"), updates.drop("_since_at", "_since_id"))


def device_lookup(devices: DataFrame, device_id: str | None = None) -> DataFrame:
    out = devices.select(*DEVICE_COLUMNS)
    return out if device_id is None else out.where(F.col("id") == F.lit(device_id))


def fleet_snapshot(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Every registered device with its newest reading (nulls when silent)."""
    newest = newest_per_device(readings.select("device_id", "id", "timestamp", "ambient_light",
                                               "active_lights_count", "faulty_lights_count", "gps_valid"))
    return (devices.select(F.col("id").alias("device_id"), "name", "status")
            .join(newest, "device_id", "left")
            .select("device_id", "name", "status", F.col("id").alias("reading_id"), "timestamp", "ambient_light",
                    "active_lights_count", "faulty_lights_count", "gps_valid"))


def classify_devices(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Dashboard classes: list class from status and faults, map class from the newest reading."""
    snap = fleet_snapshot(devices, readings)
    faulty = F.coalesce(F.col("faulty_lights_count"), F.lit(0)) > 0
    lit = F.coalesce(F.col("active_lights_count"), F.lit(0)) > 0
    list_class = (F.when(F.coalesce(F.col("status") != "active", F.lit(True)), F.lit("maintenance"))
                  .when(faulty, F.lit("inactive")).otherwise(F.lit("active")))
    map_class = (F.when(F.col("reading_id").isNull(), F.lit("no_data")).when(faulty, F.lit("faulty"))
                 .when(lit, F.lit("lit")).otherwise(F.lit("idle")))
    return snap.select("device_id", list_class.alias("list_class"), map_class.alias("map_class"))


def fleet_bounds(devices: DataFrame) -> DataFrame:
    """Bounding box of located devices (a coordinate of 0 counts as located)."""
    located = devices.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.agg(F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
                       F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
                       F.count(F.lit(1)).alias("located_devices"))


def device_statistics(devices: DataFrame, readings: DataFrame, as_of: dt.datetime, hours: float = 24) -> DataFrame:
    """Per registered device over the trailing hours; a silent device gets zeros."""
    stats = (since(readings, as_of, hours=hours).groupBy("device_id")
             .agg(F.count(F.lit(1)).alias("total_readings"), F.avg("ambient_light").alias("avg_ambient_light"),
                  F.max("faulty_lights_count").alias("max_faulty_lights"),
                  F.avg("active_lights_count").alias("avg_active_lights")))
    return (devices.select(F.col("id").alias("device_id")).join(stats, "device_id", "left")
            .select("device_id", F.coalesce("total_readings", F.lit(0)).cast("long").alias("total_readings"),
                    F.coalesce("avg_ambient_light", F.lit(0.0)).alias("avg_ambient_light"),
                    F.coalesce("max_faulty_lights", F.lit(0)).cast("int").alias("max_faulty_lights"),
                    F.coalesce("avg_active_lights", F.lit(0.0)).alias("avg_active_lights")))


def stale_devices(devices: DataFrame, readings: DataFrame, as_of: dt.datetime, hours: float = 2) -> DataFrame:
    """Registered devices with no reading up to ``as_of``, or none in the last ``hours``."""
    seen = (readings.where(F.col("timestamp") <= ts_lit(as_of)).groupBy("device_id")
            .agg(F.max("timestamp").alias("last_seen")))
    cutoff = ts_lit(as_of - dt.timedelta(hours=hours))
    return (devices.select(F.col("id").alias("device_id"), "status").join(seen, "device_id", "left")
            .where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
            .select("device_id", "status", "last_seen", hours_between("last_seen", ts_lit(as_of)).alias("hours_silent")))
