"""The per-controller analytics report and the location energy roll-up.

The report joins small per-device tables (traffic, energy, savings, faults); readings are
scanned for traffic and energy only, and every section is derived from those aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampkit.functions.columns import hour, micros_between, r2, ts_lit
from lampkit.operators import energy, traffic
from lampkit.operators.alerts import fault_uptime
from lampkit.operators.quality import location_of
from lampkit.operators.readings import since
from lampkit.operators.sequence import DeviceSequence


def device_activity(readings: DataFrame, as_of: dt.datetime, days: float = 30,
                    segment_rows: int | None = None) -> DataFrame:
    """Per device and hour of day over the trailing window, in one pass: detections, lamp rows,
    window rows and lit lamp-microseconds (each interval credited to its closing reading's hour).

    Every report section derives from this small table (at most 24 rows per device).
    """
    # Lamp lists are counted before the rows are shuffled by device.
    has = F.col("lights").isNotNull()
    seen = F.size(F.filter("lights", lambda l: F.coalesce(l["ir_sensor"], F.lit(False))))
    rows = since(readings, as_of, days=days).select("device_id", "id", "timestamp", "active_lights_count",
                                                    F.when(has, seen).otherwise(0).alias("seen"), F.when(has, F.size("lights")).otherwise(0).alias("lamps"))
    seq = DeviceSequence(rows, before=1, segment_rows=segment_rows)
    with_prev = seq.apply(lambda w: {"_prev": F.lag("timestamp", 1).over(w)})
    micros = F.when(F.col("_prev").isNull(), F.lit(energy.FIRST_INTERVAL_MICROS).cast("long")) \
        .otherwise(micros_between("_prev", "timestamp"))
    lit = F.coalesce(F.col("active_lights_count"), F.lit(0)) > 0
    return (with_prev.groupBy("device_id", hour("timestamp").alias("hour"))
            .agg(F.sum("seen").cast("long").alias("detections"),
                 F.sum("lamps").cast("long").alias("lamp_rows"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(lit, F.col("active_lights_count").cast("long") * micros).otherwise(F.lit(0)))
                 .cast("long").alias("lamp_micros")))


def device_report(readings: DataFrame, alerts: DataFrame, devices: DataFrame, as_of: dt.datetime,
                  days: float = 30, watts_per_light: float = energy.WATTS_PER_LIGHT,
                  cost_per_kwh: float = energy.COST_PER_KWH, segment_rows: int | None = None) -> DataFrame:
    """One report row per registered device; a section without data is null, never a lost row."""
    return report_from_activity(device_activity(readings, as_of, days, segment_rows), alerts, devices, as_of, days,
                                watts_per_light, cost_per_kwh)


def report_from_activity(activity: DataFrame, alerts: DataFrame, devices: DataFrame, as_of: dt.datetime,
                         days: float = 30, watts_per_light: float = energy.WATTS_PER_LIGHT,
                         cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    """The report from a :func:`device_activity` table. Every section reads that table, so a
    caller that writes the report caches it first (it holds at most 24 rows per device)."""
    hourly = activity.where(F.col("lamp_rows") > 0).select("device_id", "hour", "detections", "lamp_rows")
    summary = traffic.summarize_traffic(hourly)
    hours_map = hourly.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("hour"), F.col("detections")))).alias("hourly_detections"))
    e = activity.groupBy("device_id").agg(
        energy.kwh_from_lamp_micros(F.sum("lamp_micros"), watts_per_light).alias("E"))
    cost = energy.summarize_energy(e, days, cost_per_kwh)
    low = (traffic.find_low_traffic_hours(hourly).groupBy("device_id")
           .agg(F.sort_array(F.collect_list("hour")).alias("low_hours")))
    savings = traffic.savings_from(
        summary.join(cost.select("device_id", "average_daily_cost"), "device_id").join(low, "device_id", "left")
        .withColumn("low_hours", F.coalesce("low_hours", F.array().cast("array<int>"))))
    faults = fault_uptime(alerts, devices, as_of, days)
    base = devices.select(F.col("id").alias("device_id"))
    out = (base.join(summary, "device_id", "left").join(hours_map, "device_id", "left")
           .join(cost, "device_id", "left").join(savings.drop("current_daily_cost"), "device_id", "left")
           .join(faults, "device_id", "left"))
    return out.select(
        "device_id", F.lit(int(days)).alias("report_period_days"), ts_lit(as_of).alias("generated_at"),
        "peak_hour", "total_detections", "average_activity",
        F.coalesce("hourly_detections", F.create_map().cast("map<int,bigint>")).alias("hourly_detections"),
        "total_energy_kwh", "total_cost", "average_daily_cost", "estimated_monthly_cost",
        "estimated_daily_savings", "estimated_monthly_savings",
        F.coalesce("fault_count", F.lit(0)).cast("long").alias("fault_count"),
        "uptime_percent")


def location_energy_rollup(readings: DataFrame, devices: DataFrame, as_of: dt.datetime, days: float = 7,
                           watts_per_light: float = energy.WATTS_PER_LIGHT,
                           cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    """Energy and cost over the trailing days per registered location (unregistered: null)."""
    e = energy.device_energy(readings, as_of, days, watts_per_light)
    return (e.join(location_of(devices), "device_id", "left")
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("devices"), F.sum("E").alias("_e"))
            .select("location", "devices", r2("_e").alias("total_energy_kwh"),
                    r2(F.col("_e") * F.lit(float(cost_per_kwh))).alias("total_cost")))
