"""Lighting energy and cost estimates.

A reading's interval runs from the device's previous reading to this one; its energy is the
lamps on *now* times the rated watts times the interval length. The first reading of a device
counts a tenth of an hour. Gaps are not capped. Sums are taken over integer lamp-microseconds
and converted once, so results do not depend on summation order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.functions.columns import hour, micros_between, r2
from lampkit.operators.readings import since
from lampkit.operators.sequence import DeviceSequence

WATTS_PER_LIGHT = 50.0
COST_PER_KWH = 0.12
#: Length credited to a device's first reading: a tenth of an hour.
FIRST_INTERVAL_MICROS = 360_000_000
MICROS_PER_HOUR = 3_600_000_000.0


def kwh_from_lamp_micros(lamp_micros: Column, watts_per_light: float) -> Column:
    return lamp_micros.cast("double") * F.lit(float(watts_per_light)) / F.lit(1000.0) / F.lit(MICROS_PER_HOUR)


def interval_rows(readings: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """Every reading with ``micros`` since the previous reading of its device and ``lamp_micros``.

    ``lamp_micros`` is ``active_lights_count * micros`` for lit rows and 0 otherwise.
    """
    rows = readings.select("device_id", "id", "timestamp", "active_lights_count")
    seq = DeviceSequence(rows, before=1, segment_rows=segment_rows)
    with_prev = seq.apply(lambda w: {"_prev": F.lag("timestamp", 1).over(w)})
    micros = F.when(F.col("_prev").isNull(), F.lit(FIRST_INTERVAL_MICROS).cast("long")) \
        .otherwise(micros_between("_prev", "timestamp"))
    lit = F.coalesce(F.col("active_lights_count"), F.lit(0)) > 0
    return (with_prev.withColumn("micros", micros).drop("_prev")
            .withColumn("lamp_micros", F.when(lit, F.col("active_lights_count").cast("long") * F.col("micros"))
                        .otherwise(F.lit(0).cast("long"))))


def energy_intervals(readings: DataFrame, as_of: dt.datetime, days: float = 7,
                     watts_per_light: float = WATTS_PER_LIGHT, cost_per_kwh: float = COST_PER_KWH,
                     segment_rows: int | None = None) -> DataFrame:
    """One row per lit reading of the trailing window with its interval's energy and cost.

    The window is cut first and the previous reading is looked up inside it, so the
    first reading in the window counts 0.1 h.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    rows = interval_rows(since(readings, as_of, days=days), segment_rows)
    power = F.col("active_lights_count") * F.lit(float(watts_per_light))
    energy = power / F.lit(1000.0) * (F.col("micros") / F.lit(MICROS_PER_HOUR))
    return (rows.where(F.col("active_lights_count") > 0)
            .select("device_id", F.col("id").alias("reading_id"), "timestamp", "active_lights_count",
                    (F.col("micros") / F.lit(MICROS_PER_HOUR)).alias("hours"),
                    power.alias("estimated_power_watts"), energy.alias("energy_kwh"),
                    (energy * F.lit(float(cost_per_kwh))).alias("cost")))


def device_energy(readings: DataFrame, as_of: dt.datetime, days: float = 7,
                  watts_per_light: float = WATTS_PER_LIGHT, segment_rows: int | None = None) -> DataFrame:
    """Unrounded total kWh per device with at least one reading in the window."""
    if days <= 0:
        raise ValueError("days must be positive")
    rows = interval_rows(since(readings, as_of, days=days), segment_rows)
    return rows.groupBy("device_id").agg(kwh_from_lamp_micros(F.sum("lamp_micros"), watts_per_light).alias("E"))


def summarize_energy(e: DataFrame, days: float, cost_per_kwh: float = COST_PER_KWH) -> DataFrame:
    """The rounded summary figures from unrounded per-device kWh ``E``."""
    cost = F.col("E") * F.lit(float(cost_per_kwh))
    d = F.lit(float(days))
    return e.select("device_id", r2("E").alias("total_energy_kwh"), r2(cost).alias("total_cost"),
                    r2(F.col("E") / d).alias("average_daily_energy"), r2(cost / d).alias("average_daily_cost"),
                    r2(cost / d * F.lit(30.0)).alias("estimated_monthly_cost"))


def energy_summary(readings: DataFrame, as_of: dt.datetime, days: float = 7,
                   watts_per_light: float = WATTS_PER_LIGHT, cost_per_kwh: float = COST_PER_KWH,
                   segment_rows: int | None = None) -> DataFrame:
    """Per device: total kWh and cost, daily averages over the requested days, monthly cost.

    Each figure is rounded from the unrounded value; a device never lit gets zeros.
    """
    e = device_energy(readings, as_of, days, watts_per_light, segment_rows)
    return summarize_energy(e, days, cost_per_kwh)


def energy_by_hour(readings: DataFrame, as_of: dt.datetime, days: float = 7,
                   watts_per_light: float = WATTS_PER_LIGHT, segment_rows: int | None = None) -> DataFrame:
    """kWh per device and hour of day; a whole interval goes to its closing reading's hour."""
    rows = interval_rows(since(readings, as_of, days=days), segment_rows)
    return (rows.where(F.col("active_lights_count") > 0)
            .groupBy("device_id", hour("timestamp").alias("hour"))
            .agg(r2(kwh_from_lamp_micros(F.sum("lamp_micros"), watts_per_light)).alias("energy_kwh")))


def daily_energy(readings: DataFrame, watts_per_light: float = WATTS_PER_LIGHT,
                 cost_per_kwh: float = COST_PER_KWH, segment_rows: int | None = None) -> DataFrame:
    """Per device and calendar day over all readings: row count, kWh and cost.

    Intervals are measured against the device's previous reading whatever its day, and credited
    to the day of the closing reading.
    """
    rows = interval_rows(readings, segment_rows)
    energy = kwh_from_lamp_micros(F.sum("lamp_micros"), watts_per_light)
    return (rows.groupBy("device_id", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"), energy.alias("energy_kwh"))
            .withColumn("cost", F.col("energy_kwh") * F.lit(float(cost_per_kwh))))


def merge_daily_energy(stored: DataFrame, readings: DataFrame, late: DataFrame,
                       watts_per_light: float = WATTS_PER_LIGHT, cost_per_kwh: float = COST_PER_KWH,
                       segment_rows: int | None = None) -> DataFrame:
    """The daily table after merging ``late`` readings (already part of ``readings``).

    A late reading changes its own day and the day of its device's next reading, whose interval
    now starts at the late one. Only the devices with late readings are re-sequenced, in one
    pass that yields both the affected days and their new totals; every other stored row is
    kept as it was.
    """
    late_ids = late.select("id").withColumn("_late", F.lit(True))
    devices = late.select("device_id").distinct()
    rows = (readings.join(devices, "device_id", "left_semi")
            .select("device_id", "id", "timestamp", "active_lights_count")
            .join(late_ids, "id", "left"))
    seq = DeviceSequence(rows, before=1, after=1, segment_rows=segment_rows)
    seqd = seq.apply(lambda w: {"_prev": F.lag("timestamp", 1).over(w), "_next": F.lead("timestamp", 1).over(w)})
    micros = F.when(F.col("_prev").isNull(), F.lit(FIRST_INTERVAL_MICROS).cast("long")) \
        .otherwise(micros_between("_prev", "timestamp"))
    lit = F.coalesce(F.col("active_lights_count"), F.lit(0)) > 0
    dated = (seqd.withColumn("date", F.to_date("timestamp"))
             .withColumn("lamp_micros", F.when(lit, F.col("active_lights_count").cast("long") * micros)
                         .otherwise(F.lit(0).cast("long"))))
    marked = dated.where(F.col("_late"))
    affected = (marked.select("device_id", "date")
                .unionByName(marked.where(F.col("_next").isNotNull())
                             .select("device_id", F.to_date("_next").alias("date")))
                .distinct())
    fresh = (dated.join(affected, ["device_id", "date"], "left_semi")
             .groupBy("device_id", "date")
             .agg(F.count(F.lit(1)).alias("readings"),
                  kwh_from_lamp_micros(F.sum("lamp_micros"), watts_per_light).alias("energy_kwh"))
             .withColumn("cost", F.col("energy_kwh") * F.lit(float(cost_per_kwh))))
    kept = stored.join(affected, ["device_id", "date"], "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def controller_duty_cycle(readings: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """Hours lit, dark, and lit in daylight for each controller and day with a reading.

    The time since the previous reading takes the state of the later one and counts on the day it falls on. No
    reading lies between the two, so of a longer gap only its first and last day can have a row.
    """
    rows = readings.select("device_id", "id", "timestamp", "active_lights_count", "is_dark")
    spans = DeviceSequence(rows, before=1, segment_rows=segment_rows).apply(lambda w: {"since": F.coalesce(F.lag("timestamp", 1).over(w), F.col("timestamp"))})
    first, last = F.to_date("since"), F.to_date("timestamp")
    own_start = F.greatest("since", last.cast("timestamp_ntz"))
    parts = F.array(F.struct(last.alias("date"), micros_between(own_start, "timestamp").alias("micros")),
                    F.struct(first.alias("date"), micros_between("since", F.least("timestamp", F.date_add(first, 1).cast("timestamp_ntz"))).alias("micros")))
    parts = F.when(first == last, F.slice(parts, 1, 1)).otherwise(parts)
    lit = F.coalesce(F.col("active_lights_count") > 0, F.lit(False))
    spent = spans.select("device_id", lit.alias("lit"), "is_dark", F.explode(parts).alias("part")).select("device_id", "lit", "is_dark", "part.*")

    def hours(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("micros"))), F.lit(0)) / F.lit(MICROS_PER_HOUR)

    return spent.groupBy("device_id", "date").agg(hours(F.col("lit")).alias("lit_hours"), hours(F.col("is_dark")).alias("dark_hours"),
                                                  hours(F.col("lit") & ~F.col("is_dark")).alias("daylight_lit_hours"))
