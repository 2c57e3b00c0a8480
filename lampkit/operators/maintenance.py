"""What maintenance crews ask of the readings: which lamps wear out, which repairs held, where to go next.

A check is an entry for a lit lamp in a reading's list: only then does the light sensor tell whether the lamp works.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.functions.columns import hours_between
from lampkit.operators.alerts import FAULT
from lampkit.operators.readings import filter_readings
from lampkit.operators.sequence import DeviceSequence

LAMP = ["device_id", "light_id"]


def lamp_checks(readings: DataFrame) -> DataFrame:
    """All checks as (device_id, light_id, timestamp, id, faulty, ldr); of a lamp listed twice the last entry counts."""
    def last_of_its_id(lamp: Column, at: Column) -> Column:
        later = F.slice("lights", at + 2, F.size("lights"))
        return lamp["id"].isNotNull() & ~F.exists(later, lambda other: other["id"].eqNullSafe(lamp["id"]))

    lamps = F.filter("lights", last_of_its_id)
    return (readings.select("device_id", "timestamp", "id", F.explode(lamps).alias("lamp")).where(F.col("lamp.light_state"))
            .select("device_id", F.col("lamp.id").alias("light_id"), "timestamp", "id",
                    F.coalesce("lamp.fault_detected", F.lit(False)).alias("faulty"), F.col("lamp.ldr_value").alias("ldr")))


def slope(values: Column) -> Column:
    """Least-squares slope of a list over the positions 1, 2, 3 and so on; null below two values."""
    n = F.size(values).cast("double")
    total = F.aggregate(values, F.lit(0.0), lambda t, v: t + v)
    weighted = F.aggregate(F.transform(values, lambda v, i: v * (i + 1)), F.lit(0.0), lambda t, v: t + v)
    return F.when(n > 1, (weighted - total * (n + 1) / 2) * 12 / (n * (n * n - 1)))


def lamp_sensor_drift(readings: DataFrame, window: int = 10, segment_rows: int | None = None) -> DataFrame:
    """For each start of a fault, how the lamp's sensor value rose over its last ``window`` healthy checks before.

    The run-up ends at the lamp's previous faulty check. Healthy checks without a value interrupt a fault but don't
    belong to a run-up. A busy lamp is split into row ranges.
    """
    checks = lamp_checks(readings).withColumn("lamp", F.struct(*LAMP))
    follows = DeviceSequence(checks, key="lamp", before=1, segment_rows=segment_rows).apply(
        lambda w: {"start": F.col("faulty") & ~F.coalesce(F.lag("faulty", 1).over(w), F.lit(False))})
    measured = follows.where(F.col("faulty") | F.col("ldr").isNotNull())
    before = DeviceSequence(measured, key="lamp", before=window, segment_rows=segment_rows).apply(
        lambda w: {"before": F.collect_list(F.struct("faulty", "ldr")).over(w.rowsBetween(-window, -1))})
    none = F.array().cast("array<double>")
    run_up = F.aggregate("before", none, lambda run, c: F.when(c["faulty"], none).otherwise(F.concat(run, F.array(c["ldr"]))))
    return (before.where("start").withColumn("run", run_up)
            .select(*LAMP, F.col("id").alias("reading_id"), F.col("timestamp").alias("fault_at"),
                    F.size("run").cast("long").alias("run_up"), slope(F.col("run")).alias("slope")))


def repair_outcomes(alerts: DataFrame, readings: DataFrame, as_of: dt.datetime, segment_rows: int | None = None) -> DataFrame:
    """For each resolved fault alert, the lamp's next faulty check and the number of healthy ones before it.

    Checks and repairs of a lamp are put in one order and numbered. If ``n`` faulty checks precede a repair, its next
    fault is number ``n + 1``, found by an equality join; the healthy checks between are a difference of running counts.
    """
    repaired = (alerts.where((F.col("alert_type") == FAULT) & (F.col("status") == "resolved") & F.col("light_id").isNotNull()
                             & F.col("resolved_at").isNotNull())
                .select(F.col("id").alias("alert_id"), *LAMP, "resolved_at"))
    checks = lamp_checks(filter_readings(readings, end=as_of)).join(repaired.select(*LAMP).distinct(), LAMP, "left_semi")
    # At the same time a fault goes first, so that only earlier healthy checks count, and a repair last.
    events = checks.select(*LAMP, "timestamp", F.when(F.col("faulty"), 0).otherwise(1).alias("kind"), "id").unionByName(
        repaired.select(*LAMP, F.col("resolved_at").alias("timestamp"), F.lit(2).alias("kind"), F.col("alert_id").alias("id")))
    events = events.withColumn("lamp", F.struct(*LAMP)).select(
        "*", (F.col("kind") == 0).cast("long").alias("fault"), (F.col("kind") == 1).cast("long").alias("healthy"))
    seq = DeviceSequence(events, key="lamp", order=("timestamp", "kind", "id"), carry=["fault", "healthy"], segment_rows=segment_rows)
    counted = seq.apply(lambda w: {"faults": seq.running_sum("fault"), "checks": seq.running_sum("healthy")})
    faults = counted.where(F.col("kind") == 0).select(*LAMP, F.col("faults").alias("next"), F.col("timestamp").alias("next_fault_at"),
                                                     F.col("checks").alias("until"))
    total = events.groupBy(*LAMP).agg(F.sum("healthy").alias("total"))
    repairs = counted.where(F.col("kind") == 2).select(*LAMP, F.col("id").alias("alert_id"), F.col("timestamp").alias("resolved_at"),
                                                      (F.col("faults") + 1).alias("next"), "checks")
    return (repairs.join(faults, [*LAMP, "next"], "left").join(total, LAMP)
            .select("alert_id", *LAMP, "resolved_at", "next_fault_at", hours_between("resolved_at", "next_fault_at").alias("hours_held"),
                    (F.coalesce("until", "total") - F.col("checks")).alias("healthy_checks")))


def maintenance_worklist(readings: DataFrame, alerts: DataFrame, devices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Lamps that are faulty by their newest check or have an unresolved fault alert.

    A first pass finds each lamp's newest check and last healthy one, a second the first fault after that, for
    faulty lamps only. Both are aggregates with a partial step.
    """
    checks, at = lamp_checks(filter_readings(readings, end=as_of)), F.struct("timestamp", "id")
    state = checks.groupBy(*LAMP).agg(F.max_by("faulty", at).alias("faulty_now"), F.max(F.when(~F.col("faulty"), at)).alias("healthy_at"))
    broken = state.where("faulty_now").select(*LAMP, "healthy_at")
    since = (checks.where("faulty").join(broken, LAMP).where(F.col("healthy_at").isNull() | (at > F.col("healthy_at")))
             .groupBy(*LAMP).agg(F.min("timestamp").alias("faulty_since")))
    waiting = alerts.where((F.col("alert_type") == FAULT) & F.col("light_id").isNotNull() & ~F.col("status").eqNullSafe("resolved"))
    waiting = waiting.groupBy(*LAMP).agg(F.count("*").alias("open_alerts"), F.min("created_at").alias("oldest_alert_at"))
    places = devices.select(F.col("id").alias("device_id"), "location_name")
    return (state.drop("healthy_at").join(since, LAMP, "left").join(waiting, LAMP, "full").where(F.col("faulty_now") | F.col("open_alerts").isNotNull())
            .join(places, "device_id", "left")
            .select(*LAMP, "location_name", "faulty_now", "faulty_since", F.coalesce("open_alerts", F.lit(0).cast("long")).alias("open_alerts"),
                    "oldest_alert_at"))
