"""Motion (traffic) patterns and the energy-saving suggestions derived from them.

Each lamp entry of a reading is one observation; ``ir_sensor = true`` is a detection. All
reports start from one small table, detections and lamp rows per device and hour of day, so
readings are exploded and aggregated once (with partial aggregation before the shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampkit.functions.columns import hour, r2, weekday
from lampkit.operators import energy
from lampkit.operators.readings import since

DIMMING_SAVING = 0.2
ADAPTIVE_TIMING_SAVING = 0.1
LOW_TRAFFIC_FACTOR = 0.5


def _lamp_rows(readings: DataFrame, as_of: dt.datetime, days: float) -> DataFrame:
    return (since(readings, as_of, days=days)
            .select("device_id", "timestamp", F.explode("lights").alias("lamp"))
            .select("device_id", "timestamp",
                    F.when(F.col("lamp.ir_sensor"), 1).otherwise(0).cast("long").alias("det")))


def hourly_traffic(readings: DataFrame, as_of: dt.datetime, days: float = 7) -> DataFrame:
    """``(device_id, hour, detections, lamp_rows)`` for every observed hour."""
    return (_lamp_rows(readings, as_of, days)
            .groupBy("device_id", hour("timestamp").alias("hour"))
            .agg(F.sum("det").alias("detections"), F.count(F.lit(1)).alias("lamp_rows")))


def traffic_by_hour(readings: DataFrame, as_of: dt.datetime, days: float = 7) -> DataFrame:
    return hourly_traffic(readings, as_of, days).select("device_id", "hour", "detections")


def traffic_by_weekday(readings: DataFrame, as_of: dt.datetime, days: float = 7) -> DataFrame:
    return (_lamp_rows(readings, as_of, days)
            .groupBy("device_id", weekday("timestamp").alias("weekday"))
            .agg(F.sum("det").alias("detections")))


def summarize_traffic(hourly: DataFrame) -> DataFrame:
    """Peak hour (earliest on a tie), total detections and detections per lamp row."""
    peak = F.max_by("hour", F.struct(F.col("detections"), -F.col("hour")))
    return (hourly.groupBy("device_id")
            .agg(peak.cast("int").alias("peak_hour"), F.sum("detections").alias("total_detections"),
                 F.sum("lamp_rows").alias("_lamp_rows"))
            .withColumn("average_activity", F.col("total_detections") / F.col("_lamp_rows"))
            .drop("_lamp_rows"))


def traffic_summary(readings: DataFrame, as_of: dt.datetime, days: float = 7) -> DataFrame:
    return summarize_traffic(hourly_traffic(readings, as_of, days))


def find_low_traffic_hours(hourly: DataFrame, factor: float = LOW_TRAFFIC_FACTOR) -> DataFrame:
    """Hours whose detection *count* is below ``average_activity * factor``.

    The threshold compares a count with a per-lamp-row rate, as the controllers' reporting
    always has; in practice only hours without any detection qualify.
    """
    summary = summarize_traffic(hourly).select("device_id", "average_activity")
    return (hourly.join(summary, "device_id")
            .where(F.col("detections") < F.col("average_activity") * F.lit(float(factor)))
            .select("device_id", "hour", "detections"))


def low_traffic_hours(readings: DataFrame, as_of: dt.datetime, days: float = 7,
                      factor: float = LOW_TRAFFIC_FACTOR) -> DataFrame:
    return find_low_traffic_hours(hourly_traffic(readings, as_of, days), factor)


def _optimisation_inputs(readings: DataFrame, as_of: dt.datetime, days: float,
                         watts_per_light: float, cost_per_kwh: float) -> DataFrame:
    """Per device with both traffic and energy data: peak hour, sorted low hours, daily cost."""
    hourly = hourly_traffic(readings, as_of, days)
    summary = summarize_traffic(hourly)
    low = (find_low_traffic_hours(hourly).groupBy("device_id")
           .agg(F.sort_array(F.collect_list("hour")).alias("low_hours")))
    cost = energy.energy_summary(readings, as_of, days, watts_per_light, cost_per_kwh).select(
        "device_id", "average_daily_cost")
    return (summary.join(cost, "device_id")
            .join(low, "device_id", "left")
            .withColumn("low_hours", F.coalesce("low_hours", F.array().cast("array<int>"))))


def suggestions_from(inputs: DataFrame) -> DataFrame:
    hours_text = F.concat(F.lit("["), F.array_join(F.transform("low_hours", lambda h: h.cast("string")), ", "),
                          F.lit("]"))
    dimming = F.when(F.size("low_hours") > 0, F.struct(
        F.lit("dimming").alias("type"),
        F.concat(F.lit("Reduce brightness during low-traffic hours: "), hours_text).alias("description"),
        F.lit(int(DIMMING_SAVING * 100)).alias("potential_savings_percent")))
    adaptive = F.struct(
        F.lit("adaptive_timing").alias("type"),
        F.format_string("Optimize activation timing based on peak hour (%d:00)", F.col("peak_hour")).alias("description"),
        F.lit(int(ADAPTIVE_TIMING_SAVING * 100)).alias("potential_savings_percent"))
    return (inputs.select("device_id", F.array_compact(F.array(dimming, adaptive)).alias("s"))
            .select("device_id", F.posexplode("s").alias("pos", "s"))
            .select("device_id", (F.col("pos") + 1).cast("int").alias("seq"), "s.type", "s.description",
                    "s.potential_savings_percent"))


def energy_suggestions(readings: DataFrame, as_of: dt.datetime, days: float = 7,
                       watts_per_light: float = energy.WATTS_PER_LIGHT,
                       cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    """Dimming in low-traffic hours (when there are any), then always adaptive timing."""
    return suggestions_from(_optimisation_inputs(readings, as_of, days, watts_per_light, cost_per_kwh))


def savings_from(inputs: DataFrame) -> DataFrame:
    cdc = F.col("average_daily_cost")
    saving = F.when(F.size("low_hours") > 0, cdc * F.lit(ADAPTIVE_TIMING_SAVING) + cdc * F.lit(DIMMING_SAVING)) \
        .otherwise(cdc * F.lit(ADAPTIVE_TIMING_SAVING))
    return inputs.select("device_id", cdc.alias("current_daily_cost"), r2(saving).alias("estimated_daily_savings"),
                         r2(saving * F.lit(30.0)).alias("estimated_monthly_savings"))


def savings_estimate(readings: DataFrame, as_of: dt.datetime, days: float = 7,
                     watts_per_light: float = energy.WATTS_PER_LIGHT,
                     cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    """Savings from the suggestions: 10 % of the rounded daily cost, plus 20 % with dimming."""
    return savings_from(_optimisation_inputs(readings, as_of, days, watts_per_light, cost_per_kwh))
