"""The controller's own sensor and switching rules, recomputed fleet-wide as checks.

These re-derive what each controller computes on board (scaled light values, the switching
rule, the fault rule, its summary counts) so that firmware drift or broken sensors show up
as rows that disagree with what the controller reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampkit.functions.columns import DARK_ABOVE, FAULT_ABOVE, scale_raw


def scale_ldr(readings: DataFrame) -> DataFrame:
    """Recomputed 0..100 ambient and lamp values from raw counts, and whether they agree."""
    ambient = scale_raw("ambient_light_raw")
    lamps = F.transform("lights", lambda l: scale_raw(l["ldr_raw"]))
    lamps_ok = F.when(F.col("lights").isNull(), F.lit(True)).otherwise(
        F.forall("lights", lambda l: scale_raw(l["ldr_raw"]).cast("double") == l["ldr_value"]))
    consistent = F.coalesce((ambient.cast("double") == F.col("ambient_light")) & lamps_ok, F.lit(False))
    return readings.select(F.col("id").alias("reading_id"), ambient.alias("ambient_scaled"),
                           lamps.alias("ldr_scaled"), consistent.alias("consistent"))


def _lamp_entries(readings: DataFrame, *cols: str) -> DataFrame:
    return (readings.select(F.col("id").alias("reading_id"), *cols, F.posexplode("lights").alias("pos", "lamp"))
            .withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos"))


def expected_lamp_state(readings: DataFrame, dark_above: float = DARK_ABOVE) -> DataFrame:
    """Each lamp against the switching rule: on exactly when dark and motion is seen."""
    e = _lamp_entries(readings, "ambient_light")
    is_dark = F.col("ambient_light") > F.lit(dark_above)
    expected = is_dark & F.col("lamp.ir_sensor")
    return e.select("reading_id", "position", F.col("lamp.id").alias("light_id"), is_dark.alias("is_dark"),
                    expected.alias("expected_on"), F.col("lamp.light_state").alias("light_state"),
                    (expected == F.col("lamp.light_state")).alias("matches"))


def detect_lamp_faults(readings: DataFrame, fault_above: float = FAULT_ABOVE) -> DataFrame:
    """A lit lamp whose own sensor still reads dark is faulty; compared with the reported flag."""
    e = _lamp_entries(readings)
    fault = F.col("lamp.light_state") & (F.col("lamp.ldr_value") > F.lit(fault_above))
    return e.select("reading_id", "position", F.col("lamp.id").alias("light_id"), fault.alias("fault"),
                    F.col("lamp.fault_detected").alias("reported"),
                    (fault == F.col("lamp.fault_detected")).alias("agrees"))


def count_lamps(readings: DataFrame) -> DataFrame:
    """Lamps on and lamps on-and-faulty per reading, and whether the summary counts agree."""
    on = F.size(F.filter("lights", lambda l: F.coalesce(l["light_state"], F.lit(False))))
    faulty = F.size(F.filter("lights", lambda l: F.coalesce(l["light_state"] & l["fault_detected"], F.lit(False))))
    lamps_on = F.when(F.col("lights").isNull(), F.lit(None)).otherwise(on).cast("int")
    lamps_faulty = F.when(F.col("lights").isNull(), F.lit(None)).otherwise(faulty).cast("int")
    matches = F.coalesce((lamps_on == F.col("active_lights_count")) & (lamps_faulty == F.col("faulty_lights_count")),
                         F.lit(False))
    return readings.select(F.col("id").alias("reading_id"), lamps_on.alias("lamps_on"),
                           lamps_faulty.alias("lamps_faulty"), matches.alias("summary_matches"))


def lamp_health(readings: DataFrame) -> DataFrame:
    """Per lamp (controller id, lamp id) over all its entries: how often it was lit, how often
    it was lit and flagged faulty, its mean LDR while lit, and its last faulty reading.

    A lamp whose lit LDR creeps towards the fault level, or whose fault rate rises, is a
    replacement candidate. One partial aggregate per lamp, so a busy controller costs no more
    than its share.
    """
    e = readings.select("device_id", "timestamp", F.explode("lights").alias("lamp"))
    lit = F.coalesce(F.col("lamp.light_state"), F.lit(False))
    faulty = lit & F.coalesce(F.col("lamp.fault_detected"), F.lit(False))
    return (e.groupBy("device_id", F.col("lamp.id").alias("light_id"))
            .agg(F.count(F.lit(1)).alias("entries"), F.count(F.when(lit, 1)).alias("lit_entries"),
                 F.count(F.when(faulty, 1)).alias("faulty_entries"),
                 F.avg(F.when(lit, F.col("lamp.ldr_value"))).alias("mean_lit_ldr"),
                 F.max(F.when(faulty, F.col("timestamp"))).alias("last_fault_at"))
            .withColumn("fault_rate", F.try_divide(F.col("faulty_entries").cast("double"), F.col("lit_entries")))
            .select("device_id", "light_id", "entries", "lit_entries", "faulty_entries", "fault_rate", "mean_lit_ldr",
                    "last_fault_at"))
