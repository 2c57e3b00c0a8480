"""Fault text messages, as the controllers send them, reproduced for the whole fleet.

A controller texts once per lamp per dark period: at the first reading that is dark, has a
GPS fix, sees motion at the lamp and reads the lamp's LDR above the fault level. A daylight
reading re-arms every lamp of the controller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampkit.functions.columns import DARK_ABOVE, FAULT_ABOVE
from lampkit.operators.sequence import DeviceSequence

#: Map link used in the text message; latitude and longitude follow with six decimals.
MAP_LINK = "https://maps.google.com/?q="


def fault_notifications(readings: DataFrame, dark_above: float = DARK_ABOVE, fault_above: float = FAULT_ABOVE,
                        segment_rows: int | None = None) -> DataFrame:
    """One row per (device, lamp id, dark period) at the first qualifying reading.

    Periods are numbered by a running count of daylight readings per device; null ambient
    light neither re-arms nor qualifies.
    """
    ready = (F.col("ambient_light") > F.lit(dark_above)) & F.coalesce(F.col("gps_valid"), F.lit(False))
    lamp_ids = F.array_distinct(F.transform(
        F.filter("lights", lambda l: F.coalesce(l["ir_sensor"] & (l["ldr_value"] > F.lit(fault_above)), F.lit(False))),
        lambda l: l["id"]))
    # Of a lamp list only the ids to report are shuffled by device.
    rows = readings.select("device_id", "id", "timestamp", "gps_latitude", "gps_longitude", F.when(ready, lamp_ids).alias("_lamps"),
                           F.when(F.col("ambient_light") <= F.lit(dark_above), 1).otherwise(0).alias("_daylight"))
    seq = DeviceSequence(rows, carry=["_daylight"], segment_rows=segment_rows)
    periods = seq.apply(lambda w: {"_period": seq.running_sum("_daylight")})
    candidates = (periods.select("device_id", "_period", "id", "timestamp", "gps_latitude", "gps_longitude",
                                 F.explode_outer("_lamps").alias("light_id"))
                  .where(F.col("light_id").isNotNull()))
    first = (candidates.groupBy("device_id", "light_id", "_period")
             .agg(F.min_by(F.struct("id", "timestamp", "gps_latitude", "gps_longitude"),
                           F.struct("timestamp", "id")).alias("n")))
    return first.select("device_id", "light_id", F.col("n.id").alias("reading_id"), F.col("n.timestamp").alias("timestamp"),
                        F.col("n.gps_latitude").alias("gps_latitude"), F.col("n.gps_longitude").alias("gps_longitude"))


def notification_text(notices: DataFrame) -> DataFrame:
    """The text message of each notice: lamp number and a map link at six decimals.

    A notice without both coordinates has no message (there is no link to write).
    """
    message = F.format_string("Fault detected in light: %d Location: " + MAP_LINK + "%.6f,%.6f",
                              F.col("light_id"), F.col("gps_latitude"), F.col("gps_longitude"))
    located = F.col("gps_latitude").isNotNull() & F.col("gps_longitude").isNotNull()
    return notices.select("device_id", "light_id", "reading_id", F.when(located, message).alias("message"))
