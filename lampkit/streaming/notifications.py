"""Fault text notices maintained on a stream of readings.

Per controller the state is the set of lamp ids already notified in the current dark period.
A daylight reading (ambient light at or below the darkness level) re-arms every lamp; a dark
reading with a GPS fix notifies each lamp that sees motion with its LDR above the fault level,
once. Readings are handled in arrival (id) order; a batch's rows for one controller are
gathered and sorted first. State is bounded by the fleet size and needs no timeout.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lampkit import schemas
from lampkit.functions.columns import DARK_ABOVE, FAULT_ABOVE
from lampkit.streaming.common import append_to_files, read_stream, run_to_end

OUTPUT = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("light_id", T.IntegerType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("gps_latitude", T.DoubleType()),
    T.StructField("gps_longitude", T.DoubleType()),
])

STATE = T.StructType([T.StructField("notified", T.ArrayType(T.IntegerType()))])


def notice_inputs(readings: DataFrame, dark_above: float = DARK_ABOVE, fault_above: float = FAULT_ABOVE) -> DataFrame:
    """Per reading: whether it re-arms, and the lamp ids that qualify for a notice."""
    daylight = F.col("ambient_light") <= F.lit(dark_above)
    ready = (F.col("ambient_light") > F.lit(dark_above)) & F.coalesce(F.col("gps_valid"), F.lit(False))
    lamp_ids = F.array_distinct(F.transform(
        F.filter("lights", lambda l: F.coalesce(l["ir_sensor"] & (l["ldr_value"] > F.lit(fault_above)), F.lit(False))),
        lambda l: l["id"]))
    return (readings.select("device_id", "id", "timestamp", "gps_latitude", "gps_longitude",
                            F.coalesce(daylight, F.lit(False)).alias("rearm"),
                            F.when(ready, F.array_compact(lamp_ids)).otherwise(F.array().cast("array<int>"))
                            .alias("lamp_ids"))
            .where(F.col("rearm") | (F.size("lamp_ids") > 0)))


def _advance(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Vectorised over the batch: re-arming readings number the dark periods, each lamp's first
    qualifying reading per period is a notice, and period 0 continues the stored period."""
    (device_id,) = key
    rows = pd.concat(list(chunks), ignore_index=True).sort_values("id", kind="stable").reset_index(drop=True)
    before = set(state.get[0]) if state.exists and state.get[0] is not None else set()
    rows["period"] = rows["rearm"].astype(int).cumsum()
    pairs = rows[~rows["rearm"]].explode("lamp_ids").dropna(subset=["lamp_ids"])
    pairs = pairs.assign(light_id=pairs["lamp_ids"].astype(int)).drop_duplicates(["period", "light_id"], keep="first")
    pairs = pairs[~((pairs["period"] == 0) & pairs["light_id"].isin(before))]
    last = int(rows["period"].iloc[-1]) if len(rows) else 0
    in_last = set(pairs.loc[pairs["period"] == last, "light_id"].tolist())
    notified = (before | in_last) if last == 0 else in_last
    state.update((sorted(int(x) for x in notified),))
    if len(pairs):
        out = pairs.sort_values("id", kind="stable")
        yield pd.DataFrame({"device_id": device_id, "light_id": out["light_id"].astype("int32"),
                            "reading_id": out["id"], "timestamp": out["timestamp"],
                            "gps_latitude": out["gps_latitude"], "gps_longitude": out["gps_longitude"]})


def notices(readings: DataFrame) -> DataFrame:
    return notice_inputs(readings).groupBy("device_id").applyInPandasWithState(
        _advance, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)


def run_notification_stream(spark: SparkSession, readings_source: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run until the readings are caught up; returns every notice written."""
    readings = read_stream(spark, readings_source, schemas.READINGS, max_files_per_trigger)
    run_to_end(append_to_files(notices(readings), out, checkpoint))
    return spark.read.parquet(out)
