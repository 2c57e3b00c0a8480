"""Per-reading features shared by model training and scoring.

Row-local features (calendar, ambient transforms, widened lamp columns and their summaries)
are plain projections. Sequence features (rolling statistics, changes, lags, failure labels,
position within the device) are evaluated in a single :class:`DeviceSequence` pass, so all
of them share one shuffle and one sort per device segment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampkit.functions.columns import LAMPS_PER_DEVICE, hour, hours_between, through_lambda, ts_lit, weekday
from lampkit.operators.readings import eligible_readings, widen_lamps, widened_lamp_names
from lampkit.operators.sequence import DeviceSequence

SIGNALS = ("ambient_light", "active_lights_count", "faulty_lights_count")
WINDOW_SIZE = 10
LAGS = (1, 3, 6)
FAILURE_LEADS = (3, 6)
#: Rows at the start of each device that lack enough history for the sequence features.
WARM_UP_ROWS = 6
ANOMALY_K = 2.0


def calendar_columns(ts: str = "timestamp") -> list[Column]:
    h = hour(ts)
    d = weekday(ts)
    return [h.alias("hour"), d.alias("day_of_week"), F.when(d >= 5, 1).otherwise(0).alias("is_weekend"),
            F.when((h >= 20) | (h <= 6), 1).otherwise(0).alias("is_night")]


def ambient_columns() -> list[Column]:
    a = F.col("ambient_light")
    log = F.when(a > -1, F.log1p(a))
    return [(a * a).alias("ambient_light_squared"), log.alias("ambient_light_log")]


def lamp_ldr_columns(n: int = LAMPS_PER_DEVICE) -> list[Column]:
    """Mean, sample deviation, min and max of the widened lamp LDR values, skipping nulls."""
    xs = [F.col(f"light_{i}_ldr") for i in range(1, n + 1)]
    cnt = sum((F.when(x.isNotNull(), 1).otherwise(0) for x in xs[1:]), F.when(xs[0].isNotNull(), 1).otherwise(0))
    total = F.lit(0.0)
    for x in xs:
        total = total + F.coalesce(x, F.lit(0.0))
    mean = F.when(cnt > 0, total / cnt)
    sq = F.lit(0.0)
    for x in xs:
        sq = sq + F.coalesce((x - mean) * (x - mean), F.lit(0.0))
    std = F.when(cnt > 1, F.sqrt(sq / (cnt - 1)))
    return [mean.alias("mean_light_ldr"), std.alias("std_light_ldr"),
            F.least(*xs).alias("min_light_ldr"), F.greatest(*xs).alias("max_light_ldr")]


def lamp_rate_columns(n: int = LAMPS_PER_DEVICE) -> list[Column]:
    """Faulty and lit lamp totals from the widened flags, and rates over the lamp column count."""
    faults = sum((F.coalesce(F.col(f"light_{i}_fault"), F.lit(0)) for i in range(2, n + 1)),
                 F.coalesce(F.col("light_1_fault"), F.lit(0)))
    active = sum((F.coalesce(F.col(f"light_{i}_state"), F.lit(0)) for i in range(2, n + 1)),
                 F.coalesce(F.col("light_1_state"), F.lit(0)))
    return [faults.cast("int").alias("total_faults"), (faults / F.lit(float(n))).alias("fault_rate"),
            active.cast("int").alias("total_active"), (active / F.lit(float(n))).alias("active_rate")]


def rolling_columns(w, window_size: int = WINDOW_SIZE, signals: Sequence[str] = SIGNALS) -> dict[str, Column]:
    frame = w.rowsBetween(-(window_size - 1), Window.currentRow)
    out = {}
    for c in signals:
        x = F.col(c).cast("double")
        out[f"{c}_rolling_mean"] = F.avg(x).over(frame)
        out[f"{c}_rolling_std"] = F.stddev_samp(x).over(frame)
        out[f"{c}_rolling_min"] = F.min(x).over(frame)
        out[f"{c}_rolling_max"] = F.max(x).over(frame)
    return out


def change_columns(w, signals: Sequence[str] = SIGNALS) -> dict[str, Column]:
    out = {}
    for c in signals:
        x = F.col(c).cast("double")
        prev = F.lag(x, 1).over(w)
        out[f"{c}_diff"] = x - prev
        out[f"{c}_pct_change"] = F.try_divide(x, prev) - F.lit(1.0)
    return out


def lag_columns(w, lags: Sequence[int] = LAGS, signals: Sequence[str] = SIGNALS) -> dict[str, Column]:
    return {f"{c}_lag_{n}": F.lag(F.col(c), n).over(w) for c in signals for n in lags}


def failure_label(w, leads: Sequence[int] = FAILURE_LEADS) -> Column:
    hits = [F.coalesce(F.lead("faulty_lights_count", n).over(w) > 0, F.lit(False)) for n in leads]
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    return F.when(any_hit, 1).otherwise(0)


#: The 67 model inputs, in model order.
FEATURE_COLUMNS: list[str] = (
    ["ambient_light", "ambient_light_raw", "is_dark", "active_lights_count", "faulty_lights_count"]
    + widened_lamp_names()
    + ["hour", "day_of_week", "is_weekend", "is_night", "ambient_light_squared", "ambient_light_log",
       "time_since_start"]
    + [f"{c}_{s}" for c in SIGNALS for s in ("rolling_mean", "rolling_std", "rolling_min", "rolling_max", "diff",
                                             "pct_change")]
    + ["mean_light_ldr", "std_light_ldr", "min_light_ldr", "max_light_ldr", "total_faults", "fault_rate",
       "total_active", "active_rate"]
    + [f"{c}_lag_{n}" for c in SIGNALS for n in LAGS]
)


def device_start(readings: DataFrame) -> DataFrame:
    """Each device's first timestamp (a partial aggregate; joins back as a small table)."""
    return readings.groupBy("device_id").agg(F.min("timestamp").alias("_start"))


def build_features(readings: DataFrame, window_size: int = WINDOW_SIZE, target: str | None = None,
                   segment_rows: int | None = None, known_start: str | None = None, strict_dropna: bool = False) -> DataFrame:
    """All per-reading features, plus ``position`` (1-based within the device) and an optional
    label (``"failure"`` or ``"anomaly"``). Warm-up rows are kept; see :func:`past_warm_up`.

    A caller that holds only some of a device's rows names the column with the device's first time, ``known_start``.
    With ``strict_dropna`` only rows with a value in every column remain, lamps and GPS fix included; a
    change from zero has no ratio but counts as a value.
    """
    base = readings.withColumn("_one", F.lit(1))
    before = max(window_size - 1, max(LAGS))
    after = max(FAILURE_LEADS) if target == "failure" else 0
    seq = DeviceSequence(base, before=before, after=after, carry=["_one"],
                         minimum=[] if known_start else ["timestamp"], segment_rows=segment_rows)

    def windows(w):
        cols = {"position": seq.running_sum("_one"),
                "_start": F.col(known_start) if known_start else seq.device_min("timestamp")}
        cols.update(rolling_columns(w, window_size))
        cols.update(change_columns(w))
        cols.update(lag_columns(w))
        if target == "failure":
            cols["target_failure"] = failure_label(w)
        return cols

    # Row-local columns are added after the window so the shuffle carries only the readings.
    seqd = seq.apply(windows).drop("_one")
    out = (widen_lamps(seqd)
           .select("*", *calendar_columns(), *ambient_columns(), *lamp_ldr_columns(), *lamp_rate_columns(),
                   through_lambda(hours_between("_start", "timestamp")).alias("time_since_start"))
           .drop("_start"))
    if target == "anomaly":
        out = label_anomalies(out)
    return complete_rows(out) if strict_dropna else out


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows without a missing value. Only a ratio to a previous zero may be missing, if there was a change."""
    ratios = [f"{c}_pct_change" for c in SIGNALS]
    kept = features.where(F.forall(F.array(*[F.col(c).isNotNull() for c in features.columns if c not in ratios]), lambda known: known))
    for c in SIGNALS:
        kept = kept.where(F.col(f"{c}_pct_change").isNotNull() | (F.col(f"{c}_diff") != 0))
    return kept


def past_warm_up(features: DataFrame, warm_up: int = WARM_UP_ROWS) -> DataFrame:
    return features.where(F.col("position") > warm_up)


def feature_vector(features: DataFrame) -> Column:
    """The ordered 67 feature values as ``array<double>``, nulls as 0."""
    def value(c: str) -> Column:
        x = F.col(c)
        if c == "is_dark":
            x = F.when(x, 1.0).when(~x, 0.0)
        return F.coalesce(x.cast("double"), F.lit(0.0))
    return F.array(*[value(c) for c in FEATURE_COLUMNS])


def feature_rows(readings: DataFrame, target: str | None = None, segment_rows: int | None = None) -> DataFrame:
    """The 67 features of every reading past its device's warm-up, each in its own column."""
    feats = past_warm_up(build_features(readings, target=target, segment_rows=segment_rows))
    return feats.select(F.col("id").alias("reading_id"), "device_id", "timestamp", *FEATURE_COLUMNS,
                        *(["target_failure"] if target == "failure" else []))


def as_matrix(rows: DataFrame) -> DataFrame:
    """Feature rows with their features as one vector."""
    return rows.select("reading_id", "device_id", "timestamp", feature_vector(rows).alias("features"),
                       *[c for c in rows.columns if c == "target_failure"])


def feature_matrix(readings: DataFrame, target: str | None = None, segment_rows: int | None = None) -> DataFrame:
    """``(reading_id, device_id, features)`` for every reading past its device's warm-up."""
    return as_matrix(feature_rows(readings, target, segment_rows))


def label_anomalies(readings: DataFrame, k: float = ANOMALY_K) -> DataFrame:
    """``target_anomaly`` = 1 when ambient light is more than k sample deviations from the device mean."""
    stats = readings.groupBy("device_id").agg(F.avg("ambient_light").alias("_m"),
                                              F.stddev_samp("ambient_light").alias("_s"))
    hit = F.abs(F.col("ambient_light") - F.col("_m")) > F.lit(float(k)) * F.col("_s")
    return (readings.join(stats, "device_id", "left")
            .withColumn("target_anomaly", F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0))
            .drop("_m", "_s"))


def label_failures(readings: DataFrame, leads: Sequence[int] = FAILURE_LEADS,
                   segment_rows: int | None = None) -> DataFrame:
    """``target_failure`` = 1 when a lamp is faulty exactly n readings later, for some n in leads."""
    rows = readings.select("device_id", "id", "timestamp", "faulty_lights_count")
    seq = DeviceSequence(rows, after=max(leads), segment_rows=segment_rows)
    return seq.apply(lambda w: {"target_failure": failure_label(w, leads)})


def time_since_start(readings: DataFrame) -> DataFrame:
    return (readings.select("id", "device_id", "timestamp").join(device_start(readings), "device_id", "left")
            .select(F.col("id").alias("reading_id"), hours_between("_start", "timestamp").alias("time_since_start")))


def sequence_features(readings: DataFrame, kind: str, window_size: int = WINDOW_SIZE, lags: Sequence[int] = LAGS,
                      segment_rows: int | None = None) -> DataFrame:
    """One family of sequence features (``rolling``, ``change`` or ``lag``) per reading."""
    rows = readings.select("device_id", "id", "timestamp", *SIGNALS)
    before = {"rolling": window_size - 1, "change": 1, "lag": max(lags)}[kind]
    seq = DeviceSequence(rows, before=before, segment_rows=segment_rows)
    build = {"rolling": lambda w: rolling_columns(w, window_size), "change": change_columns,
             "lag": lambda w: lag_columns(w, lags)}[kind]
    return seq.apply(build).withColumnRenamed("id", "reading_id").drop("device_id", "timestamp", *SIGNALS)


def training_rows(readings: DataFrame, as_of: dt.datetime, days: float = 30, min_readings: int = 100,
                  device_id: str | None = None, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    """The model training set: in-range readings of devices with enough of them.

    The range is the ``days`` before ``as_of`` unless ``start`` or ``end`` is given.
    """
    return eligible_readings(readings, start or as_of - dt.timedelta(days=days), end or as_of, min_readings, device_id)


def training_features(readings: DataFrame, as_of: dt.datetime, days: float = 30, min_readings: int = 100) -> DataFrame:
    """Features, each in its own column, and failure labels of the training set.

    Features are built from each device's whole history and the range is cut afterwards, so a
    reading has the same vector in training as when it is scored. The devices are picked before that, on the
    narrow readings; their list is short, as each has ``min_readings`` rows.
    """
    start = as_of - dt.timedelta(days=days)
    devices = training_rows(readings, as_of, days, min_readings).select("device_id").distinct()
    return (feature_rows(readings.join(F.broadcast(devices), "device_id", "left_semi"), target="failure")
            .where(F.col("timestamp").between(ts_lit(start), ts_lit(as_of))))


def training_matrix(readings: DataFrame, as_of: dt.datetime, days: float = 30, min_readings: int = 100) -> DataFrame:
    """Feature vectors and failure labels of the training set."""
    return as_matrix(training_features(readings, as_of, days, min_readings))
