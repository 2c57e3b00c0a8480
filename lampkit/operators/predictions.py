"""Stored model predictions: per-device listings and a check of failure calls against alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampkit.functions.columns import epoch_micros

PREDICTION_COLUMNS = ["id", "prediction_type", "timestamp", "prediction_value", "prediction_label", "confidence",
                      "features", "model_version", "model_name", "created_at"]


def _of_type(predictions: DataFrame, prediction_type: str | None) -> DataFrame:
    if prediction_type:
        return predictions.where(F.col("prediction_type") == F.lit(prediction_type))
    return predictions


def list_predictions(predictions: DataFrame, prediction_type: str | None = None, limit: int = 100) -> DataFrame:
    """Each device's newest ``limit`` predictions (timestamp, then id, descending), ranked."""
    w = Window.partitionBy("device_id").orderBy(F.col("timestamp").desc(), F.col("id").desc())
    return (_of_type(predictions, prediction_type).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= limit)
            .select("device_id", F.col("rank").cast("int").alias("rank"), *PREDICTION_COLUMNS))


def latest_predictions(predictions: DataFrame, prediction_type: str | None = None) -> DataFrame:
    """Each device's single newest prediction, as a ``max_by`` aggregate (partial before shuffle)."""
    newest = F.max_by(F.struct(*PREDICTION_COLUMNS), F.struct("timestamp", "id"))
    return (_of_type(predictions, prediction_type).groupBy("device_id").agg(newest.alias("p"))
            .select("device_id", *[F.col(f"p.{c}").alias(c) for c in PREDICTION_COLUMNS]))


def failure_prediction_hits(predictions: DataFrame, alerts: DataFrame, horizon_hours: float = 24) -> DataFrame:
    """Per device: failure calls followed by a fault alert within the horizon, and normal calls
    that were (false calm).

    Alert times are grouped into horizon-wide buckets per device; a prediction only needs its own
    bucket and the next one, so each prediction meets a short list of alert times rather than
    being paired with every alert of its device.
    """
    width = int(horizon_hours * 3_600_000_000)

    def bucket(ts: str) -> Column:
        return F.floor(epoch_micros(ts) / F.lit(width)).cast("long")

    faults = alerts.where(F.col("alert_type") == "fault").select("device_id", F.col("created_at").alias("t"))
    per_bucket = faults.groupBy("device_id", bucket("t").alias("b")).agg(F.collect_list("t").alias("times"))
    # Each bucket also serves predictions of the bucket before it.
    reach = (per_bucket.select("device_id", "b", "times")
             .unionByName(per_bucket.select("device_id", (F.col("b") - 1).alias("b"), "times"))
             .groupBy("device_id", "b").agg(F.flatten(F.collect_list("times")).alias("times")))
    preds = (predictions.where(F.col("prediction_type") == "failure")
             .select("device_id", "timestamp", "prediction_label", bucket("timestamp").alias("b")))
    end = F.timestamp_add("MICROSECOND", F.lit(width), F.col("timestamp"))
    hit = F.coalesce(F.exists("times", lambda t: (t > F.col("timestamp")) & (t <= end)), F.lit(False))
    marked = preds.join(reach, ["device_id", "b"], "left").withColumn("_hit", hit)
    return marked.groupBy("device_id").agg(
        F.count(F.when(F.col("prediction_label") == "failure", 1)).alias("predicted_failures"),
        F.count(F.when((F.col("prediction_label") == "failure") & F.col("_hit"), 1)).alias("hits"),
        F.count(F.when(F.col("prediction_label") == "normal", 1)).alias("normal_predictions"),
        F.count(F.when((F.col("prediction_label") == "normal") & F.col("_hit"), 1)).alias("false_calm"))
