"""Continuous telemetry ingest: parse, validate, quarantine, register and append.

Each message is parsed once. One query writes every message to ``{store}/messages``, partitioned
by outcome: accepted messages as stored readings (id = message id, created_at = receive time),
rejected lines with their reason. A second query streams the accepted rows back from that folder,
de-duplicates controller ids not in the registry in streaming state (bounded by fleet size) and
appends them to ``{store}/new_devices``; :func:`registry` joins them to the registry snapshot.
Both write through Spark's file sink, so a replayed micro-batch is never committed twice, and
both keep their progress in checkpoints.

Late or out-of-order messages are never dropped: there is no watermark, as every reading is
kept and later reports order by event time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampkit import schemas
from lampkit.sources import telemetry
from lampkit.streaming.common import append_to_files, read_stream, run_to_end

ACCEPTED, REJECTED = "accepted", "rejected"


@dataclass
class IngestPaths:
    store: str
    checkpoints: str

    @property
    def messages(self) -> str:
        return f"{self.store}/messages"

    @property
    def new_devices(self) -> str:
        return f"{self.store}/new_devices"


def outcomes(parsed: DataFrame) -> DataFrame:
    """Every parsed message in one layout: the stored reading columns and the reject reason."""
    accepted = F.col("reason").isNull()
    return parsed.select(F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
                         F.col("msg_id").alias("id"), *telemetry.reading_columns(),
                         F.col("received_at").alias("created_at"), "msg_id", "received_at", "reason")


def stored_readings(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The readings the stream has stored."""
    rows = spark.read.parquet(paths.messages).where(F.col("outcome") == ACCEPTED)
    return rows.select("id", *telemetry.READING_COLUMNS, "created_at")


def stored_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The quarantined lines with their reason."""
    rows = spark.read.parquet(paths.messages).where(F.col("outcome") == REJECTED)
    return rows.select("msg_id", "device_id", "received_at", "reason")


def ingest_stream(spark: SparkSession, landing: str, devices: DataFrame, paths: IngestPaths,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest until the landing folder is caught up; returns the stored readings."""
    raw = read_stream(spark, landing, schemas.RAW_MESSAGES, max_files_per_trigger)
    messages = outcomes(telemetry.parse_messages(raw))
    run_to_end(append_to_files(messages, paths.messages, f"{paths.checkpoints}/messages", partition_by=["outcome"]))
    # The sink folder read back as a stream: its partition column comes last.
    schema = T.StructType([f for f in messages.schema.fields if f.name != "outcome"]
                          + [messages.schema["outcome"]])
    stored = spark.readStream.schema(schema).parquet(paths.messages).where(F.col("outcome") == ACCEPTED)
    known = devices.select(F.col("id").alias("device_id"))
    unseen = (stored.select("device_id", F.col("created_at").alias("first_seen"))
              .join(known, "device_id", "left_anti").dropDuplicates(["device_id"]))
    run_to_end(append_to_files(unseen, paths.new_devices, f"{paths.checkpoints}/new_devices"))
    return stored_readings(spark, paths)


def registry(devices: DataFrame, spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The registry snapshot plus every controller the stream has seen that it lacked."""
    new = spark.read.parquet(paths.new_devices)
    rows = new.groupBy("device_id").agg(F.min("first_seen").alias("at")).select(
        F.col("device_id").alias("id"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("location_name"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), F.lit("active").alias("status"),
        F.col("at").alias("created_at"), F.col("at").alias("updated_at"),
        F.lit(None).cast("string").alias("configuration"))
    return devices.unionByName(rows.join(devices.select("id"), "id", "left_anti"))
