"""All stored readings in one table laid out by date, which reports can read day by day.

Some controllers send milliseconds since boot or a time far ahead. Their readings would lie in 1970 or next
year, out of reach of every report over the last days. The store files such a reading under the time at
which it was stored: ``event_time`` is the reading's own time if its clock can be right, and ``date`` is its day.

Adding readings is safe to repeat. Only rows that the store lacks are appended, looked up in the days that
the new rows belong to. One job at a time may write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lampkit import schemas
from lampkit.functions.columns import FIRST_SERVICE, ts_lit

STORE_SCHEMA = T.StructType([*schemas.READINGS.fields, T.StructField("event_time", T.TimestampNTZType()),
                             T.StructField("date", T.DateType())])


def wrong_clock() -> Column:
    """Whether a reading's time counts from a restart, or is more than a day later than its storage."""
    ahead = F.col("timestamp") > F.col("created_at") + F.expr("INTERVAL 1 DAY")
    return F.coalesce((F.col("timestamp") < ts_lit(FIRST_SERVICE)) | ahead, F.col("timestamp").isNull())


def with_event_time(readings: DataFrame) -> DataFrame:
    """Readings in the store's columns. Without a storage time a reading keeps its own."""
    event_time = F.when(wrong_clock(), F.coalesce("created_at", "timestamp")).otherwise(F.col("timestamp"))
    return (readings.select(*schemas.READINGS.fieldNames()).withColumn("event_time", event_time)
            .withColumn("date", F.to_date("event_time")))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The whole store; a condition on ``date`` opens only the folders of those days."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def add_readings(readings: DataFrame, path: str) -> DataFrame:
    """Add the readings that the store lacks, each to its own date; returns the store.

    A reading is known by its id, and counts once if it is repeated. Rows are gathered by date before they are
    written, so that a day gets few files; a busy day is still written by many tasks.
    """
    spark, new = readings.sparkSession, with_event_time(readings)
    try:
        stored = read_store(spark, path)
        days = [r.date for r in new.select("date").distinct().collect()]  # as many as there are days
        new = new.join(stored.where(F.col("date").isin(days)).select("id"), "id", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    # Ids alone tell whether any repeats. Whole readings are shuffled for that only if one does.
    if not new.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).isEmpty():
        new = new.dropDuplicates(["id"])
    new.select(*STORE_SCHEMA.fieldNames()).hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(path)
    return read_store(spark, path)
