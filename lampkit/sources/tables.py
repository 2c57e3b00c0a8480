"""Reading and writing the stored tables (readings, devices, alerts, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampkit import schemas
from lampkit.session import new_version_path


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table, projected to its declared columns and types.

    The scan is lazy, so column pruning and filters still reach the Parquet reader. A readings store laid out by
    date keeps the columns that file its rows, so that time bounds prune its folders.
    """
    df = spark.read.parquet(table_path(base, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    filed = [c for c in ("event_time", "date") if name == "readings" and c in df.columns]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] + filed)


def write_snapshot(df: DataFrame, spark: SparkSession, table: str, path: str | None = None, row_group_bytes: int | None = None) -> str:
    """Write ``df`` as a new snapshot version of ``table`` and return its folder.

    A snapshot never replaces the folder a running plan reads; each call takes a fresh one. Smaller row groups let more
    tasks share a large file.
    """
    target = path or new_version_path(spark, table)
    writer = df.write.mode("errorifexists")
    (writer.option("parquet.block.size", row_group_bytes) if row_group_bytes else writer).parquet(target)
    return target


def readings_from(source: DataFrame) -> DataFrame:
    """Readings in the stored layout from any source: Parquet, a JDBC table, a training CSV.

    A lamp list stored as JSON text (``lights_data``) is parsed with the lamp schema; text that
    does not parse gives a null list rather than failing the read. Extra columns are dropped and
    missing optional ones are null.
    """
    df = source
    if "lights" not in df.columns and "lights_data" in df.columns:
        df = df.withColumn("lights", F.from_json(F.col("lights_data"), schemas.LAMPS))
    have = set(df.columns)
    return df.select([(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in schemas.READINGS.fields])
