"""Intermediate tables in the shared folder, and joins that broadcast only after counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampkit.session import new_version_path

#: A side of a join is broadcast up to this many rows; a larger one is shuffled.
BROADCAST_ROWS = 50_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, large: bool = False) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back.

    Later steps then read the table instead of computing it again, also after an executor is lost. A ``large``
    table is packed more tightly, and what was shuffled for it leaves the disks once it is written.
    """
    spark, path = df.sparkSession, new_version_path(df.sparkSession, name)
    if large:
        before = spark.conf.get(SHUFFLE_CLEANUP)
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_counted(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                 most: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a stored table of short rows: broadcast if it has at most ``most`` rows, else shuffled."""
    return left.join(F.broadcast(right) if right.count() <= most else right, on, how)
