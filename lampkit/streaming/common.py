"""Shared pieces of the streaming jobs: sources, sinks and run helpers.

Appended outputs use Spark's file sink, which records each committed micro-batch in its own
metadata log: a batch replayed after a failure is never written twice, and readers of the sink
folder see committed batches only. Every query keeps its progress and state in a checkpoint
folder, so a stopped stream resumes where it left off.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from lampkit.session import is_local_path, local_path


#: Files that a micro-batch takes from a landing folder at most, so that a long backlog comes in steps.
FILES_PER_TRIGGER = 500
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, on disk rather than in the executors' memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a landing folder, or over one Parquet file by name."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
    if is_local_path(path) and os.path.isfile(local_path(path)):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_source(tables_dir: str, name: str) -> str:
    """The landing path of a stored table: its folder, or its single Parquet file."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    partition_by: list[str] | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start an exactly-once append of ``df`` into a Parquet folder."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "5 seconds")
    return writer.start(path)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to catch up and stop."""
    for q in queries:
        q.awaitTermination()


class BatchLog:
    """A keyed table that micro-batches add to, one partial row for each key they touch.

    ``merge`` turns partial rows of the same key into one. Every ``compact_every`` micro-batches the log is merged
    into a base table, so that a read costs one row a key and the latest few batches. A replayed micro-batch counts once.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], merge: Callable[[DataFrame], DataFrame], compact_every: int = 20):
        self.spark, self.path, self.key, self.merge, self.compact_every = spark, path, key, merge, compact_every

    def _base(self) -> tuple[int, DataFrame | None]:
        """The last micro-batch in the newest base table, and that table."""
        try:
            newest = self.spark.read.schema("upto long, base string").parquet(f"{self.path}/bases").orderBy(F.desc("upto")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return (newest.upto, self.spark.read.parquet(newest.base)) if newest else (-1, None)

    def rows(self) -> DataFrame:
        """The merged table as of the last micro-batch."""
        upto, base = self._base()
        new = self.spark.read.parquet(f"{self.path}/batches").where(F.col("batch_id") > upto)
        new = new.dropDuplicates([*self.key, "batch_id"]).drop("batch_id")
        return self.merge(new if base is None else base.unionByName(new))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(f"{self.path}/batches")
        if batch_id - self._base()[0] >= self.compact_every:
            base = f"{self.path}/merged/{uuid.uuid4().hex}"
            self.rows().write.parquet(base)
            self.spark.createDataFrame([(batch_id, base)], "upto long, base string").coalesce(1).write.mode("append").parquet(f"{self.path}/bases")
