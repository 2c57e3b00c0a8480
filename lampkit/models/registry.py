"""Versions of a trained model, and the record of which one is in service.

Every version keeps its own folder. A log next to them has one entry for each version saved and for each change of
service, so that earlier versions can be found, compared and put back. One job at a time may write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Row, SparkSession
from pyspark.sql.utils import AnalysisException

from lampkit.session import new_version_path

LOG = "entry bigint, event string, path string, learned_before timestamp_ntz, train_rows bigint"
SAVED, SERVICE = "saved", "in service"


def missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


class ModelRegistry:
    """The versions of one model under ``root``; ``name`` tells the folders of their files apart."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.log, self.name = spark, f"{root}/{name}", name

    def entries(self) -> list[Row]:
        """All entries, oldest first: (entry, event, path, learned_before, train_rows)."""
        try:
            return self.spark.read.schema(LOG).parquet(self.log).orderBy("entry").collect()
        except AnalysisException as error:
            if missing_path(error):
                return []
            raise

    def _record(self, event: str, path: str, learned_before: dt.datetime | None, train_rows: int | None) -> None:
        entry = max((e.entry for e in self.entries()), default=0) + 1
        row = self.spark.createDataFrame([(entry, event, path, learned_before, train_rows)], LOG)
        row.coalesce(1).write.mode("append").parquet(self.log)

    def save(self, save: Callable[[SparkSession, str], None], learned_before: dt.datetime, train_rows: int) -> str:
        """Save a model as a new version, with the end of the time it learned from; returns its path."""
        path = new_version_path(self.spark, f"models/{self.name}")
        save(self.spark, path)
        self._record(SAVED, path, learned_before, train_rows)
        return path

    def put_in_service(self, path: str) -> None:
        """Let the saved version at ``path`` serve from now on."""
        version = next(e for e in self.entries() if e.path == path and e.event == SAVED)
        self._record(SERVICE, path, version.learned_before, version.train_rows)

    def in_service(self, learned_before: dt.datetime | None = None) -> Row | None:
        """The version in service; with a time, the last one in service that learned from nothing later."""
        served = [e for e in self.entries() if e.event == SERVICE and (learned_before is None or e.learned_before <= learned_before)]
        return served[-1] if served else None
