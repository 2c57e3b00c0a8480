"""The lamp-failure classifier: a random forest over the 67 per-reading features.

Trained with MLlib on the training part of an exact stratified split, evaluated on the rest
and stored with its ordered feature list. Predictions give the predicted class, its
probability and the probability of failure.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampkit.models.evaluate import binary_metrics

TREES = 100
MAX_DEPTH = 10
SEED = 42
#: A partition of training rows takes about 200 MB of memory. Each one sends on its own counts for every node.
ROWS_PER_PARTITION = 400_000
#: From so many training rows on, the forest is grown in parts of so many trees. For each row it keeps a number a tree in
#: memory while it grows: for all trees at once they would take more room than the rows.
MANY_ROWS, TREES_AT_ONCE = 1_000_000, 50
_MIN_PARTS = "spark.sql.files.minPartitionNum"


@dataclass
class FailureModel:
    forests: list[RandomForestClassificationModel]  # parts of one forest, equal in size
    feature_names: list[str]
    single_class: float | None = None  # set when training saw one class only

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"features": self.feature_names, "single_class": self.single_class, "parts": len(self.forests)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")
        for part, forest in zip(_part_paths(path, len(self.forests)), self.forests):
            forest.write().save(part)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FailureModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        parts = 0 if meta.get("single_class") is not None else meta.get("parts", 1)
        forests = [RandomForestClassificationModel.load(part) for part in _part_paths(path, parts)]
        return FailureModel(forests=forests, feature_names=list(meta["features"]), single_class=meta.get("single_class"))


def _part_paths(path: str, parts: int) -> list[str]:
    return [f"{path}/forest" + (f"_{i}" if i else "") for i in range(parts)]


def train(train_rows: DataFrame, feature_names: list[str], features: str = "features", label: str = "label",
          trees: int = TREES, max_depth: int = MAX_DEPTH, seed: int = SEED) -> FailureModel:
    """Fit the forest on rows with an ``array<double>`` feature column and a 0/1 label.

    The rows are read several times, so store them first if they are costly to compute. Many rows are taken as they lie
    in their files: each of a forest's readings would otherwise shuffle all vectors anew. The forest keeps a
    compact copy of its own.
    """
    counts = {r["y"]: r["n"] for r in train_rows.groupBy(F.col(label).cast("double").alias("y")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return FailureModel(forests=[], feature_names=feature_names, single_class=float(next(iter(counts), 0.0)))
    n, spark = sum(counts.values()), train_rows.sparkSession
    parallelism = max(spark.sparkContext.defaultParallelism, n // ROWS_PER_PARTITION)
    many = n >= MANY_ROWS
    parts = trees // TREES_AT_ONCE if many and trees % TREES_AT_ONCE == 0 else 1
    rf = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=trees // parts, maxDepth=max_depth,
                                featureSubsetStrategy="sqrt", cacheNodeIds=not many, checkpointInterval=-1)
    data = train_rows.select(array_to_vector(features).alias("fv"), F.col(label).cast("double").alias("label"))
    if not many:
        # Rows arrive grouped by device, so a busy device would make one slow task: spread them evenly over the cores.
        data = data.repartition(parallelism)
    with _read_in_parts(spark, parallelism):
        return FailureModel(forests=[rf.setSeed(seed + i).fit(data) for i in range(parts)], feature_names=feature_names)


@contextmanager
def _read_in_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Files are read in at least so many parts within, unless they are too small for that."""
    before = spark.conf.get(_MIN_PARTS, None)
    spark.conf.set(_MIN_PARTS, str(parts))
    try:
        yield
    finally:
        spark.conf.set(_MIN_PARTS, before) if before else spark.conf.unset(_MIN_PARTS)


def predict(rows: DataFrame, model: FailureModel, features: str = "features") -> DataFrame:
    """Adds ``failure_probability``, ``probability`` (of the predicted class) and ``prediction``."""
    if not model.forests:
        p1 = F.lit(1.0 if model.single_class == 1.0 else 0.0)
        out = rows.withColumn("failure_probability", p1)
    else:
        out = rows.withColumn("fv", array_to_vector(features))
        for i, forest in enumerate(model.forests):
            out = (forest.transform(out).withColumn(f"_p{i}", vector_to_array("probability")[1])
                   .drop("rawPrediction", "probability", "prediction"))
        each = [F.col(f"_p{i}") for i in range(len(model.forests))]
        out = out.withColumn("failure_probability", sum(each[1:], each[0]) / len(each)).drop("fv", *[f"_p{i}" for i in range(len(each))])
    return (out.withColumn("probability", F.greatest(F.col("failure_probability"), 1 - F.col("failure_probability")))
            .withColumn("prediction", F.when(F.col("failure_probability") > 0.5, 1).otherwise(0)))


def evaluate(test_rows: DataFrame, model: FailureModel, features: str = "features", label: str = "label") -> dict:
    scored = predict(test_rows, model, features)
    return binary_metrics(scored, label, "prediction")
