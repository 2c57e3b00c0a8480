"""Preparation of a training corpus: filter, deduplicate, mask secrets, mix and tokenize documents.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is written and read
again as the next stage's documents. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampkit.llm import mixing, near_duplicates, quality_rules, secret_scan, tokens
from lampkit.llm.queries import CORPUS_WEIGHTS, corpus_levels
from lampkit.llm.tables import stored
from lampkit.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that pass the text rules under their source's record."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in the texts and correct the texts' lengths."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Draw the mixture: documents of groups short of their weight are repeated, others thinned out."""
    return mixing.mixture(docs, corpus_levels(), CORPUS_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the token ids of each text."""
    return tokens.encode_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus_{name.replace(' ', '_')}")
    return docs
