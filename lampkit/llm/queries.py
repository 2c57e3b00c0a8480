"""The operators applied to whole tables: each function takes (spark, tables folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampkit.llm import (
    language,
    language_model,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    pieces,
    quality_classifier,
    quality_rules,
    secret_scan,
    tokens,
    vector_codes,
)
from lampkit.llm.tables import BROADCAST_ROWS, stored
from lampkit.sources.tables import table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _fold(folds: int):
    """A document's fold by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, from a network that learned from four fifths of the labels."""
    docs, held_out = _table(spark, base, "documents").select("doc_id", "text"), F.coalesce(_fold(5) == 0, F.lit(False))
    network = quality_classifier.train(docs.filter(~held_out), _table(spark, base, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known language."""
    docs, held_out = _table(spark, base, "documents").select("doc_id", "text", "lang"), F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identified(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document by the text rules and its source's record."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "source")
    return quality_rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "host_rate")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of near duplicates and shingle count of every document."""
    return near_duplicates.group_near_duplicates(_table(spark, base, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts, digest and list of their places, and who else has them."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "source", F.concat_ws("/", "source", "lang").alias("part"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secret_scan.KINDS[kind]}")

    return secret_scan.find_secrets(docs, repository="part").select(
        "doc_id", count(0), count(1), count(2), F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"),
        F.transform("secrets", lambda s: F.struct(s["owners"], s["repositories"])).alias("span_counts"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def corpus_levels() -> dict:
    """Groups of the corpus from the root down: long and short texts, languages, sources."""
    return {"length": F.when(F.length("text") >= 2000, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


#: Target weights of the groups; all others have weight 1.
CORPUS_WEIGHTS = {"length": {"long": 4.0}, "lang": {"en": 3.0}}


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How often the training mixture has each document, at as many tokens as the corpus has."""
    docs = _table(spark, base, "documents")
    return mixing.mix(docs, corpus_levels(), CORPUS_WEIGHTS).select("doc_id", "lang", "source", "tokens", "copies")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = tokens.encode_documents(_table(spark, base, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_tokens", F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(tokens.decoded(F.col("token_ids")), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    found = main_text.extract_main_text(_table(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    return neighbours.nearest_neighbours(_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def document_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a word-pair model of nine tenths of them."""
    docs = _table(spark, base, "documents").select("doc_id", "text", F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out"))
    return language_model.score_documents(docs, ~F.col("held_out"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Count of every document's SentencePiece tokens, with digests of their ids and of the text decoded from them."""
    docs = pieces.encode_documents(_table(spark, base, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_tokens", F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(pieces.decoded(F.col("token_ids")), 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Eight-part code of every embedding with its error, the error of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_table(spark, base, "embeddings"), "embedding", "vec_id", keep=["vec_id", "label"])
    by_label = stored(coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error")), "label_errors")
    by_label = F.broadcast(by_label) if by_label.count() <= BROADCAST_ROWS else by_label
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
