"""Jobs over the table ``documents``: each takes (spark, tables_dir) and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import (
    chunk_dedup,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    phrases,
    secrets,
    simhash,
    spans,
    suffix_dedup,
    token_counts,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that more than a tenth, and at least three, of its source's different documents hold."""
    cleaned = line_dedup.drop_boilerplate(_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return cleaned.select("doc.doc_id", "doc.source", F.col("clean_text").alias("text"), "n_lines", "n_dropped")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, positions, and a digest of the positions."""
    return secrets.secret_report(secrets.find_secrets(_table(spark, tables_dir, "documents")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or with up to a tenth of it edited."""
    return decontamination.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _removed(spans_column: str) -> list[Column]:
    """Numbers of removed bytes and of removed runs."""
    sizes = F.aggregate(spans_column, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return [F.coalesce(sizes, F.lit(0)).alias("n_removed"),
            F.when(F.col(spans_column).isNull(), 0).otherwise(F.size(spans_column)).cast("long").alias("n_spans")]


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document holds."""
    found = suffix_dedup.drop_repeated_strings(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes")
    return found.select("doc.doc_id", n_bytes, *_removed("spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the content-defined chunks that an earlier document holds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = spans.remove_spans(docs, chunk_dedup.repeated_chunks(docs))
    return found.select("doc.doc_id", F.decode("kept", "UTF-8").alias("text"), *_removed("spans"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is kept from training."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", language_id.held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4,096."""
    return packing.pack(packing.pieces(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most of the time."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under models of four fifths of the documents; the other fifth is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    scores = lm_scoring.score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
