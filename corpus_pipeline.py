"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents, so a run that
loses machines repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import decontamination, language_id, line_dedup, packing, queries, simhash
from lexigraph.llm.staging import drop_documents, staged

#: A language is accepted if it is likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in.

    Texts that are null or have no letters go.  A text in a language that was not
    learned is taken for the closest one, as the score compares learned languages only.
    """
    told = language_id.identify(docs, language_id.train(docs)).where(
        (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return told.select(*[F.coalesce(F.col("doc")[c], "lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c)
                         for c in docs.columns])


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that are boilerplate of their source."""
    new = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
    return line_dedup.drop_boilerplate(docs).select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, and one of rows that are equal in id and text."""
    row = F.struct("doc_id", F.xxhash64("text").alias("digest"))  # tells rows apart that repeat an id
    groups = staged(simhash.near_duplicates(docs.select(row.alias("doc_id"), "text")), "near-duplicates")
    kept = drop_documents(docs, groups.where("doc_id != component_id").select("doc_id"), row)
    copies = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = drop_documents(kept, copies, row)
    if not copies.limit(1).count():
        return once
    again = kept.join(copies.toDF("copied"), F.col("copied") == row, "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    row = F.xxhash64("doc_id", "text")  # tells rows apart that repeat an id
    leaks = decontamination.benchmark_matches(docs.select(row.alias("doc_id"), "text"), benchmark)
    return drop_documents(docs, leaks.select("doc_id"), row)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all documents in sequences of 4,096; see ``packing``."""
    return packing.pack(packing.pieces(docs, queries.tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
