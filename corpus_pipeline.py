"""Preparing a document table for training a language model.

Four steps follow each other: documents in no known language go, one document
of each group of near duplicates stays, documents that repeat benchmark items
go, and the rest is encoded.  Every step reads what the one before has kept,
written as Parquet, so a lost executor or a failed step costs that step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, contamination, language
from fleetlens.llm.similar_texts import similar_texts
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the network knows.

    These are null texts, texts without a letter, and texts for which no
    language has more than half of the predicted probability.  The network
    learns from the documents' own labels; without a single labelled text
    nothing is dropped.  Null ids and repeated rows are judged like any other.
    """
    network = language.learn_languages(docs)
    if not network.languages:
        return docs
    renamed = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("read"))
    found = language.identify(renamed, network, text="read")
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0.5)).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts.

    Documents without an id stay.  Rows that repeat an id stay or go together:
    they stay if one of them is the first of its group.
    """
    spare = similar_texts(docs).groupBy("doc_id").agg(F.max("class_id").alias("first")).where("first < doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are words from benchmark passages."""
    renamed = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("read"))
    found = contamination.find_passages(renamed, read_table(spark, tables_dir, "benchmark"), text="read")
    return found.where(~contamination.is_contaminated()).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's token ids in ``ids`` and their number in ``n_tokens``."""
    return bpe.encode(docs, bpe.default_tokenizer()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark copies", drop_benchmark_copies),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
