"""Prepare a corpus for training: from raw documents to token ids in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read
again as the next stage's documents. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm import bpe, decontaminate, jaccard, language, repeats
from gridrisk.llm.common import documents, stored
from gridrisk.llm.queries import byte_vocabulary
from gridrisk.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no known language explains best. If no
    document names its language, there is nothing to compare with, and all with a letter stay."""
    trees = language.train(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, trees)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5)).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 400 bytes or more that occur again out of the texts."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining text; a text that did not decode to itself would be left out."""
    coded = bpe.round_trip(docs, byte_vocabulary())
    return coded.where("decoded = text").select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
