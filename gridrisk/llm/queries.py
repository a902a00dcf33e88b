"""Jobs that apply the corpus operators to whole tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm import bpe, centroids, decontaminate, fingerprints, html_text, jaccard, language, repeats, sharding, token_files, toxicity
from gridrisk.llm.common import documents, stored
from gridrisk.sources.store import checkpoint_dir
from gridrisk.sources.tables import read_table


def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(parts: int):
    """Fold of a document by the checksum of its id; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair encoding of every document and its decoding, as counts and digests."""
    return bpe.digests(documents(spark, data_dir), byte_vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of training."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    trees = language.train(docs.where(fold(3) != 1))
    found = language.identify(docs.drop("lang"), trees)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix token files and index them from the files."""
    folder = f"{checkpoint_dir(spark)}/llm/token-files-{uuid.uuid4().hex}"
    return token_files.read_documents(token_files.write_token_files(documents(spark, data_dir), folder, byte_vocabulary()))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents and of their half-edited texts."""
    found = fingerprints.fingerprint_edits(documents(spark, data_dir))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside a benchmark window, and the items hit."""
    found = decontaminate.contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes over all documents."""
    placed = sharding.shard_documents(documents(spark, data_dir), 40)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a word 5-gram Jaccard similarity of 0.75 or more."""
    return jaccard.near_duplicates(documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur again are cut out."""
    found = repeats.remove_repeats(documents(spark, data_dir), 400)
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(fold(5) != 0)
    machine = toxicity.train(docs, labels)
    return toxicity.score(docs, machine).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty exact k-means clusters of all embeddings, after five rounds."""
    vectors = stored(centroids.whole_vectors(read_table(spark, data_dir, "embeddings"), "embedding", 64, 256), "whole-vectors")
    found, final = centroids.cluster(vectors, centroids.hashed_seeds(vectors, 40, 2), 5)
    return centroids.inertia(found, final)
