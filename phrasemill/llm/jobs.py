"""Jobs over the tables in a folder: one ``(spark, folder) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm import (conversations, decontamination, importance, language, licenses, manifest,
                            near_duplicates, packing, quality, repeats, sharding, toxicity, urls)
from phrasemill.session import scratch_folder

SHARDS = [f"shard-{n:03d}" for n in range(256)]
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The packing tokenizer, read once here and shipped to the executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into 2,048-token sequences: one row per piece."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_definition())
    return packing.piece_digests(pieces)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, folder, "documents")
    held_out = language.remainder("doc_id", 5) == 0
    filters = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "known")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = language.remainder("doc_id", 4) == 2
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The longest logged form of every conversation, as training text."""
    return conversations.format_conversations(table(spark, folder, "conversations"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """An allow or block verdict for every page's URL."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to its training shard, below the checkpoint folder, and where it was found there."""
    path = scratch_folder(spark, "shards")
    placed = sharding.place_on_shards(table(spark, folder, "documents"), SHARDS)
    sharding.write_shards(placed, path)
    return sharding.read_shards(spark, path, placed.schema).select(
        "doc_id", "source", "slot", "shard", F.octet_length("text").alias("n_bytes"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and which one of it stays."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a digest."""
    return repeats.remove_repeats(table(spark, folder, "documents")) \
        .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and a verdict for every document."""
    return quality.judge_quality(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.license_summary(licenses.find_licenses(table(spark, folder, "documents")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn by it."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes that prove that each document belongs to the dataset unchanged."""
    return manifest.verify_documents(table(spark, folder, "documents"))
