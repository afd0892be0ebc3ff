"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps.  ``run``
writes every stage's result to the shared checkpoint folder and reads it back,
so a lost executor or a failure costs one stage at most.

Ids may be missing or repeat, so stages tell rows apart by a key that the stage
before has written with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm import decontamination, jobs, language, near_duplicates, packing, repeats
from phrasemill.session import checkpoint_root, scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ROW = "row_key"            # unique once written
MIN_KNOWN_SHARE = 0.1      # of a text's n-grams that its language must know


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, to be written before it is used."""
    return docs.select(*COLUMNS, F.monotonically_increasing_id().alias(ROW))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with the row keys it was written with, or with new ones that stay."""
    if ROW in docs.columns:
        return docs
    checkpoint_root(docs.sparkSession)
    return numbered(docs).checkpoint()


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no language that the corpus names.

    Null and empty texts have no letters.  Rows without an id or a language are judged like others.
    """
    filters = language.learn_languages(docs)
    found = language.identify_languages(docs.select(COLUMNS), filters)
    return numbered(found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("known") >= MIN_KNOWN_SHARE)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies: that with the smallest id, if any has one.

    Null and empty texts are copies of nothing and stay.
    """
    docs = with_row_keys(docs)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW)
    found = near_duplicates.near_duplicates(docs.select(order.alias("doc_id"), "text"))
    return docs.join(found.where("kept").select(f"doc_id.{ROW}"), ROW, "left_semi").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere too; documents of which nothing is left go.

    A character of which a cut leaves some bytes only goes as well.  Null and empty texts stay, as empty ones.
    """
    cut = repeats.remove_repeats(docs, carried=("doc_id", "lang", "source"), whole_characters=True)
    return numbered(cut.withColumn("text", F.col("kept").cast("string")).where("n_removed = 0 OR text <> ''")
                    .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.  Null and empty texts hold none."""
    docs = with_row_keys(docs)
    held = decontamination.contaminated(docs.select(F.col(ROW).alias("doc_id"), "text"),
                                        jobs.table(spark, folder, "benchmark"))
    return docs.join(held.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; of null and empty texts only the end mark."""
    return packing.pack_documents(docs, jobs.tokenizer_definition())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
