"""Turn raw documents into tokens for training, stage by stage.

Each stage works on all documents that the one before kept: drop what is in no known language,
keep one of each group of near copies, drop documents that repeat benchmark texts, mask personal
data, and encode the rest. Run it with ``run(spark, folder)``, the folder holding ``documents`` and
``benchmark`` as Parquet; ``$TOKENIZER_DIR`` names the folder of the tokenizer's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.llm.decontamination import find_contamination
from skuforge.llm.jaccard_join import similar_groups
from skuforge.llm.jobs import vocabulary
from skuforge.llm.joins import sized
from skuforge.llm.language_id import UNKNOWN, identify_languages, learn_languages
from skuforge.llm.pii import detect_pii
from skuforge.llm.sentencepiece_codec import encode_documents
from skuforge.session import checkpoint_root, scratch_folder
from skuforge.sources.tables import read_table

# Near copies share this part of their shingles of so many words.
COPY_PERCENT = 80
COPY_WORDS = 5


def row_key() -> Column:
    """Tells documents apart whose id repeats or is missing; those without an id sort last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return docs.join(sized(keys.toDF("listed")), row_key() == F.col("listed"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, and write the language found into ``lang``."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with nearly the same word shingles, keep the one with the smallest id.

    Different texts under one id, or without an id, are documents of their own.
    """
    checkpoint_root(spark)
    groups = similar_groups(docs.select(row_key().alias("doc_id"), "text"), COPY_PERCENT, COPY_WORDS)
    in_group = groups.where("n_shingles > 0").select("doc_id", (F.col("doc_id") != F.col("component_id")).alias("copy"))
    in_group = in_group.checkpoint()
    dropped = in_group.where("copy").select("doc_id").distinct()
    repeated = in_group.where("not copy").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Rows that share an id and a text are rare, so only their texts are shuffled.
    single = without_rows(docs, dropped.union(repeated))
    again = docs.withColumn("key", row_key()).join(sized(repeated.toDF("key")), "key", "left_semi")
    return single.union(again.dropDuplicates(["key"]).select(docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, but no others of the same id."""
    checkpoint_root(spark)
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = find_contamination(keyed, read_table(spark, folder, "benchmark")).where("n_hit > 0")
    return without_rows(docs, found.select("doc_id").distinct())


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    masked = detect_pii(docs).withColumn("text", F.col("masked_text"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with its id, language and source."""
    return encode_documents(docs, vocabulary()).select(
        "doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("benchmark texts", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
