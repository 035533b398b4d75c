"""Jobs over a folder of corpus tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.llm import (
    decontamination,
    jaccard_join,
    language_id,
    lexical_search,
    phrase_dedup,
    pii,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    suffix_dedup,
    whitening,
)
from skuforge.llm.text_stats import BASE_COUNTS, document_stats
from skuforge.session import checkpoint_root
from skuforge.sources.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fixed part that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def saved_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(spark)
    return document_stats(read_table(spark, folder, "documents")).checkpoint()


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its counts and whether the fixed rules and the proven cutoffs keep it."""
    stats = saved_stats(spark, folder)
    cutoffs = quality_rules.choose_cutoffs(stats, read_table(spark, folder, "labels"))
    return quality_rules.apply_rules(stats, cutoffs).select("doc_id", *BASE_COUNTS, "base_failed", "kept")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is a good text, learned outside the held-out part."""
    stats = saved_stats(spark, folder)
    labels = read_table(spark, folder, "labels").where(~held_out(5, 0))
    model = quality_classifier.learn_quality(stats.where(~held_out(5, 0)), labels)
    return quality_classifier.score_quality(stats, model).select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the language its whole text is written in, learned outside the held-out part."""
    docs = read_table(spark, folder, "documents")
    model = language_id.learn_languages(docs.where(~held_out(4, 2)))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"
    )


def pii_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the personal data in its whole text: counts and places."""
    found = pii.detect_pii(read_table(spark, folder, "documents").select("doc_id", "text"))
    certain = F.filter("pii_spans", lambda s: s["kind"].isin(*pii.CERTAIN_KINDS))
    counts = {
        f"n_{kind}": F.expr(f"size(filter(pii_spans, s -> s.kind = '{kind}'))").cast("long")
        for kind in pii.CERTAIN_KINDS
    }
    return found.select(
        "doc_id",
        *(count.alias(name) for name, count in counts.items()),
        F.sha2(pii.span_digest(certain), 256).alias("base_sha256"),
        pii.span_digest("pii_spans").alias("spans"),
    )


def vocabulary(folder: str | None = None) -> sentencepiece_codec.Vocabulary:
    """The SentencePiece vocabulary in a folder of tokenizer files (default: $TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return sentencepiece_codec.read_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))


def token_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its whole text's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode_documents(docs, vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark texts, and which items."""
    checkpoint_root(spark)
    found = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of nearly equal documents that it belongs to."""
    checkpoint_root(spark)
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"))


def phrase_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat an earlier passage, and a digest of the rest."""
    cleaned = phrase_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def lexical_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark text."""
    checkpoint_root(spark)
    return lexical_search.rank_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the four main components, each scaled to unit variance."""
    vectors = whitening.grid_vectors(read_table(spark, folder, "embeddings"))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))


def suffix_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its bytes lie in recurring passages, and a digest of the others."""
    cleaned = suffix_dedup.remove_recurring_strings(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
