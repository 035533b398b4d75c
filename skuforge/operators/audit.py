"""Integrity rules of the published model, counted as violations (zero when clean)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.config import EMBEDDING_DIM
from skuforge.functions.text import strip_ws


def repeated_count(df: DataFrame, group_cols: list[str], col: str) -> DataFrame:
    """Number of rows whose ``col`` repeats within ``group_cols``, via a counted aggregation."""
    counts = df.groupBy(*group_cols, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))


def dictionary_rules(
    dictionary: DataFrame,
    table_name: str,
    group_cols: list[str],
    id_col: str,
    with_vectors: bool,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """``table_name, rule, violations`` for repeated ids and values, unstripped values and,
    with vectors, wrong vector lengths."""
    parts = [
        repeated_count(dictionary, group_cols, id_col).select(F.lit("repeated_id").alias("rule"), "v"),
        repeated_count(dictionary, group_cols, "value").select(F.lit("repeated_value").alias("rule"), "v"),
        dictionary.agg(
            F.count_if((F.col("value") != strip_ws("value")) | (F.col("value") == "")).alias("v")
        ).select(F.lit("unstripped_value").alias("rule"), "v"),
    ]
    if with_vectors:
        parts.append(
            dictionary.agg(
                F.count_if(F.col("embedding").isNotNull() & (F.size("embedding") != dim)).alias("v")
            ).select(F.lit("vector_length").alias("rule"), "v")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table_name).alias("table_name"), "rule", F.col("v").cast("bigint").alias("violations"))


def dangling_references(references: DataFrame, parents: DataFrame, key: list[str]) -> DataFrame:
    """Per ``table_name`` of ``references``, the rows whose ``key`` no parent row has.

    Equal references are counted before the join, so a value that most rows refer to stays small.
    """
    counted = references.groupBy("table_name", *key).agg(F.count(F.lit(1)).alias("rows"))
    missing = counted.join(parents.select(*key), key, "left_anti")
    return missing.groupBy("table_name").agg(F.sum("rows").alias("violations")).select(
        "table_name", F.lit("dangling_reference").alias("rule"), "violations"
    )
