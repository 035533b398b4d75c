"""Dictionaries of attribute values and sizes: distinct values with stable, dense ids.

Dictionaries are kept in long form, ``(attribute, value_id, value, embedding)``, so the twelve
attributes share one plan and one shuffle. Ids follow the order of first appearance; they are
computed by ``ordered_ids`` without a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.operators.ids import ordered_ids


def distinct_first_seen(tokens: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct ``(attribute, token)`` by exact text, ranked per attribute by first occurrence.

    ``tokens`` has ``attribute, <id_col>, position, token`` and maybe ``times``, how often a row
    counts. Output: ``attribute, value, first_seen_rank, occurrences, first_id, first_position``.
    """
    times = F.sum("times") if "times" in tokens.columns else F.count(F.lit(1))
    firsts = tokens.groupBy("attribute", "token").agg(
        F.min(F.struct(F.col(id_col).alias("i"), F.col("position").alias("p"))).alias("_f"),
        times.alias("occurrences"),
    ).select(
        "attribute",
        F.col("token").alias("value"),
        F.col("_f.i").alias("first_id"),
        F.col("_f.p").alias("first_position"),
        "occurrences",
    )
    ranked = ordered_ids(
        firsts, ["first_id", "first_position"], partition_by=["attribute"], id_col="first_seen_rank"
    )
    return ranked.select(
        "attribute", "value", "first_seen_rank", "occurrences", "first_id", "first_position"
    )


def first_n_per_attribute(first_seen: DataFrame, n: int = 21) -> DataFrame:
    """The first ``n`` values of each attribute's dictionary, in first-seen order."""
    return first_seen.where(F.col("first_seen_rank") <= n).select(
        "attribute", "value", "first_seen_rank"
    )


def size_domain(size_tokens: DataFrame, id_col: str = "id") -> DataFrame:
    """One shared size dictionary: distinct tokens numbered by first occurrence in
    (column_no, row id, position) order."""
    firsts = size_tokens.groupBy("token").agg(
        F.min(
            F.struct(
                F.col("column_no").alias("c"), F.col(id_col).alias("i"), F.col("position").alias("p")
            )
        ).alias("_f")
    ).select(F.col("token").alias("value"), "_f.c", "_f.i", "_f.p")
    ranked = ordered_ids(firsts, ["c", "i", "p"], id_col="size_id")
    return ranked.select("size_id", "value")


def append_new_values(
    existing: DataFrame,
    requested: DataFrame,
    order_by: Sequence[str],
    group_cols: Sequence[str] = ("attribute",),
    id_col: str = "value_id",
    value_col: str = "value",
) -> DataFrame:
    """Values of ``requested`` absent from ``existing`` (exact text, per group), with ids after
    the group's existing maximum, in ``order_by`` order.

    Returns ``*group_cols, id_col, value_col``. ``requested`` holds each value once.
    """
    groups = list(group_cols)
    if not groups:
        # A single dictionary: one constant group, so the maximum joins on an equality.
        existing = existing.withColumn("_all", F.lit(0))
        requested = requested.withColumn("_all", F.lit(0))
        groups = ["_all"]
    absent = requested.join(
        existing.select(*groups, value_col).distinct(), [*groups, value_col], "left_anti"
    )
    maxima = existing.groupBy(*groups).agg(F.max(id_col).alias("_base"))
    absent = absent.join(F.broadcast(maxima), groups, "left")
    absent = absent.withColumn("_base", F.coalesce(F.col("_base"), F.lit(0)) + 1)
    ranked = ordered_ids(
        absent, list(order_by), partition_by=groups, id_col=id_col, start=F.col("_base")
    )
    return ranked.select(*[g for g in groups if g != "_all"], id_col, value_col)


def upsert_dictionary(
    existing: DataFrame, requested: DataFrame, order_by: Sequence[str] = ("first_seen_rank",)
) -> DataFrame:
    """Whole dictionary after adding the requested values that are absent.

    ``existing``: ``attribute, value_id, value, embedding``. ``requested``: ``attribute, value``
    plus the ``order_by`` columns. Present values keep id and embedding; absent ones get the
    next ids and a null embedding. ``is_new`` marks the added rows.
    """
    added = append_new_values(existing, requested, order_by)
    emb_type = existing.schema["embedding"].dataType
    return existing.select(
        "attribute", "value_id", "value", "embedding", F.lit(False).alias("is_new")
    ).unionByName(
        added.select(
            "attribute",
            "value_id",
            "value",
            F.lit(None).cast(emb_type).alias("embedding"),
            F.lit(True).alias("is_new"),
        )
    )


def upsert_sizes(existing: DataFrame, requested: DataFrame) -> DataFrame:
    """Whole size dictionary after adding requested tokens that are absent, in size_id order.

    ``existing``: ``size_id, value``; ``requested``: ``size_id, value`` (the requested order).
    """
    req = requested.select(F.col("size_id").alias("_req_order"), "value")
    added = append_new_values(existing, req, ["_req_order"], group_cols=(), id_col="size_id")
    return existing.select("size_id", "value", F.lit(False).alias("is_new")).unionByName(
        added.select("size_id", "value", F.lit(True).alias("is_new"))
    )
