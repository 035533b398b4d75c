"""How far the value of one attribute fixes that of another."""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import is_link_value, strip_ws


def attribute_dependencies(products: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per ordered pair of attributes: ``determinant``, ``dependent``, ``products`` that have
    both, ``determinant_values`` among them, and ``strength``, the largest share of these products
    that can stay so that each determinant value goes with one dependent value only.

    Each unordered pair is counted once, reduced in every task before the only shuffle of pairs;
    both directions are read from these counts. Cells count as a whole.
    """
    usable = products.where(is_link_value(strip_ws(cfg.key))).select(
        *[F.when(is_link_value(strip_ws(a)), strip_ws(a)).alias(a) for a in cfg.attributes]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("a_value"), F.col(b).alias("b_value"))
            for a, b in combinations(cfg.attributes, 2)
        ]
    )
    counted = (
        usable.select(F.inline(pairs))
        .where("a_value is not null and b_value is not null")
        .groupBy("a", "b", "a_value", "b_value")
        .count()
    )
    directions = F.array(
        F.struct(F.col("a").alias("determinant"), F.col("b").alias("dependent"), F.col("a_value").alias("value")),
        F.struct(F.col("b").alias("determinant"), F.col("a").alias("dependent"), F.col("b_value").alias("value")),
    )
    found = (
        counted.select("count", F.inline(directions))
        .groupBy("determinant", "dependent", "value")
        .agg(F.sum("count").alias("products"), F.max("count").alias("kept"))
        .groupBy("determinant", "dependent")
        .agg(F.sum("products").alias("products"), F.count("*").alias("determinant_values"), F.sum("kept").alias("kept"))
    )
    names = products.sparkSession.createDataFrame(list(permutations(cfg.attributes, 2)), "determinant string, dependent string")
    none = F.lit(0).cast("long")
    return names.join(found, ["determinant", "dependent"], "left").select(
        "determinant",
        "dependent",
        F.coalesce("products", none).alias("products"),
        F.coalesce("determinant_values", none).alias("determinant_values"),
        (F.col("kept") / F.col("products")).alias("strength"),
    )
