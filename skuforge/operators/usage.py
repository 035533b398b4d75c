"""Reading the published model back: value usage and products with their resolved values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def links_long(
    products: DataFrame,
    bridges: dict[str, DataFrame],
    single: Sequence[str],
) -> DataFrame:
    """All links as ``attribute, product_id, value_id``: id columns of single-valued attributes
    and bridge rows of multi-valued ones."""
    parts = []
    if single:
        cols = [a for a in single if f"{a}_id" in products.columns]
        if cols:
            parts.append(
                products.select(
                    F.col("id").alias("product_id"),
                    F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"{a}_id").alias("value_id")) for a in cols])).alias("_l"),
                ).where(F.col("_l.value_id").isNotNull()).select("_l.attribute", "product_id", "_l.value_id")
            )
    for attr, b in bridges.items():
        parts.append(b.select(F.lit(attr).alias("attribute"), F.col("cleaned_id").alias("product_id"), F.col(f"{attr}_id").alias("value_id")))
    if not parts:
        return products.sparkSession.createDataFrame([], "attribute string, product_id bigint, value_id bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequency(dictionaries: DataFrame, links: DataFrame) -> DataFrame:
    """Every dictionary row with the number of distinct products linked to it (0 when unused)."""
    used = links.groupBy("attribute", "value_id").agg(F.count_distinct("product_id").alias("products"))
    return dictionaries.select("attribute", "value_id", "value").join(used, ["attribute", "value_id"], "left").select(
        "attribute", "value_id", "value", F.coalesce("products", F.lit(0)).cast("bigint").alias("products")
    )


def top_values(frequency: DataFrame, k: int = 10) -> DataFrame:
    """Per attribute, the ``k`` values with most products, ties by value in code point order.

    The rank filter lets Spark keep only ``k`` rows per attribute in each task before the shuffle.
    """
    w = Window.partitionBy("attribute").orderBy(F.col("products").desc(), F.col("value").asc())
    return frequency.select("attribute", F.row_number().over(w).alias("rank"), "value", "products").where(
        F.col("rank") <= k
    )


def resolved_products(
    products: DataFrame, key: str, dictionaries: DataFrame, links: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """One row per product with, per attribute, its linked value texts ordered by value id.

    All links of a product are gathered in one list: a list for each attribute would be mostly empty,
    and rows with so many lists take several times the memory.
    """
    named = links.join(dictionaries.select("attribute", "value_id", "value"), ["attribute", "value_id"])
    place = F.array_position(F.array(*[F.lit(a) for a in attributes]), F.col("attribute")).cast("int")
    linked = F.collect_set(F.struct(place.alias("place"), "value_id", "value"))
    per = named.groupBy("product_id").agg(F.array_sort(linked).alias("_linked"))
    base = products.select(F.col("id").alias("product_id"), key)
    j = base.join(per, "product_id", "left")
    empty = F.array().cast("array<string>")

    def values(number: int):
        own = F.filter("_linked", lambda s: s["place"] == number)
        return F.coalesce(F.transform(own, lambda s: s["value"]), empty)

    return j.select("product_id", key, *[values(i).alias(f"{a}_values") for i, a in enumerate(attributes, start=1)])
