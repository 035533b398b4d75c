"""Small mergeable summaries of deliveries, to count distinct products over any set of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import strip_ws
from skuforge.operators.history import usable_lines

# Base-2 logarithm of the registers of a sketch: 16,384 keep the standard error below 1%.
REGISTERS_LOG = 14


def variant_columns(cfg: CatalogueConfig = DEFAULT_CONFIG) -> list[Column]:
    """The size cells that tell the variants of a product apart, stripped; blank ones are null."""
    return [F.nullif(strip_ws(c), F.lit("")).alias(c) for c in cfg.size_columns]


def delivery_summaries(rows: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per delivery a sketch of its ``products`` and one of its ``variants``.

    Only the lines of a delivery shape its summary, so later deliveries are summarised alone.
    """
    # A null cell gets a mark of its own: hashes of several columns pass over nulls.
    variant = F.xxhash64("product_key", *[F.coalesce(c, F.lit("\0")) for c in variant_columns(cfg)])
    return (
        usable_lines(rows, cfg)
        .select("delivery_id", "product_key", variant.alias("variant"))
        .groupBy("delivery_id")
        .agg(
            F.hll_sketch_agg("product_key", REGISTERS_LOG).alias("products"),
            F.hll_sketch_agg("variant", REGISTERS_LOG).alias("variants"),
        )
    )


def distinct_estimates(summaries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Estimated distinct products and variants per supplier and month of arrival, per supplier, per
    month and over all; the column summed over is null. Reads summaries only, no lines."""
    month = F.to_date(F.date_trunc("month", "received_at")).alias("month")
    known = deliveries.select("delivery_id", "supplier_code", month).join(summaries, "delivery_id", "left")

    def estimate(name: str) -> Column:
        merged = F.hll_sketch_estimate(F.hll_union_agg(name))
        return F.coalesce(merged, F.lit(0)).cast("double").alias(f"{name}_estimate")

    return known.cube("supplier_code", "month").agg(estimate("products"), estimate("variants"))
