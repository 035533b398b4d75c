"""The latest price and stock of every size variant, kept while lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.operators.history import usable_lines
from skuforge.operators.summaries import variant_columns
from skuforge.streaming.sinks import read_batches, run_available, write_batch

LINE = "exported_at timestamp, delivery_id bigint, line_no int, price__eur_ string, stock string"


def _variant_schema(cfg: CatalogueConfig) -> str:
    return ", ".join(f"{c} string" for c in ("product_key", *cfg.size_columns))


def stream_current_offers(rows: DataFrame, out: str, checkpoint: str, cfg: CatalogueConfig = DEFAULT_CONFIG) -> None:
    """Keep the newest line of each variant and write the variants that a batch changes.

    The streaming aggregation holds one line per variant as its state. A line is newer when it was
    exported later, then when its delivery, then its line number is larger; one without an export
    time is older than all others. An older line that arrives late therefore changes nothing.
    """
    newest = (
        usable_lines(rows, cfg)
        .select("product_key", *variant_columns(cfg), F.struct(*[c.split()[0] for c in LINE.split(", ")]).alias("line"))
        .groupBy("product_key", *cfg.size_columns)
        .agg(F.max("line").alias("line"))
    )
    run_available(
        newest.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_batch(changed, out, batch_id))
        .option("checkpointLocation", checkpoint)
    )


def current_offers(spark: SparkSession, out: str, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per variant with the price and stock of its newest line so far."""
    variant = ["product_key", *cfg.size_columns]
    written = read_batches(spark, out, f"{_variant_schema(cfg)}, line struct<{LINE.replace(' ', ':').replace(',:', ',')}>")
    line = written.groupBy(*variant).agg(F.max("line").alias("line"))
    return line.select(*variant, "line.price__eur_", "line.stock", "line.exported_at", "line.delivery_id", "line.line_no")
