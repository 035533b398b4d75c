"""Deliveries whose declared lines have not all arrived in time, while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.streaming.sinks import read_batches, run_available, write_batch

LIMIT_DAYS = 7
DELIVERIES = "delivery_id bigint, supplier_code string, declared_rows int"
IN_TIME = "delivery_id bigint, line_no int"


def stream_deliveries_in_time(
    deliveries: DataFrame, rows: DataFrame, out: str, checkpoint: str, limit_days: int = LIMIT_DAYS
) -> None:
    """Match lines with their delivery when they were exported at most ``limit_days`` before it.

    Both inputs must come in order of arrival. Spark forgets a delivery and its lines once the
    limit has passed: the watermark is that of the input that lags behind, so a line dated in the
    future moves nothing. Matches are written by batch and survive a restart without repeats.
    """
    limit = F.expr(f"interval {limit_days} days")
    # Watermarks drop what lies exactly on them, hence the day on top.
    delay = f"{limit_days + 1} days"
    expected = deliveries.select(F.col("delivery_id").alias("expected"), "received_at").withWatermark("received_at", delay)
    lines = rows.select("delivery_id", "line_no", "exported_at").where("exported_at is not null").withWatermark("exported_at", delay)
    matched = lines.join(
        expected,
        (F.col("delivery_id") == F.col("expected"))
        & (F.col("exported_at") <= F.col("received_at"))
        & (F.col("exported_at") >= F.col("received_at") - limit),
    ).select("delivery_id", "line_no")
    run_available(
        deliveries.select(*[c.split()[0] for c in DELIVERIES.split(", ")])
        .writeStream.foreachBatch(lambda df, batch_id: write_batch(df, f"{out}/deliveries", batch_id))
        .option("checkpointLocation", f"{checkpoint}/deliveries")
    )
    run_available(
        matched.writeStream.foreachBatch(lambda df, batch_id: write_batch(df, f"{out}/in-time", batch_id))
        .option("checkpointLocation", f"{checkpoint}/in-time")
    )


def incomplete_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """Deliveries that declared more lines than came in time, with the number missing."""
    lines = read_batches(spark, f"{out}/in-time", IN_TIME).groupBy("delivery_id").agg(F.count_distinct("line_no").alias("n"))
    known = read_batches(spark, f"{out}/deliveries", DELIVERIES).join(lines, "delivery_id", "left")
    in_time = F.coalesce("n", F.lit(0)).cast("long")
    return known.where(F.col("declared_rows") > in_time).select(
        "delivery_id", "supplier_code", "declared_rows", in_time.alias("in_time_lines"), (F.col("declared_rows") - in_time).alias("missing_lines")
    )
