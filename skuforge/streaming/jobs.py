"""Streaming catalogue jobs: first arrivals of values, export counts per day, feed ingestion.

Each ``*_stream`` function takes a streaming DataFrame, an output folder and a checkpoint
folder, processes what is available and can be started again on the same folders at any time:
progress lives in the checkpoint, and every micro-batch writes its own output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.operators.cleaning import apply_null_markers
from skuforge.operators.tokens import dictionary_tokens
from skuforge.sources import feed as FD
from skuforge.streaming.sinks import read_batches, run_available, write_batch

NEW_VALUE_SCHEMA = "attribute string, value string, delivery_id bigint, line_no int"
WINDOW_SCHEMA = "supplier_code string, window_start timestamp, lines bigint"
CELL_SCHEMA = "file_id bigint, record_no bigint, column_name string, value string"
VERDICT_SCHEMA = "file_id bigint, accepted boolean, reason string"


def stream_first_arrivals(rows: DataFrame, out: str, checkpoint: str, cfg: CatalogueConfig = DEFAULT_CONFIG) -> None:
    """Emit each (attribute, value) once, with the line of its first arrival.

    Per micro-batch the tokens are reduced to their earliest line (partial aggregation, so a
    frequent value costs one row per task), then values already emitted by earlier batches are
    removed by an anti-join: the emitted values are the state.
    """
    lines = apply_null_markers(rows, cfg.null_tokens).withColumn("_line", F.struct("delivery_id", "line_no"))
    toks = dictionary_tokens(lines, cfg, id_col="_line")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        firsts = df.groupBy("attribute", "token").agg(F.min(F.struct("_line", "position")).alias("_f")).select(
            "attribute",
            F.col("token").alias("value"),
            F.col("_f._line.delivery_id").alias("delivery_id"),
            F.col("_f._line.line_no").alias("line_no"),
        )
        seen = read_batches(spark, out, NEW_VALUE_SCHEMA, before=batch_id).select("attribute", "value")
        write_batch(firsts.join(seen, ["attribute", "value"], "left_anti"), out, batch_id)

    run_available(toks.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))


def first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, NEW_VALUE_SCHEMA).drop("batch")


def stream_export_counts(rows: DataFrame, deliveries: DataFrame, out: str, checkpoint: str) -> None:
    """Lines per supplier and UTC day of export, updated as lines arrive, late ones included.

    A streaming aggregation keeps one count per (supplier, day) as state; there is no watermark,
    because lines months behind must still count. Each batch writes the counts it changed.
    """
    d = deliveries.select("delivery_id", "supplier_code")
    counts = (
        rows.where(F.col("exported_at").isNotNull())
        .join(d, "delivery_id")
        .groupBy("supplier_code", F.window("exported_at", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("supplier_code", F.col("w.start").alias("window_start"), "lines")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint))


def export_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current count of each window: its row from the latest batch that changed it."""
    b = read_batches(spark, out, WINDOW_SCHEMA)
    return b.groupBy("supplier_code", "window_start").agg(F.max_by("lines", "batch").alias("lines"))


def stream_feed_files(files: DataFrame, out: str, checkpoint: str) -> None:
    """Parse, validate and ingest feed files as they arrive; each file_id is processed once.

    Streaming deduplication on ``file_id`` keeps the ids seen so far as state, so a file sent
    again is ignored, also across restarts. Rejected files go to ``quarantine`` with the reason.
    """
    unique = files.select("file_id", "body").dropDuplicates(["file_id"])

    def batch(df: DataFrame, batch_id: int) -> None:
        records = FD.parse_records(df).persist()
        verdicts = FD.validate_files(records, df)
        write_batch(FD.ingest_cells(FD.accepted_records(records, verdicts)), f"{out}/cells", batch_id)
        write_batch(verdicts.where(~F.col("accepted")), f"{out}/quarantine", batch_id)
        records.unpersist()

    run_available(unique.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))


def feed_cells(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/cells", CELL_SCHEMA).drop("batch")


def quarantined_files(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", VERDICT_SCHEMA).drop("batch")
