"""Exactly-once micro-batch output: each batch writes its own folder, replays overwrite it.

A micro-batch that is run again after a restart (its output written, its commit not yet
recorded) writes the same rows to the same ``batch=<id>`` folder, so nothing is lost or
repeated. Readers take all batch folders together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(out, batch_id))


def read_batches(spark: SparkSession, out: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all written batches (with their ``batch`` number), optionally only earlier ones."""
    if before is not None and before <= 0:
        return spark.createDataFrame([], f"{schema}, batch long")
    try:
        df = spark.read.schema(f"{schema}, batch long").parquet(out)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], f"{schema}, batch long")
        raise
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def run_available(stream_writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
