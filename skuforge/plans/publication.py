"""Publishing a set of tables together.

A load writes every table under a fresh run folder, then publishes a manifest naming the
tables, their kinds, paths and row counts. The manifest is one small Spark write; readers only
see runs that a committed manifest names, so a load that stops partway (lost executors, a lost
driver) leaves the last publication readable and unchanged, and its files are never read.
The newest committed manifest is the current publication.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = (
    "seq long, run_id string, table_name string, kind string, paths array<string>, row_count long"
)


@dataclass(frozen=True)
class PublishedTable:
    table_name: str
    kind: str
    paths: tuple[str, ...]
    row_count: int


def new_run_id() -> str:
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def run_folder(warehouse: str, run_id: str) -> str:
    return f"{warehouse.rstrip('/')}/runs/{run_id}"


def publish(spark: SparkSession, warehouse: str, run_id: str, tables: list[PublishedTable]) -> int:
    """Commit the manifest of ``run_id``; returns its sequence number."""
    seq = time.time_ns()
    rows = [(seq, run_id, t.table_name, t.kind, list(t.paths), int(t.row_count)) for t in tables]
    # A publication without tables (a reset) still needs a row to mark it.
    rows = rows or [(seq, run_id, None, None, [], 0)]
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    df.coalesce(1).write.mode("errorifexists").json(f"{warehouse.rstrip('/')}/_publications/{seq}-{run_id}")
    return seq


def current_manifest(spark: SparkSession, warehouse: str) -> list[PublishedTable]:
    """Tables of the newest committed publication; empty when nothing was published."""
    path = f"{warehouse.rstrip('/')}/_publications"
    try:
        m = spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").json(path)
        latest = m.agg(F.max("seq").alias("seq")).collect()[0]["seq"]
    except Exception as exc:  # no publication folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    if latest is None:
        return []
    rows = m.where((F.col("seq") == latest) & F.col("table_name").isNotNull()).collect()
    return [PublishedTable(r["table_name"], r["kind"], tuple(r["paths"]), r["row_count"]) for r in rows]


def retire_all(spark: SparkSession, warehouse: str) -> int:
    """Publish an empty state: every table of earlier loads stops being visible."""
    return publish(spark, warehouse, new_run_id(), [])


def read_published(spark: SparkSession, table: PublishedTable) -> DataFrame:
    return spark.read.parquet(*table.paths)
