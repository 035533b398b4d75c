"""Streaming sources: tables whose files arrive over time in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or a glob) read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a catalogue folder as a stream: its parquet file matched by a glob."""
    path = f"{folder.rstrip('/')}/{name}.parq[u]et"
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    return table_stream(spark, path, schema, max_files_per_trigger)
