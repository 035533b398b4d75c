"""Parquet tables of a catalogue folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than the cluster has cores over all cores.

    A small input (one file with one row group) would otherwise run every step before the
    first shuffle in a single task. Large inputs already have many splits and pass unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def catalogue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed export lines, one row per data line of a delivered file."""
    return spread(read_table(spark, folder, "catalogue_rows"))


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered file."""
    return read_table(spark, folder, "deliveries")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV files not yet parsed, one row per file with its whole text."""
    return spread(read_table(spark, folder, "feed_files"))


def attribute_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionaries of an earlier run, all attributes in one long table."""
    return read_table(spark, folder, "attribute_dictionary")


def size_values(spark: SparkSession, folder: str) -> DataFrame:
    """Size dictionary of an earlier run."""
    return read_table(spark, folder, "size_values")
