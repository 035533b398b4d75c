"""Feed-file jobs: parse, validate and reshape the raw CSV files of the drop folder.

Each job takes ``(spark, folder)`` with ``folder`` holding the ``feed_files`` table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from skuforge.config import DEFAULT_CONFIG, EXTRA_COLUMNS
from skuforge.operators.consolidate import build_products
from skuforge.operators.embed import encoder_folder, known_vectors
from skuforge.operators.usage import links_long, resolved_products
from skuforge.plans.catalog import bridge_table_name, normalize_catalog, published_tables
from skuforge.plans.incremental import bridge_attributes, long_dictionary
from skuforge.plans.publication import current_manifest
from skuforge.session import scratch_folder
from skuforge.sources import feed as FD
from skuforge.sources.tables import attribute_dictionary, feed_files


def _records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files = feed_files(spark, folder)
    return files, FD.parse_records(files)


def csv_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed file's records as raw cells under their header texts, unvalidated."""
    _, records = _records(spark, folder)
    return FD.raw_cells(records)


def header_normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw header text with the safe column name it becomes."""
    _, records = _records(spark, folder)
    return FD.header_names(records)


def feed_file_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per feed file with the first reason for rejection."""
    files, records = _records(spark, folder)
    return FD.validate_files(records, files)


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return FD.ingest_files(feed_files(spark, folder), scratch_folder(spark, "feed"))


def csv_feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of accepted files under normalised names, missing-value tokens as null."""
    return FD.ingest_cells(_accepted(spark, folder))


def feed_file_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted files' records in the catalogue's column set, one row per record."""
    return FD.catalogue_shaped(_accepted(spark, folder))


def export_folder_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of exports, whose headers differ, into the published product tables; returns the
    products with the values they are linked to."""
    arrivals = feed_files(spark, folder).select("file_id", "received_at")
    rows = FD.catalogue_shaped(_accepted(spark, folder)).join(arrivals, "file_id").checkpoint()
    cfg = replace(DEFAULT_CONFIG, order_columns=("received_at", "file_id", "record_no"))
    warehouse = scratch_folder(spark, "exports")
    normalize_catalog(spark, rows, warehouse, cfg, known_vectors(attribute_dictionary(spark, folder)), encoder_folder(spark))

    tables = published_tables(spark, warehouse)
    manifest = current_manifest(spark, warehouse)
    products = tables["product_data"]
    single = [a for a in cfg.attributes if f"{a}_id" in products.columns]
    links = links_long(products, {a: tables[bridge_table_name(a)] for a in bridge_attributes(manifest)}, single)
    linked = resolved_products(products, cfg.key, long_dictionary(spark, manifest), links, cfg.attributes).drop(cfg.key)
    # Cells are given as text, as before their types were set.
    texts = build_products(rows, cfg).withColumnRenamed("product_order", "product_id")
    values = [f"{a}_values" for a in cfg.attributes]
    return linked.join(texts, "product_id").select("product_id", cfg.key, *values, *cfg.size_columns, *EXTRA_COLUMNS)


def schema_drift_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file, its repeated, missing and extra columns."""
    _, records = _records(spark, folder)
    return FD.header_drift(records)
