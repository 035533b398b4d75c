"""Streaming jobs over a catalogue folder: the table files are read as streams.

Each job takes ``(spark, folder)``, runs its stream until everything available is processed and
returns the resulting table. Output and checkpoints go to a new folder under the session's
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuforge.session import scratch_folder
from skuforge.sources.tables import deliveries
from skuforge.streaming import jobs as SJ
from skuforge.streaming.completeness import incomplete_deliveries, stream_deliveries_in_time
from skuforge.streaming.offers import current_offers, stream_current_offers
from skuforge.streaming.sources import folder_table_stream


def streaming_new_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each attribute value once, with the line where it first arrived."""
    base = scratch_folder(spark, "new-values")
    SJ.stream_first_arrivals(folder_table_stream(spark, folder, "catalogue_rows"), f"{base}/out", f"{base}/checkpoint")
    return SJ.first_arrivals(spark, f"{base}/out")


def windowed_export_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exported lines per supplier and UTC day, late lines included."""
    base = scratch_folder(spark, "export-counts")
    SJ.stream_export_counts(
        folder_table_stream(spark, folder, "catalogue_rows"), deliveries(spark, folder), f"{base}/out", f"{base}/checkpoint"
    )
    return SJ.export_counts(spark, f"{base}/out")


def feed_folder_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files ingested as they arrive, each file once."""
    base = scratch_folder(spark, "feed-stream")
    SJ.stream_feed_files(folder_table_stream(spark, folder, "feed_files"), f"{base}/out", f"{base}/checkpoint")
    return SJ.feed_cells(spark, f"{base}/out")


def streaming_catalogue_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue rows streamed into continuously published tables; rows per table at the end."""
    from skuforge.operators.embed import encoder_folder, known_vectors
    from skuforge.plans.catalog import row_counts
    from skuforge.plans.publication import current_manifest
    from skuforge.sources.tables import attribute_dictionary
    from skuforge.streaming.catalogue_load import stream_catalogue_load

    base = scratch_folder(spark, "catalogue-stream")
    stream_catalogue_load(
        folder_table_stream(spark, folder, "catalogue_rows"),
        f"{base}/state",
        f"{base}/warehouse",
        f"{base}/checkpoint",
        known_vectors=known_vectors(attribute_dictionary(spark, folder)),
        encoder_dir=encoder_folder(spark),
    )
    return row_counts(spark, current_manifest(spark, f"{base}/warehouse"))


def current_offers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest price and stock of every size variant after all lines have streamed in."""
    base = scratch_folder(spark, "current-offers")
    stream_current_offers(folder_table_stream(spark, folder, "catalogue_rows"), f"{base}/out", f"{base}/checkpoint")
    return current_offers(spark, f"{base}/out")


def delivery_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose declared lines have not all arrived in time, both tables read as streams."""
    base = scratch_folder(spark, "completeness")
    stream_deliveries_in_time(
        folder_table_stream(spark, folder, "deliveries"),
        folder_table_stream(spark, folder, "catalogue_rows"),
        f"{base}/out",
        f"{base}/checkpoint",
    )
    return incomplete_deliveries(spark, f"{base}/out")
