"""Take one delivery back from the published tables, as if it had never been loaded.

Only what the delivery touched is worked out anew: the products whose keys it holds, and the
dictionary values and sizes that occur in its lines, which stay where another line supports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.operators.cleaning import apply_null_markers, normalize_delimiters
from skuforge.operators.consolidate import first_rows_with_sizes, with_ids_by_key
from skuforge.operators.link import (
    bridge_links,
    detect_cardinality,
    fk_columns,
    late_values,
    link_requests,
    short_list,
    split_cardinality,
)
from skuforge.operators.tokens import dictionary_tokens, size_tokens
from skuforge.plans.catalog import LoadError, bridge_table_name, read_table, require_sound, write_counted
from skuforge.plans.incremental import align, bridge_attributes, long_dictionary
from skuforge.plans.publication import PublishedTable, current_manifest, new_run_id, publish, run_folder


def product_ids(rows: DataFrame, products: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """The published id of each key as given in ``rows``: a product is known by its first line."""
    order = list(cfg.order_columns)
    firsts = rows.groupBy(F.col(cfg.key).alias("given_key")).agg(F.min(F.struct(*order)).alias("first"))
    return firsts.select("given_key", "first.*").join(products.select("id", *order), order).select("given_key", "id")


def with_product_ids(rows: DataFrame, ids: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per product of the lines in ``rows``, built as a full load does, under its known id."""
    known = with_ids_by_key(first_rows_with_sizes(rows, cfg), ids, cfg, "id")
    return normalize_delimiters(known, cfg).select("id", *rows.columns)


def _unsupported(wanted: DataFrame, tokens: DataFrame, names: list[str]) -> DataFrame:
    """Those of ``wanted`` that no token supports. Tokens meet the short list before any shuffle."""
    return wanted.join(tokens.join(wanted, names, "left_semi").select(*names).distinct(), names, "left_anti")


def _without_delivery(spark: SparkSession, table: PublishedTable, delivery_id: int, base: str) -> PublishedTable:
    """``rawdata`` without the delivery's lines; only folders of loads that hold it are rewritten."""
    paths, rows = [], table.row_count
    for i, path in enumerate(table.paths):
        part = spark.read.parquet(path)
        gone = part.where(F.col("delivery_id") == delivery_id).count()
        if gone:
            path = f"{base}/rawdata/part={i}"
            part.where(F.col("delivery_id") != delivery_id).write.parquet(path)
        paths.append(path)
        rows -= gone
    return PublishedTable(table.table_name, table.kind, tuple(paths), rows)


def withdraw_delivery(
    spark: SparkSession, warehouse: str, rows: DataFrame, delivery_id: int, cfg: CatalogueConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the tables without one delivery; ``rows`` are all catalogue rows loaded so far.

    Afterwards the tables equal a full load of the other lines, except that everything that remains
    keeps its id and that values which a product only now brings take new ids. Returns
    ``table_name, rows_left``. A delivery without lines changes nothing.
    """
    tables = current_manifest(spark, warehouse)
    if not tables:
        raise LoadError("no earlier publication to withdraw from")
    by_name = {t.table_name: t for t in tables}
    lines = apply_null_markers(rows, cfg.null_tokens).withColumn("_line", F.struct(*cfg.order_columns))
    gone, left = lines.where(F.col("delivery_id") == delivery_id), lines.where(F.col("delivery_id") != delivery_id)
    if gone.limit(1).count():
        tables = _publish_without(spark, warehouse, tables, by_name, gone, left, delivery_id, cfg)
    return spark.createDataFrame([(t.table_name, int(t.row_count)) for t in tables], "table_name string, rows_left bigint")


def _publish_without(
    spark: SparkSession,
    warehouse: str,
    tables: list[PublishedTable],
    by_name: dict[str, PublishedTable],
    gone: DataFrame,
    left: DataFrame,
    delivery_id: int,
    cfg: CatalogueConfig,
) -> list[PublishedTable]:
    published = read_table(spark, by_name["product_data"])
    fixed = [c for c in published.columns if not (c.endswith("_id") and c[:-3] in cfg.attributes)]
    published = published.select(*fixed)

    # Products: those of keys in the delivery are built again from the lines that remain.
    keys = short_list(gone.select(F.col(cfg.key).alias("touched_key")).distinct(), "touched_key")

    def touched(df: DataFrame) -> DataFrame:
        return df.join(keys, df[cfg.key].eqNullSafe(keys["touched_key"]), "left_semi").drop("_line")

    ids = short_list(product_ids(touched(gone.unionByName(left)), published, cfg), "given_key")
    before = published.join(ids, "id", "left_semi")
    rebuilt = with_product_ids(touched(left), ids, cfg).select(*fixed)
    kept, rebuilt, _ = align(published.join(ids, "id", "left_anti"), rebuilt)
    products = kept.unionByName(rebuilt).withColumn("_first", F.struct(*cfg.order_columns)).checkpoint()
    single, multi = split_cardinality(detect_cardinality(products, [a for a in cfg.attributes if a in fixed]))

    # Values: only those in the delivery's lines or in the cells of its products can lose support.
    names = ["attribute", "value"]
    dictionary = long_dictionary(spark, tables)
    packed = bridge_attributes(tables)
    whole = [a for a in cfg.attributes if a in fixed and a not in packed]
    tokens = dictionary_tokens(gone, cfg, id_col="_line").select("attribute", F.col("token").alias("value"))
    doubted = short_list(tokens.union(link_requests(before, whole, packed, cfg, "id").select(*names)).distinct(), "value")
    requests = link_requests(products, single, multi, cfg, "id").checkpoint()
    supports = dictionary_tokens(left, cfg, id_col="_line").select("attribute", F.col("token").alias("value"))
    dropped = _unsupported(doubted, supports.union(requests.select(*names)), names)
    late = late_values(dictionary.select("attribute", "value_id", "value"), requests)
    values = dictionary.join(dropped, names, "left_anti").unionByName(late.withColumn("embedding", F.lit(None).cast("array<float>")))
    values = values.checkpoint()

    sizes = read_table(spark, by_name["sizes"])
    worn = short_list(size_tokens(gone, cfg, id_col="_line").select(F.col("token").alias("value")).distinct(), "value")
    worn = _unsupported(worn, size_tokens(left, cfg, id_col="_line").select(F.col("token").alias("value")), ["value"])

    run_id = new_run_id()
    base = run_folder(warehouse, run_id)
    linked = fk_columns(products, values, single, cfg, "_first").drop("_first")
    links = bridge_links(products, values, multi, cfg, "id") if multi else None
    new = [
        _without_delivery(spark, by_name["rawdata"], delivery_id, base),
        PublishedTable("product_data", "product", (f"{base}/product_data",), write_counted(linked, f"{base}/product_data")["rows"]),
        PublishedTable(
            "sizes", "sizes", (f"{base}/sizes",), write_counted(sizes.join(worn, "value", "left_anti").select("id", "value"), f"{base}/sizes")["rows"]
        ),
    ]
    counts = write_counted(
        values.select("attribute", F.col("value_id").alias("id"), "value", "embedding"), f"{base}/dictionaries", list(cfg.attributes)
    )
    new += [PublishedTable(a, "dictionary", (f"{base}/dictionaries/attribute={a}",), counts[a]) for a in cfg.attributes if a in by_name]
    if links is not None:
        pairs = links.select("attribute", F.col("product_id").alias("cleaned_id"), "value_id")
        counts = write_counted(pairs, f"{base}/bridges", multi)
        new += [PublishedTable(bridge_table_name(a), "bridge", (f"{base}/bridges/attribute={a}",), counts[a]) for a in multi]
    require_sound(spark, new, single)
    publish(spark, warehouse, run_id, new)
    return new
