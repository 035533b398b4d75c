"""Keeping the normalised tables current while catalogue rows arrive as a stream.

Each micro-batch extends state tables, one folder per batch so a replayed batch overwrites its
own output: the raw rows with ids, the first row of each key first seen in the batch (with its
product number), the distinct stripped size cells per key and column, and the dictionary and
size values the batch adds (ids after the maxima, never changed later). The product-level
tables, which are much smaller than the rows, are then derived again from the state and the
whole model is published in one step, so readers always see a complete state.

Because rows arrive in source order, product numbers equal those of a full load; dictionary and
size ids are unique and stable but follow arrival, not first-seen order over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import strip_ws
from skuforge.operators.cleaning import apply_null_markers, normalize_delimiters, text_columns
from skuforge.operators.dictionary import append_new_values, distinct_first_seen, size_domain
from skuforge.operators.embed import embed_values
from skuforge.operators.ids import ordered_ids, with_source_ids
from skuforge.operators.link import bridge_links, detect_cardinality, fk_columns, late_values, link_requests, split_cardinality
from skuforge.operators.profile import profile_types, schema_profile, typed_cast
from skuforge.operators.tokens import dictionary_tokens, size_tokens
from skuforge.plans.catalog import CatalogueModel, write_model
from skuforge.session import scratch_folder
from skuforge.streaming.sinks import batch_path, run_available

DICT_SCHEMA = "attribute string, value_id bigint, value string, embedding array<float>"
SIZE_SCHEMA = "size_id bigint, value string"


def _earlier(spark: SparkSession, folder: str, batch_id: int, schema: str | None) -> DataFrame | None:
    """Rows of the state table ``folder`` written by batches before ``batch_id``; with no
    earlier batch, an empty frame of ``schema`` (or None without a schema)."""
    if batch_id <= 0:
        return spark.createDataFrame([], schema) if schema else None
    try:
        df = spark.read.parquet(folder).where(F.col("batch") < batch_id).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema) if schema else None
        raise
    if schema:
        df = df.select(*[c.split()[0] for c in schema.split(", ")])
    return df


def _max_of(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).collect()[0][0] or 0


def stream_catalogue_load(
    rows: DataFrame,
    state: str,
    warehouse: str,
    checkpoint: str,
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    known_vectors: DataFrame | None = None,
    encoder_dir: str | None = None,
) -> None:
    """Run the stream of catalogue rows until all available rows are loaded and published."""
    order = list(cfg.order_columns)
    sizes = list(cfg.size_columns)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        cat = apply_null_markers(df, cfg.null_tokens)
        # Raw rows: ids continue after the rows of earlier batches.
        raw_prev = _earlier(spark, f"{state}/raw", batch_id, None)
        with_ids = with_source_ids(cat, order, start=(raw_prev.count() if raw_prev is not None else 0) + 1)
        with_ids.write.mode("overwrite").parquet(batch_path(f"{state}/raw", batch_id))
        with_ids = spark.read.schema(with_ids.schema).parquet(batch_path(f"{state}/raw", batch_id))

        # First rows of keys first seen in this batch, numbered after the earlier products.
        firsts_prev = _earlier(spark, f"{state}/firsts", batch_id, None)
        rest = [c for c in cat.columns if c not in sizes]
        first = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest if c not in order])
        firsts = cat.groupBy(cfg.key).agg(F.min(first).alias("_f")).select(*[F.col(f"_f.{c}").alias(c) for c in rest])
        if firsts_prev is not None:
            firsts = firsts.join(firsts_prev.select(cfg.key), firsts[cfg.key].eqNullSafe(firsts_prev[cfg.key]), "left_anti")
            base = _max_of(firsts_prev, "product_order")
        else:
            base = 0
        ordered_ids(firsts, order, id_col="product_order", start=base + 1).write.mode("overwrite").parquet(
            batch_path(f"{state}/firsts", batch_id)
        )

        # Distinct stripped size cells per key and column (the null key keeps none).
        cells = cat.where(F.col(cfg.key).isNotNull()).select(
            cfg.key, F.explode(F.array(*[F.struct(F.lit(c).alias("c"), strip_ws(c).alias("v")) for c in sizes])).alias("_s")
        ).where(F.col("_s.v").isNotNull()).select(cfg.key, F.col("_s.c").alias("column"), F.col("_s.v").alias("value")).distinct()
        cells.write.mode("overwrite").parquet(batch_path(f"{state}/size_cells", batch_id))

        # Products derived again from the state: first rows plus merged sizes, normalised.
        all_firsts = spark.read.parquet(f"{state}/firsts").where(F.col("batch") <= batch_id).drop("batch")
        all_cells = spark.read.parquet(f"{state}/size_cells").where(F.col("batch") <= batch_id).drop("batch")
        merged = all_cells.groupBy(cfg.key).pivot("column", sizes).agg(
            F.array_join(F.array_sort(F.collect_set("value")), "; ")
        )
        products = all_firsts.join(merged, cfg.key, "left").select(
            "product_order",
            *[F.col(c) for c in cat.columns if c not in sizes],
            *[F.when(F.col(cfg.key).isNotNull(), F.coalesce(F.col(c), F.lit(""))).alias(c) for c in sizes],
        )
        products = normalize_delimiters(products, cfg).select("product_order", *cat.columns)
        # Kept, as the cardinalities, types and links below all read them.
        path = scratch_folder(spark, "products")
        products.write.option("compression", "zstd").parquet(path)
        products = spark.read.schema(products.schema).parquet(path)
        attributes = [a for a in cfg.attributes if a in products.columns]
        single, multi = split_cardinality(detect_cardinality(products, attributes))

        # Dictionary values this batch adds: its new tokens, then late values of linking.
        dict_prev = _earlier(spark, f"{state}/dictionary", batch_id, DICT_SCHEMA)
        seeds = distinct_first_seen(dictionary_tokens(with_ids, cfg, once=True)).select("attribute", "value", "first_seen_rank")
        seeded = append_new_values(dict_prev, seeds, ["first_seen_rank"])
        seeded = embed_values(seeded, known_vectors, encoder_dir, cfg.embedding_dim).select(*[c.split()[0] for c in DICT_SCHEMA.split(", ")])
        mid = dict_prev.unionByName(seeded)
        late = late_values(mid.select("attribute", "value_id", "value"), link_requests(products, single, multi, cfg))
        added = seeded.unionByName(late.withColumn("embedding", F.lit(None).cast("array<float>")))
        added.write.mode("overwrite").parquet(batch_path(f"{state}/dictionary", batch_id))
        dictionaries = dict_prev.unionByName(spark.read.schema(added.schema).parquet(batch_path(f"{state}/dictionary", batch_id)))

        sizes_prev = _earlier(spark, f"{state}/sizes", batch_id, SIZE_SCHEMA)
        req = size_domain(size_tokens(with_ids, cfg, once=True)).select(F.col("size_id").alias("_r"), "value")
        new_sizes = append_new_values(sizes_prev, req, ["_r"], group_cols=(), id_col="size_id")
        new_sizes.write.mode("overwrite").parquet(batch_path(f"{state}/sizes", batch_id))
        all_sizes = sizes_prev.unionByName(spark.read.schema(new_sizes.schema).parquet(batch_path(f"{state}/sizes", batch_id)))

        all_raw = spark.read.parquet(f"{state}/raw").where(F.col("batch") <= batch_id).drop("batch")
        raw_types = profile_types(schema_profile(all_raw.drop("id"), text_columns(cat)))
        linked = fk_columns(products, dictionaries, single, cfg, "product_order").withColumnRenamed("product_order", "id")
        product_types = profile_types(schema_profile(linked, text_columns(linked)))
        for c in sizes:
            if c in product_types and not product_types[c].startswith(("VARCHAR", "TEXT")):
                product_types[c] = "VARCHAR(10)"
        bridges = bridge_links(products, dictionaries, multi, cfg) if multi else spark.createDataFrame(
            [], "attribute string, product_id bigint, value_id bigint"
        )
        model = CatalogueModel(
            raw=typed_cast(all_raw.select("id", *cat.columns), raw_types),
            products=typed_cast(linked, product_types),
            sizes=all_sizes,
            dictionaries=dictionaries,
            bridges=bridges,
            single=single,
            multi=multi,
            attributes=attributes,
        )
        write_model(spark, model, warehouse)

    run_available(rows.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))
