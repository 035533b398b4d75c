"""Loads that start from a published state: append a later batch, reset, restart, upsert, delete.

Every operation reads the current publication, writes what changes under a new run folder and
publishes a complete new state in one step. Rows that do not change are not rewritten: raw rows
and bridge pairs of earlier runs stay in their files and the new manifest lists them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import is_link_value, normalize_delimiter, strip_ws
from skuforge.operators.cleaning import apply_null_markers, text_columns
from skuforge.operators.consolidate import build_products, first_rows_with_sizes
from skuforge.operators.dictionary import append_new_values, distinct_first_seen, size_domain
from skuforge.operators.embed import embed_values
from skuforge.operators.ids import ordered_ids, source_place, with_source_ids
from skuforge.operators.link import (
    bridge_links,
    detect_cardinality,
    fk_columns,
    fk_values,
    late_values,
    link_requests,
    link_rows,
    split_cardinality,
)
from skuforge.operators.tokens import dictionary_tokens, size_tokens
from skuforge.plans.catalog import (
    LoadError,
    write_counted,
    bridge_table_name,
    read_table,
    require_sound,
    validate_columns,
)
from skuforge.plans.publication import PublishedTable, current_manifest, new_run_id, publish, run_folder


def long_dictionary(spark: SparkSession, tables: list[PublishedTable]) -> DataFrame:
    """All published dictionaries in one table: ``attribute, value_id, value, embedding``."""
    parts = [
        read_table(spark, t).select(F.lit(t.table_name).alias("attribute"), F.col("id").alias("value_id"), "value", "embedding")
        for t in tables
        if t.kind == "dictionary"
    ]
    out = spark.createDataFrame([], "attribute string, value_id bigint, value string, embedding array<float>")
    for p in parts:
        out = out.unionByName(p)
    return out


def long_bridges(spark: SparkSession, tables: list[PublishedTable]) -> DataFrame:
    """All published bridges in one table: ``attribute, product_id, value_id``."""
    out = spark.createDataFrame([], "attribute string, product_id bigint, value_id bigint")
    for t in tables:
        if t.kind == "bridge":
            attribute = t.table_name[len("product_data_") : -len("_map")]
            out = out.unionByName(
                read_table(spark, t).select(
                    F.lit(attribute).alias("attribute"), F.col("cleaned_id").alias("product_id"), F.col(f"{attribute}_id").alias("value_id")
                )
            )
    return out


def align(old: DataFrame, new_text: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """Give the earlier table and the new text rows one schema.

    A column keeps its earlier type when the new rows, profiled alone, get the same type;
    otherwise it becomes text in both (the earlier rows are then rewritten). Returns
    (earlier rows, new rows, whether the earlier rows changed).
    """
    from skuforge.operators.profile import cast_cell, profile_types, schema_profile, spark_type

    texts = [c for c in text_columns(new_text) if c in old.columns]
    new_types = profile_types(schema_profile(new_text, texts)) if texts else {}
    old_cols, new_cols, changed = [], [], False
    for f in old.schema.fields:
        c = f.name
        if c not in new_text.columns:
            old_cols.append(F.col(c))
            new_cols.append(F.lit(None).cast(f.dataType).alias(c))
        elif isinstance(f.dataType, StringType) or c not in new_types:
            old_cols.append(F.col(c))
            new_cols.append(F.col(c).cast(f.dataType).alias(c))
        elif spark_type(new_types[c]) == f.dataType.simpleString():
            old_cols.append(F.col(c))
            new_cols.append(cast_cell(c, new_types[c]))
        else:
            changed = True
            old_cols.append(F.col(c).cast("string").alias(c))
            new_cols.append(F.col(c).cast("string").alias(c))
    return old.select(*old_cols), new_text.select(*new_cols), changed


def _max(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).collect()[0][0] or 0


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def bridge_attributes(tables: list[PublishedTable]) -> list[str]:
    """Attributes that have a bridge table."""
    return [t.table_name[len("product_data_") : -len("_map")] for t in tables if t.kind == "bridge"]


def _with_raw_rows(spark: SparkSession, table: PublishedTable, new_rows: DataFrame, base: str, cfg: CatalogueConfig) -> PublishedTable:
    """``rawdata`` after appending rows, with ids after the largest one. Earlier files stay, unless a
    column has to change its type."""
    old = read_table(spark, table)
    numbered = with_source_ids(new_rows, list(cfg.order_columns), start=_max(old, "id") + 1)
    old, new, rewritten = align(old, numbered)
    path = f"{base}/rawdata"
    rows = write_counted(old.unionByName(new) if rewritten else new, path)["rows"]
    if rewritten:
        return PublishedTable("rawdata", "raw", (path,), rows)
    return PublishedTable("rawdata", "raw", (*table.paths, path) if rows else tuple(table.paths), table.row_count + rows)


def _with_sizes(spark: SparkSession, table: PublishedTable, new_rows: DataFrame, base: str, cfg: CatalogueConfig) -> PublishedTable:
    """``sizes`` after adding the sizes of new rows that it lacks, in order of first appearance."""
    old = read_table(spark, table).select(F.col("id").alias("size_id"), "value")
    lines = new_rows.withColumn("_line", source_place(new_rows, cfg.order_columns))
    wanted = size_domain(size_tokens(lines, cfg, id_col="_line", once=True), id_col="_line").select(F.col("size_id").alias("_req"), "value")
    added = append_new_values(old, wanted, ["_req"], group_cols=(), id_col="size_id")
    path = f"{base}/sizes"
    rows = write_counted(old.unionByName(added.select("size_id", "value")).withColumnRenamed("size_id", "id"), path)["rows"]
    return PublishedTable("sizes", "sizes", (path,), rows)


def incremental_load(
    spark: SparkSession,
    warehouse: str,
    new_rows: DataFrame,
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    known_vectors: DataFrame | None = None,
    encoder_dir: str | None = None,
) -> DataFrame:
    """Load ``new_rows`` onto the current publication; returns ``table_name, rows_added``.

    Raw and product rows are appended with ids after the existing maxima (a key in both
    batches gives two products). Dictionaries and sizes gain only absent values, after their
    maxima. Bridges gain only new pairs. Every product whose stored key the new batch links
    takes the new id in each single-valued attribute. An attribute that turns multi-valued gains a
    bridge table and keeps its id column; one that has a bridge keeps getting its links there.
    """
    tables = current_manifest(spark, warehouse)
    if not tables:
        raise LoadError("no earlier publication to load onto")
    validate_columns(new_rows, cfg)
    by_name = {t.table_name: t for t in tables}
    products_old = read_table(spark, by_name["product_data"])
    dict_old = long_dictionary(spark, tables)
    order = list(cfg.order_columns)

    cat = apply_null_markers(new_rows, cfg.null_tokens)
    lines = cat.withColumn("_line", source_place(cat, order))

    prod_base = _max(products_old, "id")
    products_new = build_products(cat, cfg).withColumn("product_order", F.col("product_order") + F.lit(prod_base))
    attributes = [a for a in cfg.attributes if a in products_new.columns]
    single, multi = split_cardinality(detect_cardinality(products_new, attributes))
    # Readers of a bridge find all links of its attribute there, also those of single values.
    multi = [a for a in attributes if a in multi or a in bridge_attributes(tables)]
    single = [a for a in single if a not in multi]

    seeds = distinct_first_seen(dictionary_tokens(lines, cfg, id_col="_line", once=True), id_col="_line").select("attribute", "value", "first_seen_rank")
    seeded_added = append_new_values(dict_old, seeds, ["first_seen_rank"])
    seeded_added = embed_values(seeded_added, known_vectors, encoder_dir, cfg.embedding_dim)
    dict_mid = dict_old.unionByName(seeded_added.select("attribute", "value_id", "value", "embedding"))
    late = late_values(dict_mid.select("attribute", "value_id", "value"), link_requests(products_new, single, multi, cfg))
    dict_new = dict_mid.unionByName(late.withColumn("embedding", F.lit(None).cast("array<float>"))).checkpoint()

    # Products: earlier rows plus the new batch, id columns overwritten by key where linked now.
    new_rows_typed = products_new.withColumnRenamed("product_order", "id")
    fk_old = [c for c in products_old.columns if c.endswith("_id") and c[:-3] in cfg.attributes]
    fk_all = sorted(set(fk_old) | {f"{a}_id" for a in single}, key=lambda c: list(cfg.attributes).index(c[:-3]))
    schema_cols = [c for c in products_old.columns if c not in fk_old]
    products_old, base_new, _ = align(products_old, new_rows_typed.select(*[c for c in schema_cols if c in new_rows_typed.columns]))
    stacked = products_old.select(*schema_cols, *[F.col(c) if c in products_old.columns else F.lit(None).cast("bigint").alias(c) for c in fk_all]).unionByName(
        base_new.select(*schema_cols, *[F.lit(None).cast("bigint").alias(c) for c in fk_all])
    )
    if single:
        chosen = fk_values(link_rows(products_new, single, cfg)).join(dict_new.select("attribute", "value", "value_id"), ["attribute", "value"])
        wide = chosen.groupBy("key").pivot("attribute", single).agg(F.first("value_id"))
        wide = wide.select(F.col("key").alias("_k"), *[F.col(a).cast("bigint").alias(f"_new_{a}") for a in single])
        stacked = stacked.join(wide, stacked[cfg.key] == wide["_k"], "left")
        stacked = stacked.select(
            *schema_cols,
            *[F.coalesce(F.col(f"_new_{c[:-3]}"), F.col(c)).alias(c) if c[:-3] in single else F.col(c) for c in fk_all],
        )
    product_data = stacked

    # Bridges: pairs from the new batch's links with every product sharing the stored key.
    if multi:
        targets = products_old.select(F.col("id").alias("product_order"), cfg.key).unionByName(
            products_new.select("product_order", cfg.key)
        )
        pairs = bridge_links(products_new, dict_new, multi, cfg, targets=targets)
    else:
        pairs = spark.createDataFrame([], "attribute string, product_id bigint, value_id bigint")
    existing_pairs = long_bridges(spark, tables)
    new_pairs = pairs.join(existing_pairs, ["attribute", "product_id", "value_id"], "left_anti")

    run_id = new_run_id()
    base = run_folder(warehouse, run_id)
    raw = _with_raw_rows(spark, by_name["rawdata"], cat, base, cfg)
    sizes = _with_sizes(spark, by_name["sizes"], cat, base, cfg)
    product_data.write.option("compression", "zstd").parquet(f"{base}/product_data")
    dict_counts, pair_counts = _write_values_and_pairs(dict_new, new_pairs, base, list(cfg.attributes))

    old_dict_counts = {t.table_name: t.row_count for t in tables if t.kind == "dictionary"}
    products = PublishedTable("product_data", "product", (f"{base}/product_data",), _count(spark, f"{base}/product_data"))
    out_tables = [raw, products, sizes]
    added = {t.table_name: t.row_count - by_name[t.table_name].row_count for t in out_tables}
    attrs_all = [a for a in cfg.attributes if dict_counts.get(a) or a in old_dict_counts]
    for a in attrs_all:
        out_tables.append(PublishedTable(a, "dictionary", (f"{base}/dictionaries/attribute={a}",), dict_counts.get(a, 0)))
        added[a] = dict_counts.get(a, 0) - old_dict_counts.get(a, 0)
    bridge_attrs = sorted({*bridge_attributes(tables), *multi}, key=list(cfg.attributes).index)
    for a in bridge_attrs:
        name = bridge_table_name(a)
        old = by_name.get(name)
        paths = tuple(old.paths) if old else ()
        n_new = pair_counts.get(a, 0)
        if n_new:
            paths = paths + (f"{base}/bridges/attribute={a}",)
        out_tables.append(PublishedTable(name, "bridge", paths, (old.row_count if old else 0) + n_new))
        added[name] = n_new
    require_sound(spark, out_tables, list(cfg.attributes))
    publish(spark, warehouse, run_id, out_tables)
    return spark.createDataFrame([(t.table_name, int(added[t.table_name])) for t in out_tables], "table_name string, rows_added bigint")


def _write_values_and_pairs(values: DataFrame, pairs: DataFrame, base: str, attributes: list[str]) -> tuple[dict, dict]:
    """Write dictionaries and bridges of a run, one folder per attribute, and count their rows on
    the way: either may be empty and then could not be read back."""
    return (
        write_counted(values.select("attribute", F.col("value_id").alias("id"), "value", "embedding"), f"{base}/dictionaries", attributes),
        write_counted(pairs.select("attribute", F.col("product_id").alias("cleaned_id"), "value_id"), f"{base}/bridges", attributes),
    )


def reset_and_reload(
    spark: SparkSession,
    warehouse: str,
    rows: DataFrame,
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    known_vectors: DataFrame | None = None,
    encoder_dir: str | None = None,
) -> DataFrame:
    """Retire every table of earlier loads, then publish a full load from scratch.

    Earlier runs' files are no longer named by any publication; ids start again at 1.
    """
    from skuforge.plans.catalog import normalize_catalog
    from skuforge.plans.publication import retire_all

    retire_all(spark, warehouse)
    return normalize_catalog(spark, rows, warehouse, cfg, known_vectors, encoder_dir)


def upsert_products_by_key(
    spark: SparkSession,
    warehouse: str,
    old_rows: DataFrame,
    new_rows: DataFrame,
    cfg: CatalogueConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge a later batch into the published product_data by stripped key and publish it.

    An existing product whose stored key is a usable stripped key K of the new batch keeps its
    id and non-size columns; its sizes become the merge of all old and new rows with stripped
    key K. A key without a product adds one, built from the new rows of K, with the next id.
    Id columns and bridges are set anew over the merged products, the new rows join ``rawdata`` and
    their sizes ``sizes``. Returns the merged product_data.
    """
    from skuforge.operators.consolidate import _merged_size
    from skuforge.operators.dictionary import distinct_first_seen as dfs

    tables = current_manifest(spark, warehouse)
    by_name = {t.table_name: t for t in tables}
    existing = read_table(spark, by_name["product_data"])
    fk_cols = [c for c in existing.columns if c.endswith("_id") and c[:-3] in cfg.attributes]
    base_cols = [c for c in existing.columns if c not in fk_cols]
    old = apply_null_markers(old_rows, cfg.null_tokens)
    new = apply_null_markers(new_rows, cfg.null_tokens)
    sk = strip_ws(cfg.key)
    new_keys = new.where(is_link_value(sk)).select(sk.alias("_sk")).distinct()
    both = old.unionByName(new).withColumn("_sk", sk)
    sizes = [c for c in cfg.size_columns if c in existing.columns]
    # Aggregated before the join, so a key with very many rows shrinks in every task.
    merged = both.groupBy("_sk").agg(*[_merged_size(c).alias(c) for c in sizes]).join(new_keys, "_sk", "left_semi")
    merged = merged.select("_sk", *[normalize_delimiter(c, ";").alias(f"_m_{c}") for c in sizes])
    upd = existing.join(merged, existing[cfg.key] == merged["_sk"], "left")
    kept = upd.select(
        *[F.coalesce(F.col(f"_m_{c}"), F.col(c)).alias(c) if c in sizes else F.col(c) for c in base_cols]
    )
    # Keys the new batch brings that no product has yet: one product each, built from new rows.
    missing = new_keys.join(existing.select(F.col(cfg.key).alias("_sk")), "_sk", "left_anti")
    fresh_rows = new.withColumn("_sk", sk).join(missing, "_sk", "left_semi")
    grouped = first_rows_with_sizes(fresh_rows.withColumn(cfg.key, F.col("_sk")).drop("_sk"), cfg)
    base = _max(existing, "id")
    fresh = ordered_ids(grouped, list(cfg.order_columns), id_col="id", start=base + 1)
    from skuforge.operators.cleaning import normalize_delimiters

    fresh = normalize_delimiters(fresh, cfg)
    kept, fresh_aligned, _ = align(kept, fresh.select(*[c for c in base_cols if c in fresh.columns]))
    products = kept.unionByName(fresh_aligned)
    # Id columns by key over both batches, last product row in id order winning.
    keyed = products.withColumnRenamed("id", "product_order")
    attrs, multi = split_cardinality(detect_cardinality(keyed, [a for a in cfg.attributes if a in products.columns]))
    lines = both.drop("_sk").withColumn("_line", source_place(both, cfg.order_columns))
    seeded = dfs(dictionary_tokens(lines, cfg, id_col="_line", once=True), id_col="_line").select("attribute", F.col("first_seen_rank").alias("value_id"), "value")
    late = late_values(seeded, link_requests(keyed, attrs, multi, cfg))
    vectors = long_dictionary(spark, tables).select("attribute", "value", "embedding")
    values = seeded.unionByName(late).join(vectors, ["attribute", "value"], "left").checkpoint()
    out = fk_columns(keyed, values, attrs, cfg).withColumnRenamed("product_order", "id")
    run_id = new_run_id()
    base_path = run_folder(warehouse, run_id)
    path = f"{base_path}/product_data"
    out.write.option("compression", "zstd").parquet(path)
    if multi:
        pairs = bridge_links(keyed, values, multi, cfg)
    else:
        pairs = spark.createDataFrame([], "attribute string, product_id bigint, value_id bigint")
    value_counts, pair_counts = _write_values_and_pairs(values, pairs, base_path, list(cfg.attributes))
    new_tables = [
        _with_raw_rows(spark, by_name["rawdata"], new, base_path, cfg),
        PublishedTable("product_data", "product", (path,), _count(spark, path)),
        _with_sizes(spark, by_name["sizes"], new, base_path, cfg),
    ]
    new_tables += [PublishedTable(a, "dictionary", (f"{base_path}/dictionaries/attribute={a}",), n) for a, n in value_counts.items() if a in cfg.attributes]
    new_tables += [PublishedTable(bridge_table_name(a), "bridge", (f"{base_path}/bridges/attribute={a}",), pair_counts[a]) for a in multi]
    require_sound(spark, new_tables, attrs)
    publish(spark, warehouse, run_id, new_tables)
    return spark.read.parquet(path)


class RequestRefused(LoadError):
    """A delete request that would leave an id column pointing at a removed value."""


def cascade_delete(
    spark: SparkSession,
    warehouse: str,
    keys: DataFrame,
    values: DataFrame,
    cfg: CatalogueConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Remove products by stored key and dictionary values, with the bridge rows that refer to
    them, and publish the reduced tables together. ``keys``: ``key``; ``values``:
    ``attribute, value``. Fails, changing nothing, when an id column still refers to a value.
    Returns ``table_name, rows_left``.
    """
    tables = current_manifest(spark, warehouse)
    by_name = {t.table_name: t for t in tables}
    products = read_table(spark, by_name["product_data"])
    dicts = long_dictionary(spark, tables)
    doomed_values = dicts.join(values.select("attribute", "value").distinct(), ["attribute", "value"], "left_semi")
    fk_cols = [c for c in products.columns if c.endswith("_id") and c[:-3] in cfg.attributes]
    doomed_products = products.join(keys.select(F.col("key").alias(cfg.key)).distinct(), cfg.key, "left_semi").select("id")
    if fk_cols:
        # Products that go in the same request need their values no longer.
        refs = products.join(doomed_products, "id", "left_anti").select(
            F.explode(F.array(*[F.struct(F.lit(c[:-3]).alias("attribute"), F.col(c).alias("value_id")) for c in fk_cols])).alias("_r")
        ).select("_r.*").where(F.col("value_id").isNotNull())
        still = refs.join(doomed_values, ["attribute", "value_id"], "left_semi").limit(1).count()
        if still:
            raise RequestRefused("a value to delete is still referenced by a product id column")
    run_id = new_run_id()
    base = run_folder(warehouse, run_id)
    products.join(doomed_products, "id", "left_anti").write.option("compression", "zstd").parquet(f"{base}/product_data")
    left = dicts.join(doomed_values.select("attribute", "value_id"), ["attribute", "value_id"], "left_anti")
    # Counted while writing: a dictionary may be left empty and then could not be read back.
    dict_counts = write_counted(
        left.select("attribute", F.col("value_id").alias("id"), "value", "embedding"), f"{base}/dictionaries", list(cfg.attributes)
    )
    out = []
    for t in tables:
        if t.kind == "product":
            out.append(PublishedTable(t.table_name, t.kind, (f"{base}/product_data",), _count(spark, f"{base}/product_data")))
        elif t.kind == "dictionary":
            out.append(PublishedTable(t.table_name, t.kind, (f"{base}/dictionaries/attribute={t.table_name}",), dict_counts.get(t.table_name, 0)))
        elif t.kind == "bridge":
            attr = t.table_name[len("product_data_") : -len("_map")]
            b = read_table(spark, t)
            gone_v = doomed_values.where(F.col("attribute") == attr).select(F.col("value_id").alias(f"{attr}_id"))
            left = b.join(doomed_products.select(F.col("id").alias("cleaned_id")), "cleaned_id", "left_anti").join(
                gone_v, f"{attr}_id", "left_anti"
            )
            path = f"{base}/{t.table_name}"
            left.select("cleaned_id", F.col(f"{attr}_id").alias("value_id")).write.parquet(path)
            out.append(PublishedTable(t.table_name, t.kind, (path,), _count(spark, path)))
        else:
            out.append(t)
    require_sound(spark, out, list(cfg.attributes))
    publish(spark, warehouse, run_id, out)
    return spark.createDataFrame([(t.table_name, int(t.row_count)) for t in out], "table_name string, rows_left bigint")
