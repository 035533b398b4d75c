"""Jobs around the full load: dictionaries, links, typed tables, publication and audits.

Each job takes ``(spark, folder)`` with ``folder`` holding the catalogue tables as parquet.
Jobs that publish write under a new folder inside the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import ATTRIBUTES, DEFAULT_CONFIG, EMBEDDING_DIM, KEY
from skuforge.functions.text import WS_CLASS_RE2
from skuforge.functions.vectors import has_length, round_components
from skuforge.operators.audit import dictionary_rules
from skuforge.operators.consolidate import build_products
from skuforge.operators.dictionary import distinct_first_seen, size_domain, upsert_dictionary, upsert_sizes
from skuforge.operators.embed import embed_values, encoder_folder, known_vectors
from skuforge.operators.link import (
    bridge_links,
    detect_cardinality,
    fk_links,
    late_values,
    link_requests,
    link_rows,
    split_cardinality,
)
from skuforge.operators.profile import profile_types, schema_profile, spark_type, typed_cast
from skuforge.operators.tokens import dictionary_tokens, size_tokens
from skuforge.operators.usage import links_long, resolved_products, top_values, value_frequency
from skuforge.plans import incremental as INC
from skuforge.plans import withdrawal as WD
from skuforge.plans.catalog import (
    bridge_table_name,
    build_model,
    load_report,
    normalize_catalog,
    published_tables,
    read_table,
    row_counts,
    write_model,
)
from skuforge.plans.catalogue_jobs import (
    FIRST_SEEN_SQL,
    PRODUCTS_SQL,
    catalogue_lines,
    catalogue_with_ids,
    nulled_catalogue,
)
from skuforge.plans.dictionary_merge import consolidate_dictionaries
from skuforge.plans.publication import current_manifest, new_run_id, run_folder
from skuforge.plans.sql_parts import sql_strip
from skuforge.session import scratch_folder
from skuforge.sources.jdbc import TableSpec, deliver
from skuforge.sources.tables import attribute_dictionary, catalogue_rows, deliveries, size_values

CFG = DEFAULT_CONFIG


def linking_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product rows with the columns that links are made of. Sizes and descriptions make up most of
    a row and take no part in linking, so they are left out before products are put together."""
    lines = nulled_catalogue(spark, folder)
    needed = {*CFG.order_columns, KEY, *ATTRIBUTES}
    return build_products(lines.select(*[c for c in lines.columns if c in needed]), CFG)


def cardinality_detect_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each attribute present in the product rows, single- or multi-valued."""
    products = linking_products(spark, folder)
    return detect_cardinality(products, [a for a in ATTRIBUTES if a in products.columns])


def link_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product values worth linking: stripped key and value, neither blank, nan nor none."""
    rows = link_rows(linking_products(spark, folder), list(ATTRIBUTES), CFG)
    return rows.select("product_id", "key", "attribute", "value")


def _seeded(spark: SparkSession, folder: str, with_vectors: bool, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    lines = catalogue_lines(spark, folder, list(attributes))
    cfg = replace(CFG, attributes=tuple(attributes))
    seeded = distinct_first_seen(dictionary_tokens(lines, cfg, id_col="_line", once=True), id_col="_line").select(
        "attribute", F.col("first_seen_rank").alias("value_id"), "value"
    )
    if not with_vectors:
        return seeded.withColumn("embedding", F.lit(None).cast("array<float>"))
    known = known_vectors(attribute_dictionary(spark, folder))
    return embed_values(seeded, known, encoder_folder(spark))


def attribute_dictionaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each attribute's distinct values over all rows, ids in first-seen order, with vectors."""
    return _seeded(spark, folder, True).select("attribute", "value_id", "value", "embedding")


def _with_dictionary(spark: SparkSession, folder: str, multi_valued: bool) -> tuple[DataFrame, list[str], DataFrame | None]:
    """The products, the attributes that hold several values (or one), and the dictionaries of only
    these, with the values that linking adds."""
    products = linking_products(spark, folder)
    single, multi = split_cardinality(detect_cardinality(products, [a for a in ATTRIBUTES if a in products.columns]))
    single, multi = ([], multi) if multi_valued else (single, [])
    if not single + multi:
        return products, [], None
    seeded = _seeded(spark, folder, False, single + multi)
    late = late_values(seeded, link_requests(products, single, multi, CFG))
    return products, single + multi, seeded.select("attribute", "value_id", "value").unionByName(late)


def fk_link_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (product, single-valued attribute) with the linked value id or null."""
    products, single, values = _with_dictionary(spark, folder, False)
    if values is None:
        return spark.createDataFrame([], "product_id bigint, attribute string, value_id bigint")
    return fk_links(products, values, single, CFG)


def bridge_link_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (attribute, product, value) pairs of the multi-valued attributes."""
    products, multi, values = _with_dictionary(spark, folder, True)
    if values is None:
        return spark.createDataFrame([], "attribute string, product_id bigint, value_id bigint")
    return bridge_links(products, values, multi, CFG)


def schema_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored type, longest text and null count of every text column, over all rows."""
    return schema_profile(nulled_catalogue(spark, folder))


def typed_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with row ids, each column cast to its profiled type."""
    cat = nulled_catalogue(spark, folder)
    types = profile_types(schema_profile(cat))
    return typed_cast(catalogue_with_ids(spark, folder), types)


def dictionary_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier dictionaries after adding the values the current rows bring."""
    existing = attribute_dictionary(spark, folder).select("attribute", "value_id", "value", "embedding")
    lines = catalogue_lines(spark, folder, list(ATTRIBUTES))
    requested = distinct_first_seen(dictionary_tokens(lines, CFG, id_col="_line", once=True), id_col="_line")
    return upsert_dictionary(existing, requested.select("attribute", "value", "first_seen_rank"))


def size_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier size dictionary after adding the sizes the current rows bring."""
    lines = catalogue_lines(spark, folder, list(CFG.size_columns))
    requested = size_domain(size_tokens(lines, CFG, id_col="_line", once=True), id_col="_line")
    return upsert_sizes(size_values(spark, folder), requested)


def integrity_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of id, uniqueness, text and vector-length rules in the earlier dictionaries."""
    d = attribute_dictionary(spark, folder)
    s = size_values(spark, folder)
    return dictionary_rules(d, "attribute_dictionary", ["attribute"], "value_id", True, EMBEDDING_DIM).unionByName(
        dictionary_rules(s, "size_values", [], "size_id", False)
    )


def vector_round_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier dictionary vectors rounded to six decimals and stored as 32-bit floats."""
    d = attribute_dictionary(spark, folder).where(F.col("embedding").isNotNull())
    return d.select("attribute", "value_id", round_components("embedding").alias("embedding"))


def embed_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors for the dictionary values of the current rows and for earlier values whose vector
    is missing or malformed; each distinct text is encoded once."""
    current = _seeded(spark, folder, False).select("attribute", "value")
    earlier = attribute_dictionary(spark, folder)
    broken = earlier.where(~has_length("embedding", EMBEDDING_DIM)).select("attribute", "value")
    wanted = current.unionByName(broken).distinct()
    return embed_values(wanted, known_vectors(earlier), encoder_folder(spark)).select(
        "attribute", "value", "embedding"
    )


def embedding_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier dictionary with missing or malformed vectors filled in; other rows unchanged."""
    d = attribute_dictionary(spark, folder)
    ok = d.where(has_length("embedding", EMBEDDING_DIM))
    todo = d.where(~has_length("embedding", EMBEDDING_DIM)).drop("embedding")
    filled = embed_values(todo, known_vectors(d), encoder_folder(spark))
    cols = ["attribute", "value_id", "value", "embedding", "added_at"]
    return ok.select(*cols).unionByName(filled.select(*cols))


# ---------------------------------------------------------------------------------------------
# Publishing loads
# ---------------------------------------------------------------------------------------------


def _full_load(spark: SparkSession, folder: str, warehouse: str | None = None):
    warehouse = warehouse or scratch_folder(spark, "catalogue")
    known = known_vectors(attribute_dictionary(spark, folder))
    model = build_model(catalogue_rows(spark, folder), CFG, known, encoder_folder(spark))
    tables = write_model(spark, model, warehouse)
    return warehouse, model, tables


def normalize_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of all catalogue rows; rows per published table."""
    _, _, tables = _full_load(spark, folder)
    return row_counts(spark, tables)


def load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and row count of every table the full load publishes."""
    _, _, tables = _full_load(spark, folder)
    return load_report(spark, tables)


def raw_table_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The published rawdata table, read back."""
    warehouse, _, _ = _full_load(spark, folder)
    return published_tables(spark, warehouse)["rawdata"]


def product_table_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The published product_data table, read back."""
    warehouse, _, _ = _full_load(spark, folder)
    return published_tables(spark, warehouse)["product_data"]


def schema_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every published table's columns, positions, types and key flags."""
    warehouse, _, _ = _full_load(spark, folder)
    rows = []
    for t in current_manifest(spark, warehouse):
        df = read_table(spark, t)
        for i, f in enumerate(df.schema.fields, start=1):
            is_key = f.name == "id" or t.kind == "bridge"
            rows.append((t.table_name, f.name, i, f.dataType.simpleString(), is_key))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, is_key boolean"
    )


# ---------------------------------------------------------------------------------------------
# The same results in DuckDB SQL, for the linking jobs
# ---------------------------------------------------------------------------------------------


_WS = f"[{WS_CLASS_RE2}]"

CARDINALITY_SQL = f"""
SELECT attribute, coalesce(bool_or(regexp_matches(cell, '{_WS}\\|{_WS}')), false) AS multi_valued
FROM (SELECT * FROM ({PRODUCTS_SQL}) UNPIVOT INCLUDE NULLS (cell FOR attribute IN ({", ".join(ATTRIBUTES)})))
GROUP BY attribute
"""

LINK_ROWS_SQL = f"""
SELECT product_id, key, attribute, value FROM (
  SELECT product_order AS product_id, {sql_strip(KEY)} AS key, attribute, {sql_strip("cell")} AS value
  FROM ({PRODUCTS_SQL}) UNPIVOT (cell FOR attribute IN ({", ".join(ATTRIBUTES)}))
) WHERE key IS NOT NULL AND lower(key) NOT IN ('', 'nan', 'none') AND lower(value) NOT IN ('', 'nan', 'none')
"""

_LINK_CTES = f"""
WITH products AS ({PRODUCTS_SQL}),
card AS ({CARDINALITY_SQL}),
rows AS ({LINK_ROWS_SQL}),
seeded AS (SELECT attribute, value, first_seen_rank AS value_id FROM ({FIRST_SEEN_SQL})),
fk_rows AS (SELECT r.* FROM rows r JOIN card c USING (attribute) WHERE NOT c.multi_valued),
pieces AS (
  SELECT product_id, key, attribute, piece, value FROM (
    SELECT r.product_id, r.key, r.attribute, generate_subscripts(p, 1) AS piece, {sql_strip("unnest(p)")} AS value
    FROM (SELECT *, regexp_split_to_array(value, '{_WS}*\\|{_WS}*') AS p FROM rows) r
    JOIN card c USING (attribute) WHERE c.multi_valued
  ) WHERE lower(value) NOT IN ('', 'nan', 'none')
),
wanted AS (
  SELECT attribute, value, product_id, 1 AS piece FROM fk_rows
  UNION ALL SELECT attribute, value, product_id, piece FROM pieces
),
late AS (
  SELECT w.attribute, w.value,
    coalesce((SELECT max(value_id) FROM seeded s WHERE s.attribute = w.attribute), 0)
      + row_number() OVER (PARTITION BY w.attribute ORDER BY min(product_id * 1000 + piece)) AS value_id
  FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM seeded s WHERE s.attribute = w.attribute AND s.value = w.value)
  GROUP BY w.attribute, w.value
),
dict AS (SELECT attribute, value, value_id FROM seeded UNION ALL SELECT attribute, value, value_id FROM late)
"""

FK_LINK_SQL = _LINK_CTES + f"""
, chosen AS (
  SELECT f.attribute, f.key, d.value_id FROM (
    SELECT attribute, key, arg_max(value, product_id) AS value FROM fk_rows GROUP BY attribute, key
  ) f JOIN dict d USING (attribute, value)
)
SELECT p.product_order AS product_id, c.attribute, ch.value_id
FROM products p CROSS JOIN (SELECT attribute FROM card WHERE NOT multi_valued) c
LEFT JOIN chosen ch ON ch.attribute = c.attribute AND ch.key = p.{KEY}
"""

BRIDGE_LINK_SQL = _LINK_CTES + f"""
SELECT DISTINCT k.attribute, p.product_order AS product_id, k.value_id FROM (
  SELECT DISTINCT pc.attribute, pc.key, d.value_id FROM pieces pc JOIN dict d USING (attribute, value)
) k JOIN products p ON p.{KEY} = k.key
"""



# ---------------------------------------------------------------------------------------------
# Reading a published load
# ---------------------------------------------------------------------------------------------



def _published_model(spark: SparkSession, folder: str):
    warehouse, model, tables = _full_load(spark, folder)
    pub = published_tables(spark, warehouse)
    attrs = [a for a in ATTRIBUTES if a in pub]
    dicts = None
    for a in attrs:
        d = pub[a].select(F.lit(a).alias("attribute"), F.col("id").alias("value_id"), "value")
        dicts = d if dicts is None else dicts.unionByName(d)
    bridges = {a: pub[bridge_table_name(a)] for a in attrs if bridge_table_name(a) in pub}
    single = [a for a in attrs if a not in bridges]
    links = links_long(pub["product_data"], bridges, single)
    return pub, attrs, dicts, links


def attribute_value_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many products carry each dictionary value, through id columns and bridges."""
    pub, attrs, dicts, links = _published_model(spark, folder)
    return value_frequency(dicts, links)


def top_values_per_attribute_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most used values of each attribute."""
    pub, attrs, dicts, links = _published_model(spark, folder)
    return top_values(value_frequency(dicts, links), k)


def denormalized_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per product with each attribute resolved to its linked values."""
    pub, attrs, dicts, links = _published_model(spark, folder)
    return resolved_products(pub["product_data"], KEY, dicts, links, list(ATTRIBUTES))


# ---------------------------------------------------------------------------------------------
# Loads onto an existing publication
# ---------------------------------------------------------------------------------------------



def median_arrival(spark: SparkSession, folder: str):
    """The default cut-off: the median arrival time, the earlier one of two in the middle."""
    d = deliveries(spark, folder)
    median = "percentile_disc(0.5) within group (order by unix_micros(received_at))"
    micros = d.agg(F.expr(median).alias("m")).collect()[0]["m"]
    return int(micros)


def split_by_arrival(spark: SparkSession, folder: str, cutoff_micros: int | None = None):
    """(old, new): catalogue rows of deliveries received by the cut-off, and the rest."""
    cutoff = median_arrival(spark, folder) if cutoff_micros is None else cutoff_micros
    d = deliveries(spark, folder).select("delivery_id", (F.unix_micros("received_at") <= F.lit(cutoff)).alias("_old"))
    rows = catalogue_rows(spark, folder)
    old = rows.join(d.where("_old"), "delivery_id", "left_semi")
    new = rows.join(d.where(~F.col("_old")), "delivery_id", "left_semi")
    return old, new


def _known(spark: SparkSession, folder: str):
    return known_vectors(attribute_dictionary(spark, folder))


def incremental_load_job(spark: SparkSession, folder: str, cutoff_micros: int | None = None) -> DataFrame:
    """Deliveries after the cut-off loaded onto a full load of the earlier ones; rows added."""
    old, new = split_by_arrival(spark, folder, cutoff_micros)
    warehouse = scratch_folder(spark, "incremental")
    known = _known(spark, folder)
    normalize_catalog(spark, old, warehouse, CFG, known, encoder_folder(spark))
    return INC.incremental_load(spark, warehouse, new, CFG, known, encoder_folder(spark))


def reset_and_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """An earlier load of the first deliveries is retired, then everything is loaded afresh."""
    old, _ = split_by_arrival(spark, folder)
    warehouse = scratch_folder(spark, "reset")
    known = _known(spark, folder)
    normalize_catalog(spark, old, warehouse, CFG, known, encoder_folder(spark))
    return INC.reset_and_reload(spark, warehouse, catalogue_rows(spark, folder), CFG, known, encoder_folder(spark))


def restart_after_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    """A full load that stopped after writing part of its tables is run again from the start.

    The stopped run left files in its own run folder and published nothing, so readers still
    see the previous publication; the rerun publishes complete tables in one step.
    """
    warehouse = scratch_folder(spark, "restart")
    known = _known(spark, folder)
    model = build_model(catalogue_rows(spark, folder), CFG, known, encoder_folder(spark))
    # The stopped run: its raw table was written, then the process was lost.
    model.raw.write.option("compression", "zstd").parquet(f"{run_folder(warehouse, new_run_id())}/rawdata")
    if current_manifest(spark, warehouse):
        raise RuntimeError("a stopped run must not be visible")
    return normalize_catalog(spark, catalogue_rows(spark, folder), warehouse, CFG, known, encoder_folder(spark))


def product_upsert_by_key_job(spark: SparkSession, folder: str, cutoff_micros: int | None = None) -> DataFrame:
    """product_data of the earlier deliveries with the later ones merged in by stripped key."""
    old, new = split_by_arrival(spark, folder, cutoff_micros)
    warehouse = scratch_folder(spark, "upsert")
    normalize_catalog(spark, old, warehouse, CFG, _known(spark, folder), encoder_folder(spark))
    return INC.upsert_products_by_key(spark, warehouse, old, new, CFG)


def dictionary_consolidation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary values that stay after merging those that differ in case or white space only."""
    warehouse, _, _ = _full_load(spark, folder)
    return consolidate_dictionaries(spark, warehouse)


def delivery_withdrawal_job(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """The products left after taking back one delivery (default: that with most lines) from the
    published tables, under the ids they had before."""
    rows = catalogue_rows(spark, folder)
    if delivery_id is None:
        largest = rows.groupBy("delivery_id").count().orderBy(F.desc("count"), "delivery_id").first()
        delivery_id = largest["delivery_id"] if largest else -1
    warehouse, _, _ = _full_load(spark, folder)
    lines = nulled_catalogue(spark, folder)
    ids = WD.product_ids(lines, published_tables(spark, warehouse)["product_data"]).checkpoint()
    WD.withdraw_delivery(spark, warehouse, rows, delivery_id)
    # Ids come from the publication; cells are given as text, as before their types were set.
    left = ids.join(published_tables(spark, warehouse)["product_data"].select("id"), "id", "left_semi")
    products = WD.with_product_ids(lines.where(F.col("delivery_id") != delivery_id), left.select("given_key", "id"))
    return products.withColumnRenamed("id", "product_id")


def cascade_delete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the products of the key with most rows and the placeholder values none and nan,
    with their bridge rows; rows left per table."""
    warehouse, model, tables = _full_load(spark, folder)
    pub = published_tables(spark, warehouse)
    hot = catalogue_rows(spark, folder).where(F.col(KEY).isNotNull()).groupBy(KEY).count().orderBy(
        F.col("count").desc(), F.col(KEY)
    ).limit(1)
    keys = hot.join(pub["product_data"].select(KEY), KEY).select(F.col(KEY).alias("key"))
    values = INC.long_dictionary(spark, current_manifest(spark, warehouse)).where(
        F.lower(F.col("value")).isin("none", "nan")
    ).select("attribute", "value")
    return INC.cascade_delete(spark, warehouse, keys, values, CFG)


# ---------------------------------------------------------------------------------------------
# Delivery to a relational database
# ---------------------------------------------------------------------------------------------



def _declared(
    df: DataFrame, key_cols: tuple[str, ...] = (), long_text: str = "TEXT", nullable_text: str | None = None
) -> dict[str, str]:
    """Column types to declare: profiled text widths, BIGINT ids, DECIMAL, BOOLEAN, vectors."""
    from pyspark.sql.types import ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType, TimestampType

    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    widths = {}
    if strings:
        row = df.agg(
            *[F.max(F.length(c)).alias(c) for c in strings], *[F.count_if(F.col(c).isNull()).alias(f"{c}__n") for c in strings]
        ).collect()[0]
        widths = {c: row[c] or 0 for c in strings}
        has_null = {c: row[f"{c}__n"] > 0 for c in strings}
    out = {}
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, LongType):
            out[f.name] = "BIGINT" + (" NOT NULL" if f.name in key_cols else "")
        elif isinstance(t, IntegerType):
            out[f.name] = "INTEGER"
        elif isinstance(t, DecimalType):
            out[f.name] = f"DECIMAL({t.precision},{t.scale})"
        elif isinstance(t, BooleanType):
            out[f.name] = "BOOLEAN"
        elif isinstance(t, TimestampType):
            out[f.name] = "TIMESTAMP"
        elif isinstance(t, ArrayType):
            out[f.name] = long_text
        elif nullable_text and has_null.get(f.name):
            out[f.name] = nullable_text
        else:
            w = widths.get(f.name, 0)
            out[f.name] = f"VARCHAR({max(10, w)})" if w <= 255 or f.name in key_cols else long_text
    return out


def jdbc_specs(
    spark: SparkSession, warehouse: str, long_text: str = "TEXT", nullable_text: str | None = None
) -> list[TableSpec]:
    """Table declarations of the current publication, parents before children.

    ``long_text`` is the database's type for text past 255 characters and for vectors;
    ``nullable_text``, when given, is used for text columns holding nulls (for databases whose
    JDBC driver rejects a null of Spark's string type in a VARCHAR column).
    """
    tables = current_manifest(spark, warehouse)
    by_kind = {k: [t for t in tables if t.kind == k] for k in ("raw", "dictionary", "sizes", "product", "bridge")}
    specs = []
    for t in by_kind["raw"]:
        df = read_table(spark, t)
        specs.append(TableSpec(t.table_name, df, _declared(df, ("id",), long_text, nullable_text), ("id",)))
    for t in by_kind["dictionary"] + by_kind["sizes"]:
        df = read_table(spark, t)
        specs.append(TableSpec(t.table_name, df, _declared(df, ("id", "value"), long_text, nullable_text), ("id",), ("value",)))
    dict_names = {t.table_name for t in by_kind["dictionary"]}
    for t in by_kind["product"]:
        df = read_table(spark, t)
        refs = [(c, c[:-3], "id", False) for c in df.columns if c.endswith("_id") and c[:-3] in dict_names]
        specs.append(TableSpec(t.table_name, df, _declared(df, ("id",), long_text, nullable_text), ("id",), (), refs))
    for t in by_kind["bridge"]:
        df = read_table(spark, t)
        attr = t.table_name[len("product_data_") : -len("_map")]
        cols = ("cleaned_id", f"{attr}_id")
        refs = [("cleaned_id", "product_data", "id", True), (f"{attr}_id", attr, "id", True)]
        specs.append(TableSpec(t.table_name, df, _declared(df, cols, long_text, nullable_text), cols, (), refs))
    return specs


def jdbc_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """The full load delivered to an embedded database, read back per table.

    The embedded database lives in the driver's process and is seen by nothing else; a
    deployment passes its own JDBC URL to ``deliver``.
    """
    warehouse, _, _ = _full_load(spark, folder)
    root = scratch_folder(spark, "jdbc")
    local = root[len("file:") :] if root.startswith("file:") else root
    url = f"jdbc:derby:{local}/db;create=true"
    # The embedded database takes long and nullable text as CLOB.
    return deliver(spark, url, jdbc_specs(spark, warehouse, long_text="CLOB", nullable_text="CLOB"))
