"""The full catalogue load: raw, product, size, dictionary and relationship tables.

``build_model`` composes the operators into lazy DataFrames; ``write_model`` writes them under a
new run folder, checks integrity on what was written and publishes all tables in one step.
Only two small results reach the driver, because they shape the plan: the type profile (one
row per column) and the attribute cardinalities (one row per attribute).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import WHITESPACE
from skuforge.operators.audit import dangling_references, dictionary_rules, repeated_count
from skuforge.operators.cleaning import apply_null_markers, text_columns
from skuforge.operators.consolidate import build_products
from skuforge.operators.dictionary import distinct_first_seen, size_domain
from skuforge.operators.embed import embed_values
from skuforge.operators.ids import source_place, with_source_ids
from skuforge.operators.link import (
    bridge_links,
    detect_cardinality,
    fk_columns,
    late_values,
    link_requests,
    split_cardinality,
)
from skuforge.operators.profile import profile_types, schema_profile, typed_cast
from skuforge.operators.tokens import dictionary_tokens, size_tokens
from skuforge.plans.publication import (
    PublishedTable,
    current_manifest,
    new_run_id,
    publish,
    read_published,
    run_folder,
)

import re


class LoadError(RuntimeError):
    """A load that must not publish: bad configuration, bad headers or failed integrity checks."""


def validate_columns(df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> None:
    """Fail before any write when configured columns are missing or names are unsafe."""
    cols = df.columns
    missing = [c for c in (cfg.key, *cfg.attributes, *cfg.size_columns, *cfg.order_columns) if c not in cols]
    if missing:
        raise LoadError(f"configured columns missing from the input: {missing}")
    lowered = [c.lower() for c in cols]
    repeated = sorted({c for c in lowered if lowered.count(c) > 1})
    if repeated:
        raise LoadError(f"repeated column names: {repeated}")
    blank = [c for c in cols if not c.strip(WHITESPACE)]
    if blank:
        raise LoadError("blank column name")
    if "id" in lowered:
        raise LoadError("a source column is named id, which the load reserves")
    unsafe = [c for c in cols if not re.fullmatch(r"\w{1,63}", c) or re.match(r"\d", c)]
    if unsafe:
        raise LoadError(f"column names that are not safe identifiers: {unsafe}")


@dataclass
class CatalogueModel:
    """The lazily computed tables of one load, in long form where there are many of a kind."""

    raw: DataFrame
    products: DataFrame
    sizes: DataFrame
    dictionaries: DataFrame  # attribute, value_id, value, embedding
    bridges: DataFrame  # attribute, product_id, value_id
    single: list[str]
    multi: list[str]
    attributes: list[str]
    raw_types: dict[str, str] = field(default_factory=dict)
    product_types: dict[str, str] = field(default_factory=dict)
    # Intermediate results kept for the writes; released once the load is published.
    cached: list[DataFrame] = field(default_factory=list)


def build_model(
    catalogue: DataFrame,
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    known_vectors: DataFrame | None = None,
    encoder_dir: str | None = None,
    nulled: bool = False,
) -> CatalogueModel:
    """All tables of a full load of ``catalogue`` (raw rows, in any partitioning)."""
    validate_columns(catalogue, cfg)
    cat = catalogue if nulled else apply_null_markers(catalogue, cfg.null_tokens)
    order = list(cfg.order_columns)
    with_ids = with_source_ids(cat, order)
    # First appearances only need the source line, not a dense row id.
    lines = cat.withColumn("_line", source_place(cat, order))

    texts = text_columns(cat)
    raw_types = {**profile_types(schema_profile(cat, texts)), **cfg.type_overrides}
    raw = typed_cast(with_ids, raw_types)

    products = build_products(cat, cfg)
    attributes = [a for a in cfg.attributes if a in products.columns]
    single, multi = split_cardinality(detect_cardinality(products, attributes))

    seeded = distinct_first_seen(dictionary_tokens(lines, cfg, id_col="_line", once=True), id_col="_line")
    seeded = seeded.select("attribute", F.col("first_seen_rank").alias("value_id"), "value")
    seeded = embed_values(seeded, known_vectors, encoder_dir, cfg.embedding_dim)
    late = late_values(seeded, link_requests(products, single, multi, cfg))
    dictionaries = seeded.select("attribute", "value_id", "value", "embedding").unionByName(
        late.select("attribute", "value_id", "value", F.lit(None).cast("array<float>").alias("embedding"))
    )

    # Reused by every link and by the write: keep them instead of recomputing.
    dictionaries = dictionaries.persist()
    product_types = profile_types(schema_profile(products, text_columns(products)))
    for c in cfg.size_columns:
        if c in product_types and not product_types[c].startswith(("VARCHAR", "TEXT")):
            product_types[c] = "VARCHAR(10)"
    linked = fk_columns(products, dictionaries, single, cfg)
    product_data = typed_cast(linked.withColumnRenamed("product_order", "id"), product_types)

    bridges = bridge_links(products, dictionaries, multi, cfg) if multi else None
    if bridges is None:
        bridges = products.sparkSession.createDataFrame([], "attribute string, product_id bigint, value_id bigint")
    sizes = size_domain(size_tokens(lines, cfg, id_col="_line", once=True), id_col="_line")
    return CatalogueModel(
        cached=[dictionaries],
        raw=raw,
        products=product_data,
        sizes=sizes,
        dictionaries=dictionaries,
        bridges=bridges,
        single=single,
        multi=multi,
        attributes=attributes,
        raw_types=raw_types,
        product_types=product_types,
    )


def bridge_table_name(attribute: str) -> str:
    return f"product_data_{attribute}_map"


def write_model(spark: SparkSession, model: CatalogueModel, warehouse: str) -> list[PublishedTable]:
    """Write every table under a new run folder, audit the written data, then publish.

    Nothing is published when a write or a check fails; the previous publication stays current.
    """
    run_id = new_run_id()
    base = run_folder(warehouse, run_id)
    counts = {
        "rawdata": write_counted(model.raw, f"{base}/rawdata"),
        "product_data": write_counted(model.products, f"{base}/product_data"),
        "sizes": write_counted(model.sizes.select(F.col("size_id").alias("id"), "value"), f"{base}/sizes"),
    }
    # Dictionaries and bridges are written in long form once, one folder per attribute.
    # Range partitioning on (attribute, id) keeps a small table in few files and spreads one
    # with very many rows over several tasks instead of one. Bridges have many rows: they are
    # written where their products are read.
    dict_counts = write_counted(
        model.dictionaries.select("attribute", F.col("value_id").alias("id"), "value", "embedding").repartitionByRange(
            "attribute", "id"
        ),
        f"{base}/dictionaries",
        model.attributes,
    )
    bridge_counts = write_counted(
        model.bridges.select("attribute", F.col("product_id").alias("cleaned_id"), "value_id"),
        f"{base}/bridges",
        model.multi,
    )
    tables = [
        PublishedTable(name, kind, (f"{base}/{name}",), counts[name]["rows"])
        for name, kind in (("rawdata", "raw"), ("product_data", "product"), ("sizes", "sizes"))
    ]
    tables += [PublishedTable(a, "dictionary", (f"{base}/dictionaries/attribute={a}",), dict_counts[a]) for a in model.attributes]
    tables += [
        PublishedTable(bridge_table_name(a), "bridge", (f"{base}/bridges/attribute={a}",), bridge_counts[a]) for a in model.multi
    ]
    require_sound(spark, tables, model.single)
    publish(spark, warehouse, run_id, tables)
    for df in model.cached:
        df.unpersist()
    return tables


def write_counted(df: DataFrame, path: str, partitions: list[str] | None = None) -> dict:
    """Write ``df`` as parquet (partitioned by ``attribute`` when ``partitions`` is given) and
    return row counts observed during the write itself, so nothing is read back to count."""
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if partitions is not None:
        metrics += [F.count_if(F.col("attribute") == F.lit(a)).alias(a) for a in partitions]
    writer = df.observe(obs, *metrics).write.mode("errorifexists").option("compression", "zstd")
    if partitions is not None:
        writer = writer.partitionBy("attribute")
    writer.parquet(path)
    return obs.get


FATAL_RULES = ("repeated_id", "repeated_value", "dangling_reference")
DICTIONARY_SCHEMA = "id bigint, value string, embedding array<float>, attribute string"


def read_table(spark: SparkSession, table: PublishedTable) -> DataFrame:
    """A published table with its declared columns (empty partition folders read as empty)."""
    if table.kind == "dictionary":
        if table.row_count == 0:
            return spark.createDataFrame([], "id bigint, value string, embedding array<float>")
        return read_published(spark, table)
    if table.kind == "bridge":
        attr = table.table_name[len("product_data_") : -len("_map")]
        if table.row_count == 0:
            return spark.createDataFrame([], f"cleaned_id bigint, {attr}_id bigint")
        return read_published(spark, table).select("cleaned_id", F.col("value_id").alias(f"{attr}_id"))
    return read_published(spark, table)


def audit_tables(spark: SparkSession, tables: list[PublishedTable], single: list[str]) -> DataFrame:
    """Violations per (table, rule) over written tables: ids, values, vectors and references.

    The references of all attributes are checked together, in one join with the dictionaries and
    one with the products. Tables whose references all resolve have no row for that rule.
    """
    by_name = {t.table_name: t for t in tables}
    products = read_table(spark, by_name["product_data"])
    sizes = read_table(spark, by_name["sizes"])
    found = dictionary_rules(sizes, "sizes", [], "id", False)
    for name, table in (("product_data", products), ("rawdata", read_table(spark, by_name["rawdata"]))):
        found = found.unionByName(
            repeated_count(table, [], "id").select(
                F.lit(name).alias("table_name"),
                F.lit("repeated_id").alias("rule"),
                F.col("v").cast("bigint").alias("violations"),
            )
        )
    dictionaries = [t for t in tables if t.kind == "dictionary"]
    if not dictionaries:
        return found
    root = dictionaries[0].paths[0].rsplit("/", 1)[0]
    # With a declared schema, dictionaries that are all empty can be read too.
    values = spark.read.schema(DICTIONARY_SCHEMA).parquet(root)
    found = found.unionByName(dictionary_rules(values, "dictionaries", ["attribute"], "id", True))

    bridges = [
        spark.read.schema("cleaned_id bigint, value_id bigint")
        .parquet(*t.paths)
        .select(
            F.lit(t.table_name).alias("table_name"),
            F.lit(t.table_name[len("product_data_") : -len("_map")]).alias("attribute"),
            "cleaned_id",
            F.col("value_id").alias("id"),
        )
        for t in tables
        if t.kind == "bridge" and t.row_count
    ]
    linked = [a for a in single if f"{a}_id" in products.columns]
    to_values = [b.drop("cleaned_id") for b in bridges]
    if linked:
        ids = [
            F.struct(
                F.lit(f"product_data.{a}_id").alias("table_name"),
                F.lit(a).alias("attribute"),
                F.col(f"{a}_id").cast("bigint").alias("id"),
            )
            for a in linked
        ]
        to_values.append(products.select(F.inline(F.array(*ids))).where("id is not null"))
    if to_values:
        found = found.unionByName(dangling_references(reduce(DataFrame.unionByName, to_values), values, ["attribute", "id"]))
    if bridges:
        to_products = reduce(DataFrame.unionByName, bridges).select("table_name", F.col("cleaned_id").alias("id"))
        found = found.unionByName(dangling_references(to_products, products, ["id"]))
    return found


def require_sound(spark: SparkSession, tables: list[PublishedTable], single: list[str]) -> None:
    """Fail, before anything is published, when written tables break an integrity rule."""
    bad = [r for r in audit_tables(spark, tables, single).collect() if r["violations"] > 0 and r["rule"] in FATAL_RULES]
    if bad:
        raise LoadError(f"integrity checks failed: {[(r['table_name'], r['rule'], r['violations']) for r in bad]}")


def normalize_catalog(
    spark: SparkSession,
    catalogue: DataFrame,
    warehouse: str,
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    known_vectors: DataFrame | None = None,
    encoder_dir: str | None = None,
) -> DataFrame:
    """Full load of ``catalogue`` into ``warehouse``; returns ``table_name, row_count``."""
    model = build_model(catalogue, cfg, known_vectors, encoder_dir)
    tables = write_model(spark, model, warehouse)
    return row_counts(spark, tables)


def row_counts(spark: SparkSession, tables: list[PublishedTable]) -> DataFrame:
    return spark.createDataFrame([(t.table_name, int(t.row_count)) for t in tables], "table_name string, row_count bigint")


def load_report(spark: SparkSession, tables: list[PublishedTable]) -> DataFrame:
    return spark.createDataFrame(
        [(t.table_name, t.kind, int(t.row_count)) for t in tables], "table_name string, kind string, rows_written bigint"
    )


def published_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The current publication's tables by name."""
    return {t.table_name: read_table(spark, t) for t in current_manifest(spark, warehouse)}
