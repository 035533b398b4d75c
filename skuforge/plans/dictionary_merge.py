"""Merge dictionary values that are the same but for letter case or inner white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import WS_CLASS
from skuforge.operators.link import short_list
from skuforge.operators.similarity import casefold_text
from skuforge.operators.usage import links_long, value_frequency
from skuforge.plans.catalog import LoadError, read_table, require_sound, write_counted
from skuforge.plans.incremental import long_bridges, long_dictionary
from skuforge.plans.publication import PublishedTable, current_manifest, new_run_id, publish, run_folder


def same_values(dictionary: DataFrame) -> DataFrame:
    """For every value (``attribute``, ``value_id``) the smallest id of those equal to it after full
    case folding and with each run of white space as one space (``kept_id``)."""
    text = casefold_text(F.regexp_replace("value", f"[{WS_CLASS}]+", " "))
    folded = dictionary.select("attribute", "value_id", text.alias("text"))
    least = folded.groupBy("attribute", "text").agg(F.min("value_id").alias("kept_id"))
    return folded.join(least, ["attribute", "text"]).select("attribute", "value_id", "kept_id")


def consolidate_dictionaries(spark: SparkSession, warehouse: str, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge same values in the published tables and publish the result in one step.

    The value with the smallest id stays; id columns and bridge rows that pointed to the others
    point to it. Returns one row per value that stays: ``attribute, value_id, value, merged_ids``
    (the ids that went into it) and ``products`` linked to it. A second run finds nothing to merge
    and publishes nothing.
    """
    tables = current_manifest(spark, warehouse)
    if not tables:
        raise LoadError("no earlier publication to consolidate")
    by_name = {t.table_name: t for t in tables}
    dictionary = long_dictionary(spark, tables)
    remap = short_list(same_values(dictionary).where("value_id != kept_id"), "attribute")
    products = read_table(spark, by_name["product_data"])
    single = [a for a in cfg.attributes if f"{a}_id" in products.columns]
    multi = [t.table_name[len("product_data_") : -len("_map")] for t in tables if t.kind == "bridge"]

    if remap.limit(1).count():
        for a in single:
            own = remap.where(F.col("attribute") == a).select(F.col("value_id").alias(f"{a}_id"), F.col("kept_id").alias(f"_kept_{a}"))
            products = products.join(own, f"{a}_id", "left").withColumn(f"{a}_id", F.coalesce(f"_kept_{a}", f"{a}_id"))
        products = products.select(*read_table(spark, by_name["product_data"]).columns)
        pairs = (
            long_bridges(spark, tables)
            .join(remap, ["attribute", "value_id"], "left")
            .select("attribute", F.col("product_id").alias("cleaned_id"), F.coalesce("kept_id", "value_id").alias("value_id"))
            .distinct()
        )
        stays = dictionary.join(remap, ["attribute", "value_id"], "left_anti")
        run_id = new_run_id()
        base = run_folder(warehouse, run_id)
        rows = write_counted(products, f"{base}/product_data")["rows"]
        values = write_counted(
            stays.select("attribute", F.col("value_id").alias("id"), "value", "embedding"), f"{base}/dictionaries", list(cfg.attributes)
        )
        links = write_counted(pairs, f"{base}/bridges", multi)
        new = []
        for t in tables:
            if t.kind == "product":
                t = PublishedTable(t.table_name, t.kind, (f"{base}/product_data",), rows)
            elif t.kind == "dictionary":
                t = PublishedTable(t.table_name, t.kind, (f"{base}/dictionaries/attribute={t.table_name}",), values[t.table_name])
            elif t.kind == "bridge":
                a = t.table_name[len("product_data_") : -len("_map")]
                t = PublishedTable(t.table_name, t.kind, (f"{base}/bridges/attribute={a}",), links[a])
            new.append(t)
        require_sound(spark, new, single)
        publish(spark, warehouse, run_id, new)
        tables = new
        by_name = {t.table_name: t for t in tables}

    bridges = {t.table_name[len("product_data_") : -len("_map")]: read_table(spark, t) for t in tables if t.kind == "bridge"}
    used = value_frequency(long_dictionary(spark, tables), links_long(read_table(spark, by_name["product_data"]), bridges, single))
    merged = remap.groupBy("attribute", F.col("kept_id").alias("value_id")).agg(F.array_sort(F.collect_list("value_id")).alias("merged_ids"))
    none = F.array().cast("array<bigint>")
    return used.join(merged, ["attribute", "value_id"], "left").select(
        "attribute", "value_id", "value", F.coalesce("merged_ids", none).alias("merged_ids"), "products"
    )
