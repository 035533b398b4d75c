"""Relationships between products and dictionary values.

An attribute is single-valued when no product cell packs several values; its product rows get
an ``<attribute>_id`` column. Otherwise each (product, value) pair goes to a bridge table.
Links are made by the stored product key, so products whose keys differ only in padding share
their links. Values met while linking that the dictionary lacks are appended as late values.

Nearly every product is the only one with its key. Its links are its own values, so they are found
where its row is; only products that share a key are shuffled to meet each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import has_spaced_pipe, is_link_value, split_pipe_stripped, strip_ws
from skuforge.operators.dictionary import append_new_values


def detect_cardinality(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """One row per attribute present: ``multi_valued`` when any cell holds white space, '|',
    white space. One pass over the products, a single aggregate row."""
    present = [a for a in attributes if a in products.columns]
    if not present:
        return products.sparkSession.createDataFrame([], "attribute string, multi_valued boolean")
    flags = products.agg(
        *[F.coalesce(F.bool_or(has_spaced_pipe(a)), F.lit(False)).alias(a) for a in present]
    )
    return flags.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("multi_valued")) for a in present])
        ).alias("_r")
    ).select("_r.attribute", "_r.multi_valued")


def split_cardinality(cardinality: DataFrame) -> tuple[list[str], list[str]]:
    """(single-valued, multi-valued) attribute names; one small row per attribute."""
    rows = cardinality.collect()
    single = [r["attribute"] for r in rows if not r["multi_valued"]]
    multi = [r["attribute"] for r in rows if r["multi_valued"]]
    return single, multi


def link_rows(
    products: DataFrame,
    attributes: Sequence[str],
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    id_col: str = "product_order",
) -> DataFrame:
    """One row per (product, attribute) worth linking: stripped key and stripped value both
    non-empty and neither nan nor none in any case. The value is the whole cell, unsplit."""
    present = [a for a in attributes if a in products.columns]
    key = strip_ws(cfg.key)
    stacked = products.select(
        F.col(id_col).alias("product_id"),
        key.alias("key"),
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("a"), strip_ws(a).alias("v")) for a in present])
        ).alias("_c"),
    )
    return stacked.where(is_link_value("key") & is_link_value("_c.v")).select(
        "product_id", "key", F.col("_c.a").alias("attribute"), F.col("_c.v").alias("value")
    )


def bridge_tokens(rows: DataFrame) -> DataFrame:
    """Pieces of link rows split at '|' with its surrounding white space, pieces stripped;
    pieces failing the link value rule are skipped. Adds ``piece`` (1-based)."""
    return rows.select(
        "product_id",
        "key",
        "attribute",
        F.posexplode(split_pipe_stripped("value")).alias("_p", "_v"),
    ).where(is_link_value("_v")).select(
        "product_id", "key", "attribute", (F.col("_p") + 1).alias("piece"), F.col("_v").alias("value")
    )


def late_values(dictionary: DataFrame, wanted: DataFrame) -> DataFrame:
    """Values linking needs that ``dictionary`` lacks, numbered after each attribute's maximum
    in order of first need (product, then piece).

    ``wanted``: ``attribute, value, product_id, piece``.
    """
    firsts = wanted.groupBy("attribute", "value").agg(
        F.min(F.struct("product_id", "piece")).alias("_f")
    ).select("attribute", "value", F.col("_f.product_id").alias("_p"), F.col("_f.piece").alias("_q"))
    return append_new_values(dictionary, firsts, ["_p", "_q"])


def stored_keys(products: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG, id_col: str = "product_order") -> DataFrame:
    return products.select(F.col(id_col).alias("product_id"), F.col(cfg.key).alias("stored_key"))


def fk_values(rows: DataFrame) -> DataFrame:
    """For each (attribute, stripped key): the value of its last link row in product order."""
    return rows.groupBy("attribute", "key").agg(F.max_by("value", "product_id").alias("value"))


# Lookup tables up to this size go to every executor.
BROADCAST_BYTES = 50_000_000


def _fits_everywhere(rows: DataFrame, text: str) -> bool:
    """Whether a table of ids with the column ``text`` is small enough to go to every executor."""
    size = rows.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(50))).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def short_list(rows: DataFrame, text: str) -> DataFrame:
    """Save a table with the text column ``text``. If it is short it goes to every executor, so what it
    is joined with need not be shuffled."""
    saved = rows.checkpoint()
    return F.broadcast(saved) if _fits_everywhere(saved, text) else saved


def shared_keys(products: DataFrame, targets: DataFrame, cfg: CatalogueConfig, id_col: str) -> DataFrame:
    """The stripped keys of ``products`` whose links do not simply go to the product itself: another
    product has the key too, or none stores it in this form."""
    linking = products.select(strip_ws(cfg.key).alias("shared_key"), F.col(id_col).alias("id"), F.lit(False).alias("stored"))
    stored = targets.select(F.col(cfg.key).alias("shared_key"), F.col(id_col).alias("id"), F.lit(True).alias("stored"))
    keys = linking.unionByName(stored).where(is_link_value("shared_key")).groupBy("shared_key").agg(
        F.min("id").alias("least"), F.max("id").alias("most"), F.bool_or("stored").alias("stored")
    )
    return short_list(keys.where("least != most or not stored").select("shared_key"), "shared_key")


def _fk_by_key(
    products: DataFrame, dictionary: DataFrame, single: Sequence[str], cfg: CatalogueConfig, id_col: str
) -> DataFrame:
    chosen = fk_values(link_rows(products, single, cfg, id_col)).join(
        dictionary.select("attribute", "value", "value_id"), ["attribute", "value"]
    )
    wide = chosen.groupBy("key").pivot("attribute", list(single)).agg(F.first("value_id"))
    wide = wide.select(F.col("key").alias("_fk_key"), *[F.col(a).cast("bigint").alias(f"{a}_id") for a in single])
    return products.join(wide, F.col(cfg.key) == F.col("_fk_key"), "left").drop("_fk_key")


def fk_columns(
    products: DataFrame,
    dictionary: DataFrame,
    single: Sequence[str],
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    id_col: str = "product_order",
) -> DataFrame:
    """Products with one ``<attribute>_id`` column per single-valued attribute, set by stored key:
    null when the key is never linked for that attribute.

    ``dictionary`` must already hold the late values (see ``late_values``).
    """
    if not single:
        return products
    values = dictionary.where(F.col("attribute").isin(list(single)))
    if not _fits_everywhere(values, "value"):
        return _fk_by_key(products, dictionary, single, cfg, id_col)
    shared = shared_keys(products, products, cfg, id_col)
    key = strip_ws(cfg.key)
    alone = products.join(shared, key == F.col("shared_key"), "left_anti")
    for a in single:
        ids = values.where(F.col("attribute") == a).select(F.col("value").alias("_value"), F.col("value_id").cast("bigint").alias(f"{a}_id"))
        own = F.when(is_link_value(key) & is_link_value(strip_ws(a)), strip_ws(a))
        alone = alone.join(F.broadcast(ids), own == F.col("_value"), "left").drop("_value")
    together = products.join(shared, key == F.col("shared_key"), "left_semi")
    return alone.unionByName(_fk_by_key(together, dictionary, single, cfg, id_col))


def fk_links(
    products: DataFrame,
    dictionary: DataFrame,
    single: Sequence[str],
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    id_col: str = "product_order",
) -> DataFrame:
    """One row per (product, single-valued attribute): ``product_id, attribute, value_id``, the id
    columns of ``fk_columns`` in long form."""
    wide = fk_columns(products.select(id_col, cfg.key, *single), dictionary, single, cfg, id_col)
    ids = [F.struct(F.lit(a).alias("attribute"), F.col(f"{a}_id").alias("value_id")) for a in single]
    return wide.select(F.col(id_col).alias("product_id"), F.inline(F.array(*ids)))


def bridge_links(
    products: DataFrame,
    dictionary: DataFrame,
    multi: Sequence[str],
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    id_col: str = "product_order",
    targets: DataFrame | None = None,
) -> DataFrame:
    """Distinct ``attribute, product_id, value_id`` pairs for every token of the multi-valued
    attributes, paired with every product whose stored key equals the row's stripped key.

    Links come from ``products``; ``targets`` (default: the same products) are paired with them.
    """
    targets = products if targets is None else targets
    values = dictionary.where(F.col("attribute").isin(list(multi))).select("attribute", "value", "value_id")
    if _fits_everywhere(values, "value"):
        values = F.broadcast(values)
    shared = shared_keys(products, targets, cfg, id_col)
    key = strip_ws(cfg.key)

    alone = link_rows(products.join(shared, key == F.col("shared_key"), "left_anti"), multi, cfg, id_col)
    pieces = F.explode(F.array_distinct(split_pipe_stripped("value"))).alias("value")
    own = alone.select("attribute", "product_id", pieces).where(is_link_value("value")).join(values, ["attribute", "value"])

    together = link_rows(products.join(shared, key == F.col("shared_key"), "left_semi"), multi, cfg, id_col)
    by_key = bridge_tokens(together).select("attribute", "key", "value").distinct().join(values, ["attribute", "value"])
    stored = stored_keys(targets.join(shared, F.col(cfg.key) == F.col("shared_key"), "left_semi"), cfg, id_col)
    paired = by_key.join(stored, F.col("key") == F.col("stored_key"))
    return own.select("attribute", "product_id", "value_id").unionByName(paired.select("attribute", "product_id", "value_id"))


def link_requests(
    products: DataFrame,
    single: Sequence[str],
    multi: Sequence[str],
    cfg: CatalogueConfig = DEFAULT_CONFIG,
    id_col: str = "product_order",
) -> DataFrame:
    """Every value linking looks up: ``attribute, value, product_id, piece``. Of equal cells only that
    of the first product is taken, as the others ask for the same values later."""

    def cells(attributes: Sequence[str]) -> DataFrame:
        rows = link_rows(products, attributes, cfg, id_col)
        return rows.groupBy("attribute", "value").agg(F.min("product_id").alias("product_id")).withColumn("key", F.lit(""))

    fk_rows = cells(single).select(
        "attribute", "value", "product_id", F.lit(1).alias("piece")
    ) if single else None
    br_rows = bridge_tokens(cells(multi)).select(
        "attribute", "value", "product_id", "piece"
    ) if multi else None
    parts = [p for p in (fk_rows, br_rows) if p is not None]
    if not parts:
        return products.sparkSession.createDataFrame(
            [], "attribute string, value string, product_id bigint, piece int"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
