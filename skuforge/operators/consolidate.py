"""Consolidate variant rows into one row per product key.

A product arrives as several rows, one per size variant. The load keeps the whole first row of
each key (in source order) and replaces its size columns by every size the key comes in. Both
are computed in a single aggregation over the key, so the rows shuffle once; partial
aggregation on the map side collapses a hot key (a placeholder key holding a large share of
all rows) before the shuffle. That aggregation sorts its rows, so whole ones, with their long
texts, only take part if they are known to be the first of their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import strip_ws
from skuforge.operators.cleaning import normalize_delimiters
from skuforge.operators.ids import ordered_ids, source_place
from skuforge.session import scratch_folder


def _first_row_struct(df: DataFrame, order_cols: Sequence[str], exclude: Sequence[str] = ()):
    rest = [c for c in df.columns if c not in order_cols and c not in exclude]
    return F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])


def _merged_size(c: str) -> object:
    # Distinct stripped cells, sorted by code point, joined with '; '; no cell gives ''.
    return F.array_join(F.array_sort(F.collect_set(strip_ws(c))), "; ")


def first_row_per_key(df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole first row (smallest source order) of each key as given; null keys are one group."""
    first = _first_row_struct(df, cfg.order_columns)
    return df.groupBy(cfg.key).agg(F.min(first).alias("_first")).select(
        *[F.col(f"_first.{c}").alias(c) for c in df.columns]
    )


def merge_variants(df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per non-null key: each size column's distinct stripped cells, sorted, joined with '; '."""
    return df.where(F.col(cfg.key).isNotNull()).groupBy(cfg.key).agg(
        *[_merged_size(c).alias(c) for c in cfg.size_columns]
    )


# Marks of first lines, one row for 64 lines of a delivery, go to every executor up to this many.
BROADCAST_MARKS = 2_000_000


def rows_at(df: DataFrame, lines: DataFrame, order_by: Sequence[str]) -> DataFrame | None:
    """The rows of ``df`` whose order columns are in ``lines``, found without a shuffle: each line is
    one bit. None where that is not possible (no whole numbers, or too many lines)."""
    *groups, line = order_by
    if not groups or not isinstance(df.schema[line].dataType, IntegralType):
        return None
    word, bit = F.shiftright(line, 6), F.col(line).bitwiseAND(63).cast("int")
    mark = F.expr(f"shiftleft(1L, cast({line} & 63 as int))")
    marks = lines.groupBy(*[F.col(g).alias(f"_mark_{i}") for i, g in enumerate(groups)], word.alias("_mark_word")).agg(
        F.bit_or(mark).alias("_marks")
    )
    marks = marks.checkpoint()
    if marks.count() > BROADCAST_MARKS:
        return None
    same = [F.col(g) == F.col(f"_mark_{i}") for i, g in enumerate(groups)]
    found = df.join(F.broadcast(marks), [*same, word == F.col("_mark_word")])
    return found.where(F.getbit("_marks", bit) == 1).select(*df.columns)


def first_rows_with_sizes(
    df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG, first_rows: DataFrame | None = None
) -> DataFrame:
    """Each key's first row with its size columns replaced by the merged sizes of the key.

    One aggregation does both; the null-key group keeps its first row with null sizes. Where the
    first rows are known already (``first_rows``), only sizes are taken from the others.
    """
    sizes = [c for c in df.columns if c in cfg.size_columns]
    rest = [c for c in df.columns if c not in sizes]
    whole = df if first_rows is None else first_rows
    first = _first_row_struct(df.select(*rest), cfg.order_columns, [cfg.key]).alias("_row")
    key = F.col(cfg.key)
    rows = whole.select(key, first, *sizes)
    if first_rows is not None and sizes:
        rows = rows.unionByName(df.select(key, *sizes), allowMissingColumns=True)
    agg = rows.groupBy(cfg.key).agg(
        F.min("_row").alias("_first"), *[_merged_size(c).alias(f"_m_{c}") for c in sizes]
    )
    return agg.select(
        *[key if c == cfg.key else F.col(f"_first.{c}").alias(c) for c in rest],
        *[F.when(key.isNotNull(), F.col(f"_m_{c}")).alias(c) for c in sizes],
    )


def _first_lines(df: DataFrame, cfg: CatalogueConfig) -> DataFrame:
    """The keys as given with the order columns of their first rows and their ``product_order``."""
    order = list(cfg.order_columns)
    place = source_place(df, order)
    firsts = df.groupBy(F.col(cfg.key).alias("given_key")).agg(*[F.min_by(c, place).alias(c) for c in order])
    return ordered_ids(firsts, order, id_col="product_order")


def product_numbers(df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """``given_key, product_order``: the keys as given, numbered by the source order of their first rows."""
    return _first_lines(df, cfg).select("given_key", "product_order")


def with_ids_by_key(products: DataFrame, ids: DataFrame, cfg: CatalogueConfig, id_col: str) -> DataFrame:
    """The rows of ``products``, just grouped by the key as given, whose key has an id in ``ids``
    (``given_key``, ``id_col``). The ids go to the products, so whole rows are not shuffled again."""
    key = F.col(cfg.key)
    # A join by key misses the one product without a key.
    without_key = ids.where("given_key is null").agg(F.max(id_col)).first()[0]
    joined = products.join(ids.hint("shuffle_hash"), key == F.col("given_key"), "left").drop("given_key")
    own = F.when(key.isNull(), F.lit(without_key).cast("bigint")).otherwise(F.col(id_col))
    return joined.withColumn(id_col, own).where(F.col(id_col).isNotNull())


def build_products(df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per key as given, numbered ``product_order`` by the source order of its first
    row, with merged sizes and every text column delimiter-normalised.

    ``df`` is the catalogue after missing-value tokens were nulled. Whole rows are shuffled once, by
    key; their numbers are worked out from the keys alone and follow them there. The products are
    kept in a scratch folder, as most callers read them several times.
    """
    firsts = _first_lines(df, cfg)
    products = first_rows_with_sizes(df, cfg, rows_at(df, firsts, cfg.order_columns))
    numbered = with_ids_by_key(products, firsts.select("given_key", "product_order"), cfg, "product_order")
    path = scratch_folder(df.sparkSession, "products")
    normalize_delimiters(numbered.select("product_order", *df.columns), cfg).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
