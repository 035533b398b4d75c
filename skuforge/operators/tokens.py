"""Attribute cells to tokens: splitting, stripping and filtering on the way to dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import strip_ws


def _split_long(
    df: DataFrame, columns: Sequence[str], pattern: str, id_col: str, name_col: str, once: bool = False
) -> DataFrame:
    stacked = df.select(
        id_col,
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("n"), F.col(c).cast("string").alias("v")) for c in columns]
            )
        ).alias("_c"),
    ).where(F.col("_c.v").isNotNull()).select(id_col, F.col("_c.n").alias(name_col), F.col("_c.v").alias("_v"))
    times = []
    if once:
        stacked = stacked.groupBy(name_col, "_v").agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("times"))
        times = ["times"]
    return stacked.select(
        id_col,
        name_col,
        *times,
        F.posexplode(F.split("_v", pattern, -1)).alias("_p", "_t"),
    ).select(
        id_col,
        name_col,
        (F.col("_p") + 1).cast("int").alias("position"),
        strip_ws("_t").alias("token"),
        *times,
    )


def split_tokens(
    df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG, id_col: str = "id", once: bool = False
) -> DataFrame:
    """One row per piece of every non-null attribute cell.

    Attributes split on ';'; comma attributes split on ';' and ','. Pieces are stripped, empty
    ones kept; ``position`` counts pieces from 1 in cell order. With ``once``, equal cells of an
    attribute are split only once, for the first row that has them; ``times`` tells how many do.
    """
    semi = [a for a in cfg.semicolon_attributes if a in df.columns]
    comma = [a for a in cfg.comma_attributes if a in df.columns]
    parts = []
    if semi:
        parts.append(_split_long(df, semi, ";", id_col, "attribute", once))
    if comma:
        parts.append(_split_long(df, comma, "[;,]", id_col, "attribute", once))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_dictionary_tokens(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Drop empty tokens and the exact text ``nan``; every other spelling is kept."""
    t = F.col(token_col)
    return tokens.where(t.isNotNull() & ~t.isin("", "nan"))


def dictionary_tokens(
    df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG, id_col: str = "id", once: bool = False
) -> DataFrame:
    """Tokens that may enter an attribute dictionary, with row id and position (``once``: see
    ``split_tokens``)."""
    return keep_dictionary_tokens(split_tokens(df, cfg, id_col, once))


def size_tokens(
    df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG, id_col: str = "id", once: bool = False
) -> DataFrame:
    """The size columns stacked into one column of tokens, duplicates kept unless ``once`` asks for
    the first of equal cells only.

    ``column_no`` is the column's place among the size columns, from 1.
    """
    cols = list(cfg.size_columns)
    toks = keep_dictionary_tokens(_split_long(df, cols, ";", id_col, "column_name", once))
    number = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return toks.select(
        number.cast("int").alias("column_no"), "column_name", id_col, "position", "token"
    )
