"""Cell-level cleaning of source rows: missing-value tokens, stripping, delimiter rewriting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skuforge.config import DEFAULT_CONFIG, CatalogueConfig
from skuforge.functions.text import normalize_delimiter, null_tokens, strip_ws


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def apply_null_markers(df: DataFrame, tokens: Iterable[str] = DEFAULT_CONFIG.null_tokens) -> DataFrame:
    """Null every text cell that is exactly a missing-value token; other columns unchanged."""
    tokens = tuple(tokens)
    strings = set(text_columns(df))
    return df.select(
        *[null_tokens(c, tokens).alias(c) if c in strings else F.col(c) for c in df.columns]
    )


def normalize_delimiters(df: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """In every text column: strip, rewrite the delimiter (',' for comma attributes, ';'
    elsewhere) and its surrounding white space to ' | ', then null the text ``nan``."""
    strings = set(text_columns(df))
    out = []
    for c in df.columns:
        if c in strings:
            delim = "," if c in cfg.comma_attributes else ";"
            out.append(normalize_delimiter(c, delim).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def clean_cells_long(df: DataFrame, columns: Sequence[str], id_col: str = "id") -> DataFrame:
    """One row per (row, column) with a non-null cell: the cell stripped of surrounding white space."""
    stacked = df.select(
        id_col,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("cell"))
                    for c in columns
                ]
            )
        ).alias("_c"),
    )
    return stacked.where(F.col("_c.cell").isNotNull()).select(
        id_col, F.col("_c.attribute").alias("attribute"), strip_ws("_c.cell").alias("cleaned")
    )
