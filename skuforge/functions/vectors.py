"""Vector expressions: rounding of stored components and cosine similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_components(v: Column | str, decimals: int = 6) -> Column:
    """Round each component, taken as its exact binary value, to ``decimals`` places with ties
    to even, then store it as the nearest 32-bit float. Length and order are kept."""
    v = F.col(v) if isinstance(v, str) else v
    return F.transform(v, lambda x: F.bround(x.cast("double"), decimals).cast("float"))


def has_length(v: Column | str, dim: int) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return v.isNotNull() & (F.size(v) == dim)
