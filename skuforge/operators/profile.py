"""Type inference over all rows, and casting cells to the inferred types.

The stored type of a text column follows from its cells: integers without nulls are BIGINT;
decimal numbers (or an all-null column) are DECIMAL(10,2); the six true/false spellings without
nulls are BOOLEAN; anything else is VARCHAR(n), n = max(10, longest), or TEXT past 255
characters. One aggregation computes every column's evidence in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
BOOLEAN_TEXTS = ("True", "TRUE", "true", "False", "FALSE", "false")
TRUE_TEXTS = ("True", "TRUE", "true")
TEXT_LIMIT = 255
MIN_VARCHAR = 10

# Spark type each stored type is cast to.
SPARK_TYPES = {"BIGINT": "bigint", "DECIMAL(10,2)": "decimal(10,2)", "BOOLEAN": "boolean"}


def _evidence(cells):
    """Aggregates over the (column_name, v) cells of one column."""
    v = F.col("v")
    # One regular expression per cell: an integer is a decimal number without point or exponent.
    is_dec = v.rlike(DECIMAL_PATTERN)
    is_int = is_dec & ~(v.contains(".") | v.contains("e") | v.contains("E"))
    return cells.groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("nulls"),
        F.coalesce(F.bool_and(is_int), F.lit(True)).alias("is_int"),
        F.coalesce(F.bool_and(is_dec), F.lit(True)).alias("is_dec"),
        F.coalesce(F.bool_and(v.isin(*BOOLEAN_TEXTS)), F.lit(True)).alias("is_bool"),
        F.max(F.length(v)).alias("len"),
    )


def _sql_type():
    nulls, is_int, is_dec, is_bool, length = (F.col(c) for c in ("nulls", "is_int", "is_dec", "is_bool", "len"))
    text = F.when(length > TEXT_LIMIT, F.lit("TEXT")).otherwise(
        F.concat(F.lit("VARCHAR("), F.greatest(F.coalesce(length, F.lit(0)), F.lit(MIN_VARCHAR)).cast("string"), F.lit(")"))
    )
    all_null = length.isNull()
    return (
        F.when((nulls == 0) & is_int & ~all_null, F.lit("BIGINT"))
        .when(is_dec | all_null, F.lit("DECIMAL(10,2)"))
        .when((nulls == 0) & is_bool, F.lit("BOOLEAN"))
        .otherwise(text)
    )


def schema_profile(df: DataFrame, columns: Sequence[str] | None = None, overrides: dict | None = None) -> DataFrame:
    """One row per text column: ``column_name, sql_type, max_length, null_count``.

    Cells are stacked into (column_name, v) and aggregated per column, so the aggregate stays
    small and compiled however many columns the table has; each task sends one partial row per
    column to the shuffle.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    overrides = overrides or {}
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])).alias("_c")
    ).select("_c.column_name", "_c.v")
    ev = _evidence(cells)
    typ = _sql_type()
    for c, t in overrides.items():
        typ = F.when(F.col("column_name") == c, F.lit(t)).otherwise(typ)
    return ev.select(
        "column_name", typ.alias("sql_type"), F.col("len").cast("int").alias("max_length"), F.col("nulls").cast("bigint").alias("null_count")
    )


def profile_types(profile: DataFrame) -> dict[str, str]:
    """``{column: sql_type}``; one small row per column reaches the driver to shape the casts."""
    return {r["column_name"]: r["sql_type"] for r in profile.collect()}


def cast_cell(c: str, sql_type: str):
    """Cast one text column to its stored type; decimals round half away from zero, and a value
    needing more than eight integer digits fails the job."""
    col = F.col(c)
    if sql_type == "BIGINT":
        return col.cast("bigint").alias(c)
    if sql_type == "DECIMAL(10,2)":
        wide = col.cast("decimal(38,2)")
        return F.when(
            F.abs(wide) >= F.lit(100000000),
            F.raise_error(F.concat(F.lit(f"value does not fit DECIMAL(10,2) in column {c}: "), col)),
        ).otherwise(wide.cast("decimal(10,2)")).alias(c)
    if sql_type == "BOOLEAN":
        return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(col.isin(*TRUE_TEXTS)).alias(c)
    return col.alias(c)


def typed_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each profiled column of ``df`` to its type; other columns unchanged."""
    return df.select(*[cast_cell(c, types[c]) if c in types else F.col(c) for c in df.columns])


def spark_type(sql_type: str) -> str:
    return SPARK_TYPES.get(sql_type, "string")
