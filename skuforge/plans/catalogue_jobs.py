"""Catalogue jobs: each reads the tables of a folder and returns one result DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the catalogue tables as parquet.
The ``*_SQL`` constants state the same results in DuckDB SQL over tables registered under
their names; the tests compare both on small data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import ATTRIBUTES, DEFAULT_CONFIG, KEY, SIZE_COLUMNS
from skuforge.operators.cleaning import apply_null_markers
from skuforge.operators.consolidate import (
    build_products,
    first_row_per_key,
    first_rows_with_sizes,
    merge_variants,
)
from skuforge.plans.sql_parts import CATALOGUE_TEXT, NULLED_CATALOGUE_SQL, sql_normalize, sql_strip
from skuforge.sources.tables import catalogue_rows
from skuforge.operators.cleaning import clean_cells_long, normalize_delimiters
from skuforge.operators.dictionary import distinct_first_seen, first_n_per_attribute, size_domain
from skuforge.operators.ids import source_place, with_source_ids
from skuforge.operators.tokens import (
    dictionary_tokens,
    keep_dictionary_tokens,
    size_tokens,
    split_tokens,
)
from skuforge.plans.sql_parts import CATALOGUE_WITH_IDS_SQL


def nulled_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """catalogue_rows with missing-value tokens turned into nulls."""
    return apply_null_markers(catalogue_rows(spark, folder))


def build_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product key with merged sizes and normalised delimiters."""
    return build_products(nulled_catalogue(spark, folder))


def dedup_keep_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole first row of each key as given, in source order."""
    return first_row_per_key(nulled_catalogue(spark, folder))


def merge_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-null key, each size column's distinct stripped cells, sorted and joined."""
    return merge_variants(nulled_catalogue(spark, folder))


def left_join_merged_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's first row with merged sizes in place of its own."""
    return first_rows_with_sizes(nulled_catalogue(spark, folder))


_SIZES = SIZE_COLUMNS
_NON_SIZE = ("delivery_id", "line_no") + tuple(c for c in CATALOGUE_TEXT if c not in _SIZES) + ("exported_at",)

FIRST_ROW_PER_KEY_SQL = f"""
WITH nulled AS ({NULLED_CATALOGUE_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY delivery_id, line_no) AS rn FROM nulled
) WHERE rn = 1
"""

MERGED_SIZES_SQL = f"""
WITH nulled AS ({NULLED_CATALOGUE_SQL})
SELECT {KEY}, {", ".join(f"coalesce(array_to_string(list_sort(list_distinct(list({sql_strip(c)}) FILTER (WHERE {c} IS NOT NULL))), '; '), '') AS {c}" for c in _SIZES)}
FROM nulled WHERE {KEY} IS NOT NULL GROUP BY {KEY}
"""

FIRST_ROW_WITH_SIZES_SQL = f"""
WITH firsts AS ({FIRST_ROW_PER_KEY_SQL}), merged AS ({MERGED_SIZES_SQL})
SELECT {", ".join("f." + c for c in _NON_SIZE)}, {", ".join("m." + c for c in _SIZES)}
FROM firsts f LEFT JOIN merged m ON f.{KEY} = m.{KEY}
"""

PRODUCTS_SQL = f"""
WITH lj AS ({FIRST_ROW_WITH_SIZES_SQL})
SELECT row_number() OVER (ORDER BY delivery_id, line_no) AS product_order, delivery_id, line_no,
  {", ".join(sql_normalize(c, "," if c == "product_type_attributes" else ";") + " AS " + c for c in (KEY,) + ATTRIBUTES + _SIZES + ("price__eur_", "col_3d_view", "stock", "article_description"))},
  exported_at
FROM lj
"""


# ---------------------------------------------------------------------------------------------
# Cleaning, ids and tokens
# ---------------------------------------------------------------------------------------------


SOURCE_ORDER = list(DEFAULT_CONFIG.order_columns)


def catalogue_with_ids(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The nulled catalogue with ``id`` numbering rows 1..n in source order.

    With ``columns``, only those (and the order columns) are carried, so numbering shuffles
    and checkpoints narrow rows.
    """
    rows = nulled_catalogue(spark, folder)
    if columns is not None:
        rows = rows.select(*SOURCE_ORDER, *[c for c in columns if c not in SOURCE_ORDER])
    return with_source_ids(rows, SOURCE_ORDER)


def catalogue_lines(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The nulled catalogue's ``columns`` with ``_line``, the source position: enough to order first appearances without numbering every row."""
    rows = nulled_catalogue(spark, folder)
    return rows.select(source_place(rows, SOURCE_ORDER).alias("_line"), *columns)


def null_markers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row with missing-value tokens turned into nulls."""
    return nulled_catalogue(spark, folder)


def surrogate_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids 1..n in source order, the same under any partitioning."""
    return catalogue_with_ids(spark, folder, []).select("id", "delivery_id", "line_no")


def head_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in source order with their row id (a top-n, not a full sort)."""
    from pyspark.sql import Window

    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("bigint").alias("id"), *df.columns)


def head_rows_job(spark: SparkSession, folder: str, n: int = 21) -> DataFrame:
    """The first ``n`` catalogue rows in source order (21 by default)."""
    return head_rows(nulled_catalogue(spark, folder), n, SOURCE_ORDER)


def text_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (row, attribute) with a non-null cell, stripped of surrounding white space."""
    return clean_cells_long(catalogue_with_ids(spark, folder, list(ATTRIBUTES)), list(ATTRIBUTES))


def normalize_delimiters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column with delimiters rewritten to ' | ' and ``nan`` as null."""
    rows = catalogue_with_ids(spark, folder).drop("delivery_id", "line_no", "exported_at")
    return normalize_delimiters(rows)


def split_explode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the semicolon-packed attributes: one row per stripped piece."""
    semi = [a for a in DEFAULT_CONFIG.semicolon_attributes]
    rows = catalogue_with_ids(spark, folder, semi)
    return split_tokens(rows.select("id", *semi), DEFAULT_CONFIG)


def split_explode_nested_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the comma attributes, split on semicolons and commas."""
    rows = catalogue_with_ids(spark, folder, list(DEFAULT_CONFIG.comma_attributes))
    return split_tokens(rows.select("id", *DEFAULT_CONFIG.comma_attributes), DEFAULT_CONFIG)


def token_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """All attribute tokens except empty ones and the exact text ``nan``."""
    return dictionary_tokens(catalogue_with_ids(spark, folder, list(ATTRIBUTES)))


def distinct_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values per attribute, ranked by first appearance, with their occurrences."""
    lines = catalogue_lines(spark, folder, list(ATTRIBUTES))
    firsts = distinct_first_seen(dictionary_tokens(lines, id_col="_line", once=True), id_col="_line")
    return firsts.select("attribute", "value", "first_seen_rank", "occurrences")


def head_per_attribute_job(spark: SparkSession, folder: str, n: int = 21) -> DataFrame:
    """The first ``n`` dictionary values of each attribute."""
    lines = catalogue_lines(spark, folder, list(ATTRIBUTES))
    firsts = distinct_first_seen(dictionary_tokens(lines, id_col="_line", once=True), id_col="_line")
    return first_n_per_attribute(firsts, n)


def union_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nine size columns stacked into one column of tokens, duplicates kept."""
    return size_tokens(catalogue_with_ids(spark, folder, list(SIZE_COLUMNS)))


def size_domain_job(spark: SparkSession, folder: str) -> DataFrame:
    """One shared size dictionary, ids by first occurrence column after column."""
    lines = catalogue_lines(spark, folder, list(SIZE_COLUMNS))
    return size_domain(size_tokens(lines, id_col="_line", once=True), id_col="_line")


def select_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue column and whether its name contains ``size`` (merged per product)."""
    cols = catalogue_rows(spark, folder).columns
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.select("column_name", F.col("column_name").contains("size").alias("is_size"))


NULL_MARKERS_SQL = NULLED_CATALOGUE_SQL

SURROGATE_IDS_SQL = f"SELECT id, delivery_id, line_no FROM ({CATALOGUE_WITH_IDS_SQL})"

HEAD_ROWS_SQL = f"SELECT * FROM ({CATALOGUE_WITH_IDS_SQL}) WHERE id <= 21"

TEXT_CLEAN_SQL = f"""
SELECT id, attribute, {sql_strip("cell")} AS cleaned
FROM ({CATALOGUE_WITH_IDS_SQL}) UNPIVOT (cell FOR attribute IN ({", ".join(ATTRIBUTES)}))
"""

NORMALIZED_ROWS_SQL = f"""
SELECT id, {", ".join(sql_normalize(c, "," if c == "product_type_attributes" else ";") + " AS " + c for c in CATALOGUE_TEXT)}
FROM ({CATALOGUE_WITH_IDS_SQL})
"""


def _tokens_sql(attrs, splitter: str) -> str:
    return f"""
SELECT id, attribute, CAST(generate_subscripts(p, 1) AS INTEGER) AS position, unnest(p) AS piece FROM (
  SELECT id, attribute, {splitter} AS p
  FROM ({CATALOGUE_WITH_IDS_SQL}) UNPIVOT (cell FOR attribute IN ({", ".join(attrs)}))
)"""


_SEMI_ATTRS = DEFAULT_CONFIG.semicolon_attributes

SEMICOLON_TOKENS_SQL = f"SELECT id, attribute, position, {sql_strip('piece')} AS token FROM ({_tokens_sql(_SEMI_ATTRS, "string_split(cell, ';')")})"

NESTED_TOKENS_SQL = f"SELECT id, attribute, position, {sql_strip('piece')} AS token FROM ({_tokens_sql(('product_type_attributes',), "regexp_split_to_array(cell, '[;,]')")})"

DICTIONARY_TOKENS_SQL = f"""
SELECT * FROM ({SEMICOLON_TOKENS_SQL} UNION ALL {NESTED_TOKENS_SQL}) WHERE token <> '' AND token <> 'nan'
"""

FIRST_SEEN_SQL = f"""
SELECT attribute, token AS value,
  row_number() OVER (PARTITION BY attribute ORDER BY min(id * 100000 + position)) AS first_seen_rank,
  count(*) AS occurrences
FROM ({DICTIONARY_TOKENS_SQL}) GROUP BY attribute, token
"""

HEAD_PER_ATTRIBUTE_SQL = f"SELECT attribute, value, first_seen_rank FROM ({FIRST_SEEN_SQL}) WHERE first_seen_rank <= 21"

SIZE_TOKENS_SQL = f"""
SELECT CAST(list_position([{", ".join("'" + c + "'" for c in SIZE_COLUMNS)}], attribute) AS INTEGER) AS column_no,
  attribute AS column_name, id, position, token
FROM (SELECT id, attribute, position, {sql_strip('piece')} AS token FROM ({_tokens_sql(SIZE_COLUMNS, "string_split(cell, ';')")}))
WHERE token <> '' AND token <> 'nan'
"""

SIZE_DOMAIN_SQL = f"""
SELECT row_number() OVER (ORDER BY min(column_no * 1000000000000 + id * 1000 + position)) AS size_id, token AS value
FROM ({SIZE_TOKENS_SQL}) GROUP BY token
"""
