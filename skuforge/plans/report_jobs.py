"""Report jobs over the catalogue tables and over a published load.

Each job takes ``(spark, folder)``; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuforge.config import ATTRIBUTES, DEFAULT_CONFIG, KEY, NULL_TOKENS
from skuforge.operators import reports as R
from skuforge.operators.consolidate import build_products
from skuforge.operators.dictionary import distinct_first_seen
from skuforge.operators.tokens import dictionary_tokens
from skuforge.plans.catalogue_jobs import catalogue_with_ids, nulled_catalogue
from skuforge.plans.sql_parts import CATALOGUE_TEXT, NULLED_CATALOGUE_SQL, sql_strip
from skuforge.sources.tables import attribute_dictionary, catalogue_rows, deliveries

CFG = DEFAULT_CONFIG


def _row_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary tokens carrying their source line (delivery_id, line_no) instead of a row id."""
    rows = nulled_catalogue(spark, folder).withColumn("_line", F.struct("delivery_id", "line_no"))
    toks = dictionary_tokens(rows, CFG, id_col="_line")
    return toks.select("attribute", "token", "position", "_line.delivery_id", "_line.line_no")


def hot_key_report_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The keys carrying the most source rows, to spot placeholder keys and skew."""
    return R.hot_keys(catalogue_rows(spark, folder), KEY, k)


def key_variant_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ only in surrounding white space."""
    return R.key_variant_groups(nulled_catalogue(spark, folder), KEY)


def null_marker_census_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells, missing-value tokens and blank cells per raw column."""
    return R.null_marker_census(catalogue_rows(spark, folder))


def quarantine_bad_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that cannot give a usable product key, with the reason."""
    return R.quarantine_rows(catalogue_rows(spark, folder), KEY)


def delivery_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against loaded lines per delivery; deliveries loaded twice."""
    return R.delivery_reconciliation(deliveries(spark, folder), catalogue_rows(spark, folder))


def reloaded_delivery_removal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with the copies of twice-loaded deliveries removed."""
    return R.drop_reloaded_lines(catalogue_rows(spark, folder))


def late_line_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier, how many lines were exported more than a week before arrival."""
    return R.late_lines(catalogue_rows(spark, folder), deliveries(spark, folder))


def supplier_delivery_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deliveries, lines, distinct products and unusable keys per supplier."""
    return R.supplier_month_stats(deliveries(spark, folder), catalogue_rows(spark, folder), KEY)


def new_values_per_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, the attribute values that first appear in it."""
    return R.new_values_per_delivery(_row_tokens(spark, folder), deliveries(spark, folder))


def unused_dictionary_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier dictionary values no current source row uses."""
    toks = _row_tokens(spark, folder).select("attribute", F.col("token").alias("value")).distinct()
    d = attribute_dictionary(spark, folder)
    return d.join(toks, ["attribute", "value"], "left_anti").select("attribute", "value_id", "value", "added_at")


def multi_value_census_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many values the packed product cells hold, per attribute."""
    products = build_products(nulled_catalogue(spark, folder), CFG)
    return R.multi_value_census(products, [a for a in ATTRIBUTES if a in products.columns])


def product_size_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per product key and size system, the sizes it comes in."""
    return R.size_matrix(nulled_catalogue(spark, folder), CFG)


def approx_distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dictionary tokens per attribute over all rows."""
    return R.exact_distinct_tokens(_row_tokens(spark, folder))


def approx_top_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values making up at least 1% of their attribute's tokens."""
    return R.heavy_hitters(_row_tokens(spark, folder), 0.01)


def approx_key_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of variant rows per product key."""
    return R.key_count_quantiles(catalogue_rows(spark, folder), KEY)


_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = sql_strip("x")

HOT_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, key ASC NULLS FIRST) AS INTEGER) AS rank, key, rows, share FROM (
  SELECT {KEY} AS key, count(*) AS rows, count(*) / (SELECT count(*) FROM catalogue_rows) AS share
  FROM catalogue_rows GROUP BY {KEY} ORDER BY rows DESC, key ASC NULLS FIRST LIMIT 20)
"""

KEY_VARIANTS_SQL = f"""
SELECT {sql_strip(KEY)} AS stripped_key, list_sort(list_distinct(list({KEY}))) AS variants, count(*) AS rows
FROM ({NULLED_CATALOGUE_SQL}) WHERE {KEY} IS NOT NULL GROUP BY 1 HAVING len(list_distinct(list({KEY}))) >= 2
"""

QUARANTINE_SQL = f"""
SELECT delivery_id, line_no, {KEY} AS raw_key, reason FROM (
  SELECT *, CASE WHEN {KEY} IS NULL OR {KEY} IN ({_TOKENS}) THEN 'null_key'
    WHEN {sql_strip(KEY)} = '' THEN 'blank_key'
    WHEN lower({sql_strip(KEY)}) IN ('nan', 'none') THEN 'placeholder_token' END AS reason
  FROM catalogue_rows) WHERE reason IS NOT NULL
"""

RECONCILIATION_SQL = """
SELECT d.delivery_id, d.supplier_code, d.declared_rows, coalesce(c.n, 0) AS loaded_rows, coalesce(c.dl, 0) AS distinct_lines,
  coalesce(c.n, 0) > coalesce(c.dl, 0) AS reloaded,
  CASE WHEN d.declared_rows IS NULL THEN NULL ELSE d.declared_rows = coalesce(c.dl, 0) END AS matches
FROM deliveries d LEFT JOIN (SELECT delivery_id, count(*) AS n, count(DISTINCT line_no) AS dl FROM catalogue_rows GROUP BY 1) c
USING (delivery_id)
"""

RELOADED_REMOVAL_SQL = "SELECT DISTINCT * FROM catalogue_rows"

LATE_LINES_SQL = """
SELECT supplier_code, count(*) AS lines,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(exported_at) > CAST(604800000000 AS BIGINT)) AS late_lines,
  max((epoch_us(received_at) - epoch_us(exported_at)) / 1e6) / 86400 AS max_lag_days
FROM catalogue_rows JOIN deliveries USING (delivery_id) GROUP BY supplier_code
"""

SUPPLIER_STATS_SQL = f"""
WITH d AS (SELECT delivery_id, supplier_code, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month FROM deliveries),
r AS (
  SELECT delivery_id, CASE WHEN {KEY} IS NULL OR {KEY} IN ({_TOKENS}) THEN 'bad'
    WHEN {sql_strip(KEY)} = '' THEN 'bad' WHEN lower({sql_strip(KEY)}) IN ('nan', 'none') THEN 'bad' END AS bad,
    {sql_strip(KEY)} AS k FROM catalogue_rows)
SELECT supplier_code, month, count(DISTINCT delivery_id) AS deliveries,
  (SELECT count(*) FROM r JOIN d d2 USING (delivery_id) WHERE d2.supplier_code = d.supplier_code AND d2.month = d.month) AS lines,
  (SELECT count(DISTINCT k) FROM r JOIN d d2 USING (delivery_id) WHERE d2.supplier_code = d.supplier_code AND d2.month = d.month AND bad IS NULL) AS distinct_keys,
  (SELECT count(*) FROM r JOIN d d2 USING (delivery_id) WHERE d2.supplier_code = d.supplier_code AND d2.month = d.month AND bad IS NOT NULL) AS bad_key_lines
FROM d GROUP BY supplier_code, month
"""


def vector_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute of the earlier dictionaries, how many values have a usable vector: what
    a backfill must encode before similarity search covers every value."""
    from skuforge.config import EMBEDDING_DIM

    return R.vector_coverage(attribute_dictionary(spark, folder), EMBEDDING_DIM)


def size_token_kinds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per size column, how its tokens are written (numbers, decimals, waist/leg pairs, letter
    sizes, prefixed numbers, other), to plan size normalisation."""
    from skuforge.config import SIZE_COLUMNS
    from skuforge.operators.tokens import size_tokens

    rows = nulled_catalogue(spark, folder).withColumn("_line", F.struct("delivery_id", "line_no"))
    return R.size_token_kinds(size_tokens(rows.select("_line", *SIZE_COLUMNS), CFG, id_col="_line"))
