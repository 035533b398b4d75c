"""Each job against SQL stating the same result, run by DuckDB over the same small tables."""

import pytest
from helpers import assert_same

from skuforge.plans import catalogue_jobs as C
from skuforge.plans import load_jobs as L
from skuforge.plans import report_jobs as R

CASES = [
    (C.null_markers_job, C.NULL_MARKERS_SQL, ["delivery_id", "line_no", "product_quality_colour_number", "product_type", "eu_size", "stock"]),
    (C.surrogate_ids_job, C.SURROGATE_IDS_SQL, ["id"]),
    (C.head_rows_job, C.HEAD_ROWS_SQL, ["id"]),
    (C.text_clean_job, C.TEXT_CLEAN_SQL, ["id", "attribute"]),
    (C.normalize_delimiters_job, C.NORMALIZED_ROWS_SQL, ["id"]),
    (C.split_explode_job, C.SEMICOLON_TOKENS_SQL, ["id", "attribute", "position"]),
    (C.split_explode_nested_job, C.NESTED_TOKENS_SQL, ["id", "attribute", "position"]),
    (C.token_filter_job, C.DICTIONARY_TOKENS_SQL, ["id", "attribute", "position"]),
    (C.distinct_first_seen_job, C.FIRST_SEEN_SQL, ["attribute", "value"]),
    (C.head_per_attribute_job, C.HEAD_PER_ATTRIBUTE_SQL, ["attribute", "value"]),
    (C.union_columns_job, C.SIZE_TOKENS_SQL, ["column_no", "id", "position"]),
    (C.size_domain_job, C.SIZE_DOMAIN_SQL, ["value"]),
    (L.cardinality_detect_job, L.CARDINALITY_SQL, ["attribute"]),
    (L.link_filter_job, L.LINK_ROWS_SQL, ["product_id", "attribute"]),
    (L.fk_link_job, L.FK_LINK_SQL, ["product_id", "attribute"]),
    (L.bridge_link_job, L.BRIDGE_LINK_SQL, ["attribute", "product_id", "value_id"]),
    (R.hot_key_report_job, R.HOT_KEYS_SQL, ["rank"]),
    (R.key_variant_groups_job, R.KEY_VARIANTS_SQL, ["stripped_key"]),
    (R.quarantine_bad_rows_job, R.QUARANTINE_SQL, ["delivery_id", "line_no"]),
    (R.delivery_reconciliation_job, R.RECONCILIATION_SQL, ["delivery_id"]),
    (R.reloaded_delivery_removal_job, R.RELOADED_REMOVAL_SQL, ["delivery_id", "line_no"]),
    (R.late_line_report_job, R.LATE_LINES_SQL, ["supplier_code"]),
    (R.supplier_delivery_stats_job, R.SUPPLIER_STATS_SQL, ["supplier_code", "month"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, duck, job, sql, key):
    assert_same(job(spark, small_dir), duck.execute(sql).df(), key)
