from helpers import assert_same

from skuforge.config import CatalogueConfig
from skuforge.operators.consolidate import first_rows_with_sizes, rows_at
from skuforge.plans import catalogue_jobs as J


def test_build_products_matches_sql(spark, small_dir, duck):
    assert_same(J.build_products_job(spark, small_dir), duck.execute(J.PRODUCTS_SQL).df(), ["product_order"])


def test_first_rows_with_sizes_match_sql(spark, small_dir, duck):
    got = J.left_join_merged_job(spark, small_dir)
    assert_same(got, duck.execute(J.FIRST_ROW_WITH_SIZES_SQL).df(), ["delivery_id", "line_no"])


def test_merge_variants_match_sql(spark, small_dir, duck):
    got = J.merge_variants_job(spark, small_dir)
    assert_same(got, duck.execute(J.MERGED_SIZES_SQL).df(), ["product_quality_colour_number"])


def test_first_row_per_key_matches_sql(spark, small_dir, duck):
    got = J.dedup_keep_first_job(spark, small_dir)
    assert_same(got, duck.execute(J.FIRST_ROW_PER_KEY_SQL).df(), ["delivery_id", "line_no"])


def test_first_rows_are_found_where_they_are(spark):
    # Made-up lines: numbers around the limits of a mark, one line delivered twice.
    places = [(1, 0), (1, 63), (1, 64), (1, -1), (2, 64), (2, 1000), (2, 1000)]
    df = spark.createDataFrame([(d, n, f"text {d} {n}") for d, n in places], "delivery_id bigint, line_no int, text string")
    lines = spark.createDataFrame([(1, 63), (1, -1), (2, 1000)], "delivery_id bigint, line_no int")
    found = rows_at(df, lines, ["delivery_id", "line_no"])
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.delivery_id, r.line_no) for r in found.collect()) == [(1, -1), (1, 63), (2, 1000), (2, 1000)]


def test_long_texts_of_later_rows_are_not_grouped(spark):
    # Made-up lines: two products, the second without a key.
    rows = [(1, 2, "a", "L", "later"), (1, 1, "a", "S", "first"), (2, 1, None, "M", "none"), (2, 2, "a", " S", "last")]
    df = spark.createDataFrame(rows, "delivery_id bigint, line_no int, product_quality_colour_number string, eu_size string, text string")
    firsts = df.where("line_no = 1")
    got = first_rows_with_sizes(df, CatalogueConfig(size_columns=("eu_size",)), firsts)
    assert sorted((r.text, r.eu_size) for r in got.collect()) == [("first", "L; S"), ("none", None)]
