"""Loads onto an existing publication keep every id and publish complete states."""

import pytest
from pyspark.sql import functions as F

from skuforge.operators.dictionary import distinct_first_seen, upsert_dictionary
from skuforge.operators.tokens import dictionary_tokens
from skuforge.plans import incremental as INC
from skuforge.plans.catalog import normalize_catalog, published_tables
from skuforge.plans.catalogue_jobs import catalogue_with_ids
from skuforge.plans.load_jobs import split_by_arrival
from skuforge.sources.tables import attribute_dictionary


def _ids(df, key, value):
    return {(r[0], r[1]) for r in df.select(key, value).collect()}


def test_incremental_load_keeps_ids(spark, small_dir, tmp_path):
    old, new = split_by_arrival(spark, small_dir)
    wh = str(tmp_path / "wh")
    normalize_catalog(spark, old, wh)
    before = published_tables(spark, wh)
    raw_before = _ids(before["rawdata"], "id", "line_no")
    brand_before = _ids(before["brand"], "id", "value")
    prod_before = _ids(before["product_data"], "id", "product_quality_colour_number")
    added = {r[0]: r[1] for r in INC.incremental_load(spark, wh, new).collect()}
    after = published_tables(spark, wh)
    assert raw_before <= _ids(after["rawdata"], "id", "line_no")
    assert brand_before <= _ids(after["brand"], "id", "value")
    assert prod_before <= _ids(after["product_data"], "id", "product_quality_colour_number")
    assert added["rawdata"] == new.count()
    assert after["rawdata"].count() == old.count() + new.count()
    assert after["rawdata"].select("id").distinct().count() == after["rawdata"].count()
    # Loading the same batch again appends rows but adds no dictionary value.
    again = {r[0]: r[1] for r in INC.incremental_load(spark, wh, new).collect()}
    assert again["rawdata"] == new.count()
    assert all(again[a] == 0 for a in ("brand", "colour", "certification"))


def test_dictionary_upsert_is_idempotent(spark, small_dir):
    existing = attribute_dictionary(spark, small_dir).select("attribute", "value_id", "value", "embedding")
    req = distinct_first_seen(dictionary_tokens(catalogue_with_ids(spark, small_dir))).select("attribute", "value", "first_seen_rank")
    once = upsert_dictionary(existing, req)
    twice = upsert_dictionary(once.drop("is_new"), req)
    assert twice.where("is_new").count() == 0
    assert once.select("attribute", "value_id").distinct().count() == once.count()
    kept = once.where(~F.col("is_new")).select("attribute", "value_id", "value")
    assert kept.exceptAll(existing.select("attribute", "value_id", "value")).count() == 0


def test_delete_refused_while_referenced(spark, small_dir, tmp_path):
    old, _ = split_by_arrival(spark, small_dir)
    wh = str(tmp_path / "wh")
    normalize_catalog(spark, old, wh)
    tables = published_tables(spark, wh)
    used = tables["product_data"].where("brand_id is not null").select("brand_id").limit(1).collect()[0][0]
    value = tables["brand"].where(F.col("id") == used).select("value").collect()[0][0]
    values = spark.createDataFrame([("brand", value)], "attribute string, value string")
    keys = spark.createDataFrame([], "key string")
    with pytest.raises(INC.RequestRefused):
        INC.cascade_delete(spark, wh, keys, values)
    assert published_tables(spark, wh)["brand"].count() == tables["brand"].count()
    # Deleting a product removes its bridge rows too.
    key = tables["product_data"].where("id = 1").select("product_quality_colour_number").collect()[0][0]
    left = {r[0]: r[1] for r in INC.cascade_delete(spark, wh, spark.createDataFrame([(key,)], "key string"), values.limit(0)).collect()}
    after = published_tables(spark, wh)
    assert after["product_data"].where(F.col("product_quality_colour_number") == key).count() == 0
    for name, df in after.items():
        if name.endswith("_map"):
            assert df.join(after["product_data"].select(F.col("id").alias("cleaned_id")), "cleaned_id", "left_anti").count() == 0
            assert left[name] == df.count()
