"""After a withdrawal the tables equal a full load of the other deliveries, under the earlier ids."""

from pyspark.sql import functions as F

from skuforge.config import KEY
from skuforge.operators.consolidate import build_products
from skuforge.plans.catalog import normalize_catalog, published_tables
from skuforge.plans.load_jobs import delivery_withdrawal_job
from skuforge.plans.catalogue_jobs import build_products_job, nulled_catalogue
from skuforge.plans.withdrawal import withdraw_delivery
from test_small_loads import catalogue, references


def plain(tables: dict) -> dict:
    """All tables without ids: values, sizes, raw lines, products and what they refer to."""
    values = {name: sorted(r["value"] for r in t.collect()) for name, t in tables.items() if t.columns[:2] == ["id", "value"]}
    products = [tuple(r[c] for c in (KEY, "brand", "eu_size", "delivery_id", "line_no")) for r in tables["product_data"].collect()]
    raw = [(r["delivery_id"], r["line_no"]) for r in tables["rawdata"].collect()]
    return {**values, "products": sorted(products, key=str), "raw": sorted(raw), "links": references(tables)}


def test_tables_equal_a_load_without_the_delivery(spark, tmp_path):
    rows = catalogue(
        spark,
        (1, 1, {KEY: "P1", "brand": "Gone", "segments": "a; b", "eu_size": "40"}),
        (1, 2, {KEY: "P2", "brand": "Kept", "segments": "only", "eu_size": "41"}),
        (1, 3, {KEY: None, "brand": "nobody"}),
        (2, 1, {KEY: "P1", "brand": "New", "segments": "b", "eu_size": "42"}),
        (2, 2, {KEY: "P3", "brand": "Kept", "segments": "c", "eu_size": "41"}),
        (2, 3, {KEY: " P3", "brand": "Padded", "eu_size": "43"}),
    )
    rows = rows.union(rows.where("delivery_id = 1 and line_no = 2"))
    left, fresh = str(tmp_path / "left"), str(tmp_path / "fresh")
    normalize_catalog(spark, rows, left)
    before = published_tables(spark, left)
    names = {name: {r["value"]: r["id"] for r in t.collect()} for name, t in before.items() if t.columns[:2] == ["id", "value"]}
    ids = {r[KEY]: r["id"] for r in before["product_data"].where(f"{KEY} = 'P1'").collect()}
    withdraw_delivery(spark, left, rows, 1)
    normalize_catalog(spark, rows.where("delivery_id = 2"), fresh)
    after = published_tables(spark, left)
    assert plain(after) == plain(published_tables(spark, fresh))
    for name, earlier in names.items():
        assert all(earlier[r["value"]] == r["id"] for r in after[name].collect())
    assert {r[KEY]: r["id"] for r in after["product_data"].where(f"{KEY} = 'P1'").collect()} == ids
    # A delivery that has no lines changes nothing.
    withdraw_delivery(spark, left, rows.where("delivery_id = 2"), 7)
    assert plain(published_tables(spark, left)) == plain(after)


def test_remaining_products_of_a_whole_catalogue(spark, small_dir):
    lines = nulled_catalogue(spark, small_dir)
    largest = lines.groupBy("delivery_id").count().orderBy(F.desc("count"), "delivery_id").first()["delivery_id"]
    got = {r["product_id"]: tuple(r)[1:] for r in delivery_withdrawal_job(spark, small_dir).collect()}
    before = {r["product_order"]: tuple(r)[1:] for r in build_products_job(spark, small_dir).collect()}
    others = build_products(lines.where(F.col("delivery_id") != largest)).collect()
    assert sorted(got.values(), key=str) == sorted((tuple(r)[1:] for r in others), key=str)
    # Products that the delivery did not touch are as they were, under the same ids.
    assert got.keys() <= before.keys() and 0 < sum(got[i] == before[i] for i in got) < len(got)
