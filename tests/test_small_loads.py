"""Loads of a few made-up rows: empty tables, upserts whose references resolve, deletes."""

import pytest

from skuforge.config import ATTRIBUTES, CATALOGUE_COLUMNS, KEY
from skuforge.operators.profile import profile_types, schema_profile
from skuforge.operators.reports import multi_value_census
from skuforge.plans import incremental as INC
from skuforge.plans.catalog import normalize_catalog, published_tables
from skuforge.plans.dictionary_merge import consolidate_dictionaries
from skuforge.sources import feed

SCHEMA = "delivery_id bigint, line_no int, " + ", ".join(f"`{c}` string" for c in CATALOGUE_COLUMNS)


def catalogue(spark, *rows):
    """Rows given as (delivery, line, {column: cell}); cells not named are null."""
    return spark.createDataFrame([(d, n, *(cells.get(c) for c in CATALOGUE_COLUMNS)) for d, n, cells in rows], SCHEMA)


def references(tables):
    """Attribute values that each product's id columns and bridges lead to; fails on a dangling id."""
    found = {}
    values = {a: {r["id"]: r["value"] for r in tables[a].collect()} for a in ATTRIBUTES if a in tables}
    keys = {}
    for row in tables["product_data"].collect():
        keys[row["id"]] = row[KEY]
        for a in ATTRIBUTES:
            if f"{a}_id" in row.__fields__ and row[f"{a}_id"] is not None:
                found.setdefault((row[KEY], a), set()).add(values[a][row[f"{a}_id"]])
    for a in ATTRIBUTES:
        name = f"product_data_{a}_map"
        for row in tables[name].collect() if name in tables else []:
            found.setdefault((keys[row["cleaned_id"]], a), set()).add(values[a][row[f"{a}_id"]])
    return found


def test_upsert_publishes_what_it_refers_to(spark, tmp_path):
    old = catalogue(spark, (1, 1, {KEY: "P1", "brand": "Acme", "segments": "x; y", "eu_size": "40"}))
    new = catalogue(
        spark,
        (2, 1, {KEY: "P2", "brand": "Zed", "segments": "y; z", "eu_size": "41"}),
        (2, 2, {KEY: "P1", "brand": "Acme", "eu_size": "42"}),
    )
    warehouse = str(tmp_path / "wh")
    normalize_catalog(spark, old, warehouse)
    INC.upsert_products_by_key(spark, warehouse, old, new)
    tables = published_tables(spark, warehouse)
    assert references(tables) == {
        ("P1", "brand"): {"Acme"},
        ("P1", "segments"): {"x", "y"},
        ("P2", "brand"): {"Zed"},
        ("P2", "segments"): {"y", "z"},
    }


def test_batch_without_packed_cells_and_empty_catalogue(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    normalize_catalog(spark, catalogue(spark, (1, 1, {KEY: "P1", "brand": "Acme", "segments": "x; y"})), warehouse)
    added = INC.incremental_load(spark, warehouse, catalogue(spark, (2, 1, {KEY: "P2", "brand": "Zed"})))
    counts = {r["table_name"]: r["rows_added"] for r in added.collect()}
    assert (counts["rawdata"], counts["brand"], counts["product_data_segments_map"]) == (1, 1, 0)
    bare = str(tmp_path / "bare")
    normalize_catalog(spark, catalogue(spark, (1, 1, {KEY: "P1"})), bare)
    tables = published_tables(spark, bare)
    assert tables["product_data"].count() == 1 and all(tables[a].count() == 0 for a in ATTRIBUTES)


def test_delete_product_with_its_only_value(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    rows = catalogue(spark, (1, 1, {KEY: "P1", "brand": "Acme"}), (1, 2, {KEY: "P2", "brand": "Zed"}))
    normalize_catalog(spark, rows, warehouse)
    keys = spark.createDataFrame([("P2",)], "key string")
    INC.cascade_delete(spark, warehouse, keys, spark.createDataFrame([("brand", "Zed")], "attribute string, value string"))
    assert references(published_tables(spark, warehouse)) == {("P1", "brand"): {"Acme"}}


def test_long_cells_and_lone_carriage_returns_are_text(spark):
    body = "a,b\nx\ry," + "z" * 200_000 + "\r\n1,2\n"
    cells = [r["cells"] for r in feed.parse_records(spark.createDataFrame([(1, body)], "file_id bigint, body string")).collect()]
    assert cells == [["a", "b"], ["x\ry", "z" * 200_000], ["1", "2"]]


@pytest.mark.parametrize("cell, kind", [("12", "BIGINT"), ("12\n", "VARCHAR(10)")])
def test_a_trailing_newline_is_no_number(spark, cell, kind):
    assert profile_types(schema_profile(spark.createDataFrame([(cell,)], "c string"), ["c"])) == {"c": kind}


def test_attribute_without_values_is_counted(spark):
    products = spark.createDataFrame([("a | b", None), (None, None)], "x string, y string")
    assert sorted(map(tuple, multi_value_census(products, ["x", "y"]).collect())) == [("x", 1, 1, 2, 0), ("y", 0, 0, 0, 0)]


def test_deleting_the_last_value_leaves_an_empty_dictionary(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    normalize_catalog(spark, catalogue(spark, (1, 1, {KEY: "P1", "brand": "Acme"})), warehouse)
    left = INC.cascade_delete(
        spark,
        warehouse,
        spark.createDataFrame([("P1",)], "key string"),
        spark.createDataFrame([("brand", "Acme")], "attribute string, value string"),
    )
    counts = {r["table_name"]: r["rows_left"] for r in left.collect()}
    assert counts["product_data"] == 0 and counts["brand"] == 0
    assert published_tables(spark, warehouse)["brand"].collect() == []


def test_upsert_makes_an_attribute_multi_valued(spark, tmp_path):
    old = catalogue(spark, (1, 1, {KEY: "P1", "segments": "x", "eu_size": "40"}))
    new = catalogue(spark, (2, 1, {KEY: "P2", "segments": "x; y", "eu_size": "41"}))
    warehouse = str(tmp_path / "wh")
    normalize_catalog(spark, old, warehouse)
    INC.upsert_products_by_key(spark, warehouse, old, new)
    tables = published_tables(spark, warehouse)
    assert references(tables) == {("P1", "segments"): {"x"}, ("P2", "segments"): {"x", "y"}}
    assert {r["value"] for r in tables["segments"].collect()} == {"x", "y"}
    assert {r["value"] for r in tables["sizes"].collect()} == {"40", "41"}
    assert sorted(r["id"] for r in tables["rawdata"].collect()) == [1, 2]


def test_later_single_values_join_the_bridge(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    normalize_catalog(spark, catalogue(spark, (1, 1, {KEY: "P1", "segments": "x; y"})), warehouse)
    INC.incremental_load(spark, warehouse, catalogue(spark, (2, 1, {KEY: "P2", "segments": "z"})))
    tables = published_tables(spark, warehouse)
    assert "segments_id" not in tables["product_data"].columns
    assert references(tables) == {("P1", "segments"): {"x", "y"}, ("P2", "segments"): {"z"}}


def test_consolidation_points_products_to_the_value_that_stays(spark, tmp_path):
    rows = catalogue(
        spark,
        (1, 1, {KEY: "P1", "brand": "Straße  No 1", "segments": "Kids; KIDS; men"}),
        (1, 2, {KEY: "P2", "brand": "STRASSE no 1", "segments": "men"}),
        (1, 3, {KEY: "P3", "brand": "Other", "segments": "kids"}),
        (1, 4, {KEY: "P3", "brand": "unused"}),
    )
    warehouse = str(tmp_path / "wh")
    normalize_catalog(spark, rows, warehouse)
    first = {(r["attribute"], r["value"]): (len(r["merged_ids"]), r["products"]) for r in consolidate_dictionaries(spark, warehouse).collect()}
    assert first == {
        ("brand", "Straße  No 1"): (1, 2),
        ("brand", "Other"): (0, 1),
        ("brand", "unused"): (0, 0),
        ("segments", "Kids"): (2, 2),
        ("segments", "men"): (0, 2),
    }
    tables = published_tables(spark, warehouse)
    assert references(tables) == {
        ("P1", "brand"): {"Straße  No 1"},
        ("P2", "brand"): {"Straße  No 1"},
        ("P3", "brand"): {"Other"},
        ("P1", "segments"): {"Kids", "men"},
        ("P2", "segments"): {"men"},
        ("P3", "segments"): {"Kids"},
    }
    again = consolidate_dictionaries(spark, warehouse)
    assert {(r["attribute"], r["value"]): (len(r["merged_ids"]), r["products"]) for r in again.collect()} == {
        key: (0, products) for key, (_, products) in first.items()
    }
