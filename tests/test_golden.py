"""A small hand-worked catalogue, made up for the test, loaded end to end."""

from decimal import Decimal

import pytest

from skuforge.config import CatalogueConfig
from skuforge.plans.catalog import LoadError, build_model, normalize_catalog, published_tables

COLUMNS = [
    "delivery_id", "line_no", "product_quality_colour_number", "brand", "certification",
    "product_type_attributes", "eu_size", "uk_size", "price__eur_", "col_3d_view", "stock",
]
ROWS = [
    (1, 1, "P1", "Acme", "EN 1; EN 2", "zip, hood", "8", "42", "19.999", "True", "5"),
    (1, 2, "P1", "Other", "EN 9", "zip", "10", "", "21.5", "False", "6"),
    (1, 3, "P2", "O'Neil ", "EN 2;EN 2", "vent; mesh, zip", "S;M", "44", "7.25", "True", "7"),
    (1, 4, "P2", "O'Neil", "", "", "M", "44", "7.25", "True", "8"),
    (1, 5, "P3", "none", "N/A", "hood", "", "", "", "False", "9"),
    (1, 6, "", "Ghost", "EN 3", "zip", "XL", "46", "1", "True", "10"),
    (1, 7, "", "Ghost2", "", "", "L", "", "2", "False", "11"),
]
CFG = CatalogueConfig(
    attributes=("brand", "certification", "product_type_attributes"),
    size_columns=("eu_size", "uk_size"),
)


@pytest.fixture(scope="module")
def model(spark):
    df = spark.createDataFrame(ROWS, "delivery_id bigint, line_no int, " + ", ".join(f"{c} string" for c in COLUMNS[2:]))
    return build_model(df, CFG)


def _dictionary(model, attr):
    rows = model.dictionaries.where(f"attribute = '{attr}'").orderBy("value_id").collect()
    return [(r["value_id"], r["value"]) for r in rows]


def test_dictionaries_follow_first_appearance(model):
    assert [v for _, v in _dictionary(model, "brand")] == ["Acme", "Other", "O'Neil", "none", "Ghost", "Ghost2"]
    assert [v for _, v in _dictionary(model, "certification")] == ["EN 1", "EN 2", "EN 9", "EN 3"]
    # 'vent; mesh' is a late value: seeding splits on ';' and ',', products only on ','.
    assert _dictionary(model, "product_type_attributes") == [(1, "zip"), (2, "hood"), (3, "vent"), (4, "mesh"), (5, "vent; mesh")]
    late = model.dictionaries.where("value = 'vent; mesh'").collect()[0]
    assert late["embedding"] is None


def test_sizes_and_cardinality(model):
    assert [r["value"] for r in model.sizes.orderBy("size_id").collect()] == ["8", "10", "S", "M", "XL", "L", "42", "44", "46"]
    assert model.multi == ["certification", "product_type_attributes"]
    assert model.single == ["brand"]


def test_products_and_links(model):
    rows = model.products.orderBy("id").collect()
    got = [
        (r["id"], r["product_quality_colour_number"], r["brand"], r["certification"], r["product_type_attributes"], r["eu_size"], r["uk_size"], r["brand_id"])
        for r in rows
    ]
    assert got == [
        (1, "P1", "Acme", "EN 1 | EN 2", "zip | hood", "10 | 8", "42", 1),
        (2, "P2", "O'Neil", "EN 2 | EN 2", "vent; mesh | zip", "M | S | M", "44", 3),
        (3, "P3", "none", None, "hood", "", "", None),
        (4, None, "Ghost", "EN 3", "zip", None, None, None),
    ]
    bridges = {
        a: sorted((r["product_id"], r["value_id"]) for r in model.bridges.where(f"attribute = '{a}'").collect())
        for a in model.multi
    }
    assert bridges == {
        "certification": [(1, 1), (1, 2), (2, 2)],
        "product_type_attributes": [(1, 1), (1, 2), (2, 1), (2, 5), (3, 2)],
    }


def test_raw_types_are_profiled(model):
    assert model.raw_types["price__eur_"] == "DECIMAL(10,2)"
    assert model.raw_types["stock"] == "BIGINT"
    assert model.raw_types["col_3d_view"] == "BOOLEAN"
    assert model.raw_types["eu_size"] == "VARCHAR(10)"
    prices = [r["price__eur_"] for r in model.raw.orderBy("id").collect()]
    assert prices[0] == Decimal("20.00") and prices[4] is None


def test_publication_and_missing_column(spark, model, tmp_path):
    df = spark.createDataFrame(ROWS, "delivery_id bigint, line_no int, " + ", ".join(f"{c} string" for c in COLUMNS[2:]))
    counts = {r[0]: r[1] for r in normalize_catalog(spark, df, str(tmp_path / "wh"), CFG).collect()}
    assert counts["rawdata"] == 7 and counts["product_data"] == 4 and counts["sizes"] == 9
    assert counts["product_data_certification_map"] == 3
    tables = published_tables(spark, str(tmp_path / "wh"))
    assert set(tables["product_data_product_type_attributes_map"].columns) == {"cleaned_id", "product_type_attributes_id"}
    with pytest.raises(LoadError):
        build_model(df.drop("brand"), CFG)
    # A failed load leaves the previous publication as it was.
    with pytest.raises(LoadError):
        normalize_catalog(spark, df.withColumnRenamed("stock", "id"), str(tmp_path / "wh"), CFG)
    assert published_tables(spark, str(tmp_path / "wh"))["rawdata"].count() == 7
