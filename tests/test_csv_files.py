"""CSV exports written by the test (made-up rows) read back as catalogue rows."""

import pytest

from skuforge.plans.catalog import LoadError
from skuforge.sources.csv_files import read_catalogue_csv


def test_csv_files_keep_text_and_order(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'Product Quality Colour Number,Brand,Price (EUR),3D View\n'
        'P1,"Acme ""Pro""",19.99,True\n'
        'P2,"two\nlines",007,\n'
        'P1,Other,,False\n',
        encoding="utf-8",
    )
    (folder / "b.csv").write_text(
        "Brand,3D View,Product Quality Colour Number,Stock\nSolo,True,P3,7\n", encoding="utf-8"
    )
    rows = read_catalogue_csv(spark, str(folder)).orderBy("delivery_id", "line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, "P1", 'Acme "Pro"', "19.99", "True", None),
        (1, 2, "P2", "two\nlines", "007", None, None),
        (1, 3, "P1", "Other", None, "False", None),
        (2, 1, "P3", "Solo", None, "True", "7"),
    ]
    assert rows[0].__fields__ == ["delivery_id", "line_no", "product_quality_colour_number", "brand", "price__eur_", "col_3d_view", "stock"]


@pytest.mark.parametrize("header", ["a b,a-b", "Product Quality Colour Number,ID", "Product Quality Colour Number, ,x"])
def test_bad_headers_fail_before_loading(spark, tmp_path, header):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "x.csv").write_text(header + "\n1,2,3\n", encoding="utf-8")
    with pytest.raises(LoadError):
        read_catalogue_csv(spark, str(folder))
