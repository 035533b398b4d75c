"""Feed files made up for the test: byte-order mark, CRLF, quoted newlines, ragged records."""

from datetime import datetime

from skuforge.config import KEY, REQUIRED_COLUMNS
from skuforge.plans.feed_jobs import export_folder_load_job
from skuforge.sources import feed as FD

HEADER = ",".join(["Product Quality Colour Number"] + [c.replace("_", " ").title() for c in REQUIRED_COLUMNS[1:]])


def _files(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies, start=1)], "file_id bigint, body string")


def test_records_follow_csv_rules(spark):
    body = "﻿a,b,c\r\n1,\"x, \"\"y\"\"\",z\r\n\r\n2,\"two\nlines\"\n3\n4,5,6,7\n"
    files = _files(spark, [body])
    cells = FD.raw_cells(FD.parse_records(files)).orderBy("record_no", "column_no").collect()
    got = [(r["record_no"], r["column_no"], r["header"], r["value"]) for r in cells]
    assert got == [
        (1, 1, "a", "1"), (1, 2, "b", 'x, "y"'), (1, 3, "c", "z"),
        (2, 1, "a", "2"), (2, 2, "b", "two\nlines"), (2, 3, "c", None),
        (3, 1, "a", "3"), (3, 2, "b", None), (3, 3, "c", None),
        (4, 1, "a", "4"), (4, 2, "b", "5"), (4, 3, "c", "6"),
    ]


def test_validation_reasons_in_order(spark):
    good = HEADER + "\nK1" + "," * (len(REQUIRED_COLUMNS) - 1) + "\n"
    missing = HEADER.replace(",Brand", "") + "\nK1\n"
    duplicate = HEADER + ",EU-Size\nK1\n"
    blank = HEADER + ", \nK1\n"
    reserved = HEADER + ",ID\nK1\n"
    ragged = HEADER + "\nK1" + "," * len(REQUIRED_COLUMNS) + "x\n"
    files = _files(spark, [good, missing, duplicate, blank, reserved, ragged])
    records = FD.parse_records(files)
    got = {r["file_id"]: r["reason"] for r in FD.validate_files(records, files).collect()}
    assert got == {1: None, 2: "missing_column", 3: "duplicate_header", 4: "blank_header", 5: "reserved_header", 6: "ragged_record"}
    shaped = FD.catalogue_shaped(FD.accepted_records(records, FD.validate_files(records, files))).collect()
    assert len(shaped) == 1 and shaped[0]["product_quality_colour_number"] == "K1" and shaped[0]["brand"] is None


def test_identifiers(spark):
    df = spark.createDataFrame([("Price (EUR)",), ("3D View",), ("Größe",), (" EU-Size ",), ("x" * 70,)], "raw_header string")
    got = [r[0] for r in df.select(FD.sanitize_identifier("raw_header")).collect()]
    assert got == ["price__eur_", "col_3d_view", "größe", "eu_size", "x" * 63]


def test_header_characters_that_only_join_words_are_replaced(spark):
    df = spark.createDataFrame([("a‿b",), ("a_b²",)], "raw_header string")
    assert [r[0] for r in df.select(FD.sanitize_identifier("raw_header")).collect()] == ["a_b", "a_b_"]


def test_rejected_files_are_kept_with_their_reason(spark, tmp_path):
    good = HEADER + "\nK1" + "," * (len(REQUIRED_COLUMNS) - 1) + "\n"
    out = str(tmp_path / "feed")
    accepted = FD.ingest_files(_files(spark, [good, "a,b\n1,2\n", good + "K2\n"]), out)
    assert sorted((r["file_id"], r["record_no"]) for r in accepted.collect()) == [(1, 0), (1, 1), (3, 0), (3, 1), (3, 2)]
    kept = [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").select("file_id", "body", "reason").collect()]
    assert kept == [(2, "a,b\n1,2\n", "missing_column")]


def export(columns: list[str], *rows: dict) -> str:
    lines = [",".join(columns), *(",".join(f'"{row.get(c, "")}"' for c in columns) for row in rows)]
    return "\n".join(lines) + "\n"


def test_exports_load_whatever_the_order_of_their_columns(spark, tmp_path):
    columns = [*REQUIRED_COLUMNS, "stock"]
    rows = [
        {KEY: "K1", "brand": "Acme", "segments": "x; y", "eu_size": "40", "stock": "5"},
        {KEY: "K1", "brand": "Other", "segments": "z", "eu_size": "41"},
        {KEY: "K2", "brand": "Acme", "segments": "y"},
        {"brand": "nobody"},
    ]
    found = []
    for name, order in (("a", columns), ("b", columns[::-1])):
        day = lambda n: datetime(2024, 5, n)
        # The second file arrived first.
        files = [(1, day(2), export(order, *rows[2:])), (2, day(1), export(columns, *rows[:2])), (3, day(3), "a,b\n1,2\n")]
        spark.createDataFrame(files, "file_id long, received_at timestamp, body string").write.parquet(str(tmp_path / name / "feed_files.parquet"))
        nothing = "attribute string, value_id long, value string, embedding array<float>, added_at timestamp"
        spark.createDataFrame([], nothing).write.parquet(str(tmp_path / name / "attribute_dictionary.parquet"))
        products = export_folder_load_job(spark, str(tmp_path / name)).orderBy("product_id").collect()
        found.append([(r["product_id"], r[KEY], r["brand_values"], r["segments_values"], r["eu_size"], r["stock"]) for r in products])
    assert found[0] == found[1] == [
        (1, "K1", ["Acme"], ["x", "y"], "40; 41".replace("; ", " | "), "5"),
        (2, "K2", ["Acme"], ["y"], "", None),
        (3, None, [], [], None, None),
    ]
