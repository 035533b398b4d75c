"""Streams fed in several files, stopped and restarted, end equal to the batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from skuforge.operators.cleaning import apply_null_markers
from skuforge.operators.tokens import dictionary_tokens
from skuforge.sources import feed as FD
from skuforge.streaming import jobs as SJ
from skuforge.streaming.sources import table_stream


def _split_into_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` parquet files in ``order_col`` order, one folder per file."""
    ids = sorted(r[0] for r in df.select(order_col).distinct().collect())
    step = max(1, len(ids) // parts + 1)
    paths = []
    for i in range(0, len(ids), step):
        chunk = df.where(F.col(order_col).isin(ids[i : i + step]))
        p = os.path.join(folder, f"part-{i:05d}")
        chunk.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _link_files(paths, drop):
    """Expose the written files in the drop folder one by one (as they would arrive)."""
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(drop, os.path.basename(p) + ".parquet"))


def test_first_arrivals_equal_batch_after_restart(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/catalogue_rows.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split_into_files(rows, "delivery_id", 4, os.path.join(work, "parts"))
    drop = os.path.join(work, "drop")
    os.makedirs(drop)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    _link_files(paths[:2], drop)
    SJ.stream_first_arrivals(table_stream(spark, drop, rows.schema, 1), out, ck)
    _link_files(paths[2:], drop)
    SJ.stream_first_arrivals(table_stream(spark, drop, rows.schema, 1), out, ck)
    got = SJ.first_arrivals(spark, out).toPandas()
    lines = apply_null_markers(rows).withColumn("_line", F.struct("delivery_id", "line_no"))
    toks = dictionary_tokens(lines, id_col="_line")
    expected = toks.groupBy("attribute", "token").agg(F.min(F.struct("_line", "position")).alias("f")).select(
        "attribute", F.col("token").alias("value"), "f._line.delivery_id", "f._line.line_no"
    ).toPandas()
    assert len(got) == len(expected) == len(got.drop_duplicates(["attribute", "value"]))
    m = got.merge(expected, on=["attribute", "value"], suffixes=("", "_b"))
    assert len(m) == len(expected)
    assert (m["delivery_id"] == m["delivery_id_b"]).all() and (m["line_no"] == m["line_no_b"]).all()


def test_export_counts_equal_batch_counts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/catalogue_rows.parquet")
    deliveries = spark.read.parquet(f"{small_dir}/deliveries.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split_into_files(rows, "delivery_id", 3, os.path.join(work, "parts"))
    drop = os.path.join(work, "drop")
    os.makedirs(drop)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    _link_files(paths[:1], drop)
    SJ.stream_export_counts(table_stream(spark, drop, rows.schema, 1), deliveries, out, ck)
    _link_files(paths[1:], drop)
    SJ.stream_export_counts(table_stream(spark, drop, rows.schema, 1), deliveries, out, ck)
    got = {(r[0], r[1]): r[2] for r in SJ.export_counts(spark, out).collect()}
    exp = rows.where("exported_at is not null").join(deliveries, "delivery_id").groupBy(
        "supplier_code", F.date_trunc("day", "exported_at").alias("d")
    ).count().collect()
    assert got == {(r[0], r[1]): r[2] for r in exp}


def test_feed_stream_processes_each_file_once(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/feed_files.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split_into_files(files, "file_id", 3, os.path.join(work, "parts"))
    drop = os.path.join(work, "drop")
    os.makedirs(drop)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    _link_files(paths[:1], drop)
    SJ.stream_feed_files(table_stream(spark, drop, files.schema, 1), out, ck)
    _link_files(paths[1:], drop)
    # The first file arrives a second time under another name; its file_id is ignored.
    first = [f for f in os.listdir(paths[0]) if f.endswith(".parquet")][0]
    os.link(os.path.join(paths[0], first), os.path.join(drop, "zz-resent.parquet"))
    SJ.stream_feed_files(table_stream(spark, drop, files.schema, 1), out, ck)
    got = SJ.feed_cells(spark, out)
    records = FD.parse_records(files)
    batch = FD.ingest_cells(FD.accepted_records(records, FD.validate_files(records, files)))
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def _resolved(spark, warehouse):
    """Published tables with ids replaced by value texts, for comparison across id orders."""
    from skuforge.plans.catalog import published_tables

    t = published_tables(spark, warehouse)
    attrs = [a for a in ("product_type", "range", "certification", "industry_name", "product_type_attributes", "segments",
                         "quality", "colour", "quality_number", "washing_symbol_name", "product_categories", "brand") if a in t]
    dicts = {a: {(r["value"]) for r in t[a].collect()} for a in attrs}
    names = {a: {r["id"]: r["value"] for r in t[a].collect()} for a in attrs}
    prod = t["product_data"].toPandas()
    fk = {}
    for a in attrs:
        if f"{a}_id" in prod.columns:
            fk[a] = sorted((int(i), names[a].get(v)) for i, v in zip(prod["id"], prod[f"{a}_id"]) if v == v and v is not None)
    bridges = {}
    for a in attrs:
        name = f"product_data_{a}_map"
        if name in t:
            bridges[a] = sorted((r["cleaned_id"], names[a][r[f"{a}_id"]]) for r in t[name].collect())
    base = prod[[c for c in prod.columns if not c.endswith("_id") or c == "delivery_id"]].astype(str).sort_values("id").values.tolist()
    sizes = {r["value"] for r in t["sizes"].collect()}
    return dicts, fk, bridges, base, sizes, t["rawdata"].count()


def test_streamed_load_equals_full_load(spark, small_dir, tmp_path):
    from skuforge.plans.catalog import normalize_catalog
    from skuforge.streaming.catalogue_load import stream_catalogue_load

    rows = spark.read.parquet(f"{small_dir}/catalogue_rows.parquet")
    work = str(tmp_path)
    paths = _split_into_files(rows, "delivery_id", 3, os.path.join(work, "parts"))
    drop = os.path.join(work, "drop")
    os.makedirs(drop)
    state, wh, ck = (os.path.join(work, n) for n in ("state", "wh", "ck"))
    _link_files(paths[:1], drop)
    stream_catalogue_load(table_stream(spark, drop, rows.schema, 1), state, wh, ck)
    _link_files(paths[1:], drop)
    stream_catalogue_load(table_stream(spark, drop, rows.schema, 1), state, wh, ck)
    full = os.path.join(work, "full")
    normalize_catalog(spark, rows, full)
    got, exp = _resolved(spark, wh), _resolved(spark, full)
    for part, name in zip(range(6), ["dictionaries", "id columns", "bridges", "products", "sizes", "raw rows"]):
        assert got[part] == exp[part], name
