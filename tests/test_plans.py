"""Properties of the plans: results do not depend on partitioning, and the main jobs use no
cartesian products and no row-at-a-time Python functions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skuforge.operators.ids import ordered_ids
from skuforge.plans import catalogue_jobs as C
from skuforge.plans import load_jobs as L


@settings(max_examples=5, deadline=None)
@given(parts=st.integers(min_value=1, max_value=12), shuffle=st.integers(min_value=1, max_value=9))
def test_ordered_ids_do_not_depend_on_partitioning(spark, parts, shuffle):
    rows = [(g, (i * 7919) % 101, f"r{i}") for i, g in enumerate(["a", "b", "c"] * 40)]
    df = spark.createDataFrame(rows, "g string, k int, v string").repartition(parts)
    got = ordered_ids(df, ["k", "v"], partition_by=["g"], num_partitions=shuffle).collect()
    expected = {}
    for g in "abc":
        ordered = sorted((k, v) for gg, k, v in rows if gg == g)
        for i, (k, v) in enumerate(ordered, start=1):
            expected[(g, k, v)] = i
    assert {(r["g"], r["k"], r["v"]): r["id"] for r in got} == expected


def test_products_do_not_depend_on_input_partitioning(spark, small_dir):
    a = C.build_products_job(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = C.build_products_job(spark, small_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_plans_have_no_pairing_and_no_row_udfs(spark, small_dir):
    for df in (C.build_products_job(spark, small_dir), L.bridge_link_job(spark, small_dir), L.fk_link_job(spark, small_dir)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    from skuforge.plans import report_jobs as R

    plan = _plan(R.late_line_report_job(spark, small_dir))
    assert "ReadSchema: struct<delivery_id:bigint,exported_at:timestamp>" in plan


def test_source_ids_split_a_hot_copy_group(spark, monkeypatch):
    import skuforge.operators.ids as ids

    monkeypatch.setattr(ids, "COPY_CHUNK", 1000)
    # Made-up lines: one line repeated 5,000 times among 3,000 other lines.
    rows = [(1, 1, "hot")] * 5000 + [(2 + i // 10, i % 10, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "d bigint, l int, v string").repartition(6)
    out = ids.with_source_ids(df, ["d", "l"])
    assert sorted(r["id"] for r in out.collect()) == list(range(1, 8001))
    assert tuple(out.where("d = 1").agg(F.min("id"), F.max("id")).collect()[0]) == (1, 5000)
    assert out.where("d = 2 and l = 0").collect()[0]["id"] == 5001


def _lines(spark):
    # Made-up lines: whole deliveries, one with gaps, one loaded twice, one with only every second line.
    rows = [(d, n, f"v{d}-{n}") for d in range(1, 6) for n in range(1, 201)]
    rows += [(6, n, f"v6-{n}") for n in (3, 4, 5, 9, 10, 12)] + [(7, 1, "v7-1")] + [(7, 2, "v7-2")] * 2 + [(7, 4, "v7-4")]
    rows += [(8, n, f"v8-{n}") for n in range(1, 51)] * 2 + [(9, 2 * n, f"v9-{2 * n}") for n in range(50)]
    return rows, spark.createDataFrame(rows, "delivery_id bigint, line_no int, v string").repartition(5)


def test_source_ids_with_gaps_and_copies(spark):
    from skuforge.operators.ids import source_lines, with_source_ids

    rows, df = _lines(spark)
    keys = ["delivery_id", "line_no"]
    ids = with_source_ids(df, keys, start=11)
    assert sorted(tuple(r) for r in ids.collect()) == [(i, *r) for i, r in enumerate(sorted(rows), 11)]
    # Only copies and scattered lines are shuffled.
    others = source_lines(df, keys).split(df)[1]
    assert {r.delivery_id for r in others.select("delivery_id").distinct().collect()} == {7, 8, 9}


def test_reloaded_lines_are_removed_without_moving_the_others(spark):
    from skuforge.operators.reports import drop_reloaded_lines

    rows, df = _lines(spark)
    left = drop_reloaded_lines(df)
    assert sorted(tuple(r) for r in left.collect()) == sorted(set(rows))
    assert left._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def _keyed(spark):
    # Made-up products: most alone with their key, some told apart only by padding, some without a key.
    keys = [f"P{i}" for i in range(20)] + ["P3 ", " P3", "P4\t", None, "nan", "Q;", " none "]
    rows = [(1, i, k, f"b{i % 7}", f"x{i % 5}; y{i % 3};x{i % 5}", f"text {i}", str(i % 4)) for i, k in enumerate(keys)]
    rows += [(2, i, k, None, "", f"more {i}", str(i % 6)) for i, k in enumerate(keys)]
    schema = "delivery_id bigint, line_no int, product_quality_colour_number string, brand string, segments string, about string, eu_size string"
    return spark.createDataFrame(rows, schema).repartition(4)


def test_products_are_shuffled_once(spark):
    from skuforge.config import CatalogueConfig
    from skuforge.operators.consolidate import first_rows_with_sizes, product_numbers, with_ids_by_key

    cfg = CatalogueConfig(attributes=("brand", "segments"), size_columns=("eu_size",))
    df = _keyed(spark)
    numbered = with_ids_by_key(first_rows_with_sizes(df, cfg), product_numbers(df, cfg), cfg, "product_order")
    found = {r["product_order"]: r["about"] for r in numbered.collect()}
    assert found == {i + 1: f"text {i}" for i in range(27)}
    # Whole rows are brought together by key, and the numbers follow them there.
    plan = _plan(numbered).split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning(product_quality_colour_number") == 1 and "rangepartitioning" not in plan


def test_links_of_shared_keys_and_large_dictionaries(spark, monkeypatch):
    from skuforge.config import CatalogueConfig
    from skuforge.operators import link
    from skuforge.operators.consolidate import build_products

    cfg = CatalogueConfig(attributes=("brand", "segments"), size_columns=("eu_size",))
    products = build_products(_keyed(spark), cfg)
    values = [("brand", i, f"b{i}") for i in range(7)] + [("segments", i, f"x{i}") for i in range(5)]
    values = spark.createDataFrame(values + [("segments", 10 + i, f"y{i}") for i in range(3)], "attribute string, value_id bigint, value string")

    def links():
        ids = {r["product_order"]: r["brand_id"] for r in link.fk_columns(products, values, ["brand"], cfg).collect()}
        return ids, sorted(tuple(r) for r in link.bridge_links(products, values, ["segments"], cfg).collect())

    ids, pairs = links()
    # Products 4, 21 and 22 are stored under one key: the last one's brand counts, and all segments.
    assert [ids[i] for i in (1, 2, 4, 21, 22, 5, 23)] == [0, 1, 0, 0, 0, 1, 1]
    assert [ids[i] for i in (24, 25, 27)] == [None] * 3
    assert [v for _, p, v in pairs if p == 21] == [0, 1, 3, 10, 12]
    assert len(pairs) == len(set(pairs))
    shared = link.shared_keys(products, products, cfg, "product_order")
    assert {r[0] for r in shared.collect()} >= {"P3", "P4"} and shared.count() <= 3
    monkeypatch.setattr(link, "BROADCAST_BYTES", -1)
    assert links() == (ids, pairs)


def test_links_are_made_from_products_without_other_columns(spark, small_dir, duck):
    from helpers import assert_same

    from skuforge.config import ATTRIBUTES, KEY
    from skuforge.plans.catalogue_jobs import PRODUCTS_SQL
    from skuforge.plans.load_jobs import linking_products

    columns = ["product_order", "delivery_id", "line_no", KEY, *ATTRIBUTES]
    products = linking_products(spark, small_dir)
    assert sorted(products.columns) == sorted(columns)
    assert_same(products, duck.execute(f"SELECT {', '.join(columns)} FROM ({PRODUCTS_SQL})").df(), ["product_order"])


def test_links_of_a_product_are_gathered_in_one_list(spark):
    from skuforge.operators.usage import resolved_products

    # Made-up products: one link given twice, one attribute that is not asked for, one product without links.
    products = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, key string")
    values = [("brand", 2, "x"), ("brand", 1, "y"), ("colour", 1, "red"), ("range", 1, "z")]
    dictionary = spark.createDataFrame(values, "attribute string, value_id bigint, value string")
    links = [("brand", 1, 2), ("brand", 1, 1), ("brand", 1, 2), ("colour", 1, 1), ("range", 1, 1)]
    links = spark.createDataFrame(links, "attribute string, product_id bigint, value_id bigint")
    got = resolved_products(products, "key", dictionary, links, ["colour", "brand"])
    assert sorted(map(tuple, got.collect())) == [(1, "a", ["red"], ["y", "x"]), (2, "b", [], [])]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("collect_set(") == 1
