from skuforge.operators.audit import dangling_references


def test_references_without_a_parent_are_counted_per_table(spark):
    references = spark.createDataFrame(
        [("a", "brand", 1), ("a", "brand", 2), ("a", "brand", 2), ("b", "color", 1), ("c", "color", 7)],
        "table_name string, attribute string, id bigint",
    )
    parents = spark.createDataFrame(
        [("brand", 1), ("color", 7), ("color", 7), ("color", 2)], "attribute string, id bigint"
    )
    got = dangling_references(references, parents, ["attribute", "id"]).collect()
    assert {tuple(r) for r in got} == {("a", "dangling_reference", 2), ("b", "dangling_reference", 1)}
