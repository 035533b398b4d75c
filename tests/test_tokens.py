from pyspark.sql import functions as F

from skuforge.config import CatalogueConfig
from skuforge.operators.dictionary import distinct_first_seen
from skuforge.operators.ids import source_place
from skuforge.operators.tokens import dictionary_tokens


def test_equal_cells_are_split_once_and_keep_ranks_and_counts(spark):
    # Made-up cells: the second line brings "b" first; two cells come again.
    cells = ["a", "b; a", "a", "c;b;c", "b; a", None, "nan"]
    rows = [(5, 7 - i if i < 2 else i + 10, c) for i, c in enumerate(cells)]
    df = spark.createDataFrame(rows, "delivery_id bigint, line_no int, colour string")
    cfg = CatalogueConfig(attributes=("colour",))
    number, struct = (df.withColumn("_line", c) for c in (source_place(df, cfg.order_columns), F.struct(*cfg.order_columns)))
    once = dictionary_tokens(number, cfg, "_line", once=True)
    assert once.count() == 6
    names = ["attribute", "value", "first_seen_rank", "occurrences", "first_position"]
    got = sorted(distinct_first_seen(once, "_line").select(*names).collect())
    assert got == sorted(distinct_first_seen(dictionary_tokens(struct, cfg, "_line"), "_line").select(*names).collect())
    assert [(r.value, r.first_seen_rank, r.occurrences) for r in got] == [("a", 2, 4), ("b", 1, 3), ("c", 3, 2)]


def test_least_source_lines_are_kept_in_hash_tables(spark):
    df = spark.createDataFrame([(1, 2, "x")], "delivery_id bigint, line_no int, colour string")
    least = df.groupBy("colour").agg(F.min(source_place(df, ["delivery_id", "line_no"])))
    assert "SortAggregate" not in least._jdf.queryExecution().executedPlan().toString()
