"""Product search against plain Python over the values that the published products show."""

from collections import defaultdict

import numpy as np
import pytest

from skuforge.config import ATTRIBUTES, KEY
from skuforge.operators.product_search import search_products
from skuforge.plans.load_jobs import denormalized_products_job
from skuforge.plans.vector_jobs import product_search_by_text_job
from skuforge.sources.tables import attribute_dictionary, read_table


def unit(vector):
    if vector is None or len(vector) != 384 or not any(vector):
        return None
    vector = np.array(vector, np.float64)
    return vector / np.linalg.norm(vector)


def test_best_products_equal_plain_python(spark, small_dir):
    vectors = {}
    for r in attribute_dictionary(spark, small_dir).orderBy("value_id").collect():
        if unit(r.embedding) is not None:
            vectors.setdefault((r.attribute, r.value), unit(r.embedding))
    products = {}
    for r in denormalized_products_job(spark, small_dir).collect():
        if r[KEY] is not None and r[KEY].strip().lower() not in ("", "nan", "none"):
            products[r[KEY]] = [[vectors[a, v] for v in r[f"{a}_values"] if (a, v) in vectors] for a in ATTRIBUTES]
    got = defaultdict(list)
    for r in product_search_by_text_job(spark, small_dir).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.product_key, r.score))
    queries = {r.query_id: unit(r.embedding) for r in read_table(spark, small_dir, "search_queries").collect()}
    assert got.keys() == {i for i, query in queries.items() if query is not None}
    for i in sorted(got)[:40]:
        scores = {k: sum(max([0, *(queries[i] @ v for v in own)]) for own in values) for k, values in products.items()}
        expected = sorted(scores.values(), reverse=True)[:10]
        assert [rank for rank, _, _ in got[i]] == list(range(1, 11))
        assert [s for _, _, s in got[i]] == pytest.approx(expected)
        assert all(scores[key] == pytest.approx(score) for _, key, score in got[i])


def test_ties_and_missing_vectors(spark):
    # Made-up products: C and A score the same, D has no value with a vector, E no value at all.
    rows = [("C", "brand", "x"), ("A", "brand", "x"), ("A", "brand", "away"), ("B", "brand", "near"), ("D", "brand", "?"), ("E", None, None)]
    values = [("brand", 1, "x", [1.0, 0.0]), ("brand", 2, "away", [-1.0, 0.0]), ("brand", 3, "near", [1.0, 1.0]), ("brand", 4, "?", None)]
    queries = [(1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [0.0])]
    linked = spark.createDataFrame(rows, "product_key string, attribute string, value string")
    dictionary = spark.createDataFrame(values, "attribute string, value_id long, value string, embedding array<float>")
    asked = spark.createDataFrame(queries, "query_id long, embedding array<float>")
    got = sorted(tuple(r)[:3] for r in search_products(linked, dictionary, asked, 4, 2).collect())
    best = ["A", "C", "B", "D"]
    assert got == [(q, i + 1, key) for q in (1, 2) for i, key in enumerate(best)]
    assert search_products(linked, dictionary.limit(0), asked, 1, 2).count() == 2
    assert search_products(linked, dictionary, asked.limit(0), 1, 2).count() == 0
