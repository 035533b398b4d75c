"""Recall of the vector index against an exact search, on made-up vectors."""

import numpy as np
import pytest

from skuforge.operators.similarity import vector_nodes
from skuforge.operators.vector_index import approx_nearest_neighbours


def recall(spark, vectors: np.ndarray, k: int = 5) -> float:
    rows = [("a", i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))] + [("b", 1, vectors[0].tolist()), ("b", 2, vectors[1].tolist())]
    nodes = vector_nodes(spark.createDataFrame(rows, "attribute string, value_id long, embedding array<float>"), vectors.shape[1])
    found = approx_nearest_neighbours(nodes, k).toPandas()
    assert len(found[found["attribute"] == "b"]) == 2
    found = found[found["attribute"] == "a"]
    unit = vectors.astype(np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    similar = unit @ unit.T
    assert np.allclose(similar[found["value_id"], found["neighbour_id"]], found["similarity"])
    assert (found["value_id"] != found["neighbour_id"]).all() and found.groupby("value_id").size().max() <= k
    np.fill_diagonal(similar, -2)
    exact = np.argpartition(-similar, k, axis=1)[:, :k]
    pairs = set(zip(found["value_id"], found["neighbour_id"]))
    return np.mean([(i, int(j)) in pairs for i, own in enumerate(exact) for j in own])


@pytest.mark.parametrize("kind", ["random", "groups"])
def test_most_neighbours_are_found(spark, kind):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((4096, 384))
    if kind == "groups":
        vectors = 2 * rng.standard_normal((60, 384))[rng.integers(60, size=4096)] + vectors
    assert recall(spark, vectors) >= 0.9
