import itertools

import numpy as np
import pandas as pd

from skuforge.operators import similarity as S
from skuforge.plans import vector_jobs as V


def _nodes(spark, n=40, dim=8, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for attr in ("a", "b"):
        for i in range(1, n + 1):
            rows.append((attr, i, f"v{i}", [float(x) for x in rng.standard_normal(dim).astype(np.float32)]))
    # A repeated vector makes a tie, broken by the smaller id.
    rows.append(("a", n + 1, f"v{n + 1}", rows[0][3]))
    return spark.createDataFrame(rows, "attribute string, value_id bigint, value string, embedding array<float>")


def _brute_force(pdf, k):
    out = []
    for attr, g in pdf.groupby("attribute"):
        ids = g["value_id"].tolist()
        m = np.vstack([np.asarray(v, dtype=np.float64) for v in g["embedding"]])
        m = m / np.linalg.norm(m, axis=1, keepdims=True)
        sims = m @ m.T
        for i, vid in enumerate(ids):
            cand = sorted(((-round(sims[i, j], 12), ids[j]) for j in range(len(ids)) if j != i))[:k]
            for r, (s, nid) in enumerate(cand, start=1):
                out.append((attr, vid, r, nid))
    return set(out)


def test_nearest_neighbours_match_brute_force_across_blocks(spark):
    df = _nodes(spark)
    pdf = df.toPandas()
    for block in (7, 4096):
        got = S.nearest_neighbours(S.vector_nodes(df, 8), k=4, block_size=block).toPandas()
        assert set(map(tuple, got[["attribute", "value_id", "rank", "neighbour_id"]].values.tolist())) == _brute_force(pdf, 4)


def test_nearest_neighbours_match_sql(spark, small_dir, duck):
    got = V.value_nearest_neighbours_job(spark, small_dir).toPandas()
    ref = duck.execute(V.NEAREST_NEIGHBOURS_SQL).df()
    m = got.merge(ref, on=["attribute", "value_id", "rank"], suffixes=("", "_ref"))
    assert len(got) == len(ref) == len(m)
    assert (m["neighbour_id"] == m["neighbour_id_ref"]).all()
    assert (m["similarity"] - m["similarity_ref"]).abs().max() < 1e-9


def test_connected_components_follow_chains(spark):
    nodes = spark.createDataFrame([("a", i) for i in range(1, 8)], "attribute string, value_id bigint")
    edges = spark.createDataFrame([("a", 5, 6), ("a", 2, 3), ("a", 3, 7), ("a", 6, 4)], "attribute string, src bigint, dst bigint")
    got = {r["value_id"]: r["group_id"] for r in S.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 7: 2, 4: 4, 5: 4, 6: 4}


def test_synonym_groups_join_folded_text(spark):
    v = [1.0, 0.0, 0.0, 0.0]
    w = [0.0, 1.0, 0.0, 0.0]
    rows = [("c", 1, "Navy", v), ("c", 2, " NAVY", w), ("c", 3, "Straße", [0.0, 0.0, 1.0, 0.0]), ("c", 4, "STRASSE", [0.0, 0.0, 0.0, 1.0]), ("c", 5, "Red", [0.0, 0.0, 0.1, 1.0])]
    df = spark.createDataFrame(rows, "attribute string, value_id bigint, value string, embedding array<float>")
    got = {r["value_id"]: (r["group_id"], r["group_size"]) for r in S.synonym_groups(df, 0.9, dim=4).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 3), 4: (3, 3), 5: (3, 3)}
