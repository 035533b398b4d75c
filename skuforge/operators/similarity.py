"""Similarity between dictionary values: nearest neighbours and near-synonym groups.

Nodes of one group (an attribute, or a cell of one) are cut into blocks of at most
``block_size`` nodes. Every (query block, data block) pair of a group meets in one task, where
numpy computes the block's cosine matrix and keeps only the best ``k`` per query node (or the
pairs above a threshold). Rows for all pairs are never emitted, and no task holds more than two
blocks, however large an attribute grows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuforge.config import EMBEDDING_DIM
from skuforge.functions.text import strip_ws
from skuforge.functions.vectors import has_length
from skuforge.operators import components

# Similarities equal to this many decimals are ties (floating-point sums differ in the last bits).
TIE_DECIMALS = 12

PAIR_SCHEMA = "attribute string, value_id bigint, neighbour_id bigint, similarity double"


def vector_nodes(dictionary: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Dictionary rows with a vector of exactly ``dim`` components: ``attribute, value_id, embedding``."""
    return dictionary.where(has_length("embedding", dim)).select("attribute", "value_id", "embedding")


def _with_blocks(nodes: DataFrame, group_cols: Sequence[str], block_size: int) -> DataFrame:
    groups = list(group_cols)
    sizes = nodes.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*groups, F.greatest(F.ceil(F.col("_n") / block_size), F.lit(1)).cast("int").alias("_nb"))
    # One row per group; Spark broadcasts it when its measured size allows.
    j = nodes.join(sizes, groups)
    return j.withColumn("_blk", F.pmod(F.xxhash64("value_id"), F.col("_nb")).cast("int"))


def block_pairs(nodes: DataFrame, group_cols: Sequence[str], block_size: int):
    b = _with_blocks(nodes, group_cols, block_size)
    q = b.select(*group_cols, F.col("_blk").alias("_qb"), F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_db"), "value_id", "embedding")
    d = _data_side(
        b.select(*group_cols, F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_qb"), F.col("_blk").alias("_db"), "value_id", "embedding"),
        group_cols,
    )
    keys = [*group_cols, "_qb", "_db"]
    return q.groupBy(*keys).cogroup(d.groupBy(*[f"d_{c}" for c in keys]))


def _data_side(d: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The data side of a block pair under its own column names, so both sides of a cogroup
    can come from the same nodes."""
    keys = [*group_cols, "_qb", "_db"]
    return d.select(*[F.col(c).alias(f"d_{c}") for c in keys], F.col("value_id").alias("nid"), F.col("embedding").alias("nemb"))


def unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return m / np.where(norms == 0, 1.0, norms)


def vector_matrix(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in pdf[col]]) if len(pdf) else np.zeros((0, 1))


def topk_function(k: int, exclude_self: bool = True):
    """A function that keeps the ``k`` most similar data nodes of each query node of a block pair."""
    def run(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"attribute": [], "value_id": [], "neighbour_id": [], "similarity": []})
        sims = unit_rows(vector_matrix(q, "embedding")) @ unit_rows(vector_matrix(d, "nemb")).T
        qid = q["value_id"].to_numpy()
        did = d["nid"].to_numpy()
        if exclude_self:
            sims[qid[:, None] == did[None, :]] = -np.inf
        rows = []
        kk = min(k, len(did))
        for i in range(len(qid)):
            order = np.lexsort((did, -np.round(sims[i], TIE_DECIMALS)))[:kk]
            for j in order:
                if np.isfinite(sims[i, j]):
                    rows.append((q["attribute"].iloc[0], int(qid[i]), int(did[j]), float(sims[i, j])))
        return pd.DataFrame(rows, columns=["attribute", "value_id", "neighbour_id", "similarity"])

    return run


def ranked(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("attribute", "value_id").orderBy(
        F.round("similarity", TIE_DECIMALS).desc(), F.col("neighbour_id").asc()
    )
    return pairs.select("attribute", "value_id", F.row_number().over(w).alias("rank"), "neighbour_id", "similarity").where(
        F.col("rank") <= k
    )


def nearest_neighbours(nodes: DataFrame, k: int = 5, block_size: int = 2048) -> DataFrame:
    """Exact ``k`` most similar other nodes of the same attribute, ties by smaller id."""
    pairs = block_pairs(nodes, ["attribute"], block_size).applyInPandas(topk_function(k), PAIR_SCHEMA)
    return ranked(pairs, k)


def _edges_fn(threshold: float):
    def run(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"attribute": [], "src": [], "dst": []})
        sims = unit_rows(vector_matrix(q, "embedding")) @ unit_rows(vector_matrix(d, "nemb")).T
        qid = q["value_id"].to_numpy()
        did = d["nid"].to_numpy()
        i, j = np.nonzero((sims >= threshold) & (qid[:, None] < did[None, :]))
        return pd.DataFrame({"attribute": q["attribute"].iloc[0], "src": qid[i].astype(np.int64), "dst": did[j].astype(np.int64)})

    return run


def similarity_edges(nodes: DataFrame, threshold: float, block_size: int = 2048) -> DataFrame:
    """Pairs of same-attribute nodes with cosine at least ``threshold`` (each pair once, src < dst)."""
    return block_pairs(nodes, ["attribute"], block_size).applyInPandas(
        _edges_fn(threshold), "attribute string, src bigint, dst bigint"
    )


def casefold_text(c):
    """Full Unicode case folding of stripped text (ß and SS fold alike), in Arrow batches."""

    @F.pandas_udf("string")
    def fold(s: pd.Series) -> pd.Series:
        return s.map(lambda x: None if x is None else x.casefold())

    return fold(strip_ws(c))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``attribute, value_id, group_id``: the smallest id reachable through ``edges``."""
    end = lambda name: F.struct("attribute", F.col(name).alias("value_id"))
    groups = components.connected_components(edges.select(end("src").alias("a"), end("dst").alias("b")))
    return nodes.join(groups, end("value_id") == F.col("node"), "left").select(
        "attribute", "value_id", F.coalesce("component.value_id", "value_id").alias("group_id")
    )


def synonym_groups(dictionary: DataFrame, threshold: float = 0.9, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Connected components of values joined by cosine >= ``threshold`` or by equal text after
    stripping and case folding; ``group_id`` is the smallest id, ``group_size`` its nodes."""
    nodes = dictionary.where(has_length("embedding", dim)).select("attribute", "value_id", "value", "embedding")
    sim = similarity_edges(nodes.select("attribute", "value_id", "embedding"), threshold)
    folded = nodes.select("attribute", "value_id", casefold_text("value").alias("_fold"))
    anchors = folded.groupBy("attribute", "_fold").agg(F.min("value_id").alias("_anchor"))
    text_edges = folded.join(anchors, ["attribute", "_fold"]).where(F.col("value_id") != F.col("_anchor")).select(
        "attribute", F.col("_anchor").alias("src"), F.col("value_id").alias("dst")
    )
    comps = connected_components(nodes.select("attribute", "value_id"), sim.unionByName(text_edges))
    sizes = comps.groupBy("attribute", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, ["attribute", "group_id"]).select("attribute", "value_id", "group_id", "group_size")


def search_by_vectors(nodes: DataFrame, queries: DataFrame, k: int = 10, block_size: int = 2048) -> DataFrame:
    """For each (query, attribute), the ``k`` nodes most similar to the query vector.

    ``queries``: ``query, embedding``. Identical query texts give identical results.
    """
    # The attribute list is small (one row per attribute); each query is repeated per attribute.
    attrs = [r["attribute"] for r in nodes.select("attribute").distinct().collect()]
    qn = queries.select("query", "embedding").distinct()
    q = qn.select(F.explode(F.array(*[F.lit(a) for a in attrs])).alias("attribute"), "query", "embedding")
    qb = q.withColumn("_qk", F.xxhash64("query"))
    ids = qb.select("attribute", "query", "_qk").distinct()
    as_nodes = qb.select("attribute", F.col("_qk").alias("value_id"), "embedding")
    pairs = block_pairs_between(as_nodes, nodes, ["attribute"], block_size).applyInPandas(
        topk_function(k, exclude_self=False), PAIR_SCHEMA
    )
    ranked = ranked(pairs, k).withColumnRenamed("value_id", "_qk")
    return ranked.join(ids, ["attribute", "_qk"]).select(
        "query", "attribute", "rank", F.col("neighbour_id").alias("value_id"), "similarity"
    )


def block_pairs_between(left: DataFrame, right: DataFrame, group_cols: Sequence[str], block_size: int):
    """Block pairs of query nodes and data nodes of the same group."""
    groups = list(group_cols)
    lb, rb = _with_blocks(left, groups, block_size), _with_blocks(right, groups, block_size)
    lnb = lb.groupBy(*groups).agg(F.max("_nb").alias("_lnb"))
    rnb = rb.groupBy(*groups).agg(F.max("_nb").alias("_rnb"))
    q = lb.join(rnb, groups).select(
        *groups, F.col("_blk").alias("_qb"), F.explode(F.sequence(F.lit(0), F.col("_rnb") - 1)).alias("_db"), "value_id", "embedding"
    )
    d = _data_side(
        rb.join(lnb, groups).select(
            *groups, F.explode(F.sequence(F.lit(0), F.col("_lnb") - 1)).alias("_qb"), F.col("_blk").alias("_db"), "value_id", "embedding"
        ),
        groups,
    )
    keys = [*groups, "_qb", "_db"]
    return q.groupBy(*keys).cogroup(d.groupBy(*[f"d_{c}" for c in keys]))
