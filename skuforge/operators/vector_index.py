"""Approximate nearest neighbours through an index of cells around learned centroids.

Every node lies in the cell of its closest centroid. It is first compared with its own cell, which
tells how similar its k-th neighbour is at least. Another cell is searched only where one of its
members could beat that, judged by how close node and members are to its centroid. The method is
the same at every size: a small attribute is one cell. Where vectors form groups, most cells are
ruled out; vectors without any structure rule out none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.operators import similarity as S

CELL_NODES = 512
# Centroids per attribute at most, and nodes that each is learned from: they fit on one machine.
MOST_CELLS = 4096
SAMPLE_PER_CELL = 16
ITERATIONS = 8
# How far node and member may lean to the same side of a centroid: 1 would rule out no neighbour.
LEANING = 0.7

ASSIGNED = "attribute string, value_id bigint, embedding array<float>, cell int, closeness double"


def _centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means; a centroid that loses all its members stays where it was."""
    unit = S.unit_rows(vectors)
    centres = unit[np.random.default_rng(0).permutation(len(unit))[:count]]
    for _ in range(ITERATIONS if count > 1 else 1):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres = np.where(filled[:, None], S.unit_rows(sums), centres)
    return centres


def learn_cells(nodes: DataFrame, cell_nodes: int = CELL_NODES) -> dict[str, np.ndarray]:
    """Centroids for each attribute, learned from up to ``SAMPLE_PER_CELL`` nodes per cell."""
    counts = {r["attribute"]: r["count"] for r in nodes.groupBy("attribute").count().collect()}
    cells = {a: min(-(-n // cell_nodes), MOST_CELLS) for a, n in counts.items()}
    centres = {}
    for a, count in cells.items():
        share = min(1.0, SAMPLE_PER_CELL * max(count, 4) / counts[a])
        chosen = F.pmod(F.xxhash64("value_id", F.lit("cells")), F.lit(1_000_000)) < share * 1_000_000
        sample = nodes.where((F.col("attribute") == a) & chosen).select("embedding").toPandas()
        if sample.empty:
            sample = nodes.where(F.col("attribute") == a).select("embedding").limit(1).toPandas()
        centres[a] = _centroids(S.vector_matrix(sample, "embedding"), min(count, len(sample)))
    return centres


def approx_nearest_neighbours(nodes: DataFrame, k: int = 5, cell_nodes: int = CELL_NODES, block_size: int = 2048) -> DataFrame:
    """About the ``k`` most similar other nodes of the same attribute, with exact similarities.

    Same columns as ``similarity.nearest_neighbours``: ``attribute, value_id, rank, neighbour_id,
    similarity``.
    """
    shared = nodes.sparkSession.sparkContext.broadcast(learn_cells(nodes, cell_nodes))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, own in batch.groupby("attribute"):
                close = S.unit_rows(S.vector_matrix(own, "embedding")) @ shared.value[a].T
                yield own.assign(cell=close.argmax(axis=1).astype(np.int32), closeness=close.max(axis=1))

    assigned = nodes.select("attribute", "value_id", "embedding").mapInPandas(assign, ASSIGNED).checkpoint()
    at_home = S.block_pairs(assigned, ["attribute", "cell"], block_size).applyInPandas(S.topk_function(k), S.PAIR_SCHEMA).checkpoint()
    reached = S.ranked(at_home, k).groupBy("attribute", "value_id").agg(F.when(F.count("*") == k, F.min("similarity")).alias("reached"))

    # One row per cell, so at most MOST_CELLS for an attribute.
    extents: dict[str, dict[int, tuple]] = {}
    for r in assigned.groupBy("attribute", "cell").agg(F.min("closeness").alias("low"), F.max("closeness").alias("high")).collect():
        extents.setdefault(r["attribute"], {})[r["cell"]] = (r["low"], r["high"])

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, own in batch.groupby("attribute"):
                cells = sorted(extents[a])
                low, high = np.array([extents[a][c] for c in cells]).T
                close = np.clip(S.unit_rows(S.vector_matrix(own, "embedding")) @ shared.value[a][cells].T, -1, 1)
                # The member that could come closest is as close to the centroid as the node leans away.
                best = np.clip(close / np.hypot(close, LEANING * np.sqrt(1 - close**2) + 1e-12), low, high)
                bound = close * best + LEANING * np.sqrt((1 - close**2) * np.clip(1 - best**2, 0, 1))
                other = own["cell"].to_numpy()[:, None] != np.array(cells)
                row, column = np.nonzero(other & ~(bound < own["reached"].to_numpy(np.float64)[:, None]))
                yield own.iloc[row].assign(cell=np.array(cells, np.int32)[column])[["attribute", "value_id", "embedding", "cell"]]

    asking = assigned.join(reached, ["attribute", "value_id"], "left").mapInPandas(choose, ASSIGNED.rsplit(",", 1)[0])
    elsewhere = S.block_pairs_between(asking, assigned, ["attribute", "cell"], block_size).applyInPandas(S.topk_function(k), S.PAIR_SCHEMA)
    return S.ranked(at_home.unionByName(elsewhere), k)
