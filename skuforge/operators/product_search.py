"""Find the products whose attribute values together are closest in meaning to a text.

A query is first compared with every dictionary value, which are few. Products then only look up
the similarities of their own values, so no table of products by queries arises: every task keeps
the best products of each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuforge.config import ATTRIBUTES, EMBEDDING_DIM
from skuforge.functions.vectors import has_length

# Similarities sent to the tasks in one pass (8 bytes each); more queries take further passes.
PASS_SIMILARITIES = 8_000_000


def usable_vectors(table: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Rows whose ``embedding`` has the right length and is not all zero."""
    return table.where(has_length("embedding", dim) & F.exists("embedding", lambda x: x != 0))


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack([np.asarray(v, np.float64) for v in vectors])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _similarities(queries: DataFrame, values: pd.DataFrame) -> tuple[list[int], np.ndarray]:
    """Cosine of each distinct query vector and each value; equal vectors give equal numbers."""
    rows = queries.toPandas()
    if rows.empty or values.empty:
        return rows["vector_id"].tolist(), np.zeros((len(rows), len(values)))
    unit, known = _unit(rows["embedding"]), _unit(values["embedding"])
    # Row by row: a matrix product may round equal rows differently.
    return rows["vector_id"].tolist(), np.stack([(known * query).sum(axis=1) for query in unit])


def _places(attribute: str) -> Column:
    """Where the vectors of a product's values of one attribute stand."""
    own = F.filter("held", lambda value: value["attribute"] == attribute)
    return F.transform(own, lambda value: value["place"]).alias(attribute)


def search_products(linked: DataFrame, dictionary: DataFrame, queries: DataFrame, k: int = 10, dim: int = EMBEDDING_DIM) -> DataFrame:
    """The ``k`` best products of each query: ``query_id, rank, product_key, score``.

    ``linked`` has one row per product and value (``product_key, attribute, value``), with nulls for
    a product without values. A product scores, for each attribute, the highest cosine of the query with one of its
    values; attributes without a vector, or with a negative cosine, add nothing. Ties are broken by
    key. ``dictionary``: ``attribute, value_id, value, embedding``; ``queries``: ``query_id, embedding``.
    """
    spark = linked.sparkSession
    named = usable_vectors(dictionary, dim).groupBy("attribute", "value").agg(F.min_by("embedding", "value_id").alias("embedding"))
    values = named.toPandas()
    places = spark.createDataFrame(
        [(a, v, i) for i, (a, v) in enumerate(zip(values["attribute"], values["value"]))], "attribute string, value string, place int"
    )
    usable = usable_vectors(queries, dim).select("query_id", "embedding", F.to_json(F.struct("embedding")).alias("text"))
    distinct = usable.groupBy("text").agg(F.min("query_id").alias("vector_id"), F.first("embedding").alias("embedding")).checkpoint()

    held = (
        linked.join(places, ["attribute", "value"], "left")
        .groupBy("product_key")
        .agg(F.collect_set(F.when(F.col("place").isNotNull(), F.struct("attribute", "place"))).alias("held"))
        .select("product_key", *map(_places, ATTRIBUTES))
    )
    passes = -(-distinct.count() * max(len(values), 1) // PASS_SIMILARITIES) or 1
    best = None
    for number in range(passes):
        own = distinct.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        ids, table = _similarities(own, values)
        found = held.mapInPandas(_best_of_task(spark, ids, table, k), "vector_id long, product_key string, score double")
        best = found if best is None else best.unionByName(found)
    in_order = Window.partitionBy("vector_id").orderBy(F.desc("score"), "product_key")
    ranked = best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    return (
        usable.select("query_id", "text")
        .join(distinct.select("text", "vector_id"), "text")
        .join(ranked, "vector_id")
        .select("query_id", "rank", "product_key", "score")
    )


def _best_of_task(spark, ids: list[int], table: np.ndarray, k: int):
    """A function that scores the products of a task for all queries and keeps the best ones."""
    # A last column of zeros stands for missing values, and negative cosines count as zero.
    shared = spark.sparkContext.broadcast(np.concatenate((np.maximum(table, 0), np.zeros((len(table), 1))), axis=1))

    def scores(products: pd.DataFrame, similarity: np.ndarray) -> np.ndarray:
        total = np.zeros((len(products), len(similarity)))
        for a in ATTRIBUTES:
            lists = products[a].tolist()
            counts = np.array([len(own) for own in lists])
            for place in range(counts.max(initial=0)):
                at = np.array([own[place] if place < len(own) else -1 for own in lists])
                highest = similarity[:, at].T if place == 0 else np.maximum(highest, similarity[:, at].T)
            if counts.max(initial=0):
                total += highest
        return total

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = pd.DataFrame({"vector_id": [], "product_key": [], "score": []})
        for batch in batches:
            for first in range(0, len(batch) if ids else 0, 1024):
                part = batch.iloc[first : first + 1024]
                total = scores(part, shared.value)
                keys, found = part["product_key"].to_numpy(), [top]
                for i, name in enumerate(ids):
                    limit = np.partition(total[:, i], -k)[-k] if len(part) > k else -1.0
                    kept = total[:, i] >= limit
                    found.append(pd.DataFrame({"vector_id": name, "product_key": keys[kept], "score": total[kept, i]}))
                top = pd.concat(found).sort_values(["vector_id", "score", "product_key"], ascending=[True, False, True])
                top = top.groupby("vector_id").head(k)
        yield top.astype({"vector_id": "int64", "product_key": "object", "score": "float64"})

    return run
