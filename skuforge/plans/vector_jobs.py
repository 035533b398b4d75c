"""Similarity jobs over the earlier run's dictionary vectors.

Each job takes ``(spark, folder)`` with ``folder`` holding ``attribute_dictionary``; searching for
products also reads ``catalogue_rows`` and ``search_queries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import ATTRIBUTES, EMBEDDING_DIM, KEY
from skuforge.functions.text import is_link_value, strip_ws
from skuforge.operators import similarity as S
from skuforge.operators.consolidate import build_products
from skuforge.operators.embed import embed_values, encoder_folder, known_vectors
from skuforge.operators.link import bridge_tokens, detect_cardinality, fk_values, link_rows, split_cardinality
from skuforge.operators.product_search import search_products
from skuforge.operators.vector_index import approx_nearest_neighbours
from skuforge.plans.catalogue_jobs import nulled_catalogue
from skuforge.sources.tables import attribute_dictionary, read_table


def value_nearest_neighbours_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each value with a vector, the ``k`` most similar values of its attribute."""
    return S.nearest_neighbours(S.vector_nodes(attribute_dictionary(spark, folder)), k)


def approx_nearest_values_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Approximate nearest values by an index of cells around learned centroids, exact similarities."""
    return approx_nearest_neighbours(S.vector_nodes(attribute_dictionary(spark, folder)), k)


def value_synonym_groups_job(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Groups of near-synonym values: similar vectors or equal folded text, through chains."""
    return S.synonym_groups(attribute_dictionary(spark, folder), threshold)


def value_search(spark: SparkSession, folder: str, texts: list[str], k: int = 10) -> DataFrame:
    """The ``k`` values per attribute closest in meaning to each query text.

    Query texts are encoded like dictionary values (texts already in the dictionary reuse their
    stored vector); a text without a vector returns nothing.
    """
    d = attribute_dictionary(spark, folder)
    q = spark.createDataFrame([(t,) for t in texts], "value string")
    vecs = embed_values(q, known_vectors(d, EMBEDDING_DIM), encoder_folder(spark))
    queries = vecs.where("embedding is not null").withColumnRenamed("value", "query")
    return S.search_by_vectors(S.vector_nodes(d), queries, k)


def product_search_by_text_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products that come closest to each stored search text, by the vectors of their values."""
    products = build_products(nulled_catalogue(spark, folder)).checkpoint()
    single, multi = split_cardinality(detect_cardinality(products, ATTRIBUTES))
    names = ["key", "attribute", "value"]
    values = fk_values(link_rows(products, single)).select(*names).union(bridge_tokens(link_rows(products, multi)).select(*names))
    keys = products.select(F.col(KEY).alias("key")).where(is_link_value(strip_ws(KEY))).distinct()
    linked = keys.join(values.distinct(), "key", "left").withColumnRenamed("key", "product_key")
    return search_products(linked, attribute_dictionary(spark, folder), read_table(spark, folder, "search_queries"), k)


_NODES = f"SELECT attribute, value_id, list_transform(embedding, lambda x: x::DOUBLE) AS e FROM attribute_dictionary WHERE embedding IS NOT NULL AND len(embedding) = {EMBEDDING_DIM}"

NEAREST_NEIGHBOURS_SQL = f"""
WITH n AS ({_NODES}),
p AS (
  SELECT a.attribute, a.value_id, b.value_id AS neighbour_id,
    list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS similarity
  FROM n a JOIN n b ON a.attribute = b.attribute AND a.value_id <> b.value_id
)
SELECT attribute, value_id, rank, neighbour_id, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY attribute, value_id ORDER BY similarity DESC, neighbour_id) AS INTEGER) AS rank FROM p
) WHERE rank <= 5
"""
