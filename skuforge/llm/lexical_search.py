"""Rank all documents for each query text by the words they share.

Scores are whole numbers in the manner of BM25: rare words weigh more, repeats count ever less, and
long documents need more of them. Steps:

1. One pass over the texts keeps, per document, its length and how often it has each query word.
2. From that index Spark counts how many documents hold each word, which fixes the weights.
3. Tasks read the index in blocks. For each word a block has an impact list, its documents from the
   highest contribution down. The Best Position Algorithm reads the lists of a query side by side
   and looks up each document found in all the other lists. Each list remembers up to where all its
   entries have been seen, by reading or by lookup. No unseen document can score more than the sum
   of the contributions at these best positions; once that is below the k-th score, reading stops.
4. The best of all tasks are merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skuforge.llm.textblocks import TextBlock, byte_table, lower_table, text_blocks
from skuforge.session import scratch_folder

BEST = 10
LENGTH_PERCENT = 90
# Postings held by a task at once, and query words searched for in one pass.
BLOCK_POSTINGS = 2_000_000
BATCH_WORDS = 1_000_000

_LOWER = lower_table()
_TERM = byte_table(*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100))


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a block, in order, and for each text the range of its terms."""
    block = TextBlock(block.first, block.last, _LOWER[block.data], block.offsets)
    words = block.words(_TERM)
    return block.hashes(words).view(np.int64), words.bounds


def query_terms(queries: DataFrame, key: str = "item_id") -> DataFrame:
    """The distinct terms of each query (``key``, ``term``); texts that share an id are one query."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                terms, bounds = _terms(block)
                own = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), own], [key, "terms"])

    kind = queries.schema[key].dataType.simpleString()
    cut_terms = queries.select(key, "text").mapInArrow(cut, f"{key} {kind}, terms array<long>")
    return cut_terms.select(key, F.explode("terms").alias("term")).distinct()


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and how often it has each term of a sorted vocabulary.

    ``terms`` are places in the vocabulary. A null text has no terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                terms, bounds = _terms(block)
                place = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
                found = np.flatnonzero(known[place] == terms) if len(known) else np.empty(0, np.int64)
                text = np.searchsorted(bounds, found, "right") - 1
                pairs, times = np.unique(text * len(known) + place[found], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(block) + 1) * len(known)), pa.int32())
                own = pairs % max(len(known), 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(own, pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                    ],
                    ["doc_id", "length", "terms", "times"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, length long, terms array<int>, times array<int>"
    )


@dataclass
class ImpactLists:
    """For each term of a block, its documents from the highest contribution down."""

    begins: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    width: int

    @classmethod
    def of(cls, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_terms: int) -> ImpactLists:
        order = np.lexsort((documents, -impacts, terms))
        terms, documents, impacts = terms[order], documents[order], impacts[order]
        begins = np.searchsorted(terms, np.arange(n_terms + 1))
        width = int(documents.max()) + 1 if len(documents) else 1
        keys = terms * width + documents
        places = np.argsort(keys)
        return cls(begins, documents, impacts, keys[places], places, width)

    def look_up(self, term: int, documents: np.ndarray) -> np.ndarray:
        """Where each document stands in the list of a term; those it lacks are left out as -1."""
        key = term * self.width + documents
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.places[at], -1)


def best_positions(lists: ImpactLists, terms: np.ndarray, most: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a block that can be among the ``most`` best of a query, with their scores.

    ``known`` is a score that ``most`` documents outside the block reach (0: none do). Reading stops
    when the bound lies strictly below the k-th score, so ties are all found.
    """
    terms = terms[lists.begins[terms + 1] > lists.begins[terms]]
    begins, ends = lists.begins[terms], lists.begins[terms + 1]
    seen = [np.zeros(end - begin, bool) for begin, end in zip(begins, ends)]
    best = np.zeros(len(terms), np.int64)
    scores = np.zeros(lists.width, np.int64)
    found = np.empty(0, np.int64)
    depth, step = 0, max(most, 16)
    while True:
        read = [lists.documents[begin + depth : min(begin + depth + step, end)] for begin, end in zip(begins, ends)]
        new = np.unique(np.concatenate(read)) if read else found
        new = new[scores[new] == 0]
        for i, term in enumerate(terms):
            seen[i][depth : depth + step] = True
            place = lists.look_up(term, new)
            hit = place >= 0
            scores[new[hit]] += lists.impacts[place[hit]]
            seen[i][place[hit] - begins[i]] = True
            rest = seen[i][best[i] :]
            best[i] += len(rest) if rest.all() else np.argmin(rest)
        found = np.concatenate((found, new))
        depth, step = depth + step, step * 2
        reached = scores[found]
        kth = int(np.partition(reached, -most)[-most]) if len(found) >= most else 0
        # Nothing after a best position contributes more than the entry there.
        open_lists = begins + best < ends
        bound = int(lists.impacts[(begins + best - 1)[open_lists]].sum())
        if not open_lists.any() or bound < max(kth, known):
            return found, reached


def _rank_key(entry: tuple) -> tuple:
    """Highest score first, then the smallest id; a missing id comes last."""
    score, name = entry
    return -score, name is None, name if name is not None else 0


def _search(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, filled: int, total: int, most: int) -> DataFrame:
    """The ``most`` best documents of each query (``query``: its number) in each task of the index."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, postings = [], 0
        for batch in batches:
            for first in range(0, len(batch), 1024):
                held.append(batch.slice(first, 1024))
                postings += len(held[-1].column(2).flatten())
                if postings >= BLOCK_POSTINGS:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, postings = [], 0
        if postings:
            yield pa.Table.from_batches(held).combine_chunks()

    def impact_lists(block: pa.Table, weight: np.ndarray) -> ImpactLists:
        _, length, terms, times = (column.chunk(0) for column in block.columns)
        row = np.repeat(np.arange(len(block)), terms.value_lengths().to_numpy())
        term, tf = (column.flatten().to_numpy().astype(np.int64) for column in (terms, times))
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length.to_numpy() * filled // total
        impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[row]))
        useful = impact > 0
        return ImpactLists.of(term[useful], row[useful], impact[useful], len(weight))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        top: list[list[tuple]] = [[] for _ in wanted]
        for block in blocks(batches):
            lists, ids = impact_lists(block, weight), block.column(0)
            for i, terms in enumerate(wanted):
                known = top[i][-1][0] if len(top[i]) == most else 0
                found, scores = best_positions(lists, terms, most, known)
                if len(found) > most:
                    high = scores >= np.partition(scores, -most)[-most]
                    found, scores = found[high], scores[high]
                top[i] += zip(scores.tolist(), ids.take(pa.array(found)).to_pylist())
                top[i] = sorted(top[i], key=_rank_key)[:most]
        if any(top):
            query = np.repeat(np.arange(len(top)), [len(own) for own in top])
            score, name = zip(*(entry for own in top for entry in own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(name, ids.type), pa.array(score, pa.int64())], ["query", "doc_id", "score"]
            )

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(rank, f"query long, doc_id {kind}, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = BEST, key: str = "item_id") -> DataFrame:
    """The ``most`` best documents of each query: ``key``, ``rank`` (from 1), ``doc_id``, ``score``.

    Equal scores rank by ascending id, a missing id last. Only scores above 0 count, so a query
    without words, or whose words no document has, gets no row. Every row of ``docs`` is a document
    of its own, also where ids or texts repeat. Queries are searched for in batches of about
    ``BATCH_WORDS`` words, which bounds what every task holds of them.
    """
    spark = docs.sparkSession
    terms = query_terms(queries, key).checkpoint()
    batches = -(-terms.count() // BATCH_WORDS) or 1
    in_order = Window.partitionBy(key).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = []
    for number in range(batches):
        own = terms.where(F.pmod(F.xxhash64(key), F.lit(batches)) == number)
        pairs = own.groupBy(key).agg(F.array_sort(F.collect_list("term")).alias("terms")).collect()
        vocabulary = np.unique(np.array([term for row in pairs for term in row.terms], np.int64))
        path = scratch_folder(spark, "index")
        index_documents(docs, vocabulary).write.parquet(path)
        index = spark.read.parquet(path)
        filled, total = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
        lists = [np.searchsorted(vocabulary, row.terms) for row in pairs]
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(pairs)], f"query long, {key} {queries.schema[key].dataType.simpleString()}")
        found.append(_search(index, lists, weights, filled, total, most).join(F.broadcast(names), "query"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(in_order))
    return ranked.where(F.col("rank") <= most).select(key, "rank", "doc_id", "score")
