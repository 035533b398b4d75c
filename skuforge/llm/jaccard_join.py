"""Link documents whose sets of word shingles are nearly equal, and name the groups they form.

Two sets are linked when their Jaccard similarity reaches a threshold. The search is exact:

1. Documents with equal sets form one class; from then on each class counts once.
2. All classes put their shingles in the same order, from rare to common. Two linked sets differ in
   so few shingles that they share one of their first ones, so only these are keys of the join.
3. Of the classes with a key, each is first compared with a pivot, and those in other groups after
   that with another. The pivot is the class that shares most keys with others: an original shares
   more with its copies than they do with each other. Candidates whose sizes or shingle parities
   rule out a link are dropped before any set is moved.
4. The overlaps of a pivot with its candidates are a product of its row and a block of the incidence
   matrix of documents by shingles. Each set is sent once for each block.
5. Classes that share a key but are in different groups after that are compared in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.llm.joins import sized
from skuforge.llm.textblocks import TextBlock, lower_table, mix, text_blocks, window_hashes
from skuforge.operators.components import connected_components
from skuforge.session import scratch_folder

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 90
PARITY_BITS = 512
# Hash buckets in which shingles are counted, and parts in which the counts are added up.
COUNTERS = 1 << 21
COUNTER_PARTS = 64
# Candidates that a pivot is compared with in one task.
BLOCK_SETS = 2_000
PIVOT_ROUNDS = 2
BLOCKS = "array<struct<a:long,share:long>>"

_LOWER = lower_table()


def shingle_sets(block: TextBlock, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text of a block the sorted hashes of its distinct shingles.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    block = TextBlock(block.first, block.last, _LOWER[block.data], block.offsets)
    words = block.words()
    hashes = block.hashes(words)
    shingles = window_hashes(hashes, size)
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - begin >= size:
            yield np.unique(shingles[begin : end - size + 1])
        else:
            yield window_hashes(hashes[begin:end], end - begin) if end > begin else hashes[:0]


def set_key(shingles: np.ndarray) -> int:
    """A key of a whole set: equal for equal sets, whatever the order of their texts."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def parity(shingles: np.ndarray) -> np.ndarray:
    """Which of ``PARITY_BITS`` hash buckets hold an odd number of shingles, as 64-bit words.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    odd = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """For each of ``COUNTERS`` hash buckets how many documents hold a shingle of it, as a level
    that rises by four whenever the count doubles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                for shingles in shingle_sets(block, words):
                    total[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)] += 1
        parts = total.astype(np.uint32).reshape(COUNTER_PARTS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNTER_PARTS), pa.int32()), pa.array([part.tobytes() for part in parts])], ["part", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        levels = [np.floor(4 * np.log2(counts + 1)).astype(np.uint8).tobytes() for counts in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    schema = "part int, {} binary"
    counted = docs.select("text").mapInArrow(count, schema.format("counts")).repartition("part")
    rows = sorted(counted.mapInArrow(add, schema.format("levels")).collect())
    return np.frombuffer(b"".join(row.levels for row in rows), np.uint8) if rows else np.zeros(COUNTERS, np.uint8)


def rarest(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, of which a set linked with it must have one."""
    shared = -(-len(shingles) * percent // 100)
    order = np.lexsort((shingles, levels[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]))
    return shingles[order[: len(shingles) - shared + 1]]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row a hash of its text, its number of shingles, a key of the whole set and its parity."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = list(shingle_sets(block, words))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        batch.column(2).slice(block.first, len(block)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(set_key, sets), pa.int64()),
                        pa.array([parity(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "set_key", "parity"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        sketch, f"doc_id {kind}, text_hash long, n_shingles long, set_key long, parity array<long>"
    )


def _of_classes(
    docs: DataFrame, classes: DataFrame, words: int, values: Callable[[np.ndarray], np.ndarray], weight: str = "1"
) -> DataFrame:
    """``set_key``, ``values`` of the shingles of each class, taken from its first document, and the
    list ``blocks`` given with the class.

    A class comes more than once if rows repeat both the id and the text of that document.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                keys, blocks = (batch.column(i).slice(block.first, len(block)) for i in (0, 2))
                # Texts may share a hash: only the one with the right key counts.
                found = [(i, s) for i, (key, s) in enumerate(zip(keys.to_pylist(), shingle_sets(block, words))) if set_key(s) == key]
                rows = pa.array([i for i, _ in found], pa.int64())
                own = pa.array([values(s).view(np.int64) for _, s in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([keys.take(rows), own, blocks.take(rows)], ["set_key", "values", "blocks"])

    first = sized(classes.select("first", "set_key", "blocks"), F.expr(weight))
    own = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    texts = docs.join(first, own == F.col("first")).select("set_key", "text", "blocks")
    return texts.mapInArrow(fill, f"set_key long, values array<long>, blocks {BLOCKS}")


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared shingles of each pivot and its candidates, which follow it in the input."""
    pivot, block, key = np.empty(0, np.int64), None, None
    # Sets may be long, so few are worked on at once.
    for batch in (batch.slice(first, 256) for batch in batches for first in range(0, len(batch), 256)):
        of, share, node, sets = (batch.column(name) for name in ("a", "share", "b", "shingles"))
        values, rows = sets.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy())))
        blocks = list(zip(of.to_pylist(), share.to_pylist()))
        heads = [i for i, own in enumerate(blocks) if own != (blocks[i - 1] if i else block)]
        counts = np.zeros(len(batch), np.int64)
        for begin, end in zip([0, *heads], [*heads, len(batch)]):
            if begin in heads:
                pivot = values[rows[begin] : rows[begin + 1]]
            if end > begin and len(pivot):
                part = values[rows[begin] : rows[end]]
                at = np.minimum(np.searchsorted(pivot, part), len(pivot) - 1)
                found = np.concatenate(([0], np.cumsum(pivot[at] == part)))
                counts[begin:end] = np.diff(found[rows[begin : end + 1] - rows[begin]])
        block = blocks[-1] if blocks else block
        yield pa.RecordBatch.from_arrays([of, node, pa.array(counts)], ["a", "b", "shared"])


def _possible(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes (``a``, ``b``) whose sizes and parities allow a link, with their sizes."""
    left, right = (known.toDF(side, f"{side}_size", f"{side}_parity") for side in ("a", "b"))
    differ = sum(
        F.bit_count(F.get("a_parity", F.lit(i)).bitwiseXOR(F.get("b_parity", F.lit(i))))
        for i in range(PARITY_BITS // 64)
    )
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .where(100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
        .where(differ * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent))
        .select("a", "b", "a_size", "b_size")
    )


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of the possible pairs that reach the threshold."""
    # A pivot of very many candidates is sent to several tasks with a share of them each.
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("shares"))
    own = pairs.join(blocks, "a").select("a", F.pmod(F.xxhash64("b"), "shares").alias("share"), "b")
    pivots = blocks.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.col("a").alias("b"))
    # Texts meet the list of blocks that need them, so each set moves once, straight to its blocks.
    lists = own.union(pivots).groupBy(F.col("b").alias("set_key")).agg(F.collect_list(F.struct("a", "share")).alias("blocks"))
    wanted = classes.select("set_key", "first").join(lists, "set_key")
    sets = _of_classes(docs, wanted, words, lambda shingles: np.sort(shingles.view(np.int64)), "size(blocks)")
    counted = (
        sets.select(F.inline("blocks"), F.col("set_key").alias("b"), F.col("values").alias("shingles"))
        .repartition("a", "share")
        .sortWithinPartitions("a", "share", F.col("a") != F.col("b"))
        .mapInArrow(_overlaps, "a long, b long, shared long")
    )
    union = F.col("a_size") + F.col("b_size") - F.col("shared")
    return counted.join(pairs, ["a", "b"]).where(100 * F.col("shared") >= percent * union).select("a", "b")


def _apart(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The members of keys whose classes are still in several groups, with the ``group`` of each."""
    if groups is None:
        return members.withColumn("group", F.col("set_key"))
    own = members.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "key", "set_key", "sharing", F.coalesce("component", "set_key").alias("group")
    )
    split = own.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return own.join(split.select("key"), "key").checkpoint()


def similar_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are linked when their sets of shingles of ``words`` words are similar to ``percent``.
    ``component_id`` is the smallest id that can be reached by links, the row's own included.
    Texts that are null or have no words are linked with nothing. Ids may repeat; a row without an
    id takes part in linking, and its group is named by the ids of the others.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    sketches = _sketches(texts, words).checkpoint()
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("n_shingles").alias("n_shingles"),
        F.min(F.struct("doc_id", "text_hash")).alias("first"),
    )
    known = filled.groupBy("set_key").agg(F.min("n_shingles").alias("size"), F.any_value("parity").alias("parity"))
    levels = spark.sparkContext.broadcast(shingle_counts(texts, words))
    path = scratch_folder(spark, "rare-shingles")
    classes = classes.withColumn("blocks", F.lit(None).cast(BLOCKS))
    _of_classes(texts, classes, words, lambda shingles: rarest(shingles, levels.value, percent)).write.parquet(path)
    keys = spark.read.parquet(path).select("set_key", F.explode("values").alias("key"))
    holders = F.count("*").alias("holders")
    several = keys.groupBy("key").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), holders).where("low != high")
    shared = keys.join(several.select("key", "holders"), "key").checkpoint()
    sharing = shared.groupBy("set_key").agg(F.sum("holders").alias("sharing"))
    members = shared.drop("holders").join(sharing, "set_key").select("key", "set_key", "sharing").checkpoint()

    none = "a long, b long"
    links, compared, groups = spark.createDataFrame([], none), spark.createDataFrame([], none), None
    for number in range(PIVOT_ROUNDS + 1):
        apart = _apart(members, groups)
        if number < PIVOT_ROUNDS:
            # A class that was a pivot before has its turn last.
            used = compared.select(F.col("a").alias("set_key")).distinct().withColumn("used", F.lit(True))
            apart = apart.join(used, "set_key", "left") if number else apart.withColumn("used", F.lit(None).cast("boolean"))
            order = F.struct(F.col("used").isNull(), "sharing", "set_key")
            pivots = apart.groupBy("key").agg(F.max_by(F.struct("set_key", "group"), order).alias("pivot"))
            pairs = apart.join(pivots, "key").where("group != pivot.group").select(F.col("pivot.set_key").alias("a"), F.col("set_key").alias("b"))
        else:
            left, right = (apart.select("key", F.col("set_key").alias(side), F.col("group").alias(f"{side}_group")) for side in ("a", "b"))
            pairs = left.join(right, "key").where("a < b and a_group != b_group").select("a", "b")
        pairs = pairs.distinct()
        if number:
            pairs = pairs.join(compared.union(compared.select("b", "a")), ["a", "b"], "left_anti")
        possible = _possible(pairs, known, percent).checkpoint()
        if not possible.limit(1).count():
            continue
        links = links.union(_linked(possible, classes, texts, percent, words)).checkpoint()
        compared = compared.union(possible.select("a", "b"))
        groups = connected_components(links)
    groups = groups if groups is not None else spark.createDataFrame([], "node long, component long")

    grouped = classes.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "doc_id", F.coalesce("component", "set_key").alias("group")
    )
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "group").select("set_key", "component_id")
    return sketches.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
