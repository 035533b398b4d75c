"""Remove every passage of ``LENGTH`` bytes or more that occurs more than once in the corpus.

Suffixes that begin alike are sorted into buckets, and buckets are refined until they are ``LENGTH``
bytes deep. To do so without moving all suffixes of a corpus:

1. Each string of ``LENGTH`` bytes belongs to the initial bucket of one of its q-grams, the one with
   the smallest hash. Neighbouring strings mostly share it; together they are a run. Equal strings
   always fall into the same bucket, at the same distance from the q-gram.
2. Spark counts equal runs. All strings of a run that occurs twice recur.
3. Only buckets that hold different runs are left. Of each of their runs, one copy of its bytes goes
   to the task of the bucket. There, suffixes are sorted by their own bucket and that of the suffix
   ``depth`` bytes later. The new buckets are twice as deep, and the next step reuses them.
4. Very large buckets are dealt over several tasks. Strings that do not recur in one of them are
   compared by their hash over all. Neighbouring strings have a core in common, so only those are
   looked at one by one whose core recurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.llm.joins import join_common, range_lists, sized
from skuforge.llm.textblocks import TextBlock, least_over, mix, text_blocks
from skuforge.session import scratch_folder

LENGTH = 400
GRAM = 50
# Bytes of short texts looked at in one go; texts above the second size are cut into pieces.
BLOCK_BYTES = 1 << 18
PIECE_BYTES = 1 << 20
# Different runs of one bucket that a task compares at once.
SHARD_RUNS = 1_000
# Neighbouring strings that are told of together.
NEIGHBOURS = 16

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 21) - 1)
_BYTE = mix(np.arange(256, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(count: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(count, base, np.uint64))), dtype=np.uint64)


STRINGS = pa.list_(pa.struct([("start", pa.int64()), ("name", pa.int64()), ("recurs", pa.bool_())]))


class SubstringHashes:
    """Hashes of any substrings of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(len(data), PIECE_BYTES).bit_length()
        self.inverse = _powers(size, pow(_BASE, -1, 1 << 64))
        sums = np.cumsum(_BYTE[data] * _powers(size, _BASE)[: len(data)], dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), sums))

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[begins]) * self.inverse[begins])


def _pieces(block: TextBlock) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A block as it is, or a long text in pieces that share ``LENGTH - 1`` bytes with the next."""
    if len(block.data) <= PIECE_BYTES:
        yield 0, block.data, block.offsets
        return
    for begin in range(0, len(block.data) - LENGTH + 1, PIECE_BYTES - LENGTH + 1):
        data = block.data[begin : begin + PIECE_BYTES]
        yield begin, data, np.array([0, len(data)])


def bucket_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of strings that share a q-gram bucket: text, first and last start, bucket and name.

    Equal runs have equal names. Where a text repeats itself with a short period, equal runs follow
    each other; they are given as one, with the ``unit`` of starts after which it repeats.
    """
    starts = np.arange(len(data))
    starts = starts[starts + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))]
    if not len(starts):
        return {name: np.empty(0, np.int64) for name in ("text", "first", "last", "unit", "bucket", "name")}
    hashes, grams = SubstringHashes(data), np.arange(len(data) - GRAM + 1)
    grams = hashes.of(grams, grams + GRAM)
    # The place in the low bits makes the first of equal hashes the smallest.
    ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    place = (least_over(ranked, LENGTH - GRAM + 1)[starts] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(starts)) - 1
    unit, bucket = last - first + 1, grams[place[first]]
    first, last = starts[first], starts[last]
    name = hashes.of(first, last + LENGTH) + unit.astype(np.uint64)
    text = np.searchsorted(offsets, first, "right") - 1
    new = np.append(True, (name[1:] != name[:-1]) | (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1]))
    new = np.flatnonzero(new)
    last = last[np.append(new[1:], len(first)) - 1]
    runs = {"text": text[new], "first": first[new], "last": last, "unit": unit[new]}
    runs["first"], runs["last"] = (runs[side] - offsets[runs["text"]] for side in ("first", "last"))
    return {**runs, "bucket": bucket[new].view(np.int64), "name": name[new].view(np.int64)}


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text as a list."""
    fields = ["bucket", "name", "first", "last", "unit"]
    for batch in batches:
        for block in text_blocks(batch.column(1), BLOCK_BYTES):
            pieces = []
            for begin, data, offsets in _pieces(block):
                runs = bucket_runs(data, offsets)
                pieces.append({**runs, "first": runs["first"] + begin, "last": runs["last"] + begin})
            runs = {name: np.concatenate([piece[name] for piece in pieces]) for name in pieces[0]}
            ends = np.searchsorted(runs["text"], np.arange(len(block) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([runs[f] for f in fields], fields))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), lists], ["key", "runs"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs asked for in each text."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            asked = batch.column(2).slice(block.first, len(block))
            data, runs = block.data.tobytes(), asked.flatten()
            begins = np.repeat(block.offsets[:-1], asked.value_lengths().to_numpy()) + runs.field("first").to_numpy()
            ends = begins + runs.field("unit").to_numpy() - 1 + LENGTH
            keys = batch.column(0).slice(block.first, len(block)).take(pc.list_parent_indices(asked))
            cut = pa.array([data[a:b] for a, b in zip(begins, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [keys, *(runs.field(name) for name in ("first", "bucket", "share", "shares")), cut],
                ["key", "first", "bucket", "share", "shares", "bytes"],
            )


def recurring_strings(data: np.ndarray, offsets: np.ndarray, hashes: SubstringHashes) -> tuple[np.ndarray, np.ndarray]:
    """Where in the texts a string of ``LENGTH`` bytes starts, and the size of its final bucket."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.arange(len(data))
    at = at[at + GRAM <= ends]
    bucket = np.full(len(data), -1)
    _, bucket[at], sizes = np.unique(hashes.of(at, at + GRAM), return_inverse=True, return_counts=True)
    single, depth, used = [], GRAM, len(sizes)
    sizes = sizes[bucket[at]]
    while depth < LENGTH:
        single.append(at[sizes == 1])
        at = at[(sizes > 1) & (at + 2 * depth <= ends[at])]
        # Suffixes alone in their bucket keep it; identifiers of refined buckets are all new.
        pairs = bucket[at] * (used + len(data)) + bucket[at + depth]
        _, refined, sizes = np.unique(pairs, return_inverse=True, return_counts=True)
        bucket[at], used, depth = used + refined, used + len(sizes), 2 * depth
        sizes = sizes[refined]
    alone = np.concatenate(single)
    alone = alone[alone + LENGTH <= ends[alone]]
    return np.concatenate((at, alone)), np.concatenate((sizes, np.ones(len(alone), np.int64)))


def _stretches(starts: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of consecutive starts of one row begin and end, as places in ``starts``."""
    begin = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(row) != 0))[: len(starts)])
    return begin, np.append(begin[1:], len(starts))[: len(begin)] - 1


def _refined(rows: list[dict]) -> pa.RecordBatch:
    """Recurring stretches of the given runs, and the strings of runs whose bucket has more shares."""
    offsets = np.concatenate(([0], np.cumsum([len(row["bytes"]) for row in rows])))
    data = np.frombuffer(b"".join(row["bytes"] for row in rows), np.uint8)
    hashes = SubstringHashes(data)
    at, sizes = recurring_strings(data, offsets, hashes)
    order = np.argsort(at)
    at, recurs = at[order], sizes[order] > 1
    row = np.searchsorted(offsets, at, "right") - 1
    start = at - offsets[row] + np.array([r["first"] for r in rows])[row]

    begin, end = (np.flatnonzero(recurs)[side] for side in _stretches(start[recurs], row[recurs]))
    key_of, first, last = (np.array([r["key"] for r in rows])[row[begin]], start[begin], start[end])
    told = _told(rows, row, at, recurs, start, hashes)
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays([pa.array(key_of, pa.int64()), told.field("key")]),
            pa.array([*first, *[None] * len(told)], pa.int64()),
            pa.array([*last, *[None] * len(told)], pa.int64()),
            pa.concat_arrays([pa.nulls(len(begin), pa.int64()), told.field("core")]),
            pa.concat_arrays([pa.nulls(len(begin), STRINGS), told.field("strings")]),
        ],
        ["key", "first", "last", "core", "strings"],
    )


def _told(
    rows: list[dict], row: np.ndarray, at: np.ndarray, recurs: np.ndarray, start: np.ndarray, hashes: SubstringHashes
) -> pa.StructArray:
    """The strings of runs whose bucket has more shares, each once for a share, by their core.

    Neighbours are grouped by their distance from the q-gram of the bucket, which is the same for
    equal strings. The core is what all strings at such distances cover.
    """
    shares = [(r["bucket"], r["share"]) for r in rows]
    number = np.cumsum([a != b for a, b in zip(shares, [None, *shares])])
    told = np.flatnonzero(np.array([r["shares"] > 1 for r in rows])[row])
    names = hashes.of(at[told], at[told] + LENGTH).view(np.int64)
    _, once = np.unique(np.stack((number[row[told]], names)), axis=1, return_index=True)
    once.sort()
    told, names = told[once], names[once]

    begins = np.cumsum([0, *(len(r["bytes"]) for r in rows)])
    place = np.zeros(len(rows), np.int64)
    for i in np.unique(row[told]):
        grams = np.arange(begins[i], begins[i + 1] - GRAM + 1)
        place[i] = grams[np.argmax(hashes.of(grams, grams + GRAM).view(np.int64) == rows[i]["bucket"])]
    group = (place[row[told]] - at[told]) // NEIGHBOURS
    first = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (np.diff(row[told]) != 0))[: len(told)])
    inner = place[row[told[first]]] - group[first] * NEIGHBOURS
    cores = hashes.of(inner, inner - NEIGHBOURS + 1 + LENGTH).view(np.int64)
    strings = pa.StructArray.from_arrays([pa.array(start[told]), pa.array(names), pa.array(recurs[told])], fields=list(STRINGS.value_type))
    lists = pa.ListArray.from_arrays(pa.array([*first, len(told)], pa.int32()), strings)
    keys = pa.array([rows[i]["key"] for i in row[told[first]]], pa.int64())
    return pa.StructArray.from_arrays([keys, pa.array(cores), lists.cast(STRINGS)], ["key", "core", "strings"])


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Refine runs that come sorted by bucket and share, in shards that cut no share."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if len(held) >= SHARD_RUNS and (row["bucket"], row["share"]) != (held[-1]["bucket"], held[-1]["share"]):
                yield _refined(held)
                held = []
            held.append(row)
    if held:
        yield _refined(held)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts, as bytes, without the strings that start in the given ranges."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            ids, ranges = (batch.column(i).slice(block.first, len(block)) for i in (0, 2))
            data, kept, spans = block.data.tobytes(), [], []
            for begin, end, gone in zip(block.offsets[:-1], block.offsets[1:], ranges.to_pylist()):
                left, place, count = [], 0, 0
                for span in gone or ():
                    if not count or span["first"] > place:
                        left.append(data[begin + place : begin + span["first"]])
                        count += 1
                    place = span["last"] + LENGTH
                kept.append(b"".join([*left, data[begin + place : end]]))
                spans.append(count)
            sizes = np.diff(block.offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(sizes, pa.int64()),
                    pa.array(sizes - np.array([len(text) for text in kept]), pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_recurring_strings(docs: DataFrame, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the bytes of the UTF-8 text that lie in no string of ``LENGTH`` bytes that also
    starts elsewhere, in the same text or another; ``n_spans`` counts the stretches removed. A null
    text is empty. Rows may share an id or a text: every row is a document of its own. A bucket of
    more than ``shard_runs`` different runs is dealt over several tasks.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    path = scratch_folder(spark, "runs")
    run = "struct<bucket:long,name:long,first:long,last:long,unit:long>"
    texts.select("key", "text").mapInArrow(_runs, f"key long, runs array<{run}>").write.parquet(path)
    runs = spark.read.parquet(path).select("key", F.inline("runs"))

    times = F.when(F.col("last") - F.col("first") >= F.col("unit"), 2).otherwise(1)
    names = runs.groupBy("bucket", "name").agg(
        F.sum(times).alias("n"), F.count("*").alias("rows"), F.min(F.struct("key", "first", "unit")).alias("place")
    )
    open_buckets = names.groupBy("bucket").agg(F.count("*").alias("names"), F.min("n").alias("least"))
    open_buckets = open_buckets.where("names > 1 and least = 1")
    shares = F.ceil(F.col("names") / shard_runs)
    asked = names.join(open_buckets, "bucket").select(
        "place.*", "bucket", F.pmod("name", shares).alias("share"), shares.alias("shares")
    )
    lists = asked.groupBy("key").agg(F.collect_list(F.struct("first", "unit", "bucket", "share", "shares")).alias("asked"))
    refined = (
        texts.select("key", "text")
        .join(sized(lists, F.size("asked")), "key")
        .select("key", "text", "asked")
        .mapInArrow(_cut, "key long, first long, bucket long, share long, shares long, bytes binary")
        .repartition("bucket", "share")
        .sortWithinPartitions("bucket", "share")
        .mapInArrow(_refine, "key long, first long, last long, core long, strings array<struct<start:long,name:long,recurs:boolean>>")
        .checkpoint()
    )
    told = refined.where("core is not null").select("key", "core", "strings")
    cores = told.groupBy("core").count().where("count > 1").select("core")
    strings = told.join(sized(cores), "core").select("key", F.inline("strings"))
    elsewhere = strings.groupBy("name").count().where("count > 1").select("name")
    recurring = refined.where("core is null").select("key", "first", "last").union(
        strings.where("not recurs").join(elsewhere, "name").select("key", "start", "start")
    )
    # All strings of a run that occurs twice recur.
    whole = join_common(runs, names.where("n > 1").select("bucket", "name", "rows"), ["bucket", "name"])
    gone = whole.select("key", "first", "last").union(recurring)
    return texts.join(range_lists(gone), "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _removed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
