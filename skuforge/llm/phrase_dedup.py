"""Remove passages that appeared earlier in the corpus, word by word.

A word goes when it lies in a window of ``WINDOW`` consecutive words whose sequence also starts
earlier, in a document with a smaller id or before in the same one. Steps:

1. Each window is represented by its smallest gram hash, its anchor. Neighbouring windows mostly
   share one and form a run; equal windows always do, so only anchors are counted over the corpus.
2. Runs at anchors that recur are named by a hash of their words. Of equal runs only the first keeps
   its words, and only anchors with different runs are looked at further.
3. One copy of each such run is cut out of the texts, sharded by anchor. Each shard confirms which
   windows recur in it, compiles those into an Aho-Corasick automaton, and streams its runs through
   it to find every occurrence.
4. The ranges of later occurrences go back to their documents, where their words are removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.llm.joins import join_common, range_lists, sized
from skuforge.llm.textblocks import TextBlock, inside_one_text, least_over, mix, text_blocks, window_hashes
from skuforge.session import scratch_folder

WINDOW = 20
GRAM = 6
# Windows that one anchor stands for at most.
REACH = WINDOW - GRAM + 1
SHARD_SEGMENTS = 4_000


def anchor_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: text, first window, last window, anchor, and whether
    windows may repeat inside the run. Windows are numbered from the first word of their text."""
    words = block.words()
    windows = np.flatnonzero(inside_one_text(words, WINDOW))
    if not len(windows):
        empty = np.empty(0, np.int64)
        return empty, empty, empty, empty, empty.astype(bool)
    grams = window_hashes(block.hashes(words), GRAM)
    least = least_over(grams, REACH)[windows]
    text = words.text_of[windows]
    place = windows - words.bounds[text]
    new = np.ones(len(windows), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    # Only where a text repeats itself can a run grow beyond the reach of one anchor.
    new |= (np.arange(len(windows)) - np.repeat(begin, np.diff(np.append(begin, len(windows))))) % REACH == 0
    again = np.zeros(len(grams), bool)
    for back in range(1, REACH):
        again[:-back] |= grams[:-back] == grams[back:]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows)) - 1
    return text[first], place[first], place[last], least[first].view(np.int64), np.logical_or.reduceat(again[windows], first)


def _texts(block: TextBlock) -> list[list[bytes]]:
    """The words of each text; ``bytes.split`` parts at ASCII white space only."""
    data = block.data.tobytes()
    return [data[a:b].split() for a, b in zip(block.offsets[:-1], block.offsets[1:])]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text; one where windows may repeat counts twice."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            text, first, last, anchor, repeats = anchor_runs(block)
            runs = pa.StructArray.from_arrays(
                [pa.array(anchor), pa.array(first), pa.array(last), pa.array(1 + repeats.astype(np.int64))],
                ["anchor", "first", "last", "times"],
            )
            ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
            key = batch.column(0).slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays([key, pa.ListArray.from_arrays(pa.array(ends), runs)], ["key", "runs"])


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs inside the given ranges of each text, with a hash of their words."""
    for batch in batches:
        for block in text_blocks(batch.column(2)):
            keys, ids, ranges = (batch.column(i).slice(block.first, len(block)) for i in (0, 1, 3))
            text, first, last, anchor, repeats = anchor_runs(block)
            row = pc.list_parent_indices(ranges).to_numpy().astype(np.int64) << 32
            begins, ends = (row + ranges.flatten().field(i).to_numpy() for i in (0, 1))
            place = (text << 32) + first
            at = np.searchsorted(begins, place, "right") - 1
            inside = np.flatnonzero((at >= 0) & (place <= ends[at]))
            text, first, last = text[inside], first[inside], last[inside]
            words = block.words()
            # Sums of word hashes times a weight of their place in the run name it.
            begin, size = words.bounds[text] + first, last - first + WINDOW
            offset = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            weighted = block.hashes(words)[np.repeat(begin, size) + offset] * mix(offset.astype(np.uint64))
            name = mix(np.add.reduceat(weighted, np.cumsum(size) - size) + size.astype(np.uint64)) if len(size) else weighted
            yield pa.RecordBatch.from_arrays(
                [
                    keys.take(pa.array(text)),
                    ids.take(pa.array(text)),
                    pa.array(first),
                    pa.array(last),
                    pa.array(anchor[inside]),
                    pa.array(name.view(np.int64)),
                    pa.array(repeats[inside]),
                ],
                ["key", "doc_id", "start", "last", "anchor", "name", "repeats"],
            )


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the runs asked for in each text, between single spaces."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            keys, asked = (batch.column(i).slice(block.first, len(block)) for i in (0, 2))
            runs, segments = asked.flatten(), []
            for words, own in zip(_texts(block), asked.to_pylist()):
                segments += [b" ".join([b"", *words[run["start"] : run["last"] + WINDOW], b""]).decode() for run in own]
            columns = [keys.take(pc.list_parent_indices(asked)), *(runs.field(name) for name in ("doc_id", "start", "anchor"))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(segments, pa.string())], ["key", "doc_id", "start", "anchor", "segment"])


def _later_windows(segments: list[str], places: list[tuple]) -> list[list[int]]:
    """For segments and where each first begins, the windows that begin earlier elsewhere."""
    windows = []
    for segment in segments:
        words = segment[1:-1].split(" ")
        windows.append([f" {' '.join(words[i : i + WINDOW])} " for i in range(len(words) - WINDOW + 1)])
    recurring = [w for w, n in Counter(w for own in windows for w in own).items() if n > 1]
    later: list[list[int]] = [[] for _ in segments]
    if not recurring:
        return later
    automaton = ahocorasick.Automaton()
    for number, window in enumerate(recurring):
        automaton.add_word(window, number)
    automaton.make_automaton()
    found: list[list[tuple]] = [[] for _ in recurring]
    for row, (segment, (doc_id, start)) in enumerate(zip(segments, places)):
        for end, number in automaton.iter(segment):
            offset = segment.count(" ", 0, end + 1 - len(recurring[number]))
            found[number].append(((doc_id is not None, doc_id, start + offset), row, offset))
    for occurrences in found:
        first = min(place for place, _, _ in occurrences)
        for place, row, offset in occurrences:
            if place != first:
                later[row].append(offset)
    return later


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve segments that come sorted by anchor, in shards that hold all segments of an anchor."""

    def resolved(shard: list[dict]) -> pa.RecordBatch:
        later = _later_windows([row["segment"] for row in shard], [(row["doc_id"], row["start"]) for row in shard])
        places = [(row["key"], row["start"] + offset) for row, own in zip(shard, later) for offset in own]
        columns = [pa.array([place[i] for place in places], pa.int64()) for i in (0, 1, 1)]
        return pa.RecordBatch.from_arrays(columns, ["key", "first", "last"])

    shard: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if len(shard) >= SHARD_SEGMENTS and row["anchor"] != shard[-1]["anchor"]:
                yield resolved(shard)
                shard = []
            shard.append(row)
    if shard:
        yield resolved(shard)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of the windows that begin in the given ranges."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            ids, ranges = (batch.column(i).slice(block.first, len(block)) for i in (0, 2))
            texts, counts, sizes = [], [], []
            for words, gone in zip(_texts(block), ranges.to_pylist()):
                kept, place = [], 0
                for span in gone or ():
                    kept += words[place : span["first"]]
                    place = span["last"] + WINDOW
                kept += words[place:]
                sizes.append(len(words))
                counts.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def _saved(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it from there."""
    path = scratch_folder(table.sparkSession, purpose)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` has the words that stay, joined by one space. A null text has no words. Rows may
    share an id; a row without an id counts as earlier than all others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    run = "struct<anchor:long,first:long,last:long,times:long>"
    runs = _saved(texts.select("key", "text").mapInArrow(_runs, f"key long, runs array<{run}>"), "runs")
    runs = runs.select("key", F.inline("runs"))
    recurring = runs.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    named = _saved(
        texts.join(range_lists(runs.join(sized(recurring), "anchor")), "key")
        .select("key", "doc_id", "text", "ranges")
        .mapInArrow(
            _named, f"key long, doc_id {kind}, start long, last long, anchor long, name long, repeats boolean"
        ),
        "named-runs",
    )
    place = F.struct("doc_id", "start", "key", "last")
    names = named.groupBy("anchor", "name").agg(
        F.min(place).alias("place"), F.count("*").alias("rows"), F.bool_or("repeats").alias("repeats")
    )
    open_anchors = names.groupBy("anchor").agg(F.count("*").alias("names"), F.bool_or("repeats").alias("repeats"))
    asked = names.join(open_anchors.where("names > 1 or repeats").select("anchor"), "anchor").select("place.*", "anchor")
    lists = asked.groupBy("key").agg(F.collect_list(F.struct("doc_id", "start", "last", "anchor")).alias("asked"))
    later = (
        texts.join(sized(lists, F.size("asked")), "key")
        .select("key", "text", "asked")
        .mapInArrow(_segments, f"key long, doc_id {kind}, start long, anchor long, segment string")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_resolve, "key long, first long, last long")
    )
    # All windows of a run begin earlier where the same run stands first.
    again = join_common(named, names.where("rows > 1").drop("repeats"), ["anchor", "name"]).where(~place.eqNullSafe(F.col("place")))
    gone = again.select("key", F.col("start").alias("first"), "last").union(later)
    return texts.join(range_lists(gone), "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _removed, f"doc_id {kind}, n_words long, n_removed long, kept_text string"
    )
