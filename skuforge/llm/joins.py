"""Joins of whole texts with lists of ids that are short in most runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def sized(ids: DataFrame, weight: Column | None = None, most: int = BROADCAST_ROWS) -> DataFrame:
    """Save a table of ids and count it; up to ``most`` rows (a few bytes each) it goes to every
    executor, so the texts that it is joined with need not be shuffled. Beyond, Spark shuffles.
    ``weight`` is for rows that hold lists: how many entries a row counts for."""
    saved = ids.checkpoint()
    rows = saved.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0]
    return F.broadcast(saved) if (rows or 0) <= most else saved


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each row that touch or overlap."""
    for batch in batches:
        ranges = batch.column(1)
        row = pc.list_parent_indices(ranges).to_numpy().astype(np.int64) << 32
        first, last = (row + ranges.flatten().field(i).to_numpy() for i in (0, 1))
        order = np.argsort(first, kind="stable")
        first, last = first[order], np.maximum.accumulate(last[order])
        begin = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1)[: len(first)])
        first, last = first[begin], last[np.append(begin[1:], len(last)) - 1]
        ends = np.searchsorted(first >> 32, np.arange(len(batch) + 1)).astype(np.int32)
        merged = pa.StructArray.from_arrays(
            [pa.array(first & 0xFFFFFFFF), pa.array(last & 0xFFFFFFFF)], ["first", "last"]
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), merged)], ["key", "ranges"]
        )


def range_lists(ranges: DataFrame) -> DataFrame:
    """Ranges in texts (``key``, ``first``, ``last``) as one list for each text, ready to join.

    A passage of any length is one range, so the lists are short next to the texts.
    """
    lists = ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return sized(lists.mapInArrow(_merged, "key long, ranges array<struct<first:long,last:long>>"), F.size("ranges"))


def join_common(rows: DataFrame, counted: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` with one row per key, ``counted``, that tells how many ``rows`` have the key.

    Keys with more than a thousandth of all rows are fewer than a thousand, so they are broadcast; no
    other key is common enough to burden one task.
    """
    common = rows.count() // 1000 + 1
    hot = F.broadcast(counted.where(F.col("rows") > common).drop("rows"))
    others = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(others.join(counted.where(F.col("rows") <= common).drop("rows"), keys))
