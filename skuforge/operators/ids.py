"""Dense, gap-free ids in a given order, computed without moving all rows to one task.

A global ``row_number()`` sorts everything in one partition. Instead the rows are range
partitioned on the order, sorted inside each partition and cut from their lineage with a
checkpoint (so the range bounds, which Spark samples, are fixed once). Each partition then
counts its rows per group; a running sum over those counts, a table of one row per
(partition, group), gives every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, IntegralType, ShortType

from skuforge.session import shuffle_partitions


def ordered_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    id_col: str = "id",
    start: Column | int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start``, ``start + 1``, ... in ``order_by`` order.

    With ``partition_by`` the numbering restarts in each group; groups should be few (such as
    the twelve attributes), since the offset table holds one row per partition and group.
    ``start`` may be a column of ``df`` (a per-group base id). Rows that tie on the whole
    order are numbered consecutively in an unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    groups = list(partition_by)
    keys = [*groups, *order_by]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_ids_pos", F.monotonically_increasing_id())
        .withColumn("_ids_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy("_ids_part", *groups).agg(
        F.count(F.lit(1)).alias("_ids_n"), F.min("_ids_pos").alias("_ids_first")
    )
    before = Window.partitionBy(*groups).orderBy("_ids_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_ids_offset", F.coalesce(F.sum("_ids_n").over(before), F.lit(0)))
    # One row per (partition, group): small enough to broadcast by construction.
    stats = stats.select(
        F.col("_ids_part").alias("_s_part"),
        *[F.col(g).alias(f"_s_{i}") for i, g in enumerate(groups)],
        "_ids_offset",
        "_ids_first",
    )
    cond = [F.col("_ids_part") == F.col("_s_part")] + [
        F.col(g).eqNullSafe(F.col(f"_s_{i}")) for i, g in enumerate(groups)
    ]
    joined = ranged.join(F.broadcast(stats), cond)
    base = F.lit(start) if isinstance(start, int) else start
    new_id = base + F.col("_ids_offset") + F.col("_ids_pos") - F.col("_ids_first")
    return joined.select(new_id.cast("bigint").alias(id_col), *[F.col(c) for c in df.columns])


def weighted_starts(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    start_col: str = "start",
    num_partitions: int | None = None,
    index_col: str = "index",
) -> DataFrame:
    """For rows with distinct ``order_by`` values and a ``weight``, the 1-based position where
    each row's run of ``weight`` consecutive ids begins: one plus the weights of all earlier rows.
    ``index_col`` tells how many rows come earlier.

    Same scheme as ``ordered_ids``: range partitions fixed by a checkpoint, running sums inside
    each partition, offsets from a table of one row per partition.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = list(order_by)
    ranged = (
        df.repartitionByRange(n, *keys)
        .withColumn("_ids_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sums = {"_ids_weight": F.sum(weight), "_ids_rows": F.count(F.lit(1))}
    inside = Window.partitionBy("_ids_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(v.over(inside), F.lit(0)).alias(c) for c, v in sums.items()])
    totals = ranged.groupBy("_ids_part").agg(*[v.alias(c) for c, v in sums.items()])
    before = Window.orderBy("_ids_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough to broadcast by construction.
    offsets = totals.select(
        F.col("_ids_part").alias("_s_part"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_s{c}") for c in sums]
    )
    j = local.join(F.broadcast(offsets), F.col("_ids_part") == F.col("_s_part"))
    start = F.lit(1) + F.col("_s_ids_weight") + F.col("_ids_weight")
    index = F.col("_s_ids_rows") + F.col("_ids_rows")
    return j.select(*[F.col(c) for c in df.columns], start.cast("bigint").alias(start_col), index.alias(index_col))


def source_place(df: DataFrame, order_by: Sequence[str]) -> Column:
    """A value that rises in source order. Two whole numbers become one where they fit: the least
    number of a group is kept in a hash table, while for the least struct Spark sorts all rows."""
    kinds = [df.schema[c].dataType for c in order_by]
    if len(kinds) == 2 and isinstance(kinds[0], IntegralType) and isinstance(kinds[1], (ByteType, ShortType, IntegerType)):
        return F.col(order_by[0]).cast("decimal(20,0)") * F.lit(1 << 32) + F.col(order_by[1])
    return F.struct(*order_by)


# Copies of one source line are re-created in chunks of this many rows; chunks of a large group
# are spread over tasks.
COPY_CHUNK = 100_000
# A delivery in more runs than this is numbered line by line: each row is compared with all its runs.
RUNS_PER_DELIVERY = 32
# So many runs, of a few numbers each, fit into every executor.
BROADCAST_RUNS = 1_000_000


@dataclass
class SourceLines:
    """Where the lines of a table stand in source order.

    ``starts`` has one row per line: its order columns, ``_ids_copies`` and ``_ids_start``, the id of
    its first copy. ``runs`` sums up consecutive lines without copies, nearly always all of a
    delivery, so that their rows are found without a shuffle; it is None where lines cannot be
    consecutive (no whole numbers, or no column before them).
    """

    keys: list[str]
    starts: DataFrame
    runs: DataFrame | None

    def split(self, df: DataFrame) -> tuple[DataFrame | None, DataFrame]:
        """The rows of ``df`` in runs, with the columns of their run, and all other rows."""
        if self.runs is None:
            return None, df
        *groups, line = self.keys
        inside = [F.col(g) == F.col(f"_run_{i}") for i, g in enumerate(groups)]
        inside.append(F.col(line).between(F.col("_run_first"), F.col("_run_last")))
        return df.join(self.runs, inside), df.join(self.runs, inside, "left_anti")


def source_lines(df: DataFrame, order_by: Sequence[str]) -> SourceLines:
    """Number the distinct lines of ``df`` and find the runs; only the order columns are moved."""
    keys = list(order_by)
    copies = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ids_copies"))
    starts = weighted_starts(copies, keys, "_ids_copies", "_ids_start", index_col="_ids_index")
    *groups, line = keys
    if not groups or not isinstance(df.schema[line].dataType, IntegralType):
        return SourceLines(keys, starts, None)
    # The first difference grows with every copy and the second with every gap: between lines that
    # agree in both there is neither.
    run = [F.col("_ids_start") - F.col("_ids_index"), F.col(line) - F.col("_ids_index")]
    named = [F.col(g).alias(f"_run_{i}") for i, g in enumerate(groups)]
    found = (
        starts.where("_ids_copies = 1")
        .groupBy(*named, *[c.alias(f"_run_by_{i}") for i, c in enumerate(run)])
        .agg(F.min(line).alias("_run_first"), F.max(line).alias("_run_last"), F.min("_ids_start").alias("_run_start"))
    )
    names = [f"_run_{i}" for i in range(len(groups))]
    scattered = found.groupBy(*names).count().where(F.col("count") > RUNS_PER_DELIVERY)
    runs = found.join(scattered, names, "left_anti").select(*names, "_run_first", "_run_last", "_run_start").checkpoint()
    return SourceLines(keys, starts, F.broadcast(runs) if runs.count() <= BROADCAST_RUNS else runs)


def with_source_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str = "id", start: int = 1
) -> DataFrame:
    """Number source rows ``start``.. in source order (the surrogate row id of every load).

    The order columns hold no nulls, and rows that share them are identical copies (a delivery
    loaded twice). Rows of consecutive lines without copies get their ids where they are, from the
    first id of their run. Only other rows are shuffled: copies are first collapsed by a partially
    aggregated ``groupBy``, so even a line repeated in a third of all rows costs one row per task,
    and then re-created with consecutive ids, in chunks that are spread over tasks when a line has
    many copies.
    """
    lines = source_lines(df, order_by)
    keys = lines.keys
    in_runs, others = lines.split(df)
    rest = [c for c in df.columns if c not in keys]
    # Copies are identical, so any value of each column belongs to the same row.
    single = others.groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in rest], F.count(F.lit(1)).alias("_ids_copies")
    )
    numbered = single.join(lines.split(lines.starts)[1].drop("_ids_copies"), keys)
    chunks = F.sequence(F.lit(0), ((F.col("_ids_copies") - 1) / F.lit(COPY_CHUNK)).cast("bigint"))
    parts = numbered.select("*", F.explode(chunks).alias("_ids_chunk"))
    # The largest copy group, read from the checkpointed narrow table (one scalar).
    most = lines.starts.agg(F.max("_ids_copies")).collect()[0][0] or 0
    if most > COPY_CHUNK:
        parts = parts.repartition(*keys, "_ids_chunk")
    first = F.col("_ids_chunk") * COPY_CHUNK
    last = F.least(first + COPY_CHUNK, F.col("_ids_copies")) - 1
    rows = parts.select("*", F.explode(F.sequence(first, last)).alias("_ids_k"))
    new_id = (F.col("_ids_start") + F.col("_ids_k") + F.lit(start - 1)).cast("bigint")
    out = rows.select(new_id.alias(id_col), *[F.col(c) for c in df.columns])
    if in_runs is None:
        return out
    run_id = (F.col("_run_start") + F.col(keys[-1]) - F.col("_run_first") + F.lit(start - 1)).cast("bigint")
    return in_runs.select(run_id.alias(id_col), *[F.col(c) for c in df.columns]).unionByName(out)
