"""Find benchmark texts inside training documents by winnowed fingerprints.

A document that repeats ``WINDOW`` consecutive words of a benchmark item is contaminated there.
Comparing all windows of a large corpus would shuffle every word, so both sides keep fingerprints
only: of each window, the smallest hash of its shorter grams. Equal windows have equal smallest
hashes, so no shared window is missed. Where a fingerprint meets one of the benchmark, the hit is
extended to the windows around it, and those are compared as a whole.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW = 10
# Benchmark tables up to this many windows (about 50 MB) go to every executor; larger ones are
# joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: str) -> Column:
    """Lower-case words of a text column: runs of digits, letters and all beyond ASCII."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _over_runs(df: DataFrame, column: str, size: int, combine) -> DataFrame:
    """Replace an array by ``combine`` over each ``size`` consecutive elements, in log(size) steps.

    Where fewer elements follow, the result means nothing; callers cut it off.
    """
    reach = 1
    while reach < size:
        shift = min(reach, size - reach)
        later = F.slice(column, shift + 1, F.size(column))
        df = df.withColumn(column, F.zip_with(column, later, combine))
        reach += shift
    return df


def _gram_words(window: int) -> int:
    """Words of a gram: half a window, so that its first and last gram cover a window."""
    return (window + 1) // 2


def _with_windows(df: DataFrame, window: int) -> DataFrame:
    """``df`` with ``_starts``, the places where a window begins, ``_grams``, all gram hashes, and
    ``_least``, the smallest of them for each window. Shorter texts get null places."""
    gram = _gram_words(window)
    df = df.withColumn("_n", F.greatest(F.size("_words") - window + 1, F.lit(0)))
    df = df.withColumn("_grams", F.transform("_words", lambda w: F.xxhash64(w))).drop("_words")
    df = _over_runs(df, "_grams", gram, lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_grams", F.slice("_grams", 1, F.col("_n") + window - gram))
    df = _over_runs(df.withColumn("_least", F.col("_grams")), "_least", window - gram + 1, lambda a, b: F.least(a, b))
    starts = F.when(F.col("_n") > 0, F.sequence(F.lit(0), F.col("_n") - 1))
    return df.withColumns({"_least": F.slice("_least", 1, "_n"), "_starts": starts})


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items, each with its fingerprint and the ids of its items.

    An item shorter than a window is one window of its own length; one without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_words("text").alias("_words"))
    parts = []
    for size in range(1, window + 1):
        own = words if size == window else words.where(F.size("_words") == size)
        last = window_step(size)
        parts.append(
            _with_windows(own, size).select(
                "item_id",
                F.lit(size).alias("size"),
                F.explode(
                    F.transform(
                        "_starts",
                        lambda i: F.struct(
                            F.get("_least", i).alias("fingerprint"),
                            F.get("_grams", i).alias("head"),
                            F.get("_grams", i + last).alias("tail"),
                        ),
                    )
                ).alias("w"),
            )
        )
    return (
        reduce(DataFrame.union, parts)
        .groupBy("size", "w.fingerprint", "w.head", "w.tail")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def window_step(window: int) -> int:
    """Words from the first gram of a window to its last."""
    return window - _gram_words(window)


def _document_hits(docs: DataFrame, known: DataFrame, size: int, small: bool) -> DataFrame:
    """Occurrences in ``docs`` of the known windows of one size: the first word and the items."""
    hint = F.broadcast if small else (lambda df: df)
    step = window_step(size)
    block = step + 1
    # A fingerprint stands for the windows from its first one to the end of a block of windows,
    # as far as they share it.
    starts = F.filter(
        "_starts",
        lambda i: (i % block == 0) | (F.get("_least", i) != F.get("_least", i - 1)),
    )
    marks = F.transform(
        starts,
        lambda i: F.struct(
            F.get("_least", i).alias("fingerprint"),
            i.alias("start"),
            F.slice("_grams", i + 1, F.lit(block + step) - i % block).alias("grams"),
        ),
    )
    fingerprints = (
        _with_windows(docs, size)
        .select("doc_id", "_text_hash", F.explode(marks).alias("m"))
        .select("doc_id", "_text_hash", "m.*")
    )
    known = known.where(F.col("size") == size)
    met = fingerprints.join(hint(known.select("fingerprint").distinct()), "fingerprint", "left_semi")
    around = F.transform(
        F.sequence(F.lit(0), F.size("grams") - step - 1),
        lambda j: F.struct(
            (F.col("start") + j).alias("start"),
            F.get("grams", j).alias("head"),
            F.get("grams", j + step).alias("tail"),
        ),
    )
    return (
        met.select("doc_id", "_text_hash", F.explode(around).alias("w"))
        .select("doc_id", "_text_hash", "w.*")
        .join(hint(known.select("head", "tail", "items")), ["head", "tail"])
        .select("doc_id", "_text_hash", "start", (F.col("start") + size).alias("end"), "items")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and the ``items`` found in it.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, each once; ``items``
    are ids as sorted text. A null text has no words, and rows with one id but other texts are
    judged on their own. An item without an id marks words but is not listed.
    """
    known = benchmark_windows(benchmark, window).checkpoint()
    sizes = {row["size"]: row["count"] for row in known.groupBy("size").count().collect()}
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    text_hash = F.xxhash64("text").alias("_text_hash")
    words = text_words("text")
    every = docs.select("doc_id", text_hash, F.size(words).cast("long").alias("n_words"))
    if not sizes:
        nothing = {"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")}
        return every.drop("_text_hash").withColumns(nothing)
    texts = docs.select("doc_id", text_hash, words.alias("_words"))
    hits = reduce(DataFrame.union, (_document_hits(texts, known, size, small) for size in sorted(sizes)))
    in_order = Window.partitionBy("doc_id", "_text_hash").orderBy("start", "end")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = (
        hits.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(covered, F.lit(0)))))
        .groupBy(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"))
        .agg(
            F.sum("new").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return every.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
