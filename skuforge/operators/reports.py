"""Reports over raw catalogue rows and deliveries: skew, data quality and volume.

All are aggregations with map-side partial aggregation, so a hot key (a placeholder key with a
large share of all rows) is collapsed in each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuforge.config import DEFAULT_CONFIG, NULL_TOKENS, SIZE_SYSTEMS, CatalogueConfig
from skuforge.functions.text import WHITESPACE, is_link_value, split_pipe_stripped, strip_ws
from skuforge.operators.cleaning import text_columns
from skuforge.operators.ids import source_lines

DAY_SECONDS = 86400


def hot_keys(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` raw keys with the most rows (null is one key), with their share of all rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = df.count()
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_first())
    return top.select(
        F.row_number().over(w).alias("rank"),
        F.col(key).alias("key"),
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
    )


def key_variant_groups(nulled: DataFrame, key: str) -> DataFrame:
    """Stripped keys with at least two raw spellings, the spellings sorted, and their rows."""
    rows = nulled.where(F.col(key).isNotNull())
    grouped = rows.groupBy(strip_ws(key).alias("stripped_key")).agg(
        F.array_sort(F.collect_set(key)).alias("variants"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


def null_marker_census(raw: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per text column and marker, the number of cells (``null_cell``, a missing-value token, empty,
    blank, ``none`` or ``-``)."""
    cols = text_columns(raw)
    named = [t for t in tokens if t != ""]
    cells = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("_c")
    ).select("_c.column_name", "_c.v")
    v = F.col("v")
    marker = (
        F.when(v.isNull(), F.lit("null_cell"))
        .when(v.isin(*named), v)
        .when(v == "", F.lit("empty"))
        .when(F.btrim(v, F.lit(WHITESPACE)) == "", F.lit("blank"))
        .when(v.isin("none", "-"), v)
    )
    return cells.select("column_name", marker.alias("marker")).where(F.col("marker").isNotNull()).groupBy(
        "column_name", "marker"
    ).agg(F.count(F.lit(1)).alias("cells"))


def key_problem(raw_key, tokens: Sequence[str] = NULL_TOKENS):
    """Why a raw key cannot give a product: null_key, blank_key or placeholder_token; else null."""
    nulled = F.when(~raw_key.isin(*tokens), raw_key)
    stripped = strip_ws(nulled)
    return (
        F.when(nulled.isNull(), F.lit("null_key"))
        .when(stripped == "", F.lit("blank_key"))
        .when(F.lower(stripped).isin("nan", "none"), F.lit("placeholder_token"))
    )


def quarantine_rows(raw: DataFrame, key: str, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Source rows without a usable key, with the reason."""
    reason = key_problem(F.col(key), tokens)
    return raw.select("delivery_id", "line_no", F.col(key).alias("raw_key"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def delivery_reconciliation(deliveries: DataFrame, rows: DataFrame) -> DataFrame:
    """Declared against loaded line counts per delivery, and whether it was loaded twice."""
    per = rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct("line_no").alias("distinct_lines")
    )
    j = deliveries.select("delivery_id", "supplier_code", "declared_rows").join(per, "delivery_id", "left")
    loaded = F.coalesce("loaded_rows", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct_lines", F.lit(0)).cast("bigint")
    return j.select(
        "delivery_id",
        "supplier_code",
        "declared_rows",
        loaded.alias("loaded_rows"),
        distinct.alias("distinct_lines"),
        (loaded > distinct).alias("reloaded"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == distinct).alias("matches"),
    )


def drop_reloaded_lines(rows: DataFrame) -> DataFrame:
    """One row per (delivery_id, line_no): copies left by deliveries loaded twice are removed.

    Rows in runs of lines without copies stay where they are; only the others are shuffled.
    """
    keys = ["delivery_id", "line_no"]
    in_runs, others = source_lines(rows, keys).split(rows)
    distinct = others.dropDuplicates(keys)
    return distinct if in_runs is None else in_runs.select(*rows.columns).unionByName(distinct)


def late_lines(rows: DataFrame, deliveries: DataFrame, late_days: int = 7) -> DataFrame:
    """Per supplier: lines, lines exported more than ``late_days`` before arrival, largest lag."""
    d = deliveries.select("delivery_id", "supplier_code", "received_at")
    j = rows.select("delivery_id", "exported_at").join(d, "delivery_id")
    lag = (F.unix_micros("received_at") - F.unix_micros("exported_at")) / F.lit(1_000_000.0)
    return j.groupBy("supplier_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > late_days * DAY_SECONDS).cast("bigint").alias("late_lines"),
        (F.max(lag) / DAY_SECONDS).alias("max_lag_days"),
    )


def supplier_month_stats(deliveries: DataFrame, rows: DataFrame, key: str, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per supplier and calendar month of arrival: deliveries, lines, distinct usable keys and
    lines without a usable key."""
    # The UTC day, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / (DAY_SECONDS * 1_000_000)).cast("int"))
    d = deliveries.select("delivery_id", "supplier_code", F.trunc(day, "month").alias("month"))
    per_delivery = d.groupBy("supplier_code", "month").agg(F.count(F.lit(1)).alias("deliveries"))
    reason = key_problem(F.col(key), tokens)
    r = rows.select(
        "delivery_id", reason.alias("_bad"), F.when(reason.isNull(), strip_ws(F.col(key))).alias("_k")
    )
    lines = r.join(d, "delivery_id").groupBy("supplier_code", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("_k").alias("distinct_keys"),
        F.count_if(F.col("_bad").isNotNull()).alias("bad_key_lines"),
    )
    out = per_delivery.join(lines, ["supplier_code", "month"], "left")
    return out.select(
        "supplier_code",
        "month",
        F.col("deliveries").cast("bigint"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce("bad_key_lines", F.lit(0)).cast("bigint").alias("bad_key_lines"),
    )


def new_values_per_delivery(tokens: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery and attribute, the values whose earliest occurrence (by arrival, delivery,
    line, position) lies in that delivery. Tokens are reduced per delivery before the join."""
    per = tokens.groupBy("attribute", "token", "delivery_id").agg(
        F.min(F.struct("line_no", "position")).alias("_f")
    )
    d = deliveries.select("delivery_id", "received_at")
    firsts = per.join(d, "delivery_id").groupBy("attribute", "token").agg(
        F.min(F.struct("received_at", "delivery_id", "_f")).alias("_e")
    )
    return firsts.groupBy(F.col("_e.delivery_id").alias("delivery_id"), "attribute").agg(
        F.count(F.lit(1)).alias("new_values")
    )


def multi_value_census(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Per attribute over non-null product cells: rows, rows with several pieces, most pieces,
    empty pieces (cells split at '|' with surrounding white space). An attribute without any value
    has a row of zeros."""
    cells = products.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("v")) for a in attributes])).alias("_c")
    ).select("_c.attribute", F.when(F.col("_c.v").isNotNull(), split_pipe_stripped("_c.v")).alias("p"))
    return cells.groupBy("attribute").agg(
        F.count("p").alias("products"),
        F.count_if(F.size("p") > 1).cast("bigint").alias("multi"),
        F.max(F.greatest(F.coalesce(F.size("p"), F.lit(0)), F.lit(0))).cast("int").alias("max_pieces"),
        F.sum(F.when(F.col("p").isNotNull(), F.size(F.filter("p", lambda x: x == ""))).otherwise(0))
        .cast("bigint")
        .alias("empty_pieces"),
    )


def size_matrix(nulled: DataFrame, cfg: CatalogueConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per usable stripped key and size system, the distinct size tokens sorted by code point."""
    key = strip_ws(cfg.key)
    rows = nulled.where(is_link_value(key))
    entries = []
    for system, cols in SIZE_SYSTEMS:
        for c in cols:
            entries.append(F.struct(F.lit(system).alias("system"), F.col(c).alias("v")))
    cells = rows.select(key.alias("key"), F.explode(F.array(*entries)).alias("_c")).where(F.col("_c.v").isNotNull())
    toks = cells.select(
        "key", F.col("_c.system").alias("system"), F.explode(F.split("_c.v", ";", -1)).alias("t")
    ).select("key", "system", strip_ws("t").alias("t")).where(~F.col("t").isin("", "nan"))
    return toks.groupBy("key", "system").agg(F.array_sort(F.collect_set("t")).alias("sizes"))


def exact_distinct_tokens(tokens: DataFrame) -> DataFrame:
    """Distinct tokens per attribute: a distinct over (attribute, token), reduced in each task
    before the shuffle, then a count per attribute."""
    return tokens.select("attribute", "token").distinct().groupBy("attribute").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_estimate")
    )


def heavy_hitters(tokens: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Values making up at least ``min_share`` of their attribute's tokens, with their counts.

    Counts are partial-aggregated per task, so even a value in a third of all rows shuffles one
    row per task."""
    counts = tokens.groupBy("attribute", "token").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("attribute").agg(F.sum("n").alias("total"))
    j = counts.join(F.broadcast(totals), "attribute")
    return j.where(F.col("n") >= F.col("total") * min_share).select(
        "attribute", F.col("token").alias("value"), F.col("n").cast("double").alias("estimated_count")
    )


def key_count_quantiles(rows: DataFrame, key: str, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Quantiles of rows per non-null raw key (approximate, rank error about 1/accuracy), and
    the exact maximum at p = 1."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    q = counts.agg(
        F.percentile_approx("n", list(probabilities), accuracy).alias("q"), F.max("n").alias("mx")
    )
    ps = list(probabilities) + [1.0]
    return q.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.concat("q", F.array("mx")).alias("v"))
        ).alias("_z")
    ).select(F.col("_z.p").alias("p"), F.col("_z.v").cast("bigint").alias("rows_at_p"))


def vector_coverage(dictionary: DataFrame, dim: int) -> DataFrame:
    """Per attribute of a dictionary: values, values with a vector of ``dim`` components,
    without a vector, and with a vector of another length."""
    e = F.col("embedding")
    return dictionary.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(e.isNotNull() & (F.size(e) == dim)).alias("with_vector"),
        F.count_if(e.isNull()).alias("without_vector"),
        F.count_if(e.isNotNull() & (F.size(e) != dim)).alias("wrong_length"),
    )


# How a size token is written, tested in this order: a whole number, a number with a decimal
# part, a waist/leg pair, a letter size, a letter followed by a number, anything else.
SIZE_KINDS = (
    ("number", r"^[0-9]+$"),
    ("decimal", r"^[0-9]+[.,][0-9]+$"),
    ("waist_leg", r"^[0-9]+/[0-9]+$"),
    ("letter", r"^(?i)([0-9]?X{0,3}[SML]|XXS|XXL|XXXL)$"),
    ("prefixed_number", r"^[A-Za-z]+[0-9]+[A-Za-z]?$"),
)


def size_token_kinds(size_tokens: DataFrame) -> DataFrame:
    """Per size column and way of writing: tokens and distinct tokens."""
    t = F.col("token")
    kind = F.lit("other")
    for name, pattern in reversed(SIZE_KINDS):
        kind = F.when(t.rlike(pattern), F.lit(name)).otherwise(kind)
    return size_tokens.select("column_name", kind.alias("kind"), "token").groupBy("column_name", "kind").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_distinct("token").alias("distinct_tokens")
    )
