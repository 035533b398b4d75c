"""Filter web captures by block lists as they stood when each page was fetched.

List changes are dated: an entry is added, removed and perhaps added again. They become validity
intervals, and each capture is compared with the entries active at its own fetch time, so a page
is neither blocked by an entry made later nor let through because the entry has gone since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skuforge.llm.joins import join_common


def url_host(url: str) -> Column:
    """Lower-case host of a URL without user, port and final dot; empty if there is none."""
    authority = F.regexp_extract(F.trim(F.coalesce(F.col(url), F.lit(""))), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1)
    return F.lower(F.regexp_replace(authority, r"^.*@|:[0-9]*$|\.$|\.:[0-9]*$", ""))


def host_endings(host: Column) -> Column:
    """The host and every domain above it, for a.b.example: a.b.example, b.example, example."""
    labels = F.split(host, r"\.")
    return F.when(
        host != "",
        F.transform(
            F.sequence(F.lit(1), F.size(labels)),
            lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
        ),
    ).otherwise(F.array().cast("array<string>"))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """When each list entry was active: ``list``, ``domain``, ``valid_from``, ``valid_to``.

    ``changes`` has ``list``, ``domain``, ``action`` (``add`` or ``remove``) and ``changed_at``.
    ``valid_to`` is exclusive and null while the entry stands. Repeated changes have no effect; of
    an addition and a removal at the same time the removal counts. Changes that lack a value are
    left out.
    """
    entry = Window.partitionBy("list", "domain").orderBy("changed_at")
    stated = (
        changes.where("list is not null and domain is not null and changed_at is not null")
        .where(F.col("action").isin("add", "remove"))
        .groupBy("list", F.lower("domain").alias("domain"), "changed_at")
        .agg(F.min(F.col("action") == "add").alias("active"))
    )
    turned = stated.withColumn("was_active", F.coalesce(F.lag("active").over(entry), F.lit(False))).where(
        F.col("active") != F.col("was_active")
    )
    return (
        turned.withColumn("valid_to", F.lead("changed_at").over(entry))
        .where("active")
        .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per distinct ``page_id``, ``url`` and ``fetched_at``, with the verdict at that time.

    ``blocked_by`` names the lists with an active entry for the host or a domain above it,
    ``entry`` is the longest such domain, and ``blocked`` tells whether there is any. A capture
    without a host or a fetch time is not blocked.
    """
    # One row per domain, with all its intervals: a capture meets each domain at most once,
    # however often an entry came and went.
    entries = (
        entry_intervals(changes)
        .groupBy("domain")
        .agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("intervals"))
    )
    active = F.filter(
        "intervals",
        lambda i: (i["valid_from"] <= F.col("fetched_at"))
        & (i["valid_to"].isNull() | (F.col("fetched_at") < i["valid_to"])),
    )
    capture = ["page_id", "url", "fetched_at", "host"]
    known = captures.select(*capture[:3], url_host("url").alias("host"))
    endings = known.select(*capture, F.explode(host_endings(F.col("host"))).alias("domain"))
    # Endings such as a top-level domain are very common: they must not all meet in one task.
    counted = endings.groupBy("domain").agg(F.count("*").alias("rows")).join(entries, "domain", "left")
    met = join_common(endings, counted, ["domain"]).where("intervals is not null")
    # Times are compared in a column, not a filter: in the first query of a session Spark moved such
    # a filter below the join, where the fetch time is missing.
    listed = met.withColumn("lists", active["list"])
    return (
        listed.select(*capture, "domain", "lists")
        .unionByName(known, allowMissingColumns=True)
        .groupBy(*capture)
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("lists")))).alias("blocked_by"),
            F.max_by("domain", F.when(F.size("lists") > 0, F.length("domain"))).alias("entry"),
        )
        .withColumn("blocked", F.size("blocked_by") > 0)
    )
