"""Versions, dependencies, summaries and streamed offers against plain Python over whole tables."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from skuforge.config import ATTRIBUTES, KEY, NULL_TOKENS, SIZE_COLUMNS
from skuforge.functions.text import WHITESPACE
from skuforge.operators.dependencies import attribute_dependencies
from skuforge.operators.summaries import delivery_summaries, distinct_estimates
from skuforge.plans.catalogue_jobs import build_products_job
from skuforge.sources.tables import catalogue_rows, deliveries
from skuforge.streaming.completeness import incomplete_deliveries, stream_deliveries_in_time
from skuforge.streaming.offers import current_offers, stream_current_offers
from skuforge.streaming.sources import table_stream


def cell(value):
    return None if value is None or value in NULL_TOKENS else value.strip(WHITESPACE)


def usable(key):
    return cell(key) is not None and cell(key).lower() not in ("", "nan", "none")


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return [r.asDict() for r in catalogue_rows(spark, small_dir).collect() if usable(r[KEY])]


def versions_of(lines: list[dict], arrivals: dict) -> dict:
    """(key, version) -> (valid from, valid to, deliveries, state)"""
    first = {}
    for line in lines:
        at = (cell(line[KEY]), line["delivery_id"])
        if line["delivery_id"] in arrivals and (at not in first or line["line_no"] < first[at]["line_no"]):
            first[at] = line
    by_key = defaultdict(list)
    for (key, delivery), line in first.items():
        by_key[key].append((arrivals[delivery], delivery, tuple(cell(line[a]) for a in ATTRIBUTES)))
    result = {}
    for key, states in by_key.items():
        runs = []
        for at, _, state in sorted(states, key=lambda s: s[:2]):
            if runs and runs[-1][2] == state:
                runs[-1][1] += 1
            else:
                runs.append([at, 1, state])
        for i, (at, count, state) in enumerate(runs):
            result[key, i + 1] = (at, runs[i + 1][0] if i + 1 < len(runs) else None, count, state)
    return result


def test_no_products_depend_on_nothing(spark, small_dir):
    found = attribute_dependencies(build_products_job(spark, small_dir).limit(0)).collect()
    assert len(found) == 132 and {tuple(r)[2:] for r in found} == {(0, 0, None)}


def variant(line: dict) -> tuple:
    return (cell(line[KEY]), *(cell(line[c]) or None for c in SIZE_COLUMNS))


def test_summaries_estimate_distinct_counts(spark, small_dir, lines):
    known = {r.delivery_id: r for r in deliveries(spark, small_dir).collect()}
    exact = defaultdict(lambda: (set(), set()))
    for delivery in known.values():
        month = delivery.received_at.date().replace(day=1)
        own = [line for line in lines if line["delivery_id"] == delivery.delivery_id]
        for group in ((delivery.supplier_code, month), (delivery.supplier_code, None), (None, month), (None, None)):
            exact[group][0].update(cell(line[KEY]) for line in own)
            exact[group][1].update(variant(line) for line in own)
    rows = catalogue_rows(spark, small_dir)
    # Summaries of single deliveries, made one after the other, also of one that is loaded twice.
    some = delivery_summaries(rows.where("delivery_id % 2 = 0")).union(delivery_summaries(rows.where("delivery_id % 2 = 1")))
    got = {(r.supplier_code, r.month): (r.products_estimate, r.variants_estimate) for r in distinct_estimates(some, deliveries(spark, small_dir)).collect()}
    assert got.keys() == exact.keys()
    for group, (products, variants) in exact.items():
        assert got[group] == (pytest.approx(len(products), rel=0.05), pytest.approx(len(variants), rel=0.05))


def newest(lines: list[dict]) -> dict:
    best = {}
    for line in lines:
        order = (line["exported_at"] is not None, line["exported_at"], line["delivery_id"], line["line_no"])
        if variant(line) not in best or best[variant(line)][0] < order:
            best[variant(line)] = (order, tuple(None if line[c] in NULL_TOKENS else line[c] for c in ("price__eur_", "stock")))
    return {v: (*values, *order[1:]) for v, (order, values) in best.items()}


def test_offers_do_not_depend_on_arrival_order(spark, small_dir, lines, tmp_path):
    rows = catalogue_rows(spark, small_dir)
    source = str(tmp_path / "source")
    for part in (3, 0):  # the newest lines first
        rows.where(f"delivery_id % 4 = {part}").coalesce(1).write.mode("append").parquet(source)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    stream_current_offers(table_stream(spark, source, rows.schema, 1), out, checkpoint)
    # Started again: new lines, and one file sent a second time.
    for part in (2, 1, 3):
        rows.where(f"delivery_id % 4 = {part}").coalesce(1).write.mode("append").parquet(source)
    stream_current_offers(table_stream(spark, source, rows.schema, 2), out, checkpoint)
    got = {tuple(r)[:10]: tuple(r)[10:] for r in current_offers(spark, out).collect()}
    assert got == newest(lines)


def test_late_and_missing_lines_are_reported_once(spark, tmp_path):
    # Made-up deliveries, one a day. Of each, line 3 is dated far in the future and line 4 long before.
    day = datetime(2024, 3, 1)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    sent, came = str(tmp_path / "deliveries"), str(tmp_path / "rows")
    for first in (0, 20):
        for i in range(first, first + 20):
            at = day + timedelta(days=i)
            declared = None if i == 5 else 2 if i % 2 else 4
            own = [(i, 1, at), (i, 2, at - timedelta(days=7)), (i, 2, at - timedelta(days=7)), (i, 3, at + timedelta(days=4000)), (i, 4, at - timedelta(days=8)), (i, 5, None)]
            own = own if i != 7 else []
            spark.createDataFrame([(i, "S", at, declared)], "delivery_id long, supplier_code string, received_at timestamp, declared_rows int").coalesce(1).write.mode("append").parquet(sent)
            spark.createDataFrame(own + [(999, 1, at)], "delivery_id long, line_no int, exported_at timestamp").coalesce(1).write.mode("append").parquet(came)
        streams = (table_stream(spark, path, spark.read.parquet(path).schema, 5) for path in (sent, came))
        stream_deliveries_in_time(*streams, out, checkpoint)
    got = sorted(tuple(r) for r in incomplete_deliveries(spark, out).collect())
    assert got == sorted([(i, "S", 4, 2, 2) for i in range(0, 40, 2)] + [(7, "S", 2, 0, 2)])
