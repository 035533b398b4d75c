"""Recurring byte strings, ranked search and whitening against brute force. All rows are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skuforge.llm.lexical_search import rank_documents
from skuforge.llm.suffix_dedup import LENGTH, PIECE_BYTES, remove_recurring_strings
from skuforge.llm.whitening import fit_whitening, grid_vectors, largest_roots, whiten

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def without_recurring(rows: list[tuple]) -> dict:
    seen = Counter(
        text[i : i + LENGTH] for _, text in rows for i in range(len(text) - LENGTH + 1)
    )
    result = {}
    for key, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if text else 0
        result[key] = (len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone[:-1]]))
    return result


@pytest.mark.parametrize("shard_runs", [1000, 5])
def test_recurring_strings_equal_brute_force(spark, shard_runs):
    rng = random.Random(3)

    def noise(size):
        return "".join(rng.choices("ab é", k=size))

    passage = noise(900)
    rows = [
        (i, noise(rng.randrange(300)) + passage[rng.randrange(200) : 900 - rng.randrange(200)] + noise(rng.randrange(300)))
        for i in range(40)
    ]
    rows += [(100, "x" * 1500), (101, "xy" * 600), (102, None), (103, ""), (104, noise(399)), (105, "q" * 400)]
    rows += [(106, passage + noise(200) + passage), (107, ("-" * 70 + "\n") * 20), (108, noise(900)), (109, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as `key`", "2 as `n_bytes`")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_recurring_strings(docs, shard_runs).collect()}
    assert got == without_recurring([(i, (text or "").encode()) for i, text in rows])


def test_recurring_string_across_pieces_of_a_long_text(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefghijklmnop", k=PIECE_BYTES + 5000))
    shared = long[PIECE_BYTES - 700 : PIECE_BYTES + 300]
    docs = spark.createDataFrame([(1, long), (2, shared), (None, "short")], "doc_id long, text string")
    got = {r.doc_id: r for r in remove_recurring_strings(docs).collect()}
    assert (got[1].n_removed, got[1].n_spans, got[2].n_removed) == (1000, 1, 1000)
    assert bytes(got[1].kept).decode() == long.replace(shared, "")
    assert bytes(got[None].kept) == b"short"


def test_no_documents_have_no_recurring_strings(spark):
    assert remove_recurring_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def ranked(docs: list[tuple], queries: dict, most: int) -> list[tuple]:
    counts = [(key, Counter(TERM.findall((text or "").lower()))) for key, text in docs]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(word for _, c in counts for word in c)
    rows = []
    for query, text in queries.items():
        scores = []
        for key, own in counts:
            score = 0
            for word in set(TERM.findall((text or "").lower())) & set(own):
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[word] + 1)))
                norm = 10 + 90 * sum(own.values()) * filled // total
                score += weight * (1_000_000_000 * own[word] // (1000 * own[word] + 8 * norm))
            if score > 0:
                scores.append((-score, key))
        rows += [(query, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:most])]
    return sorted(rows)


def test_ranking_equals_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(80)]
    weights = [1 / (i + 1) for i in range(80)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 30, 200])))) for i in range(400)]
    # Ties: many copies of one text, and a text written in capitals.
    docs += [(1000 + i, "W3-w70, w71") for i in range(30)] + [(2000, None), (2001, "?!")]
    queries = {i: " ".join(rng.sample(words, rng.choice([1, 3, 12]))) for i in range(25)}
    queries.update({90: None, 91: "", 92: "unheard of", 93: "w70 w70 W71"})
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as `rank`", "2 as item_id").repartition(3),
        spark.createDataFrame(list(queries.items()), "item_id long, text string").selectExpr("*", "1 as doc_id"),
    )
    assert sorted(map(tuple, found.collect())) == ranked(docs, queries, 10)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).collect() == []
    assert rank_documents(docs, queries.limit(0)).collect() == []


def test_whitening_equals_double_precision(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 5)) * [5, 3, 2, 1, 0.5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, vectors[0].tolist()) for i in range(40)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [float("-inf")] * 5)]
    rows += [(204, []), (205, [1.0])]
    table = grid_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as n"))
    model = fit_whitening(table)
    grid = np.floor(np.float32(vectors).astype(float) * 256)
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    order = np.argsort(-values)[:4]
    expected = (grid - grid.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order])
    got = {(r.vec_id, r.component): r for r in whiten(table, model).collect()}
    assert len(got) == 4 * 100 and model.n == 60 and model.identity_error < 1e-9
    for i in range(60):
        assert got[i, 1].deviation == int(((60 * grid[i] - grid.sum(axis=0)) ** 2).sum())
        for k in range(4):
            assert abs(got[i, k + 1].whitened) == pytest.approx(abs(expected[i, k]), abs=1e-9)
            assert got[i, k + 1].explained == pytest.approx(values[order[k]] / values.sum())


def test_repeated_and_missing_variances(spark):
    # Four corners of a square in the first two of three dimensions: one double root and one of zero.
    rows = [(i, [float(a), float(b), 7.0]) for i, (a, b) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)])]
    table = grid_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    model = fit_whitening(table)
    assert model.explained == [0.5, 0.5] and model.identity_error < 1e-9
    assert whiten(table, model).count() == 8
    one = table.where("vec_id = 0")
    assert whiten(one, fit_whitening(one)).count() == 0
    none = table.limit(0)
    assert whiten(none, fit_whitening(none)).count() == 0


def test_roots_of_a_known_polynomial():
    # (t - 1) (t - 2)^2 (t - 50)
    roots = largest_roots([200, -404, 258, -55, 1], 4)
    assert [float(r) for r in roots] == pytest.approx([50, 2, 2, 1], abs=1e-25)
