"""Near-duplicate groups, repeated passages and benchmark hits against brute force. All texts are
made up for the tests."""

import random
import re
from collections import Counter

import pytest

from skuforge.llm.decontamination import find_contamination
from skuforge.llm.jaccard_join import similar_groups
from skuforge.llm.phrase_dedup import remove_repeated_passages

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def near_copies() -> list[tuple]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = []
    for _ in range(30):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 8, 15, 22, 40, 80]))
        for _ in range(6):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                at = rng.randrange(len(words))
                words[at : at + 1] = [words[at], rng.choice(vocabulary)]
            rows.append((len(rows), " ".join(words)))
    return [*rows, (-1, None), (-2, ""), (-3, " \n")]


def shingles(text: str | None, size: int) -> frozenset:
    words = SPACED.findall((text or "").lower())
    return frozenset(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


@pytest.mark.parametrize("percent, size", [(90, 3), (80, 5)])
def test_groups_equal_brute_force(spark, percent, size):
    rows = near_copies()
    sets = {i: shingles(text, size) for i, text in rows}
    group = {i: i for i in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as component_id", "1 as n_shingles")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, percent, size).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_passages_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["a", "b", "é"][: 1 + i % 3], k=rng.choice([0, 20, 21, 40, 90])))) for i in range(30)]
    rows += [(100 + i, " \t".join(["x"] * 30 + rows[i][1].split() + ["y"] * i)) for i in range(30)]
    rows.append((-1, None))
    seen, expected = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words, covered = SPACED.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            covered |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(covered), " ".join(w for at, w in enumerate(words) if at not in covered))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.kept_text) for r in got} == expected


def test_benchmark_hits(spark):
    docs = [
        (1, "x Foo bar. baz", "a"),
        (2, None, "a"),
        (3, "", "a"),
        (4, "foo bar baz foo bar baz q", "a"),
        (4, "foo bar baz foo bar baz q", "a"),
        (None, "One", "a"),
        (5, "a " * 5000, "a"),
        (6, "a a a a a a a a a", "a"),
    ]
    items = [(1, "Foo BAR baz"), (2, "one"), (3, None), (4, "..."), (5, "a " * 40), (None, "q")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, items string")
    items = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in find_contamination(docs, items).collect())
    assert got == Counter(
        {
            (1, 4, 3, ("1",)): 1,
            (2, 0, 0, ()): 1,
            (3, 0, 0, ()): 1,
            (4, 7, 7, ("1",)): 2,
            (None, 1, 1, ("2",)): 1,
            (5, 5000, 5000, ("5",)): 1,
            (6, 9, 0, ()): 1,
        }
    )


@pytest.mark.parametrize("operator", [similar_groups, remove_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
