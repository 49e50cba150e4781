"""The similarity join against comparing every pair, and graph components."""

from __future__ import annotations

import random

import pytest

from webtally.llm import near_duplicates
from webtally.llm.common import words_of
from webtally.llm.components import connected_components


def rows() -> list[tuple]:
    """Texts made up for the test: edited copies, exact copies, odd and null rows."""
    pick = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    made = []
    for _ in range(12):
        base = pick.choices(words, k=pick.choice([3, 6, 40, 120, 300]))
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 5])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            made.append(" ".join(copy))
    made += [None, "", "  ,;", "one", "One!", "a b c d e", "A b C d e.", "é " * 40, "é " * 41]
    return [(i, t) for i, t in enumerate(made)] + [(3, made[3]), (3, "w1 w2 other text"), (None, made[5]), (None, None)]


def ngrams(text: str | None) -> set:
    w = words_of((text or "").encode())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def linked(a: set, b: set) -> bool:
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_NGRAMS, 400])
def test_links_and_groups_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", block)
    docs = spark.createDataFrame(rows(), "doc_id long, text string").selectExpr("*", "1 as words", "'x' as class")
    sets = [(i, ngrams(t)) for i, t in rows()]
    groups = list(range(len(sets)))
    links = [[k for k, (_, b) in enumerate(sets) if k != j and linked(a, b)] for j, (_, a) in enumerate(sets)]
    for _ in sets:
        groups = [min([groups[j], *(groups[k] for k in links[j])]) for j in range(len(sets))]
    first = {g: min([i for h, (i, _) in zip(groups, sets) if h == g and i is not None], default=None) for g in groups}
    want = sorted((str(i), str(first[g]), len(own)) for (i, _), g, own in zip(sets, groups, links))
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in got) == want
    assert near_duplicates.near_duplicates(docs.filter("false")).count() == 0


def test_many_short_near_copies_never_meet_in_one_task(spark, monkeypatch):
    compare = near_duplicates._compare

    def bounded(threshold):
        inner = compare(threshold)

        def check(table):
            assert len(table) < 5000, f"{len(table)} texts in one task"
            return inner(table)

        return check

    monkeypatch.setattr(near_duplicates, "_compare", bounded)
    n = 6000  # texts of 13 words that differ in the last one share 8 of 10 runs
    docs = spark.range(n).selectExpr("id as doc_id", "concat('a b c d e f g h i j k l w', id) as text")
    got = near_duplicates.near_duplicates(docs).groupBy("class_id", "n_links", "n_texts").count().collect()
    assert [tuple(r) for r in got] == [(0, n - 1, n - 1, n)]


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    got = connected_components(spark.createDataFrame([*chain, *star, (200, 200), (7, 3)], "a long, b long"))
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert {r.node: r.component for r in got.collect()} == want
