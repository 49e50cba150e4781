"""Benchmark hits against looking for every item window in every text."""

from __future__ import annotations

import random

from webtally.llm import decontaminate
from webtally.llm.common import words_of

# Items and documents made up for the test.
WORDS = ["the", "Of", "é", "É", "10", "word", "x", "İs", "ΣΑΣ", "end"]
ITEMS = [" ".join(random.Random(n).choices(WORDS, k=n)) for n in (30, 12, 10, 9, 4, 3, 25)]


def documents() -> list[tuple]:
    pick = random.Random(4)
    made = [None, "", " .,", "word", ITEMS[0], ITEMS[0].upper(), ITEMS[1] + " ", ITEMS[3], ITEMS[4] + "-" + ITEMS[4],
            ITEMS[0].replace(" ", "'"), ITEMS[6].replace(" ", ".")]  # a sigma's small form depends on such signs
    for _ in range(60):
        item = pick.choice(ITEMS).split()
        cut = pick.randint(0, len(item) // 2)
        made.append(", ".join([*pick.choices(WORDS, k=pick.randint(0, 40)), *item[cut:], *pick.choices(WORDS, k=5)]))
    return [(i, t) for i, t in enumerate(made)] + [(4, made[4]), (None, made[5]), (5, made[8])]


def expected(text: str | None, items: list[tuple]) -> tuple:
    own, hit, found = words_of((text or "").encode()), set(), set()
    for item_id, item in items:
        w = words_of((item or "").encode())
        n = min(len(w), decontaminate.SPAN)
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found |= {str(item_id)} - {"None"}
    return len(own), len(hit), sorted(found)


def test_hits_equal_looking_everywhere(spark):
    items = [*enumerate(ITEMS), (7, None), (8, "?!"), (9, ITEMS[1]), (None, ITEMS[6])]
    docs = spark.createDataFrame(documents(), "doc_id long, text string").selectExpr("*", "1 as key", "2 as found")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for chosen in (items, items[:3], items[7:9]):
        got = decontaminate.contamination(docs, spark.createDataFrame(chosen, benchmark.schema)).collect()
        want = sorted((str(i), *expected(t, chosen)) for i, t in documents())
        assert sorted((str(r.doc.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == want
    assert decontaminate.contamination(docs.filter("false"), benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.filter("false")).filter("n_hit > 0").count() == 0
