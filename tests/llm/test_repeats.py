"""Repeated passages against comparing all strings, and suffix order against sorting."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from webtally.llm import repeats
from webtally.llm.suffixes import reach, suffix_array

LENGTH = 160


def test_two_stage_order_equals_sorting(spark):
    pick = random.Random(1)
    texts = [b"", b"a", b"aaaa", b"abababab", b"banana" * 9, b"\xff\x00\xff\xff" * 5, b"abcdefghij" * 30]
    texts += [bytes(pick.choices(b"ab\xff\x00", k=pick.randint(1, 300))) for _ in range(60)]
    for t in texts:
        want = sorted(range(len(t)), key=lambda i: t[i:])
        order = suffix_array(t, 400)
        assert order.tolist() == want
        if 0 not in t:
            common = [len(os.path.commonprefix([t[a:], t[b:]])) for a, b in zip(want, want[1:])]
            assert reach(t, order, 400)[1:].tolist() == [c // 8 * 8 for c in common]


def rows() -> list[tuple]:
    """Texts made up for the test: shared passages, loops, copies and odd rows."""
    pick = random.Random(9)
    noise = lambda n: "".join(pick.choices("abcdé fgh\n", k=n))
    passages = [noise(n) for n in (100, 150, 170, 400, 900)]
    made = [None, "", "short", "ab" * 300, "x" * 159, "x" * 160, "x" * 161, passages[4], passages[4]]
    made += [noise(pick.randint(0, 300)) + pick.choice(passages) + noise(pick.randint(0, 200)) for _ in range(50)]
    return [(i, t) for i, t in enumerate(made)] + [(7, "other"), (None, passages[3]), (None, None)]


@pytest.mark.parametrize("most", [repeats.MOST_BLOCKS, 3])
def test_removed_bytes_equal_comparing_all_strings(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_BLOCKS", most)
    texts = [(t or "").encode() for _, t in rows()]
    times = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    want = []
    for (doc_id, _), t in zip(rows(), texts):
        gone = {k for i in range(len(t) - LENGTH + 1) if times[t[i:i + LENGTH]] > 1 for k in range(i, i + LENGTH)}
        spans = sum(k - 1 not in gone for k in gone)
        want.append((str(doc_id), spans, bytes(b for k, b in enumerate(t) if k not in gone)))
    docs = spark.createDataFrame(rows(), "doc_id long, text string").selectExpr("*", "1 as mark", "2 as spans")
    got = repeats.without_repeats(docs, LENGTH).collect()
    assert sorted((str(r.doc.doc_id), len(r.spans or []), bytes(r.kept)) for r in got) == sorted(want)
    assert repeats.without_repeats(docs.filter("false"), LENGTH).count() == 0
