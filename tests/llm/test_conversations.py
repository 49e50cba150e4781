"""Repairs of conversations equal the best of all repairs.  All turns are made up."""

from __future__ import annotations

import itertools
import random

from webtally.llm.conversations import cheapest_edits, repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_best(turns):
    """Least (cost, letters) over all edits, one turn after the other."""
    def inserted(best):
        for _ in range(3):
            for last, (cost, letters) in list(best.items()):
                role = FOLLOWS[last][-1]
                best[role] = min(best.get(role, (10**9, "")), (cost + 5, letters + "I"))
        return best

    best = inserted({"": (0, "")})
    for initial, fault in turns:
        after = {}

        def reach(role, cost, letters):
            after[role] = min(after.get(role, (10**9, "")), (cost, letters))

        for last, (cost, letters) in best.items():
            reach(last, cost + 2, letters + "D")
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                reach(FOLLOWS[last][-1], cost + 1 + extra, letters + "R")
                if initial and initial in FOLLOWS[last]:
                    reach(initial, cost + extra, letters + "K")
        best = inserted(after)
    return min(best[last] for last in ("", "a") if last in best)


def test_both_searches_find_the_least_of_all_cheapest_repairs():
    kinds = [(role, fault) for role in "suax" for fault in (None, "truncated")] + [("u", "blank")]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert cheapest_edits(list(turns)) == plain_best(turns), turns
    draw = random.Random(3)
    for n in (7, 12, 40, 400):
        for _ in range(100 if n < 400 else 5):
            turns = [draw.choice(kinds) for _ in range(n)]
            assert cheapest_edits(turns) == plain_best(turns), turns


def test_a_very_long_conversation():
    turns = [("u", None), ("a", None), ("u", "blank")] * 50_000
    assert cheapest_edits(turns) == (100_000, "KKD" * 50_000)


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "user", "Two."), (2, 5, "assistant", "cut sh"),
        (3, None, "user", None), (3, None, None, "Nobody said this."),
        (4, 1, "assistant", "An answer."),
        (None, 7, "user", " \n"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as seq", "'x' as audit")
    reports, turns = repair(df)
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (3, 0, 1, 1, 2, 5, "KDRD")
    assert found[3] == (0, 1, 0, 0, 1, 4, "DD")
    assert found[4] == (0, 0, 0, 0, 0, 2, "D")
    assert found[None] == (0, 1, 0, 0, 0, 2, "D")
    got = [tuple(r) for r in turns.orderBy("conv_id", "seq").collect()]
    assert got[3:] == [(2, 0, "K", "user", "One."), (2, 1, "R", "assistant", "Two.")]
    assert [r[3] for r in got[:3]] == ["system", "user", "assistant"]


def test_inserted_turn_is_empty(spark):
    words = [("system", "Help."), ("user", "A."), ("assistant", "B."), ("assistant", "C.")]
    df = spark.createDataFrame([(1, i, *w) for i, w in enumerate(words)], "conv_id long, turn long, role string, text string")
    assert repair(df)[0].first().audit == "KKDK"  # dearer repairs insert a turn
    assert cheapest_edits([("u", "truncated")] * 1) == (2, "D")


def test_no_conversations(spark):
    reports, turns = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.count() == 0 and turns.count() == 0
