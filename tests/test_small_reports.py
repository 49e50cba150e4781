"""People by age and shop activity by gender, on rows with results worked out by hand."""

from __future__ import annotations

from webtally.operators import people as P
from webtally.operators import shop as S


def test_people_by_age(spark):
    people = spark.createDataFrame(
        [(1, "a", 21), (2, "b", 22), (3, None, 22), (4, "d", None), (5, "e", None), (5, "e", 80)],
        "line_id long, name string, age int")
    assert {tuple(r) for r in P.over_age(people).collect()} == {(2, "b", 22), (3, None, 22), (5, "e", 80)}
    assert {r.age: r.n for r in P.count_by_age(people).collect()} == {21: 1, 22: 2, None: 2, 80: 1}
    assert tuple(P.people_summary(people).first()) == (6, 5, 3, 2, 4)


def test_shop_activity_by_gender(spark):
    rows = [(1, 0, 2, 7), (1, 0, 2, 7), (2, 0, 2, 5), (3, 0, 2, 6), (3, 0, 2, 6), (4, 1, 2, 5),
            (4, 1, 0, 5), (5, 2, 2, 5), (None, None, 2, 5), (6, 1, 2, None)]
    shop = spark.createDataFrame(rows, "user_id long, gender int, action int, cat_id int")
    got = {(r.gender, r.action): (r.n, r.users) for r in S.actions_by_gender(shop).collect()}
    assert got == {(0, 2): (5, 3), (1, 2): (2, 2), (1, 0): (1, 1), (2, 2): (1, 1), (None, 2): (1, 0)}
    best = {(r.gender, r["rank"]): (r.cat_id, r.buys) for r in S.top_categories_by_gender(shop, 2).collect()}
    assert best == {(0, 1): (6, 2), (0, 2): (7, 2), (1, 1): (5, 1)}
