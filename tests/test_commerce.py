"""User and order statistics on small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from webtally.operators import commerce as C
from webtally.plans import commerce

USER_COLS = "line_id long, userId string, gender string, age int, registerDate string, " \
            "role string, region string"
DEAL_COLS = "line_id long, orderId string, orderDate string, productId int, price int, " \
            "userId string"


def users(spark, rows):
    return spark.createDataFrame(rows, USER_COLS)


def deals(spark, rows):
    return spark.createDataFrame(rows, DEAL_COLS)


def test_year_buyers_count_rows_and_distinct_users(spark):
    u = users(spark, [(1, "7", "F", 30, "2001-1-1", "R1", "G1")])
    d = deals(spark, [(1, "a", "2015-1-2", 1, 10, "7"), (2, "b", "2015-3-4", 1, 20, "7"),
                      (3, "c", "2015-3-4", 1, 20, "99")])
    r = C.year_order_buyers(u, d).first()
    assert (r.order_rows, r.distinct_users) == (2, 1)
    none = C.year_order_buyers(u, deals(spark, [])).first()
    assert (none.order_rows, none.distinct_users) == (0, 0)


def test_user_number_matches_leading_zero_but_join_is_exact(spark):
    u = users(spark, [(1, "01", "F", 30, "2001-1-1", "R1", "G1")])
    d = deals(spark, [(1, "a", "2015-1-2", 1, 10, "1"), (2, "b", "2015-1-2", 2, 30, "01")])
    assert [r.orderId for r in C.user_orders(u, d, 1).collect()] == ["b"]
    assert C.user_price_stats(u, d, 10).count() == 0


def test_one_pass_statistics_match_the_separate_queries(spark):
    u = users(spark, [(1, "10", "F", 30, "2001-1-1", "R1", "G1"),
                      (2, "10", "F", 30, "2001-1-1", "R1", "G2"),
                      (3, "5", "M", 40, "2002-2-2", "R2", "G1")])
    d = deals(spark, [(1, "a", "2015-1-2", 1, 10, "10"), (2, "b", "2014-1-2", 1, 30, "10"),
                      (3, "c", "2015-1-2", 1, 50, "5"), (4, "d", "2014-5-5", 1, 70, "8")])
    s = C.user_deal_statistics(u, d).first()
    yb = C.year_order_buyers(u, d).first()
    ps = C.user_price_stats(u, d, 10).first()
    assert (s.order_rows_2015, s.buyers_2015) == (yb.order_rows, yb.distinct_users) == (3, 2)
    assert s.orders_2014 == C.count_year_orders(d).first().n == 2
    assert (s.user10_max, s.user10_min, s.user10_avg) == \
        (ps.max_price, ps.min_price, ps.avg_price) == (30, 10, 20.0)


def test_merging_batches_equals_one_load(spark):
    rows = [(1, "1", "F", 30, "2001-1-1", "R1", "G1"), (2, "2", "M", 40, "2002-2-2", "R2", "G2"),
            (3, "1", "F", 30, "2001-1-1", "R1", "G1"), (4, "3", "F", 20, "2003-3-3", "R3", "G3"),
            (5, "2", "M", 40, "2002-2-2", "R2", "G5"), (6, "1", "F", 30, "2001-1-1", "R1", "G1"),
            (7, "3", "F", 20, "2003-3-3", "R3", "G3")]
    whole = {tuple(r) for r in C.current_users(users(spark, rows)).collect()}
    current = C.current_users(users(spark, rows[:2]))
    for batch in (rows[2:4], rows[4:5], rows[5:]):
        current = C.merge_users(current, users(spark, batch))
    assert {tuple(r) for r in current.collect()} == whole
    again = C.merge_users(current, users(spark, rows[5:]))
    assert {tuple(r) for r in again.collect()} == whole
    changed = {r.userId: (r.versions, r.changed) for r in C.current_users(users(spark, rows))
               .collect()}
    assert changed == {"1": (3, False), "2": (2, True), "3": (2, False)}


def test_region_role_cube_and_orphans(spark):
    u = users(spark, [(1, "1", "F", 30, "2001-1-1", "R1", "G1"),
                      (2, "2", "M", 40, "2002-2-2", "R2", "G1")])
    d = deals(spark, [(1, "a", "2015-1-2", 1, 10, "1"), (2, "b", "2014-1-2", 1, 30, "2"),
                      (3, "c", "2014-1-2", 1, 5, "9")])
    cube = {(r.region, r.role): (r.orders, r.revenue) for r in
            C.orders_by_region_role(u, d).collect()}
    assert cube == {("G1", "R1"): (1, 10), ("G1", "R2"): (1, 30), ("G1", None): (2, 40),
                    (None, "R1"): (1, 10), (None, "R2"): (1, 30), (None, None): (2, 40)}
    assert [r.orderId for r in C.orphan_deals(u, d).collect()] == ["c"]


def test_report_lines(spark):
    stats = spark.createDataFrame([("10", 30, 10, 20.0)],
                                  "userId string, max_price int, min_price int, avg_price double")
    assert C.price_stats_lines(stats).first().line == \
        "userId: 10, maxPrice: 30, minPrice: 10, averPrice: 20.0"
    from webtally.operators.population import person_lines
    people = spark.createDataFrame([("1", "M", None)], "id string, gender string, height string")
    assert person_lines(people).first().line == "1, M, null"


def test_user_documents_hold_whole_histories(spark):
    u = users(spark, [(1, "7", "F", 30, "2001-1-1", "R1", "G1"), (2, "7", "F", 31, "2001-1-1", "R1", "G1"),
                      (3, "07", "M", 5, "2001-1-1", "R1", "G1")])
    d = deals(spark, [(i, f"o{i % 3}", "2015-1-2", 1, i, "7") for i in range(300, 0, -1)] + [(999, "x", "2015-1-2", 1, 5, "8")])
    got = {r.userId: r for r in C.user_documents(u, d).collect()}
    assert got.keys() == {"7", "07"} and got["7"].age == 31
    assert [o.line_id for o in got["7"].orders] == list(range(1, 301)) and got["7"].orders[4].orderId == "o2"
    assert (got["7"].order_count, got["7"].spend) == (300, 300 * 301 // 2)
    assert (got["07"].orders, got["07"].order_count, got["07"].spend) == ([], 0, 0)


def test_written_user_documents_equal_the_tables(spark, sf0001):
    found = commerce.user_order_documents(spark, sf0001).cache()
    want = C.user_documents(commerce.load_user_table(spark, sf0001), commerce.load_deal_table(spark, sf0001))
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0
    known = found.agg(F.sum("order_count")).first()[0]
    assert known + commerce.orphan_deals(spark, sf0001).count() == commerce.load_deal_table(spark, sf0001).count()
    keys = spark.read.text(found.inputFiles()).filter(~F.col("value").contains('"region":'))
    assert keys.count() == 0
