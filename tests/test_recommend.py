"""Recommendations beat what is common; pairs and funnels equal plain counts."""

from __future__ import annotations

import collections
import itertools
import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_root
from webtally.operators import recommend as R
from webtally.plans import insights, shop

ACTIVITY = "user_id long, cat_id int, month int, day int, action int"


def test_recommendations_beat_the_most_common_categories(spark):
    base = os.path.join(data_root(), "sf0.1")
    found = insights.category_recommendations(spark, base).cache()
    history, held_out = R.before_last_month(shop.read_shop_csv(spark, base).filter("user_id IS NOT NULL AND cat_id IS NOT NULL"))
    assert found.select("user_id", "rank").distinct().count() == found.select("user_id", "cat_id").distinct().count() == found.count()
    assert found.agg(F.max("rank")).first()[0] == 10 and found.count() == 10 * history.select("user_id").distinct().count()
    rows = held_out.join(history.select("user_id").distinct(), "user_id").select("user_id", "cat_id").cache()
    common = history.groupBy("cat_id").count().orderBy(F.desc("count"), "cat_id").limit(10)
    hits, plain = rows.join(found, ["user_id", "cat_id"]).count(), rows.join(common, "cat_id").count()
    assert hits - plain >= 0.03 * rows.count()


def test_no_history_gives_no_recommendations(spark):
    one_month = spark.createDataFrame([(1, 1, 5, 1, 0)], ACTIVITY)
    assert R.category_recommendations(R.before_last_month(one_month)[0]).count() == 0


def test_pairs_with_a_shopper_who_buys_everything(spark):
    draw = random.Random(5)
    baskets = {0: set(range(60))} | {u: {draw.randrange(60) for _ in range(draw.randrange(6))} for u in range(1, 80)}
    rows = [(u, c, 5, 1, R.BUY) for u, cats in baskets.items() for c in cats] * 2
    rows += [(None, 1, 5, 1, R.BUY), (3, None, 5, 1, R.BUY), (99, 1, 5, 1, 0)]
    want = collections.Counter(p for cats in baskets.values() for p in itertools.combinations(sorted(cats), 2))
    single = collections.Counter(c for cats in baskets.values() for c in cats)
    everyone = sum(bool(cats) for cats in baskets.values())
    for part in (7, 500):
        got = R.bought_together(spark.createDataFrame(rows, ACTIVITY), part).collect()
        assert {(r.cat_a, r.cat_b): r.buyers for r in got} == want and len(got) == len(want)
        for r in got:
            assert (r.buyers_a, r.buyers_b) == (single[r.cat_a], single[r.cat_b])
            assert abs(r.lift - r.buyers * everyone / (r.buyers_a * r.buyers_b)) < 1e-9


def test_funnel_matches_a_plain_walk(spark):
    draw = random.Random(6)
    rows = [(draw.randrange(12), draw.randrange(3), draw.randrange(4, 6), draw.randrange(1, 9), draw.randrange(4)) for _ in range(260)]
    want = collections.defaultdict(collections.Counter)
    for user, cat in {r[:2] for r in rows}:
        days = collections.defaultdict(list)
        for r in rows:
            if r[:2] == (user, cat):
                days["choose" if r[4] in (1, 3) else r[4]].append(r[2:4])
        if not days[0]:
            continue
        seen = min(days[0])
        chosen = min((d for d in days["choose"] if d >= seen), default=None)
        buyer = chosen is not None and any(d >= chosen for d in days[2])
        want[cat].update(viewers=1, choosers=chosen is not None, buyers=buyer, direct_buyers=not buyer and any(d >= seen for d in days[2]))
    for r in R.purchase_funnel(spark.createDataFrame(rows + rows[:50], ACTIVITY)).collect():
        w = want.pop(r.cat_id)
        assert (r.viewers, r.choosers, r.buyers, r.direct_buyers) == tuple(w[k] for k in ("viewers", "choosers", "buyers", "direct_buyers"))
        assert r.share == (r.buyers + r.direct_buyers) / r.viewers
    assert not want
