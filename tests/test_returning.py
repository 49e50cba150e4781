"""Returning buyers: forecasts beat the overall share in the month that was held out."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from webtally.operators import recommend as R
from webtally.operators.returning import returning_buyers
from webtally.plans import insights, shop


def test_forecasts_of_the_held_out_month(spark):
    base = os.path.join(data_root(), "sf0.1")
    history, held_out = R.before_last_month(shop.read_shop_csv(spark, base).filter("user_id IS NOT NULL"))
    found = insights.returning_buyer_prediction(spark, base).cache()
    buys = history.filter("action = 2").groupBy("user_id").agg(F.count("*").alias("past_buys"))
    assert found.select("user_id", "past_buys").exceptAll(buys).count() == 0 and found.count() == buys.count()
    back = held_out.filter("action = 2").select("user_id", F.lit(1).alias("y")).distinct()
    scored = found.join(back, "user_id", "left").fillna(0, ["y"])
    error, share = scored.agg(F.avg((F.col("y") - F.col("p_return")) ** 2), F.avg("y")).first()
    assert error <= 0.9 * share * (1 - share)
    assert found.filter("p_return IS NULL OR p_return NOT BETWEEN 0 AND 1").count() == 0


def test_short_histories(spark):
    activity = "user_id long, month int, action int"
    assert returning_buyers(spark.createDataFrame([], activity)).count() == 0
    one_month = returning_buyers(spark.createDataFrame([(1, 5, 2), (1, 5, 2), (2, 5, 0), (3, 5, 2), (None, 5, 2), (4, None, 2)], activity))
    chances = {r.user_id: (r.past_buys, r.p_return) for r in one_month.collect()}
    assert chances.keys() == {1, 3} and chances[1][0] == 2 and 0 < chances[3][1] < chances[1][1] < 1
    nobody_back = returning_buyers(spark.createDataFrame([(1, 5, 2), (2, 6, 0), (3, 6, 2)], activity))
    assert sorted(r.user_id for r in nobody_back.collect()) == [1, 3]
