"""Forecasts and segments: order volume, next-day page views, user spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions import logline as L
from webtally.operators import commerce as C
from webtally.operators import forecast as FC
from webtally.operators import recommend as R
from webtally.operators import returning
from webtally.operators.weblog import timed_lines
from webtally.plans.commerce import load_deal_table, load_user_table
from webtally.plans.shop import read_shop_csv
from webtally.sources.tables import read_table


def order_volume_forecast(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """Monthly orders and revenue, with the next ``horizon`` months forecast."""
    return FC.forecast_monthly(FC.monthly_orders(load_deal_table(spark, base_dir)), horizon)


def page_view_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day hourly page views per page from the hourly history."""
    lines = read_table(spark, base_dir, "access_log")
    timed = timed_lines(lines, L.page(F.col("value")).alias("page")) \
        .filter(F.col("page").isNotNull())
    return FC.forecast_next_day(FC.hourly_page_views(timed))


def user_spend_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Spending segments of known users by age, order count and average price."""
    users = C.current_users(load_user_table(spark, base_dir)).select("userId", "age")
    summary = C.user_spend_summary(load_user_table(spark, base_dir),
                                   load_deal_table(spark, base_dir))
    return FC.spend_segments(users, summary, k)


def category_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten categories for each shopper, learned from all months before the newest."""
    activity = read_shop_csv(spark, base_dir).filter("user_id IS NOT NULL AND cat_id IS NOT NULL")
    return R.category_recommendations(R.before_last_month(activity)[0])


def returning_buyer_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each buyer of the months before the newest is to buy again in that one."""
    activity = read_shop_csv(spark, base_dir).filter("user_id IS NOT NULL")
    return returning.returning_buyers(R.before_last_month(activity)[0])
