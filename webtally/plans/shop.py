"""Shop activity jobs over landed CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.operators import gender_model as G
from webtally.operators import recommend as R
from webtally.operators import shop as S
from webtally.sources.loaders import Loaded, load_shop_csv
from webtally.session import new_work_dir
from webtally.sources.tables import read_table
from webtally.streaming.shop_dashboard import publish_messages


def load_shop(spark: SparkSession, base_dir: str) -> Loaded:
    return load_shop_csv(read_table(spark, base_dir, "shop_log"))


def read_shop_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_shop(spark, base_dir).table


def shop_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_shop(spark, base_dir).quarantine


def shop_actions_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.actions_by_gender(read_shop_csv(spark, base_dir))


def top_categories_by_gender(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return S.top_categories_by_gender(read_shop_csv(spark, base_dir), n)


def shop_log_to_gender_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish field 9 of each CSV record to the gender topic, headers dropped."""
    messages = S.gender_messages(read_table(spark, base_dir, "shop_log"))
    publish_messages(messages, new_work_dir(spark, "gender_topic"), 0)
    return messages


def gender_from_shopping(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.predict_gender(read_shop_csv(spark, base_dir))


def categories_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories that the same shoppers buy, for cross-selling."""
    return R.bought_together(read_shop_csv(spark, base_dir))


def shop_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, how many shoppers go from viewing to choosing to buying."""
    return R.purchase_funnel(read_shop_csv(spark, base_dir))
