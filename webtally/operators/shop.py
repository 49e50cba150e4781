"""Shop activity: per-gender action counts, top categories, the gender feed
and a gender model for shoppers whose gender is unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.operators.common import numbered, top_n_per_group
from webtally.sources.loaders import csv_fields

BUY = 2


def actions_by_gender(shop: DataFrame) -> DataFrame:
    return shop.groupBy("gender", "action").agg(F.count(F.lit(1)).alias("n"),
                                                F.count_distinct("user_id").alias("users"))


def top_categories_by_gender(shop: DataFrame, n: int = 10) -> DataFrame:
    buys = shop.filter((F.col("action") == BUY) & F.col("gender").isin(0, 1)
                       & F.col("cat_id").isNotNull())
    counts = buys.groupBy("gender", "cat_id").agg(F.count(F.lit(1)).alias("buys"))
    ranked = top_n_per_group(counts, n, ["gender"], [F.col("buys").desc(), F.col("cat_id").asc()])
    return ranked.select("gender", "rank", "cat_id", "buys")


GENDER_FIELD = 9
HEADER_VALUE = "gender"


def gender_messages(shop_lines: DataFrame) -> DataFrame:
    """The gender field of every CSV record, numbered in (file, row_no) order.

    Empty lines give no record; records with fewer than ten fields give '';
    records whose value is the header word are dropped wherever they are.
    """
    recs = shop_lines.filter(F.col("line") != "").select(
        "file", "row_no", F.coalesce(F.get(csv_fields(F.col("line")), GENDER_FIELD), F.lit(""))
        .alias("value"))
    kept = recs.filter(F.col("value") != HEADER_VALUE)
    return numbered(kept, "file", "row_no").select("seq", "file", "row_no", "value")
