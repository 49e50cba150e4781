"""Seeded table generators for population, users and orders.

Values are drawn from a hash of (seed, column, id), so a table is the same
whatever the number of partitions or executors, and generation is a plain
``spark.range`` job that scales with the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def draw(seed: int, column: str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi] from a hash of (seed, column, id)."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column),
                                             F.col("id").cast("string"))), 1, 8), 16, 10)
    return (F.lit(lo) + F.pmod(h.cast("bigint"), F.lit(hi - lo + 1))).cast("int")


def population(spark: SparkSession, n: int, seed: int = 1) -> DataFrame:
    """id 1..n, gender F for even ids and M for odd, height 152..233."""
    ids = spark.range(1, n + 1)
    return ids.select(F.col("id").cast("string").alias("id"),
                      F.when(F.col("id") % 2 == 0, "F").otherwise("M").alias("gender"),
                      draw(seed, "height", 152, 233).cast("string").alias("height"))


def _date(seed: int, column: str) -> Column:
    return F.concat_ws("-", draw(seed, column + "y", 2000, 2017).cast("string"),
                       draw(seed, column + "m", 1, 12).cast("string"),
                       draw(seed, column + "d", 1, 28).cast("string"))


def users(spark: SparkSession, n: int, seed: int = 1) -> DataFrame:
    ids = spark.range(1, n + 1)
    return ids.select(
        F.col("id").cast("string").alias("userId"),
        F.when(draw(seed, "gender", 0, 1) == 0, "F").otherwise("M").alias("gender"),
        draw(seed, "age", 20, 60).alias("age"), _date(seed, "reg").alias("registerDate"),
        F.concat(F.lit("ROLE_"), draw(seed, "role", 1, 5).cast("string")).alias("role"),
        F.concat(F.lit("REG_"), draw(seed, "region", 1, 5).cast("string")).alias("region"))


def deals(spark: SparkSession, n_users: int, n_deals: int, seed: int = 1) -> DataFrame:
    ids = spark.range(1, n_deals + 1)
    return ids.select(
        F.col("id").cast("string").alias("orderId"), _date(seed, "order").alias("orderDate"),
        draw(seed, "product", 1, 10).alias("productId"), draw(seed, "price", 10, 2000)
        .alias("price"), draw(seed, "user", 1, n_users).cast("string").alias("userId"))
