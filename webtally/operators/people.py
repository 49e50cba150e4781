"""People tables read from text and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def over_age(people: DataFrame, limit: int = 21) -> DataFrame:
    return people.filter(F.col("age") > limit).select("line_id", "name", "age")


def count_by_age(people: DataFrame) -> DataFrame:
    """Rows per age; unknown (NULL) age is its own group."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def people_summary(people: DataFrame) -> DataFrame:
    """Row counts of the JSON job: all, named, over 21, unknown age, age groups."""
    return people.agg(
        F.count(F.lit(1)).alias("people"),
        F.count("name").alias("named"),
        F.count(F.when(F.col("age") > 21, 1)).alias("over_21"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("unknown_age"),
        (F.count_distinct("age")
         + F.coalesce(F.max(F.when(F.col("age").isNull(), 1).otherwise(0)), F.lit(0)))
        .cast("bigint").alias("ages"))


def number_schema_rows(key_types: DataFrame) -> DataFrame:
    """Add a 1-based position in key order; the input has one row per key."""
    w = Window.orderBy("name")
    return key_types.withColumn("position", F.row_number().over(w).cast("int")) \
        .select("position", "name", "type", "nullable")
