"""Every line that a loader rejects, kept in one table to be mended and loaded again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.plans import commerce, people, population, shop
from webtally.session import new_work_dir
from webtally.sources.versions import read_version, store_version

REJECTS = {
    "user_lines": commerce.user_quarantine,
    "deal_lines": commerce.deal_quarantine,
    "population_lines": population.population_quarantine,
    "people_lines": people.people_text_quarantine,
    "people_json": people.people_json_quarantine,
    "shop_log": shop.shop_quarantine,
}

# The loaders' reasons by what has to be mended.
FAULTS = {"field_count": ["too_few_fields", "wrong_field_count"],
          "bad_number": ["bad_age", "bad_product", "bad_price"],
          "not_json": ["not_json_object"]}


def keep_rejects(spark: SparkSession, base_dir: str, table: str, source: str) -> None:
    """Load ``source`` and replace its part of ``table`` by the lines it rejects now."""
    rows = REJECTS[source](spark, base_dir)
    by_file = "file" in rows.columns
    reason = F.coalesce(*[F.when(F.col("reason").isin(*names), fault) for fault, names in FAULTS.items()], "reason")
    store_version(rows.select(
        F.lit(source).alias("source"), (F.col("file") if by_file else F.lit("")).alias("file"),
        F.col("row_no" if by_file else "line_id").alias("line_no"), reason.alias("reason"), "value"), f"{table}/{source}")


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The rejected lines of all sources."""
    return reduce(DataFrame.unionByName, [read_version(spark, f"{table}/{source}") for source in REJECTS])


def rejected_input_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all landed text, JSON and CSV tables and return what they reject."""
    table = new_work_dir(spark, "rejected_input_lines")
    for source in REJECTS:
        keep_rejects(spark, base_dir, table, source)
    return read_rejects(spark, table)
