"""Population statistics over the ``id, gender, height`` string table.

Heights are text.  Numeric tests read the white-space-trimmed text as a
decimal number (non-numbers never pass); ``max`` and sorting by the text
compare code points, as the original job did, so '99' beats '233'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions.text import parse_decimal
from webtally.operators.common import top_n


def height_number():
    """The height text, white-space trimmed, read as a decimal number."""
    return parse_decimal(F.col("height"))


def count_by_gender(people: DataFrame) -> DataFrame:
    return people.groupBy("gender").agg(F.count(F.lit(1)).alias("n"))


def men_taller_than(people: DataFrame, limit: float = 210) -> DataFrame:
    return people.filter((F.col("gender") == "M") & (height_number() > F.lit(limit)))


def count_tall_men(people: DataFrame, limit: float = 180) -> DataFrame:
    return men_taller_than(people, limit).agg(F.count(F.lit(1)).alias("n"))


def avg_male_height(people: DataFrame) -> DataFrame:
    return people.filter(F.col("gender") == "M").agg(F.avg(height_number()).alias("avg_height"))


def max_female_height(people: DataFrame) -> DataFrame:
    return people.filter(F.col("gender") == "F").agg(
        F.max("height").alias("max_text"), F.max(height_number()).alias("max_numeric"))


def tallest(people: DataFrame, n: int = 50, numeric: bool = False) -> DataFrame:
    """The first n people by height, descending; ties by id then line_id."""
    key = F.desc_nulls_last(height_number()) if numeric else F.col("height").desc()
    ranked = top_n(people, n, [key, F.col("id").asc(), F.col("line_id").asc()])
    return ranked.select("rank", "line_id", "id", "gender", "height")


def height_histogram(people: DataFrame, width: int = 10) -> DataFrame:
    sized = people.filter(F.col("gender").isin("F", "M")).withColumn("h", height_number()) \
        .filter(F.col("h").isNotNull())
    bucket = (F.floor(F.col("h") / width) * width).cast("int")
    return sized.groupBy("gender", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def approx_height_quantiles(people: DataFrame, qs=(0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Per-gender height quantiles from Spark's mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and task, so no group is ever sorted whole; the rank error is at most
    1/accuracy of the group size.
    """
    sized = people.filter(F.col("gender").isin("F", "M")).withColumn("h", height_number()) \
        .filter(F.col("h").isNotNull())
    agg = sized.groupBy("gender").agg(
        F.percentile_approx("h", list(qs), accuracy).alias("__q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("__q").alias("height"))
    return agg.select("gender", F.inline(pairs)).select("gender", "q", "height")


def population_summary(people: DataFrame) -> DataFrame:
    """Men over 180 and 210, average male height, greatest female height text."""
    is_m = F.col("gender") == "M"
    return people.agg(
        F.count(F.when(is_m & (height_number() > 180), 1)).alias("men_over_180"),
        F.count(F.when(is_m & (height_number() > 210), 1)).alias("men_over_210"),
        F.avg(F.when(is_m, height_number())).alias("avg_male_height"),
        F.max(F.when(F.col("gender") == "F", F.col("height"))).alias("max_female_height"))


def delimited_lines(df: DataFrame, columns: list[str], delimiter: str = " ") -> DataFrame:
    """Rows as delimiter-joined text lines, the loaders' input format."""
    return df.select(F.concat_ws(delimiter, *[F.col(c) for c in columns]).alias("line"))


def person_lines(people: DataFrame) -> DataFrame:
    """People as the job prints them: ``id, gender, height`` (NULL as null)."""
    return people.select(F.format_string("%s, %s, %s", F.col("id"), F.col("gender"),
                                         F.col("height")).alias("line"))
