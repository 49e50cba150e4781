"""What shoppers turn to next, and what they buy together."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.operators.common import numbered
from webtally.operators.shop import BUY
from webtally.session import written

RECOMMENDATIONS = "user_id bigint, rank int, cat_id int, score double"

# Categories of one shopper that are paired within one task.
BASKET_PART = 500


def before_last_month(shop: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Activity with a month, split into the newest month and all before it."""
    dated = shop.filter(F.col("month").isNotNull())
    newest = dated.agg(F.max("month")).scalar()
    return dated.filter(F.col("month") < newest), dated.filter(F.col("month") == newest)


def category_recommendations(history: DataFrame, n: int = 10, factors: int = 8, restraint: float = 1.0) -> DataFrame:
    """The ``n`` categories that each shopper of ``history`` is likeliest to turn to.

    Shoppers and categories get ``factors`` numbers each, such that their products tell
    who turned to what.  Shoppers with similar activity thus share their tastes, and one
    with little activity gets what is common.  ``restraint`` keeps the factors small.
    """
    counts = history.filter("user_id IS NOT NULL AND cat_id IS NOT NULL").groupBy("user_id", "cat_id").agg(
        F.count("*").cast("float").alias("times"))
    # The model takes only 32-bit ids.
    users = numbered(counts.select("user_id").distinct(), "user_id", out="user").withColumn("user", F.col("user").cast("int"))
    counts = written(counts.join(users, "user_id"), "category_counts")
    if counts.isEmpty():
        return history.sparkSession.createDataFrame([], RECOMMENDATIONS)
    model = ALS(userCol="user", itemCol="cat_id", ratingCol="times", implicitPrefs=True, rank=factors,
                regParam=restraint, maxIter=8, seed=1).fit(counts)
    found = model.recommendForAllUsers(n).select("user", F.posexplode("recommendations").alias("place", "best"))
    return found.join(users, "user").select(
        "user_id", (F.col("place") + 1).alias("rank"), F.col("best.cat_id").alias("cat_id"), F.col("best.rating").cast("double").alias("score"))


def bought_together(shop: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Every two categories that one shopper bought, and how often against chance.

    A shopper's categories are dealt into parts of about ``part``, and two parts meet at
    a time.  Whoever buys everything is thus spread over many tasks.
    """
    baskets = written(shop.filter((F.col("action") == BUY) & F.col("user_id").isNotNull() & F.col("cat_id").isNotNull())
                      .select("user_id", "cat_id").distinct(), "baskets")
    parts = baskets.groupBy("user_id").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).filter("parts > 1")
    dealt = baskets.join(parts, "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("cat_id"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "user_id", "cat_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    a, b = dealt.alias("a"), dealt.alias("b")
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("user_id", "low", "high")]
    # Within a part all pairs count; between two parts only those of different parts.
    pairs = a.join(b, [*meet, F.col("a.cat_id") < F.col("b.cat_id"), (F.col("a.low") == F.col("a.high")) | (F.col("a.own") != F.col("b.own"))])
    pairs = pairs.groupBy(F.col("a.cat_id").alias("cat_a"), F.col("b.cat_id").alias("cat_b")).agg(F.count("*").alias("buyers"))
    buyers = baskets.groupBy("cat_id").agg(F.count("*").alias("n"))
    everyone = baskets.agg(F.count_distinct("user_id")).scalar()
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("cat_id").alias(f"cat_{side}"), F.col("n").alias(f"buyers_{side}")), f"cat_{side}")
    lift = F.col("buyers") * everyone / (F.col("buyers_a") * F.col("buyers_b"))
    return pairs.select("cat_a", "cat_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))


def purchase_funnel(shop: DataFrame) -> DataFrame:
    """Per category, shoppers who looked, then chose, then bought.

    A step counts from the day of the one before it on.  Direct buyers skip choosing.
    """
    steps = shop.filter("user_id IS NOT NULL AND cat_id IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL")
    day = F.col("month").cast("bigint") * 2**32 + F.col("day")  # sorts by month, then day
    per_user = steps.groupBy("cat_id", "user_id").agg(
        F.min(F.when(F.col("action") == 0, day)).alias("seen"),
        F.collect_set(F.when(F.col("action").isin(1, 3), day)).alias("choices"),
        F.max(F.when(F.col("action") == BUY, day)).alias("bought")).filter("seen IS NOT NULL")
    chosen = F.array_min(F.filter("choices", lambda d: d >= F.col("seen")))
    buyer = F.coalesce(F.col("bought") >= chosen, F.lit(False))
    direct = ~buyer & F.coalesce(F.col("bought") >= F.col("seen"), F.lit(False))
    found = per_user.groupBy("cat_id").agg(
        F.count("*").alias("viewers"), F.count(chosen).alias("choosers"), F.count_if(buyer).alias("buyers"),
        F.count_if(direct).alias("direct_buyers"))
    return found.withColumn("share", (F.col("buyers") + F.col("direct_buyers")) / F.col("viewers"))
