"""Predict a shopper's gender from what they browse and buy.

Each user becomes a binary bag of what they touched: categories, brands,
merchants, action types and age range.  The bag is hashed into a sparse
vector and a logistic regression is trained on the users whose gender is
known, excluding a held-out fifth used only to measure accuracy.  Gender itself is never a feature.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
USERS_PER_TASK = 50_000
FEATURE_FIELDS = ("cat_id", "brand_id", "merchant_id", "action", "age_range", "item_id")


def user_labels(shop: DataFrame) -> DataFrame:
    """Most frequent non-NULL gender per user; ties go to the smaller code."""
    counts = shop.filter(F.col("gender").isNotNull()).groupBy("user_id", "gender") \
        .agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("user_id").agg(
        F.max_by(F.col("gender"), F.struct(F.col("n"), -F.col("gender"))).alias("label"))
    users = shop.select("user_id").distinct()
    return users.join(best, "user_id", "left")


def user_features(shop: DataFrame) -> DataFrame:
    """A hashed binary bag of ``field:value`` tokens per user.

    Tokens become feature numbers and are de-duplicated per user before they
    are grouped, so a user's row holds at most ``NUM_FEATURES`` entries,
    however many rows and items the user has.
    """
    # A constant token gives every user at least one feature, so users whose
    # fields are all empty still get a row (and a prediction).
    tokens = F.array(F.lit("any"),
                     *[F.concat(F.lit(f"{f}:"), F.col(f).cast("string")) for f in FEATURE_FIELDS])
    number = F.pmod(F.hash("t"), F.lit(NUM_FEATURES)).cast("string")
    pairs = shop.select("user_id", F.explode(tokens).alias("t")).filter(F.col("t").isNotNull()) \
        .select("user_id", number.alias("number")).distinct()
    bags = pairs.groupBy("user_id").agg(F.collect_list("number").alias("numbers"))
    vectors = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(NUM_FEATURES)], "numbers", "features", binary=True)
    return vectors.transform(bags).select("user_id", "features")


def is_held_out(user_id) -> F.Column:
    return F.pmod(user_id, F.lit(5)) == 0


def predict_gender(shop: DataFrame, reg: float = 0.05) -> DataFrame:
    """Train on labelled users outside the held-out fifth; score every user."""
    shop = shop.filter(F.col("user_id").isNotNull())
    labels = user_labels(shop)
    # One row per user: persisted so the optimizer's passes do not rebuild
    # the features from the raw rows.
    data = user_features(shop).join(labels, "user_id").persist(StorageLevel.MEMORY_AND_DISK)
    train = data.filter(F.col("label").isin(0, 1) & ~is_held_out(F.col("user_id"))) \
        .withColumn("y", F.col("label").cast("double"))
    # Each optimizer step is one pass over the training users; partitions of
    # about USERS_PER_TASK users keep the per-step task count in line with
    # the data instead of the shuffle width.
    parts = max(1, -(-train.count() // USERS_PER_TASK))
    train = train.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    model = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg,
                               elasticNetParam=0.0, maxIter=30).fit(train)
    scored = model.transform(data)
    p_male = vector_to_array(F.col("probability"))[1]
    return scored.select("user_id", F.col("label").cast("int").alias("label"),
                         p_male.alias("p_male"),
                         F.when(p_male >= 0.5, 1).otherwise(0).alias("predicted"))


def held_out_accuracy(pred: DataFrame) -> DataFrame:
    """Accuracy on held-out users next to the majority-label baseline."""
    held = pred.filter(F.col("label").isin(0, 1) & is_held_out(F.col("user_id")))
    share_male = F.avg(F.col("label").cast("double"))
    return held.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(share_male, 1 - share_male).alias("majority_share"),
        F.count(F.lit(1)).alias("users"))
