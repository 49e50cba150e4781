"""Which shoppers who have bought before will buy again in the month to come."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.operators.shop import BUY
from webtally.session import written

# Past months that are forecast from those before them, to learn from.
LEARNED_MONTHS = 3
FEATURES = ["buying", "activity", "buying_lately", "activity_lately"]


def _buyers_before(monthly: DataFrame, month: int, first: int) -> DataFrame:
    """Whoever bought before ``month``, with monthly rates over all that time and of its last month."""
    lately = F.col("month") == month - 1
    seen = monthly.filter(F.col("month") < month).groupBy("user_id").agg(
        F.sum("buys").alias("past_buys"), F.sum("actions").alias("past_actions"),
        F.sum(F.when(lately, F.col("buys")).otherwise(0)).alias("last_buys"),
        F.sum(F.when(lately, F.col("actions")).otherwise(0)).alias("last_actions")).filter("past_buys > 0")
    months = float(month - first)
    return seen.select("user_id", "past_buys", F.log(F.col("past_buys") / months).alias("buying"),
                       F.log(F.col("past_actions") / months).alias("activity"),
                       F.log1p("last_buys").alias("buying_lately"), F.log1p("last_actions").alias("activity_lately"))


def returning_buyers(history: DataFrame, restraint: float = 0.01) -> DataFrame:
    """For each buyer of ``history``, the probability of buying in the month after it.

    Each of the last months of the history is forecast from the ones before it, and what
    told its buyers from the others is applied to the whole history.  A history of one
    month leaves nothing to learn from: purchases are then taken to come at random, at
    the rate seen so far.
    """
    activity = history.filter("user_id IS NOT NULL AND month IS NOT NULL")
    monthly = written(activity.groupBy("user_id", "month").agg(
        F.count_if(F.col("action") == BUY).alias("buys"), F.count("*").alias("actions")), "monthly_activity")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return history.sparkSession.createDataFrame([], "user_id bigint, past_buys bigint, p_return double")
    to_score = _buyers_before(monthly, last + 1, first)
    examples = None
    for month in range(max(first + 1, last + 1 - LEARNED_MONTHS), last + 1):
        bought = monthly.filter((F.col("month") == month) & (F.col("buys") > 0)).select("user_id", F.lit(1.0).alias("returned"))
        rows = _buyers_before(monthly, month, first).join(bought, "user_id", "left").fillna(0.0, ["returned"])
        examples = rows if examples is None else examples.unionByName(rows)
    if examples is None or (examples := written(examples, "returning_examples")).isEmpty():
        return to_score.select("user_id", "past_buys", (1 - F.exp(-F.exp("buying"))).alias("p_return"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=restraint, maxIter=50).fit(vectors.transform(examples))
    return model.transform(vectors.transform(to_score)).select(
        "user_id", "past_buys", vector_to_array("probability")[1].alias("p_return"))
