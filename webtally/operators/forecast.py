"""Forecasts and segments built with Spark ML over aggregated history.

The history is first reduced with distributed aggregations (per month, per
page and hour, per user); models are then fitted with Spark ML on those
aggregates, so no raw rows leave the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark import StorageLevel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions.logline import floor_time
from webtally.functions.text import ymd_date
from webtally.session import written


def monthly_orders(deals: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of valid order dates."""
    d = deals.select(ymd_date(F.col("orderDate")).alias("d"), "price").filter(F.col("d").isNotNull())
    return d.groupBy(F.trunc("d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("bigint").alias("revenue"))


def forecast_monthly(history: DataFrame, horizon: int = 12) -> DataFrame:
    """Linear trend plus month-of-year effects, fitted by Spark ML.

    One regression per measure on features (months since the first month,
    one-hot month of year); the next ``horizon`` months are predicted.
    Output rows are the history (kind 'actual') and the forecast months
    (kind 'forecast') with predicted orders and revenue.

    The history is written once, a row per month, so that the orders behind it are
    read and added up only once, and never in the single task that fits the models.
    """
    history = written(history, "monthly_history")
    first = history.agg(F.min("month")).first()[0]
    if first is None:
        return history.select("month", F.lit("actual").alias("kind"),
                              F.col("orders").cast("double"), F.col("revenue").cast("double"))
    def features(df: DataFrame) -> DataFrame:
        t = F.months_between("month", F.lit(first)).cast("double")
        moy = [(F.month("month") == m).cast("double").alias(f"m{m}") for m in range(2, 13)]
        return VectorAssembler(inputCols=["t"] + [f"m{m}" for m in range(2, 13)],
                               outputCol="features").transform(
            df.select("*", t.alias("t"), *moy))

    # One row per month: a single partition is bounded by the calendar.
    feats = features(history).coalesce(1).persist()
    last_t = feats.agg(F.max("t")).first()[0]
    future = features(history.sparkSession.range(1, horizon + 1).select(
        F.add_months(F.lit(first), (F.lit(int(last_t)) + F.col("id")).cast("int")).alias("month")))
    out = future.select("month")
    for measure in ("orders", "revenue"):
        lr = LinearRegression(featuresCol="features", labelCol=measure, solver="normal",
                              predictionCol=f"{measure}_fc", regParam=0.0)
        model = lr.fit(feats.withColumn(measure, F.col(measure).cast("double")))
        pred = model.transform(future).select(
            "month", F.greatest(F.col(f"{measure}_fc"), F.lit(0.0)).alias(measure))
        out = out.join(pred, "month")
    actual = history.select("month", F.lit("actual").alias("kind"),
                            F.col("orders").cast("double"), F.col("revenue").cast("double"))
    return actual.unionByName(out.select("month", F.lit("forecast").alias("kind"), "orders",
                                         "revenue"))


def hourly_page_views(timed: DataFrame) -> DataFrame:
    """Page views per (page, hour) from distinct timed lines with a page."""
    return timed.groupBy("page", floor_time(F.col("log_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("pv"))


def forecast_next_day(hourly: DataFrame, recent_days: int = 7) -> DataFrame:
    """Next-day hourly page views per page: the mean of the same hour of day
    over the last ``recent_days`` days of history, days without views
    counting as zero.  Only the aggregated hourly table is read."""
    last = hourly.agg(F.max("hour")).first()[0]
    if last is None:
        return hourly.select("page", F.col("hour"), F.lit(0.0).alias("forecast_pv"))
    next_day = floor_time(F.lit(last), 86400) + F.expr("INTERVAL 1 DAY")
    start = next_day - F.make_interval(days=F.lit(recent_days))
    recent = hourly.filter((F.col("hour") >= start) & (F.col("hour") < next_day))
    hod = (F.pmod(F.unix_seconds("hour"), F.lit(86400)) / 3600).cast("int")
    by_hod = recent.groupBy("page", hod.alias("hod")).agg(
        (F.sum("pv") / F.lit(float(recent_days))).alias("forecast_pv"))
    return by_hod.select("page", (next_day + F.make_interval(hours=F.col("hod"))).alias("hour"),
                         "forecast_pv")


USERS_PER_TASK = 50_000


def spend_segments(users: DataFrame, summary: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of known users by age, order count and average price.

    Features are standardised so each counts equally; one row per user with
    the segment number and the features it was assigned on.
    """
    feats = summary.join(users, "userId").select(
        "userId", F.col("age").cast("double").alias("age"),
        F.col("orders").cast("double").alias("orders"), F.col("avg_price"))
    # K-means passes over the users many times: persist them, in partitions
    # of about USERS_PER_TASK users.
    parts = max(1, -(-feats.count() // USERS_PER_TASK))
    feats = feats.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    vec = VectorAssembler(inputCols=["age", "orders", "avg_price"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[vec, scale, km]).fit(feats)
    return model.transform(feats).select("userId", F.col("age").cast("int").alias("age"),
                                         F.col("orders").cast("bigint").alias("orders"),
                                         "avg_price", "segment")
