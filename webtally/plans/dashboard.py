"""Dashboard jobs over result-topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.logline import floor_time
from webtally.operators import dashboard as D
from webtally.sources.tables import read_table


def _msgs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "result_msgs")


def dashboard_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dashboard_feed(_msgs(spark, base_dir))


def json_to_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.json_to_counts(_msgs(spark, base_dir))


def dashboard_recent_points(spark: SparkSession, base_dir: str, points: int = 20) -> DataFrame:
    """The last ``points`` one-second points of the series.

    The newest record time is one scalar, read first; everything else is a
    distributed aggregation.
    """
    msgs = _msgs(spark, base_dir)
    latest = msgs.agg(floor_time(F.max("timestamp"), 1).alias("t")).first()["t"]
    if latest is None:
        return spark.createDataFrame([], "tick timestamp, female bigint, male bigint")
    return D.recent_points(msgs, latest, points)


def result_payload_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.payload_audit(_msgs(spark, base_dir))
