"""Live-count jobs over gender-topic records, run in batch over stored records.

The streaming forms of the dashboard job live in ``webtally.streaming``; they
share the operators used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.functions.codes import VALID_CODES
from webtally.operators import counts as C
from webtally.sources.tables import read_table


def _msgs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gender_msgs")


def tokenize_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.token_counts(_msgs(spark, base_dir))


def window_counts_tumbling(spark: SparkSession, base_dir: str,
                           length: str = "1 second") -> DataFrame:
    return C.window_counts(_msgs(spark, base_dir), length)


def window_counts_sliding(spark: SparkSession, base_dir: str, length: str = "7 seconds",
                          slide: str = "1 second") -> DataFrame:
    return C.window_counts(_msgs(spark, base_dir), length, slide)


def window_counts_with_zeros(spark: SparkSession, base_dir: str,
                             length: str = "1 second") -> DataFrame:
    return C.counts_with_zeros(_msgs(spark, base_dir), length) \
        .select("window_start", "code", "count")


def valid_code_window_counts(spark: SparkSession, base_dir: str,
                             length: str = "1 second") -> DataFrame:
    return C.counts_with_zeros(_msgs(spark, base_dir), length, VALID_CODES) \
        .select("window_start", "code", "count")


def counts_to_json(spark: SparkSession, base_dir: str, length: str = "1 second") -> DataFrame:
    """One payload per window of the non-zero tumbling counts."""
    counts = C.window_counts(_msgs(spark, base_dir), length)
    return C.window_payloads(counts, length).select("window_end", "payload")


def live_gender_counts(spark: SparkSession, base_dir: str,
                       length: str = "1 second") -> DataFrame:
    """Every window's payload with zero retention, over the stored records."""
    return C.live_payloads(_msgs(spark, base_dir), length)


def live_gender_counts_sliding(spark: SparkSession, base_dir: str, length: str = "7 seconds",
                               slide: str = "1 second") -> DataFrame:
    return C.live_payloads(_msgs(spark, base_dir), length, slide)


def dedup_gender_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.dedup_token_counts(_msgs(spark, base_dir))


def gender_share_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.gender_share_hourly(_msgs(spark, base_dir))
