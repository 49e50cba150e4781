"""Ingestion of landed log lines into a typed request table and a quarantine."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from webtally.operators import ingest as I
from webtally.session import new_work_dir
from webtally.sources.sinks import write_parquet_new
from webtally.sources.tables import read_table


def ingest_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, de-duplicated requests of every well-formed landed line.

    ``webtally.streaming.ingest.start_ingest`` runs the same transformation
    incrementally, writing the table partitioned by log date.
    """
    checked = I.checked_lines(read_table(spark, base_dir, "access_log"))
    return I.requests(checked, read_table(spark, base_dir, "search_engines"))


def quarantine_bad_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines that cannot be parsed, with the first reason."""
    return I.quarantined(I.checked_lines(read_table(spark, base_dir, "access_log")))


def shareable_access_log(spark: SparkSession, base_dir: str, secret: bytes | None = None) -> DataFrame:
    """A copy of the request table that can be handed on, written by log date.

    Without a ``secret`` a new random one is used and forgotten, so that nobody can link
    the visitors of this copy to those of another one.
    """
    copy = I.shareable(ingest_access_log(spark, base_dir), secret or secrets.token_bytes(32))
    path = new_work_dir(spark, "shareable_access_log")
    write_parquet_new(copy, path, ["log_date"])
    return spark.read.schema(copy.schema).parquet(path).select(*copy.columns)


def page_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the pages that answer with errors and the link that leads there most."""
    return I.page_errors(ingest_access_log(spark, base_dir))
