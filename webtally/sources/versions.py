"""Stored tables that change in one step.

Every change writes a whole new version, the folder ``version=<n>``, and readers take the
newest one that is complete.  Nobody sees half a change, and a change that is made again
under the same number does nothing.  The store may expire old versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.session import file_system
from webtally.sources.sinks import write_whole


def newest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The number of the newest version, or of the newest one ``before`` another."""
    fs, pattern = file_system(spark, f"{table}/version=*")
    numbers = [int(s.getPath().getName().removeprefix("version=")) for s in fs.globStatus(pattern) or []]
    return max((n for n in numbers if before is None or n < before), default=None)


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """One version of ``table``, by default the newest."""
    return spark.read.parquet(f"{table}/version={newest_version(spark, table) if version is None else version}")


def store_version(df: DataFrame, table: str, version: int | None = None) -> bool:
    """Make ``df`` the content of ``table``; False if ``version`` is already there."""
    if version is None:
        newest = newest_version(df.sparkSession, table)
        version = 0 if newest is None else newest + 1
    return write_whole(df, table, f"version={version}")
