"""Sinks: Parquet, delimited text, topic records and console previews."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.session import file_system, path_exists


def write_parquet_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet to a path that must not exist yet (``errorifexists``).

    An existing path makes the write fail and leaves its content unchanged.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_whole(df: DataFrame, root: str, name: str) -> bool:
    """Write ``df`` as the folder ``name`` of ``root``, which shows up complete or not at all.

    False, and nothing changes, if that folder is already there.  The store must be one
    that renames folders in one step.
    """
    spark = df.sparkSession
    aside = f"{root}/_aside/{uuid.uuid4().hex}"
    if path_exists(spark, f"{root}/{name}"):
        return False
    df.write.parquet(aside)
    fs, source = file_system(spark, aside)
    _, target = file_system(spark, f"{root}/{name}")
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {aside} to {target}")
    return True


def write_text_lines(df: DataFrame, path: str) -> None:
    """Write a one-string-column DataFrame as text files, no header."""
    col = df.columns[0]
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, with every column as a key even where it is NULL."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def preview(df: DataFrame, n: int = 20, truncate: bool = False) -> None:
    """Print a bounded preview of a result (the console sink of a report)."""
    df.show(n, truncate=truncate)
