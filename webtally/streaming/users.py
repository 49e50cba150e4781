"""The stored user table, kept current by merging landed user lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.commerce import current_users, merge_users
from webtally.sources.loaders import load_user_table
from webtally.sources.tables import stream_table
from webtally.sources.versions import newest_version, read_version, store_version


def merge_batch(lines: DataFrame, table: str, batch: int) -> None:
    """Merge user ``lines`` into ``table`` as its version number ``batch``.

    The version is built from the one before, so merging a batch again changes nothing.
    """
    spark, users = lines.sparkSession, load_user_table(lines).table
    before = newest_version(spark, table, before=batch)
    store_version(current_users(users) if before is None else merge_users(read_version(spark, table, before), users), table, batch)


def start_user_merge(spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Merge the files of ``user_lines`` as they land, in order of their line ids."""
    writer = (stream_table(spark, source_dir, "user_lines", max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda lines, batch: merge_batch(lines, table, batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
