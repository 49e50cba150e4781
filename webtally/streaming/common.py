"""Shared pieces of the streaming jobs: epoch logs and run helpers.

An *epoch log* is a folder with one sub-folder per micro-batch,
``<out>/epoch=<id>``.  A micro-batch overwrites only its own sub-folder, so a
batch retried after a failure replaces its earlier output instead of adding
to it.  Readers take, for every key, the row of the greatest epoch: the log
is an upsert table whose latest version wins.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtally.session import path_exists


def epoch_path(out_dir: str, epoch: int) -> str:
    return f"{out_dir.rstrip('/')}/epoch={epoch}"


def write_epoch(df: DataFrame, out_dir: str, epoch: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a retry's."""
    df.write.mode("overwrite").parquet(epoch_path(out_dir, epoch))


def read_epochs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All rows of an epoch log with their ``epoch`` column."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], f"{schema}, epoch int")
    return spark.read.schema(f"{schema}, epoch int").parquet(out_dir)


def read_latest(spark: SparkSession, out_dir: str, schema: str, keys: list[str]) -> DataFrame:
    """For every key, the row written by the greatest epoch."""
    rows = read_epochs(spark, out_dir, schema)
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("epoch")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def epoch_log_sink(out_dir: str,
                   transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that appends each batch to an epoch log."""
    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(transform(batch) if transform else batch, out_dir, epoch)
    return sink


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Run a new stream with ``n`` state partitions (default: the cores).

    A stateful stream fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when its checkpoint is created, and
    every micro-batch then touches that many state stores.  The session
    value is set for the duration of the block and restored afterwards;
    a restart reads the number back from the checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, old)
