"""Topics kept as files: ordered records, appended in batches that count once.

A stored topic is a table with a message broker's record columns.  Each batch is one
folder ``batch=<n>``, written aside and renamed when it is complete, so readers never see
half a batch.  A batch that is appended again after a failure finds its folder and adds
nothing.  Offsets go on from the last committed batch, so they have no gaps.

``webtally.sources.tables`` reads a stored topic like any landed table, whole or as a
stream.  A topic has one writer at a time, and its folder needs a store that renames
folders in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from webtally.session import file_system, path_exists
from webtally.sources.sinks import write_whole

RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def create_topic(spark: SparkSession, path: str) -> None:
    """An empty topic, so that readers can start before the first record arrives."""
    write_whole(spark.createDataFrame([], RECORDS), path, "batch=-1")


def last_record(spark: SparkSession, path: str, before: int) -> Row | None:
    """The newest record of the batches before number ``before``, with its time in
    ``seconds``."""
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    batches = sorted((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), reverse=True)
    for batch in batches:
        if batch < before:
            records = spark.read.schema(RECORDS).parquet(f"{path}/batch={batch}")
            found = records.withColumn("seconds", F.unix_seconds("timestamp")).orderBy(F.desc("offset")).first()
            if found:
                return found
    return None


def append(records: DataFrame, path: str, topic: str, batch: int, timestamp: Column | None = None) -> None:
    """Publish ``records`` as batch number ``batch``, with null keys.

    ``position`` (from 0, without gaps) orders the records and ``value`` is their text.
    ``timestamp`` is a column of that name, or an expression that may use ``offset``.
    A batch that is there already stays as it is.
    """
    spark = records.sparkSession
    if path_exists(spark, f"{path}/batch={batch}"):
        return
    last = last_record(spark, path, batch)
    numbered = records.withColumn("offset", (F.col("position") + (last.offset + 1 if last else 0)).cast("bigint"))
    write_whole(numbered.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset",
        (F.col("timestamp") if timestamp is None else timestamp).alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value")), path, f"batch={batch}")
