"""Topic records kept for good, and a report on those that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtally.functions.logline import utc_date
from webtally.sources.tables import stream_table

TOPICS = ("gender_msgs", "result_msgs")
RECORD = ["topic", "partition", "offset", "timestamp", "key", "value"]

# Consecutive offsets that are looked at in one task.
BLOCK = 1_000_000


def start_archive(spark: SparkSession, source_dir: str, archive_dir: str, checkpoint_dir: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append every record of both topics to a table partitioned by topic and day.

    Spark's file sink notes the files of each batch, so none is lost or kept twice.
    """
    first, second = (stream_table(spark, source_dir, t, max_files_per_trigger).select(*RECORD) for t in TOPICS)
    writer = (first.union(second).withColumn("day", utc_date(F.col("timestamp"))).writeStream.format("parquet")
              .partitionBy("topic", "day").option("path", archive_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def archive_report(archive: DataFrame) -> DataFrame:
    """Records per topic, partition and day, and the offsets missing just before them.

    The record before may be of any day.  It is looked for among a million offsets, and
    from there on in a table with one row for each such block.
    """
    log, block = ["topic", "partition"], F.floor(F.col("offset") / BLOCK).alias("block")
    records = archive.select(*log, "offset", F.col("day").cast("date").alias("day"), block)
    ends = records.groupBy(*log, "block").agg(F.max("offset").alias("end"))
    ends = ends.select(*log, "block", F.lag("end").over(Window.partitionBy(*log).orderBy("block")).alias("end"))
    inside = F.lag("offset").over(Window.partitionBy(*log, "block").orderBy("offset"))
    before = records.withColumn("before", inside).join(ends, [*log, "block"])
    skipped = F.col("offset") - F.coalesce("before", "end", F.col("offset") - 1) - 1
    return before.groupBy(*log, "day").agg(
        F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum(skipped).alias("missing"))
