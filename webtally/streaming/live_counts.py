"""The dashboard job as a stream: gender codes counted per window, zeros kept,
one JSON payload published per window.

Spark's own window state counts the codes and gives up a window once no record that
counts can still fall into it.  Each micro-batch thus receives only the windows that
have just closed.  Their payloads are appended to the result topic, where the last
message before them tells which window is next and which codes were seen earlier: a
payload lists them all.  A batch therefore costs the same however long the job has run.

The record time of a message is the end of its window, so readers can tell a repeat.
An idle topic closes no windows; ``end_of_topic`` closes all that are open.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators import counts as C
from webtally.session import file_system
from webtally.sources.stored_topics import append, create_topic, last_record
from webtally.sources.tables import read_table, stream_table, table_path

RESULTS = "result_msgs"
CLOCK = "timestamp timestamp, value binary"


def _messages(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None) -> DataFrame:
    """The gender topic, joined by the records that only move the clock."""
    fs, clock = file_system(spark, f"{out_dir}/clock")
    fs.mkdirs(clock)
    msgs = stream_table(spark, source_dir, "gender_msgs", max_files).select("timestamp", "value")
    return msgs.union(spark.readStream.schema(CLOCK).parquet(f"{out_dir}/clock"))


def end_of_topic(spark: SparkSession, out_dir: str) -> None:
    """Close every open window in the job's next batch; no later record counts."""
    spark.sql("SELECT timestamp'9000-01-01' AS timestamp, CAST(NULL AS BINARY) AS value") \
        .write.mode("append").parquet(f"{out_dir}/clock")


def publish(closed: DataFrame, epoch: int, out_dir: str, length: str, slide: str) -> None:
    """Publish all windows up to the newest of ``closed`` (window_start, code, count).

    Windows without records lie between closed ones and are published as well.
    """
    topic, size, step = table_path(out_dir, RESULTS), C.seconds(length), C.seconds(slide)
    spark, start = closed.sparkSession, F.unix_seconds("window_start")
    coded = F.col("code").isNotNull()
    closed = closed.persist()
    try:
        first, newest = closed.agg(F.min(F.when(coded, start)), F.max(start)).first()
        spans = closed.filter(coded).groupBy("code").agg(F.min(start).alias("first"))
        last = last_record(spark, topic, epoch)
        if last:
            first = last.seconds - size + step
            seen = [(code, first) for entry in json.loads(last.value.decode()) for code in entry]
            spans = spans.union(spark.createDataFrame(seen, "code string, first bigint")) \
                .groupBy("code").agg(F.min("first").alias("first"))
        if first is None or newest is None or newest < first:
            return
        payloads = C.zero_payloads(closed, step, size, first, newest, spans.withColumn("last", F.lit(newest)))
        append(payloads.select(((start - first) / step).cast("bigint").alias("position"),
                               F.col("window_end").alias("timestamp"), F.col("payload").alias("value")),
               topic, "result", epoch)
    finally:
        closed.unpersist()


def start_live_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      length: str = "1 second", slide: str | None = None, lateness: str = "10 minutes",
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Count the table ``gender_msgs`` under ``source_dir`` and publish to the topic
    ``result_msgs`` under ``out_dir``.  Windows follow each other, or start every
    ``slide``.  Records count if they are at most ``lateness`` behind the newest one."""
    create_topic(spark, table_path(out_dir, RESULTS))
    slide = slide or length
    tokens = C.message_tokens(_messages(spark, source_dir, out_dir, max_files_per_trigger), keep_empty=True)
    counts = C.counts_by_window(tokens.withWatermark("timestamp", lateness), length, slide)
    writer = (counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda closed, epoch: publish(closed, epoch, out_dir, length, slide)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=slide)
    return writer.start()


def read_published(spark: SparkSession, out_dir: str, length: str = "1 second") -> DataFrame:
    """The result topic's payloads, one row per window."""
    end = F.col("timestamp")
    return read_table(spark, out_dir, RESULTS).select(
        (end - F.make_interval(secs=F.lit(C.seconds(length)))).alias("window_start"),
        end.alias("window_end"), F.decode("value", "UTF-8").alias("payload"))
