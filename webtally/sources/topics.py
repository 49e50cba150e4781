"""Topic records: the gender and result topics as tables and streams.

A topic record has Kafka's record columns (topic, partition, offset,
timestamp, key, value).  Stored records are read like any landed table; a
live broker is read and written through Spark's Kafka connector when it is
on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a comma-separated topic list on a broker, as a stream."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load().select(*RECORD_COLUMNS))


def values_as_text(records: DataFrame) -> DataFrame:
    """Record values decoded as UTF-8 text (bad bytes become U+FFFD)."""
    return records.select("timestamp", F.make_valid_utf8(F.col("value").cast("string"))
                          .alias("value"))


def text_records(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows as records to publish: null key, UTF-8 value."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.encode(F.col(value_col), "UTF-8").alias("value"))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish records (key, value[, headers]) to a topic in one batch."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def start_topic_sink(records: DataFrame, bootstrap_servers: str, topic: str,
                     checkpoint_dir: str):
    """Publish a stream of records to a topic, checkpointed."""
    return (records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint_dir).start())
