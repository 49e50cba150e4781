"""The live shopper dashboard: three streams that hand on to each other by topics.

Shop CSV lines become gender messages (``start_gender_feed``), those become one payload a
second (``live_counts``), and those the two displayed numbers (``feed``).  Each stream has
its own checkpoint, so any of them can stop and go on by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators import shop as S
from webtally.sources.stored_topics import append, create_topic
from webtally.sources.tables import read_table, stream_table, table_path
from webtally.streaming import feed as FS
from webtally.streaming import live_counts as LC

# Messages are sent at this pace from this second on (2024-01-01, UTC).
MESSAGES_A_SECOND = 10
FIRST_SECOND = 1_704_067_200


def sent_at(offset: Column) -> Column:
    """Record time of the message at ``offset``, the first one a step after the start."""
    return F.timestamp_millis(F.lit(FIRST_SECOND * 1000) + (offset + 1) * (1000 // MESSAGES_A_SECOND))


def publish_messages(messages: DataFrame, topics_dir: str, batch: int) -> None:
    """Append numbered gender ``messages`` (seq, value) to the topic ``gender_msgs``."""
    append(messages.select((F.col("seq") - 1).alias("position"), "value"), table_path(topics_dir, "gender_msgs"),
           "gender", batch, sent_at(F.col("offset")))


def start_gender_feed(spark: SparkSession, source_dir: str, topics_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Publish the gender field of every landed shop line; headers are left out.

    The lines of one micro-batch are sent by file and row, after those of earlier ones.
    """
    create_topic(spark, table_path(topics_dir, "gender_msgs"))
    writer = (stream_table(spark, source_dir, "shop_log", max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda lines, epoch: publish_messages(S.gender_messages(lines), topics_dir, epoch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_dashboard(spark: SparkSession, topics_dir: str, feed_dir: str) -> DataFrame:
    """For every published second its payload and the numbers on display after it."""
    payloads = read_table(spark, topics_dir, LC.RESULTS).select(
        "offset", (F.unix_seconds("timestamp") - FIRST_SECOND - 1).alias("second"), F.decode("value", "UTF-8").alias("payload"))
    return FS.read_feed(spark, feed_dir).join(payloads, "offset").select("second", "payload", "female", "male", "display")
