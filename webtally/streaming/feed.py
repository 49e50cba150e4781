"""The dashboard feed as a stream over result-topic records.

Each micro-batch decodes its records and writes them to an epoch log; the
series is the carry-forward over the decoded records in topic order, which
the batch operator computes over the log at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators import dashboard as D
from webtally.sources.tables import stream_table
from webtally.streaming.common import epoch_log_sink, read_latest

DECODED_SCHEMA = "timestamp timestamp, partition int, offset bigint, female bigint, male bigint"


def start_feed(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
               available_now: bool = True):
    msgs = stream_table(spark, source_dir, "result_msgs")
    writer = (D.decoded_records(msgs).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(epoch_log_sink(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 second")
    return writer.start()


def read_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The series after every decoded record; a record decoded twice counts once."""
    decoded = read_latest(spark, out_dir, DECODED_SCHEMA, ["partition", "offset"])
    series = D._carry_forward(decoded, ["female", "male"])
    return series.select(*D.ORDER, "female", "male",
                         F.concat_ws(",", F.col("female").cast("string"),
                                     F.col("male").cast("string")).alias("display"))
