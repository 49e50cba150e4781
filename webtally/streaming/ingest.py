"""Incremental ingestion of landed log lines, in one stream.

Every micro-batch takes the lines that no earlier one has taken and checks each once.
Good lines go to the request table, by log date, the others to the quarantine.  A batch
that is tried again replaces its own rows, and a restart reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators import ingest as I
from webtally.sources.tables import stream_table
from webtally.streaming.dated_log import DatedLog, LINES, take_new


def start_ingest(spark: SparkSession, source_dir: str, engines: DataFrame, table_dir: str,
                 quarantine_dir: str, checkpoint_dir: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Ingest ``access_log`` into the tables ``table_dir`` and ``quarantine_dir``.

    The lines taken so far are noted beside the request table.
    """
    taken = DatedLog(f"{table_dir}_lines", LINES)

    def store(lines: DataFrame, batch: int) -> None:
        checked = lines.withColumn("reason", I.reject_reason(F.col("value")))
        for rows, folder, keys in ((I.requests(checked, engines), table_dir, ["log_date", "batch"]),
                                   (I.quarantined(checked), quarantine_dir, ["batch"])):
            (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(folder))

    writer = (stream_table(spark, source_dir, "access_log", max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda lines, batch: take_new(lines, taken, batch, lambda new: store(new, batch))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
