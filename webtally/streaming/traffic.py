"""The log job as a stream: landed files read once, page-view reports kept up to date.

Every micro-batch takes the lines that no earlier one has counted, parses them once and
adds their counts to a log of totals, filed by arrival date (``dated_log``).  Lines count
however late or out of order their file is read, and a retried batch replaces its own
counts.  The stream itself keeps no state, and a batch reads only the dates it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions import logline as L
from webtally.operators import weblog as W
from webtally.sources.tables import stream_table
from webtally.streaming.dated_log import CountedLines


def _reports(out_dir: str, time: str) -> CountedLines:
    keys = [time, "report", "item"]
    return CountedLines(out_dir, f"{time} timestamp, report string, item string, pv bigint",
                        lambda rows: rows.groupBy(*keys).agg(F.sum("pv").alias("pv")))


def _running_ips(out_dir: str) -> CountedLines:
    return CountedLines(out_dir, "ip string, pv bigint, last_arrival timestamp", lambda rows: rows.groupBy("ip").agg(
        F.sum("pv").alias("pv"), F.max("last_arrival").alias("last_arrival")))


def _start(spark: SparkSession, source_dir: str, checkpoint_dir: str, totals: CountedLines,
           count: Callable[[DataFrame], DataFrame], available_now: bool, max_files: int | None):
    writer = (stream_table(spark, source_dir, "access_log", max_files).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda lines, batch: totals.add(lines, batch, count)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _six_reports(engines: DataFrame, time: str, seconds: int) -> Callable[[DataFrame], DataFrame]:
    """The six reports per interval of one of a line's times, filed by arrival date."""
    def count(lines: DataFrame) -> DataFrame:
        start = L.floor_time(F.col("arrived_at") if time == "batch_start" else L.log_time(F.col("value")), seconds)
        timed = lines.withColumn(time, start).filter(F.col(time).isNotNull())
        return W.six_reports(W.parse_fields(timed, engines, keep=("date", time)), "date", time)
    return count


def start_traffic_reports(spark: SparkSession, source_dir: str, engines: DataFrame, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None, seconds: int = 30):
    """Six reports per ``seconds`` of arrival time over the landed files in ``source_dir``."""
    return _start(spark, source_dir, checkpoint_dir, _reports(out_dir, "batch_start"),
                  _six_reports(engines, "batch_start", seconds), available_now, max_files_per_trigger)


def read_traffic_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    return _reports(out_dir, "batch_start").read(spark)


def start_log_time_reports(spark: SparkSession, source_dir: str, engines: DataFrame, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None, seconds: int = 30):
    """The same per ``seconds`` of the log's own time; lines without one are left out."""
    return _start(spark, source_dir, checkpoint_dir, _reports(out_dir, "window_start"),
                  _six_reports(engines, "window_start", seconds), available_now, max_files_per_trigger)


def read_log_time_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    return _reports(out_dir, "window_start").read(spark)


def start_running_ip_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Running page views and latest arrival of every client IP."""
    def count(lines: DataFrame) -> DataFrame:
        return lines.groupBy("date", L.client_ip(F.col("value")).alias("ip")).agg(
            F.count("*").alias("pv"), F.max("arrived_at").alias("last_arrival"))

    return _start(spark, source_dir, checkpoint_dir, _running_ips(out_dir), count, available_now, max_files_per_trigger)


def read_running_ip_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _running_ips(out_dir).read(spark)
