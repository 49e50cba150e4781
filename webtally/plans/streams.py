"""Stream jobs replayed over the stored landed tables.

Each function starts the streaming job over the tables under ``base_dir``
with a fresh output and checkpoint folder under the checkpoint root, runs it
until every landed file is processed, and returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators.ingest import REQUEST_COLUMNS
from webtally.session import new_work_dir
from webtally.sources.tables import read_table
from webtally.streaming import feed as FS
from webtally.streaming import live_counts as LC
from webtally.streaming import shop_dashboard as SD
from webtally.streaming import traffic as T
from webtally.streaming.archive import archive_report, start_archive
from webtally.streaming.common import run_until_done, state_partitions
from webtally.streaming.ingest import start_ingest


def traffic_report_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six page-view reports per 30-second arrival batch, from the stream."""
    work, engines = new_work_dir(spark, "traffic"), read_table(spark, base_dir, "search_engines")
    run_until_done(T.start_traffic_reports(spark, base_dir, engines, f"{work}/out", f"{work}/ckpt"))
    return T.read_traffic_reports(spark, f"{work}/out")


def running_pv_by_ip_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running page views per IP, added up batch by batch."""
    work = new_work_dir(spark, "running_pv_by_ip")
    run_until_done(T.start_running_ip_counts(spark, base_dir, f"{work}/out", f"{work}/ckpt"))
    return T.read_running_ip_counts(spark, f"{work}/out")


def live_gender_counts_stream(spark: SparkSession, base_dir: str, length: str = "1 second",
                              slide: str | None = None) -> DataFrame:
    """The dashboard job run as a stream over the stored topic records."""
    work = new_work_dir(spark, "live_gender_counts")
    # All records are in the first micro-batch, so the end may be there as well.
    LC.end_of_topic(spark, f"{work}/out")
    with state_partitions(spark):
        run_until_done(LC.start_live_counts(spark, base_dir, f"{work}/out", f"{work}/ckpt", length, slide))
    return LC.read_published(spark, f"{work}/out", length)


def live_gender_counts_sliding_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same over the last seven seconds, every second."""
    return live_gender_counts_stream(spark, base_dir, "7 seconds", "1 second")


def shop_to_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop lines to displayed numbers, through both topics."""
    work = new_work_dir(spark, "shop_to_dashboard")
    topics = f"{work}/topics"
    with state_partitions(spark):
        run_until_done(SD.start_gender_feed(spark, base_dir, topics, f"{work}/ckpt/feed"))
        LC.end_of_topic(spark, topics)
        run_until_done(LC.start_live_counts(spark, topics, topics, f"{work}/ckpt/counts"))
        run_until_done(FS.start_feed(spark, topics, f"{work}/display", f"{work}/ckpt/display"))
    return SD.read_dashboard(spark, topics, f"{work}/display")


def traffic_report_by_log_time_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six reports per 30-second window of log time, from the stream."""
    work, engines = new_work_dir(spark, "traffic_log_time"), read_table(spark, base_dir, "search_engines")
    run_until_done(T.start_log_time_reports(spark, base_dir, engines, f"{work}/out", f"{work}/ckpt"))
    return T.read_log_time_reports(spark, f"{work}/out")


def ingest_access_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request table written incrementally by the ingestion stream."""
    work, engines = new_work_dir(spark, "ingest"), read_table(spark, base_dir, "search_engines")
    run_until_done(start_ingest(spark, base_dir, engines, f"{work}/requests", f"{work}/quarantine", f"{work}/ckpt"))
    table = spark.read.parquet(f"{work}/requests")
    return table.withColumn("log_date", F.col("log_date").cast("date")).select(*REQUEST_COLUMNS)


def dashboard_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard series from the result topic read as a stream."""
    work = new_work_dir(spark, "dashboard_feed")
    with state_partitions(spark):
        run_until_done(FS.start_feed(spark, base_dir, f"{work}/out", f"{work}/ckpt"))
    return FS.read_feed(spark, f"{work}/out")


def archive_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive both topics and report the records that never arrived."""
    work = new_work_dir(spark, "archive_topics")
    run_until_done(start_archive(spark, base_dir, f"{work}/archive", f"{work}/ckpt"))
    return archive_report(spark.read.parquet(f"{work}/archive"))
