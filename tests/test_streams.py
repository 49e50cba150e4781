"""Streaming jobs replayed over stored tables equal their batch forms."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from webtally.operators import counts as C
from webtally.operators import dashboard as D
from webtally.operators import ingest as I
from webtally.operators import weblog as W
from webtally.plans import streams
from webtally.sources.tables import read_table
from webtally.streaming import live_counts as LC
from webtally.streaming import traffic as T
from webtally.streaming.common import run_until_done, state_partitions


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_arrival_batches_equal_batch_reports(spark, sf0001):
    lines = read_table(spark, sf0001, "access_log")
    engines = read_table(spark, sf0001, "search_engines")
    assert same(streams.traffic_report_by_arrival(spark, sf0001),
                W.traffic_by_arrival(lines, engines))


def test_log_time_stream_equals_batch(spark, sf0001):
    lines = read_table(spark, sf0001, "access_log")
    engines = read_table(spark, sf0001, "search_engines")
    assert same(streams.traffic_report_by_log_time_stream(spark, sf0001),
                W.traffic_by_log_time(lines, engines))


def test_running_ip_counts(spark, sf0001):
    lines = read_table(spark, sf0001, "access_log")
    got = streams.running_pv_by_ip_upsert(spark, sf0001)
    assert same(got.select("ip", "pv"), W.page_views_by_ip(lines))


def test_ingest_stream_equals_batch(spark, sf0001):
    lines = read_table(spark, sf0001, "access_log")
    engines = read_table(spark, sf0001, "search_engines")
    assert same(streams.ingest_access_log_stream(spark, sf0001),
                I.requests(I.checked_lines(lines), engines))


def test_feed_stream_equals_batch(spark, sf0001):
    msgs = read_table(spark, sf0001, "result_msgs")
    assert same(streams.dashboard_feed_stream(spark, sf0001), D.dashboard_feed(msgs))


def test_live_counts_stream_restart(spark, tmp_dir):
    t0 = dt.datetime(2024, 5, 6, 10, 0, 0, tzinfo=dt.timezone.utc)
    vals = [b"0", b"1 0", b"", b"2", b"0 1 ", b"  ", b"1"]
    rows = [("gender", 0, i, t0 + dt.timedelta(seconds=7 * i + 0.3), None, bytearray(v))
            for i, v in enumerate(vals)]
    # A late record, 5 seconds behind its neighbours.
    rows.append(("gender", 1, 0, t0 + dt.timedelta(seconds=30), None, bytearray(b"1")))
    schema = ("topic string, partition int, offset long, timestamp timestamp, key binary, "
              "value binary")
    df = spark.createDataFrame(rows, schema)
    landing, out, ckpt = (os.path.join(tmp_dir, d) for d in ("landing", "out", "ckpt"))
    cut = t0 + dt.timedelta(seconds=20)
    df.filter(df.timestamp <= cut).write.parquet(f"{landing}/gender_msgs.parquet")
    run_until_done(LC.start_live_counts(spark, landing, out, ckpt, lateness="10 seconds"))
    df.filter(df.timestamp > cut).write.mode("append").parquet(f"{landing}/gender_msgs.parquet")
    LC.end_of_topic(spark, out)
    run_until_done(LC.start_live_counts(spark, landing, out, ckpt, lateness="10 seconds"))
    want = C.window_payloads(C.counts_with_zeros(df))
    got = LC.read_published(spark, out)
    assert same(got, want)
    assert got.count() == 43
    topic = read_table(spark, out, "result_msgs").orderBy("offset").collect()
    assert [r.offset for r in topic] == list(range(43)) and {r.key for r in topic} == {None}
    assert [r.timestamp for r in topic] == sorted(r.timestamp for r in topic)


def test_lines_read_out_of_arrival_order_all_count(spark, sf0001, tmp_dir):
    """Four files of lines, cut by path and read one per batch: arrivals go back and forth."""
    lines = read_table(spark, sf0001, "access_log")
    engines = read_table(spark, sf0001, "search_engines")
    landing = f"{tmp_dir}/landing"
    for part in range(4):
        (lines.filter(F.pmod(F.hash("path"), F.lit(4)) == part).coalesce(1)
         .write.mode("append").parquet(f"{landing}/access_log.parquet"))
    with state_partitions(spark, 2):
        run_until_done(T.start_traffic_reports(spark, landing, engines, f"{tmp_dir}/a", f"{tmp_dir}/ca", max_files_per_trigger=1))
        run_until_done(T.start_running_ip_counts(spark, landing, f"{tmp_dir}/b", f"{tmp_dir}/cb", max_files_per_trigger=1))
    assert same(T.read_traffic_reports(spark, f"{tmp_dir}/a"), W.traffic_by_arrival(lines, engines))
    assert same(T.read_running_ip_counts(spark, f"{tmp_dir}/b").select("ip", "pv"), W.page_views_by_ip(lines))


def test_retried_publish_and_a_record_at_the_edge_of_lateness(spark, tmp_dir):
    t0 = dt.datetime(2024, 5, 6, 10, 0, 0, tzinfo=dt.timezone.utc)
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"

    def landed(seconds: float, offset: int):
        row = ("gender", 0, offset, t0 + dt.timedelta(seconds=seconds), None, bytearray(b"1"))
        return spark.createDataFrame([row], schema)

    landing, out, ckpt = (os.path.join(tmp_dir, d) for d in ("landing", "out", "ckpt"))
    rows = None
    for offset, seconds in enumerate((0.0, 10.9, 1.1)):  # the last is 9.8 s late, of 10 s allowed
        new = landed(seconds, offset)
        rows = new if rows is None else rows.union(new)
        new.write.mode("append").parquet(f"{landing}/gender_msgs.parquet")
        run_until_done(LC.start_live_counts(spark, landing, out, ckpt, lateness="10 seconds"))
    LC.end_of_topic(spark, out)
    run_until_done(LC.start_live_counts(spark, landing, out, ckpt, lateness="10 seconds"))
    closed = C.counts_by_window(C.message_tokens(landed(20.5, 9)), "1 second", "1 second")
    LC.publish(closed, 10_000, out, "1 second", "1 second")
    LC.publish(closed, 10_000, out, "1 second", "1 second")  # the same epoch, retried
    rows = rows.union(landed(20.5, 9))
    assert same(LC.read_published(spark, out), C.window_payloads(C.counts_with_zeros(rows)))
