"""Stored topics: ordered appends that count once, and the chain of streams over them."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from webtally.operators import shop as S
from webtally.plans import streams
from webtally.sources.stored_topics import append, create_topic, last_record
from webtally.sources.tables import read_table
from webtally.streaming import feed as FS
from webtally.streaming import live_counts as LC
from webtally.streaming import shop_dashboard as SD
from webtally.streaming.common import run_until_done, state_partitions


def test_appends_go_on_and_count_once(spark, tmp_dir):
    topic = f"{tmp_dir}/gender_msgs.parquet"
    create_topic(spark, topic)
    assert last_record(spark, topic, 5) is None

    def batch(n, size):
        return spark.range(size).select(F.col("id").alias("position"), F.format_string(f"{n}-%d", "id").alias("value"),
                                        F.timestamp_seconds("id").alias("timestamp"))

    append(batch("a", 3), topic, "gender", 0)
    append(batch("none", 0), topic, "gender", 1)
    append(batch("b", 2), topic, "gender", 2)
    append(batch("c", 9), topic, "gender", 2)  # tried again after a failure
    append(batch("d", 1), topic, "gender", 3, F.timestamp_seconds(F.col("offset") * 10))
    rows = read_table(spark, tmp_dir, "gender_msgs").orderBy("offset").collect()
    assert [(r.offset, bytes(r.value).decode()) for r in rows] == [(0, "a-0"), (1, "a-1"), (2, "a-2"), (3, "b-0"), (4, "b-1"), (5, "d-0")]
    assert {(r.topic, r.partition, r.key) for r in rows} == {("gender", 0, None)}
    assert last_record(spark, topic, 10).seconds == 50


def test_messages_are_numbered_by_file_and_row(spark, sf001):
    got = S.gender_messages(read_table(spark, sf001, "shop_log")).orderBy("file", "row_no").collect()
    assert [r.seq for r in got] == list(range(1, len(got) + 1)) and len(got) > 1000


def expected_display(messages):
    """The dashboard of numbered messages, second by second, in plain Python."""
    seconds = collections.defaultdict(collections.Counter)
    for r in messages:
        text = r.value.rstrip(" ")
        seconds[r.seq // 10].update(text.split(" ") if text or not r.value else [])
    first = min(s for s, codes in seconds.items() if codes)
    return [(s, seconds[s]["0"], seconds[s]["1"]) for s in range(first, max(seconds) + 1)]


def test_dashboard_chain_with_a_stop_in_every_stage(spark, sf001, tmp_dir):
    lines = read_table(spark, sf001, "shop_log")
    want = expected_display(S.gender_messages(lines).collect())
    whole = streams.shop_to_dashboard(spark, sf001)
    assert [tuple(r) for r in whole.orderBy("second").select("second", "female", "male").collect()] == want
    assert whole.filter("display != concat(female, ',', male)").count() == 0

    landing, topics, out = (f"{tmp_dir}/{name}" for name in ("landing", "topics", "display"))
    early = F.col("row_no") <= 1500
    with state_partitions(spark, 2):
        for part in (early, ~early):
            lines.filter(part).write.mode("append").parquet(f"{landing}/shop_log.parquet")
            run_until_done(SD.start_gender_feed(spark, landing, topics, f"{tmp_dir}/c1"))
            run_until_done(LC.start_live_counts(spark, topics, topics, f"{tmp_dir}/c2", lateness="0 seconds"))
            run_until_done(FS.start_feed(spark, topics, out, f"{tmp_dir}/c3"))
        LC.end_of_topic(spark, topics)
        run_until_done(LC.start_live_counts(spark, topics, topics, f"{tmp_dir}/c2", lateness="0 seconds"))
        run_until_done(FS.start_feed(spark, topics, out, f"{tmp_dir}/c3"))
    parts = SD.read_dashboard(spark, topics, out)
    assert parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0
    batches = read_table(spark, topics, "result_msgs").select("batch").distinct().count()
    assert batches >= 2
