"""Page errors and the topic archive against plain Python."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from webtally.plans import ingest, streams
from webtally.sources.tables import read_table
from webtally.streaming.archive import archive_report, start_archive
from webtally.streaming.common import run_until_done


def test_page_errors(spark, sf001):
    pages, errors = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for r in ingest.ingest_access_log(spark, sf001).filter("status IS NOT NULL").collect():
        key = (r.log_date, r.page)
        bad = 400 <= r.status <= 599
        pages[key].update(requests=1, client=400 <= r.status <= 499, server=500 <= r.status <= 599)
        if bad and r.referrer != "-":
            errors[key][r.referrer] += 1
    want = {k: c for k, c in pages.items() if c["client"] + c["server"]}
    got = ingest.page_error_report(spark, sf001).collect()
    assert len(got) == len(want) > 10
    for r in got:
        w, links = want[(r.day, r.page)], errors[(r.day, r.page)]
        assert (r.requests, r.client_errors, r.server_errors) == (w["requests"], w["client"], w["server"])
        assert r.error_share == (w["client"] + w["server"]) / w["requests"]
        assert r.top_referrer == min(links, key=lambda u: (-links[u], u), default=None)


def test_archive_in_two_runs_finds_the_gaps(spark, sf0001, tmp_dir):
    lost = F.pmod(F.hash("offset", "partition"), F.lit(10)) == 3
    for part in (0, 1):
        for topic in ("gender_msgs", "result_msgs"):
            records = read_table(spark, sf0001, topic).filter(~lost).filter(F.col("offset") % 2 == part)
            records.write.mode("append").parquet(f"{tmp_dir}/in/{topic}.parquet")
        run_until_done(start_archive(spark, f"{tmp_dir}/in", f"{tmp_dir}/archive", f"{tmp_dir}/ckpt"))
    archive = spark.read.parquet(f"{tmp_dir}/archive")
    want, offsets = collections.Counter(), collections.defaultdict(list)
    for r in archive.collect():
        offsets[(r.topic, r.partition)].append((r.offset, r.day))
    for log, rows in offsets.items():
        rows.sort()
        for (before, _), (offset, day) in zip([(rows[0][0] - 1, None), *rows], rows):
            want[(*log, day)] += offset - before - 1
    got = {(r.topic, r.partition, r.day): r.missing for r in archive_report(archive).collect()}
    assert got == dict(want) and sum(got.values()) > 0
    whole = streams.archive_topics(spark, sf0001)
    assert whole.agg(F.sum("records")).first()[0] == sum(read_table(spark, sf0001, t).count() for t in ("gender_msgs", "result_msgs"))
