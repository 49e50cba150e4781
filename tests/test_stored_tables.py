"""Tables that streams and loaders keep: repeated work changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from webtally.operators import weblog as W
from webtally.operators.commerce import current_users
from webtally.plans import ingest, rejects
from webtally.sources.loaders import load_user_table
from webtally.sources.tables import read_table
from webtally.sources.versions import newest_version, read_version, store_version
from webtally.streaming import traffic as T
from webtally.streaming.common import run_until_done
from webtally.streaming.ingest import start_ingest
from webtally.streaming.users import merge_batch


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_switch_in_one_step(spark, tmp_dir):
    table = f"{tmp_dir}/numbers"
    assert newest_version(spark, table) is None
    assert store_version(spark.range(3), table) and store_version(spark.range(5), table)
    assert not store_version(spark.range(9), table, 1)
    assert read_version(spark, table).count() == 5 and read_version(spark, table, 0).count() == 3
    assert newest_version(spark, table, before=1) == 0


def test_users_merged_in_batches(spark, sf0001, tmp_dir):
    lines, table = read_table(spark, sf0001, "user_lines"), f"{tmp_dir}/users"
    last = lines.agg(F.max("line_id")).first()[0]
    for batch in range(4):
        part = lines.filter((F.col("line_id") > last * batch // 4 - (batch == 0)) & (F.col("line_id") <= last * (batch + 1) // 4))
        merge_batch(part, table, batch)
        merge_batch(part, table, batch)  # the same batch again
    assert same(read_version(spark, table), current_users(load_user_table(lines).table))


def test_rejects_are_replaced_source_by_source(spark, sf001, tmp_dir):
    table = f"{tmp_dir}/rejects"
    for source in [*rejects.REJECTS, "people_json", "shop_log"]:
        rejects.keep_rejects(spark, sf001, table, source)
    found = rejects.read_rejects(spark, table)
    assert same(found, rejects.rejected_input_lines(spark, sf001))
    assert found.select("source", "file", "line_no").distinct().count() == found.count()
    assert {r.reason for r in found.select("reason").distinct().collect()} <= {"field_count", "bad_number", "not_json"}
    users = read_table(spark, sf001, "user_lines")
    assert load_user_table(users).table.count() + found.filter("source = 'user_lines'").count() == users.count()
    stored = found.filter("source = 'user_lines'").join(users, [F.col("line_no") == F.col("line_id"), found.value == users.value])
    assert stored.count() == found.filter("source = 'user_lines'").count()


def test_a_repeated_json_key_is_no_fault(spark, tmp_dir):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows = spark.createDataFrame([(1, '{"name":"a","name":"b","age":3}'), (2, '{"name":"a"} x')], "line_id long, value string")
    rows.write.parquet(f"{tmp_dir}/people_json.parquet")
    assert [tuple(r)[:3] for r in rejects.people.read_people_json(spark, tmp_dir).collect()] == [(1, "b", 3)]
    assert [r.line_id for r in rejects.people.people_json_quarantine(spark, tmp_dir).collect()] == [2]


def test_quarantine_and_requests_come_from_one_stream(spark, sf0001, tmp_dir):
    lines, engines = read_table(spark, sf0001, "access_log"), read_table(spark, sf0001, "search_engines")
    for part in range(2):
        lines.filter(F.pmod(F.hash("path"), F.lit(3)) != part).write.mode("append").parquet(f"{tmp_dir}/in/access_log.parquet")
        run_until_done(start_ingest(spark, f"{tmp_dir}/in", engines, f"{tmp_dir}/t", f"{tmp_dir}/q", f"{tmp_dir}/c"))
    assert same(spark.read.parquet(f"{tmp_dir}/q").drop("batch"), ingest.quarantine_bad_log_lines(spark, sf0001))
    got = spark.read.parquet(f"{tmp_dir}/t")
    assert same(got.select(*W.LINE_KEY, "page"), ingest.ingest_access_log(spark, sf0001).select(*W.LINE_KEY, "page"))


def test_past_dates_are_merged_and_batches_read_only_their_own(spark, tmp_dir):
    """Made-up lines of nine days, two batches a day, with repeats and one late file."""
    schema, totals = "path string, line_no int, arrived_at timestamp, value string", T._running_ips(f"{tmp_dir}/out")
    start = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)

    def count(lines):
        return lines.groupBy("date", F.col("value").alias("ip")).agg(F.count("*").alias("pv"), F.max("arrived_at").alias("last_arrival"))

    def landed(day, *files):
        return spark.createDataFrame([(f, 1, start + dt.timedelta(days=day), "10.0.0.1") for f in files], schema).coalesce(1)

    for batch in range(18):
        day = batch // 2
        rows = landed(day, f"f{batch}", f"f{max(batch - 1, 2 * day)}", f"f{batch}")
        totals.add(rows, batch, count)
        totals.add(rows, batch, count)  # tried again
    totals.add(landed(0, "f0", "late"), 18, count)
    totals.add(landed(8, "f17"), 19, count)
    assert totals.read(spark).first().pv == 19
    closed = os.listdir(f"{tmp_dir}/out/totals/closed")
    assert "date=2024-05-06" in closed and "date=2024-05-14" not in closed
    today = totals.taken.read(spark, [dt.date(2024, 5, 14)]).inputFiles()
    assert today and all("date=2024-05-14" in f for f in today)
