"""Field extraction from access-log lines, on small lines built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from webtally.functions import logline as L
from webtally.operators import weblog as W

ENGINES = [("www.google.cn", "q"), ("www.yahoo.com", "p"), ("cn.bing.com", "q"),
           ("www.baidu.com", "wd"), ("www.sougou.com", "query")]

# (referrer, engine, keyword)
REFERRERS = [
    ("-", "", ""),
    ("http://www.baidu.com/s?wd=spark sql", "www.baidu.com", "spark sql"),
    ("http://www.google.com/search?q=hive", "", ""),
    ("http://www.google.cn/search?aq=x&q=hive", "www.google.cn", "hive"),
    ("http://cn.bing.com/search?q=a&q=b", "cn.bing.com", "a"),
    ("http://cn.bing.com/search?q=a=b", "cn.bing.com", "a"),
    ("http://cn.bing.com/search?q=a?b", "cn.bing.com", "a"),
    ("http://cn.bing.com/search?q=a%20b#top", "cn.bing.com", "a%20b#top"),
    ("http://www.yahoo.com/s?x=1", "www.yahoo.com", ""),
    ("http://www.yahoo.com/s??p=a", "www.yahoo.com", ""),
    ("http://www.yahoo.com/s?p==a", "www.yahoo.com", ""),
    ("http://www.baidu.com:80/s?wd=a", "", ""),
    ("http://WWW.BAIDU.COM/s?wd=a", "", ""),
    ("http://www.baidu.com?wd=a", "", ""),
    ("http://www.baidu.com/", "www.baidu.com", ""),
    ("http://www.baidu.com/s?", "www.baidu.com", ""),
    ("http://www.baidu.com/s?wd=", "www.baidu.com", ""),
]


def line(ref: str, agent: str = "Mozilla/5.0", page: str = "/view.php") -> str:
    return (f'10.1.2.3 - - [2017-07-03 10: 15: 42] "GET {page} HTTP/1.1" 200 0 '
            f'"{ref}" "{agent}" "-"')


@pytest.fixture(scope="module")
def engines(spark):
    return spark.createDataFrame(ENGINES, "host string, param string")


def lines_df(spark, values):
    rows = [(f"/f{i}.log", 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, line_no int, value string")


def test_referrer_engine_and_keyword(spark, engines):
    df = lines_df(spark, [line(r) for r, _, _ in REFERRERS])
    got = {r.referrer: (r.engine, r.keyword)
           for r in W.parse_log_fields(df, engines).collect()}
    for ref, engine, keyword in REFERRERS:
        assert got[ref] == (engine, keyword), ref


def test_device_priority(spark, engines):
    agents = ["Mozilla (iPhone)", "Mozilla (Android 4)", "Mozilla (Android; like iPhone)",
              "iphone", " ", ""]
    df = lines_df(spark, [line("-", a) for a in agents])
    default = {r.agent: r.device for r in W.parse_log_fields(df, engines).collect()}
    assert default == {"Mozilla (iPhone)": "iPhone", "Mozilla (Android 4)": "Android",
                       "Mozilla (Android; like iPhone)": "Android", "iphone": "Default",
                       " ": "Default", "": "Default"}
    swapped = {r.agent: r.device for r in
               W.parse_log_fields(df, engines, ("iPhone", "Android")).collect()}
    assert swapped["Mozilla (Android; like iPhone)"] == "iPhone"


def test_garbage_lines_count_in_total_and_ip_only(spark, engines):
    df = lines_df(spark, ["garbage", "", line("-")])
    assert W.page_view_total(df).first().pv == 3
    assert {(r.ip, r.pv) for r in W.page_views_by_ip(df).collect()} == {
        ("garbage", 1), ("", 1), ("10.1.2.3", 1)}
    assert W.page_views_by_page(df).count() == 1
    assert W.page_views_by_device(df).count() == 1
    assert W.page_views_by_engine(df, engines).count() == 0


def test_copies_of_a_line_count_once(spark, engines):
    rows = [("/a.log", 1, line("http://www.baidu.com/s?wd=x"))] * 3 + \
           [("/a.retry.log", 1, line("http://www.baidu.com/s?wd=x"))]
    df = spark.createDataFrame(rows, "path string, line_no int, value string")
    assert W.page_view_total(df).first().pv == 2
    assert W.page_views_by_keyword(df, engines).first().pv == 2


def test_empty_table_total_is_zero(spark):
    df = spark.createDataFrame([], "path string, line_no int, value string")
    assert W.page_view_total(df).first().pv == 0


def test_log_time_is_utc_and_strict(spark):
    vals = ["x [2024-05-06 10: 57: 35] y", "x [2024-02-30 10: 57: 35]",
            "x [06/May/2024:10:15:42 +0000]", "no time", "a [b] [2024-05-06 10: 57: 35]"]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = [r.s for r in df.select(F.unix_seconds(L.log_time("value")).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [1714993055, None, None, None, None]


def test_floor_time_and_utc_date(spark):
    df = spark.createDataFrame([(1714993055,)], "s long").select(
        F.timestamp_seconds("s").alias("t"))
    r = df.select(F.unix_seconds(L.floor_time(F.col("t"), 30)).alias("w"),
                  L.utc_date(F.col("t")).alias("d")).first()
    assert r.w == 1714993050
    assert str(r.d) == "2024-05-06"
