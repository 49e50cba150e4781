"""Texts that end in line breaks or hold more than one value; lines made up for the test."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from webtally.functions.text import parse_int, parse_json, split_dropping_trailing
from webtally.sources.loaders import csv_fields


def one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column).first()[0]


def test_a_final_line_break_is_text(spark):
    for end in ("\r", "\n", "\r\n"):
        assert one(spark, parse_int("v"), "27" + end) is None
        assert one(spark, split_dropping_trailing("v", " "), "1 M " + end) == ["1", "M", end]


def test_json_with_text_behind_it_is_rejected(spark):
    for bad in ('{"name":"c"} junk', '[{"0":1}] junk', "12 abc", "1],[2", '1,"w":2', "1,2", ""):
        assert one(spark, parse_json("v").isNull(), bad), bad
    for good in ('{"name":"c"}', ' [{"0":1}] ', "12", "null"):
        assert one(spark, parse_json("v").isNotNull(), good), good


def test_csv_fields_equal_the_csv_module(spark):
    for line in (",a,b", 'a"b,c', '"a"b,c', '"a, ""b""",,', "x" * 9 + ',"' + "long, " * 20_000 + '"', ",", "a"):
        assert one(spark, csv_fields(F.col("v")), line) == next(csv.reader([line])), line[:30]
