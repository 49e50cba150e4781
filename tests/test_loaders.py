"""Loaders of delimited, JSON and CSV lines, on small lines built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from webtally.functions.text import split_dropping_trailing
from webtally.sources.loaders import (csv_fields, json_key_types, load_deal_table,
                                      load_people_json, load_people_text, load_shop_csv,
                                      load_string_table, load_user_table)


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, 1)), "line_id long, value string")


def test_split_drops_only_trailing_empty_pieces(spark):
    vals = ["", "  ", " a", "0 1 ", "a  b"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.p for r in df.select(split_dropping_trailing(F.col("v"), " ").alias("p")).collect()]
    assert got == [[""], [], ["", "a"], ["0", "1"], ["a", "", "b"]]


def test_population_lines(spark):
    loaded = load_string_table(lines(spark, ["1 M 187", "2  F 170", "3\tM\t180", "", "4 F",
                                             "5 M 180.5 extra", "6 m 99\r"]))
    rows = {r.line_id: (r.id, r.gender, r.height) for r in loaded.table.collect()}
    assert rows == {1: ("1", "M", "187"), 2: ("2", "", "F"), 6: ("5", "M", "180.5"),
                    7: ("6", "m", "99\r")}
    assert {r.line_id for r in loaded.quarantine.collect()} == {3, 4, 5}


def test_user_and_deal_lines(spark):
    users = load_user_table(lines(spark, ["1 F 34 2009-3-7 ROLE_2 REG_5", "2 M 4O 2001-1-1 R G",
                                          "3 M 30 2001-1-1", "01 F +7 2001-1-1 R G x"]))
    assert {r.userId: r.age for r in users.table.collect()} == {"1": 34, "01": 7}
    assert {r.reason for r in users.quarantine.collect()} == {"bad_age", "too_few_fields"}
    deals = load_deal_table(lines(spark, ["1 2015-11-4 7 1250 42", "2 2014/3/4 1 -5 1",
                                          "3 2014-1-1 1 12a 1", "4 2014-1-1 1 99999999999 1"]))
    assert {r.orderId: r.price for r in deals.table.collect()} == {"1": 1250, "2": -5}


def test_people_text_trims_only_the_age(spark):
    loaded = load_people_text(lines(spark, ["Michael, 29", "  Andy,\t30 ", "Justin", "Zoë, ",
                                            "A,1,extra", "B,,"]))
    got = {r.line_id: (r.name, r.age) for r in loaded.table.collect()}
    assert got == {1: ("Michael", "29"), 2: ("  Andy", "30"), 4: ("Zoë", ""), 5: ("A", "1")}
    assert {r.line_id for r in loaded.quarantine.collect()} == {3, 6}


def test_people_json_types(spark):
    vals = ['{"name":"Michael"}', '{"name":"Andy","age":30}', '{"name":"J","age":"19"}',
            '{"name":null,"age":19.5,"city":"Oslo","tags":["a","b"]}', '{"name":"\\u00e9"}',
            '{"name":"trunc', '[1]']
    loaded = load_people_json(lines(spark, vals))
    got = {r.line_id: (r.name, r.age, r.city, r.tags) for r in loaded.table.collect()}
    assert got == {1: ("Michael", None, None, None), 2: ("Andy", 30, None, None),
                   3: ("J", None, None, None), 4: (None, None, "Oslo", ["a", "b"]),
                   5: ("é", None, None, None)}
    assert {r.line_id for r in loaded.quarantine.collect()} == {6, 7}
    kinds = {r.name: r.type for r in json_key_types(lines(spark, vals)).collect()}
    assert kinds == {"name": "string", "age": "string", "city": "string",
                     "tags": "array<string>"}
    ints = {r.name: r.type for r in json_key_types(lines(spark, ['{"a":1,"b":1.5}',
                                                                  '{"a":2,"b":2,"c":null}'])).collect()}
    assert ints == {"a": "bigint", "b": "double", "c": "string"}


def test_csv_fields_and_shop_rows(spark):
    df = spark.createDataFrame([('a,"b,c","x ""y""",,',)], "line string")
    assert df.select(csv_fields(F.col("line")).alias("f")).first().f == \
        ["a", "b,c", 'x "y"', "", ""]
    shop = spark.createDataFrame([
        ("f", 1, "user_id,item_id,cat_id,merchant_id,brand_id,month,day,action,age_range,gender,province"),
        ("f", 2, '1,2,3,4,,5,6,2,NULL, 1,"Old, ""Harbor"""'),
        ("f", 3, ""), ("f", 4, "1,2,3")], "file string, row_no long, line string")
    loaded = load_shop_csv(shop)
    row = loaded.table.first()
    assert (row.row_no, row.brand_id, row.age_range, row.gender, row.province) == \
        (2, None, None, 1, 'Old, "Harbor"')
    assert [r.row_no for r in loaded.quarantine.collect()] == [4]
