"""Loaders for landed text: delimited lines, JSON lines and CSV lines.

Each loader returns ``Loaded(table, quarantine)``: the accepted rows, and the
rejected lines with their ``line_id`` (or file and row) and a reason, so bad
input is kept for inspection instead of failing the job or vanishing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions.text import (parse_bigint, parse_int, parse_json, piece,
                                     split_dropping_trailing, trim_controls)


@dataclass
class Loaded:
    table: DataFrame
    quarantine: DataFrame


def schema_names(schema: str, separator: str = ",") -> list[str]:
    """Column names from a schema string such as ``'id, gender, height'``."""
    return [n.strip() for n in schema.split(separator) if n.strip()]


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, or NULL when every check passes."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _split_load(lines: DataFrame, key: str, fields: Column, names: list[str],
                casts: dict[str, Column], checks: list[tuple[Column, str]]) -> Loaded:
    base = lines.select(F.col(key), F.col("value"), fields.alias("__f"))
    cols = {n: piece(F.col("__f"), i) for i, n in enumerate(names)}
    base = base.select(key, "value", "__f", *[c.alias(n) for n, c in cols.items()])
    typed = base.select(key, "value", "__f",
                        *[casts[n].alias(n) if n in casts else F.col(n) for n in names])
    with_reason = typed.withColumn("__reason", _reason(checks))
    table = with_reason.filter(F.col("__reason").isNull()).select(key, *names)
    quarantine = with_reason.filter(F.col("__reason").isNotNull()).select(
        key, F.col("__reason").alias("reason"), "value")
    return Loaded(table, quarantine)


def load_string_table(lines: DataFrame, schema: str = "id, gender, height",
                      delimiter: str = " ") -> Loaded:
    """Space-delimited lines into an all-string table named by a schema string.

    Fields are taken unchanged by position; extra fields are ignored; lines
    with too few pieces are quarantined as 'too_few_fields'.
    """
    names = schema_names(schema)
    fields = split_dropping_trailing(F.col("value"), delimiter)
    short = F.size(F.col("__f")) < len(names)
    return _split_load(lines, "line_id", fields, names, {}, [(short, "too_few_fields")])


USER_COLUMNS = ["userId", "gender", "age", "registerDate", "role", "region"]
DEAL_COLUMNS = ["orderId", "orderDate", "productId", "price", "userId"]


def load_user_table(lines: DataFrame) -> Loaded:
    """User lines ``userId gender age registerDate role region``; age is INT."""
    fields = split_dropping_trailing(F.col("value"), " ")
    age = parse_int(F.get(F.col("__f"), 2))
    checks = [(F.size(F.col("__f")) < len(USER_COLUMNS), "too_few_fields"),
              (F.col("age").isNull(), "bad_age")]
    return _split_load(lines, "line_id", fields, USER_COLUMNS, {"age": age}, checks)


def load_deal_table(lines: DataFrame) -> Loaded:
    """Order lines ``orderId orderDate productId price userId``."""
    fields = split_dropping_trailing(F.col("value"), " ")
    casts = {"productId": parse_int(F.get(F.col("__f"), 2)),
             "price": parse_int(F.get(F.col("__f"), 3))}
    checks = [(F.size(F.col("__f")) < len(DEAL_COLUMNS), "too_few_fields"),
              (F.col("productId").isNull(), "bad_product"),
              (F.col("price").isNull(), "bad_price")]
    return _split_load(lines, "line_id", fields, DEAL_COLUMNS, casts, checks)


def load_people_text(lines: DataFrame, schema: str = "name age") -> Loaded:
    """``name, age`` lines into a two-string-column table.

    Lines are cut on every ',' (trailing empty pieces dropped).  The name is
    kept as written; the age is trimmed of U+0000..U+0020 at both ends.
    """
    names = schema_names(schema, " ")
    fields = split_dropping_trailing(F.col("value"), ",")
    casts = {names[1]: trim_controls(F.get(F.col("__f"), 1))}
    checks = [(F.size(F.col("__f")) < 2, "too_few_fields")]
    return _split_load(lines, "line_id", fields, names, casts, checks)


# JSON value kinds, from the type name Spark gives a parsed VARIANT value.
def _json_kind(t: Column) -> Column:
    return (F.when(t.isNull() | (t == "VOID"), F.lit("null"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
            .when(t.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("int"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("frac"))
            .when(t == "STRING", F.lit("str"))
            .when(t.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit("str_array"))
            .otherwise(F.lit("other")))


def load_people_json(lines: DataFrame) -> Loaded:
    """JSON Lines about people into ``line_id, name, age, city, tags``.

    Each value is parsed into a VARIANT; a value that is not a JSON object is
    quarantined as 'not_json_object'.  A field keeps its value only when it
    has the expected JSON type (an integer age, a string name or city, an
    array of strings for tags); otherwise it is NULL.
    """
    v = parse_json("value")
    parsed = lines.select("line_id", "value", v.alias("__v"))
    is_obj = F.coalesce(F.schema_of_variant("__v").startswith("OBJECT"), F.lit(False))

    def typed(key: str, kinds: tuple[str, ...], spark_type: str) -> Column:
        val = F.try_variant_get(F.col("__v"), f"$.{key}", "variant")
        ok = _json_kind(F.schema_of_variant(val)).isin(*kinds)
        return F.when(ok, F.try_variant_get(F.col("__v"), f"$.{key}", spark_type))

    accepted = parsed.filter(is_obj).select(
        "line_id",
        typed("name", ("str",), "string").alias("name"),
        typed("age", ("int",), "bigint").alias("age"),
        typed("city", ("str",), "string").alias("city"),
        typed("tags", ("str_array",), "array<string>").alias("tags"))
    rejected = parsed.filter(~is_obj).select("line_id", F.lit("not_json_object").alias("reason"),
                                             "value")
    return Loaded(accepted, rejected)


def json_key_types(lines: DataFrame) -> DataFrame:
    """The schema implied by JSON-object lines: one row per top-level key.

    Keys and value kinds are exploded from the parsed VARIANT and combined
    per key with a distributed aggregation.
    """
    v = parse_json("value")
    objs = lines.select(v.alias("__v")).filter(
        F.coalesce(F.schema_of_variant("__v").startswith("OBJECT"), F.lit(False)))
    fields = F.try_variant_get(F.col("__v"), "$", "map<string,variant>")
    kinds = (objs.select(F.explode(fields))
             .select(F.col("key"), _json_kind(F.schema_of_variant("value")).alias("kind")))
    agg = kinds.groupBy(F.col("key").alias("name")).agg(
        F.collect_set("kind").alias("kinds"))
    k = F.col("kinds")
    non_null = F.array_remove(k, "null")
    numeric = F.forall(non_null, lambda x: x.isin("int", "frac"))
    type_ = (F.when(F.size(non_null) == 0, F.lit("string"))
             .when(F.forall(non_null, lambda x: x == "int"), F.lit("bigint"))
             .when(numeric, F.lit("double"))
             .when(F.forall(non_null, lambda x: x == "str_array"), F.lit("array<string>"))
             .otherwise(F.lit("string")))
    return agg.select("name", type_.alias("type"), F.lit(True).alias("nullable"))


# A field after its comma; possessive quantifiers keep long quoted fields off the stack.
CSV_FIELD = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'
CSV_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV record: comma-separated, '"' quotes, "" escapes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, CSV_QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(f.rlike(CSV_QUOTED), F.concat(inner, F.regexp_extract(f, CSV_QUOTED, 2))).otherwise(f)

    return F.transform(raw, unquote)


SHOP_COLUMNS = ["user_id", "item_id", "cat_id", "merchant_id", "brand_id", "month", "day",
                "action", "age_range", "gender", "province"]
SHOP_TYPES = {"user_id": "bigint", "item_id": "bigint", "cat_id": "int", "merchant_id": "int",
              "brand_id": "int", "month": "int", "day": "int", "action": "int",
              "age_range": "int", "gender": "int"}


def _shop_int(c: Column, spark_type: str) -> Column:
    return parse_bigint(c, trim=True) if spark_type == "bigint" else parse_int(c, trim=True)


def load_shop_csv(lines: DataFrame) -> Loaded:
    """Shop activity CSV lines into a typed table.

    Empty lines and header lines (first field 'user_id') are skipped; records
    with exactly 11 fields are kept, others quarantined as 'wrong_field_count'.
    Integer fields are trimmed of spaces; empty, 'NULL' or other text is NULL.
    """
    parsed = lines.filter(F.col("line") != "").select(
        "file", "row_no", "line", csv_fields(F.col("line")).alias("__f"))
    parsed = parsed.filter(F.get(F.col("__f"), 0) != "user_id")
    good = F.size("__f") == len(SHOP_COLUMNS)
    cols = []
    for i, name in enumerate(SHOP_COLUMNS):
        c = F.get(F.col("__f"), i)
        cols.append((_shop_int(c, SHOP_TYPES[name]) if name in SHOP_TYPES else c).alias(name))
    table = parsed.filter(good).select("file", "row_no", *cols)
    quarantine = parsed.filter(~good).select("file", "row_no",
                                             F.lit("wrong_field_count").alias("reason"),
                                             F.col("line").alias("value"))
    return Loaded(table, quarantine)
