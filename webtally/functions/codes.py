"""Gender-code messages and result payloads, as column expressions.

A gender message is text of space-separated codes.  A result payload is a
JSON array of one-key objects mapping a code to its count in one window,
such as ``[{"0":3},{"1":4}]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webtally.functions.text import decode_utf8, parse_json, split_dropping_trailing

FEMALE = "0"
MALE = "1"
# The codes a stricter dashboard accepts: 0 is female, 1 is male.
VALID_CODES = (FEMALE, MALE)
# Type names Spark reports for whole JSON numbers held in a VARIANT.
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def message_text(value="value") -> Column:
    """Record bytes as UTF-8 text, bad bytes replaced by U+FFFD."""
    return decode_utf8(F.col(value) if isinstance(value, str) else value)


def tokens(text: Column) -> Column:
    """Codes of a message: '' gives [''], only spaces give [], else a split
    on each single space after removing trailing spaces."""
    return split_dropping_trailing(text, " ")


def payload(counts: Column) -> Column:
    """JSON payload from an array of ``struct(code, count)``.

    Entries are sorted by code (binary UTF-8 order, which is code-point
    order), keys are JSON-escaped and the output has no blanks.
    """
    ordered = F.array_sort(counts)
    return F.to_json(F.transform(ordered, lambda x: F.create_map(x["code"], x["count"])))


def payload_objects(text: Column) -> Column:
    """A payload's objects as ``array<map<string, variant>>``.

    NULL unless the text is a JSON array whose every element is an object.
    """
    arr = F.try_variant_get(parse_json(text), "$", "array<variant>")
    maps = F.transform(arr, lambda x: F.try_variant_get(x, "$", "map<string,variant>"))
    all_objects = F.forall(maps, lambda m: m.isNotNull())
    return F.when(all_objects, maps)


def _int_value(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).isin(*_INT_TYPES), F.try_variant_get(v, "$", "bigint"))


def decode_counts(objects: Column) -> Column:
    """Female and male counts set by a payload, as ``struct(female, male)``.

    Objects are read in order.  An object with key "0" sets female when its
    value is a JSON integer (else the object is skipped); an object without
    "0" but with "1" sets male likewise.  The last setting object wins; a
    count no object sets is NULL.
    """
    init = F.struct(F.lit(None).cast("bigint").alias("female"),
                    F.lit(None).cast("bigint").alias("male"))

    def step(acc, m):
        has_f = F.map_contains_key(m, FEMALE)
        has_m = F.map_contains_key(m, MALE)
        f_val = _int_value(F.element_at(m, F.lit(FEMALE)))
        m_val = _int_value(F.element_at(m, F.lit(MALE)))
        new_f = F.when(has_f & f_val.isNotNull(), f_val).otherwise(acc["female"])
        new_m = F.when(~has_f & has_m & m_val.isNotNull(), m_val).otherwise(acc["male"])
        return F.struct(new_f.alias("female"), new_m.alias("male"))

    return F.aggregate(objects, init, step)


def audit_status(text: Column) -> Column:
    """The first defect of a result payload, or 'ok'."""
    parsed = parse_json(text)
    objects = payload_objects(text)
    values = F.flatten(F.transform(objects, lambda m: F.map_values(m)))
    keys = F.flatten(F.transform(objects, lambda m: F.map_keys(m)))
    good_count = F.forall(values, lambda v: (
        F.schema_of_variant(v).isin(*_INT_TYPES) | F.schema_of_variant(v).rlike(r"^DECIMAL\([0-9]+,0\)$"))
        & (F.try_variant_get(v, "$", "decimal(38,0)") >= 0))
    return (F.when(parsed.isNull(), F.lit("not_json"))
            .when(objects.isNull(), F.lit("not_array"))
            .when(F.size(objects) == 0, F.lit("empty"))
            .when(~good_count, F.lit("bad_count"))
            .when(~F.forall(keys, lambda k: k.isin(*VALID_CODES)), F.lit("unknown_code"))
            .when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit("repeated_code"))
            .otherwise(F.lit("ok")))
