"""Text splitting and number parsing with exact, documented rules."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# An optional sign followed by decimal digits: the only integer text accepted.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal notation: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Characters U+0000..U+0020, the set a JVM String.trim() removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(c, delimiter: str) -> Column:
    """Split on every single ``delimiter``, dropping trailing empty pieces.

    This is the JVM ``String.split`` rule: ``''`` gives ``['']``, a text made
    only of delimiters gives ``[]``, and leading or inner empty pieces stay.
    A NULL input gives NULL.
    """
    c = _col(c)
    d = re.escape(delimiter)
    stripped = F.regexp_replace(c, rf"({d})+\z", "")
    return (F.when(c.isNull(), F.lit(None))
            .when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, d, -1)))


def piece(arr: Column, index: int) -> Column:
    """The ``index``-th element (0-based) of an array, NULL when absent."""
    return F.get(arr, index)


def strip_whitespace(c) -> Column:
    """Remove white space (spaces, tabs, CR, LF ...) from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def trim_controls(c) -> Column:
    """Remove characters U+0000..U+0020 from both ends, as JVM trim does."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def parse_decimal(c) -> Column:
    """White-space-trimmed text read as a decimal number, else NULL."""
    t = strip_whitespace(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(c, trim: bool = False) -> Column:
    """An optional sign and digits fitting a 32-bit integer, else NULL."""
    t = F.trim(_col(c)) if trim else _col(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_bigint(c, trim: bool = False) -> Column:
    """An optional sign and digits fitting a 64-bit integer, else NULL."""
    t = F.trim(_col(c)) if trim else _col(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def parse_json(c) -> Column:
    """A text that is one JSON value and nothing else as a VARIANT, else NULL.

    Spark's parser stops after the first value.  Text behind it cannot be valid both
    inside an array and inside an object.  A key may repeat; its last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    c = _col(c)
    alone = (F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(c))


def decode_utf8(c) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def ymd_date(c, separator: str = "-") -> Column:
    """Text ``y-M-d`` (one- or two-digit month and day) as a DATE.

    Anything else, including impossible days such as ``2015-02-30``, is NULL.
    """
    c = _col(c)
    s = re.escape(separator)
    m = F.regexp_extract(c, rf"^([0-9]{{4}}){s}([0-9]{{1,2}}){s}([0-9]{{1,2}})\z", 0)
    parts = F.split(c, s)
    return F.when(m != "", F.try_make_timestamp_ntz(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def ymd_year(c) -> Column:
    """Year of a valid ``y-M-d`` date text, else NULL."""
    return F.year(ymd_date(c))
