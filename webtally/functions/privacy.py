"""Client addresses made safe to hand on, as column expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9a-f]{1,4}"
_GROUPS = f"{_GROUP}(?::{_GROUP})*"


def keyed_hash(secret: bytes, message: Column) -> Column:
    """The HMAC-SHA256 of a binary column in hexadecimal digits.

    Without ``secret`` it can't be recomputed from the message.  The secret stands in the
    query's plan, so whoever may read the job's plans or event logs can learn it.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def network(ip: Column) -> Column:
    """The network of a client: an IPv4 address without its last number, or the first 48
    bits of an IPv6 address in its shortest text.  NULL for anything else.
    """
    # The last 32 bits may be written as an IPv4 address; they are cleared either way.
    text = F.lower(F.regexp_replace(ip, rf":{IPV4}\z", ":0:0"))
    left, right = (F.filter(F.split(F.coalesce(F.get(F.split(text, "::", -1), i), F.lit("")), ":", -1), lambda g: g != "")
                   for i in (0, 1))
    missing = 8 - F.size(left) - F.size(right)
    valid = text.rlike(rf"^{_GROUP}(?::{_GROUP}){{7}}\z") | (text.rlike(rf"^(?:{_GROUPS})?::(?:{_GROUPS})?\z") & (missing > 0))
    groups = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), right)
    first = F.array_join(F.transform(F.slice(groups, 1, 3), lambda g: F.regexp_replace(g, "^0+(?=.)", "")), ":")
    return (F.when(ip.rlike(rf"^{IPV4}\z"), F.concat(F.substring_index(ip, ".", 3), F.lit(".0")))
            .when(valid, F.concat(F.regexp_replace(first, r"(?:^|:)0(?::0)*\z", ""), F.lit("::"))))
