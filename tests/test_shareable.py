"""The shareable copy of the request log against Python's own address and hash functions."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import random

from pyspark.sql import functions as F

from webtally.functions.privacy import keyed_hash, network
from webtally.plans import ingest


def own_network(text: str | None) -> str | None:
    try:
        address = ipaddress.ip_address(text or "")
    except ValueError:
        return None
    if address.version == 6 and address.scope_id is not None:
        return None
    bits = 24 if address.version == 4 else 48
    return str(ipaddress.ip_network(f"{text}/{bits}", strict=False).network_address)


def test_networks_of_any_spelling(spark):
    """All addresses are made up, and many of them are broken on purpose."""
    pick = random.Random(2)
    texts = ["1.2.3.4", "01.2.3.4", "1.2.3", "256.1.1.1", "1.2.3.4 ", "1.2.3.4\n", "::", "::1", "1::", "2001:DB8:A:1::7", "fe80::1%eth0",
             "::ffff:10.2.3.4", "1:2:3:4:5:6:7::", "1:2:3:4:5:6::1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1::2::3", ":::", ":1::", "g::", "", "-", None]
    for _ in range(3000):
        groups = [pick.choice(["0", "0", "00", "0000", "1", "0a", "DB8", "ffff", "10"]) for _ in range(pick.randint(1, 9))]
        if pick.random() < 0.7:
            groups.insert(pick.randint(0, len(groups)), "")
        text = ":".join(groups)
        text = ":" + text if text.startswith(":") else text + ":" if text.endswith(":") else text
        texts.append(text + pick.choice(["", "", "", ":9.8.7.6", ".1", "fffff"]))
    got = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", network(F.col("ip")).alias("network")).collect()
    assert [(r.ip, r.network) for r in got if r.network != own_network(r.ip)] == []
    assert sum(r.network is not None for r in got) > 500


def test_keyed_hash_is_hmac(spark):
    for secret in (b"made up for this test", b"long" * 40):
        got = spark.createDataFrame([("",), ("é 1.2.3.4",)], "m string").select("m", keyed_hash(secret, F.col("m").cast("binary")).alias("h"))
        assert all(r.h == hmac.new(secret, r.m.encode(), hashlib.sha256).hexdigest() for r in got.collect())


def test_copy_keeps_counts_but_no_clients(spark, sf0001):
    whole = {(r.path, r.line_no): r for r in ingest.ingest_access_log(spark, sf0001).collect()}
    first, second = (ingest.shareable_access_log(spark, sf0001).collect() for _ in range(2))
    assert len(first) == len(whole) and {r.visitor for r in first}.isdisjoint(r.visitor for r in second)
    clients = {}
    for r in first:
        own = whole[(r.path, r.line_no)]
        assert clients.setdefault(r.visitor, (own.ip, own.log_date)) == (own.ip, own.log_date)
        assert r.page == own.page.split("?")[0].split("#")[0] and r.network == own_network(own.ip)
        assert all(r[c] == own[c] for c in ("log_time", "log_date", "method", "status", "bytes", "engine", "device"))
    assert len(clients) == len(set(clients.values()))
