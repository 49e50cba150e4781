"""Token counts, windows, zero retention and payloads, against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import json

from webtally.operators import counts as C

T0 = dt.datetime(2024, 5, 6, 10, 0, 0, tzinfo=dt.timezone.utc)


def msgs(spark, items):
    """items: (seconds after T0, value bytes)."""
    rows = [(T0 + dt.timedelta(seconds=s), bytearray(v)) for s, v in items]
    return spark.createDataFrame(rows, "timestamp timestamp, value binary")


def brute_tokens(v: bytes):
    s = v.decode("utf-8", "replace")
    if s == "":
        return [""]
    s = s.rstrip(" ")
    return [] if s == "" else s.split(" ")


def brute_zero_counts(items, step, codes=None):
    per = collections.Counter()
    windows = []
    for s, v in items:
        w = int(s // step) * step
        windows.append(w)
        for t in brute_tokens(v):
            if codes is None or t in codes:
                per[(w, t)] += 1
    lo, hi = min(windows), max(windows)
    first = {}
    for (w, t) in per:
        first[t] = min(first.get(t, w), w)
    out = {}
    for t, f in first.items():
        for w in range(f, hi + 1, step):
            out[(w, t)] = per.get((w, t), 0)
    return out


ITEMS = [(0.5, b"0 0 1"), (1.2, b"0"), (3.9, b""), (4.1, b"  "), (5.0, b" 1"),
         (7.7, b"\xff\xfe1"), (7.8, b"0 1 "), (12.0, b"2")]


def test_tokens_and_retries(spark):
    df = msgs(spark, ITEMS + [(7.8, b"0 1 ")])
    got = {r.token: r.n for r in C.token_counts(df).collect()}
    want = collections.Counter(t for _, v in ITEMS + [(7.8, b"0 1 ")] for t in brute_tokens(v))
    assert got == dict(want)
    dd = {r.token: (r.n, r.raw_n) for r in C.dedup_token_counts(df).collect()}
    assert dd["0"] == (want["0"] - 1, want["0"])


def test_zero_retention_matches_brute_force(spark):
    df = msgs(spark, ITEMS)
    for step, length in ((1, "1 second"), (3, "3 seconds")):
        got = {(int(r.window_start.timestamp()) - int(T0.timestamp()), r.code): r["count"]
               for r in C.counts_with_zeros(df, length).collect()}
        assert got == brute_zero_counts(ITEMS, step)
    valid = {(int(r.window_start.timestamp()) - int(T0.timestamp()), r.code): r["count"]
             for r in C.counts_with_zeros(df, "1 second", ("0", "1")).collect()}
    assert valid == brute_zero_counts(ITEMS, 1, {"0", "1"})


def test_three_window_example(spark):
    df = msgs(spark, [(0.1, b"0 0 1"), (1.1, b"0"), (2.1, b"  ")])
    got = sorted((r.window_start, r.code, r["count"]) for r in C.counts_with_zeros(df).collect())
    assert [(c, n) for _, c, n in got] == [("0", 2), ("1", 1), ("0", 1), ("1", 0), ("0", 0),
                                           ("1", 0)]


def test_payloads_sorted_and_escaped(spark):
    df = msgs(spark, [(0.1, b'1 0 a"b 0')])
    p = C.window_payloads(C.window_counts(df).select("window_start", "code", "count")).first()
    assert p.payload == '[{"0":2},{"1":1},{"a\\"b":1}]'
    assert json.loads(p.payload) == [{"0": 2}, {"1": 1}, {'a"b': 1}]


def test_sliding_zero_retention_matches_brute_force(spark):
    df = msgs(spark, ITEMS)
    size, slide = 7, 1
    per = collections.Counter()
    starts = []
    for s, v in ITEMS:
        last = int(s // slide) * slide
        for w in range(last - size + slide, last + 1, slide):
            starts.append(w)
            for t in brute_tokens(v):
                per[(w, t)] += 1
    hi = max(int(s // slide) * slide for s, _ in ITEMS)
    first = {}
    for (w, t) in per:
        first[t] = min(first.get(t, w), w)
    want = {(w, t): per.get((w, t), 0) for t, f in first.items() for w in range(f, hi + 1)}
    got = {(int(r.window_start.timestamp()) - int(T0.timestamp()), r.code): r["count"]
           for r in C.sliding_counts_with_zeros(df, "7 seconds", "1 second").collect()}
    assert got == want
