"""Watermark delays, returning visitors and heavy hitters against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from webtally.operators import weblog as W

T0 = dt.datetime(2024, 5, 6)


def landed(spark, events):
    """events: (ip, log second, arrival second), one landed line each, the first one twice."""
    rows = []
    for i, (ip, s, arrived) in enumerate(events):
        t = (T0 + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H: %M: %S")
        at = None if arrived is None else T0 + dt.timedelta(seconds=arrived)
        rows.append(("/f.log", i, at, f'{ip} - - [{t}] "GET /x HTTP/1.1" 200 0 "-" "a" "-"'))
    return spark.createDataFrame(rows + rows[:1], "path string, line_no int, arrived_at timestamp, value string")


def test_watermark_fit_matches_brute_force(spark):
    pick = random.Random(4)
    events = [("a", s := pick.randrange(20_000), s + pick.choice([0, 30, 400, 5000])) for _ in range(300)]
    events += [("a", 100, None), ("a", 19_000, 25_000), ("a", 19_000 - 60, 26_000)]
    got = {r.delay_s: (r.lines, r.dropped, r.share) for r in W.watermark_fit(landed(spark, events)).collect()}
    for delay in W.WATERMARK_DELAYS:
        dropped = 0
        for _, s, at in events:
            before = [e[1] for e in events if at is not None and e[2] is not None and e[2] < at]
            dropped += bool(before) and max(before) - s > delay
        assert got[delay] == (len(events), dropped, dropped / len(events))


def test_watermark_fit_without_lines(spark):
    got = W.watermark_fit(landed(spark, [("a", 0, 0)]).limit(0)).collect()
    assert [(r.lines, r.dropped, r.share) for r in got] == [(0, 0, None)] * len(W.WATERMARK_DELAYS)


def test_visitors_come_back(spark):
    day = 86_400
    events = [("a", 5, 0), ("a", 9, 0), ("b", 7, 0), ("a", 2 * day, 0), ("c", day, 0), ("c", 3 * day - 1, 0)]
    got = {(str(r.first_day), r.days_later): (r.visitors, r.share) for r in W.visitor_retention(landed(spark, events)).collect()}
    assert got == {("2024-05-06", 0): (2, 1.0), ("2024-05-06", 2): (1, 0.5),
                   ("2024-05-07", 0): (1, 1.0), ("2024-05-07", 1): (1, 1.0)}


def test_heavy_hitters_by_day(spark):
    events = [("big", i, 0) for i in range(5)] + [(f"i{i}", i, 0) for i in range(200)] + [("one", 90_000, 0)]
    got = {(str(r.day), r.ip): r.pv_estimate for r in W.heavy_hitter_ips(landed(spark, events)).collect()}
    assert got == {("2024-05-06", "big"): 5.0, ("2024-05-07", "one"): 1.0}
