"""Result payload decoding, the carried-forward series and the audit."""

from __future__ import annotations

import datetime as dt

from webtally.operators import dashboard as D

T0 = dt.datetime(2024, 5, 6, 10, 0, 0, tzinfo=dt.timezone.utc)


def records(spark, values, seconds=None):
    seconds = seconds or [i * 0.7 for i in range(len(values))]
    rows = [(T0 + dt.timedelta(seconds=s), 0, i, bytearray(v.encode()))
            for i, (s, v) in enumerate(zip(seconds, values))]
    return spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, "
                                       "value binary")


def test_decode_rules(spark):
    df = records(spark, ['[{"0":1,"1":2},{"0":7}]', '[{"1":5}]', '[{"0":"3"},{"1":4}]', "[]",
                         "not json", '[1,{"0":2}]', '{"0":1}'])
    got = {r.offset: (r.female, r.male) for r in D.json_to_counts(df).collect()}
    assert got == {0: (7, None), 1: (None, 5), 2: (None, 4), 3: (None, None)}


def test_series_carries_values_forward(spark):
    df = records(spark, ['[{"0":2}]', '[{"1":5}]', '[{"2":9}]', "garbage", "[]", '[{"0":4}]'])
    got = [(r.female, r.male, r.display) for r in
           D.dashboard_feed(df).orderBy("timestamp").collect()]
    assert got == [(2, 0, "2,0"), (2, 5, "2,5"), (2, 5, "2,5"), (2, 5, "2,5"), (4, 5, "4,5")]


def test_series_across_hour_segments(spark):
    secs = [0, 3599.5, 3600.5, 7300, 20000]
    df = records(spark, ['[{"0":1}]', '[{"1":2}]', "[]", '[{"0":3}]', "[]"], secs)
    got = [(r.female, r.male) for r in D.dashboard_feed(df).orderBy("timestamp").collect()]
    assert got == [(1, 0), (1, 2), (1, 2), (3, 2), (3, 2)]


def test_recent_points(spark):
    secs = [0.5, 1.0, 2.2, 30.0]
    df = records(spark, ['[{"0":1}]', '[{"1":2}]', '[{"0":3}]', '[{"1":4}]'], secs)
    latest = T0 + dt.timedelta(seconds=30)
    pts = D.recent_points(df, latest, 20).orderBy("tick").collect()
    assert len(pts) == 20
    assert (pts[0].female, pts[0].male) == (3, 2)
    assert (pts[-1].female, pts[-1].male) == (3, 4)
    early = D.recent_points(df, T0 + dt.timedelta(seconds=2), 20).orderBy("tick").collect()
    assert [(p.female, p.male) for p in early[-3:]] == [(0, 0), (1, 2), (1, 2)]


def test_audit_statuses(spark):
    df = records(spark, ["oops", '{"0":1}', "[]", '[{"0":-1}]', '[{"2":1}]', '[{"0":1},{"0":2}]',
                         '[{"0":1},{"1":2}]', '[{"0":"3"}]'])
    got = {r.status: r.records for r in D.payload_audit(df).collect()}
    assert got == {"not_json": 1, "not_array": 1, "empty": 1, "bad_count": 2,
                   "unknown_code": 1, "repeated_code": 1, "ok": 1}
