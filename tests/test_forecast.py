"""The monthly forecast reads its orders once."""

from __future__ import annotations

from tests.compare import counting
from webtally.operators import forecast


def test_orders_are_read_once(spark):
    deals, read = counting(spark.range(720).selectExpr(
        "concat(2001 + id % 3, '-', 1 + id % 12, '-7') AS orderDate", "cast(id AS int) AS price"))
    found = forecast.forecast_monthly(forecast.monthly_orders(deals)).collect()
    assert sum(r.orders for r in found if r.kind == "actual") == 720
    assert sum(r.kind == "forecast" for r in found) == 12
    assert read.value == 720
