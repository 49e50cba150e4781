"""Landed log lines to a typed request table, with bad lines set aside.

A trailing carriage return is removed, then each line is checked in order:
'empty' (no characters), 'too_few_fields' (fewer than six '"'-pieces),
'bad_time' (no bracketed 'yyyy-MM-dd HH: mm: ss' time) and 'bad_request'
(a request that is not method, page and protocol).  Passing lines become
typed rows; failing lines keep their first reason and their stored text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions import logline as L
from webtally.functions.privacy import keyed_hash, network
from webtally.functions.text import parse_bigint, parse_int
from webtally.operators.weblog import LINE_KEY, with_engine, with_keyword

REQUEST_COLUMNS = ["path", "line_no", "arrived_at", "log_time", "log_date", "ip", "method", "page",
                   "status", "bytes", "referrer", "agent", "engine", "keyword", "device"]


def _clean(value: Column) -> Column:
    return F.regexp_replace(value, r"\r\z", "")


def reject_reason(value: Column) -> Column:
    """The first check a stored line fails, or NULL when it is well formed."""
    v = _clean(value)
    pieces = F.split(v, '"', -1)
    request_parts = F.split(F.get(pieces, 1), " ", -1)
    return (F.when(v == "", F.lit("empty"))
            .when(F.size(pieces) < 6, F.lit("too_few_fields"))
            .when(L.log_time(v).isNull(), F.lit("bad_time"))
            .when(F.size(request_parts) != 3, F.lit("bad_request")))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Distinct landed lines with their reject reason (NULL when accepted)."""
    d = lines.select(*LINE_KEY, "arrived_at", "value").distinct()
    return d.withColumn("reason", reject_reason(F.col("value")))


def requests(checked: DataFrame, engines: DataFrame) -> DataFrame:
    """Typed request rows of the accepted lines."""
    good = checked.filter(F.col("reason").isNull()).withColumn("__v", _clean(F.col("value")))
    v = F.col("__v")
    req = F.split(L.request(v), " ", -1)
    after = F.split(F.trim(L.quote_piece(v, 2)), " ", -1)
    base = good.select(
        *LINE_KEY, "arrived_at", L.log_time(v).alias("log_time"),
        L.client_ip(v).alias("ip"), F.get(req, 0).alias("method"), L.page(v).alias("page"),
        parse_int(F.get(after, 0)).alias("status"), parse_bigint(F.get(after, 1)).alias("bytes"),
        L.referrer(v).alias("referrer"), L.user_agent(v).alias("agent"))
    enriched = with_keyword(with_engine(base, engines)).drop("param")
    return enriched.select(
        *LINE_KEY, "arrived_at", "log_time", L.utc_date(F.col("log_time")).alias("log_date"),
        "ip", "method", "page", "status", "bytes", "referrer", "agent", "engine", "keyword",
        L.device_class(F.col("agent")).alias("device"))


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "arrived_at", "reason", "value")


def shareable(requests_: DataFrame, secret: bytes) -> DataFrame:
    """Requests without anything that identifies a client.

    ``visitor`` stands for one client on one day; the next day it is another.  Pages lose
    their query strings, and referrers, keywords and agents are left out.
    """
    of_day = F.concat(F.col("log_date").cast("string"), F.lit(" "), F.col("ip")).cast("binary")
    return requests_.select(
        *LINE_KEY, "log_time", "log_date", keyed_hash(secret, of_day).alias("visitor"), network(F.col("ip")).alias("network"),
        "method", F.regexp_extract("page", "^[^?#]*", 0).alias("page"), "status", "bytes", "engine", "device")


def page_errors(requests_: DataFrame) -> DataFrame:
    """Pages that answered with errors, per day, and the referrer of most of those.

    Lines are counted per referrer first, so a page that has most of a day's traffic is
    a few rows by the time its referrers are compared.
    """
    status = F.col("status")
    counts = requests_.filter(status.isNotNull()).groupBy(F.col("log_date").alias("day"), "page", "referrer").agg(
        F.count("*").alias("requests"), F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"))
    errors = F.col("client_errors") + F.col("server_errors")
    linked = (errors > 0) & (F.col("referrer") != "-")
    top = F.min(F.when(linked, F.struct((-errors).alias("n"), "referrer")))
    pages = counts.groupBy("day", "page").agg(*[F.sum(c).alias(c) for c in ("requests", "client_errors", "server_errors")], top.alias("top"))
    return pages.filter(errors > 0).select("day", "page", "requests", "client_errors", "server_errors",
                                           (errors / F.col("requests")).alias("error_share"), F.col("top.referrer").alias("top_referrer"))
