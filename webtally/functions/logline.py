"""Fields of an access-log line, as column expressions.

Line layout::

    IP - - [yyyy-MM-dd HH: mm: ss] "METHOD /page HTTP/1.1" STATUS BYTES "REFERRER" "AGENT" "-"

Positions are 0-based.  Every expression is total: a line that lacks a field
gives NULL for it instead of failing, so one bad line never stops a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device names tested against the user agent, first match wins.  The default
# puts Android first, so an agent naming both devices counts as Android.
DEFAULT_DEVICE_PRIORITY = ("Android", "iPhone")
# The device of an agent that names none of the above.
OTHER_DEVICE = "Default"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def client_ip(value="value") -> Column:
    """Text before the first space; the whole line when it has none."""
    return F.substring_index(_col(value), " ", 1)


def quote_piece(value, index: int) -> Column:
    """The ``index``-th piece of the line split on '"', NULL if absent."""
    return F.get(F.split(_col(value), '"', -1), index)


def request(value="value") -> Column:
    return quote_piece(value, 1)


def page(value="value") -> Column:
    """Second space-separated piece of the request, query string kept."""
    return F.get(F.split(request(value), " ", -1), 1)


def referrer(value="value") -> Column:
    return quote_piece(value, 3)


def user_agent(value="value") -> Column:
    return quote_piece(value, 5)


def referrer_host(ref) -> Column:
    """Third '/'-piece of a referrer URL: the host, port included."""
    return F.get(F.split(_col(ref), "/", -1), 2)


def search_keyword(ref, param) -> Column:
    """Value of the first query parameter named ``param`` in a referrer.

    The query is the text after the first '?' up to the next '?'; it is cut on
    '&', the first piece starting with ``param=`` is taken, and its text
    between the first and second '=' returned.  No URL decoding is done and a
    '#fragment' stays.  '' when there is no such parameter.
    """
    query = F.get(F.split(_col(ref), r"\?", -1), 1)
    params = F.split(query, "&", -1)
    prefix = F.concat(_col(param), F.lit("="))
    hit = F.get(F.filter(params, lambda p: F.startswith(p, prefix)), 0)
    return F.coalesce(F.get(F.split(hit, "=", -1), 1), F.lit(""))


def device_class(agent, priority=DEFAULT_DEVICE_PRIORITY) -> Column:
    """First name in ``priority`` that the agent contains (case-sensitive).

    'Default' when it contains none; NULL when the agent is NULL.
    """
    agent = _col(agent)
    expr = None
    for name in priority:
        cond = F.contains(agent, F.lit(name))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(agent.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(OTHER_DEVICE)))


# The bracketed time right after the first '[', in the log layout, up to ']'.
LOG_TIME_IN_LINE = r"^[^\[]*\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}: [0-9]{2}: [0-9]{2})\]"
# The log layout with an explicit UTC offset appended, for parsing.
LOG_TIME_FORMAT = "yyyy-MM-dd HH: mm: ss Z"


def log_time(value="value") -> Column:
    """Bracketed log time read as 'yyyy-MM-dd HH: mm: ss' in UTC, else NULL.

    One regular expression takes the text between the first '[' and the next
    ']' when it has the layout; it is parsed with an explicit '+0000'
    offset, so the instant does not depend on the session time zone.
    Impossible dates and times give NULL.
    """
    t = F.regexp_extract(_col(value), LOG_TIME_IN_LINE, 1)
    return F.when(t != "", F.try_to_timestamp(F.concat(t, F.lit(" +0000")),
                                              F.lit(LOG_TIME_FORMAT)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def floor_time(ts, seconds: int) -> Column:
    """Timestamp rounded down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
