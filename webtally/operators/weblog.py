"""Page-view reports over landed access-log lines.

Input is the landed-lines table ``(path, line_no, arrived_at, value)``.  A
line is identified by ``(path, line_no)``: a file delivered twice lands the
same rows again, so every report counts distinct ``(path, line_no)``.

Rows are filtered and projected to the few fields a report needs *before* the
de-duplication shuffle (copies are identical rows, so this is exact), and the
grouped counts use Spark's partial aggregation, which keeps one row per key
and task even when one client sends a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions import logline as L
from webtally.operators.common import bounded_broadcast, top_n, top_n_per_group

LINE_KEY = ["path", "line_no"]
# The six reports of the traffic job, in the order they are printed.
REPORTS = ("total", "ip", "engine", "keyword", "device", "page")


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)``.

    Copies of a line are identical rows, so every column derived from the
    line is equal across copies and a plain DISTINCT over the projected
    columns removes them.  That runs as a hash aggregate on all columns (no
    ``first()`` buffers, which would force a sort-based aggregate and block
    exchange reuse).
    """
    return df.distinct()


def with_engine(df: DataFrame, engines: DataFrame, referrer_col: str = "referrer",
                how: str = "left") -> DataFrame:
    """Attach ``engine`` and ``param`` from the search-engine table.

    The referrer's host must equal a known host byte for byte (case and port
    included).  ``engine`` is the host on a match, '' on a miss and NULL when
    the referrer is NULL.  The engine table is broadcast after a size check;
    ``how='inner'`` keeps only lines from known engines.
    """
    table = bounded_broadcast(engines.select(F.col("host").alias("__host"),
                                             F.col("param").alias("__param")))
    host = L.referrer_host(F.col(referrer_col))
    joined = df.withColumn("__ref_host", host).join(
        table, F.col("__ref_host") == F.col("__host"), how)
    engine = (F.when(F.col(referrer_col).isNull(), F.lit(None))
              .when(F.col("__host").isNotNull(), F.col("__host"))
              .otherwise(F.lit("")))
    return (joined.withColumn("engine", engine)
            .withColumn("param", F.col("__param"))
            .drop("__ref_host", "__host", "__param"))


def with_keyword(df: DataFrame, referrer_col: str = "referrer") -> DataFrame:
    """Attach ``keyword`` for rows that carry ``engine`` and ``param``."""
    kw = (F.when(F.col("engine").isNull(), F.lit(None))
          .when(F.col("engine") == "", F.lit(""))
          .otherwise(L.search_keyword(F.col(referrer_col), F.col("param"))))
    return df.withColumn("keyword", kw)


def parse_fields(lines: DataFrame, engines: DataFrame,
                 priority=L.DEFAULT_DEVICE_PRIORITY, value_col: str = "value",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Every report field of a line; never fails on a malformed line."""
    v = F.col(value_col)
    base = lines.select(
        *LINE_KEY, *keep,
        L.client_ip(v).alias("ip"),
        L.page(v).alias("page"),
        L.referrer(v).alias("referrer"),
        L.user_agent(v).alias("agent"))
    with_eng = with_keyword(with_engine(base, engines))
    return with_eng.withColumn("device", L.device_class(F.col("agent"), priority)).drop("param")


def parse_log_fields(lines: DataFrame, engines: DataFrame,
                     priority=L.DEFAULT_DEVICE_PRIORITY) -> DataFrame:
    """One row of report fields per distinct ``(path, line_no)``."""
    fields = parse_fields(distinct_lines(lines.select(*LINE_KEY, "value")), engines, priority)
    return fields.select(*LINE_KEY, "ip", "page", "referrer", "agent", "engine", "keyword",
                         "device")


def _count_by(df: DataFrame, key: str, out: str = "pv") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def page_view_total(lines: DataFrame) -> DataFrame:
    """Distinct landed lines, whatever their content; 0 for no lines."""
    return lines.select(*LINE_KEY).agg(F.count_distinct(*[F.col(c) for c in LINE_KEY])
                                       .alias("pv"))


def page_views_by_ip(lines: DataFrame) -> DataFrame:
    d = distinct_lines(lines.select(*LINE_KEY, L.client_ip(F.col("value")).alias("ip")))
    return _count_by(d, "ip")


def page_views_by_engine(lines: DataFrame, engines: DataFrame) -> DataFrame:
    base = lines.select(*LINE_KEY, L.referrer(F.col("value")).alias("referrer"))
    known = with_engine(base, engines, how="inner")
    return _count_by(distinct_lines(known.select(*LINE_KEY, "engine")), "engine")


def page_views_by_keyword(lines: DataFrame, engines: DataFrame) -> DataFrame:
    base = lines.select(*LINE_KEY, L.referrer(F.col("value")).alias("referrer"))
    kw = with_keyword(with_engine(base, engines, how="inner"))
    kw = kw.filter(F.col("keyword") != "").select(*LINE_KEY, "keyword")
    return _count_by(distinct_lines(kw), "keyword")


def page_views_by_device(lines: DataFrame, priority=L.DEFAULT_DEVICE_PRIORITY) -> DataFrame:
    dev = lines.select(*LINE_KEY, L.device_class(L.user_agent(F.col("value")), priority)
                       .alias("device")).filter(F.col("device").isNotNull())
    return _count_by(distinct_lines(dev), "device")


def page_views_by_page(lines: DataFrame) -> DataFrame:
    pg = lines.select(*LINE_KEY, L.page(F.col("value")).alias("page")) \
        .filter(F.col("page").isNotNull())
    return _count_by(distinct_lines(pg), "page")


def busiest_ips(by_ip: DataFrame, n: int = 10, ascending: bool = False) -> DataFrame:
    """IPs by page views (descending by default), ties by IP; ranked 1..n."""
    pv = F.col("pv").asc() if ascending else F.col("pv").desc()
    return top_n(by_ip, n, [pv, F.col("ip").asc()]).select("rank", "ip", "pv")


def referrer_report(lines: DataFrame, engines: DataFrame) -> DataFrame:
    """Engine, keyword and page views of every distinct referrer."""
    base = lines.select(*LINE_KEY, L.referrer(F.col("value")).alias("referrer")) \
        .filter(F.col("referrer").isNotNull())
    counts = distinct_lines(base).groupBy("referrer").agg(F.count(F.lit(1)).alias("pv"))
    resolved = with_keyword(with_engine(counts, engines))
    return resolved.select("referrer", "engine", "keyword", "pv")


def device_report(lines: DataFrame, priority=L.DEFAULT_DEVICE_PRIORITY) -> DataFrame:
    """Device class and page views of every distinct user agent."""
    base = lines.select(*LINE_KEY, L.user_agent(F.col("value")).alias("agent")) \
        .filter(F.col("agent").isNotNull())
    counts = distinct_lines(base).groupBy("agent").agg(F.count(F.lit(1)).alias("pv"))
    return counts.select("agent", L.device_class(F.col("agent"), priority).alias("device"), "pv")


def report_items(fields: DataFrame) -> Column:
    """The (report, item) pairs a parsed line contributes to, as an array.

    'total' always; 'ip' always; 'engine' and 'keyword' when non-empty;
    'device' and 'page' when not NULL.
    """
    def item(name, value, cond):
        return F.when(cond, F.struct(F.lit(name).alias("report"), value.alias("item")))

    return F.array_compact(F.array(
        item("total", F.lit(""), F.lit(True)),
        item("ip", F.col("ip"), F.col("ip").isNotNull()),
        item("engine", F.col("engine"), F.col("engine").isNotNull() & (F.col("engine") != "")),
        item("keyword", F.col("keyword"), F.col("keyword").isNotNull() & (F.col("keyword") != "")),
        item("device", F.col("device"), F.col("device").isNotNull()),
        item("page", F.col("page"), F.col("page").isNotNull()),
    ))


def six_reports(fields: DataFrame, *buckets: str) -> DataFrame:
    """All six page-view reports per bucket in one aggregation.

    Each parsed line fans out to its (report, item) pairs, so one shuffle
    (after map-side partial counts) serves every report.
    """
    exploded = fields.select(*buckets, F.explode(report_items(fields)).alias("ri"))
    return (exploded.groupBy(*buckets, F.col("ri.report").alias("report"),
                             F.col("ri.item").alias("item"))
            .agg(F.count(F.lit(1)).alias("pv")))


def traffic_by_log_time(lines: DataFrame, engines: DataFrame, seconds: int = 30) -> DataFrame:
    """The six reports per epoch-aligned window of the log's own time."""
    timed = lines.select(*LINE_KEY, "value").withColumn("log_time", L.log_time(F.col("value"))) \
        .filter(F.col("log_time").isNotNull())
    fields = parse_fields(distinct_lines(timed), engines, keep=("log_time",))
    fields = fields.withColumn("window_start", L.floor_time(F.col("log_time"), seconds))
    return six_reports(fields, "window_start").select("window_start", "report", "item", "pv")


def traffic_by_arrival(lines: DataFrame, engines: DataFrame, seconds: int = 30) -> DataFrame:
    """The six reports per epoch-aligned batch of arrival time."""
    d = distinct_lines(lines.select(*LINE_KEY, "arrived_at", "value"))
    fields = parse_fields(d, engines, keep=("arrived_at",))
    fields = fields.withColumn("batch_start", L.floor_time(F.col("arrived_at"), seconds))
    return six_reports(fields, "batch_start").select("batch_start", "report", "item", "pv")


def timed_lines(lines: DataFrame, *extra: Column) -> DataFrame:
    """Distinct lines that have a parsable log time, with chosen fields."""
    t = lines.select(*LINE_KEY, L.log_time(F.col("value")).alias("log_time"), *extra) \
        .filter(F.col("log_time").isNotNull())
    return distinct_lines(t)


def hourly_rollup(lines: DataFrame, engines: DataFrame) -> DataFrame:
    """Hourly page views by device and engine, with rollup subtotals.

    ROLLUP(hour, device, engine) gives detail rows, (hour, device) subtotals
    and hour totals; the grand total row (hour NULL) is dropped.
    """
    base = timed_lines(lines, L.referrer(F.col("value")).alias("referrer"),
                       L.device_class(L.user_agent(F.col("value"))).alias("device")) \
        .filter(F.col("device").isNotNull())
    with_eng = with_engine(base, engines).withColumn("engine", F.coalesce("engine", F.lit("")))
    hourly = with_eng.select(L.floor_time(F.col("log_time"), 3600).alias("hour"), "device",
                             "engine")
    return (hourly.rollup("hour", "device", "engine").agg(F.count(F.lit(1)).alias("pv"))
            .filter(F.col("hour").isNotNull()))


def daily_unique_visitors(lines: DataFrame) -> DataFrame:
    base = timed_lines(lines, L.client_ip(F.col("value")).alias("ip"),
                       L.page(F.col("value")).alias("page")).filter(F.col("page").isNotNull())
    daily = base.select(L.utc_date(F.col("log_time")).alias("day"), "page", "ip")
    return daily.groupBy("day", "page").agg(F.count(F.lit(1)).alias("pv"),
                                           F.count_distinct("ip").alias("uv"))


def approx_unique_visitors_hourly(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct IPs per hour; the page-view count is exact."""
    base = timed_lines(lines, L.client_ip(F.col("value")).alias("ip"))
    hourly = base.select(L.floor_time(F.col("log_time"), 3600).alias("hour"), "ip")
    return hourly.groupBy("hour").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("uv_estimate"),
        F.count(F.lit(1)).alias("pv"))


def heavy_hitter_ips(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """IPs sending at least ``share`` of a day's page views, per UTC day.

    Counts per (day, ip) are exact (partial aggregation bounds the shuffle);
    the day totals have one row per day, so they go to every task and no day
    is joined in one place.
    """
    base = timed_lines(lines, L.client_ip(F.col("value")).alias("ip"))
    per_ip = base.select(L.utc_date(F.col("log_time")).alias("day"), "ip") \
        .groupBy("day", "ip").agg(F.count(F.lit(1)).alias("c"))
    totals = per_ip.groupBy("day").agg(F.sum("c").alias("n"))
    return (per_ip.join(F.broadcast(totals), "day")
            .filter(F.col("c") >= F.lit(share) * F.col("n"))
            .select("day", "ip", F.col("c").cast("double").alias("pv_estimate")))


def burst_ips(lines: DataFrame, limit: int = 60) -> DataFrame:
    base = timed_lines(lines, L.client_ip(F.col("value")).alias("ip"))
    per_minute = base.select("ip", L.floor_time(F.col("log_time"), 60).alias("minute")) \
        .groupBy("ip", "minute").agg(F.count(F.lit(1)).alias("pv"))
    return per_minute.filter(F.col("pv") > limit)


def engine_share_by_device(lines: DataFrame, engines: DataFrame) -> DataFrame:
    """Search-engine page views with one column per device class."""
    base = lines.select(*LINE_KEY, L.referrer(F.col("value")).alias("referrer"),
                        L.device_class(L.user_agent(F.col("value"))).alias("device"))
    known = with_engine(base, engines, how="inner").filter(F.col("device").isNotNull())
    d = distinct_lines(known.select(*LINE_KEY, "engine", "device"))

    def n(dev):
        return F.sum(F.when(F.col("device") == dev, 1).otherwise(0)).cast("bigint")

    return d.groupBy("engine").agg(
        n("iPhone").alias("iphone_pv"), n("Android").alias("android_pv"),
        n("Default").alias("default_pv"), F.count(F.lit(1)).alias("total_pv"))


def top_keywords_per_engine(lines: DataFrame, engines: DataFrame, n: int = 10) -> DataFrame:
    base = lines.select(*LINE_KEY, L.referrer(F.col("value")).alias("referrer"))
    kw = with_keyword(with_engine(base, engines, how="inner")) \
        .filter(F.col("keyword") != "").select(*LINE_KEY, "engine", "keyword")
    counts = distinct_lines(kw).groupBy("engine", "keyword").agg(F.count(F.lit(1)).alias("pv"))
    ranked = top_n_per_group(counts, n, ["engine"], [F.col("pv").desc(), F.col("keyword").asc()])
    return ranked.select("engine", "rank", "keyword", "pv")


def keyword_trend_hourly(lines: DataFrame, engines: DataFrame) -> DataFrame:
    """Hourly keyword page views next to the previous hour's.

    The previous hour comes from an equi-join on (keyword, hour - 1 h), not a
    window over each keyword, so a very popular keyword is not one task.
    """
    base = timed_lines(lines, L.referrer(F.col("value")).alias("referrer"))
    kw = with_keyword(with_engine(base, engines, how="inner")).filter(F.col("keyword") != "")
    hourly = kw.select("keyword", L.floor_time(F.col("log_time"), 3600).alias("hour")) \
        .groupBy("keyword", "hour").agg(F.count(F.lit(1)).alias("pv"))
    prev = hourly.select("keyword", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                         F.col("pv").alias("prev_pv"))
    return (hourly.join(prev, ["keyword", "hour"], "left")
            .select("keyword", "hour", "pv",
                    F.coalesce("prev_pv", F.lit(0)).cast("bigint").alias("prev_pv"))
            .withColumn("change", F.col("pv") - F.col("prev_pv")))


def late_file_report(lines: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Lateness of each landed file: arrival minus its newest log time."""
    base = lines.select("path", "line_no", "arrived_at",
                        L.log_time(F.col("value")).alias("log_time"))
    per_file = base.groupBy("path").agg(
        F.count_distinct("line_no").alias("lines"),
        F.max("log_time").alias("max_log_time"),
        F.max("arrived_at").alias("arrived_at"))
    diff = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("max_log_time"))
    lateness = F.floor(diff / F.lit(1_000_000)).cast("bigint")
    return (per_file.withColumn("lateness_s", lateness)
            .withColumn("is_late", F.col("lateness_s") > late_after_s)
            .select("path", "lines", "max_log_time", "arrived_at", "lateness_s", "is_late"))


WATERMARK_DELAYS = (0, 60, 300, 600, 1800, 3600, 7200, 21600)


def watermark_fit(lines: DataFrame, delays: tuple[int, ...] = WATERMARK_DELAYS) -> DataFrame:
    """The share of lines that a stream on log time would drop, per watermark delay.

    A line is dropped if its log time is more than the delay before the newest
    log time that arrived earlier.  That maximum runs inside each hour of arrival
    and over one row per hour, so no task orders all arrivals.
    """
    base = lines.select(*LINE_KEY, "arrived_at", L.log_time(F.col("value")).alias("log_time"))
    counts = distinct_lines(base.filter(F.col("log_time").isNotNull())) \
        .groupBy("arrived_at", "log_time").agg(F.count(F.lit(1)).alias("n"))
    moments = counts.filter(F.col("arrived_at").isNotNull()).groupBy("arrived_at") \
        .agg(F.max("log_time").alias("newest")) \
        .withColumn("hour", L.floor_time(F.col("arrived_at"), 3600))

    def before(*order: str, within: tuple[str, ...] = ()) -> Column:
        return F.max("newest").over(Window.partitionBy(*within).orderBy(*order)
                                    .rowsBetween(Window.unboundedPreceding, -1))

    hours = moments.groupBy("hour").agg(F.max("newest").alias("newest")) \
        .select("hour", before("hour").alias("earlier_hours"))
    seen = moments.withColumn("same_hour", before("arrived_at", within=("hour",))) \
        .join(hours, "hour").select("arrived_at",
                                    F.greatest("same_hour", "earlier_hours").alias("newest"))
    behind = F.unix_micros("newest") - F.unix_micros("log_time")
    dropped = [F.coalesce(F.sum(F.when(behind > d * 1_000_000, F.col("n"))), F.lit(0))
               for d in delays]
    totals = counts.join(seen, "arrived_at", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
        F.array(*[F.struct(F.lit(d).cast("bigint").alias("delay_s"), n.alias("dropped"))
                  for d, n in zip(delays, dropped)]).alias("fits"))
    return totals.select("lines", F.inline("fits")).select(
        "delay_s", "lines", "dropped",
        F.try_divide(F.col("dropped"), F.col("lines")).alias("share"))


def visitor_retention(lines: DataFrame) -> DataFrame:
    """How many of each day's new client IPs come back after so many days."""
    base = timed_lines(lines, L.client_ip(F.col("value")).alias("ip"))
    days = base.select("ip", L.utc_date(F.col("log_time")).alias("day")).distinct()
    first = days.groupBy("ip").agg(F.min("day").alias("first_day"))
    visits = days.join(first, "ip").groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_later")) \
        .agg(F.count(F.lit(1)).alias("visitors"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))) \
        .over(Window.partitionBy("first_day"))
    return visits.withColumn("share", F.col("visitors") / new)


RETRY_SUFFIX = ".retry.log"


def duplicate_delivery_report(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, or landed again under a retry name."""
    per_line = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"),
                                            F.first("value").alias("value"))
    per_path = per_line.groupBy("path").agg(F.max("n").alias("copies"))
    is_retry = F.col("path").endswith(RETRY_SUFFIX)
    originals = per_path.filter(~is_retry)
    retry_lines = per_line.filter(is_retry).select(
        F.regexp_replace("path", r"\.retry\.log$", ".log").alias("orig"),
        F.col("path").alias("retry_path"), "line_no", F.col("value").alias("retry_value"))
    orig_lines = per_line.filter(~is_retry).select(F.col("path").alias("orig"), "line_no",
                                                   "value")
    relanded = (retry_lines.join(orig_lines, ["orig", "line_no"], "left")
                .groupBy("orig", "retry_path")
                .agg(F.sum(F.when(F.col("value") == F.col("retry_value"), 1).otherwise(0))
                     .cast("bigint").alias("relanded_lines")))
    joined = originals.join(relanded, originals.path == relanded.orig, "left")
    return (joined.filter((F.col("copies") > 1) | F.col("retry_path").isNotNull())
            .select("path", "copies", "retry_path",
                    F.when(F.col("retry_path").isNotNull(),
                           F.col("relanded_lines")).alias("relanded_lines")))
