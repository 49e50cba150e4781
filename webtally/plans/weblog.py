"""Web-traffic jobs over the landed access log and the search-engine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.functions import logline as L
from webtally.operators import weblog as W
from webtally.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_log")


def _engines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_engines")


def parse_log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report fields of every distinct landed line."""
    return W.parse_log_fields(_lines(spark, base_dir), _engines(spark, base_dir))


def pv_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total page views: distinct landed lines."""
    return W.page_view_total(_lines(spark, base_dir))


def pv_by_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.page_views_by_ip(_lines(spark, base_dir))


def pv_by_search_engine(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.page_views_by_engine(_lines(spark, base_dir), _engines(spark, base_dir))


def pv_by_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.page_views_by_keyword(_lines(spark, base_dir), _engines(spark, base_dir))


def pv_by_device(spark: SparkSession, base_dir: str,
                 priority=L.DEFAULT_DEVICE_PRIORITY) -> DataFrame:
    return W.page_views_by_device(_lines(spark, base_dir), priority)


def pv_by_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.page_views_by_page(_lines(spark, base_dir))


def top_ips(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The busiest client IPs, highest page views first."""
    return W.busiest_ips(W.page_views_by_ip(_lines(spark, base_dir)), n)


def bottom_ips(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The least active client IPs, lowest page views first."""
    return W.busiest_ips(W.page_views_by_ip(_lines(spark, base_dir)), n, ascending=True)


def referrer_engine_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.referrer_report(_lines(spark, base_dir), _engines(spark, base_dir))


def classify_device(spark: SparkSession, base_dir: str,
                    priority=L.DEFAULT_DEVICE_PRIORITY) -> DataFrame:
    return W.device_report(_lines(spark, base_dir), priority)


def traffic_report_by_log_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six page-view reports per 30-second window of log time."""
    return W.traffic_by_log_time(_lines(spark, base_dir), _engines(spark, base_dir))


def hourly_traffic_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.hourly_rollup(_lines(spark, base_dir), _engines(spark, base_dir))


def daily_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.daily_unique_visitors(_lines(spark, base_dir))


def approx_unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.approx_unique_visitors_hourly(_lines(spark, base_dir))


def heavy_hitter_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.heavy_hitter_ips(_lines(spark, base_dir))


def burst_ips(spark: SparkSession, base_dir: str, limit: int = 60) -> DataFrame:
    return W.burst_ips(_lines(spark, base_dir), limit)


def engine_share_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.engine_share_by_device(_lines(spark, base_dir), _engines(spark, base_dir))


def top_keywords_per_engine(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return W.top_keywords_per_engine(_lines(spark, base_dir), _engines(spark, base_dir), n)


def keyword_trend_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.keyword_trend_hourly(_lines(spark, base_dir), _engines(spark, base_dir))


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.late_file_report(_lines(spark, base_dir))


def late_file_watermark_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that a stream on log time would drop, for a range of watermark delays."""
    return W.watermark_fit(_lines(spark, base_dir))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's new visitors come back later."""
    return W.visitor_retention(_lines(spark, base_dir))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.duplicate_delivery_report(_lines(spark, base_dir))


# Reference SQL (DuckDB dialect) over the landed tables, stating what the
# reports above return.  Positions in DuckDB lists are 1-based.
_DISTINCT_FIELDS_SQL = r"""
WITH d AS (
  SELECT DISTINCT path, line_no, arrived_at, value FROM access_log
), f AS (
  SELECT path, line_no, arrived_at,
         try_strptime(regexp_extract(value, '^[^\[]*\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}: '
                                            || '[0-9]{2}: [0-9]{2})\]', 1),
                      '%Y-%m-%d %H: %M: %S') AS lt,
         split_part(value, ' ', 1) AS ip,
         string_split(string_split(value, '"')[2], ' ')[2] AS page,
         string_split(value, '"')[4] AS referrer,
         string_split(value, '"')[6] AS agent
  FROM d
), e AS (
  SELECT f.*, s.host AS known_host, s.param
  FROM f LEFT JOIN search_engines s ON string_split(f.referrer, '/')[3] = s.host
), k AS (
  SELECT path, line_no, arrived_at, lt, ip, page, referrer, agent,
         CASE WHEN referrer IS NULL THEN NULL WHEN known_host IS NULL THEN '' ELSE known_host END
           AS engine,
         CASE WHEN referrer IS NULL THEN NULL WHEN known_host IS NULL THEN ''
              ELSE coalesce(string_split(list_filter(
                     string_split(string_split(referrer, '?')[2], '&'),
                     lambda x: starts_with(x, param || '='))[1], '=')[2], '') END AS keyword,
         CASE WHEN agent IS NULL THEN NULL WHEN contains(agent, 'Android') THEN 'Android'
              WHEN contains(agent, 'iPhone') THEN 'iPhone' ELSE 'Default' END AS device
  FROM e
)
"""

PARSE_LOG_FIELDS_SQL = _DISTINCT_FIELDS_SQL + """
SELECT path, line_no, ip, page, referrer, agent, engine, keyword, device FROM k
"""

PV_TOTAL_SQL = "SELECT count(*) AS pv FROM (SELECT DISTINCT path, line_no FROM access_log)"

PV_BY_IP_SQL = _DISTINCT_FIELDS_SQL + "SELECT ip, count(*) AS pv FROM k GROUP BY ip"

PV_BY_SEARCH_ENGINE_SQL = _DISTINCT_FIELDS_SQL + """
SELECT engine, count(*) AS pv FROM k WHERE engine <> '' GROUP BY engine
"""

PV_BY_KEYWORD_SQL = _DISTINCT_FIELDS_SQL + """
SELECT keyword, count(*) AS pv FROM k WHERE keyword <> '' GROUP BY keyword
"""

PV_BY_DEVICE_SQL = _DISTINCT_FIELDS_SQL + """
SELECT device, count(*) AS pv FROM k WHERE device IS NOT NULL GROUP BY device
"""

PV_BY_PAGE_SQL = _DISTINCT_FIELDS_SQL + """
SELECT page, count(*) AS pv FROM k WHERE page IS NOT NULL GROUP BY page
"""

TOP_IPS_SQL = _DISTINCT_FIELDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pv DESC, ip) AS INTEGER) AS rank, ip, pv
FROM (SELECT ip, count(*) AS pv FROM k GROUP BY ip)
QUALIFY rank <= 10
"""

BOTTOM_IPS_SQL = _DISTINCT_FIELDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pv, ip) AS INTEGER) AS rank, ip, pv
FROM (SELECT ip, count(*) AS pv FROM k GROUP BY ip)
QUALIFY rank <= 10
"""

REFERRER_ENGINE_KEYWORD_SQL = _DISTINCT_FIELDS_SQL + """
SELECT referrer, any_value(engine) AS engine, any_value(keyword) AS keyword, count(*) AS pv
FROM k WHERE referrer IS NOT NULL GROUP BY referrer
"""

CLASSIFY_DEVICE_SQL = _DISTINCT_FIELDS_SQL + """
SELECT agent, any_value(device) AS device, count(*) AS pv
FROM k WHERE agent IS NOT NULL GROUP BY agent
"""

ENGINE_SHARE_BY_DEVICE_SQL = _DISTINCT_FIELDS_SQL + """
SELECT engine,
       CAST(count(*) FILTER (WHERE device = 'iPhone') AS BIGINT) AS iphone_pv,
       CAST(count(*) FILTER (WHERE device = 'Android') AS BIGINT) AS android_pv,
       CAST(count(*) FILTER (WHERE device = 'Default') AS BIGINT) AS default_pv,
       count(*) AS total_pv
FROM k WHERE engine <> '' AND device IS NOT NULL GROUP BY engine
"""

DAILY_UNIQUE_VISITORS_SQL = _DISTINCT_FIELDS_SQL + """
SELECT CAST(lt AS DATE) AS day, page, count(*) AS pv, count(DISTINCT ip) AS uv
FROM k WHERE lt IS NOT NULL AND page IS NOT NULL GROUP BY ALL
"""

BURST_IPS_SQL = _DISTINCT_FIELDS_SQL + """
SELECT ip, date_trunc('minute', lt) AS minute, count(*) AS pv
FROM k WHERE lt IS NOT NULL GROUP BY ALL HAVING count(*) > 60
"""

HOURLY_TRAFFIC_ROLLUP_SQL = _DISTINCT_FIELDS_SQL + """
SELECT * FROM (
  SELECT hour, device, engine, count(*) AS pv
  FROM (SELECT date_trunc('hour', lt) AS hour, device, coalesce(engine, '') AS engine
        FROM k WHERE lt IS NOT NULL AND device IS NOT NULL)
  GROUP BY ROLLUP (hour, device, engine)
) WHERE hour IS NOT NULL
"""

KEYWORD_TREND_HOURLY_SQL = _DISTINCT_FIELDS_SQL + """
, h AS (
  SELECT keyword, date_trunc('hour', lt) AS hour, count(*) AS pv
  FROM k WHERE lt IS NOT NULL AND keyword <> '' GROUP BY ALL
)
SELECT a.keyword, a.hour, a.pv, coalesce(b.pv, 0) AS prev_pv, a.pv - coalesce(b.pv, 0) AS change
FROM h a LEFT JOIN h b ON a.keyword = b.keyword AND b.hour = a.hour - INTERVAL 1 HOUR
"""

TOP_KEYWORDS_PER_ENGINE_SQL = _DISTINCT_FIELDS_SQL + """
SELECT engine, CAST(row_number() OVER (PARTITION BY engine ORDER BY pv DESC, keyword)
                    AS INTEGER) AS rank, keyword, pv
FROM (SELECT engine, keyword, count(*) AS pv FROM k
      WHERE engine <> '' AND keyword <> '' GROUP BY ALL)
QUALIFY rank <= 10
"""

LATE_FILE_REPORT_SQL = _DISTINCT_FIELDS_SQL + """
SELECT path, count(DISTINCT line_no) AS lines, max(lt) AS max_log_time,
       max(arrived_at) AS arrived_at,
       CAST(floor((epoch_us(max(arrived_at)) - epoch_us(max(lt))) / 1000000) AS BIGINT)
         AS lateness_s,
       floor((epoch_us(max(arrived_at)) - epoch_us(max(lt))) / 1000000) > 600 AS is_late
FROM k GROUP BY path
"""

DUPLICATE_DELIVERY_REPORT_SQL = r"""
WITH pl AS (
  SELECT path, line_no, count(*) AS n, any_value(value) AS value FROM access_log
  GROUP BY path, line_no
), pp AS (
  SELECT path, max(n) AS copies FROM pl WHERE NOT ends_with(path, '.retry.log') GROUP BY path
), r AS (
  SELECT regexp_replace(path, '\.retry\.log$', '.log') AS orig, path AS retry_path, line_no,
         value AS rv
  FROM pl WHERE ends_with(path, '.retry.log')
), rel AS (
  SELECT r.orig, r.retry_path,
         CAST(sum(CASE WHEN o.value = r.rv THEN 1 ELSE 0 END) AS BIGINT) AS relanded_lines
  FROM r LEFT JOIN pl o ON o.path = r.orig AND o.line_no = r.line_no GROUP BY ALL
)
SELECT pp.path, pp.copies, rel.retry_path, rel.relanded_lines
FROM pp LEFT JOIN rel ON pp.path = rel.orig
WHERE pp.copies > 1 OR rel.retry_path IS NOT NULL
"""
