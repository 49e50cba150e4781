"""User and order jobs over space-delimited user and deal lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.operators import commerce as C
from webtally.sources.loaders import Loaded, load_deal_table as _load_deals
from webtally.sources.loaders import load_user_table as _load_users
from webtally.session import new_work_dir
from webtally.sources.sinks import write_json_lines
from webtally.sources.tables import read_table
from webtally.sources.versions import read_version
from webtally.streaming.common import run_until_done
from webtally.streaming.users import start_user_merge


def load_users(spark: SparkSession, base_dir: str) -> Loaded:
    """Load user lines and register the table as ``user``."""
    loaded = _load_users(read_table(spark, base_dir, "user_lines"))
    loaded.table.createOrReplaceTempView("user")
    return loaded


def load_deals(spark: SparkSession, base_dir: str) -> Loaded:
    """Load order lines and register the table as ``deals``."""
    loaded = _load_deals(read_table(spark, base_dir, "deal_lines"))
    loaded.table.createOrReplaceTempView("deals")
    return loaded


def load_user_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_users(spark, base_dir).table


def load_deal_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_deals(spark, base_dir).table


def user_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_users(spark, base_dir).quarantine


def deal_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_deals(spark, base_dir).quarantine


def cached_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both loaded tables kept in memory (spilling to disk), for sessions that
    query them repeatedly; the first action fills the cache."""
    from pyspark import StorageLevel
    users = load_user_table(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    deals = load_deal_table(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return users, deals


def _both(spark, base_dir):
    return load_user_table(spark, base_dir), load_deal_table(spark, base_dir)


def year_order_buyers(spark: SparkSession, base_dir: str, year: str = "2015") -> DataFrame:
    return C.year_order_buyers(*_both(spark, base_dir), year)


def count_year_orders(spark: SparkSession, base_dir: str, year: str = "2014") -> DataFrame:
    return C.count_year_orders(load_deal_table(spark, base_dir), year)


def user_orders(spark: SparkSession, base_dir: str, user: int = 1) -> DataFrame:
    return C.user_orders(*_both(spark, base_dir), user)


def user_price_stats(spark: SparkSession, base_dir: str, user: int = 10) -> DataFrame:
    return C.user_price_stats(*_both(spark, base_dir), user)


def user_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.user_spend_summary(*_both(spark, base_dir))


def top_spenders(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    return C.top_spenders(C.user_spend_summary(*_both(spark, base_dir)), n)


def orders_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.orders_per_year(load_deal_table(spark, base_dir))


def user_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored user table after merging every landed user line."""
    work = new_work_dir(spark, "user_dimension")
    run_until_done(start_user_merge(spark, base_dir, f"{work}/users", f"{work}/ckpt"))
    return read_version(spark, f"{work}/users")


def conflicting_user_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.conflicting_user_records(load_user_table(spark, base_dir))


def orphan_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.orphan_deals(*_both(spark, base_dir))


def orders_by_region_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.orders_by_region_role(*_both(spark, base_dir))


def registration_cohort_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.registration_cohort_orders(*_both(spark, base_dir))


def user_order_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user with their whole order history, written as JSON Lines and read back."""
    documents, path = C.user_documents(*_both(spark, base_dir)), new_work_dir(spark, "user_order_documents")
    write_json_lines(documents, path)
    return spark.read.schema(documents.schema).json(path)


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.approx_price_quantiles(load_deal_table(spark, base_dir))


def user_deal_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user and order job: 2015 buyers, 2014 orders, user 10's prices.

    User 1's order list is the companion report ``user_orders``.
    """
    return C.user_deal_statistics(*_both(spark, base_dir))


# Reference SQL (DuckDB dialect) for the user and order reports.
_TABLES_SQL = """
WITH uf AS (
  SELECT line_id,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS p
  FROM user_lines
), "user" AS (
  SELECT line_id, p[1] AS userId, p[2] AS gender, TRY_CAST(p[3] AS INTEGER) AS age,
         p[4] AS registerDate, p[5] AS role, p[6] AS region
  FROM uf WHERE len(p) >= 6 AND regexp_full_match(p[3], '[+-]?[0-9]+')
        AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), df AS (
  SELECT line_id,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS p
  FROM deal_lines
), deals AS (
  SELECT line_id, p[1] AS orderId, p[2] AS orderDate, TRY_CAST(p[3] AS INTEGER) AS productId,
         TRY_CAST(p[4] AS INTEGER) AS price, p[5] AS userId
  FROM df WHERE len(p) >= 5
        AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
        AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL
)
"""

LOAD_USER_TABLE_SQL = _TABLES_SQL + 'SELECT * FROM "user"'

LOAD_DEAL_TABLE_SQL = _TABLES_SQL + "SELECT * FROM deals"

YEAR_ORDER_BUYERS_SQL = _TABLES_SQL + """
SELECT count(*) AS order_rows, count(DISTINCT d.userId) AS distinct_users
FROM deals d JOIN "user" u ON d.userId = u.userId WHERE contains(d.orderDate, '2015')
"""

COUNT_YEAR_ORDERS_SQL = _TABLES_SQL + """
SELECT count(*) AS n FROM deals WHERE starts_with(orderDate, '2014')
"""

USER_ORDERS_SQL = _TABLES_SQL + """
SELECT d.orderId, d.productId, d.price, u.userId
FROM deals d JOIN "user" u ON d.userId = u.userId
WHERE regexp_full_match(u.userId, '[+-]?[0-9]+') AND TRY_CAST(u.userId AS BIGINT) = 1
"""

USER_PRICE_STATS_SQL = _TABLES_SQL + """
SELECT u.userId, max(d.price) AS max_price, min(d.price) AS min_price, avg(d.price) AS avg_price
FROM deals d JOIN "user" u ON d.userId = u.userId
WHERE regexp_full_match(u.userId, '[+-]?[0-9]+') AND TRY_CAST(u.userId AS BIGINT) = 10
GROUP BY u.userId
"""

USER_SPEND_SUMMARY_SQL = _TABLES_SQL + """
SELECT userId, count(*) AS orders, CAST(sum(price) AS BIGINT) AS spend, max(price) AS max_price,
       min(price) AS min_price, avg(price) AS avg_price
FROM deals WHERE userId IN (SELECT userId FROM "user") GROUP BY userId
"""

ORPHAN_DEALS_SQL = _TABLES_SQL + """
SELECT line_id, orderId, userId, price FROM deals
WHERE userId NOT IN (SELECT userId FROM "user")
"""

ORDERS_PER_YEAR_SQL = _TABLES_SQL + """
SELECT CASE WHEN regexp_full_match(orderDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN year(try_strptime(orderDate, '%Y-%m-%d')) END AS year,
       count(*) AS orders, CAST(sum(price) AS BIGINT) AS revenue
FROM deals GROUP BY ALL
"""

_CURRENT_USERS_SQL = """
, cur AS (
  SELECT userId, arg_max(gender, line_id) AS gender, arg_max(age, line_id) AS age,
         arg_max(registerDate, line_id) AS registerDate, arg_max(role, line_id) AS role,
         arg_max(region, line_id) AS region, max(line_id) AS line_id, count(*) AS versions,
         count(DISTINCT concat_ws(chr(1), gender, age, registerDate, role, region)) > 1
           AS changed
  FROM "user" GROUP BY userId
)
"""

USER_DIMENSION_UPSERT_SQL = _TABLES_SQL + _CURRENT_USERS_SQL + "SELECT * FROM cur"

CONFLICTING_USER_RECORDS_SQL = _TABLES_SQL + """
SELECT userId, count(*) AS lines,
       count(DISTINCT concat_ws(chr(1), gender, age, registerDate, role, region)) AS variants,
       list_sort(list_distinct(list(region))) AS regions
FROM "user" GROUP BY userId
HAVING count(DISTINCT concat_ws(chr(1), gender, age, registerDate, role, region)) >= 2
"""

TOP_SPENDERS_SQL = _TABLES_SQL + """
, s AS (
  SELECT userId, count(*) AS orders, CAST(sum(price) AS BIGINT) AS spend
  FROM deals WHERE userId IN (SELECT userId FROM "user") GROUP BY userId
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, userId) AS INTEGER) AS rank, userId, spend,
       orders
FROM s QUALIFY rank <= 50
"""

ORDERS_BY_REGION_ROLE_SQL = _TABLES_SQL + _CURRENT_USERS_SQL + """
SELECT cur.region, cur.role, count(*) AS orders, CAST(sum(d.price) AS BIGINT) AS revenue
FROM deals d JOIN cur ON d.userId = cur.userId
GROUP BY CUBE (cur.region, cur.role)
"""

REGISTRATION_COHORT_ORDERS_SQL = _TABLES_SQL + _CURRENT_USERS_SQL + """
, j AS (
  SELECT d.userId,
         CASE WHEN regexp_full_match(cur.registerDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(year(try_strptime(cur.registerDate, '%Y-%m-%d')) AS INTEGER) END
           AS reg_year,
         CASE WHEN regexp_full_match(d.orderDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(year(try_strptime(d.orderDate, '%Y-%m-%d')) AS INTEGER) END
           AS order_year
  FROM deals d JOIN cur ON d.userId = cur.userId
)
SELECT reg_year, order_year, count(*) AS orders, count(DISTINCT userId) AS buyers
FROM j WHERE reg_year IS NOT NULL AND order_year IS NOT NULL GROUP BY ALL
"""
