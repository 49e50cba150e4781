"""Each report equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from webtally.plans import commerce, population, weblog

CASES = [
    (weblog.parse_log_fields, weblog.PARSE_LOG_FIELDS_SQL),
    (weblog.pv_total, weblog.PV_TOTAL_SQL),
    (weblog.pv_by_ip, weblog.PV_BY_IP_SQL),
    (weblog.pv_by_search_engine, weblog.PV_BY_SEARCH_ENGINE_SQL),
    (weblog.pv_by_keyword, weblog.PV_BY_KEYWORD_SQL),
    (weblog.pv_by_device, weblog.PV_BY_DEVICE_SQL),
    (weblog.pv_by_page, weblog.PV_BY_PAGE_SQL),
    (weblog.top_ips, weblog.TOP_IPS_SQL),
    (weblog.bottom_ips, weblog.BOTTOM_IPS_SQL),
    (weblog.referrer_engine_keyword, weblog.REFERRER_ENGINE_KEYWORD_SQL),
    (weblog.classify_device, weblog.CLASSIFY_DEVICE_SQL),
    (weblog.engine_share_by_device, weblog.ENGINE_SHARE_BY_DEVICE_SQL),
    (weblog.daily_unique_visitors, weblog.DAILY_UNIQUE_VISITORS_SQL),
    (weblog.burst_ips, weblog.BURST_IPS_SQL),
    (weblog.hourly_traffic_rollup, weblog.HOURLY_TRAFFIC_ROLLUP_SQL),
    (weblog.keyword_trend_hourly, weblog.KEYWORD_TREND_HOURLY_SQL),
    (weblog.top_keywords_per_engine, weblog.TOP_KEYWORDS_PER_ENGINE_SQL),
    (weblog.late_file_report, weblog.LATE_FILE_REPORT_SQL),
    (weblog.duplicate_delivery_report, weblog.DUPLICATE_DELIVERY_REPORT_SQL),
    (population.tallest_people, population.TALLEST_PEOPLE_SQL),
    (commerce.user_dimension_upsert, commerce.USER_DIMENSION_UPSERT_SQL),
    (commerce.conflicting_user_records, commerce.CONFLICTING_USER_RECORDS_SQL),
    (commerce.top_spenders, commerce.TOP_SPENDERS_SQL),
    (commerce.orders_by_region_role, commerce.ORDERS_BY_REGION_ROLE_SQL),
    (commerce.registration_cohort_orders, commerce.REGISTRATION_COHORT_ORDERS_SQL),
    (population.load_population_table, population.LOAD_POPULATION_TABLE_SQL),
    (population.count_by_gender, population.COUNT_BY_GENDER_SQL),
    (population.count_tall_men, population.COUNT_TALL_MEN_SQL),
    (population.tall_men_list, population.TALL_MEN_LIST_SQL),
    (population.avg_male_height, population.AVG_MALE_HEIGHT_SQL),
    (population.max_female_height, population.MAX_FEMALE_HEIGHT_SQL),
    (population.height_histogram_by_gender, population.HEIGHT_HISTOGRAM_BY_GENDER_SQL),
    (population.population_statistics, population.POPULATION_STATISTICS_SQL),
    (commerce.load_user_table, commerce.LOAD_USER_TABLE_SQL),
    (commerce.load_deal_table, commerce.LOAD_DEAL_TABLE_SQL),
    (commerce.year_order_buyers, commerce.YEAR_ORDER_BUYERS_SQL),
    (commerce.count_year_orders, commerce.COUNT_YEAR_ORDERS_SQL),
    (commerce.user_orders, commerce.USER_ORDERS_SQL),
    (commerce.user_price_stats, commerce.USER_PRICE_STATS_SQL),
    (commerce.user_spend_summary, commerce.USER_SPEND_SUMMARY_SQL),
    (commerce.orphan_deals, commerce.ORPHAN_DEALS_SQL),
    (commerce.orders_per_year, commerce.ORDERS_PER_YEAR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, query, sql, folder):
    import os
    from tests.conftest import data_root
    base = os.path.join(data_root(), folder)
    cols, actual = spark_rows(query(spark, base))
    ecols, expected = duckdb_rows(base, sql)
    assert cols == ecols
    assert_same_rows(actual, expected, query.__name__)
