"""Reports and checks against independent DuckDB SQL over the same tables, on the small
scale and on the copy with nulls, repeated rows and repeated keys."""

import math
from decimal import Decimal

import duckdb
import pytest

from ledgerlake.operators import marts, quality
from ledgerlake.plans import jobs

CASES = {
    "sales_kpis": (jobs.sales_kpis_job, marts.SALES_KPIS_SQL),
    "customer_recurrence": (jobs.customer_recurrence_job, marts.CUSTOMER_RECURRENCE_SQL),
    "gold_totals": (jobs.gold_totals_job, marts.GOLD_TOTALS_SQL),
    "distinct_categories": (jobs.distinct_categories_job, marts.DISTINCT_CATEGORIES_SQL),
    "top_categories": (jobs.top_categories_job, marts.TOP_CATEGORIES_SQL),
    "category_margins": (jobs.category_margins_job, marts.CATEGORY_MARGINS_SQL),
    "top_products_per_subcategory": (jobs.top_products_per_subcategory_job, marts.TOP_PRODUCTS_PER_SUBCATEGORY_SQL),
    "discount_band_analysis": (jobs.discount_band_analysis_job, marts.DISCOUNT_BAND_ANALYSIS_SQL),
    "churn_retention": (jobs.churn_retention_job, marts.CHURN_RETENTION_SQL),
    "churn_by_region": (jobs.churn_by_region_job, marts.CHURN_BY_REGION_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value_job, marts.CUSTOMER_LIFETIME_VALUE_SQL),
    "rfm_scores": (jobs.rfm_scores_job, marts.RFM_SCORES_SQL),
    "customer_concentration": (jobs.customer_concentration_job, marts.CUSTOMER_CONCENTRATION_SQL),
    "cohort_retention": (jobs.cohort_retention_job, marts.COHORT_RETENTION_SQL),
    "new_vs_returning_monthly": (jobs.new_vs_returning_monthly_job, marts.NEW_VS_RETURNING_MONTHLY_SQL),
    "region_segment_sales": (jobs.region_segment_sales_job, marts.REGION_SEGMENT_SALES_SQL),
    "monthly_sales_trend": (jobs.monthly_sales_trend_job, marts.MONTHLY_SALES_TREND_SQL),
    "running_daily_revenue": (jobs.running_daily_revenue_job, marts.RUNNING_DAILY_REVENUE_SQL),
    "year_over_year_growth": (jobs.year_over_year_growth_job, marts.YEAR_OVER_YEAR_GROWTH_SQL),
    "revenue_by_channel_payment": (jobs.revenue_by_channel_payment_job, marts.REVENUE_BY_CHANNEL_PAYMENT_SQL),
    "rep_leaderboard": (jobs.rep_leaderboard_job, marts.REP_LEADERBOARD_SQL),
    "check_unique_keys": (jobs.check_unique_keys_job, quality.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys_job, quality.CHECK_FOREIGN_KEYS_SQL),
    "orphan_products": (jobs.orphan_products_job, quality.ORPHAN_PRODUCTS_SQL),
    "reconcile_order_count": (jobs.reconcile_order_count_job, quality.RECONCILE_ORDER_COUNT_SQL),
}
TABLES = ["sales_feed", "landed_files", "wh_customer", "wh_product", "wh_rep", "wh_calendar", "wh_order"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return str(v)
    return v


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = str(data_dir / request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    got = ordered([tuple(norm(v) for v in r) for r in job(spark, path).collect()])
    want = ordered([tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()])
    assert got == want
