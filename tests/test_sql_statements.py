"""Each job agrees with its plain-SQL statement over the landed tables (DuckDB)."""

import pytest

from ledgerscope.plans import event_shock_map as es
from ledgerscope.plans import event_shock_map_sql as es_sql
from ledgerscope.plans import filing_screen as fs
from ledgerscope.plans import filing_screen_sql as fs_sql
from ledgerscope.plans import margin_what_if as mw
from ledgerscope.plans import margin_what_if_sql as mw_sql
from ledgerscope.plans import retail_summary as rs
from ledgerscope.plans import retail_summary_sql as rs_sql
from tests_support import assert_same_rows, duck_for

CASES = [
    (fs.annual_facts, fs_sql.ANNUAL_FACTS_SQL),
    (fs.resolve_facts, fs_sql.RESOLVE_FACTS_SQL),
    (fs.facts_to_panel, fs_sql.FACTS_TO_PANEL_SQL),
    (fs.panel_csv_roundtrip, fs_sql.FACTS_TO_PANEL_SQL),
    (fs.missing_companies, fs_sql.MISSING_COMPANIES_SQL),
    (fs.ingest_rejects, fs_sql.INGEST_REJECTS_SQL),
    (fs.watch_score, fs_sql.WATCH_SCORE_SQL),
    (fs.watch_list, fs_sql.WATCH_LIST_SQL),
    (fs.watch_top, fs_sql.WATCH_TOP_SQL),
    (fs.industry_summary, fs_sql.INDUSTRY_SUMMARY_SQL),
    (fs.watch_kpis, fs_sql.WATCH_KPIS_SQL),
    (fs.watch_level_transitions, fs_sql.WATCH_LEVEL_TRANSITIONS_SQL),
    (fs.financial_ratios, fs_sql.FINANCIAL_RATIOS_ONLY_SQL),
    (fs.screen_coverage, fs_sql.SCREEN_COVERAGE_SQL),
    (fs.ingest_audit, fs_sql.INGEST_AUDIT_SQL),
    (fs.scored_tables_publish, fs_sql.SCORED_TABLES_PUBLISH_SQL),
    (fs.panel_industry_peers, fs_sql.PANEL_INDUSTRY_PEERS_SQL),
    (fs.restated_facts, fs_sql.RESTATED_FACTS_SQL),
    (fs.panel_gap_fill, fs_sql.PANEL_GAP_FILL_SQL),
    (fs.restated_watch_scores, fs_sql.RESTATED_WATCH_SCORES_SQL),
    (fs.comparable_companies, fs_sql.COMPARABLE_COMPANIES_SQL),
    (rs.revenue_change_drivers, rs_sql.REVENUE_CHANGE_DRIVERS_SQL),
    (rs.products_bought_together, rs_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (fs.filing_watch_screen, fs_sql.SCORED_SQL),
    (rs.approx_top_products, rs_sql.APPROX_TOP_PRODUCTS_SQL),
    (mw.scenario_export, mw_sql.SCENARIO_EXPORT_SQL),
    (rs.coerce_transactions, rs_sql.COERCE_TRANSACTIONS_SQL),
    (rs.retail_overview, rs_sql.RETAIL_OVERVIEW_SQL),
    (rs.monthly_kpis, rs_sql.MONTHLY_KPIS_SQL),
    (rs.country_kpis, rs_sql.COUNTRY_KPIS_SQL),
    (rs.top_countries, rs_sql.TOP_COUNTRIES_SQL),
    (rs.country_month_kpis, rs_sql.COUNTRY_MONTH_KPIS_SQL),
    (rs.top_country_monthly, rs_sql.TOP_COUNTRY_MONTHLY_SQL),
    (rs.revenue_vs_peak, rs_sql.REVENUE_VS_PEAK_SQL),
    (rs.cancellation_rates, rs_sql.CANCELLATION_RATES_SQL),
    (rs.product_revenue_top, rs_sql.PRODUCT_REVENUE_TOP_SQL),
    (rs.customer_rfm, rs_sql.CUSTOMER_RFM_SQL),
    (rs.segment_summary, rs_sql.SEGMENT_SUMMARY_SQL),
    (rs.segment_by_country, rs_sql.SEGMENT_BY_COUNTRY_SQL),
    (rs.cohort_retention, rs_sql.COHORT_RETENTION_SQL),
    (rs.demand_elasticity_fit, rs_sql.DEMAND_ELASTICITY_FIT_SQL),
    (es.series_scan, es_sql.SERIES_SCAN_SQL),
    (es.event_anchor, es_sql.EVENT_ANCHOR_SQL),
    (es.event_window, es_sql.EVENT_WINDOW_SQL),
    (es.event_change, es_sql.EVENT_CHANGE_SQL),
    (es.window_profile, es_sql.WINDOW_PROFILE_SQL),
    (es.event_category_impact, es_sql.EVENT_CATEGORY_IMPACT_SQL),
    (es.event_window_export, es_sql.EVENT_WINDOW_EXPORT_SQL),
    (es.event_output_checks, es_sql.EVENT_OUTPUT_CHECKS_SQL),
    (rs.retail_output_checks, rs_sql.RETAIL_OUTPUT_CHECKS_SQL),
    (mw.scenario_results, mw_sql.SCENARIO_RESULTS_SQL),
    (mw.margin_what_if, mw_sql.MARGIN_WHAT_IF_SQL),
    (mw.factor_impacts, mw_sql.FACTOR_IMPACTS_SQL),
    (mw.best_price_change, mw_sql.BEST_PRICE_CHANGE_SQL),
    (mw.market_stress_report, mw_sql.MARKET_STRESS_SQL),
]


@pytest.fixture(scope="module")
def duck_small(root_small):
    return duck_for(root_small)


@pytest.fixture(scope="module")
def duck_odd(root_odd):
    return duck_for(root_odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql(spark, root_small, duck_small, job, sql):
    assert_same_rows(job(spark, root_small), duck_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, root_odd, duck_odd, job, sql):
    assert_same_rows(job(spark, root_odd), duck_odd, sql)
