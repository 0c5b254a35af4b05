"""Physical-plan properties that keep the jobs scalable."""

import re

import pytest

from ledgerscope.plans import event_shock_map as es
from ledgerscope.plans import filing_screen as fs
from ledgerscope.plans import margin_what_if as mw
from ledgerscope.plans import retail_summary as rs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    fs.facts_to_panel,
    fs.watch_score,
    fs.industry_summary,
    rs.monthly_kpis,
    rs.country_kpis,
    rs.cohort_retention,
    rs.segment_by_country,
    es.event_change,
    es.window_profile,
    mw.margin_what_if,
    mw.factor_impacts,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, root_tiny, job):
    plan = plan_of(job(spark, root_tiny))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_as_of_anchor_uses_no_inequality_join(spark, root_tiny):
    plan = plan_of(es.event_anchor(spark, root_tiny))
    for line in plan.splitlines():
        if "NestedLoopJoin" in line:
            assert "Cross" in line and "<=" not in line and ">=" not in line


def test_document_scan_reads_only_needed_leaves(spark, root_tiny):
    plan = plan_of(fs.missing_companies(spark, root_tiny))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    doc_schema = [s for s in schemas if "fetched_at" in s][0]
    assert "observations" not in doc_schema


def test_invoice_scan_prunes_columns(spark, root_tiny):
    plan = plan_of(rs.cancellation_rates(spark, root_tiny))
    schema = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)[0]
    assert "Description" not in schema and "UnitPrice" not in schema
