"""Queries without a SQL statement, checked against the queries they are built from."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerscope.plans import event_shock_map as es
from ledgerscope.plans import filing_screen as fs
from ledgerscope.plans import margin_what_if as mw
from ledgerscope.plans import retail_summary as rs


def test_retail_document_nests_its_parts(spark, root_small):
    doc = rs.retail_document(spark, root_small).first()
    monthly = sorted(tuple(r) for r in rs.monthly_kpis(spark, root_small).collect())
    assert [tuple(m) for m in doc.monthly] == monthly
    top = [tuple(r)[1:] for r in rs.top_countries(spark, root_small).orderBy("position").collect()]
    assert [tuple(c) for c in doc.countries] == top
    seg = sorted(rs.segment_summary(spark, root_small).collect(), key=lambda r: (-r.revenue, r.segment))
    assert [tuple(s) for s in doc.segments] == [tuple(s) for s in seg]
    assert tuple(doc.overview) == tuple(rs.retail_overview(spark, root_small).first())


def test_retail_checks_pass_on_the_landed_table(spark, root_small):
    checks = {r.check_name: r.passed for r in rs.retail_output_checks(spark, root_small).collect()}
    assert len(checks) == 7 and all(checks.values())


def test_event_documents_hold_every_series(spark, root_small):
    docs = {r.event_id: r for r in es.event_documents(spark, root_small).collect()}
    changes = es.event_change(spark, root_small).collect()
    windows = es.event_window(spark, root_small).collect()
    n_series = spark.read.parquet(f"{root_small}/series_catalog.parquet").count()
    assert len(docs) == 240 and all(len(d.movements) == n_series for d in docs.values())
    for c in changes[:200]:
        got = docs[c.event_id].movements[c.series_id].change
        assert (got is None and c.change is None) or got == c.change
    per_pair = {}
    for w in windows:
        per_pair.setdefault((w.event_id, w.series_id), []).append((w.date, w.value))
    for (e, s), pts in list(per_pair.items())[:200]:
        assert [tuple(p) for p in docs[e].windows[s]] == sorted(pts)


def test_event_checks_pass(spark, root_small):
    assert all(r.passed for r in es.event_output_checks(spark, root_small).collect())


def test_event_window_export_reads_back_the_labelled_rows(spark, root_small):
    got = es.event_window_export(spark, root_small)
    assert got.count() == es.event_window(spark, root_small).count()
    assert got.where(F.col("event_label").isNull() | F.col("series_label").isNull()).count() == 0


def _rank_within(values, v, target, tol):
    s = sorted(values)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - target) <= tol for r in ranks)


def test_approximate_order_value_quantiles_are_within_rank_bounds(spark, root_small):
    c = rs.clean(spark, root_small).where(F.col("country").isNotNull())
    orders = c.groupBy("country", "invoice_no").agg(F.sum("revenue_parts.exact").cast("double").alias("v")).collect()
    by_country = {}
    for r in orders:
        by_country.setdefault(r.country, []).append(r.v)
    for r in rs.approx_order_value_quantiles(spark, root_small).collect():
        vals = by_country[r.country]
        n = len(vals)
        tol = max(1.0, 0.01 * n)
        assert r.orders == n
        assert _rank_within(vals, r.p50_order_value, 0.5 * n, tol)
        assert _rank_within(vals, r.p90_order_value, 0.9 * n, tol)


def test_approximate_industry_medians_are_within_rank_bounds(spark, root_small):
    ratios = fs.financial_ratios(spark, root_small).join(
        fs.facts_to_panel(spark, root_small).select("ticker", "fiscal_year", "industry"), ["ticker", "fiscal_year"]
    )
    groups = {}
    for r in ratios.collect():
        if r.industry is not None and r.debt_ratio is not None and not math.isinf(r.debt_ratio):
            groups.setdefault((r.fiscal_year, r.industry), []).append(r.debt_ratio)
    got = fs.approx_industry_ratio_medians(spark, root_small).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.fiscal_year, r.industry)]
        assert r.n == len(vals)
        assert _rank_within(vals, r.median_debt_ratio, len(vals) / 2, max(1.0, 0.01 * len(vals)))


def test_kmeans_segments_cover_each_customer_once(spark, root_small):
    got = rs.rfm_kmeans_segments(spark, root_small)
    rows = got.collect()
    assert len(rows) == len({r.customer_id for r in rows}) == rs.customer_rfm(spark, root_small).count()
    assert {r.cluster for r in rows} <= set(range(4))
    means = got.groupBy("cluster").agg(F.avg("recency_days").alias("m")).orderBy("cluster").collect()
    assert [r.m for r in means] == sorted(r.m for r in means)


def test_clustering_starts_from_stored_purchases(spark, root_small):
    files = rs.rfm_kmeans_segments(spark, root_small).inputFiles()
    assert files and all("/purchases/" in f for f in files)


def test_pressure_matches_what_if_levels_and_guidance_is_per_level(spark, root_tiny):
    p = {(r.profile_id, r.scenario_id): r for r in mw.scenario_pressure(spark, root_tiny).collect()}
    w = {(r.profile_id, r.scenario_id): r.pressure_level for r in mw.margin_what_if(spark, root_tiny).collect()}
    assert {k: r.pressure_level for k, r in p.items()} == w
    texts = {}
    for r in p.values():
        texts.setdefault(r.pressure_level, set()).add(r.guidance)
    assert all(len(v) == 1 for v in texts.values())


def test_profit_range_brackets_the_baseline(spark, root_tiny):
    for r in mw.profile_profit_range(spark, root_tiny).collect():
        assert r.min_profit <= r.baseline_profit <= r.max_profit


@pytest.mark.parametrize("years", [(2021, 2022, 2023, 2024)])
def test_ingest_job_writes_panel_rejects_and_audit(spark, root_small, years, tmp_path):
    out = str(tmp_path / "ingest")
    panel = fs.filing_panel_ingest(spark, root_small, out_dir=out, years=years)
    assert sorted(panel.collect()) == sorted(fs.facts_to_panel(spark, root_small).collect())
    audit = spark.read.json(f"{out}/audit").first()
    assert audit.complete_rows == panel.count()
    assert spark.read.option("header", True).csv(f"{out}/rejects").count() == audit.rejected_rows
