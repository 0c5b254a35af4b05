"""Watch scores, levels, flags and lists on panel rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import screening as sc
from ledgerscope.sources.tables import PANEL_SCHEMA

M = 1_000_000.0


def panel_rows(spark, rows):
    """rows: (ticker, industry, year, assets, liabilities, cur_assets, cur_liab, cashflow, revenue, income, equity)."""
    full = [
        (t, f"{t} Inc.", ind, y, "0000000001", "u", "ts", *[None if v is None else float(v) for v in vals])
        for t, ind, y, *vals in rows
    ]
    return spark.createDataFrame(full, PANEL_SCHEMA)


# Published company-years (amounts in millions) and the scores they received.
KNOWN = [
    ("CAT", "Industrial", 2023, 87476, 67973, 46949, 34728, 12885, 67060, 10332, 19503),
    ("CAT", "Industrial", 2024, 87764, 68270, 45682, 32272, 12035, 64809, 10788, 19494),
    ("MSFT", "Technology", 2023, 411976, 205753, 184257, 104149, 87582, 211915, 72361, 206223),
    ("MSFT", "Technology", 2024, 512163, 243686, 159734, 125286, 118548, 245122, 88136, 268477),
    ("PEP", "Consumer", 2023, 100495, 81858, 26950, 31647, 13442, 91471, 9074, 18503),
    ("PEP", "Consumer", 2024, 99467, 81296, 25826, 31536, 12507, 91854, 9578, 18041),
]


def test_known_scores_levels_and_flags(spark):
    scored = sc.watch_score(sc.financial_ratios(panel_rows(spark, KNOWN)))
    got = {r.ticker: r for r in scored.collect()}
    assert set(got) == {"CAT", "MSFT", "PEP"}  # first years have no growth and are not scored
    assert got["CAT"].financial_watch_score == 56.3 and got["CAT"].attention_level == "Medium watch"
    assert got["MSFT"].financial_watch_score == 22.7 and got["MSFT"].attention_level == "Low watch"
    assert got["PEP"].financial_watch_score == 67.5 and got["PEP"].attention_level == "High watch"
    assert got["PEP"].attention_flags == "high leverage; current ratio below 1"
    assert got["CAT"].attention_flags == "high leverage; revenue decline"
    assert got["MSFT"].attention_flags == "no rule-based attention flag"
    assert got["PEP"].review_priority == "Priority 1 - manual context review"


def test_zero_equity_gives_infinite_roe_and_null_score_for_zero_over_zero(spark):
    rows = [
        ("AAA", "X", 2022, 100, 50, 50, 25, 10, 100, 5, 10),
        ("AAA", "X", 2023, 100, 50, 50, 25, 10, 110, 5, 0),  # positive income, zero equity
        ("BBB", "X", 2022, 100, 50, 50, 25, 10, 100, 5, 10),
        ("BBB", "X", 2023, 100, 50, 50, 25, 10, 110, 0, 0),  # zero over zero
    ]
    ratios = {(r.ticker, r.fiscal_year): r for r in sc.financial_ratios(panel_rows(spark, rows)).collect()}
    assert ratios[("AAA", 2023)].roe == math.inf
    assert ratios[("BBB", 2023)].roe is None
    scored = {r.ticker: r for r in sc.watch_score(sc.financial_ratios(panel_rows(spark, rows))).collect()}
    assert scored["AAA"].financial_watch_score is not None  # infinity clips to the ramp end
    assert scored["BBB"].financial_watch_score is None and scored["BBB"].attention_level == "Low watch"
    wl = sc.watch_list(sc.watch_score(sc.financial_ratios(panel_rows(spark, rows)))).orderBy("position").collect()
    assert [r.ticker for r in wl] == ["AAA", "BBB"]  # NULL score sorts last


def test_growth_spans_a_missing_year(spark):
    rows = [
        ("GAP", "X", 2021, 100, 50, 50, 25, 10, 100, 5, 10),
        ("GAP", "X", 2023, 100, 50, 50, 25, 10, 121, 5, 10),
    ]
    r = sc.financial_ratios(panel_rows(spark, rows)).where(F.col("fiscal_year") == 2023).first()
    assert math.isclose(r.revenue_growth, 0.21)


def test_levels_use_the_rounded_score(spark):
    df = spark.createDataFrame([(64.96,), (39.94,)], "s double")
    lvl, _ = sc._level(sc.round_half_even(F.col("s"), 1), sc.DEFAULT_LEVELS, sc.DEFAULT_LOW)
    assert [r[0] for r in df.select(lvl).collect()] == ["High watch", "Low watch"]


def test_flag_thresholds(spark):
    rows = [("EDG", "X", 2022, 100, 70, 100, 100, 50, 100, 5, 10), ("EDG", "X", 2023, 100, 70, 100, 100, 50, 100, 5, 10)]
    r = sc.watch_score(sc.financial_ratios(panel_rows(spark, rows))).first()
    assert r.attention_flags == "high leverage"  # debt ratio 0.70 fires, current ratio 1.00 does not


def test_company_without_latest_year_leaves_the_list(spark):
    rows = [
        ("OLD", "X", 2021, 100, 50, 50, 25, 10, 100, 5, 10),
        ("OLD", "X", 2022, 100, 50, 50, 25, 10, 90, 5, 10),
        ("NEW", "X", 2022, 100, 50, 50, 25, 10, 100, 5, 10),
        ("NEW", "X", 2023, 100, 50, 50, 25, 10, 90, 5, 10),
    ]
    scored = sc.watch_score(sc.financial_ratios(panel_rows(spark, rows)))
    assert [r.ticker for r in sc.watch_list(scored).collect()] == ["NEW"]
    assert [r.ticker for r in sc.watch_top(scored, 10).collect()] == ["NEW"]


def test_industry_summary_counts_null_scores_in_the_share_divisor(spark):
    rows = [
        ("AAA", "X", 2022, 100, 90, 10, 25, 1, 100, 5, 10),
        ("AAA", "X", 2023, 100, 90, 10, 25, 1, 80, -5, 10),
        ("BBB", "X", 2022, 100, 50, 50, 25, 10, 100, 5, 10),
        ("BBB", "X", 2023, 100, 50, 50, 25, 10, 110, 0, 0),
    ]
    scored = sc.watch_score(sc.financial_ratios(panel_rows(spark, rows)))
    row = sc.industry_summary(scored).first()
    a = [r for r in scored.collect() if r.ticker == "AAA"][0]
    assert row.observations == 2
    assert row.average_watch_score == pytest.approx(a.financial_watch_score)
    assert row.high_watch_share == (0.5 if a.attention_level == "High watch" else 0.0)


def test_kpis_of_an_empty_screen(spark):
    empty = sc.watch_score(sc.financial_ratios(panel_rows(spark, [])))
    r = sc.watch_kpis(empty).first()
    assert r.latest_year is None and r.companies_latest == 0 and r.high_watch_latest == 0


def test_review_pack_shows_trend_and_standing(spark):
    ratios = sc.financial_ratios(panel_rows(spark, [
        ("AAA", "X", 2021, 100, 50, 50, 25, 10, 100, 5, 10),
        ("AAA", "X", 2022, 100, 80, 20, 25, 1, 90, -5, 10),
        ("AAA", "X", 2024, 100, 50, 50, 25, 10, 100, 5, 10),  # a missing year does not break the trend
        ("BBB", "X", 2023, 100, 60, 50, 25, 10, 100, 5, 10),
        ("BBB", "X", 2024, 100, 50, 50, 25, 10, 110, 6, 10),
        ("CCC", None, 2023, 100, 60, 50, 25, 10, 100, 5, 10),
        ("CCC", None, 2024, 100, 60, 50, 25, 10, 100, 5, 10),
    ]))
    got = {r.ticker: r for r in sc.review_pack(ratios).collect()}
    assert sorted(r.position for r in got.values()) == [1, 2, 3]
    a = got["AAA"]
    assert [h.fiscal_year for h in a.history] == [2022, 2024] and a.high_watch_years == 1
    assert a.score_change == round(a.history[1].financial_watch_score - a.history[0].financial_watch_score, 1)
    assert got["BBB"].score_change is None and len(got["BBB"].history) == 1
    assert (a.peer_percentiles.debt_ratio, got["BBB"].peer_percentiles.debt_ratio) == (0.0, 0.0)  # equal ratios
    assert (a.peer_percentiles.roe, got["BBB"].peer_percentiles.roe) == (0.0, 1.0)
    assert set(got["CCC"].peer_percentiles) == {None}
