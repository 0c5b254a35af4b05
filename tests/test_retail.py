"""Invoice cleaning, KPIs and RFM quartiles on lines built here (made-up ids and amounts)."""

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import retail as rt
from ledgerscope.sources.tables import MissingColumnsError

RAW = "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def line(inv="1", qty="2", ts="2024-01-05 10:00:00", price="1.50", cust="100.0", country="UK", stock="S1"):
    return (inv, stock, qty, ts, price, cust, country)


def test_missing_columns_fail_before_any_job(spark):
    df = spark.createDataFrame([("1", "x")], "InvoiceNo string, Country string")
    with pytest.raises(MissingColumnsError) as err:
        rt.typed_lines(df)
    assert err.value.missing == ["CustomerID", "InvoiceDate", "Quantity", "UnitPrice"]


def test_cleaning_rules(spark):
    rows = [
        line(inv="\tC1"),  # cancellation behind a tab: dropped
        line(inv="c1"),  # lower-case c: an ordinary sale
        line(inv=None),
        line(inv=None),  # two null ids: one 'nan' order
        line(inv="7"),
        line(inv="7"),  # a repeated line: both kept
        line(qty="0"),
        line(price="-1"),
        line(ts="2024-02-30 09:15:00"),
        line(cust=""),
        line(qty="12a"),
    ]
    typed = rt.typed_lines(raw(spark, rows))
    clean = rt.clean_lines(typed).collect()
    assert sorted(r.invoice_no for r in clean) == ["7", "7", "c1", "nan", "nan"]
    ov = rt.retail_overview(typed).first()
    assert (ov.raw_rows, ov.clean_rows, ov.excluded_rows, ov.orders, ov.customers) == (11, 5, 6, 3, 1)
    assert ov.revenue == 15.0
    reasons = [r.invalid_reason for r in typed.collect()]
    assert reasons[0] == "cancellation" and reasons[6] == "non-positive quantity" and reasons[8] == "missing date"


def test_null_country_counts_in_total_but_forms_no_group(spark):
    rows = [line(country="UK", price="3"), line(country=None, price="1"), line(country="UK ", price="1")]
    got = {r.country: r for r in rt.country_kpis(rt.clean_lines(rt.typed_lines(raw(spark, rows)))).collect()}
    assert set(got) == {"UK", "UK "}
    assert got["UK"].share_of_revenue == 0.6 and got["UK"].revenue == 6.0


def quartiles(spark, n):
    rows = [line(inv=str(i), cust=str(i), price=str(i)) for i in range(1, n + 1)]
    rfm = rt.customer_rfm(rt.clean_lines(rt.typed_lines(raw(spark, rows))))
    return [r.monetary_quartile for r in rfm.orderBy("monetary").collect()]


@pytest.mark.parametrize("n,expected", [(1, [1]), (2, [1, 4]), (3, [1, 2, 4]), (6, [1, 1, 2, 3, 4, 4])])
def test_quartiles_follow_interpolated_cuts(spark, n, expected):
    assert quartiles(spark, n) == expected


def test_rank_ties_break_by_customer_id(spark):
    rows = [line(inv="1", cust="10"), line(inv="2", cust="9")]
    rfm = {r.customer_id: r for r in rt.customer_rfm(rt.clean_lines(rt.typed_lines(raw(spark, rows)))).collect()}
    assert rfm[9].monetary_quartile == 1 and rfm[10].monetary_quartile == 4


def test_recency_counts_to_the_day_after_the_latest_sale(spark):
    rows = [line(cust="1", ts="2024-01-01 23:00:00"), line(cust="2", ts="2024-01-10 08:00:00")]
    rfm = {r.customer_id: r.recency_days for r in rt.customer_rfm(rt.clean_lines(rt.typed_lines(raw(spark, rows)))).collect()}
    assert rfm == {1: 10, 2: 1}


def test_segment_totals_reconcile_with_overview(spark, root_small):
    from ledgerscope.plans import retail_summary as rs

    seg = rs.segment_summary(spark, root_small).agg(F.sum("customers"), F.sum("revenue")).first()
    ov = rs.retail_overview(spark, root_small).first()
    assert seg[0] == ov.customers
    assert seg[1] == pytest.approx(ov.revenue, abs=0.05)


def test_customer_country_prefers_latest_then_smallest_name(spark):
    rows = [
        line(cust="1", ts="2024-01-01 10:00:00", country="Zed"),
        line(cust="1", ts="2024-01-02 10:00:00", country="France"),
        line(cust="1", ts="2024-01-02 10:00:00", country="Austria"),
        line(cust="1", ts="2024-01-02 10:00:00", country=None),
    ]
    got = rt.customer_country(rt.clean_lines(rt.typed_lines(raw(spark, rows)))).first()
    assert got.country == "Austria"


def test_approximate_queries_stay_within_bounds(spark, root_small):
    from ledgerscope.plans import retail_summary as rs

    exact = {r.month: r.customers for r in rs.monthly_kpis(spark, root_small).collect()}
    approx = {r.month: r.customers_estimate for r in rs.approx_monthly_customers(spark, root_small).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
    exact_q = {r.customer_id: (r.monetary_quartile, r.monetary) for r in rs.customer_rfm(spark, root_small).collect()}
    n = len(exact_q)
    ranks = {c: i + 1 for i, (c, _) in enumerate(sorted(exact_q.items(), key=lambda kv: (kv[1][1], kv[0])))}
    boundaries = [r for r in range(2, n + 1) if quartile_of(r, n) != quartile_of(r - 1, n)]
    for r in rs.approx_rfm_quartiles(spark, root_small).collect():
        want = exact_q[r.customer_id][0]
        if r.monetary_quartile != want:
            near = any(abs(ranks[r.customer_id] - b) <= 0.01 * n for b in boundaries)
            assert near and abs(r.monetary_quartile - want) == 1


def quartile_of(r, n):
    import math

    return 1 if n <= 1 else max(1, math.ceil(4 * (r - 1) / (n - 1)))


@pytest.mark.parametrize("n, tied", [(0, 0), (1, 0), (2, 2), (5, 3), (1000, 0), (1000, 600), (1000, 1000)])
def test_approximate_quartiles_part_tied_customers(spark, n, tied):
    measures = spark.range(n).selectExpr("id AS customer_id", f"CAST(IF(id * 7 % {n or 1} < {tied}, 5, id) AS double) AS monetary")
    got = {(r.monetary, r.customer_id): r.monetary_quartile for r in rt.approx_quartiles(measures).collect()}
    wrong = [r for r, key in enumerate(sorted(got), 1) if got[key] != quartile_of(r, n)]
    assert len(got) == n and len(wrong) <= 0.01 * n


def test_large_small_and_long_numbers_are_kept_exactly(spark):
    texts = [("1234567890123", "2.5"), ("2", "12345678901"), ("2", "0.000000001"), ("0.1234567", "1")]
    rows = rt.typed_lines(raw(spark, [line(qty=q, price=p) for q, p in texts])).collect()
    assert all(r.is_valid for r in rows)
    assert [(r.quantity, r.unit_price) for r in rows] == [(float(q), float(p)) for q, p in texts]
    assert [(float(r.quantity_exact), float(r.unit_price_exact)) for r in rows] == [(float(q), float(p)) for q, p in texts]


def test_every_readable_number_counts_in_the_revenue(spark):
    prices = ["2.5500000000000003", "0.12345678901234", "0.12345678901234567", "123456789012", "5"]
    typed = rt.typed_lines(raw(spark, [line(qty="3", price=p) for p in prices]))
    want = round(sum(3 * float(p) for p in prices), 2)
    assert rt.monthly_kpis(rt.clean_lines(typed)).first().revenue == want
    assert rt.retail_overview(typed).first().revenue == want


def test_no_number_is_too_large_to_count(spark):
    huge = "1" + "0" * 30
    lines = [line(inv="C1", qty="-" + "9" * 23), line(qty=huge), line(qty=huge, price=huge, cust="7"), line(price="2.5", cust="8")]
    typed = rt.typed_lines(raw(spark, lines))
    assert [r.is_valid for r in typed.collect()] == [False, True, True, True]
    clean = rt.clean_lines(typed)
    total = float(huge) * float(huge) + 1.5 * float(huge) + 5
    assert rt.monthly_kpis(clean).first().revenue == rt.retail_overview(typed).first().revenue == total
    assert rt.country_kpis(clean).first().share_of_revenue == 1.0
    assert rt.product_revenue_top(clean).first().units == 2e30 + 2
    rfm = {r.customer_id: (r.monetary, r.monetary_quartile) for r in rt.customer_rfm(clean).collect()}
    assert rfm == {100: (1.5 * float(huge), 2), 7: (float(huge) * float(huge), 4), 8: (5.0, 1)}
    assert sum(r.revenue for r in rt.segment_summary(rt.customer_rfm(clean)).collect()) == total


def test_only_real_times_without_a_trailing_line_end_are_read(spark):
    lines = [line(ts="2024-01-05 10:00:60"), line(ts="2024-01-05 10:00:00\n"), line(ts="2024-01-05 10:00:59")]
    assert [r.is_valid for r in rt.coerce_transactions(raw(spark, lines)).collect()] == [False, False, True]


def test_average_order_value_is_rounded_to_cents(spark):
    lines = [line(inv=i, qty="1", price=p) for i, p in (("1", "1.00"), ("2", "1.00"), ("3", "1.01"))]
    r = rt.monthly_kpis(rt.clean_lines(rt.typed_lines(raw(spark, lines)))).first()
    assert (r.revenue, r.average_order_value) == (3.01, 1.0)
