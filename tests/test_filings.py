"""Fact eligibility, resolution and panel assembly on nested documents built here.

The company names, ids and amounts below are made up for the tests.
"""

import datetime as dt

from ledgerscope.operators import filings as fl

from tests_support import DOCS_SCHEMA as DOCS
from tests_support import FILERS_DDL as FILERS
from tests_support import full_entries, o


T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def test_eligibility_is_exact(spark):
    entries = [
        ("us-gaap", "Assets", "USD", [o(1.0, form="10-K/A"), o(2.0, form="10-Q"), o(None), o(0.0), o(5.0, fy="2019")]),
        ("us-gaap", "Assets", "EUR", [o(3.0)]),
        ("ifrs-full", "Assets", "USD", [o(4.0)]),
    ]
    docs = spark.createDataFrame([("0000000001", "A", T0, entries)], DOCS)
    rows = fl.annual_facts(docs, (2022,)).collect()
    assert [(r.val, r.pos) for r in rows] == [(0.0, 3)]  # value 0 is valid; amended, quarterly, null, EUR ignored


def test_preferred_tag_wins_over_a_newer_fallback_and_ties_break_by_end_then_position(spark):
    entries = [
        ("us-gaap", "RevenueFromContractWithCustomerExcludingAssessedTax", "USD", [o(10.0, filed="2023-01-01")]),
        ("us-gaap", "Revenues", "USD", [o(20.0, filed="2024-01-01")]),
        ("us-gaap", "Assets", "USD", [o(1.0, end="2022-06-30"), o(2.0, end="2022-12-31"), o(3.0, end="2022-12-31")]),
    ]
    docs = spark.createDataFrame([("0000000001", "A", T0, entries)], DOCS)
    got = {r.metric: (r.tag, r.val) for r in fl.resolve_facts(docs, (2022,)).collect()}
    assert got["revenue_usd"] == ("RevenueFromContractWithCustomerExcludingAssessedTax", 10.0)
    assert got["assets_usd"] == ("Assets", 2.0)


def test_latest_fetch_is_current_even_when_it_lacks_a_year(spark):
    old = full_entries("2022", 1.0) + full_entries("2023", 1.0)
    new = full_entries("2023", 2.0)
    docs = spark.createDataFrame(
        [("0000000001", "Old Name", T0, old), ("0000000001", "New Name", T1, new), ("0000000001", "New Name", T1, new)],
        DOCS,
    )
    filers = spark.createDataFrame([("0000000001", "AAAAA", "Listed", "Tech", 12)], FILERS)
    panel = fl.facts_to_panel(filers, docs, (2022, 2023)).collect()
    assert [(r.fiscal_year, r.assets_usd, r.company_name) for r in panel] == [(2023, 2.0, "New Name")]
    rejects = fl.ingest_rejects(filers, docs, fl.facts_to_panel(filers, docs, (2022, 2023)), (2022, 2023)).collect()
    assert [(r.fiscal_year, r.reason) for r in rejects] == [(2022, "incomplete metrics")]


def test_rejects_for_missing_and_empty_documents(spark):
    docs = spark.createDataFrame(
        [("0000000002", "Empty", T0, []), ("0000000003", "Unreadable", T0, None), ("0000000009", "Stranger", T0, [])],
        DOCS,
    )
    filers = spark.createDataFrame(
        [("0000000001", "NODOC", "n", None, 12), ("0000000002", "EMPTY", "e", "X", 12), ("0000000003", "UNRD", "u", "X", 3)],
        FILERS,
    )
    missing = sorted(r.ticker for r in fl.missing_companies(filers, docs).collect())
    assert missing == ["NODOC", "UNRD"]
    panel = fl.facts_to_panel(filers, docs, (2021, 2022))
    rejects = sorted((r.ticker, r.fiscal_year or 0, r.reason) for r in fl.ingest_rejects(filers, docs, panel, (2021, 2022)).collect())
    assert rejects == [
        ("EMPTY", 2021, "incomplete metrics"),
        ("EMPTY", 2022, "incomplete metrics"),
        ("NODOC", 0, "no readable document"),
        ("UNRD", 0, "no readable document"),
    ]


def test_audit_fails_on_an_empty_panel(spark):
    import pytest

    docs = spark.createDataFrame([("0000000002", "Empty", T0, [])], DOCS)
    filers = spark.createDataFrame([("0000000002", "EMPTY", "e", "X", 12)], FILERS)
    panel = fl.facts_to_panel(filers, docs)
    audit = fl.ingest_audit(filers, docs, panel, fl.ingest_rejects(filers, docs, panel))
    with pytest.raises(Exception, match="panel is empty"):
        audit.collect()


def test_document_upsert_state_counts(spark):
    entries = [("us-gaap", "Assets", "USD", [o(1.0), o(2.0)]), ("dei", "X", "shares", [o(3.0)])]
    docs = spark.createDataFrame(
        [("0000000001", "A", T0, None), ("0000000001", "A2", T1, entries), ("0000000002", "B", T0, None)], DOCS
    )
    got = {r.cik: r for r in fl.document_upsert_state(docs).collect()}
    assert (got["0000000001"].fact_entries, got["0000000001"].observations) == (2, 3)
    assert (got["0000000002"].fact_entries, got["0000000002"].observations) == (None, None)


def test_restatements_compare_the_first_filing_with_the_latest(spark):
    def entry(tag, *values):
        return ("us-gaap", tag, "USD", [o(v, filed=filed, form=form) for v, filed, form in values])

    entries = [
        entry("Assets", (100.0, "2023-02-01", "10-K"), (90.0, "2023-06-01", "10-K/A"), (80.0, "2024-02-01", "10-K")),
        entry("Liabilities", (1.0, "2023-02-01", "10-K"), (2.0, "2023-06-01", "10-K"), (1.0, "2024-02-01", "10-K")),
        entry("Revenues", (5.0, "2023-02-01", "10-K"), (7.0, "2023-02-01", "10-K")),  # one date only
        entry("NetIncomeLoss", (0.0, "2023-02-01", "10-K"), (3.0, "2024-02-01", "10-K")),
        entry("StockholdersEquity", (1.0, "2023-02-01", "10-K"), (3.0, "2024-02-01", "10-Q")),
    ]
    docs = spark.createDataFrame([("0000000001", "A", T0, entries)], DOCS)
    got = {r.tag: (r.first_val, r.latest_val, r.relative_change) for r in fl.restated_facts(docs).collect()}
    assert got == {"Assets": (100.0, 80.0, -0.2), "NetIncomeLoss": (0.0, 3.0, None)}
