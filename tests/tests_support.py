"""Shared by the tests: DuckDB views, row comparison and builders for nested company-facts documents (made-up values)."""

import math
import os

import duckdb
from pyspark.sql import types as T

from ledgerscope.operators import filings as fl

OBS = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("form", "fp", "fy")]
    + [T.StructField("val", T.DoubleType())]
    + [T.StructField(n, T.StringType()) for n in ("filed", "end", "accn")]
)
ENTRY = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("taxonomy", "tag", "unit")]
    + [T.StructField("observations", T.ArrayType(OBS))]
)
DOCS_SCHEMA = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("facts", T.ArrayType(ENTRY)),
    ]
)
FILERS_DDL = "cik string, ticker string, company_name string, industry string, fiscal_year_end_month int"


def o(val, fy="2022", form="10-K", fp="FY", filed="2023-02-01", end="2022-12-31"):
    return (form, fp, fy, val, filed, end, "a")


def full_entries(fy="2022", value=100.0):
    tags = [t[0] for _, t in fl.METRIC_TAGS]
    return [("us-gaap", t, "USD", [o(value, fy=fy)]) for t in tags]


TABLES = (
    "filers",
    "filing_documents",
    "invoice_lines",
    "series_catalog",
    "series_observations",
    "market_events",
    "market_profiles",
    "shock_scenarios",
)


def duck_for(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _sort_key(row, digits):
    out = []
    for x in row:
        if isinstance(x, float) and not (math.isnan(x) or math.isinf(x)):
            x = round(x, digits)
        out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def normalise(rows, digits=6):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: _sort_key(r, digits))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql, digits=6):
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
