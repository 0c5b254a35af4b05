"""Streams over arrival files written by the tests: restarts lose and repeat nothing.

Invoice lines, documents and series rows here are made up for the tests.
"""

import datetime as dt
import tempfile
from ledgerscope.streaming import upserts as ups

RAW = (
    "InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, "
    "UnitPrice string, CustomerID string, Country string, ingested_at timestamp"
)


def arrivals(spark, folder, part, rows):
    spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(f"{folder}/part{part}")
    return f"{folder}/part{part}"


def lines(n0, n, ts="2024-03-01 10:00:00", ingested=dt.datetime(2024, 3, 1, 12)):
    return [(str(i), "S", "d", "2", ts, "1.25", str(i % 3), "UK", ingested) for i in range(n0, n0 + n)]


def landed_stream(spark, folder):
    schema = spark.createDataFrame([], RAW).schema
    return spark.readStream.schema(schema).parquet(f"{folder}/part*")


def test_panel_upsert_deletes_years_a_newer_document_drops(spark):
    from tests_support import DOCS_SCHEMA, FILERS_DDL, full_entries

    land, out = tempfile.mkdtemp(prefix="docs-"), tempfile.mkdtemp(prefix="panel-")
    filers = spark.createDataFrame([("0000000001", "AAAAA", "Listed", "Tech", 12)], FILERS_DDL)
    old = full_entries("2022") + full_entries("2023")
    spark.createDataFrame([("0000000001", "A", dt.datetime(2024, 1, 1), old)], DOCS_SCHEMA).write.parquet(f"{land}/part1")
    def stream():
        return spark.readStream.schema(DOCS_SCHEMA).parquet(f"{land}/part*")

    ups.panel_upsert_stream(stream(), filers, f"{out}/docs", f"{out}/panel", f"{out}/cp", years=(2022, 2023))
    assert ups.current_panel(spark, f"{out}/panel").count() == 2
    spark.createDataFrame([("0000000001", "A", dt.datetime(2024, 6, 1), full_entries("2023"))], DOCS_SCHEMA).write.parquet(f"{land}/part2")
    ups.panel_upsert_stream(stream(), filers, f"{out}/docs", f"{out}/panel", f"{out}/cp", years=(2022, 2023))
    assert [r.fiscal_year for r in ups.current_panel(spark, f"{out}/panel").collect()] == [2023]
