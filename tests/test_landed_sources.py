"""Publisher file formats read into the jobs' tables; the files are written by the tests (made-up data)."""

import json
import os
import tempfile

from ledgerscope.operators import filings as fl
from ledgerscope.operators import event_study as ev
from ledgerscope.sources.landed import read_company_facts_json, read_series_files, read_transactions


def test_company_facts_json_to_annual_facts(spark):
    folder = tempfile.mkdtemp(prefix="facts-")
    doc = {
        "cik": 42,
        "entityName": "Example Widgets Inc.",
        "facts": {
            "us-gaap": {
                "Assets": {"label": "Assets", "units": {"USD": [
                    {"form": "10-K", "fp": "FY", "fy": 2022, "val": 5.0, "filed": "2023-02-01", "end": "2022-12-31"},
                    {"form": "10-Q", "fp": "Q1", "fy": 2022, "val": 1.0, "filed": "2022-05-01", "end": "2022-03-31"},
                ]}},
            },
            "dei": {"EntityCommonStockSharesOutstanding": {"label": "x", "units": {"shares": [
                {"form": "10-K", "fp": "FY", "fy": 2022, "val": 7.0, "filed": "2023-02-01", "end": "2022-12-31"}]}}},
        },
    }
    with open(os.path.join(folder, "CIK0000000042.json"), "w") as f:
        json.dump(doc, f)
    with open(os.path.join(folder, "CIK0000000043.json"), "w") as f:
        json.dump({"entityName": "No Facts Corp."}, f)
    docs = read_company_facts_json(spark, folder, fetched_at="2024-01-01 00:00:00")
    rows = {r.cik: r for r in docs.collect()}
    assert set(rows) == {"0000000042", "0000000043"} and rows["0000000043"].facts is None
    facts = fl.annual_facts(docs, (2022,)).collect()
    assert [(r.cik, r.tag, r.val, r.pos) for r in facts] == [("0000000042", "Assets", 5.0, 0)]


def test_transactions_csv_keeps_text_and_checks_columns(spark):
    folder = tempfile.mkdtemp(prefix="tx-")
    with open(os.path.join(folder, "lines.csv"), "w") as f:
        f.write("InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        f.write('C1,A,"1,000",2024-01-01 10:00:00,1.5,17850.0,UK\n')
    df = read_transactions(spark, folder, "csv")
    r = df.first()
    assert r.Quantity == "1,000" and r.CustomerID == "17850.0"


def test_series_files_take_the_series_from_the_file_name(spark):
    folder = tempfile.mkdtemp(prefix="series-")
    for name, rows in {"VIXCLS.csv": [("2024-01-02", "13.2"), ("2024-01-03", ".")], "DGS10.csv": [("2024-01-02", "3.9")]}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("DATE,VALUE\n" + "".join(f"{d},{v}\n" for d, v in rows))
    obs = ev.series_scan(read_series_files(spark, folder))
    got = sorted((r.series_id, str(r.date), r.value) for r in obs.collect())
    assert got == [("DGS10", "2024-01-02", 3.9), ("VIXCLS", "2024-01-02", 13.2)]
