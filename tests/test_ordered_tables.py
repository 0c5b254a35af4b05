"""Published tables stand in reading order, across files and within them."""

import csv
import glob
import tempfile

import pytest

from ledgerscope.plans import filing_screen as fs
from ledgerscope.plans import retail_summary as rs
from ledgerscope.plans.ordered_tables import ordered_results, publish_in_order


def written(folder):
    """Rows of a headed CSV folder, file after file."""
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            out += csv.DictReader(file)
    return out


@pytest.mark.parametrize("folder", ["root_small", "root_odd"])
def test_tables_are_written_in_order(spark, request, folder):
    root, out = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="ordered-") + "/out"
    listed = {}
    for r in ordered_results(spark, root, out_dir=out).collect():
        listed.setdefault(r.table_name, []).append((r.position, r.fiscal_year, r.name))
    score = {(r.ticker, r.fiscal_year): r for r in fs.scored(spark, root).collect()}
    groups = {}
    for r in score.values():
        if r.industry is not None:
            groups.setdefault((r.fiscal_year, r.industry), []).append(r.financial_watch_score)
    means = {k: [round(x * 10) for x in v if x is not None] for k, v in groups.items()}
    by_mean = sorted(means, key=lambda k: (k[0], not means[k], -sum(means[k]) / max(len(means[k]), 1), k[1]))
    want = {
        "panel": sorted((r.ticker, r.fiscal_year) for r in fs.facts_to_panel(spark, root).collect()),
        "scored": sorted(score),
        "industry_summary": [(name, year) for year, name in by_mean],
        "monthly_kpis": [(r.month, None) for r in sorted(rs.monthly_kpis(spark, root).collect())],
        "segment_summary": [(r.segment, None) for r in sorted(rs.segment_summary(spark, root).collect(), key=lambda r: -r.revenue)],
    }
    for table, rows in want.items():
        assert sorted(listed[table]) == [(i + 1, year, name) for i, (name, year) in enumerate(rows)], table
        on_disk = written(f"{out}/{table}")
        assert [int(r["position"]) for r in on_disk] == list(range(1, len(rows) + 1)), table
    assert {"position", "month", "revenue", "average_order_value"} <= set(written(f"{out}/monthly_kpis")[0])


def test_positions_run_on_over_many_files(spark):
    path = tempfile.mkdtemp(prefix="ordered-") + "/out"
    publish_in_order(spark.range(1000).repartition(7).selectExpr("id * 7919 % 1000 AS n"), ["n"], path)
    rows = written(path)
    assert [(int(r["position"]), int(r["n"])) for r in rows] == [(i + 1, i) for i in range(1000)]
    assert len(glob.glob(f"{path}/part-*.csv")) > 1
