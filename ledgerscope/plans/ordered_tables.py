"""Publish result tables in reading order, each row with its position.

A table is sorted by range, so its files and the rows in them follow the position
column, and no task sees more than its own range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import retail as rt
from ..operators import screening as sc
from ..operators.ranking import ordinal_rank
from ..sources import sinks
from ..sources.tables import PANEL_COLUMNS
from ..workspace import run_folder
from . import filing_screen as fs
from . import retail_summary as rs


def publish_in_order(df: DataFrame, order_by: Sequence[Column], path: str, leave_out: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as headed CSV with ``position`` from 1 in ``order_by`` order, and return the written rows' columns.

    ``order_by`` must tell any two rows apart. Columns in ``leave_out`` serve the order only.
    """
    ranked = ordinal_rank(df, order_by, "position").drop(*leave_out)
    sinks.write_csv(ranked.select("position", *[c for c in ranked.columns if c != "position"]), path)
    return ranked


def ordered_results(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    """Publish the panel, scored, industry, monthly and segment tables in reading order.

    Returns one row per published row: its table, position, fiscal year and name. The
    panel and the scored rows stand by ticker and year, industries by year and falling
    mean score, months by time, and segments by falling revenue.
    """
    base = out_dir or run_folder(spark, "ordered-results")
    sinks.write_parquet(fs.panel(spark, root, **params), f"{base}/work/panel")
    panel = spark.read.parquet(f"{base}/work/panel")
    sinks.write_parquet(sc.watch_score(sc.financial_ratios(panel)).select(*fs.SCORED_COLUMNS), f"{base}/work/scored")
    scored = spark.read.parquet(f"{base}/work/scored")
    sinks.write_parquet(rs.clean(spark, root), f"{base}/work/clean_lines")
    clean = spark.read.parquet(f"{base}/work/clean_lines")
    by_ticker = [F.col("ticker"), F.col("fiscal_year")]
    tables = {
        "panel": (panel.select(*PANEL_COLUMNS), by_ticker, "ticker", ()),
        "scored": (scored, by_ticker, "ticker", ()),
        "industry_summary": (
            sc.industry_means(scored),
            [F.col("fiscal_year"), F.col("mean_score").desc_nulls_last(), F.col("industry")],
            "industry",
            ("mean_score",),
        ),
        "monthly_kpis": (rt.monthly_kpis(clean), [F.col("month")], "month", ()),
        "segment_summary": (
            rt.with_cents(rt.segment_totals(rt.customer_rfm(clean))),
            [F.col("revenue_total").desc(), F.col("segment")],
            "segment",
            ("revenue_total",),
        ),
    }
    listed = []
    for table, (df, order_by, name, leave_out) in tables.items():
        ranked = publish_in_order(df, order_by, f"{base}/{table}", leave_out)
        year = F.col("fiscal_year") if "fiscal_year" in ranked.columns else F.lit(None)
        listed.append(ranked.select(F.lit(table).alias("table_name"), "position", year.cast("int").alias("fiscal_year"), F.col(name).alias("name")))
    return reduce(DataFrame.unionByName, listed)
