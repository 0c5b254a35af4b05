"""Filing screen jobs over a folder of landed tables (``filers``, ``filing_documents``).

Each public function takes ``(spark, root)`` plus job parameters and returns a
lazy DataFrame; the whole-job functions also publish files and tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filings as fl
from ..operators import screening as sc
from ..sources import sinks
from ..sources.tables import PANEL_COLUMNS, PANEL_SCHEMA, read_table
from ..workspace import run_folder, tables_dir

# Run time stamped on panel rows when the caller gives none.
DEFAULT_RUN_TS = "1970-01-01T00:00:00+00:00"

SCORED_COLUMNS = PANEL_COLUMNS + list(sc.RATIO_COLUMNS) + [
    "financial_watch_score",
    "attention_level",
    "attention_flags",
    "review_priority",
]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "filers"), read_table(spark, root, "filing_documents")


def panel(
    spark: SparkSession,
    root: str,
    years: Sequence[int] = fl.DEFAULT_YEARS,
    url_template: str = fl.DEFAULT_URL_TEMPLATE,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    filers, documents = _inputs(spark, root)
    return fl.facts_to_panel(filers, documents, years, url_template, run_ts)


def annual_facts(spark: SparkSession, root: str, years: Sequence[int] = fl.DEFAULT_YEARS) -> DataFrame:
    return fl.annual_facts(read_table(spark, root, "filing_documents"), years)


def resolve_facts(spark: SparkSession, root: str, years: Sequence[int] = fl.DEFAULT_YEARS) -> DataFrame:
    return fl.resolve_facts(read_table(spark, root, "filing_documents"), years)


def facts_to_panel(spark: SparkSession, root: str, **params) -> DataFrame:
    return panel(spark, root, **params)


def missing_companies(spark: SparkSession, root: str) -> DataFrame:
    filers, documents = _inputs(spark, root)
    return fl.missing_companies(filers, documents)


def ingest_rejects(spark: SparkSession, root: str, years: Sequence[int] = fl.DEFAULT_YEARS) -> DataFrame:
    filers, documents = _inputs(spark, root)
    return fl.ingest_rejects(filers, documents, fl.facts_to_panel(filers, documents, years), years)


def ingest_audit(
    spark: SparkSession, root: str, years: Sequence[int] = fl.DEFAULT_YEARS, out_dir: str | None = None
) -> DataFrame:
    """One-row counts of the ingest; the panel is stored once, as the rejects need it too."""
    filers, documents = _inputs(spark, root)
    path = f"{out_dir or run_folder(spark, 'ingest-audit')}/panel"
    sinks.write_parquet(fl.facts_to_panel(filers, documents, years), path)
    pnl = spark.read.parquet(path)
    rejects = fl.ingest_rejects(filers, documents, pnl, years)
    return fl.ingest_audit(filers, documents, pnl, rejects, years)


def write_panel_csv(panel_df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Headed CSV folder, one sub-folder per fiscal year."""
    return sinks.write_csv(panel_df.select(*PANEL_COLUMNS), path, partition_by="fiscal_year", mode=mode)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel CSV folder back with the declared panel schema (no inference)."""
    return sinks.read_csv(spark, path, PANEL_SCHEMA).select(*PANEL_COLUMNS)


def panel_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    """Write the panel as CSV partitioned by fiscal year, then read it back typed."""
    path = out_dir or run_folder(spark, "panel-csv")
    write_panel_csv(panel(spark, root, **params), path)
    return read_panel_csv(spark, path)


def filing_panel_ingest(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    years: Sequence[int] = fl.DEFAULT_YEARS,
    url_template: str = fl.DEFAULT_URL_TEMPLATE,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Whole ingest job: panel CSV, rejects and audit written; returns the panel read back.

    Fails before writing anything further when no complete company-year exists.
    """
    base = out_dir or run_folder(spark, "filing-ingest")
    filers, documents = _inputs(spark, root)
    pnl = fl.facts_to_panel(filers, documents, years, url_template, run_ts)
    write_panel_csv(pnl, f"{base}/panel")
    written = read_panel_csv(spark, f"{base}/panel")
    rejects = fl.ingest_rejects(filers, documents, written, years)
    audit = fl.ingest_audit(filers, documents, written, rejects, years)
    # The audit row carries the empty-panel guard, so write it before the rejects.
    sinks.write_json(audit, f"{base}/audit")
    sinks.write_csv(rejects, f"{base}/rejects")
    return written


def financial_ratios(spark: SparkSession, root: str, **params) -> DataFrame:
    return sc.financial_ratios(panel(spark, root, **params)).select("ticker", "fiscal_year", *sc.RATIO_COLUMNS)


def scored(spark: SparkSession, root: str, **params) -> DataFrame:
    return sc.watch_score(sc.financial_ratios(panel(spark, root, **params)))


def watch_score(spark: SparkSession, root: str, **params) -> DataFrame:
    return scored(spark, root, **params).select(
        "ticker", "fiscal_year", "financial_watch_score", "attention_level", "attention_flags", "review_priority"
    )


def watch_list(spark: SparkSession, root: str, **params) -> DataFrame:
    return sc.watch_list(scored(spark, root, **params))


def watch_top(spark: SparkSession, root: str, k: int = 10, **params) -> DataFrame:
    return sc.watch_top(scored(spark, root, **params), k)


def industry_summary(spark: SparkSession, root: str, **params) -> DataFrame:
    return sc.industry_summary(scored(spark, root, **params))


def watch_kpis(spark: SparkSession, root: str, **params) -> DataFrame:
    return sc.watch_kpis(scored(spark, root, **params))


def screen_coverage(spark: SparkSession, root: str, **params) -> DataFrame:
    return sc.screen_coverage(sc.financial_ratios(panel(spark, root, **params)))


def watch_level_transitions(spark: SparkSession, root: str, **params) -> DataFrame:
    return sc.watch_level_transitions(scored(spark, root, **params))


def approx_industry_ratio_medians(spark: SparkSession, root: str, **params) -> DataFrame:
    return sc.approx_industry_ratio_medians(sc.financial_ratios(panel(spark, root, **params)))


def panel_industry_peers(spark: SparkSession, root: str, **params) -> DataFrame:
    peers = sc.industry_peers(sc.financial_ratios(panel(spark, root, **params)))
    return peers.select(
        "ticker", "fiscal_year", "industry", "peers", "financial_watch_score", *sc.PERCENTILE_COLUMNS
    )


def company_review_pack(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    """Whole review job: writes one JSON document per company of the watch list and returns them."""
    base = out_dir or run_folder(spark, "company-review")
    sinks.write_parquet(sc.financial_ratios(panel(spark, root, **params)), f"{base}/ratios")
    sinks.write_parquet(sc.review_pack(spark.read.parquet(f"{base}/ratios")), f"{base}/companies")
    companies = spark.read.parquet(f"{base}/companies")
    sinks.write_json(companies, f"{base}/documents")
    return companies


def restated_facts(spark: SparkSession, root: str) -> DataFrame:
    return fl.restated_facts(read_table(spark, root, "filing_documents"))


def panel_gap_fill(
    spark: SparkSession, root: str, years: Sequence[int] = fl.DEFAULT_YEARS, out_dir: str | None = None
) -> DataFrame:
    """Whole gap job: reported figures that would fill missing or wrong-year metrics of the panel.

    Company-years that these complete are written to ``completed_years``, apart from the panel.
    """
    base = out_dir or run_folder(spark, "panel-gaps")
    sinks.write_parquet(fl.metric_sources(*_inputs(spark, root), years), f"{base}/metric_sources")
    sources = spark.read.parquet(f"{base}/metric_sources")
    sinks.write_parquet(fl.completed_years(sources), f"{base}/completed_years")
    return fl.panel_gaps(sources)


def restated_watch_scores(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    """Whole restatement job: every company-year scored again on its figures as last reported."""
    path = f"{out_dir or run_folder(spark, 'restated-scores')}/panel"
    sinks.write_parquet(panel(spark, root, **params), path)
    stored = spark.read.parquet(path)
    restated = fl.restated_panel(stored, read_table(spark, root, "filing_documents"), params.get("years", fl.DEFAULT_YEARS))
    return sc.restated_scores(stored, restated)


def comparable_companies(spark: SparkSession, root: str, k: int = 10, out_dir: str | None = None, **params) -> DataFrame:
    """For each company-year, the companies of its industry and year closest in size."""
    path = f"{out_dir or run_folder(spark, 'comparable-companies')}/ratios"
    sinks.write_parquet(sc.financial_ratios(panel(spark, root, **params)), path)
    ratios = spark.read.parquet(path)
    return sc.comparable_companies(ratios, sc.watch_score(ratios), k)


def analyse_panel(spark: SparkSession, panel_path: str, out_dir: str, table_prefix: str = "") -> DataFrame:
    """Whole analysis job over a panel CSV folder.

    Writes the scored panel CSV, one watch-list CSV per latest year, the
    industry summary CSV and replaces three tables; returns the scored rows.
    """
    pnl = read_panel_csv(spark, panel_path)
    with_ratios = sc.financial_ratios(pnl)
    scored_df = sc.watch_score(with_ratios).select(*SCORED_COLUMNS)
    wl = sc.watch_list(scored_df)
    sinks.write_csv(scored_df, f"{out_dir}/scored")
    sinks.write_csv(wl, f"{out_dir}/watch_list", partition_by="fiscal_year")
    sinks.write_csv(sc.industry_summary(scored_df), f"{out_dir}/industry_summary")
    publish_screen_tables(with_ratios, scored_df, wl, table_prefix, location=f"{out_dir}/tables")
    return read_scored_csv(spark, f"{out_dir}/scored")


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        list(PANEL_SCHEMA.fields)
        + [T.StructField(c, T.DoubleType()) for c in sc.RATIO_COLUMNS]
        + [
            T.StructField("financial_watch_score", T.DoubleType()),
            T.StructField("attention_level", T.StringType()),
            T.StructField("attention_flags", T.StringType()),
            T.StructField("review_priority", T.StringType()),
        ]
    )
    return sinks.read_csv(spark, path, schema)


SCREEN_TABLES = ("panel_with_ratios", "scored", "watch_list")


def publish_screen_tables(
    with_ratios: DataFrame, scored_df: DataFrame, wl: DataFrame, prefix: str = "", location: str | None = None
) -> DataFrame:
    """Replace the panel-with-ratios, scored and watch-list tables; return their row counts read back."""
    spark = scored_df.sparkSession
    base = location or f"{tables_dir(spark)}/screen-tables-{uuid.uuid4().hex}"
    frames = dict(zip(SCREEN_TABLES, (with_ratios, scored_df, wl)))
    counts = None
    for name, frame in frames.items():
        full = f"{prefix}{name}"
        sinks.replace_table(frame, full, f"{base}/{name}")
        c = spark.table(full).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def filing_watch_analysis(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    base = out_dir or run_folder(spark, "filing-analysis")
    write_panel_csv(panel(spark, root, **params), f"{base}/panel")
    return analyse_panel(spark, f"{base}/panel", base)


def filing_watch_screen(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    """Whole screen: ingest (with rejects and audit), then analysis, over the whole input."""
    base = out_dir or run_folder(spark, "filing-screen")
    filing_panel_ingest(spark, root, out_dir=base, **params)
    return analyse_panel(spark, f"{base}/panel", base)


def scored_tables_publish(spark: SparkSession, root: str, **params) -> DataFrame:
    pnl = panel(spark, root, **params)
    with_ratios = sc.financial_ratios(pnl)
    scored_df = sc.watch_score(with_ratios).select(*SCORED_COLUMNS)
    return publish_screen_tables(with_ratios, scored_df, sc.watch_list(scored_df))
