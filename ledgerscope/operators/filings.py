"""Filing ingest: nested company-facts documents to a complete company-year panel.

Plan shape: the documents are flattened with narrow generators, filtered to
eligible annual USD facts before any shuffle, then each company-year is
resolved with one partial-aggregating hash aggregate. Only one small
aggregate over ``(cik, fetched_at)`` decides which document is current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import parse_exact_date

DEFAULT_YEARS: tuple[int, ...] = (2021, 2022, 2023, 2024)

# Public address of a company-facts document; {cik} is the 10-digit id.
DEFAULT_URL_TEMPLATE = "https://data.sec.gov/api/xbrl/companyfacts/CIK{cik}.json"

# Panel metrics and the us-gaap tags that may report each, in order of preference.
METRIC_TAGS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("assets_usd", ("Assets",)),
    ("liabilities_usd", ("Liabilities",)),
    ("current_assets_usd", ("AssetsCurrent",)),
    ("current_liabilities_usd", ("LiabilitiesCurrent",)),
    ("operating_cashflow_usd", ("NetCashProvidedByUsedInOperatingActivities",)),
    ("revenue_usd", ("RevenueFromContractWithCustomerExcludingAssessedTax", "Revenues", "SalesRevenueNet")),
    ("net_income_usd", ("NetIncomeLoss", "ProfitLoss")),
    ("equity_usd", ("StockholdersEquity", "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest")),
)

METRICS: tuple[str, ...] = tuple(m for m, _ in METRIC_TAGS)

REASON_UNREADABLE = "no readable document"
REASON_INCOMPLETE = "incomplete metrics"


def metric_map(spark: SparkSession, metric_tags=METRIC_TAGS) -> DataFrame:
    """``(metric, tag, priority)`` rows; priority 0 is the preferred tag."""
    rows = [(m, tag, i) for m, tags in metric_tags for i, tag in enumerate(tags)]
    return spark.createDataFrame(rows, "metric string, tag string, priority int")


def document_status(documents: DataFrame) -> DataFrame:
    """One row per cik describing its current (latest-fetched) document.

    Columns: cik, fetched_at (of the current document), entity_name, readable.
    Copies of a document share ``(cik, fetched_at)``, so any of them may win the
    tie. A partial aggregate, so a company with many re-fetches stays cheap.
    """
    # ``facts.taxonomy`` is NULL exactly when the list is NULL, and it lets the
    # scan read one small leaf of the nested facts instead of all of them.
    readable = F.col("facts.taxonomy").isNotNull()
    latest = F.max_by(F.struct(F.col("entity_name"), readable.alias("readable")), F.col("fetched_at"))
    return (
        documents.select("cik", "fetched_at", "entity_name", "facts")
        .groupBy("cik")
        .agg(F.max("fetched_at").alias("fetched_at"), latest.alias("cur"))
        .select("cik", "fetched_at", "cur.entity_name", "cur.readable")
    )


def eligible_observations(
    documents: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Annual USD us-gaap observations of the requested fiscal years, from every document.

    Matching is exact: an amended ``10-K/A``, a quarterly ``10-Q`` or a non-``FY``
    period is ignored, as is a NULL value. The taxonomy, unit and tag filters run
    before the observation lists are exploded. ``pos`` is the observation's
    0-based position in its list, which breaks full ties later.
    """
    year_texts = [str(int(y)) for y in years]
    entries = documents.select("cik", "fetched_at", F.explode("facts").alias("e")).where(
        (F.col("e.taxonomy") == "us-gaap") & (F.col("e.unit") == "USD")
    )
    if tags is not None:
        entries = entries.where(F.col("e.tag").isin(list(tags)))
    obs = entries.select(
        "cik",
        "fetched_at",
        F.col("e.tag").alias("tag"),
        F.posexplode("e.observations").alias("pos", "o"),
    )
    return obs.where(
        (F.col("o.form") == "10-K")
        & (F.col("o.fp") == "FY")
        & F.col("o.fy").isin(year_texts)
        & F.col("o.val").isNotNull()
    ).select(
        "cik",
        "fetched_at",
        "tag",
        F.col("pos").cast("int").alias("pos"),
        F.col("o.fy").cast("int").alias("fy"),
        F.col("o.val").alias("val"),
        F.col("o.filed").alias("filed"),
        F.col("o.end").alias("end"),
    )


def current_only(observations: DataFrame, status: DataFrame) -> DataFrame:
    """Keep observations of each company's current document (semi join on cik, fetched_at)."""
    return observations.join(status.select("cik", "fetched_at"), ["cik", "fetched_at"], "left_semi")


def annual_facts(documents: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Eligible annual observations of current documents, all tags, copies counted once."""
    status = document_status(documents)
    current = current_only(eligible_observations(documents, years), status)
    return current.dropDuplicates(["cik", "tag", "pos"]).select(
        "cik", "tag", "pos", "fy", "val", "filed", "end"
    )


def reported_figures(documents: DataFrame, metric_tags=METRIC_TAGS) -> DataFrame:
    """Every dated annual figure of current documents under the metrics' tags, amendments included.

    Amended filings and comparatives of later years count, whatever fiscal year
    they were filed for.
    """
    tags = [t for _, group in metric_tags for t in group]
    entries = documents.select("cik", "fetched_at", F.explode("facts").alias("e")).where(
        (F.col("e.taxonomy") == "us-gaap") & (F.col("e.unit") == "USD") & F.col("e.tag").isin(tags)
    )
    observed = (
        entries.select("cik", "fetched_at", F.col("e.tag").alias("tag"), F.explode("e.observations").alias("o"))
        .where((F.col("o.fp") == "FY") & F.col("o.form").isin("10-K", "10-K/A"))
        .select(
            "cik",
            "fetched_at",
            "tag",
            F.col("o.form").alias("form"),
            F.col("o.end").alias("period_end"),
            F.col("o.filed").alias("filed"),
            F.col("o.val").cast("double").alias("val"),
        )
        .dropna()
    )
    return current_only(observed, document_status(documents))


def restated_facts(documents: DataFrame, metric_tags=METRIC_TAGS) -> DataFrame:
    """Annual figures of current documents whose latest filing reports another value than the first.

    Of several values filed on one date the greatest stands.
    """
    figures = (
        reported_figures(documents, metric_tags)
        .groupBy("cik", "tag", "period_end")
        .agg(
            F.min(F.struct("filed", (-F.col("val")).alias("negative"))).alias("first"),
            F.max(F.struct("filed", "val")).alias("latest"),
        )
        .select(
            "cik",
            "tag",
            "period_end",
            F.col("first.filed").alias("first_filed"),
            (-F.col("first.negative")).alias("first_val"),
            F.col("latest.filed").alias("latest_filed"),
            F.col("latest.val").alias("latest_val"),
        )
    )
    first, latest = F.col("first_val"), F.col("latest_val")
    return figures.where(first != latest).withColumn(
        "relative_change", F.when(first != 0, (latest - first) / F.abs(first))
    )


def _preference(priority: Column) -> Column:
    """Orderable struct: lowest tag priority, then latest filed, then latest end, then first position.

    ``max`` of this struct picks the winning observation; tag and value ride along.
    """
    return F.struct(
        (-priority).alias("neg_priority"),
        F.coalesce(F.col("filed"), F.lit("")).alias("filed_key"),
        F.coalesce(F.col("end"), F.lit("")).alias("end_key"),
        (-F.col("pos")).alias("neg_pos"),
        F.col("tag"),
        F.col("val"),
    )


def _tagged_current_facts(documents: DataFrame, years, metric_tags) -> DataFrame:
    spark = documents.sparkSession
    mm = metric_map(spark, metric_tags)
    all_tags = [t for _, tags in metric_tags for t in tags]
    status = document_status(documents)
    current = current_only(eligible_observations(documents, years, all_tags), status)
    # The tag map is a fixed handful of rows, so broadcasting it is bounded.
    return current.join(F.broadcast(mm), "tag")


def winning_facts(
    documents: DataFrame, years: Sequence[int] = DEFAULT_YEARS, metric_tags=METRIC_TAGS
) -> DataFrame:
    """The observation behind each value of :func:`resolve_facts`, with its ``period_end`` (empty if it has none)."""
    tagged = _tagged_current_facts(documents, years, metric_tags)
    best = tagged.groupBy("cik", F.col("fy").alias("fiscal_year"), "metric").agg(
        F.max(_preference(F.col("priority"))).alias("w")
    )
    return best.select(
        "cik", "fiscal_year", "metric", F.col("w.tag").alias("tag"), F.col("w.val").alias("val"), F.col("w.end_key").alias("period_end")
    )


def resolve_facts(
    documents: DataFrame, years: Sequence[int] = DEFAULT_YEARS, metric_tags=METRIC_TAGS
) -> DataFrame:
    """One value per company, fiscal year and metric: preferred tag, then latest filing."""
    return winning_facts(documents, years, metric_tags).drop("period_end")


def restated_panel(
    panel: DataFrame, documents: DataFrame, years: Sequence[int] = DEFAULT_YEARS, metric_tags=METRIC_TAGS
) -> DataFrame:
    """The panel with every metric as last reported for the same tag and period, and how many of them differ."""
    latest = reported_figures(documents, metric_tags).groupBy("cik", "tag", "period_end").agg(
        F.max(F.struct("filed", "val"))["val"].alias("latest")
    )
    metrics = [m for m, _ in metric_tags]
    now = winning_facts(documents, years, metric_tags).join(latest, ["cik", "tag", "period_end"], "left")
    restated = now.groupBy("cik", "fiscal_year").agg(
        F.count_if(F.col("latest") != F.col("val")).cast("int").alias("restated_metrics"),
        *[F.max(F.when(F.col("metric") == m, F.coalesce("latest", "val"))).cast("double").alias(m) for m in metrics],
    )
    return panel.drop(*metrics).join(restated, ["cik", "fiscal_year"])


def _belongs(period_end: Column, year: Column, last_month: Column) -> Column:
    """Whether a period ends in the last month of a fiscal year."""
    day = parse_exact_date(period_end)
    return F.coalesce((F.year(day) == year) & (F.month(day) == last_month), F.lit(False))


def metric_sources(
    filers: DataFrame, documents: DataFrame, years: Sequence[int] = DEFAULT_YEARS, metric_tags=METRIC_TAGS
) -> DataFrame:
    """Every metric of every requested year of readable filers: its value, what is wrong with it, and a substitute.

    ``problem`` is null for a value of the right period, ``missing`` without a value and
    ``other period`` if the value's period is another year's. ``found`` is the best figure
    reported for the right period: preferred tag, then latest filing, greatest value and
    original form. ``complete`` tells whether every problem of the company-year has one.
    """
    readable = document_status(documents).where("readable").select("cik")
    companies = filers.select("cik", "ticker", F.col("fiscal_year_end_month").alias("last_month")).join(readable, "cik")
    wanted = companies.select(
        "*", F.explode(F.array(*map(F.lit, years))).alias("fiscal_year")
    ).select("*", F.explode(F.array(*[F.lit(m) for m, _ in metric_tags])).alias("metric"))
    figures = reported_figures(documents, metric_tags).join(F.broadcast(metric_map(documents.sparkSession, metric_tags)), "tag")
    dated = figures.join(companies.select("cik", "last_month"), "cik").withColumn("fiscal_year", F.year(parse_exact_date(F.col("period_end"))))
    found = (
        dated.where(_belongs(F.col("period_end"), F.col("fiscal_year"), F.col("last_month")))
        .groupBy("cik", "fiscal_year", "metric")
        .agg(F.max(F.struct((-F.col("priority")).alias("rank"), "filed", "val", (F.col("form") == "10-K").alias("original"), "tag", "form")).alias("found"))
    )
    key = ["cik", "fiscal_year", "metric"]
    own = winning_facts(documents, years, metric_tags).select(*key, "val", "period_end")
    right = _belongs(F.col("period_end"), F.col("fiscal_year"), F.col("last_month"))
    sources = wanted.join(own, key, "left").join(found, key, "left").withColumn(
        "problem", F.when(F.col("val").isNull(), "missing").when(~right, "other period")
    )
    solved = F.col("problem").isNull() | F.col("found").isNotNull()
    return sources.withColumn("complete", F.bool_and(solved).over(Window.partitionBy("cik", "fiscal_year")))


def panel_gaps(sources: DataFrame) -> DataFrame:
    """One row per metric with a problem, and the figure that would solve it."""
    found = [F.col("found")[c].alias(c) for c in ("tag", "form", "filed", "val")]
    gaps = sources.where(F.col("problem").isNotNull())
    return gaps.select("ticker", "cik", "fiscal_year", "metric", "problem", *found, F.col("complete").alias("completes_year"))


def completed_years(sources: DataFrame, metric_tags=METRIC_TAGS) -> DataFrame:
    """All metrics of the company-years whose problems are all solved."""
    value = F.when(F.col("problem").isNull(), F.col("val")).otherwise(F.col("found.val"))
    return (
        sources.where("complete")
        .groupBy("ticker", "cik", "fiscal_year")
        .agg(F.count("problem").alias("filled_metrics"), *[F.max(F.when(F.col("metric") == m, value)).alias(m) for m, _ in metric_tags])
        .where("filled_metrics > 0")
    )


def resolved_wide(
    documents: DataFrame, years: Sequence[int] = DEFAULT_YEARS, metric_tags=METRIC_TAGS
) -> DataFrame:
    """Resolved metrics pivoted to one row per (cik, fiscal_year), in a single aggregate.

    Each metric column is the winner of its own conditional ``max``, so choosing
    and pivoting share one shuffle keyed by company-year.
    """
    tagged = _tagged_current_facts(documents, years, metric_tags)
    pref = _preference(F.col("priority"))
    aggs = [F.max(F.when(F.col("metric") == m, pref)).alias(m) for m, _ in metric_tags]
    wide = tagged.groupBy("cik", F.col("fy").alias("fiscal_year")).agg(*aggs)
    return wide.select("cik", "fiscal_year", *[F.col(f"{m}.val").alias(m) for m, _ in metric_tags])


def facts_to_panel(
    filers: DataFrame,
    documents: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    url_template: str = DEFAULT_URL_TEMPLATE,
    run_ts: str = "",
    metric_tags=METRIC_TAGS,
) -> DataFrame:
    """Complete company-years of requested filers, with provenance columns.

    A company-year is kept only when every metric resolved; nothing is imputed.
    The filed entity name is preferred to the listed name.
    """
    metrics = [m for m, _ in metric_tags]
    wide = resolved_wide(documents, years, metric_tags)
    complete = wide.where(_all_not_null(metrics))
    status = document_status(documents).where(F.col("readable"))
    panel = (
        complete.join(filers.select("cik", "ticker", "company_name", "industry"), "cik")
        .join(status.select("cik", "entity_name"), "cik")
        .select(
            "ticker",
            F.coalesce("entity_name", "company_name").alias("company_name"),
            "industry",
            F.col("fiscal_year").cast("int").alias("fiscal_year"),
            "cik",
            F.replace(F.lit(url_template), F.lit("{cik}"), F.col("cik")).alias("source_url"),
            F.lit(run_ts).cast("string").alias("downloaded_at_utc"),
            *[F.col(m).cast("double").alias(m) for m in metrics],
        )
    )
    return panel


def _all_not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_companies(filers: DataFrame, documents: DataFrame) -> DataFrame:
    """Requested filers with no document at all, or whose current document is unreadable."""
    readable = document_status(documents).where(F.col("readable")).select("cik")
    return filers.join(readable, "cik", "left_anti").select("cik", "ticker", "company_name")


def ingest_rejects(
    filers: DataFrame,
    documents: DataFrame,
    panel: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Unreadable filers (one row, no year) plus every incomplete requested year of the others."""
    unreadable = missing_companies(filers, documents).join(filers.select("cik", "ticker"), ["cik", "ticker"])
    unreadable_rows = unreadable.select(
        "ticker", "cik", F.lit(None).cast("int").alias("fiscal_year"), F.lit(REASON_UNREADABLE).alias("reason")
    )
    readable = filers.join(unreadable.select("cik"), "cik", "left_anti")
    year_array = F.array(*[F.lit(int(y)) for y in years])
    spine = readable.select("ticker", "cik", F.explode(year_array).alias("fiscal_year"))
    incomplete = spine.join(panel.select("ticker", "fiscal_year"), ["ticker", "fiscal_year"], "left_anti")
    incomplete_rows = incomplete.select(
        "ticker", "cik", F.col("fiscal_year").cast("int"), F.lit(REASON_INCOMPLETE).alias("reason")
    )
    return unreadable_rows.unionByName(incomplete_rows)


def ingest_audit(
    filers: DataFrame,
    documents: DataFrame,
    panel: DataFrame,
    rejects: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """One-row ingest counts. Evaluating it fails the job when the panel is empty.

    The failure is a ``raise_error`` inside the plan, so it fires on the
    executors when the row is computed, with no extra job on the driver.
    """
    kinds = (
        filers.select(F.lit("requested").alias("k"))
        .unionByName(missing_companies(filers, documents).select(F.lit("unreadable").alias("k")))
        .unionByName(panel.select(F.lit("complete").alias("k")))
        .unionByName(rejects.select(F.lit("rejected").alias("k")))
    )
    row = kinds.agg(
        F.count_if(F.col("k") == "requested").alias("requested_companies"),
        F.count_if(F.col("k") == "unreadable").alias("unreadable"),
        F.count_if(F.col("k") == "complete").alias("complete_rows"),
        F.count_if(F.col("k") == "rejected").alias("rejected_rows"),
    )
    guarded = F.when(
        F.col("complete_rows") == 0,
        F.raise_error(F.lit("ingest produced no complete company-year; the panel is empty")),
    )
    return row.select(
        F.col("requested_companies").cast("bigint"),
        (F.col("requested_companies") - F.col("unreadable")).cast("bigint").alias("readable_companies"),
        F.coalesce(guarded.cast("bigint"), F.col("complete_rows")).cast("bigint").alias("complete_rows"),
        F.col("rejected_rows").cast("bigint"),
        F.lit(len(tuple(years))).cast("int").alias("requested_years"),
    )


def document_upsert_state(documents: DataFrame) -> DataFrame:
    """Current-document summary per cik: entity name, fetch time, entry and observation counts."""
    latest = (
        documents.select(
            "cik",
            "entity_name",
            "fetched_at",
            F.size("facts").alias("fact_entries"),
            F.aggregate(
                F.col("facts"), F.lit(0).cast("bigint"), lambda acc, e: acc + _list_size(e["observations"])
            ).alias("observations"),
        )
        .groupBy("cik")
        .agg(F.max_by(F.struct("entity_name", "fetched_at", "fact_entries", "observations"), "fetched_at").alias("d"))
    )
    return latest.select(
        "cik",
        F.col("d.entity_name").alias("entity_name"),
        F.col("d.fetched_at").alias("fetched_at"),
        F.when(F.col("d.fact_entries") >= 0, F.col("d.fact_entries")).cast("int").alias("fact_entries"),
        F.col("d.observations").cast("bigint").alias("observations"),
    )


def _list_size(arr: Column) -> Column:
    """Element count of a list, 0 for a NULL list."""
    n = F.size(arr)
    return F.coalesce(F.when(n >= 0, n), F.lit(0)).cast("bigint")
