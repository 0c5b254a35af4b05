"""Retail jobs over a folder holding the landed ``invoice_lines`` table.

The typed and clean lines are lazy views over one scan; a whole-job run
writes the clean lines once and reads them back so every summary starts from
the same materialised table instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as fc
from ..operators import retail as rt
from ..operators import returns as rn
from ..sources import sinks
from ..sources.tables import read_table, spread_thin_scan
from ..workspace import run_folder

DEFAULT_SOURCE_NAME = "Online retail invoice lines"
DEFAULT_RUN_TS = "1970-01-01T00:00:00+00:00"


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    raw = rt.require_columns(read_table(spark, root, "invoice_lines"), rt.REQUIRED_COLUMNS, "invoice_lines")
    return spread_thin_scan(raw)


def typed(spark: SparkSession, root: str) -> DataFrame:
    return rt.typed_lines(raw_lines(spark, root))


def clean(spark: SparkSession, root: str) -> DataFrame:
    return rt.clean_lines(typed(spark, root))


def coerce_transactions(spark: SparkSession, root: str) -> DataFrame:
    return rt.coerce_transactions(raw_lines(spark, root))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root).select(*rt.CLEAN_COLUMNS)


def retail_overview(spark: SparkSession, root: str) -> DataFrame:
    return rt.retail_overview(typed(spark, root))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rt.monthly_kpis(clean(spark, root))


def country_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rt.country_kpis(clean(spark, root))


def top_countries(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    return rt.top_countries(clean(spark, root), k)


def country_month_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rt.country_month_kpis(clean(spark, root))


def top_country_monthly(spark: SparkSession, root: str) -> DataFrame:
    return rt.top_country_monthly(clean(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole revenue-bridge job: monthly revenue changes per country by new and dropped products, volume and price."""
    path = f"{out_dir or run_folder(spark, 'revenue-drivers')}/clean_lines"
    sinks.write_parquet(clean(spark, root).select("country", "stock_code", "month", "quantity", "revenue_parts"), path)
    return rt.revenue_change_drivers(spark.read.parquet(path))


def revenue_vs_peak(spark: SparkSession, root: str) -> DataFrame:
    return rt.revenue_vs_peak(rt.monthly_kpis(clean(spark, root)))


def cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    return rt.cancellation_rates(typed(spark, root))


def products_bought_together(
    spark: SparkSession, root: str, min_share: str = "0.01", out_dir: str | None = None
) -> DataFrame:
    """Pairs of products in at least ``min_share`` of all baskets; stores the baskets' contents first."""
    path = f"{out_dir or run_folder(spark, 'baskets')}/contents"
    sinks.write_parquet(rt.basket_contents(raw_lines(spark, root)), path)
    return rt.products_bought_together(spark.read.parquet(path), min_share)


def product_revenue_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return rt.product_revenue_top(clean(spark, root), k)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return rt.customer_rfm(clean(spark, root)).drop("monetary_total")


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return rt.segment_summary(rt.customer_rfm(clean(spark, root)))


def segment_by_country(spark: SparkSession, root: str) -> DataFrame:
    c = clean(spark, root)
    return rt.segment_by_country(c, rt.customer_rfm(c))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return rt.cohort_retention(clean(spark, root))


def demand_elasticity_fit(spark: SparkSession, root: str, min_lines: int = 30) -> DataFrame:
    return rt.demand_elasticity_fit(clean(spark, root), min_lines)


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    return rt.approx_monthly_customers(clean(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rt.approx_order_value_quantiles(clean(spark, root))


def approx_rfm_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return rt.approx_rfm_quartiles(clean(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return rt.approx_top_products(clean(spark, root))


def rfm_kmeans_segments(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Customers in ``k`` clusters; their purchases are written once, as clustering reads them many times."""
    from ..operators.clustering import rfm_kmeans

    path = f"{run_folder(spark, 'rfm-clusters')}/purchases"
    sinks.write_parquet(rt.purchases(clean(spark, root)), path)
    bought = spark.read.parquet(path)
    return rfm_kmeans(rt.with_recency(bought, bought.agg(F.max("last_purchase")).scalar()), k=k, seed=seed)


def net_revenue_after_returns(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole returns job: monthly revenue net of returned units, whenever they came back.

    Returns that match no sale are written to ``unmatched_returns``, per customer and product.
    """
    base = out_dir or run_folder(spark, "returns")
    sinks.write_parquet(rn.stock_movements(rt.parse_once(typed(spark, root))), f"{base}/movements")
    movements = spark.read.parquet(f"{base}/movements")
    sinks.write_parquet(rn.up_to_last_return(movements), f"{base}/returned_products")
    returned_products = spark.read.parquet(f"{base}/returned_products")
    sinks.write_parquet(rn.unmatched_returns(returned_products), f"{base}/unmatched_returns")
    return rn.monthly_net_revenue(rn.returned_sales(returned_products), movements.where("not is_return"))


def repurchase_forecast(spark: SparkSession, root: str, horizon: int = 90, out_dir: str | None = None) -> DataFrame:
    """Which customers buy again within ``horizon`` days: a forecast from earlier lines, beside what happened."""
    path = f"{out_dir or run_folder(spark, 'repurchase')}/purchase_days"
    sinks.write_parquet(fc.purchase_days(clean(spark, root)), path)
    return fc.repurchase_forecast(spark.read.parquet(path), horizon)


# The three ordered lists of the published document.
def _document(
    overview: DataFrame,
    monthly: DataFrame,
    countries: DataFrame,
    segments: DataFrame,
    source_name: str,
    run_ts: str,
) -> DataFrame:
    """Nest the four results into one row; each list is sorted by its own key inside the row.

    The lists are bounded by months, the top-k countries and four segments, so
    gathering each into one array is small whatever the line count.
    """
    month_list = monthly.agg(
        F.array_sort(
            F.collect_list(F.struct("month", "revenue", "orders", "customers", "average_order_value"))
        ).alias("monthly")
    )
    country_list = countries.agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct("position", "country", "revenue", "orders", "customers", "share_of_revenue")
                )
            ),
            lambda s: s.dropFields("position"),
        ).alias("countries")
    )
    seg_list = segments.agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct((-F.col("revenue")).alias("k"), "segment", "customers", "revenue"))
            ),
            lambda s: s.dropFields("k"),
        ).alias("segments")
    )
    ov = overview.select(F.struct(*overview.columns).alias("overview"))
    meta = F.struct(
        F.lit(source_name).alias("source_name"),
        F.lit(run_ts).alias("downloaded_at_utc"),
        F.lit(rt.CLEANING_RULES).alias("cleaning_rules"),
    )
    # Each part is a single aggregate row, placed into the document as a scalar subquery.
    spark = overview.sparkSession
    return spark.range(1).select(
        meta.alias("metadata"),
        ov.scalar().alias("overview"),
        month_list.scalar().alias("monthly"),
        country_list.scalar().alias("countries"),
        seg_list.scalar().alias("segments"),
    )


def retail_document(
    spark: SparkSession,
    root: str,
    source_name: str = DEFAULT_SOURCE_NAME,
    run_ts: str = DEFAULT_RUN_TS,
    k: int = 12,
    out_dir: str | None = None,
) -> DataFrame:
    """All retail results in one row; the typed lines are stored once and read by every part."""
    path = f"{out_dir or run_folder(spark, 'retail-document')}/typed_lines"
    sinks.write_parquet(typed(spark, root), path)
    t = spark.read.parquet(path)
    c = rt.clean_lines(t)
    return _document(
        rt.retail_overview(t),
        rt.monthly_kpis(c),
        rt.top_countries(c, k),
        rt.segment_summary(rt.customer_rfm(c)),
        source_name,
        run_ts,
    )


def output_checks(
    overview: DataFrame, monthly: DataFrame, countries: DataFrame, segments: DataFrame
) -> DataFrame:
    """One row per sanity check with whether it holds, from four small results."""
    o = overview.select(F.struct("raw_rows", "clean_rows", "revenue", "orders", "customers")).scalar()
    row = overview.sparkSession.range(1).select(
        o["raw_rows"].alias("raw_rows"),
        o["clean_rows"].alias("clean_rows"),
        o["revenue"].alias("revenue"),
        o["orders"].alias("orders"),
        o["customers"].alias("customers"),
        monthly.agg(F.count(F.lit(1))).scalar().alias("months"),
        countries.agg(F.count(F.lit(1))).scalar().alias("n_countries"),
        countries.agg(F.sum("revenue")).scalar().alias("country_revenue"),
        segments.agg(F.count(F.lit(1))).scalar().alias("n_segments"),
    )
    def check(name: str, cond):
        return F.struct(F.lit(name).alias("check_name"), cond.alias("passed"))

    checks = F.array(
        check("raw_gt_clean", F.col("raw_rows") > F.col("clean_rows")),
        check("clean_positive", F.col("clean_rows") > 0),
        check("totals_positive", (F.col("revenue") > 0) & (F.col("orders") > 0) & (F.col("customers") > 0)),
        check("months_at_least_6", F.col("months") >= 6),
        check("countries_at_least_3", F.col("n_countries") >= 3),
        check("segments_at_least_3", F.col("n_segments") >= 3),
        check(
            "countries_within_total",
            F.coalesce(F.col("country_revenue"), F.lit(0.0)) <= F.col("revenue") + F.lit(0.1),
        ),
    )
    return row.select(F.inline(checks)).select(
        "check_name", F.coalesce(F.col("passed"), F.lit(False)).alias("passed")
    )


def retail_output_checks(spark: SparkSession, root: str, k: int = 12, out_dir: str | None = None) -> DataFrame:
    path = f"{out_dir or run_folder(spark, 'retail-checks')}/typed_lines"
    sinks.write_parquet(typed(spark, root), path)
    t = spark.read.parquet(path)
    c = rt.clean_lines(t)
    return output_checks(
        rt.retail_overview(t), rt.monthly_kpis(c), rt.top_countries(c, k), rt.segment_summary(rt.customer_rfm(c))
    )


def retail_operations_summary(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    source_name: str = DEFAULT_SOURCE_NAME,
    run_ts: str = DEFAULT_RUN_TS,
    k: int = 12,
) -> DataFrame:
    """Whole retail job: validate columns, clean once, publish tables and the JSON document.

    Fails before any job when a required column is missing. The clean lines
    are written once as Parquet and every summary reads them back.
    """
    base = out_dir or run_folder(spark, "retail")
    t = typed(spark, root)  # raises on missing columns before any Spark job
    sinks.write_parquet(rt.clean_lines(t), f"{base}/clean_lines")
    c = spark.read.parquet(f"{base}/clean_lines")
    overview = rt.retail_overview(t)
    monthly = rt.monthly_kpis(c)
    countries = rt.top_countries(c, k)
    rfm_path = f"{base}/customer_rfm"
    sinks.write_parquet(rt.customer_rfm(c), rfm_path)
    segments = rt.segment_summary(spark.read.parquet(rfm_path))
    sinks.write_csv(monthly, f"{base}/monthly")
    sinks.write_csv(countries, f"{base}/countries")
    sinks.write_csv(segments, f"{base}/segments")
    doc = _document(overview, monthly, countries, segments, source_name, run_ts)
    sinks.write_json(doc, f"{base}/document")
    return spark.read.schema(doc.schema).json(f"{base}/document")
