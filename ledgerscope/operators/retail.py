"""Retail invoice analytics: raw lines to clean sales, KPIs and RFM segments.

Money is summed as exact decimals parsed straight from the landed text, so
totals do not depend on how Spark partitions the lines; only lines of absurd
size are summed as doubles beside them. Results are rounded half to even at the end. Every aggregate is partial (map-side), so a
wholesale customer or a dominant country never lands whole in one task.
Table-wide scalars (latest date, totals, customer count) are scalar
subqueries, computed once and inlined, never collected by hand.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    money_round,
    parse_decimal_text,
    parse_exact_timestamp_ntz,
    parse_whole_number,
    round_half_even,
    trim_blanks,
)
from ..sources.tables import require_columns
from .ranking import ordinal_rank, quartile_from_rank, top_k

REQUIRED_COLUMNS = ("InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")

# Numbers as landed, with room for the digits of a double written as text.
LANDED_EXACT = "decimal(38,16)"
# Quantities and prices whose product is exact, and the type of that product.
QUANTITY_EXACT = "decimal(20,7)"
PRICE_EXACT = "decimal(20,9)"
REVENUE_EXACT = "decimal(38,13)"
# From here on numbers and revenues are summed as doubles, so that decimal sums never overflow.
LARGE_NUMBER, LARGE_REVENUE = 1e14, 1e15

CLEANING_RULES = (
    "Dropped lines whose trimmed invoice number starts with 'C' (cancellations), lines missing an invoice "
    "date, quantity, unit price or customer id, and lines with quantity or unit price at or below zero. "
    "Repeated lines are kept; cancellations do not offset their original sale."
)

# RFM segments, first match wins.
HIGH_VALUE = "High-value active"
AT_RISK = "At-risk"
REPEAT = "Repeat purchaser"
DEVELOPING = "Developing"

# Reasons for a quarantined line, in the order the rules are checked.
INVALID_REASONS = (
    "cancellation",
    "missing date",
    "missing quantity",
    "missing price",
    "missing customer",
    "non-positive quantity",
    "non-positive price",
)


def _exact_number(text: Column) -> Column:
    """Decimal from number text, null for numbers too large to be summed as decimals."""
    return F.when(F.abs(parse_decimal_text(text)) < LARGE_NUMBER, parse_decimal_text(text, LANDED_EXACT))


def line_revenue(units: str = "quantity") -> Column:
    """``units`` times price of a typed line, in two parts that are summed apart.

    ``exact`` holds revenue below :data:`LARGE_REVENUE`, and ``large`` is a double that
    holds revenue from there on; the other part is zero. So sums of usual lines are exact,
    and no number is too large to be counted.
    """
    quantity, price = F.col(f"{units}_exact").try_cast(QUANTITY_EXACT), F.col("unit_price_exact").try_cast(PRICE_EXACT)
    usual = (quantity == F.col(f"{units}_exact")) & (price == F.col("unit_price_exact"))
    revenue = F.col(units) * F.col("unit_price")
    exact = F.when(usual, quantity * price).otherwise(revenue.try_cast(REVENUE_EXACT))
    small = F.abs(revenue) < LARGE_REVENUE
    return F.struct(
        F.when(small, exact).otherwise(F.lit(0).cast(REVENUE_EXACT)).alias("exact"),
        F.when(small, F.lit(0.0)).otherwise(revenue).alias("large"),
    )


def revenue_sum(parts: str = "revenue_parts") -> Column:
    """Sum of :func:`line_revenue` values or of such sums; sums compare by size."""
    exact, large = F.sum(F.col(parts)["exact"]), F.sum(F.col(parts)["large"])
    return F.struct((exact.cast("double") + large).alias("total"), exact.alias("exact"), large.alias("large"))


def money(total: str) -> Column:
    """A :func:`revenue_sum` in whole cents; large sums have no cents to round."""
    return F.when(F.col(total)["large"] == 0, money_round(F.col(total)["exact"])).otherwise(F.col(total)["total"])


def typed_lines(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed invoice lines with exact money columns and the validity flag.

    Public columns are those of :func:`coerce_transactions`; ``quantity_exact``
    and ``unit_price_exact`` keep the landed numbers as exact decimals. With
    ``keep_raw`` the landed text fields ride along as ``raw_<name>`` (for
    quarantining invalid lines as they arrived).
    """
    require_columns(raw, REQUIRED_COLUMNS, "invoice lines")
    passthrough = [F.col(c).alias(f"raw_{c}") for c in raw.columns] if keep_raw else []
    invoice_no = F.coalesce(trim_blanks(F.col("InvoiceNo")), F.lit("nan"))
    stock = F.col("StockCode") if "StockCode" in raw.columns else F.lit(None).cast("string")
    typed = raw.select(
        invoice_no.alias("invoice_no"),
        stock.alias("stock_code"),
        parse_decimal_text(F.col("Quantity")).alias("quantity"),
        _exact_number(F.col("Quantity")).alias("quantity_exact"),
        parse_exact_timestamp_ntz(F.col("InvoiceDate")).alias("invoice_ts"),
        parse_decimal_text(F.col("UnitPrice")).alias("unit_price"),
        _exact_number(F.col("UnitPrice")).alias("unit_price_exact"),
        parse_whole_number(F.col("CustomerID")).alias("customer_id"),
        F.col("Country").alias("country"),
        *([F.col("ingested_at")] if "ingested_at" in raw.columns else []),
        *passthrough,
    )
    return typed.withColumn("invalid_reason", invalid_reason()).withColumn("is_valid", F.col("invalid_reason").isNull())


def invalid_reason() -> Column:
    """The first failed validity rule of a typed line, NULL for a valid sale."""
    return (
        F.when(F.col("invoice_no").startswith("C"), F.lit(INVALID_REASONS[0]))
        .when(F.col("invoice_ts").isNull(), F.lit(INVALID_REASONS[1]))
        .when(F.col("quantity").isNull(), F.lit(INVALID_REASONS[2]))
        .when(F.col("unit_price").isNull(), F.lit(INVALID_REASONS[3]))
        .when(F.col("customer_id").isNull(), F.lit(INVALID_REASONS[4]))
        .when(F.col("quantity") <= 0, F.lit(INVALID_REASONS[5]))
        .when(F.col("unit_price") <= 0, F.lit(INVALID_REASONS[6]))
    )


COERCED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "is_valid",
)

CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "revenue",
    "month",
)


def coerce_transactions(raw: DataFrame) -> DataFrame:
    """One typed row per raw line, repeats kept, with ``is_valid``."""
    return typed_lines(raw).select(*COERCED_COLUMNS)


def parse_once(df: DataFrame) -> DataFrame:
    """Materialise computed columns before filtering on them.

    Catalyst pushes a filter below the projection that computes its inputs by
    substituting the expressions, so every text parser would run once in the
    filter and again in the projection. Passing the row through a one-element
    generator keeps the parsed values as plain columns for the filter.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def clean_lines(typed: DataFrame) -> DataFrame:
    """Valid sale lines with line revenue (double and exact) and the calendar month."""
    return parse_once(typed).where(F.col("is_valid")).withColumns(
        {
            "revenue": F.col("quantity") * F.col("unit_price"),
            "revenue_parts": line_revenue(),
            "month": F.format_string("%04d-%02d", F.year("invoice_ts"), F.month("invoice_ts")),
        }
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    return clean_lines(typed_lines(raw)).select(*CLEAN_COLUMNS)


def retail_overview(typed: DataFrame) -> DataFrame:
    """Raw, clean and excluded counts, clean date range, distinct customers and orders, revenue."""
    valid = F.col("is_valid")
    agg = typed.withColumn("revenue_parts", F.when(valid, line_revenue())).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("clean_rows"),
        F.min(F.when(valid, F.to_date("invoice_ts"))).alias("date_start"),
        F.max(F.when(valid, F.to_date("invoice_ts"))).alias("date_end"),
        F.count_distinct(F.when(valid, F.col("customer_id"))).alias("customers"),
        F.count_distinct(F.when(valid, F.col("invoice_no"))).alias("orders"),
        revenue_sum("revenue_parts").alias("revenue"),
    )
    return agg.select(
        F.col("raw_rows").cast("bigint"),
        F.col("clean_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("bigint").alias("excluded_rows"),
        "date_start",
        "date_end",
        F.col("customers").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.coalesce(money("revenue"), F.lit(0.0)).alias("revenue"),
    )


def _kpi_aggs() -> list[Column]:
    return [
        revenue_sum().alias("revenue_total"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    ]


def monthly_kpis(clean: DataFrame) -> DataFrame:
    """Per month: revenue, distinct orders and customers, average order value."""
    g = clean.groupBy("month").agg(*_kpi_aggs())
    return g.select(
        "month",
        money("revenue_total").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        round_half_even(F.col("revenue_total.total") / F.col("orders"), 2).alias("average_order_value"),
    )


def country_kpis_exact(clean: DataFrame) -> DataFrame:
    """Per non-null country: exact revenue, orders, customers and unrounded share of all clean revenue.

    The total includes lines without a country, so it is taken over all groups
    before the NULL group is dropped. The share window spans one row per
    country, not per line.
    """
    g = clean.groupBy("country").agg(*_kpi_aggs())
    everything = Window.partitionBy()
    total = F.sum("revenue_total.exact").over(everything).cast("double") + F.sum("revenue_total.large").over(everything)
    with_share = g.withColumn("share", F.col("revenue_total.total") / total)
    return with_share.where(F.col("country").isNotNull())


def _country_columns(df: DataFrame) -> list[Column]:
    return [
        "country",
        money("revenue_total").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        round_half_even(F.col("share"), 6).alias("share_of_revenue"),
    ]


def country_kpis(clean: DataFrame) -> DataFrame:
    ex = country_kpis_exact(clean)
    return ex.select(*_country_columns(ex))


def top_countries(clean: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` countries with most clean revenue; shares stay relative to all revenue."""
    ex = country_kpis_exact(clean)
    ranked = top_k(ex, [F.col("revenue_total").desc(), F.col("country").asc()], k, "position")
    return ranked.select("position", *_country_columns(ranked))


def country_month_kpis(clean: DataFrame) -> DataFrame:
    g = clean.where(F.col("country").isNotNull()).groupBy("country", "month").agg(*_kpi_aggs())
    return g.select(
        "country",
        "month",
        money("revenue_total").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
    )


def revenue_vs_peak(monthly: DataFrame) -> DataFrame:
    """Each month's revenue over the best month's (divisor at least 1); one window row per month."""
    peak = F.greatest(F.max("revenue").over(Window.partitionBy()), F.lit(1.0))
    return monthly.select("month", "revenue", (F.col("revenue") / peak).alias("ratio_to_peak"))


def revenue_change_drivers(clean: DataFrame) -> DataFrame:
    """Each country's revenue against the calendar month before, split by what changed.

    Products sold in one of the two months only are new or dropped. For the others, more
    or fewer units count at the earlier price and the price change at the later units.
    Every month of a product is dealt to itself and to the month that follows.
    """
    month = _month_index(F.col("month"))
    sold = clean.groupBy("country", "stock_code", month.alias("m")).agg(
        F.sum("quantity").alias("q"), revenue_sum()["total"].alias("r")
    )
    first, last = (clean.agg(f(month)).scalar() for f in (F.min, F.max))
    q, r, none = F.col("q"), F.col("r"), F.lit(0.0)

    def dealt(to: Column, *sums: Column) -> Column:
        return F.struct(to.alias("m"), *[c.alias(name) for c, name in zip(sums, ("q0", "r0", "q1", "r1"))])

    both = F.array(dealt(F.col("m"), none, none, q, r), dealt(F.col("m") + 1, q, r, none, none))
    products = (
        sold.where(F.col("country").isNotNull())
        .select("country", "stock_code", F.inline(both))
        .where((F.col("m") > first) & (F.col("m") <= last))
        .groupBy("country", "stock_code", "m")
        .agg(*[F.sum(c).alias(c) for c in ("q0", "r0", "q1", "r1")])
    )
    q0, r0, q1, r1 = map(F.col, ("q0", "r0", "q1", "r1"))
    kept = (q0 > 0) & (q1 > 0)
    effects = {
        "revenue": r1,
        "revenue_change": r1 - r0,
        "new_products": F.when(q0 == 0, r1).otherwise(0.0),
        "dropped_products": F.when(q1 == 0, -r0).otherwise(0.0),
        "volume_effect": F.when(kept, (q1 - q0) * r0 / q0).otherwise(0.0),
        "price_effect": F.when(kept, r1 - q1 * r0 / q0).otherwise(0.0),
    }
    name = F.format_string("%04d-%02d", F.floor((F.col("m") - 1) / 12), (F.col("m") - 1) % 12 + 1).alias("month")
    return products.groupBy("country", "m").agg(*[F.sum(e).alias(c) for c, e in effects.items()]).select("country", name, *effects)


def cancellation_rates(typed: DataFrame) -> DataFrame:
    """Per non-null country over all raw lines: lines, cancellations and their share."""
    g = typed.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("invoice_no").startswith("C")).alias("cancelled_lines"),
    )
    return g.select(
        "country",
        F.col("lines").cast("bigint"),
        F.col("cancelled_lines").cast("bigint"),
        round_half_even(F.col("cancelled_lines") / F.col("lines"), 6).alias("cancelled_share"),
    )


def product_revenue_top(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with most clean revenue, with units and distinct orders."""
    large_units = F.when(F.col("quantity_exact").isNull(), F.col("quantity")).otherwise(F.lit(0.0))
    g = clean.groupBy("stock_code").agg(
        revenue_sum().alias("revenue_total"),
        (F.coalesce(F.sum("quantity_exact").cast("double"), F.lit(0.0)) + F.sum(large_units)).alias("units"),
        F.count_distinct("invoice_no").alias("orders"),
    )
    ranked = top_k(g, [F.col("revenue_total").desc(), F.col("stock_code").asc()], k, "position")
    return ranked.select(
        "position",
        "stock_code",
        money("revenue_total").alias("revenue"),
        "units",
        F.col("orders").cast("bigint"),
    )


def basket_contents(raw: DataFrame) -> DataFrame:
    """The distinct stock codes of each invoice's clean lines; lines without an invoice number have no basket."""
    numbered = raw.where(F.col("InvoiceNo").isNotNull())
    return clean_lines(typed_lines(numbered)).select("invoice_no", "stock_code").distinct()


def products_bought_together(lines: DataFrame, min_share: str = "0.01") -> DataFrame:
    """Pairs of stock codes found together in at least ``min_share`` of all baskets, with their lift.

    ``min_share`` is a decimal number as text, so that the bound is exact. A code
    of such a pair reaches the bound by itself, so only codes that do are paired:
    at most (mean basket size / min_share) codes, however large the input. Lift is
    how many times more often than by chance both are bought together.
    ``lines`` are :func:`basket_contents`; they are read several times, so pass a
    stored table.
    """
    baskets = lines.agg(F.count_distinct("invoice_no")).scalar()

    def reaches_bound(count: Column) -> Column:
        return count.cast("decimal(19,0)") >= baskets.cast("decimal(19,0)") * F.lit(Decimal(min_share))

    codes = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets")).where(reaches_bound(F.col("baskets")))
    frequent = lines.join(codes.select("stock_code"), "stock_code", "left_semi")
    contents = frequent.groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
    pairs = (
        contents.select("codes", F.posexplode("codes").alias("pos", "stock_code_a"))
        .select("stock_code_a", F.explode(F.expr("slice(codes, pos + 2, size(codes))")).alias("stock_code_b"))
        .groupBy("stock_code_a", "stock_code_b")
        .agg(F.count(F.lit(1)).alias("baskets_both"))
        .where(reaches_bound(F.col("baskets_both")))
    )
    a = codes.select(F.col("stock_code").alias("stock_code_a"), F.col("baskets").alias("baskets_a"))
    b = codes.select(F.col("stock_code").alias("stock_code_b"), F.col("baskets").alias("baskets_b"))
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(a, "stock_code_a")
        .join(b, "stock_code_b")
        .select(
            "stock_code_a",
            "stock_code_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            (F.col("baskets_both").cast("double") * baskets / expected).alias("lift"),
        )
    )


def purchases(clean: DataFrame) -> DataFrame:
    """Per customer: last purchase, distinct invoices and revenue."""
    return clean.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice_no").cast("bigint").alias("frequency"),
        revenue_sum().alias("monetary_total"),
    )


def _recency(latest: Column) -> Column:
    """Days from the last purchase to the day after the ``latest`` purchase overall, so at least 1."""
    return F.datediff(F.date_add(F.to_date(latest), 1), F.to_date("last_purchase")).cast("int")


def customer_measures(clean: DataFrame) -> DataFrame:
    """Per customer: last purchase, recency days, distinct invoices and revenue."""
    return with_recency(purchases(clean), clean.agg(F.max("invoice_ts")).scalar())


def with_recency(bought: DataFrame, latest: Column) -> DataFrame:
    """:func:`purchases` with the recency days up to the ``latest`` purchase overall."""
    return bought.select("customer_id", "last_purchase", _recency(latest).alias("recency_days"), "frequency", "monetary_total")


def rfm_segment() -> Column:
    r, f, m = F.col("recency_quartile"), F.col("frequency_quartile"), F.col("monetary_quartile")
    return (
        F.when((r <= 2) & (f >= 3) & (m >= 3), F.lit(HIGH_VALUE))
        .when(r == 4, F.lit(AT_RISK))
        .when(f >= 3, F.lit(REPEAT))
        .otherwise(F.lit(DEVELOPING))
    )


def customer_rfm(clean: DataFrame) -> DataFrame:
    """RFM measures, their quartiles from table-wide ordinal ranks, and the segment.

    Each measure is ranked ascending over all customers, ties by customer id.
    The three rankings share one range sort: the measures are stacked as
    (measure, key, exact key, customer) rows, ranked once (see :func:`ordinal_rank`), and
    since each measure holds exactly n rows, measure m occupies global ranks
    m*n+1 .. (m+1)*n. Recency ranks by the date itself, so that the lines are read
    once: the latest date comes from the ranked rows.
    """
    carried = ["customer_id", "last_purchase", "frequency", "monetary_total"]

    def measure(number: int, key: Column, exact: Column) -> Column:
        return F.struct(F.lit(number).alias("m"), key.cast("double").alias("key"), exact.cast(REVENUE_EXACT).alias("exact"))

    stacked = purchases(clean).select(
        *carried,
        F.inline(
            F.array(
                measure(0, -F.unix_date(F.to_date("last_purchase")), F.lit(0)),
                measure(1, F.col("frequency"), F.lit(0)),
                measure(2, F.col("monetary_total.total"), F.col("monetary_total.exact")),
            )
        ),
    )
    ranked = ordinal_rank(stacked, [F.col(c).asc() for c in ("m", "key", "exact", "customer_id")], "g")
    # Rows per measure, read from the checkpointed ranks rather than recomputed from the lines.
    n = ranked.agg(F.count(F.lit(1)) / 3).scalar().cast("bigint")
    local = F.col("g") - F.col("m") * n
    quartile = quartile_from_rank(local, n)
    names = ("recency_quartile", "frequency_quartile", "monetary_quartile")
    joined = ranked.groupBy("customer_id").agg(
        *[F.first(c).alias(c) for c in carried[1:]],
        *[F.max(F.when(F.col("m") == i, quartile)).alias(name) for i, name in enumerate(names)],
    )
    return joined.select(
        "customer_id",
        "last_purchase",
        _recency(ranked.agg(F.max("last_purchase")).scalar()).alias("recency_days"),
        "frequency",
        F.col("monetary_total.total").alias("monetary"),
        F.col("recency_quartile").cast("int"),
        F.col("frequency_quartile").cast("int"),
        F.col("monetary_quartile").cast("int"),
        rfm_segment().alias("segment"),
        "monetary_total",
    )


def segment_totals(rfm: DataFrame) -> DataFrame:
    """Customers and unrounded revenue per segment."""
    return rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), revenue_sum("monetary_total").alias("revenue_total")
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers and revenue per segment."""
    return with_cents(segment_totals(rfm)).drop("revenue_total")


def with_cents(totals: DataFrame) -> DataFrame:
    """Segment totals with their revenue in whole cents."""
    return totals.select("segment", F.col("customers").cast("bigint"), money("revenue_total").alias("revenue"), "revenue_total")


def _tz_free_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-free timestamp, independent of the session zone."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def customer_country(clean: DataFrame) -> DataFrame:
    """Each customer's country: that of its latest clean line; among ties the smallest non-null text."""
    key = F.struct(
        (-_tz_free_seconds(F.col("invoice_ts"))).alias("neg_ts"),
        F.col("country").isNull().alias("country_missing"),
        F.col("country"),
    )
    return clean.groupBy("customer_id").agg(F.min(key).alias("k")).select("customer_id", F.col("k.country").alias("country"))


def segment_by_country(clean: DataFrame, rfm: DataFrame) -> DataFrame:
    joined = rfm.select("customer_id", "segment").join(customer_country(clean), "customer_id")
    return joined.groupBy("country", "segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def _month_index(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """First-purchase-month cohorts and the share of each still buying N months later.

    A customer has at most one row per active month, so the per-customer
    window that finds the cohort month is small; cohort sizes are the counts at
    month 0, spread over one window row per (cohort, month offset).
    """
    active = clean.select("customer_id", "month").distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    offsets = active.select(
        cohort.alias("cohort_month"),
        (_month_index(F.col("month")) - _month_index(cohort)).alias("months_since"),
    )
    counts = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        F.col("months_since").cast("int"),
        F.col("active_customers").cast("bigint"),
        size.cast("bigint").alias("cohort_customers"),
        round_half_even(F.col("active_customers") / size, 6).alias("retention"),
    )


def demand_elasticity_fit(clean: DataFrame, min_lines: int = 30) -> DataFrame:
    """Per stock code, OLS of ln(quantity) on ln(unit price); elasticity is minus the slope.

    Uses mergeable central-moment aggregates (covariance and variance), so each
    code's fit is built map-side and needs no per-code collection.
    """
    x = F.ln(F.col("unit_price"))
    y = F.ln(F.col("quantity"))
    g = clean.select("stock_code", x.alias("x"), y.alias("y"), "unit_price").groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.min("unit_price").alias("pmin"),
        F.max("unit_price").alias("pmax"),
    )
    fit = g.where((F.col("lines") >= min_lines) & (F.col("pmin") < F.col("pmax")))
    slope = F.col("sxy") / F.col("sxx")
    return fit.select(
        "stock_code",
        F.col("lines").cast("bigint"),
        (-slope).alias("elasticity"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def approx_monthly_customers(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (mergeable sketch, fixed size per group)."""
    return clean.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per country, exact order counts."""
    orders = (
        clean.where(F.col("country").isNotNull())
        .groupBy("country", "invoice_no")
        .agg(revenue_sum()["total"].alias("value"))
    )
    g = orders.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select(
        "country",
        F.col("orders").cast("bigint"),
        F.col("q")[0].alias("p50_order_value"),
        F.col("q")[1].alias("p90_order_value"),
    )


def approx_rfm_quartiles(clean: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Monetary quartiles from approximate boundary values instead of an exact table-wide rank."""
    measures = customer_measures(clean).select("customer_id", F.col("monetary_total.total").alias("monetary"))
    return approx_quartiles(measures.checkpoint(), accuracy)


def approx_quartiles(measures: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Add ``monetary_quartile`` to (customer_id, monetary), in order of both.

    The three cut values come from one mergeable quantile sketch, and a second
    one finds the customer at which those tied at a cut value are parted. Each
    customer is then placed by comparing with them, which needs no sort.
    """
    m, customer = F.col("monetary"), F.col("customer_id")
    n = measures.count()
    fractions = [_boundary_fraction(k, n) for k in (1, 2, 3)]
    cuts = measures.agg(F.percentile_approx(m, fractions, accuracy)).first()[0]
    if cuts is None:
        return measures.withColumn("monetary_quartile", F.lit(1))
    places = measures.agg(*(f(c) for c in cuts for f in (lambda c: F.count_if(m < c), lambda c: F.count_if(m == c)))).first()
    within = [min(1.0, max(0.0, (f * n - below) / tied)) for f, below, tied in zip(fractions, places[::2], places[1::2])]
    last = measures.agg(*(F.percentile_approx(F.when(m == c, customer), w, accuracy) for c, w in zip(cuts, within))).first()
    above = (((m > c) | ((m == c) & (customer > i))).cast("int") for c, i in zip(cuts, last))
    return measures.select("customer_id", "monetary", sum(above, F.lit(1)).alias("monetary_quartile"))


def _boundary_fraction(k: int, n: int) -> float:
    """Percentile that lands on the last rank of quartile ``k`` among ``n`` ranks."""
    if n <= 1:
        return 1.0
    last_rank = 1 + (k * (n - 1)) // 4
    return min(1.0, max(0.0, (last_rank - 0.5) / n))


def approx_top_products(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Stock codes with at least ``share`` of clean lines, with their line counts.

    Counting per code is a partial aggregate whose output is one row per code,
    so exact counts cost no more than a sketch here and are within any bound.
    """
    n = clean.agg(F.count(F.lit(1))).scalar()
    g = clean.groupBy("stock_code").agg(F.count(F.lit(1)).alias("est_lines"))
    return g.where(F.col("est_lines") >= F.lit(share) * n).select(
        "stock_code", F.col("est_lines").cast("bigint")
    )


def drill_down(df: DataFrame, column: str, keys) -> DataFrame:
    """Rows whose ``column`` is one of ``keys`` (a list, or a one-column DataFrame of keys).

    A DataFrame of keys is applied as a semi join, so the keys never pass
    through the driver.
    """
    if isinstance(keys, DataFrame):
        key_col = keys.columns[0]
        return df.join(keys.select(F.col(key_col).alias(column)).distinct(), column, "left_semi")
    return df.where(F.col(column).isin(list(keys)))


def top_country_monthly(clean: DataFrame) -> DataFrame:
    """Monthly KPIs of the country with the most clean revenue (ties by country name)."""
    best = top_k(country_kpis_exact(clean), [F.col("revenue_total").desc(), F.col("country").asc()], 1)
    return country_month_kpis(drill_down(clean, "country", best.select("country")))
