"""Financial screen: panel ratios, a 0-100 watch score, levels, flags and summaries.

Every score component is one Column expression, so scoring is a single
projection. The only shuffles are the per-company ``lag`` (a company has at
most one row per year) and the small per-group aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import falling_ramp, rising_ramp, round_half_even, safe_divide
from .ranking import ordinal_rank, top_k

RATIO_COLUMNS = (
    "debt_ratio",
    "current_ratio",
    "cashflow_to_liabilities",
    "revenue_growth",
    "roe",
    "net_profit_margin",
)

HIGH_WATCH = "High watch"
MEDIUM_WATCH = "Medium watch"
LOW_WATCH = "Low watch"
NO_FLAG_TEXT = "no rule-based attention flag"


@dataclass(frozen=True)
class ScoreComponent:
    """One weighted, clipped ramp of the watch score and its attention flag."""

    ratio: str
    weight: float
    rising: bool
    low: float
    high: float
    flag_at: float
    flag_when_at_least: bool
    flag_text: str


# Watch-score components in summing order: ratio, weight, ramp direction,
# ramp ends, and the rule that raises each attention flag.
DEFAULT_COMPONENTS: tuple[ScoreComponent, ...] = (
    ScoreComponent("debt_ratio", 0.30, True, 0.35, 0.85, 0.70, True, "high leverage"),
    ScoreComponent("current_ratio", 0.20, False, 0.80, 2.20, 1.00, False, "current ratio below 1"),
    ScoreComponent("cashflow_to_liabilities", 0.22, False, 0.02, 0.35, 0.05, False, "weak operating cash flow coverage"),
    ScoreComponent("revenue_growth", 0.13, False, -0.20, 0.22, 0.0, False, "revenue decline"),
    ScoreComponent("roe", 0.15, False, -0.03, 0.18, 0.0, False, "negative ROE"),
)

# Attention levels from the rounded score: (minimum score, level, review priority).
DEFAULT_LEVELS: tuple[tuple[float, str, str], ...] = (
    (65.0, HIGH_WATCH, "Priority 1 - manual context review"),
    (40.0, MEDIUM_WATCH, "Priority 2 - monitor"),
)
DEFAULT_LOW = (LOW_WATCH, "No priority flag")


def financial_ratios(panel: DataFrame) -> DataFrame:
    """Add the six ratios to each panel row.

    Revenue growth compares with the same ticker's previous panel row, so it
    spans a missing year without annualising, and is NULL on the first row.
    """
    prev_revenue = F.lag("revenue_usd").over(Window.partitionBy("ticker").orderBy("fiscal_year"))
    growth = safe_divide(F.col("revenue_usd"), prev_revenue) - F.lit(1.0)
    return panel.withColumns(
        {
            "debt_ratio": safe_divide(F.col("liabilities_usd"), F.col("assets_usd")),
            "current_ratio": safe_divide(F.col("current_assets_usd"), F.col("current_liabilities_usd")),
            "cashflow_to_liabilities": safe_divide(F.col("operating_cashflow_usd"), F.col("liabilities_usd")),
            "revenue_growth": growth,
            "roe": safe_divide(F.col("net_income_usd"), F.col("equity_usd")),
            "net_profit_margin": safe_divide(F.col("net_income_usd"), F.col("revenue_usd")),
        }
    )


def _score(components) -> Column:
    total = None
    for c in components:
        ramp = rising_ramp if c.rising else falling_ramp
        term = F.lit(c.weight) * ramp(F.col(c.ratio), c.low, c.high)
        total = term if total is None else total + term
    return round_half_even(total * F.lit(100.0), 1)


def _level(score: Column, levels, low) -> tuple[Column, Column]:
    level = None
    priority = None
    for threshold, name, prio in levels:
        cond = score >= F.lit(threshold)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
        priority = F.when(cond, F.lit(prio)) if priority is None else priority.when(cond, F.lit(prio))
    return level.otherwise(F.lit(low[0])), priority.otherwise(F.lit(low[1]))


def _flags(components) -> Column:
    fired = []
    for c in components:
        x = F.col(c.ratio)
        cond = x >= F.lit(c.flag_at) if c.flag_when_at_least else x < F.lit(c.flag_at)
        fired.append(F.when(cond, F.lit(c.flag_text)))
    joined = F.array_join(F.array(*fired), "; ")
    return F.when(joined == "", F.lit(NO_FLAG_TEXT)).otherwise(joined)


def watch_score(
    ratios: DataFrame,
    components=DEFAULT_COMPONENTS,
    levels=DEFAULT_LEVELS,
    low=DEFAULT_LOW,
) -> DataFrame:
    """Scored company-years: rows with a revenue growth, plus score, level, flags and priority.

    A NULL ramp makes the score NULL, which reads as the lowest level. Flags
    use the unrounded ratios; NULL ratios raise no flag.
    """
    has_growth = F.col("revenue_growth").isNotNull()
    scored = ratios.where(has_growth).withColumn("financial_watch_score", _score(components))
    level, priority = _level(F.col("financial_watch_score"), levels, low)
    return scored.withColumns(
        {"attention_level": level, "attention_flags": _flags(components), "review_priority": priority}
    )


def _watch_order() -> list[Column]:
    """The latest year first, and within it by score, ties by ticker."""
    return [F.col("fiscal_year").desc(), F.col("financial_watch_score").desc_nulls_last(), F.col("ticker").asc()]


WATCH_COLUMNS = (
    "ticker",
    "company_name",
    "industry",
    "financial_watch_score",
    "attention_level",
    "attention_flags",
)


def watch_list(scored: DataFrame) -> DataFrame:
    """Every latest-year scored company, numbered by score (NULL last), ties by ticker."""
    ranked = ordinal_rank(scored.select("fiscal_year", *WATCH_COLUMNS), _watch_order(), "position")
    # The latest year holds the first ranks, so it is read off the ranked rows instead of scoring twice.
    latest = ranked.agg(F.max("fiscal_year")).scalar()
    return ranked.where(F.col("fiscal_year") == latest).select("fiscal_year", F.col("position").cast("int"), *WATCH_COLUMNS)


def watch_top(scored: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the watch list."""
    first = top_k(scored.select("fiscal_year", *WATCH_COLUMNS), _watch_order(), k, "position")
    # Where the latest year has fewer companies, the first k rows reach into earlier years.
    latest = F.max("fiscal_year").over(Window.partitionBy())
    return first.withColumn("latest", latest).where("fiscal_year = latest").select("position", *WATCH_COLUMNS)


def industry_means(scored: DataFrame) -> DataFrame:
    """The rows of :func:`industry_summary` with ``mean_score``, the mean before rounding."""
    grouped = scored.where(F.col("industry").isNotNull()).groupBy("fiscal_year", "industry")
    # Scores have one decimal, so a decimal sum is exact and order-independent.
    exact_sum = F.sum(F.col("financial_watch_score").cast("decimal(12,1)")).cast("double")
    exact_mean = exact_sum / F.count("financial_watch_score")
    high_share = F.count_if(F.col("attention_level") == HIGH_WATCH) / F.count(F.lit(1))
    return grouped.agg(
        F.count(F.lit(1)).alias("observations"),
        exact_mean.alias("mean_score"),
        round_half_even(high_share, 3).alias("high_watch_share"),
    ).select(
        F.col("fiscal_year").cast("int"),
        "industry",
        F.col("observations").cast("bigint"),
        round_half_even(F.col("mean_score"), 3).alias("average_watch_score"),
        "high_watch_share",
        "mean_score",
    )


def industry_summary(scored: DataFrame) -> DataFrame:
    """Per year and non-null industry: rows, mean rounded score, share at the top level."""
    return industry_means(scored).drop("mean_score")


def watch_kpis(scored: DataFrame) -> DataFrame:
    """Latest-year company and high-watch counts, with the first and last scored year."""
    per_year = scored.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("attention_level") == HIGH_WATCH).alias("high")
    )
    summary = per_year.agg(
        F.max("fiscal_year").alias("latest_year"),
        F.max_by("n", "fiscal_year").alias("companies_latest"),
        F.max_by("high", "fiscal_year").alias("high_watch_latest"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
    )
    return summary.select(
        F.col("latest_year").cast("int"),
        F.coalesce("companies_latest", F.lit(0)).cast("bigint").alias("companies_latest"),
        F.coalesce("high_watch_latest", F.lit(0)).cast("bigint").alias("high_watch_latest"),
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
    )


def screen_coverage(ratios: DataFrame) -> DataFrame:
    """Panel rows, scored rows, latest scored year and high-watch rows, in one pass over the panel with ratios."""
    scored = F.col("revenue_growth").isNotNull()
    level, _ = _level(_score(DEFAULT_COMPONENTS), DEFAULT_LEVELS, DEFAULT_LOW)
    return ratios.agg(
        F.count(F.lit(1)).cast("bigint").alias("panel_rows"),
        F.count_if(scored).cast("bigint").alias("scored_rows"),
        F.max(F.when(scored, F.col("fiscal_year"))).cast("int").alias("latest_year"),
        F.count_if(scored & (level == HIGH_WATCH)).cast("bigint").alias("high_watch_rows"),
    )


PERCENTILE_COLUMNS = tuple(f"{r}_percentile" for r in RATIO_COLUMNS)


def industry_peers(ratios: DataFrame, components=DEFAULT_COMPONENTS) -> DataFrame:
    """Where each company-year's ratios stand among all rows of its year and industry.

    A percentile is the share of the other rows of the group whose ratio is
    smaller; equal ratios share one. It is NULL without a ratio, without another
    row to compare with, or without an industry.

    The ratios are stacked and sorted once over the whole table, so an industry
    that holds most companies is still spread over many tasks. A row's standing
    is its first rank among equals minus the first rank of its group.
    """
    score = F.when(F.col("revenue_growth").isNotNull(), _score(components))
    stacked = ratios.select(
        "ticker",
        "fiscal_year",
        "industry",
        score.alias("financial_watch_score"),
        # Adding 0.0 turns a negative zero into a plain one, so that both sort as equal.
        F.inline(F.array(*[F.struct(F.lit(r).alias("ratio"), (F.col(r) + 0.0).alias("value")) for r in RATIO_COLUMNS])),
    )
    group = ["fiscal_year", "industry", "ratio"]
    order = [*[F.col(c).asc_nulls_first() for c in group], F.col("value").asc_nulls_last(), F.col("ticker")]
    ranked = ordinal_rank(stacked, order, "rank")
    equals = ranked.where(F.col("industry").isNotNull()).groupBy(*group, "value").agg(
        F.min("rank").alias("first"), F.count(F.lit(1)).alias("rows")
    )
    groups = equals.groupBy(*group).agg(
        F.min("first").alias("start"),
        F.sum("rows").alias("size"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("filled"),
    )
    standing = (
        ranked.join(equals.select(*group, "value", "first"), [*group, "value"], "left")
        .join(groups, group, "left")
        .withColumn(
            "percentile", F.when(F.col("filled") > 1, (F.col("first") - F.col("start")) / (F.col("filled") - 1))
        )
    )
    return (
        standing.groupBy("ticker", "fiscal_year")
        .agg(
            F.max("industry").alias("industry"),
            (F.max("size") - 1).alias("peers"),
            F.max("financial_watch_score").alias("financial_watch_score"),
            *[
                F.max(F.when(F.col("ratio") == r, F.col("percentile"))).alias(name)
                for r, name in zip(RATIO_COLUMNS, PERCENTILE_COLUMNS)
            ],
        )
        .withColumn("fiscal_year", F.col("fiscal_year").cast("int"))
    )


def restated_scores(panel: DataFrame, restated: DataFrame) -> DataFrame:
    """Each scored company-year beside its score on restated figures (see :func:`~.filings.restated_panel`)."""
    again = financial_ratios(restated).withColumn("restated_score", _score(DEFAULT_COMPONENTS))
    level, _ = _level(F.col("restated_score"), DEFAULT_LEVELS, DEFAULT_LOW)
    again = again.select("ticker", "fiscal_year", "restated_score", level.alias("restated_level"), "restated_metrics")
    scored = watch_score(financial_ratios(panel)).select("ticker", "fiscal_year", "financial_watch_score", "attention_level")
    return scored.join(again, ["ticker", "fiscal_year"])


def comparable_companies(panel: DataFrame, scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies closest in assets among those of the same year and industry, with both watch scores.

    Distinct sizes are ranked over the whole table, so the closest ones are at most ``k``
    ranks away on either side, and an industry that holds most companies still fills many
    tasks. ``panel`` is read several times, so pass a stored table.
    """
    group = ["fiscal_year", "industry"]
    size = F.col("assets_usd")
    companies = panel.where((size > 0) & F.col("industry").isNotNull()).select("ticker", *group, "assets_usd")
    # Of companies of one size only the first k + 1 can be anyone's peers.
    alike = F.row_number().over(Window.partitionBy(*group, "assets_usd").orderBy("ticker"))
    sizes = companies.withColumn("alike", alike).where(F.col("alike") <= k + 1).groupBy(*group, "assets_usd").agg(F.collect_list("ticker").alias("tickers"))
    ranked = ordinal_rank(sizes, [*map(F.col, group), size], "place")
    around = ranked.select(*group, "assets_usd", F.explode(F.sequence(F.col("place") - k, F.col("place") + k)).alias("place"))
    others = ranked.select(*group, F.col("assets_usd").alias("other"), "place", "tickers")
    ratio = F.greatest("assets_usd", "other") / F.least("assets_usd", "other")
    closest = (
        around.join(others, [*group, "place"])
        .select(*group, "assets_usd", ratio.alias("size_ratio"), F.explode("tickers").alias("peer_ticker"))
        .groupBy(*group, "assets_usd")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("size_ratio", "peer_ticker"))), 1, k + 1).alias("peers"))
    )
    pairs = (
        companies.join(closest, [*group, "assets_usd"])
        .select("ticker", "fiscal_year", F.slice(F.filter("peers", lambda p: p["peer_ticker"] != F.col("ticker")), 1, k).alias("peers"))
        .select("ticker", "fiscal_year", F.posexplode("peers").alias("place", "peer"))
        .select("ticker", "fiscal_year", (F.col("place") + 1).cast("int").alias("position"), "peer.peer_ticker", "peer.size_ratio")
    )
    scores = scored.select("ticker", "fiscal_year", "financial_watch_score")
    peers = scores.select(F.col("ticker").alias("peer_ticker"), "fiscal_year", F.col("financial_watch_score").alias("peer_watch_score"))
    return pairs.join(scores, ["ticker", "fiscal_year"], "left").join(peers, ["peer_ticker", "fiscal_year"], "left").select(
        "ticker", F.col("fiscal_year").cast("int"), "position", "peer_ticker", "size_ratio", "financial_watch_score", "peer_watch_score"
    )


def review_pack(ratios: DataFrame) -> DataFrame:
    """One document per company of the watch list: what its score rests on and how it developed.

    ``ratios`` is read several times, so pass a stored table. A company has at
    most one row a year, which bounds its history.
    """
    scored = watch_score(ratios)
    history = scored.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("fiscal_year").cast("int").alias("fiscal_year"), "financial_watch_score", "attention_level"
        ))).alias("history")
    )
    percentiles = F.struct(*[F.col(name).alias(r) for r, name in zip(RATIO_COLUMNS, PERCENTILE_COLUMNS)])
    peers = industry_peers(ratios).select("ticker", "fiscal_year", percentiles.alias("peer_percentiles"))
    earlier = F.when(F.size("history") > 1, F.element_at("history", -2)["financial_watch_score"])
    return (
        watch_list(scored)
        .join(ratios.select("ticker", "fiscal_year", "source_url"), ["ticker", "fiscal_year"])
        .join(history, "ticker")
        .join(peers, ["ticker", "fiscal_year"])
        .select(
            "position",
            "ticker",
            "company_name",
            "industry",
            F.col("fiscal_year").cast("int"),
            "source_url",
            "financial_watch_score",
            "attention_level",
            "attention_flags",
            round_half_even(F.col("financial_watch_score") - earlier, 1).alias("score_change"),
            F.size(F.filter("history", lambda h: h["attention_level"] == HIGH_WATCH)).alias("high_watch_years"),
            "history",
            "peer_percentiles",
        )
    )


def watch_level_transitions(scored: DataFrame) -> DataFrame:
    """Count companies moving between levels from each scored row to the next one of the same ticker."""
    prev_level = F.lag("attention_level").over(Window.partitionBy("ticker").orderBy("fiscal_year"))
    pairs = scored.select("fiscal_year", prev_level.alias("from_level"), F.col("attention_level").alias("to_level"))
    return (
        pairs.where(F.col("from_level").isNotNull())
        .groupBy("fiscal_year", "from_level", "to_level")
        .agg(F.count(F.lit(1)).cast("bigint").alias("companies"))
        .select(F.col("fiscal_year").cast("int"), "from_level", "to_level", "companies")
    )


def approx_industry_ratio_medians(ratios: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median debt ratio per year and industry, with the exact row count.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so very large or skewed groups never sit whole in one task.
    """
    usable = ratios.where(
        F.col("industry").isNotNull()
        & F.col("debt_ratio").isNotNull()
        & ~F.col("debt_ratio").isin(float("inf"), float("-inf"))
    )
    return usable.groupBy("fiscal_year", "industry").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("debt_ratio", 0.5, accuracy).alias("median_debt_ratio"),
    ).select(F.col("fiscal_year").cast("int"), "industry", "n", "median_debt_ratio")
