"""What-if margins: market profiles under price, exchange-rate and cost shocks.

The margin model is a handful of Column expressions, so evaluating any table
of (profile, shocks) pairs is one projection. The baseline and the
single-factor runs are the same expressions with shocks set to zero, so no
self-join is needed. The full slider grid (12.4 million shock combinations
per profile) is judged exactly by an Arrow-batched numpy kernel per profile
that exploits the model's monotonicity in unit cost (see :func:`grid_sweep`).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import spread_thin_scan

SHOCKS = ("fx_change", "logistics_change", "price_change", "cogs_change")

PROFILE_COLUMNS = (
    "baseline_orders",
    "unit_price_local",
    "baseline_fx_cny",
    "unit_cogs_cny",
    "unit_logistics_cny",
    "platform_fee_rate",
    "price_elasticity",
)

HIGH, MEDIUM, LOW = "high", "medium", "low"

# One guidance sentence per pressure level; callers may pass their own.
DEFAULT_GUIDANCE = {
    HIGH: "Margin is under heavy pressure: review pricing, sourcing and logistics before committing volume.",
    MEDIUM: "Margin is thinning: watch costs and exchange rates and prepare price or cost actions.",
    LOW: "Margin holds up under this scenario: keep monitoring the main cost drivers.",
}

# Single-factor runs: reported factor name and the shock it applies alone.
FACTORS = (("FX", "fx_change"), ("Logistics", "logistics_change"), ("Price", "price_change"), ("COGS", "cogs_change"))


@dataclass(frozen=True)
class SliderRange:
    """Inclusive range of whole-percent shocks for one slider."""

    low: int
    high: int

    def steps(self) -> np.ndarray:
        return np.arange(self.low, self.high + 1, dtype=np.int64)


# Slider grid in whole percent: exchange rate, logistics, price, product cost.
FX_RANGE = SliderRange(-20, 20)
LOGISTICS_RANGE = SliderRange(-30, 50)
PRICE_RANGE = SliderRange(-30, 30)
COGS_RANGE = SliderRange(-20, 40)


def scenario_grid(profiles: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every profile with every scenario; a NULL shock means no shock.

    The result is the full product by definition. The scenario table is a
    fixed, small parameter table; Spark broadcasts it when its estimated
    size is under the broadcast threshold and uses a partitioned nested loop
    otherwise.
    """
    shocks = scenarios.select(
        "scenario_id", *[F.coalesce(F.col(s), F.lit(0.0)).cast("double").alias(s) for s in SHOCKS]
    )
    return profiles.crossJoin(shocks)


def model(fx: Column, lg: Column, pr: Column, cg: Column) -> dict[str, Column]:
    """The margin model for the profile columns in scope under the given shocks."""
    one = F.lit(1.0)
    price = F.col("unit_price_local") * (one + pr)
    fx_rate = F.col("baseline_fx_cny") * (one + fx)
    cogs = F.col("unit_cogs_cny") * (one + cg)
    logistics = F.col("unit_logistics_cny") * (one + lg)
    orders = F.greatest(F.lit(0.0), F.col("baseline_orders") * (one - F.col("price_elasticity") * pr))
    revenue = orders * price * fx_rate
    variable_cost = orders * (cogs + logistics) + revenue * F.col("platform_fee_rate")
    profit = revenue - variable_cost
    margin = F.when(revenue != 0, profit / revenue).otherwise(F.lit(0.0))
    return {
        "orders": orders,
        "unit_price_local": price,
        "fx_rate_cny": fx_rate,
        "unit_cogs_cny": cogs,
        "unit_logistics_cny": logistics,
        "revenue_cny": revenue,
        "variable_cost": variable_cost,
        "contribution_profit": profit,
        "contribution_margin": margin,
    }


RESULT_COLUMNS = (
    "orders",
    "unit_price_local",
    "fx_rate_cny",
    "unit_cogs_cny",
    "unit_logistics_cny",
    "revenue_cny",
    "variable_cost",
    "contribution_profit",
    "contribution_margin",
)


def _zero() -> Column:
    return F.lit(0.0)


def scenario_results(grid: DataFrame) -> DataFrame:
    """The nine model outputs per grid row, unrounded."""
    m = model(F.col("fx_change"), F.col("logistics_change"), F.col("price_change"), F.col("cogs_change"))
    return grid.select("profile_id", "scenario_id", *[m[c].alias(c) for c in RESULT_COLUMNS])


def _with_baseline(grid: DataFrame) -> DataFrame:
    m = model(F.col("fx_change"), F.col("logistics_change"), F.col("price_change"), F.col("cogs_change"))
    b = model(_zero(), _zero(), _zero(), _zero())
    return grid.select(
        "*",
        *[m[c].alias(f"s_{c}") for c in RESULT_COLUMNS],
        b["revenue_cny"].alias("b_revenue"),
        b["contribution_profit"].alias("b_profit"),
        b["orders"].alias("b_orders"),
        b["contribution_margin"].alias("b_margin"),
    )


def pressure_level(profit: Column, margin: Column, base_profit: Column) -> Column:
    """'high', 'medium' or 'low' from profit, margin and the change against the baseline profit.

    A negative baseline flips the sign of the relative change, so a recovery
    from a loss can read as high pressure; that matches the model's rule.
    """
    d = F.when(base_profit != 0, (profit - base_profit) / base_profit).otherwise(F.lit(0.0))
    return (
        F.when((profit <= 0) | (margin < 0.10) | (d <= -0.30), F.lit(HIGH))
        .when((margin < 0.18) | (d <= -0.15), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def scenario_deltas(grid: DataFrame) -> DataFrame:
    x = _with_baseline(grid)
    return x.select(
        "profile_id",
        "scenario_id",
        (F.col("s_revenue_cny") - F.col("b_revenue")).alias("revenue_change"),
        (F.col("s_contribution_profit") - F.col("b_profit")).alias("profit_change"),
        (F.col("s_orders") - F.col("b_orders")).alias("orders_change"),
        F.col("b_profit").alias("baseline_profit"),
        F.col("b_margin").alias("baseline_margin"),
    )


def scenario_pressure(grid: DataFrame, guidance: dict[str, str] | None = None) -> DataFrame:
    g = guidance or DEFAULT_GUIDANCE
    x = _with_baseline(grid)
    level = pressure_level(F.col("s_contribution_profit"), F.col("s_contribution_margin"), F.col("b_profit"))
    text = F.when(level == HIGH, F.lit(g[HIGH])).when(level == MEDIUM, F.lit(g[MEDIUM])).otherwise(F.lit(g[LOW]))
    return x.select("profile_id", "scenario_id", level.alias("pressure_level"), text.alias("guidance"))


def margin_what_if(grid: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Results, changes against baseline, baseline margin and pressure level per grid row.

    ``carried`` names grid columns to keep; one that is also a result keeps the result.
    """
    x = _with_baseline(grid)
    level = pressure_level(F.col("s_contribution_profit"), F.col("s_contribution_margin"), F.col("b_profit"))
    return x.select(
        "profile_id",
        "scenario_id",
        *[c for c in carried if c not in RESULT_COLUMNS],
        *[F.col(f"s_{c}").alias(c) for c in RESULT_COLUMNS],
        (F.col("s_revenue_cny") - F.col("b_revenue")).alias("revenue_change"),
        (F.col("s_contribution_profit") - F.col("b_profit")).alias("profit_change"),
        (F.col("s_orders") - F.col("b_orders")).alias("orders_change"),
        F.col("b_margin").alias("baseline_margin"),
        level.alias("pressure_level"),
    )


def factor_impacts(grid: DataFrame) -> DataFrame:
    """Profit change from each shock applied alone, four rows per grid row, with direction.

    Interactions are left out, so the four need not add up to the total.
    Built with ``inline`` over a four-element array: no shuffle, no join.
    """
    base = model(_zero(), _zero(), _zero(), _zero())["contribution_profit"]
    entries = []
    for name, shock in FACTORS:
        args = {s: (F.col(s) if s == shock else _zero()) for s in SHOCKS}
        alone = model(args["fx_change"], args["logistics_change"], args["price_change"], args["cogs_change"])
        delta = alone["contribution_profit"] - base
        entries.append(
            F.struct(F.lit(name).alias("factor"), delta.alias("contribution_profit_change_cny"))
        )
    rows = grid.select("profile_id", "scenario_id", F.inline(F.array(*entries)))
    change = F.col("contribution_profit_change_cny")
    return rows.withColumn(
        "direction",
        F.when(change > 1, F.lit("improves")).when(change < -1, F.lit("pressures")).otherwise(F.lit("unchanged")),
    )


EXPORT_CARRIED = ("market", *SHOCKS)


def export_rows(what_if: DataFrame) -> DataFrame:
    """The ten reported columns (plus keys) of what-if rows that carry ``EXPORT_CARRIED``."""
    return what_if.select(
        "profile_id",
        "scenario_id",
        *EXPORT_CARRIED,
        "orders",
        "revenue_cny",
        "contribution_profit",
        "contribution_margin",
        "pressure_level",
    )


def market_stress(grid: DataFrame) -> DataFrame:
    """Revenue, profit and high-pressure profiles of each market under each scenario.

    The margin is that of the whole market, summed profit over summed revenue,
    so large profiles weigh more; it is 0 without revenue.
    """
    totals = (
        margin_what_if(grid, ["market"])
        .groupBy("scenario_id", "market")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            F.sum("revenue_cny").alias("revenue_cny"),
            F.sum("contribution_profit").alias("contribution_profit"),
            F.sum("profit_change").alias("profit_change"),
            F.count_if(F.col("pressure_level") == HIGH).alias("high_pressure_profiles"),
        )
    )
    margin = F.when(F.col("revenue_cny") != 0, F.col("contribution_profit") / F.col("revenue_cny")).otherwise(_zero())
    return totals.select(
        "scenario_id",
        "market",
        "profiles",
        "revenue_cny",
        "contribution_profit",
        "profit_change",
        margin.alias("contribution_margin"),
        "high_pressure_profiles",
    )


def _nearest_to_zero(*shocks: Column) -> Column:
    """The shock of at least -1 nearest to 0, the negative one of two equally near; NULL if there is none."""
    candidates = F.array(*[F.struct(F.abs(s).alias("distance"), s.alias("shock")) for s in shocks])
    return F.array_min(F.filter(candidates, lambda c: c["shock"] >= -1))["shock"]


def breakeven_shocks(profiles: DataFrame) -> DataFrame:
    """Per profile, the single shock of each kind that brings contribution profit to zero.

    With orders fixed, profit is linear in the exchange rate and in each cost,
    so each has one root. A price change has a second one, where demand falls to
    nothing. A profile without profit at the start needs no shock: all four are 0.
    """
    base = model(_zero(), _zero(), _zero(), _zero())["contribution_profit"]
    income = F.col("unit_price_local") * F.col("baseline_fx_cny") * (F.lit(1.0) - F.col("platform_fee_rate"))
    cogs, logistics = F.col("unit_cogs_cny"), F.col("unit_logistics_cny")

    def root(gap: Column, slope: Column) -> Column:
        return F.when(slope != 0, gap / slope)

    by_income = root(cogs + logistics - income, income)
    no_demand = root(F.lit(1.0), F.col("price_elasticity"))
    shocks = {
        "fx_breakeven": _nearest_to_zero(by_income),
        "logistics_breakeven": _nearest_to_zero(root(income - cogs - logistics, logistics)),
        "price_breakeven": _nearest_to_zero(by_income, no_demand),
        "cogs_breakeven": _nearest_to_zero(root(income - cogs - logistics, cogs)),
    }
    return profiles.select(
        "profile_id",
        base.alias("baseline_profit"),
        *[F.when(base == 0, _zero()).otherwise(shock).alias(name) for name, shock in shocks.items()],
    )


def best_price_change(profiles: DataFrame, price_range: SliderRange = PRICE_RANGE) -> DataFrame:
    """The whole-percent price shock with the greatest profit (ties to the smallest), other shocks 0.

    All steps are judged inside the profile's own row, so nothing is shuffled.
    """

    def outcome(pct: Column) -> Column:
        profit = model(_zero(), _zero(), pct.cast("double") / F.lit(100.0), _zero())["contribution_profit"]
        return F.struct(profit.alias("profit"), (-pct).alias("neg_pct"))

    steps = F.sequence(F.lit(price_range.low), F.lit(price_range.high))
    base = model(_zero(), _zero(), _zero(), _zero())["contribution_profit"]
    best = profiles.select(
        "profile_id", F.array_max(F.transform(steps, outcome)).alias("b"), base.alias("baseline_profit")
    )
    return best.select(
        "profile_id",
        ((-F.col("b.neg_pct")).cast("double") / F.lit(100.0)).alias("best_price_change"),
        F.col("b.profit").alias("best_profit"),
        "baseline_profit",
    )


SWEEP_SCHEMA = "profile_id bigint, high bigint, medium bigint, low bigint, min_profit double, max_profit double"


def grid_sweep(
    profiles: DataFrame,
    fx_range: SliderRange = FX_RANGE,
    logistics_range: SliderRange = LOGISTICS_RANGE,
    price_range: SliderRange = PRICE_RANGE,
    cogs_range: SliderRange = COGS_RANGE,
) -> DataFrame:
    """Pressure-level counts and profit range per profile over the full slider grid.

    Exact without visiting every combination: for a fixed price and exchange
    rate shock, revenue is fixed and profit depends on the summed unit cost
    only, through IEEE operations that are monotone in it. With the unit costs
    of all (product cost, logistics) pairs sorted, every pressure rule holds
    on a prefix or a suffix of that order, so a vectorised binary search per
    rule finds the cut, evaluating the model in double precision at the probed
    combinations exactly as the row model does. Profiles are independent task
    inputs spread over the cluster.
    """
    fx_steps, lg_steps, cg_steps = fx_range.steps(), logistics_range.steps(), cogs_range.steps()
    pr_steps = price_range.steps()

    def sweep_profiles(batches):
        """numpy kernel: one output row per profile row.

        Defined inside :func:`grid_sweep` so executors receive it by value and
        need no copy of this package on their path.
        """
        import numpy as np
        import pandas as pd

        fx = fx_steps / 100.0
        lg = lg_steps / 100.0
        cg = cg_steps / 100.0
        pr = pr_steps / 100.0
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                bo, upl, bfx = row.baseline_orders, row.unit_price_local, row.baseline_fx_cny
                uc, ul, fee, el = row.unit_cogs_cny, row.unit_logistics_cny, row.platform_fee_rate, row.price_elasticity
                # Baseline profit, in the model's order of operations.
                b_orders = max(0.0, bo * (1.0 - el * 0.0))
                b_rev = b_orders * (upl * (1.0 + 0.0)) * (bfx * (1.0 + 0.0))
                base = b_rev - (b_orders * (uc * (1.0 + 0.0) + ul * (1.0 + 0.0)) + b_rev * fee)
                orders = np.maximum(0.0, bo * (1.0 - el * pr))  # (P,)
                revenue = (orders * (upl * (1.0 + pr)))[:, None] * (bfx * (1.0 + fx))[None, :]  # (P, F)
                rev_fee = revenue * fee
                unit_cost = np.sort(((uc * (1.0 + cg))[:, None] + (ul * (1.0 + lg))[None, :]).ravel())
                n = unit_cost.size

                def profit_at(idx):
                    return revenue[..., None] - (orders[:, None, None] * unit_cost[idx] + rev_fee[..., None])

                def rules(p):
                    r = np.broadcast_to(revenue[..., None], p.shape)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        margin = np.where(r != 0, p / np.where(r != 0, r, 1.0), 0.0)
                        d = (p - base) / base if base != 0 else np.zeros_like(p)
                    # Rules 2 and 4 hold on a prefix of the sorted order when the
                    # baseline is a loss; search for where they stop holding then.
                    flip = base < 0
                    return [
                        p <= 0,
                        margin < 0.10,
                        (d <= -0.30) != flip,
                        margin < 0.18,
                        (d <= -0.15) != flip,
                    ]

                shape = revenue.shape + (5,)
                lo = np.zeros(shape, dtype=np.int64)
                hi = np.full(shape, n, dtype=np.int64)
                while (lo < hi).any():
                    mid = (lo + hi) // 2
                    safe = np.minimum(mid, n - 1)
                    hits = np.stack([rule[..., k] for k, rule in enumerate(rules(profit_at(safe)))], axis=-1)
                    hits &= lo < hi
                    hi = np.where(hits, mid, hi)
                    lo = np.where(~hits & (lo < hi), mid + 1, lo)
                cut = lo  # first sorted position where each rule (or its negation) holds
                if base < 0:
                    suffix_h, prefix_h = np.minimum(cut[..., 0], cut[..., 1]), cut[..., 2]
                    suffix_m, prefix_m = np.minimum(suffix_h, cut[..., 3]), np.maximum(prefix_h, cut[..., 4])
                else:
                    suffix_h = np.minimum(np.minimum(cut[..., 0], cut[..., 1]), cut[..., 2])
                    prefix_h = np.zeros_like(suffix_h)
                    suffix_m = np.minimum(np.minimum(suffix_h, cut[..., 3]), cut[..., 4])
                    prefix_m = prefix_h

                def union_size(suffix_start, prefix_len):
                    return (n - suffix_start) + prefix_len - np.maximum(0, prefix_len - suffix_start)

                high = union_size(suffix_h, prefix_h)
                high_or_medium = union_size(suffix_m, prefix_m)
                total = int(revenue.size) * n
                n_high = int(high.sum())
                n_medium = int(high_or_medium.sum()) - n_high
                out.append(
                    (
                        row.profile_id,
                        n_high,
                        n_medium,
                        total - n_high - n_medium,
                        float(profit_at(np.full(revenue.shape + (1,), n - 1)).min()),
                        float(profit_at(np.zeros(revenue.shape + (1,), dtype=np.int64)).max()),
                    )
                )
            yield pd.DataFrame(out, columns=["profile_id", "high", "medium", "low", "min_profit", "max_profit"])

    inputs = profiles.select("profile_id", *[F.col(c).cast("double").alias(c) for c in PROFILE_COLUMNS])
    return spread_thin_scan(inputs).mapInPandas(sweep_profiles, schema=SWEEP_SCHEMA)


def scenario_range_sweep(profiles: DataFrame) -> DataFrame:
    return grid_sweep(profiles).select("profile_id", "high", "medium", "low")


def profile_profit_range(
    profiles: DataFrame,
    fx_range: SliderRange = FX_RANGE,
    logistics_range: SliderRange = LOGISTICS_RANGE,
    price_range: SliderRange = PRICE_RANGE,
    cogs_range: SliderRange = COGS_RANGE,
) -> DataFrame:
    """Least and greatest profit on the full slider grid, with the profit without shocks.

    At a given price, profit is linear in the exchange rate and in each cost, so
    its extremes lie at the ends of those three sliders.
    """

    def ends(slider: SliderRange) -> list[Column]:
        return [F.lit(slider.low / 100.0), F.lit(slider.high / 100.0)]

    def corners(pct: Column) -> Column:
        price = pct.cast("double") / F.lit(100.0)
        shocks = itertools.product(ends(fx_range), ends(logistics_range), ends(cogs_range))
        return F.array(*[model(fx, lg, price, cg)["contribution_profit"] for fx, lg, cg in shocks])

    steps = F.sequence(F.lit(price_range.low), F.lit(price_range.high))
    profits = profiles.select(
        "profile_id",
        F.flatten(F.transform(steps, corners)).alias("profits"),
        model(_zero(), _zero(), _zero(), _zero())["contribution_profit"].alias("baseline_profit"),
    )
    return profits.select(
        "profile_id",
        F.array_min("profits").alias("min_profit"),
        F.array_max("profits").alias("max_profit"),
        "baseline_profit",
    )
