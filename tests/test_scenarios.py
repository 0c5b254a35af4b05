"""Margin model, pressure levels, single-factor impacts and the slider-grid sweep."""

import itertools

import pytest

from ledgerscope.operators import scenarios as sx

PROFILE = "profile_id long, market string, currency string, product_line string, baseline_orders double, unit_price_local double, baseline_fx_cny double, unit_cogs_cny double, unit_logistics_cny double, platform_fee_rate double, price_elasticity double"
SCEN = "scenario_id long, scenario_name string, fx_change double, logistics_change double, price_change double, cogs_change double"


def profiles(spark, rows=None):
    rows = rows or [(1, "Northland", "NLK", "lamps", 1000.0, 20.0, 8.0, 60.0, 30.0, 0.1, 2.0)]
    return spark.createDataFrame(rows, PROFILE)


def test_hand_worked_results(spark):
    scen = spark.createDataFrame(
        [
            (1, "none", 0.0, 0.0, 0.0, 0.0),
            (2, "fx -5%", -0.05, None, None, None),
            (3, "fx -10%", -0.10, 0.0, 0.0, 0.0),
            (4, "cost shock", 0.0, 0.5, 0.0, 0.4),
            (5, "price +80%", 0.0, 0.0, 0.8, 0.0),
        ],
        SCEN,
    )
    grid = sx.scenario_grid(profiles(spark), scen)
    res = {r.scenario_id: r for r in sx.margin_what_if(grid).collect()}
    expect = {
        1: (160000, 106000, 54000, 0.3375, "low"),
        2: (152000, 105200, 46800, 0.3079, "low"),
        3: (144000, 104400, 39600, 0.2750, "medium"),
        4: (160000, 145000, 15000, 0.0938, "high"),
        5: (0, 0, 0, 0, "high"),
    }
    for sid, (rev, vc, profit, margin, level) in expect.items():
        r = res[sid]
        assert r.revenue_cny == pytest.approx(rev, abs=1e-6)
        assert r.variable_cost == pytest.approx(vc, abs=1e-6)
        assert r.contribution_profit == pytest.approx(profit, abs=1e-6)
        assert r.contribution_margin == pytest.approx(margin, abs=5e-5)
        assert r.pressure_level == level
    impacts = {(r.scenario_id, r.factor): r for r in sx.factor_impacts(grid).collect()}
    assert impacts[(4, "Logistics")].contribution_profit_change_cny == pytest.approx(-15000)
    assert impacts[(4, "COGS")].contribution_profit_change_cny == pytest.approx(-24000)
    assert impacts[(4, "FX")].direction == "unchanged" and impacts[(4, "Price")].contribution_profit_change_cny == 0
    assert all(r.contribution_profit_change_cny == 0 for (s, _), r in impacts.items() if s == 1)


def test_recovery_from_a_loss_reads_high(spark):
    p = profiles(spark, [(2, "m", "c", "p", 100.0, 10.0, 1.0, 9.0, 2.0, 0.0, 0.0)])  # baseline profit -100
    scen = spark.createDataFrame([(1, "cheaper", 0.0, -0.5, 0.0, -0.2)], SCEN)
    r = sx.margin_what_if(sx.scenario_grid(p, scen)).first()
    assert r.contribution_profit > 0 and r.pressure_level == "high"


def test_impact_of_exactly_one_is_unchanged(spark):
    p = profiles(spark, [(1, "m", "c", "p", 1.0, 10.0, 1.0, 1.0, 1.0, 0.0, 0.0)])
    # One order with unit costs of 1: doubling or dropping a cost moves profit by exactly 1.
    scen = spark.createDataFrame([(1, "by one", 0.0, -1.0, 0.0, 1.0), (2, "by two", 0.0, 2.0, 0.0, -2.0)], SCEN)
    got = {(r.scenario_id, r.factor): r.direction for r in sx.factor_impacts(sx.scenario_grid(p, scen)).collect()}
    assert got[(1, "Logistics")] == got[(1, "COGS")] == "unchanged"
    assert (got[(2, "Logistics")], got[(2, "COGS")]) == ("pressures", "improves")


def _brute_force(row, fx, lg, pr, cg):
    counts = {"high": 0, "medium": 0, "low": 0}
    profits = []

    def profit_of(f, l_, p_, c_):
        orders = max(0.0, row[4] * (1.0 - row[10] * p_))
        revenue = orders * (row[5] * (1.0 + p_)) * (row[6] * (1.0 + f))
        vc = orders * (row[7] * (1.0 + c_) + row[8] * (1.0 + l_)) + revenue * row[9]
        return revenue - vc, revenue

    base, _ = profit_of(0.0, 0.0, 0.0, 0.0)
    for f, l_, p_, c_ in itertools.product(fx, lg, pr, cg):
        profit, revenue = profit_of(f / 100.0, l_ / 100.0, p_ / 100.0, c_ / 100.0)
        margin = profit / revenue if revenue != 0 else 0.0
        d = (profit - base) / base if base != 0 else 0.0
        level = "high" if profit <= 0 or margin < 0.10 or d <= -0.30 else (
            "medium" if margin < 0.18 or d <= -0.15 else "low")
        counts[level] += 1
        profits.append(profit)
    return counts, min(profits), max(profits)


def test_grid_sweep_matches_brute_force_on_a_coarse_grid(spark):
    rows = [
        (1, "m", "c", "p", 1000.0, 20.0, 8.0, 60.0, 30.0, 0.1, 2.0),
        (2, "m", "c", "p", 0.0, 10.0, 1.0, 1.0, 1.0, 0.1, 1.0),  # zero orders: zero revenue
        (3, "m", "c", "p", 500.0, 10.0, 1.0, 9.0, 2.0, 0.0, 0.5),  # loses money at baseline
    ]
    ranges = dict(
        fx_range=sx.SliderRange(-4, 4),
        logistics_range=sx.SliderRange(-3, 5),
        price_range=sx.SliderRange(-6, 6),
        cogs_range=sx.SliderRange(-2, 4),
    )
    got = {r.profile_id: r for r in sx.grid_sweep(profiles(spark, rows), **ranges).collect()}
    for row in rows:
        counts, lo, hi = _brute_force(
            row, range(-4, 5), range(-3, 6), range(-6, 7), range(-2, 5)
        )
        g = got[row[0]]
        assert (g.high, g.medium, g.low) == (counts["high"], counts["medium"], counts["low"])
        assert g.min_profit == lo and g.max_profit == hi


def test_best_price_change_prefers_the_smaller_shock_on_ties(spark):
    p = profiles(spark, [(1, "m", "c", "p", 100.0, 10.0, 1.0, 1.0, 1.0, 0.0, 0.0)])  # price elasticity 0
    r = sx.best_price_change(p).first()
    assert r.best_price_change == 0.3  # profit rises with price when demand does not react
    flat = profiles(spark, [(2, "m", "c", "p", 0.0, 10.0, 1.0, 1.0, 1.0, 0.0, 0.0)])
    assert sx.best_price_change(flat).first().best_price_change == -0.3  # all equal: smallest wins


def test_profit_range_matches_brute_force(spark):
    rows = [
        (1, "m", "c", "p", 1000.0, 20.0, 8.0, 60.0, 30.0, 0.1, 2.0),
        (2, "m", "c", "p", 0.0, 10.0, 1.0, 1.0, 1.0, 0.1, 1.0),  # no orders, no profit
        (3, "m", "c", "p", 500.0, 10.0, 1.0, 9.0, 2.0, 0.0, 0.5),  # loses money at baseline
    ]
    ranges = [sx.SliderRange(-4, 4), sx.SliderRange(-3, 5), sx.SliderRange(-6, 6), sx.SliderRange(-2, 4)]
    got = {r.profile_id: r for r in sx.profile_profit_range(profiles(spark, rows), *ranges).collect()}
    for row in rows:
        _, lo, hi = _brute_force(row, *[range(r.low, r.high + 1) for r in ranges])
        assert (got[row[0]].min_profit, got[row[0]].max_profit) == (lo, hi)


def test_breakeven_shocks(spark):
    rows = [
        (1, "m", "c", "p", 1000.0, 20.0, 8.0, 60.0, 30.0, 0.1, 2.0),  # net income 144 against cost 90 an order
        (2, "m", "c", "p", 0.0, 10.0, 1.0, 1.0, 1.0, 0.1, 1.0),  # no orders, no profit
        (3, "m", "c", "p", 500.0, 10.0, 1.0, 20.0, 2.0, 0.0, 0.0),  # logistics alone cannot mend this loss
        (4, "m", "c", "p", 100.0, 10.0, 1.0, 1.0, 1.0, 0.0, 4.0),  # demand ends at +25%, nearer than -80%
    ]
    got = {r.profile_id: tuple(r)[1:] for r in sx.breakeven_shocks(profiles(spark, rows)).collect()}
    assert got[1] == pytest.approx((54000.0, -0.375, 1.8, -0.375, 0.9))
    assert got[2] == (0.0, 0.0, 0.0, 0.0, 0.0)
    assert got[3][:2] == pytest.approx((-6000.0, 1.2)) and got[3][2] is None
    assert got[3][3:] == pytest.approx((1.2, -0.6))
    assert got[4] == pytest.approx((800.0, -0.8, 8.0, 0.25, 8.0))


def test_market_margin_weighs_profiles_by_revenue(spark):
    rows = [
        (1, "Northland", "c", "p", 100.0, 10.0, 1.0, 4.0, 1.0, 0.0, 0.0),  # revenue 1000, profit 500
        (2, "Northland", "c", "p", 10.0, 10.0, 1.0, 10.0, 1.0, 0.0, 0.0),  # revenue 100, profit -10
        (3, "Southland", "c", "p", 0.0, 10.0, 1.0, 1.0, 1.0, 0.0, 0.0),
    ]
    scen = spark.createDataFrame([(1, "none", None, None, None, None)], SCEN)
    got = {r.market: tuple(r)[2:] for r in sx.market_stress(sx.scenario_grid(profiles(spark, rows), scen)).collect()}
    assert got["Northland"] == (2, 1100.0, 490.0, 0.0, 490.0 / 1100.0, 1)
    assert got["Southland"] == (1, 0.0, 0.0, 0.0, 0.0, 1)
