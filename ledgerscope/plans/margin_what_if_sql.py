"""Plain-SQL statements of the what-if jobs, for checking the Spark plans.

DuckDB queries over ``market_profiles`` and ``shock_scenarios``. The baseline
is a separate evaluation joined back by profile, where the Spark job
evaluates it inline.
"""


def _model(p: str, fx: str, lg: str, pr: str, cg: str) -> str:
    """Model outputs as a SELECT list over profile alias ``p`` and shock expressions."""
    orders = f"greatest(0e0, {p}.baseline_orders * (1e0 - {p}.price_elasticity * {pr}))"
    price = f"({p}.unit_price_local * (1e0 + {pr}))"
    fx_rate = f"({p}.baseline_fx_cny * (1e0 + {fx}))"
    cogs = f"({p}.unit_cogs_cny * (1e0 + {cg}))"
    logistics = f"({p}.unit_logistics_cny * (1e0 + {lg}))"
    revenue = f"({orders} * {price} * {fx_rate})"
    vc = f"({orders} * ({cogs} + {logistics}) + {revenue} * {p}.platform_fee_rate)"
    profit = f"({revenue} - {vc})"
    margin = f"(CASE WHEN {revenue} <> 0 THEN {profit} / {revenue} ELSE 0e0 END)"
    return (
        f"{orders} AS orders, {price} AS unit_price_local, {fx_rate} AS fx_rate_cny, {cogs} AS unit_cogs_cny, "
        f"{logistics} AS unit_logistics_cny, {revenue} AS revenue_cny, {vc} AS variable_cost, "
        f"{profit} AS contribution_profit, {margin} AS contribution_margin"
    )


SCENARIO_GRID_SQL = """
SELECT p.profile_id, s.scenario_id, coalesce(s.fx_change, 0e0) AS fx_change,
       coalesce(s.logistics_change, 0e0) AS logistics_change, coalesce(s.price_change, 0e0) AS price_change,
       coalesce(s.cogs_change, 0e0) AS cogs_change
FROM market_profiles p CROSS JOIN shock_scenarios s
"""

SCENARIO_RESULTS_SQL = f"""
SELECT g.profile_id, g.scenario_id,
       {_model('p', 'g.fx_change', 'g.logistics_change', 'g.price_change', 'g.cogs_change')}
FROM ({SCENARIO_GRID_SQL}) g JOIN market_profiles p USING (profile_id)
"""

BASELINE_SQL = f"""
SELECT p.profile_id, {_model('p', '0e0', '0e0', '0e0', '0e0')} FROM market_profiles p
"""

SCENARIO_DELTAS_SQL = f"""
SELECT r.profile_id, r.scenario_id, r.revenue_cny - b.revenue_cny AS revenue_change,
       r.contribution_profit - b.contribution_profit AS profit_change, r.orders - b.orders AS orders_change,
       b.contribution_profit AS baseline_profit, b.contribution_margin AS baseline_margin
FROM ({SCENARIO_RESULTS_SQL}) r JOIN ({BASELINE_SQL}) b USING (profile_id)
"""

_LEVEL = """
CASE WHEN r.contribution_profit <= 0 OR r.contribution_margin < 0.10e0
          OR (CASE WHEN b.contribution_profit <> 0
                   THEN (r.contribution_profit - b.contribution_profit) / b.contribution_profit ELSE 0e0 END) <= -0.30e0
     THEN 'high'
     WHEN r.contribution_margin < 0.18e0
          OR (CASE WHEN b.contribution_profit <> 0
                   THEN (r.contribution_profit - b.contribution_profit) / b.contribution_profit ELSE 0e0 END) <= -0.15e0
     THEN 'medium' ELSE 'low' END
"""

MARGIN_WHAT_IF_SQL = f"""
SELECT r.*, r.revenue_cny - b.revenue_cny AS revenue_change,
       r.contribution_profit - b.contribution_profit AS profit_change, r.orders - b.orders AS orders_change,
       b.contribution_margin AS baseline_margin, {_LEVEL} AS pressure_level
FROM ({SCENARIO_RESULTS_SQL}) r JOIN ({BASELINE_SQL}) b USING (profile_id)
"""

FACTOR_IMPACTS_SQL = f"""
WITH g AS ({SCENARIO_GRID_SQL}), b AS ({BASELINE_SQL}),
f AS (
  SELECT g.profile_id, g.scenario_id, x.factor, x.fx, x.lg, x.pr, x.cg
  FROM g, LATERAL (VALUES ('FX', g.fx_change, 0e0, 0e0, 0e0), ('Logistics', 0e0, g.logistics_change, 0e0, 0e0),
                          ('Price', 0e0, 0e0, g.price_change, 0e0), ('COGS', 0e0, 0e0, 0e0, g.cogs_change))
       AS x(factor, fx, lg, pr, cg)
), m AS (
  SELECT f.profile_id, f.scenario_id, f.factor, {_model('p', 'f.fx', 'f.lg', 'f.pr', 'f.cg')}
  FROM f JOIN market_profiles p USING (profile_id)
)
SELECT m.profile_id, m.scenario_id, m.factor, m.contribution_profit - b.contribution_profit AS contribution_profit_change_cny,
       CASE WHEN m.contribution_profit - b.contribution_profit > 1 THEN 'improves'
            WHEN m.contribution_profit - b.contribution_profit < -1 THEN 'pressures' ELSE 'unchanged' END AS direction
FROM m JOIN b USING (profile_id)
"""

BEST_PRICE_CHANGE_SQL = f"""
WITH s AS (
  SELECT p.profile_id, k AS pct, {_model('p', '0e0', '0e0', 'k / 100e0', '0e0')}
  FROM market_profiles p, range(-30, 31) t(k)
), b AS ({BASELINE_SQL}),
ranked AS (
  SELECT profile_id, pct, contribution_profit,
         row_number() OVER (PARTITION BY profile_id ORDER BY contribution_profit DESC, pct) AS rn FROM s
)
SELECT r.profile_id, r.pct / 100e0 AS best_price_change, r.contribution_profit AS best_profit,
       b.contribution_profit AS baseline_profit
FROM ranked r JOIN b USING (profile_id) WHERE rn = 1
"""

SCENARIO_EXPORT_SQL = f"""
SELECT w.profile_id, w.scenario_id, p.market, g.fx_change, g.logistics_change, g.price_change, g.cogs_change,
       w.orders, w.revenue_cny, w.contribution_profit, w.contribution_margin, w.pressure_level
FROM ({MARGIN_WHAT_IF_SQL}) w JOIN ({SCENARIO_GRID_SQL}) g USING (profile_id, scenario_id)
JOIN market_profiles p USING (profile_id)
"""

MARKET_STRESS_SQL = f"""
SELECT w.scenario_id, p.market, count(*) AS profiles, sum(w.revenue_cny) AS revenue_cny,
       sum(w.contribution_profit) AS contribution_profit, sum(w.profit_change) AS profit_change,
       CASE WHEN sum(w.revenue_cny) <> 0 THEN sum(w.contribution_profit) / sum(w.revenue_cny) ELSE 0e0 END
         AS contribution_margin,
       count(*) FILTER (w.pressure_level = 'high') AS high_pressure_profiles
FROM ({MARGIN_WHAT_IF_SQL}) w JOIN market_profiles p USING (profile_id)
GROUP BY ALL
"""
