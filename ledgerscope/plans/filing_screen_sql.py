"""Plain-SQL statements of the filing screen, for checking the Spark jobs.

Each constant is a DuckDB query over the landed tables registered as views
under their own names (``filers``, ``filing_documents``). They take a
different route from the Spark plans: DISTINCT ON and row_number instead of
struct maxima, a join-based growth lookup instead of ``lag``.
"""

# Eligible annual USD observations of each company's current document.
ANNUAL_FACTS_SQL = """
WITH latest AS (
  SELECT cik, max(fetched_at) AS fetched_at FROM filing_documents GROUP BY cik
), cur AS (
  SELECT DISTINCT ON (d.cik) d.cik, d.facts
  FROM filing_documents d JOIN latest l ON d.cik = l.cik AND d.fetched_at = l.fetched_at
), entries AS (
  SELECT cik, unnest(facts) AS e FROM cur
), obs AS (
  SELECT cik, e.tag AS tag,
         unnest(generate_series(0, len(e.observations) - 1)) AS pos,
         unnest(e.observations) AS o
  FROM entries WHERE e.taxonomy = 'us-gaap' AND e.unit = 'USD'
)
SELECT cik, tag, CAST(pos AS INTEGER) AS pos, CAST(o.fy AS INTEGER) AS fy, o.val AS val,
       o.filed AS filed, o."end" AS "end"
FROM obs
WHERE o.form = '10-K' AND o.fp = 'FY' AND o.fy IN ('2021', '2022', '2023', '2024') AND o.val IS NOT NULL
"""

# Metric map: metric, tag and preference (0 is preferred).
METRIC_MAP_SQL = """
SELECT * FROM (VALUES
  ('assets_usd', 'Assets', 0),
  ('liabilities_usd', 'Liabilities', 0),
  ('current_assets_usd', 'AssetsCurrent', 0),
  ('current_liabilities_usd', 'LiabilitiesCurrent', 0),
  ('operating_cashflow_usd', 'NetCashProvidedByUsedInOperatingActivities', 0),
  ('revenue_usd', 'RevenueFromContractWithCustomerExcludingAssessedTax', 0),
  ('revenue_usd', 'Revenues', 1),
  ('revenue_usd', 'SalesRevenueNet', 2),
  ('net_income_usd', 'NetIncomeLoss', 0),
  ('net_income_usd', 'ProfitLoss', 1),
  ('equity_usd', 'StockholdersEquity', 0),
  ('equity_usd', 'StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest', 1)
) AS m(metric, tag, priority)
"""

RESOLVE_FACTS_SQL = f"""
WITH facts AS ({ANNUAL_FACTS_SQL}), mm AS ({METRIC_MAP_SQL}),
ranked AS (
  SELECT f.cik, f.fy AS fiscal_year, mm.metric, f.tag, f.val,
         row_number() OVER (PARTITION BY f.cik, f.fy, mm.metric
                            ORDER BY mm.priority, coalesce(f.filed, '') DESC, coalesce(f."end", '') DESC, f.pos) AS rn
  FROM facts f JOIN mm ON f.tag = mm.tag
)
SELECT cik, CAST(fiscal_year AS INTEGER) AS fiscal_year, metric, tag, val FROM ranked WHERE rn = 1
"""

# The same winners with the period they report.
_WINNERS_SQL = RESOLVE_FACTS_SQL.replace("f.tag, f.val,", 'f.tag, f.val, f."end" AS period_end,').replace("metric, tag, val FROM", "metric, tag, val, period_end FROM")

FACTS_TO_PANEL_SQL = f"""
WITH resolved AS ({RESOLVE_FACTS_SQL}),
wide AS (
  SELECT cik, fiscal_year,
    max(CASE WHEN metric = 'assets_usd' THEN val END) AS assets_usd,
    max(CASE WHEN metric = 'liabilities_usd' THEN val END) AS liabilities_usd,
    max(CASE WHEN metric = 'current_assets_usd' THEN val END) AS current_assets_usd,
    max(CASE WHEN metric = 'current_liabilities_usd' THEN val END) AS current_liabilities_usd,
    max(CASE WHEN metric = 'operating_cashflow_usd' THEN val END) AS operating_cashflow_usd,
    max(CASE WHEN metric = 'revenue_usd' THEN val END) AS revenue_usd,
    max(CASE WHEN metric = 'net_income_usd' THEN val END) AS net_income_usd,
    max(CASE WHEN metric = 'equity_usd' THEN val END) AS equity_usd,
    count(*) AS n_metrics
  FROM resolved GROUP BY cik, fiscal_year
), cur AS (
  SELECT DISTINCT ON (d.cik) d.cik, d.entity_name
  FROM filing_documents d
  JOIN (SELECT cik, max(fetched_at) AS fetched_at FROM filing_documents GROUP BY cik) l
    ON d.cik = l.cik AND d.fetched_at = l.fetched_at
  WHERE d.facts IS NOT NULL
)
SELECT f.ticker, coalesce(c.entity_name, f.company_name) AS company_name, f.industry,
       CAST(w.fiscal_year AS INTEGER) AS fiscal_year, f.cik,
       replace('https://data.sec.gov/api/xbrl/companyfacts/CIK{{cik}}.json', '{{cik}}', f.cik) AS source_url,
       '1970-01-01T00:00:00+00:00' AS downloaded_at_utc,
       w.assets_usd, w.liabilities_usd, w.current_assets_usd, w.current_liabilities_usd,
       w.operating_cashflow_usd, w.revenue_usd, w.net_income_usd, w.equity_usd
FROM wide w JOIN filers f ON f.cik = w.cik JOIN cur c ON c.cik = w.cik
WHERE w.n_metrics = 8
"""

# Division with the screen's zero rule: +/-infinity by the numerator's sign, NULL for 0/0.
_DIV = (
    "CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL WHEN {b} <> 0 THEN {a} / {b} "
    "WHEN {a} > 0 THEN 'inf'::DOUBLE WHEN {a} < 0 THEN '-inf'::DOUBLE END"
)


def _div(a: str, b: str) -> str:
    return _DIV.format(a=a, b=b)


FINANCIAL_RATIOS_SQL = f"""
WITH p AS ({FACTS_TO_PANEL_SQL}),
prev AS (
  SELECT a.ticker, a.fiscal_year, b.revenue_usd AS prev_revenue
  FROM p a LEFT JOIN p b ON a.ticker = b.ticker
   AND b.fiscal_year = (SELECT max(c.fiscal_year) FROM p c WHERE c.ticker = a.ticker AND c.fiscal_year < a.fiscal_year)
)
SELECT p.*, {_div('liabilities_usd', 'assets_usd')} AS debt_ratio,
       {_div('current_assets_usd', 'current_liabilities_usd')} AS current_ratio,
       {_div('operating_cashflow_usd', 'liabilities_usd')} AS cashflow_to_liabilities,
       {_div('p.revenue_usd', 'prev.prev_revenue')} - 1 AS revenue_growth,
       {_div('net_income_usd', 'equity_usd')} AS roe,
       {_div('net_income_usd', 'p.revenue_usd')} AS net_profit_margin
FROM p JOIN prev ON p.ticker = prev.ticker AND p.fiscal_year = prev.fiscal_year
"""


def _rise(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE least(greatest(({x} - {lo}e0) / ({hi}e0 - {lo}e0), 0e0), 1e0) END"


def _fall(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE least(greatest(1e0 - ({x} - {lo}e0) / ({hi}e0 - {lo}e0), 0e0), 1e0) END"


SCORED_SQL = f"""
WITH r AS ({FINANCIAL_RATIOS_SQL}),
s AS (
  SELECT r.*, round_even(((((((0.30e0 * {_rise('debt_ratio', 0.35, 0.85)})
      + 0.20e0 * {_fall('current_ratio', 0.80, 2.20)})
      + 0.22e0 * {_fall('cashflow_to_liabilities', 0.02, 0.35)})
      + 0.13e0 * {_fall('revenue_growth', -0.20, 0.22)})
      + 0.15e0 * {_fall('roe', -0.03, 0.18)}) * 100e0) * 10e0, 0) / 10e0 AS financial_watch_score
  FROM r WHERE revenue_growth IS NOT NULL
)
SELECT s.*,
  CASE WHEN financial_watch_score >= 65 THEN 'High watch' WHEN financial_watch_score >= 40 THEN 'Medium watch'
       ELSE 'Low watch' END AS attention_level,
  coalesce(nullif(concat_ws('; ',
    CASE WHEN debt_ratio >= 0.70e0 THEN 'high leverage' END,
    CASE WHEN current_ratio < 1e0 THEN 'current ratio below 1' END,
    CASE WHEN cashflow_to_liabilities < 0.05e0 THEN 'weak operating cash flow coverage' END,
    CASE WHEN revenue_growth < 0 THEN 'revenue decline' END,
    CASE WHEN roe < 0 THEN 'negative ROE' END), ''), 'no rule-based attention flag') AS attention_flags,
  CASE WHEN financial_watch_score >= 65 THEN 'Priority 1 - manual context review'
       WHEN financial_watch_score >= 40 THEN 'Priority 2 - monitor' ELSE 'No priority flag' END AS review_priority
FROM s
"""

WATCH_SCORE_SQL = f"""
SELECT ticker, fiscal_year, financial_watch_score, attention_level, attention_flags, review_priority
FROM ({SCORED_SQL})
"""

WATCH_LIST_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT fiscal_year,
       CAST(row_number() OVER (ORDER BY financial_watch_score DESC NULLS LAST, ticker) AS INTEGER) AS position,
       ticker, company_name, industry, financial_watch_score, attention_level, attention_flags
FROM s WHERE fiscal_year = (SELECT max(fiscal_year) FROM s)
"""

WATCH_TOP_SQL = f"""
SELECT position, ticker, company_name, industry, financial_watch_score, attention_level, attention_flags
FROM ({WATCH_LIST_SQL}) WHERE position <= 10
"""

INDUSTRY_SUMMARY_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, industry, count(*) AS observations,
       round_even(avg(financial_watch_score) * 1000e0, 0) / 1000e0 AS average_watch_score,
       round_even(avg(CASE WHEN attention_level = 'High watch' THEN 1e0 ELSE 0e0 END) * 1000e0, 0) / 1000e0
         AS high_watch_share
FROM s WHERE industry IS NOT NULL GROUP BY fiscal_year, industry
"""

MISSING_COMPANIES_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (d.cik) d.cik, d.facts IS NOT NULL AS readable
  FROM filing_documents d
  JOIN (SELECT cik, max(fetched_at) AS fetched_at FROM filing_documents GROUP BY cik) l
    ON d.cik = l.cik AND d.fetched_at = l.fetched_at
)
SELECT f.cik, f.ticker, f.company_name FROM filers f LEFT JOIN cur c ON f.cik = c.cik
WHERE c.cik IS NULL OR NOT c.readable
"""

INGEST_REJECTS_SQL = f"""
WITH m AS ({MISSING_COMPANIES_SQL}), p AS ({FACTS_TO_PANEL_SQL}),
years AS (SELECT * FROM (VALUES (2021), (2022), (2023), (2024)) y(fiscal_year))
SELECT f.ticker, f.cik, CAST(NULL AS INTEGER) AS fiscal_year, 'no readable document' AS reason
FROM filers f WHERE f.cik IN (SELECT cik FROM m)
UNION ALL
SELECT f.ticker, f.cik, CAST(y.fiscal_year AS INTEGER), 'incomplete metrics'
FROM filers f CROSS JOIN years y
WHERE f.cik NOT IN (SELECT cik FROM m)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.ticker = f.ticker AND p.fiscal_year = y.fiscal_year)
"""

WATCH_KPIS_SQL = f"""
WITH s AS ({SCORED_SQL}), mx AS (SELECT max(fiscal_year) AS y FROM s)
SELECT CAST((SELECT y FROM mx) AS INTEGER) AS latest_year,
       (SELECT count(*) FROM s WHERE fiscal_year = (SELECT y FROM mx)) AS companies_latest,
       (SELECT count(*) FROM s WHERE fiscal_year = (SELECT y FROM mx) AND attention_level = 'High watch')
         AS high_watch_latest,
       CAST((SELECT min(fiscal_year) FROM s) AS INTEGER) AS first_year,
       CAST((SELECT max(fiscal_year) FROM s) AS INTEGER) AS last_year
"""

WATCH_LEVEL_TRANSITIONS_SQL = f"""
WITH s AS ({SCORED_SQL}),
pairs AS (
  SELECT b.fiscal_year, a.attention_level AS from_level, b.attention_level AS to_level
  FROM s b JOIN s a ON a.ticker = b.ticker
   AND a.fiscal_year = (SELECT max(c.fiscal_year) FROM s c WHERE c.ticker = b.ticker AND c.fiscal_year < b.fiscal_year)
)
SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, from_level, to_level, count(*) AS companies
FROM pairs GROUP BY ALL
"""

FINANCIAL_RATIOS_ONLY_SQL = f"""
SELECT ticker, fiscal_year, debt_ratio, current_ratio, cashflow_to_liabilities, revenue_growth, roe, net_profit_margin
FROM ({FINANCIAL_RATIOS_SQL})
"""

SCREEN_COVERAGE_SQL = f"""
WITH p AS ({FACTS_TO_PANEL_SQL}), s AS ({SCORED_SQL})
SELECT (SELECT count(*) FROM p) AS panel_rows, (SELECT count(*) FROM s) AS scored_rows,
       CAST((SELECT max(fiscal_year) FROM s) AS INTEGER) AS latest_year,
       (SELECT count(*) FROM s WHERE attention_level = 'High watch') AS high_watch_rows
"""

INGEST_AUDIT_SQL = f"""
WITH p AS ({FACTS_TO_PANEL_SQL}), r AS ({INGEST_REJECTS_SQL}), m AS ({MISSING_COMPANIES_SQL})
SELECT (SELECT count(*) FROM filers) AS requested_companies,
       (SELECT count(*) FROM filers) - (SELECT count(*) FROM m) AS readable_companies,
       (SELECT count(*) FROM p) AS complete_rows, (SELECT count(*) FROM r) AS rejected_rows,
       4 AS requested_years
"""

SCORED_TABLES_PUBLISH_SQL = f"""
SELECT 'panel_with_ratios' AS table_name, count(*) AS rows FROM ({FINANCIAL_RATIOS_SQL})
UNION ALL SELECT 'scored', count(*) FROM ({SCORED_SQL})
UNION ALL SELECT 'watch_list', count(*) FROM ({WATCH_LIST_SQL})
"""


def _percentile(ratio: str) -> str:
    """Share of the group's other rows with a smaller ratio, counted row by row."""
    group = "FROM r g WHERE g.fiscal_year = r.fiscal_year AND g.industry = r.industry"
    return (
        f"CASE WHEN r.{ratio} IS NOT NULL THEN (SELECT count(*) {group} AND g.{ratio} < r.{ratio}) "
        f"/ nullif(greatest((SELECT count(g.{ratio}) {group}) - 1, 0), 0)::DOUBLE END AS {ratio}_percentile"
    )


PANEL_INDUSTRY_PEERS_SQL = f"""
WITH r AS ({FINANCIAL_RATIOS_SQL}), s AS ({WATCH_SCORE_SQL})
SELECT r.ticker, r.fiscal_year, r.industry,
       CASE WHEN r.industry IS NOT NULL THEN count(*) OVER (PARTITION BY r.fiscal_year, r.industry) - 1 END AS peers,
       s.financial_watch_score,
       {_percentile('debt_ratio')}, {_percentile('current_ratio')}, {_percentile('cashflow_to_liabilities')},
       {_percentile('revenue_growth')}, {_percentile('roe')}, {_percentile('net_profit_margin')}
FROM r LEFT JOIN s ON r.ticker = s.ticker AND r.fiscal_year = s.fiscal_year
"""

_REPORTED_FIGURES_SQL = f"""
WITH latest AS (
  SELECT cik, max(fetched_at) AS fetched_at FROM filing_documents GROUP BY cik
), cur AS (
  SELECT DISTINCT ON (d.cik) d.cik, d.facts
  FROM filing_documents d JOIN latest l ON d.cik = l.cik AND d.fetched_at = l.fetched_at
), entries AS (
  SELECT cik, unnest(facts) AS e FROM cur
), obs AS (
  SELECT cik, e.tag AS tag, unnest(e.observations) AS o
  FROM entries WHERE e.taxonomy = 'us-gaap' AND e.unit = 'USD' AND e.tag IN (SELECT tag FROM ({METRIC_MAP_SQL}))
)
SELECT cik, tag, o.form AS form, o."end" AS period_end, o.filed AS filed, o.val AS val
FROM obs
WHERE o.fp = 'FY' AND o.form IN ('10-K', '10-K/A') AND o.val IS NOT NULL AND o.filed IS NOT NULL
  AND o."end" IS NOT NULL
"""

# Figures whose first and latest filings differ; of several values filed on one date the greatest stands.
RESTATED_FACTS_SQL = f"""
WITH dated AS (
  SELECT cik, tag, period_end, filed, max(val) AS val FROM ({_REPORTED_FIGURES_SQL}) GROUP BY ALL
), figures AS (
  SELECT cik, tag, period_end, min(filed) AS first_filed, arg_min(val, filed) AS first_val,
         max(filed) AS latest_filed, arg_max(val, filed) AS latest_val
  FROM dated GROUP BY cik, tag, period_end
)
SELECT *, CASE WHEN first_val <> 0 THEN (latest_val - first_val) / abs(first_val) END AS relative_change
FROM figures WHERE first_val <> latest_val
"""

PANEL_GAP_FILL_SQL = f"""
WITH m AS ({MISSING_COMPANIES_SQL}), mm AS ({METRIC_MAP_SQL}),
wanted AS (
  SELECT f.cik, f.ticker, f.fiscal_year_end_month AS last_month, y.fiscal_year, k.metric
  FROM filers f, (VALUES (2021), (2022), (2023), (2024)) y(fiscal_year), (SELECT DISTINCT metric FROM mm) k
  WHERE f.cik NOT IN (SELECT cik FROM m)
), gaps AS (
  SELECT w.*, CASE WHEN v.val IS NULL THEN 'missing' ELSE 'other period' END AS problem
  FROM wanted w LEFT JOIN ({_WINNERS_SQL}) v ON v.cik = w.cik AND v.fiscal_year = w.fiscal_year AND v.metric = w.metric
  WHERE v.val IS NULL OR coalesce(strftime(TRY_CAST(v.period_end AS DATE), '%Y-%m'), '') <> printf('%04d-%02d', w.fiscal_year, w.last_month)
), filled AS (
  SELECT g.*, c.tag, c.form, c.filed, c.val,
         row_number() OVER (PARTITION BY g.cik, g.fiscal_year, g.metric
                            ORDER BY c.priority, c.filed DESC, c.val DESC, c.form) AS rn
  FROM gaps g LEFT JOIN (SELECT * FROM ({_REPORTED_FIGURES_SQL}) JOIN mm USING (tag)) c
    ON c.cik = g.cik AND c.metric = g.metric
   AND strftime(TRY_CAST(c.period_end AS DATE), '%Y-%m') = printf('%04d-%02d', g.fiscal_year, g.last_month)
)
SELECT ticker, cik, fiscal_year, metric, problem, tag, form, filed, val,
       bool_and(tag IS NOT NULL) OVER (PARTITION BY cik, fiscal_year) AS completes_year
FROM filled WHERE rn = 1
"""

_RESTATED_SQL = f"""
WITH latest AS (
  SELECT cik, tag, period_end, arg_max(val, (filed, val)) AS latest FROM ({_REPORTED_FIGURES_SQL}) GROUP BY ALL
)
SELECT w.cik, w.fiscal_year, w.metric, w.tag, w.val AS before, coalesce(l.latest, w.val) AS val
FROM ({_WINNERS_SQL}) w LEFT JOIN latest l ON l.cik = w.cik AND l.tag = w.tag AND l.period_end = w.period_end
"""

RESTATED_WATCH_SCORES_SQL = f"""
WITH a AS ({SCORED_SQL}),
b AS ({SCORED_SQL.replace(RESOLVE_FACTS_SQL, _RESTATED_SQL).replace("FROM r WHERE revenue_growth IS NOT NULL", "FROM r")}),
n AS (SELECT cik, fiscal_year, CAST(count(*) FILTER (WHERE val <> before) AS INTEGER) AS n FROM ({_RESTATED_SQL}) GROUP BY ALL)
SELECT a.ticker, a.fiscal_year, a.financial_watch_score, a.attention_level, b.financial_watch_score AS restated_score,
       b.attention_level AS restated_level, n.n AS restated_metrics
FROM a JOIN b ON a.ticker = b.ticker AND a.fiscal_year = b.fiscal_year JOIN n ON n.cik = a.cik AND n.fiscal_year = a.fiscal_year
"""

COMPARABLE_COMPANIES_SQL = f"""
WITH p AS (SELECT * FROM ({FACTS_TO_PANEL_SQL}) WHERE assets_usd > 0 AND industry IS NOT NULL), s AS ({WATCH_SCORE_SQL}),
r AS (
  SELECT a.ticker, a.fiscal_year, b.ticker AS peer_ticker,
         greatest(a.assets_usd, b.assets_usd) / least(a.assets_usd, b.assets_usd) AS size_ratio,
         CAST(row_number() OVER (PARTITION BY a.ticker, a.fiscal_year
              ORDER BY greatest(a.assets_usd, b.assets_usd) / least(a.assets_usd, b.assets_usd), b.ticker) AS INTEGER) AS position
  FROM p a JOIN p b ON a.fiscal_year = b.fiscal_year AND a.industry = b.industry AND a.ticker <> b.ticker
)
SELECT r.ticker, r.fiscal_year, position, peer_ticker, size_ratio, x.financial_watch_score, y.financial_watch_score AS peer_watch_score
FROM r LEFT JOIN s x ON x.ticker = r.ticker AND x.fiscal_year = r.fiscal_year
LEFT JOIN s y ON y.ticker = r.peer_ticker AND y.fiscal_year = r.fiscal_year
WHERE position <= 10
"""
