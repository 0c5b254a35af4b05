"""Plain-SQL statements of the retail jobs, for checking the Spark plans.

DuckDB queries over the landed ``invoice_lines`` view. Ranks use ordinary
``row_number`` windows over all customers, a route the Spark job avoids at
scale but which states the rule directly.
"""

TYPED_LINES_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(Quantity, '^[ \t]+|[ \t]+$', '', 'g') AS q_txt,
         regexp_replace(UnitPrice, '^[ \t]+|[ \t]+$', '', 'g') AS p_txt,
         regexp_replace(CustomerID, '^[ \t]+|[ \t]+$', '', 'g') AS c_txt
  FROM invoice_lines
), typed AS (
  SELECT coalesce(regexp_replace(InvoiceNo, '^[ \t]+|[ \t]+$', '', 'g'), 'nan') AS invoice_no,
         StockCode AS stock_code,
         CASE WHEN regexp_full_match(q_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(q_txt AS DECIMAL(20,7)) END AS q_exact,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
              THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
         CASE WHEN regexp_full_match(p_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(p_txt AS DECIMAL(20,9)) END AS p_exact,
         CASE WHEN regexp_full_match(c_txt, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(c_txt, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS customer_id,
         Country AS country, ingested_at
  FROM t
)
SELECT *, CAST(q_exact AS DOUBLE) AS quantity, CAST(p_exact AS DOUBLE) AS unit_price,
       NOT (starts_with(invoice_no, 'C') OR invoice_ts IS NULL OR q_exact IS NULL OR p_exact IS NULL
            OR customer_id IS NULL OR q_exact <= 0 OR p_exact <= 0) AS is_valid
FROM typed
"""

COERCE_TRANSACTIONS_SQL = f"""
SELECT invoice_no, stock_code, quantity, invoice_ts, unit_price, customer_id, country, is_valid
FROM ({TYPED_LINES_SQL})
"""

CLEAN_LINES_SQL = f"""
SELECT *, quantity * unit_price AS revenue, CAST(q_exact AS DECIMAL(20,7)) * CAST(p_exact AS DECIMAL(20,9)) AS revenue_exact,
       strftime(invoice_ts, '%Y-%m') AS month
FROM ({TYPED_LINES_SQL}) WHERE is_valid
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT invoice_no, stock_code, quantity, invoice_ts, unit_price, customer_id, country, revenue, month
FROM ({CLEAN_LINES_SQL})
"""


def _money(x: str) -> str:
    return f"round_even(CAST({x} AS DOUBLE) * 100e0, 0) / 100e0"


RETAIL_OVERVIEW_SQL = f"""
WITH t AS ({TYPED_LINES_SQL})
SELECT count(*) AS raw_rows, count(*) FILTER (WHERE is_valid) AS clean_rows,
       count(*) - count(*) FILTER (WHERE is_valid) AS excluded_rows,
       CAST(min(invoice_ts) FILTER (WHERE is_valid) AS DATE) AS date_start,
       CAST(max(invoice_ts) FILTER (WHERE is_valid) AS DATE) AS date_end,
       count(DISTINCT customer_id) FILTER (WHERE is_valid) AS customers,
       count(DISTINCT invoice_no) FILTER (WHERE is_valid) AS orders,
       {_money('sum(CAST(q_exact AS DECIMAL(20,7)) * CAST(p_exact AS DECIMAL(20,9))) FILTER (WHERE is_valid)')} AS revenue
FROM t
"""

MONTHLY_KPIS_SQL = f"""
SELECT month, {_money('sum(revenue_exact)')} AS revenue, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers,
       {_money('CAST(sum(revenue_exact) AS DOUBLE) / count(DISTINCT invoice_no)')} AS average_order_value
FROM ({CLEAN_LINES_SQL}) GROUP BY month
"""

_COUNTRY_BASE = f"""
WITH c AS ({CLEAN_LINES_SQL}), total AS (SELECT sum(revenue_exact) AS t FROM c)
SELECT country, sum(revenue_exact) AS rev, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue_exact) AS DOUBLE) / (SELECT CAST(t AS DOUBLE) FROM total) AS share
FROM c WHERE country IS NOT NULL GROUP BY country
"""

COUNTRY_KPIS_SQL = f"""
SELECT country, {_money('rev')} AS revenue, orders, customers,
       round_even(share * 1000000e0, 0) / 1000000e0 AS share_of_revenue
FROM ({_COUNTRY_BASE})
"""

TOP_COUNTRIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rev DESC, country) AS INTEGER) AS position, country,
         {_money('rev')} AS revenue, orders, customers,
         round_even(share * 1000000e0, 0) / 1000000e0 AS share_of_revenue
  FROM ({_COUNTRY_BASE})
) WHERE position <= 12
"""

COUNTRY_MONTH_KPIS_SQL = f"""
SELECT country, month, {_money('sum(revenue_exact)')} AS revenue, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers
FROM ({CLEAN_LINES_SQL}) WHERE country IS NOT NULL GROUP BY country, month
"""

REVENUE_VS_PEAK_SQL = f"""
WITH m AS ({MONTHLY_KPIS_SQL})
SELECT month, revenue, revenue / greatest((SELECT max(revenue) FROM m), 1e0) AS ratio_to_peak FROM m
"""

CANCELLATION_RATES_SQL = f"""
SELECT country, count(*) AS lines, count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled_lines,
       round_even(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) / count(*) * 1000000e0, 0) / 1000000e0
         AS cancelled_share
FROM ({TYPED_LINES_SQL}) WHERE country IS NOT NULL GROUP BY country
"""

PRODUCT_REVENUE_TOP_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(revenue_exact) DESC, stock_code) AS INTEGER) AS position,
         stock_code, {_money('sum(revenue_exact)')} AS revenue, CAST(sum(q_exact) AS DOUBLE) AS units,
         count(DISTINCT invoice_no) AS orders
  FROM ({CLEAN_LINES_SQL}) GROUP BY stock_code
) WHERE position <= 20
"""

CUSTOMER_RFM_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
m AS (
  SELECT customer_id, max(invoice_ts) AS last_purchase,
         CAST(date_diff('day', CAST(max(invoice_ts) AS DATE),
              (SELECT CAST(max(invoice_ts) AS DATE) FROM c) + INTERVAL 1 DAY) AS INTEGER) AS recency_days,
         count(DISTINCT invoice_no) AS frequency, sum(revenue_exact) AS monetary_exact
  FROM c GROUP BY customer_id
), r AS (
  SELECT *, row_number() OVER (ORDER BY recency_days, customer_id) AS rr,
            row_number() OVER (ORDER BY frequency, customer_id) AS fr,
            row_number() OVER (ORDER BY monetary_exact, customer_id) AS mr,
            count(*) OVER () AS n
  FROM m
), q AS (
  SELECT *,
    CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(4.0 * (rr - 1) / (n - 1)) AS INTEGER)) END AS recency_quartile,
    CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(4.0 * (fr - 1) / (n - 1)) AS INTEGER)) END AS frequency_quartile,
    CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(4.0 * (mr - 1) / (n - 1)) AS INTEGER)) END AS monetary_quartile
  FROM r
)
SELECT customer_id, last_purchase, recency_days, frequency, CAST(monetary_exact AS DOUBLE) AS monetary,
       recency_quartile, frequency_quartile, monetary_quartile,
       CASE WHEN recency_quartile <= 2 AND frequency_quartile >= 3 AND monetary_quartile >= 3 THEN 'High-value active'
            WHEN recency_quartile = 4 THEN 'At-risk'
            WHEN frequency_quartile >= 3 THEN 'Repeat purchaser'
            ELSE 'Developing' END AS segment
FROM q
"""

SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customers, {_money('sum(CAST(monetary AS DECIMAL(38,14)))')} AS revenue
FROM ({CUSTOMER_RFM_SQL}) GROUP BY segment
"""

SEGMENT_BY_COUNTRY_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
last_ts AS (SELECT customer_id, max(invoice_ts) AS ts FROM c GROUP BY customer_id),
cc AS (
  SELECT l.customer_id, min(c.country) AS country
  FROM last_ts l JOIN c ON c.customer_id = l.customer_id AND c.invoice_ts = l.ts
  GROUP BY l.customer_id
)
SELECT cc.country, r.segment, count(*) AS customers
FROM ({CUSTOMER_RFM_SQL}) r JOIN cc ON r.customer_id = cc.customer_id
GROUP BY cc.country, r.segment
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, month FROM ({CLEAN_LINES_SQL})),
co AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
sz AS (SELECT cohort_month, count(*) AS cohort_customers FROM co GROUP BY cohort_month),
x AS (
  SELECT co.cohort_month,
         (CAST(substr(a.month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.month, 6, 2) AS INTEGER))
         - (CAST(substr(co.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(co.cohort_month, 6, 2) AS INTEGER))
           AS months_since
  FROM a JOIN co USING (customer_id)
)
SELECT x.cohort_month, CAST(months_since AS INTEGER) AS months_since, count(*) AS active_customers,
       sz.cohort_customers, round_even(count(*) / sz.cohort_customers * 1000000e0, 0) / 1000000e0 AS retention
FROM x JOIN sz USING (cohort_month) GROUP BY x.cohort_month, months_since, sz.cohort_customers
"""

DEMAND_ELASTICITY_FIT_SQL = f"""
SELECT stock_code, count(*) AS lines, -regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM ({CLEAN_LINES_SQL}) GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT unit_price) >= 2
"""


# Every stock code holding at least 1% of clean lines, with its exact line count.
APPROX_TOP_PRODUCTS_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT stock_code, count(*) AS est_lines FROM c GROUP BY stock_code
HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)
"""

TOP_COUNTRY_MONTHLY_SQL = f"""
WITH best AS (SELECT country FROM ({_COUNTRY_BASE}) ORDER BY rev DESC, country LIMIT 1)
SELECT * FROM ({COUNTRY_MONTH_KPIS_SQL}) WHERE country IN (SELECT country FROM best)
"""

RETAIL_OUTPUT_CHECKS_SQL = f"""
WITH o AS ({RETAIL_OVERVIEW_SQL}), m AS ({MONTHLY_KPIS_SQL}), c AS ({TOP_COUNTRIES_SQL}), s AS ({SEGMENT_SUMMARY_SQL})
SELECT 'raw_gt_clean' AS check_name, (SELECT raw_rows > clean_rows FROM o) AS passed
UNION ALL SELECT 'clean_positive', (SELECT clean_rows > 0 FROM o)
UNION ALL SELECT 'totals_positive', (SELECT revenue > 0 AND orders > 0 AND customers > 0 FROM o)
UNION ALL SELECT 'months_at_least_6', (SELECT count(*) >= 6 FROM m)
UNION ALL SELECT 'countries_at_least_3', (SELECT count(*) >= 3 FROM c)
UNION ALL SELECT 'segments_at_least_3', (SELECT count(*) >= 3 FROM s)
UNION ALL SELECT 'countries_within_total', (SELECT coalesce(sum(revenue), 0) FROM c) <= (SELECT revenue + 0.1e0 FROM o)
"""

_NUMBERED_LINES_SQL = CLEAN_LINES_SQL.replace("FROM invoice_lines", "FROM invoice_lines WHERE InvoiceNo IS NOT NULL")

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM ({_NUMBERED_LINES_SQL})),
n AS (SELECT count(DISTINCT invoice_no) AS baskets FROM b),
c AS (SELECT stock_code, count(*) AS baskets FROM b GROUP BY stock_code),
p AS (
  SELECT x.stock_code AS a, y.stock_code AS b, count(*) AS both_codes
  FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code GROUP BY ALL
)
SELECT p.a AS stock_code_a, p.b AS stock_code_b, both_codes AS baskets_both, ca.baskets AS baskets_a,
       cb.baskets AS baskets_b, both_codes::DOUBLE * n.baskets / (ca.baskets::DOUBLE * cb.baskets) AS lift
FROM p JOIN c ca ON ca.stock_code = p.a JOIN c cb ON cb.stock_code = p.b, n
WHERE both_codes * 100 >= n.baskets
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH c AS (SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS m FROM ({CLEAN_LINES_SQL})),
p AS (SELECT country, stock_code, m, sum(quantity) AS q, sum(revenue) AS r FROM c WHERE country IS NOT NULL GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(m) + INTERVAL 1 MONTH, max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM c),
b AS (
  SELECT months.m, coalesce(y.country, x.country) AS country, x.q AS q0, x.r AS r0, y.q AS q1, y.r AS r1
  FROM months JOIN (SELECT DISTINCT country, stock_code FROM p) k ON true
  LEFT JOIN p x ON x.country = k.country AND x.stock_code = k.stock_code AND x.m = months.m - INTERVAL 1 MONTH
  LEFT JOIN p y ON y.country = k.country AND y.stock_code = k.stock_code AND y.m = months.m
  WHERE x.q IS NOT NULL OR y.q IS NOT NULL
)
SELECT country, strftime(m, '%Y-%m') AS month, coalesce(sum(r1), 0) AS revenue,
       coalesce(sum(r1), 0) - coalesce(sum(r0), 0) AS revenue_change,
       coalesce(sum(r1) FILTER (WHERE q0 IS NULL), 0) AS new_products,
       -coalesce(sum(r0) FILTER (WHERE q1 IS NULL), 0) AS dropped_products,
       coalesce(sum((q1 - q0) * (r0 / q0)), 0) AS volume_effect, coalesce(sum((r1 / q1 - r0 / q0) * q1), 0) AS price_effect
FROM b GROUP BY country, m
"""
