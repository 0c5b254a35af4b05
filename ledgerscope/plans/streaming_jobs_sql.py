"""Plain-SQL statement of the daily stream's final result, for checking it (DuckDB).

A clean line is on time when it arrived no later than the end of its
invoice day (read as UTC) plus seven days.
"""

from .retail_summary_sql import CLEAN_LINES_SQL

INVOICE_STREAM_DAILY_REVENUE_SQL = f"""
WITH c AS (
  SELECT CAST(invoice_ts AS DATE) AS day, revenue_exact,
         epoch_us(ingested_at) <= (date_diff('day', DATE '1970-01-01', CAST(invoice_ts AS DATE)) + 8)
                                  * CAST(86400000000 AS BIGINT) AS on_time
  FROM ({CLEAN_LINES_SQL})
)
SELECT day,
       coalesce(round_even(CAST(sum(revenue_exact) FILTER (WHERE on_time) AS DOUBLE) * 100e0, 0) / 100e0, 0e0) AS revenue,
       count(*) FILTER (WHERE on_time) AS lines,
       count(*) FILTER (WHERE NOT on_time) AS late_lines
FROM c GROUP BY day
"""
