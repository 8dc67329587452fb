"""Reference SQL (DuckDB dialect) for the page store, over tables registered
as views under their names.  Tests compare the Spark jobs with it.

``STORE_CTES`` defines, as common table expressions, ``latest`` (each hour's
latest arrival), ``current_rows`` (that delivery's distinct rows), ``bl``
(usable exclusion pairs) and ``store`` (the top 25 per hour and domain with
calendar columns).  Query statements start with ``WITH`` + ``STORE_CTES``.
"""

STORE_CTES = """
latest AS (
  SELECT hour_ts, max(landed_at) AS landed_at FROM hourly_views GROUP BY hour_ts
),
current_rows AS (
  SELECT DISTINCT v.hour_ts, v.domain_code, v.page_title, v.count_views, v.total_response_size
  FROM hourly_views v JOIN latest l ON v.hour_ts = l.hour_ts AND v.landed_at = l.landed_at
),
bl AS (
  SELECT DISTINCT domain_code, page_title FROM blacklist
  WHERE domain_code IS NOT NULL AND page_title IS NOT NULL
),
ranked AS (
  SELECT c.*, row_number() OVER (
    PARTITION BY c.hour_ts, c.domain_code
    ORDER BY c.count_views DESC NULLS LAST, c.page_title ASC NULLS LAST,
             c.total_response_size DESC NULLS LAST) AS rk
  FROM current_rows c
  WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.domain_code = c.domain_code
                    AND bl.page_title = c.page_title)
),
store AS (
  SELECT hour_ts, domain_code, page_title, count_views, total_response_size,
         CAST(rk AS INTEGER) AS rank,
         strftime(hour_ts, '%Y') AS year, strftime(hour_ts, '%m') AS month,
         strftime(hour_ts, '%d') AS day, strftime(hour_ts, '%H') AS hour,
         CAST(hour_ts AS DATE) AS view_date
  FROM ranked WHERE rk <= 25
)
"""

# Percentage change of ``views`` over ``prev_views`` to one decimal, rounded
# half away from zero in exact integer arithmetic; 0.0 without a previous
# value, null after a zero.
VARIATION_SQL = """CASE WHEN prev_views IS NULL THEN 0.0
  WHEN prev_views = 0 THEN NULL
  ELSE (CASE WHEN ((views - prev_views) < 0) <> (prev_views < 0) THEN -1 ELSE 1 END)
    * ((2 * abs(CAST(views - prev_views AS HUGEINT) * 1000) + abs(CAST(prev_views AS HUGEINT)))
       // (2 * abs(CAST(prev_views AS HUGEINT))))::DOUBLE / 10.0 END"""

# Title key: ':' and '_' deleted, then lower-cased.
TITLE_KEY_SQL = "lower(replace(replace(page_title, ':', ''), '_', ''))"

# Daily stored views per page, nulls as 0.
DAILY_CTE = """
daily AS (
  SELECT view_date, domain_code, page_title,
         CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views
  FROM store GROUP BY view_date, domain_code, page_title
)
"""
