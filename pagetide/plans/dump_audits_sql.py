"""Reference SQL (DuckDB) for the audit jobs, one constant per job."""

from pagetide.plans.store_sql import STORE_CTES

_CUR = """
WITH latest AS (SELECT hour_ts, max(landed_at) AS landed_at FROM hourly_views GROUP BY hour_ts),
current_rows AS (
  SELECT DISTINCT v.* FROM hourly_views v
  JOIN latest l ON v.hour_ts = l.hour_ts AND v.landed_at = l.landed_at)
"""

DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT hour_ts, landed_at, count(*) AS n
           FROM (SELECT DISTINCT * FROM hourly_views) GROUP BY hour_ts, landed_at),
h AS (SELECT hour_ts, count(*) AS deliveries, min(landed_at) AS first_landed_at,
             max(landed_at) AS last_landed_at, arg_max(n, landed_at) AS current_rows
      FROM d GROUP BY hour_ts)
SELECT hour_ts, deliveries, first_landed_at, last_landed_at,
  CAST(floor(date_diff('second', hour_ts + INTERVAL 1 HOUR, first_landed_at) / 60.0) AS BIGINT)
    AS delay_minutes,
  floor(date_diff('second', hour_ts + INTERVAL 1 HOUR, first_landed_at) / 60.0) > 1440 AS late,
  current_rows
FROM h"""

MISSING_HOURS_SQL = """
WITH b AS (SELECT min(hour_ts) AS lo, max(hour_ts) AS hi FROM hourly_views),
s AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_ts FROM b)
SELECT hour_ts, CAST(hour_ts AS DATE) AS view_date FROM s
WHERE hour_ts NOT IN (SELECT DISTINCT hour_ts FROM hourly_views)"""

REDELIVERY_CHANGES_SQL = """
WITH arr AS (SELECT hour_ts, landed_at,
               row_number() OVER (PARTITION BY hour_ts ORDER BY landed_at DESC) AS pos
             FROM (SELECT DISTINCT hour_ts, landed_at FROM hourly_views)),
pp AS (SELECT hour_ts, landed_at, domain_code, page_title,
              CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views
       FROM (SELECT DISTINCT * FROM hourly_views) GROUP BY ALL),
nw AS (SELECT p.* FROM pp p JOIN arr a ON p.hour_ts = a.hour_ts AND p.landed_at = a.landed_at
       WHERE a.pos = 1 AND p.hour_ts IN (SELECT hour_ts FROM arr WHERE pos = 2)),
od AS (SELECT p.* FROM pp p JOIN arr a ON p.hour_ts = a.hour_ts AND p.landed_at = a.landed_at
       WHERE a.pos = 2)
SELECT coalesce(n.hour_ts, o.hour_ts) AS hour_ts,
       coalesce(n.domain_code, o.domain_code) AS domain_code,
       CASE WHEN n.hour_ts IS NULL THEN o.page_title ELSE n.page_title END AS page_title,
       o.views AS old_views, n.views AS new_views
FROM nw n FULL OUTER JOIN od o
  ON n.hour_ts = o.hour_ts AND n.domain_code = o.domain_code
 AND n.page_title IS NOT DISTINCT FROM o.page_title
WHERE o.views IS DISTINCT FROM n.views"""

DUMP_QUALITY_REPORT_SQL = """
WITH latest AS (SELECT hour_ts, max(landed_at) AS landed_at FROM hourly_views GROUP BY hour_ts),
cur AS (SELECT v.* FROM hourly_views v
        JOIN latest l ON v.hour_ts = l.hour_ts AND v.landed_at = l.landed_at)
SELECT hour_ts, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM cur c2 WHERE c2.hour_ts = cur.hour_ts))
    AS distinct_rows,
  count(*) FILTER (WHERE page_title IS NULL) AS null_titles,
  count(*) FILTER (WHERE count_views IS NULL) AS null_counts,
  count(*) FILTER (WHERE total_response_size IS NULL) AS null_sizes,
  count(*) FILTER (WHERE count_views > 2147483647) AS over_int32,
  count(DISTINCT domain_code) AS domains
FROM cur GROUP BY hour_ts"""

DUPLICATE_DUMP_ROWS_SQL = """
SELECT hour_ts, domain_code, page_title, count_views, total_response_size, landed_at,
       count(*) AS copies
FROM hourly_views GROUP BY ALL HAVING count(*) > 1"""

DOMAIN_HOURLY_TOTALS_SQL = _CUR + """
SELECT hour_ts, domain_code, CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views,
  CAST(sum(coalesce(total_response_size, 0)) AS BIGINT) AS bytes, count(*) AS pages,
  count(*) FILTER (WHERE count_views IS NULL) AS null_counts
FROM current_rows GROUP BY hour_ts, domain_code"""

DOMAIN_DAILY_BYTES_PER_VIEW_SQL = _CUR + """,
d AS (SELECT CAST(hour_ts AS DATE) AS view_date, domain_code,
             CAST(sum(count_views) AS BIGINT) AS views,
             CAST(sum(total_response_size) AS BIGINT) AS bytes
      FROM current_rows
      WHERE count_views IS NOT NULL AND total_response_size IS NOT NULL
        AND total_response_size > 0
      GROUP BY ALL)
SELECT view_date, domain_code, views, bytes,
       CASE WHEN views <> 0 THEN bytes / views END AS bytes_per_view FROM d"""

DOMAIN_HOUR_OF_DAY_PROFILE_SQL = _CUR + """,
t AS (SELECT hour_ts, domain_code, sum(coalesce(count_views, 0)) AS views
      FROM current_rows GROUP BY ALL)
SELECT domain_code, CAST(hour(hour_ts) AS INTEGER) AS hour_of_day, count(*) AS hours,
       avg(views) AS avg_views, CAST(max(views) AS BIGINT) AS max_views
FROM t GROUP BY ALL"""

PAGE_FIRST_LAST_SEEN_SQL = _CUR + """
SELECT domain_code, page_title, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
       count(DISTINCT hour_ts) AS hours, CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views
FROM current_rows GROUP BY domain_code, page_title"""

STORE_COVERAGE_SQL = "WITH " + STORE_CTES + """,
tot AS (SELECT hour_ts, domain_code, CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS total_views,
               count(*) AS pages FROM current_rows GROUP BY ALL),
st AS (SELECT hour_ts, domain_code, CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS stored_views,
              count(*) AS stored_pages FROM store GROUP BY ALL)
SELECT t.hour_ts, t.domain_code, t.total_views, coalesce(s.stored_views, 0) AS stored_views,
       t.pages, coalesce(s.stored_pages, 0) AS stored_pages,
       CASE WHEN t.total_views <> 0 THEN coalesce(s.stored_views, 0) / t.total_views END
         AS coverage
FROM tot t LEFT JOIN st s ON t.hour_ts = s.hour_ts AND t.domain_code = s.domain_code"""

# Exact counts: the sketch keeps every value below 16,384 distinct titles.
APPROX_DISTINCT_PAGES_PER_DOMAIN_DAY_SQL = """
WITH latest AS (SELECT hour_ts, max(landed_at) AS landed_at FROM hourly_views GROUP BY hour_ts),
cur AS (SELECT v.* FROM hourly_views v
        JOIN latest l ON v.hour_ts = l.hour_ts AND v.landed_at = l.landed_at)
SELECT CAST(hour_ts AS DATE) AS view_date, domain_code, count(DISTINCT page_title) AS pages
FROM cur GROUP BY ALL"""

# Exact page totals meet every heavy-hitter bound.
APPROX_HEAVY_HITTERS_SQL = _CUR + """,
p AS (SELECT domain_code, page_title, CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views
      FROM current_rows GROUP BY ALL),
t AS (SELECT domain_code, sum(views) AS total FROM p GROUP BY ALL)
SELECT p.domain_code, p.page_title, p.views FROM p JOIN t USING (domain_code)
WHERE p.views >= 0.001 * t.total"""

SCAN_BLACKLIST_SQL = """
SELECT DISTINCT domain_code, page_title FROM blacklist
WHERE domain_code IS NOT NULL AND page_title IS NOT NULL"""

BLACKLIST_MATCH_REPORT_SQL = _CUR + """,
bl AS (""" + SCAN_BLACKLIST_SQL + """),
m AS (SELECT c.domain_code, c.page_title, count(*) AS matched_rows,
             count(DISTINCT c.hour_ts) AS matched_hours,
             CAST(sum(coalesce(c.count_views, 0)) AS BIGINT) AS matched_views
      FROM current_rows c JOIN bl ON c.domain_code = bl.domain_code
       AND c.page_title = bl.page_title GROUP BY ALL)
SELECT bl.domain_code, bl.page_title, coalesce(m.matched_rows, 0) AS matched_rows,
       coalesce(m.matched_hours, 0) AS matched_hours,
       coalesce(m.matched_views, 0) AS matched_views
FROM bl LEFT JOIN m ON bl.domain_code = m.domain_code AND bl.page_title = m.page_title"""

REDELIVERY_STORE_IMPACT_SQL = """
WITH arr AS (SELECT hour_ts, landed_at,
               row_number() OVER (PARTITION BY hour_ts ORDER BY landed_at DESC) AS pos
             FROM (SELECT DISTINCT hour_ts, landed_at FROM hourly_views)),
two AS (SELECT hour_ts FROM arr WHERE pos = 2),
bl AS (SELECT DISTINCT domain_code, page_title FROM blacklist
       WHERE domain_code IS NOT NULL AND page_title IS NOT NULL),
d AS (SELECT DISTINCT v.* FROM hourly_views v
      WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.domain_code = v.domain_code
                        AND bl.page_title = v.page_title)),
r AS (SELECT d.*, row_number() OVER (PARTITION BY d.hour_ts, d.landed_at, d.domain_code
        ORDER BY d.count_views DESC NULLS LAST, d.page_title ASC NULLS LAST,
                 d.total_response_size DESC NULLS LAST) AS rk FROM d),
side AS (SELECT r.hour_ts, r.domain_code, r.page_title, a.pos, min(r.rk) AS rk
         FROM r JOIN arr a ON r.hour_ts = a.hour_ts AND r.landed_at = a.landed_at
         WHERE r.rk <= 25 AND a.pos <= 2 AND r.hour_ts IN (SELECT hour_ts FROM two)
         GROUP BY ALL),
nw AS (SELECT * FROM side WHERE pos = 1),
od AS (SELECT * FROM side WHERE pos = 2),
j AS (SELECT coalesce(n.hour_ts, o.hour_ts) AS hour_ts,
             coalesce(n.domain_code, o.domain_code) AS domain_code,
             CASE WHEN n.hour_ts IS NULL THEN o.page_title ELSE n.page_title END AS page_title,
             CAST(o.rk AS INTEGER) AS old_rank, CAST(n.rk AS INTEGER) AS new_rank
      FROM nw n FULL OUTER JOIN od o ON n.hour_ts = o.hour_ts
       AND n.domain_code = o.domain_code AND n.page_title IS NOT DISTINCT FROM o.page_title),
c AS (SELECT *, CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                     WHEN old_rank <> new_rank THEN 'moved' END AS change FROM j)
SELECT * FROM c WHERE change IS NOT NULL"""
