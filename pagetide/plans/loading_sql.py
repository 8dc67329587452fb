"""Reference SQL (DuckDB) for the loading jobs, one constant per job."""

from pagetide.plans.store_sql import STORE_CTES

STORE_ROWS_SQL = "WITH " + STORE_CTES + """
SELECT hour_ts, domain_code, page_title, count_views, total_response_size, rank,
       year, month, day, hour, view_date FROM store"""

RESUME_PENDING_HOURS_SQL = STORE_ROWS_SQL + """
WHERE (year, month, day, hour) NOT IN (SELECT (year, month, day, hour) FROM loaded_hours)"""

# Fields of a raw line: split on single spaces; a number is a sign plus
# digits that fits 64 bits.
_PARSED = r"""
f AS (SELECT file_name, line_no, line, string_split(line, ' ') AS parts FROM dump_lines),
parsed AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_matches(file_name, '^pageviews-\d{8}-\d{2}0000\.gz$')
      THEN try_strptime(substr(file_name, 11, 11), '%Y%m%d-%H') END AS hour_ts,
    nullif(parts[1], '') AS domain_code, nullif(parts[2], '') AS page_title,
    CASE WHEN regexp_full_match(coalesce(parts[3], ''), '[+-]?[0-9]+')
      THEN TRY_CAST(parts[3] AS BIGINT) END AS count_views,
    CASE WHEN regexp_full_match(coalesce(parts[4], ''), '[+-]?[0-9]+')
      THEN TRY_CAST(parts[4] AS BIGINT) END AS total_response_size
  FROM f WHERE regexp_matches(line, '[^ ]'))
"""

PARSE_DUMP_LINES_SQL = "WITH " + _PARSED + "SELECT * FROM parsed"

QUARANTINE_BAD_DUMP_LINES_SQL = r"""
WITH f AS (SELECT file_name, line_no, line, string_split(line, ' ') AS parts FROM dump_lines),
r AS (
  SELECT file_name, line_no, line,
    CASE WHEN NOT regexp_matches(line, '[^ ]') THEN 'blank'
         WHEN len(parts) < 4 THEN 'too_few_fields'
         WHEN len(parts) > 4 THEN 'too_many_fields'
         WHEN NOT regexp_full_match(parts[3], '[+-]?[0-9]+')
              OR TRY_CAST(parts[3] AS BIGINT) IS NULL THEN 'bad_count'
         WHEN NOT regexp_full_match(parts[4], '[+-]?[0-9]+')
              OR TRY_CAST(parts[4] AS BIGINT) IS NULL THEN 'bad_size' END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL"""

INGEST_LANDED_DUMP_FILES_SQL = "WITH " + _PARSED + """,
d AS (SELECT DISTINCT hour_ts, domain_code, page_title, count_views, total_response_size
      FROM parsed WHERE hour_ts IS NOT NULL),
bl AS (SELECT DISTINCT domain_code, page_title FROM blacklist
       WHERE domain_code IS NOT NULL AND page_title IS NOT NULL),
ranked AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.hour_ts, d.domain_code
    ORDER BY d.count_views DESC NULLS LAST, d.page_title ASC NULLS LAST,
             d.total_response_size DESC NULLS LAST) AS rk
  FROM d WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.domain_code = d.domain_code
                           AND bl.page_title = d.page_title))
SELECT hour_ts, domain_code, page_title, count_views, total_response_size,
       CAST(rk AS INTEGER) AS rank, strftime(hour_ts, '%Y') AS year,
       strftime(hour_ts, '%m') AS month, strftime(hour_ts, '%d') AS day,
       strftime(hour_ts, '%H') AS hour, CAST(hour_ts AS DATE) AS view_date
FROM ranked WHERE rk <= 25"""

_HOURS = r"""
p AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(start_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(start_text, '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN regexp_full_match(end_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(end_text, '%Y-%m-%d %H:%M:%S') END AS e
  FROM load_requests),
n AS (SELECT request_id, s,
        1 + greatest(0, CAST(ceil(date_diff('second', s, e) / 3600.0) AS BIGINT)) AS k
      FROM p WHERE s IS NOT NULL AND e IS NOT NULL),
hours AS (
  SELECT request_id, date_trunc('hour', s + i * INTERVAL 1 HOUR) AS hour_ts
  FROM n, LATERAL (SELECT unnest(range(k)) AS i))
"""

HOUR_RANGE_SQL = "WITH " + _HOURS + "SELECT request_id, hour_ts FROM hours"

DUMP_MANIFEST_SQL = "WITH " + _HOURS + """
SELECT request_id, hour_ts,
  'pageviews-' || strftime(hour_ts, '%Y%m%d') || '-' || strftime(hour_ts, '%H') || '0000.gz'
    AS file_name,
  'file:///landing/' || strftime(hour_ts, '%Y') || '/' || strftime(hour_ts, '%Y-%m') || '/'
    || 'pageviews-' || strftime(hour_ts, '%Y%m%d') || '-' || strftime(hour_ts, '%H')
    || '0000.gz' AS uri
FROM hours"""

PENDING_HOURS_SQL = "WITH " + _HOURS + """,
d AS (SELECT DISTINCT hour_ts FROM hours),
c AS (SELECT hour_ts, strftime(hour_ts, '%Y') AS year, strftime(hour_ts, '%m') AS month,
             strftime(hour_ts, '%d') AS day, strftime(hour_ts, '%H') AS hour,
             CAST(hour_ts AS DATE) AS view_date FROM d)
SELECT * FROM c
WHERE (year, month, day, hour) NOT IN (SELECT (year, month, day, hour) FROM loaded_hours)"""

LOAD_REQUESTED_RANGE_SQL = "SELECT * FROM (" + INGEST_LANDED_DUMP_FILES_SQL + """)
WHERE hour_ts IN (SELECT hour_ts FROM (""" + PENDING_HOURS_SQL + "))"

REFRESH_STALE_HOURS_SQL = STORE_ROWS_SQL + """ JOIN (
  SELECT year, month, day, hour, max(written_at) AS written_at FROM loaded_hours GROUP BY ALL) w
USING (year, month, day, hour) JOIN latest USING (hour_ts)
WHERE latest.landed_at > w.written_at"""
