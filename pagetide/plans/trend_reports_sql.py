"""Reference SQL (DuckDB) for the trend jobs, one constant per job."""

from pagetide.plans.store_sql import DAILY_CTE, STORE_CTES, TITLE_KEY_SQL, VARIATION_SQL

_W = "WITH " + STORE_CTES + "," + DAILY_CTE

DAILY_PAGE_VIEWS_SQL = _W + "SELECT view_date, domain_code, page_title, views FROM daily"

LARGEST_VIEW_SWINGS_SQL = _W + """
SELECT domain_code, page_title, min(views) AS min_views, max(views) AS max_views,
       max(views) - min(views) AS spread
FROM daily WHERE contains(domain_code, 'fr')
GROUP BY domain_code, page_title
ORDER BY spread DESC, domain_code, page_title LIMIT 10"""

SWINGS_IN_PERIOD_SQL = _W + """
SELECT domain_code, page_title, min(views) AS min_views, max(views) AS max_views,
       max(views) - min(views) AS spread
FROM daily WHERE contains(domain_code, 'fr')
  AND view_date BETWEEN DATE '2031-03-12' AND DATE '2031-03-15'
GROUP BY domain_code, page_title
ORDER BY spread DESC, domain_code, page_title LIMIT 10"""

SWINGS_ACROSS_DOMAINS_SQL = _W + """,
merged AS (SELECT view_date, page_title, CAST(sum(views) AS BIGINT) AS views
           FROM daily WHERE contains(domain_code, 'fr') GROUP BY view_date, page_title)
SELECT page_title, min(views) AS min_views, max(views) AS max_views,
       max(views) - min(views) AS spread
FROM merged GROUP BY page_title ORDER BY spread DESC, page_title LIMIT 10"""

RUNNING_SPREAD_TOP_SQL = _W + """,
runs AS (
  SELECT DISTINCT domain_code, page_title,
    min(views) OVER (PARTITION BY domain_code, page_title ORDER BY views
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_views,
    max(views) OVER (PARTITION BY domain_code, page_title ORDER BY views
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_views
  FROM daily)
SELECT domain_code, page_title, min_views, max_views, max_views - min_views AS spread
FROM runs ORDER BY spread DESC, domain_code, page_title, max_views DESC LIMIT 10"""


def _lagged(source: str, keys: str, order: str, prev: str, where: str = "") -> str:
    return f"""
lagged AS (
  SELECT *, lag({order}) OVER (PARTITION BY {keys} ORDER BY {order}) AS {prev},
            lag(views) OVER (PARTITION BY {keys} ORDER BY {order}) AS prev_views
  FROM {source} {where}),
varied AS (SELECT *, {VARIATION_SQL} AS variation FROM lagged)
"""


EVENT_IMPACTED_PAGES_SQL = _W + """,
fr AS (SELECT * FROM daily WHERE contains(domain_code, 'fr') AND views >= 0),""" + _lagged(
    "fr", "domain_code, page_title", "view_date", "prev_date") + """
SELECT domain_code, page_title, view_date, views, prev_date, prev_views, variation,
       abs(variation) AS abs_variation
FROM varied ORDER BY variation DESC NULLS LAST, domain_code, page_title, view_date LIMIT 10"""

DAILY_PAGE_VARIATION_SQL = _W + """,
fr AS (SELECT * FROM daily WHERE contains(domain_code, 'fr') AND views >= 11),""" + _lagged(
    "fr", "domain_code, page_title", "view_date", "prev_date") + """
SELECT domain_code, page_title, view_date, views, prev_date, prev_views, variation,
       abs(variation) AS abs_variation FROM varied"""


def _bucketed(bucket: str, name: str, prev: str) -> str:
    return _W + f""",
b AS (SELECT domain_code, page_title, {bucket} AS {name},
             CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views
      FROM store WHERE contains(domain_code, 'fr') GROUP BY ALL),""" + _lagged(
        "b", "domain_code, page_title", name, prev) + f"""
SELECT domain_code, page_title, {name}, views, {prev}, prev_views, variation,
       abs(variation) AS abs_variation
FROM varied ORDER BY variation DESC NULLS LAST, domain_code, page_title, {name} LIMIT 10"""


WEEKLY_VARIATION_SQL = _bucketed(
    "CAST(view_date - CAST((isodow(view_date) - 1) AS INTEGER) AS DATE)", "week_start",
    "prev_week")
HOURLY_VARIATION_SQL = _bucketed("hour_ts", "hour_ts", "prev_hour")
MULTI_DAY_VARIATION_SQL = _bucketed(
    "CAST(DATE '1970-01-01' + CAST(3 * floor((view_date - DATE '1970-01-01') / 3) AS INTEGER)"
    " AS DATE)", "bucket_start", "prev_bucket")

_SUBJECT = """,
subj AS (SELECT *, """ + TITLE_KEY_SQL + """ AS title_key FROM store
         WHERE contains(domain_code, 'fr')
           AND contains(""" + TITLE_KEY_SQL + """, 'lunarregatta'))"""

SUBJECT_TREND_SQL = _W + _SUBJECT + """,
sd AS (SELECT title_key, view_date, CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views
       FROM subj GROUP BY ALL),""" + _lagged("sd", "title_key", "view_date", "prev_date") + """
SELECT title_key, view_date, views, prev_date, prev_views, variation,
       abs(variation) AS abs_variation FROM varied"""

SUBJECT_TREND_BY_DOMAIN_SQL = _W + _SUBJECT + """,
sd AS (SELECT domain_code, title_key, view_date,
              CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views
       FROM subj GROUP BY ALL),""" + _lagged("sd", "domain_code, title_key", "view_date",
                                             "prev_date") + """
SELECT domain_code, title_key, view_date, views, prev_date, prev_views, variation,
       abs(variation) AS abs_variation FROM varied"""

SUBJECT_PAGES_SQL = _W + _SUBJECT + """
SELECT domain_code, page_title, title_key, CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views,
       count(DISTINCT hour_ts) AS hours
FROM subj GROUP BY domain_code, page_title, title_key"""

_SERIES = """
FROM store WHERE contains(domain_code, 'fr') AND """ + TITLE_KEY_SQL + """ = 'lunarregatta'"""

PAGE_VIEW_SERIES_SQL = _W + """
SELECT CAST(view_date AS TIMESTAMP) AS bucket_ts,
       CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views""" + _SERIES + """
GROUP BY 1 ORDER BY 1"""

PAGE_VIEW_SERIES_HOURLY_SQL = _W + """
SELECT hour_ts AS bucket_ts, CAST(sum(coalesce(count_views, 0)) AS BIGINT) AS views""" + _SERIES + """
GROUP BY 1 ORDER BY 1"""

ROLLING_DAILY_VIEWS_SQL = _W + """
SELECT domain_code, page_title, view_date, views,
  CAST(sum(views) OVER w AS BIGINT) AS sum_7d, count(*) OVER w AS days_7d,
  sum(views) OVER w / 7.0 AS mean_7d
FROM daily
WINDOW w AS (PARTITION BY domain_code, page_title ORDER BY view_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

SPIKE_SCORES_SQL = _W + """,
base AS (
  SELECT domain_code, page_title, view_date, views,
    count(*) OVER w AS base_days, sum(CAST(views AS HUGEINT)) OVER w AS s,
    sum(CAST(views AS HUGEINT) * views) OVER w AS q
  FROM daily
  WINDOW w AS (PARTITION BY domain_code, page_title ORDER BY view_date
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
scored AS (
  SELECT domain_code, page_title, view_date, views, base_days,
    CAST(s AS DOUBLE) / base_days AS base_mean,
    sqrt(CAST(base_days * q - s * s AS DOUBLE)) / base_days AS base_std,
    CASE WHEN base_days >= 3 AND base_days * q - s * s > 0
      THEN CAST(base_days * views - s AS DOUBLE) / sqrt(CAST(base_days * q - s * s AS DOUBLE))
    END AS score
  FROM base)
SELECT * FROM scored WHERE score >= 3.0"""

SMOOTHED_DAILY_TREND_SQL = _W + """,
hist AS (
  SELECT domain_code, page_title, view_date, views,
    list(CAST(views AS DOUBLE)) OVER (PARTITION BY domain_code, page_title ORDER BY view_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
  FROM daily)
SELECT domain_code, page_title, view_date, views,
       list_reduce(h, lambda acc, x: 0.3 * x + 0.7 * acc) AS smoothed
FROM hist"""

DAILY_TOP_PAGES_PER_DOMAIN_SQL = _W + """,
r AS (SELECT view_date, domain_code, page_title, views,
        row_number() OVER (PARTITION BY view_date, domain_code
                           ORDER BY views DESC, page_title ASC NULLS LAST) AS rank
      FROM daily)
SELECT view_date, domain_code, CAST(rank AS INTEGER) AS rank, page_title, views
FROM r WHERE rank <= 25"""

WEEKLY_TOP_PAGES_PER_DOMAIN_SQL = _W + """,
wk AS (SELECT CAST(view_date - CAST((isodow(view_date) - 1) AS INTEGER) AS DATE) AS week_start,
              domain_code, page_title, CAST(sum(views) AS BIGINT) AS views
       FROM daily GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start, domain_code
                                   ORDER BY views DESC, page_title ASC NULLS LAST) AS rank
      FROM wk)
SELECT week_start, domain_code, CAST(rank AS INTEGER) AS rank, page_title, views
FROM r WHERE rank <= 25"""

HOURLY_RANK_CHANGES_SQL = "WITH " + STORE_CTES + """,
best AS (SELECT hour_ts, domain_code, page_title, min(rank) AS rank FROM store GROUP BY ALL),
prev AS (SELECT hour_ts + INTERVAL 1 HOUR AS hour_ts, domain_code, page_title,
                rank AS prev_rank FROM best),
joined AS (
  SELECT coalesce(b.hour_ts, p.hour_ts) AS hour_ts,
         coalesce(b.domain_code, p.domain_code) AS domain_code,
         CASE WHEN b.hour_ts IS NULL THEN p.page_title ELSE b.page_title END AS page_title,
         b.rank, p.prev_rank
  FROM best b FULL OUTER JOIN prev p
    ON b.hour_ts = p.hour_ts AND b.domain_code = p.domain_code
   AND b.page_title IS NOT DISTINCT FROM p.page_title)
SELECT hour_ts, domain_code, page_title, CAST(rank AS INTEGER) AS rank,
       CAST(prev_rank AS INTEGER) AS prev_rank, CAST(prev_rank - rank AS INTEGER) AS change
FROM joined j
WHERE EXISTS (SELECT 1 FROM store s WHERE s.hour_ts = j.hour_ts
              AND s.domain_code = j.domain_code)"""

TOP_RANK_STREAKS_SQL = "WITH " + STORE_CTES + """,
ph AS (SELECT domain_code, page_title, hour_ts,
              sum(coalesce(count_views, 0)) AS views, min(rank) AS best_rank
       FROM store GROUP BY ALL),
isl AS (SELECT *, date_diff('hour', TIMESTAMP '1970-01-01', hour_ts)
          - row_number() OVER (PARTITION BY domain_code, page_title ORDER BY hour_ts) AS run
        FROM ph)
SELECT domain_code, page_title, min(hour_ts) AS start_hour, max(hour_ts) AS end_hour,
       count(*) AS hours, CAST(sum(views) AS BIGINT) AS views,
       CAST(min(best_rank) AS INTEGER) AS best_rank
FROM isl GROUP BY domain_code, page_title, run"""

FIRST_SEEN_IN_STORE_SQL = "WITH " + STORE_CTES + """,
f AS (SELECT domain_code, page_title, hour_ts, rank, count_views,
        row_number() OVER (PARTITION BY domain_code, page_title ORDER BY hour_ts, rank) AS k
      FROM store)
SELECT domain_code, page_title, hour_ts AS first_hour, rank AS first_rank,
       count_views AS first_views
FROM f WHERE k = 1"""

HOURLY_PAGE_RANKS_SQL = "WITH " + STORE_CTES + """
SELECT hour_ts, domain_code, CAST(rk AS INTEGER) AS rank, page_title, count_views,
       total_response_size
FROM ranked WHERE rk <= 100"""

STORE_ROW_KEYS_SQL = "WITH " + STORE_CTES + """
SELECT concat_ws(' ', domain_code, page_title, strftime(hour_ts, '%Y%m%d%H')) AS row_key,
       count(*) AS n_rows
FROM store GROUP BY 1"""

TITLE_KEY_COLLISIONS_SQL = """
WITH pairs AS (
  SELECT DISTINCT domain_code, page_title, """ + TITLE_KEY_SQL + """ AS title_key
  FROM hourly_views WHERE page_title IS NOT NULL),
c AS (SELECT *, count(*) OVER (PARTITION BY domain_code, title_key) AS variants FROM pairs)
SELECT domain_code, page_title, title_key, variants FROM c WHERE variants > 1"""

VIEW_SWINGS_BY_GRAIN_SQL = "WITH " + STORE_CTES + """,
s AS (SELECT *, coalesce(count_views, 0) AS views FROM store WHERE contains(domain_code, 'fr')),
b AS (
  SELECT 'hour' AS grain, domain_code, page_title, hour_ts AS bucket, views FROM s
  UNION ALL SELECT 'day', domain_code, page_title, view_date, views FROM s
  UNION ALL SELECT 'days', domain_code, page_title, DATE '1970-01-01'
    + CAST(3 * (date_diff('day', DATE '1970-01-01', view_date) // 3) AS INTEGER), views FROM s
  UNION ALL SELECT 'week', domain_code, page_title, date_trunc('week', view_date), views FROM s),
t AS (SELECT grain, domain_code, page_title, bucket, CAST(sum(views) AS BIGINT) AS v
      FROM b GROUP BY ALL)
SELECT grain, domain_code, page_title, min(v) AS min_views, max(v) AS max_views,
       max(v) - min(v) AS spread
FROM t GROUP BY grain, domain_code, page_title"""

DOMAIN_RANK_VOLATILITY_SQL = "WITH " + STORE_CTES + """,
p AS (SELECT hour_ts, view_date, domain_code, page_title, min(rank) AS rank
      FROM store GROUP BY ALL),
h AS (SELECT DISTINCT hour_ts, view_date, domain_code FROM p),
c AS (SELECT h.* FROM h JOIN h AS b
      ON b.domain_code = h.domain_code AND b.hour_ts = h.hour_ts - INTERVAL 1 HOUR),
m AS (
  SELECT c.view_date, c.domain_code, c.hour_ts,
         count(*) FILTER (WHERE b.rank IS NULL) AS entered,
         count(*) FILTER (WHERE b.rank <> p.rank) AS moved
  FROM c JOIN p ON p.domain_code = c.domain_code AND p.hour_ts = c.hour_ts
  LEFT JOIN p AS b ON b.domain_code = p.domain_code AND b.hour_ts = p.hour_ts - INTERVAL 1 HOUR
    AND b.page_title IS NOT DISTINCT FROM p.page_title
  GROUP BY ALL),
d AS (SELECT DISTINCT view_date, domain_code FROM h)
SELECT d.view_date, d.domain_code, count(m.hour_ts) AS compared_hours,
       avg(m.entered) AS avg_entered, avg(m.moved) AS avg_moved
FROM d LEFT JOIN m ON m.view_date = d.view_date AND m.domain_code = d.domain_code
GROUP BY d.view_date, d.domain_code"""

DAILY_DOMAIN_DIGEST_SQL = _W + """,
c AS (SELECT d.*, d.views - b.views AS change FROM daily d LEFT JOIN daily b
      ON b.domain_code = d.domain_code AND b.page_title IS NOT DISTINCT FROM d.page_title
      AND b.view_date = d.view_date - 1),
r AS (SELECT *,
  row_number() OVER (w ORDER BY views DESC, page_title NULLS LAST) AS top,
  row_number() OVER (w ORDER BY change DESC NULLS LAST, page_title NULLS LAST) AS up,
  row_number() OVER (w ORDER BY change NULLS LAST, page_title NULLS LAST) AS down
  FROM c WINDOW w AS (PARTITION BY view_date, domain_code))
SELECT view_date, domain_code, CAST(sum(views) AS BIGINT) AS views, count(*) AS pages,
  max(page_title) FILTER (WHERE top = 1) AS top_page,
  max(views) FILTER (WHERE top = 1) AS top_views,
  max(page_title) FILTER (WHERE up = 1 AND change > 0) AS riser,
  max(change) FILTER (WHERE up = 1 AND change > 0) AS rise,
  max(page_title) FILTER (WHERE down = 1 AND change < 0) AS faller,
  max(change) FILTER (WHERE down = 1 AND change < 0) AS fall
FROM r GROUP BY view_date, domain_code"""

EVENT_SUBJECT_WORDS_SQL = "WITH " + STORE_CTES + """,
s AS (SELECT *, coalesce(count_views, 0) AS views,
        view_date BETWEEN DATE '2031-03-12' AND DATE '2031-03-15' AS inside
      FROM store WHERE contains(domain_code, 'fr')),
n AS (SELECT count(DISTINCT view_date) FILTER (WHERE inside) AS days_in,
             count(DISTINCT view_date) FILTER (WHERE NOT inside) AS days_out FROM s),
w AS (SELECT s.*, unnest(list_distinct(list_filter(
        regexp_split_to_array(lower(page_title), '[:_]'), lambda x: x <> ''))) AS word FROM s),
t AS (SELECT word, count(DISTINCT (domain_code, page_title)) AS pages,
             coalesce(sum(views) FILTER (WHERE inside), 0) AS v_in,
             coalesce(sum(views) FILTER (WHERE NOT inside), 0) AS v_out FROM w GROUP BY word)
SELECT word, pages, v_in / nullif(days_in, 0) AS period_daily,
       v_out / nullif(days_out, 0) AS other_daily,
       v_in / nullif(days_in, 0) - v_out / nullif(days_out, 0) AS increase
FROM t, n"""

SWING_BOUNDS_SQL = _W + """,
days AS (SELECT DISTINCT CAST(hour_ts AS DATE) AS view_date FROM hourly_views),
rows_ AS (SELECT *, coalesce(count_views, 0) AS views FROM store WHERE contains(domain_code, 'fr')),
last_rank AS (SELECT hour_ts, view_date, domain_code, views FROM rows_
              WHERE rank = 25 AND views > 0),
pages AS (SELECT DISTINCT domain_code, page_title FROM rows_),
page_hours AS (SELECT DISTINCT domain_code, page_title, hour_ts FROM rows_),
lacking AS (
  SELECT p.domain_code, p.page_title, l.view_date, sum(l.views) AS views
  FROM pages p JOIN last_rank l ON l.domain_code = p.domain_code
  LEFT JOIN page_hours h ON h.domain_code = p.domain_code
    AND h.page_title IS NOT DISTINCT FROM p.page_title AND h.hour_ts = l.hour_ts
  WHERE h.hour_ts IS NULL GROUP BY p.domain_code, p.page_title, l.view_date),
bounds AS (
  SELECT p.domain_code, p.page_title, d.view_date, s.views AS stored,
         coalesce(s.views, 0) AS low, coalesce(s.views, 0) + coalesce(m.views, 0) AS high
  FROM pages p CROSS JOIN days d
  LEFT JOIN daily s ON s.domain_code = p.domain_code AND s.view_date = d.view_date
    AND s.page_title IS NOT DISTINCT FROM p.page_title
  LEFT JOIN lacking m ON m.domain_code = p.domain_code AND m.view_date = d.view_date
    AND m.page_title IS NOT DISTINCT FROM p.page_title),
widest AS (
  SELECT a.domain_code, a.page_title, max(a.high - b.low) AS gap
  FROM bounds a JOIN bounds b ON a.domain_code = b.domain_code
    AND a.page_title IS NOT DISTINCT FROM b.page_title AND a.view_date <> b.view_date
  GROUP BY a.domain_code, a.page_title)
SELECT b.domain_code, b.page_title, CAST(max(stored) - min(stored) AS BIGINT) AS spread,
       CAST(greatest(max(low) - min(high), 0) AS BIGINT) AS spread_low,
       CAST(coalesce(any_value(w.gap), 0) AS BIGINT) AS spread_high
FROM bounds b LEFT JOIN widest w ON w.domain_code = b.domain_code
  AND w.page_title IS NOT DISTINCT FROM b.page_title
GROUP BY b.domain_code, b.page_title"""
