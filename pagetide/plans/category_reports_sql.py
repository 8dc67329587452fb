"""Reference SQL (DuckDB) for the category jobs, one constant per job."""

from pagetide.plans.store_sql import DAILY_CTE, STORE_CTES, VARIATION_SQL

_W = "WITH " + STORE_CTES + "," + DAILY_CTE + """,
members AS (SELECT DISTINCT domain_code, page_title, category FROM page_categories
            WHERE category IS NOT NULL),
cat_daily AS (
  SELECT d.view_date, m.category, CAST(sum(d.views) AS BIGINT) AS views, count(*) AS pages
  FROM daily d JOIN members m ON d.domain_code = m.domain_code AND d.page_title = m.page_title
  GROUP BY d.view_date, m.category)
"""

DAILY_CATEGORY_VIEWS_SQL = _W + "SELECT view_date, category, views, pages FROM cat_daily"

TOP_CATEGORIES_PER_DAY_SQL = _W + """,
r AS (SELECT view_date, category, views,
        rank() OVER (PARTITION BY view_date ORDER BY views DESC) AS rank FROM cat_daily)
SELECT view_date, category, views, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 25"""

TOP_CATEGORIES_OVERALL_SQL = _W + """,
t AS (SELECT category, CAST(sum(views) AS BIGINT) AS views FROM cat_daily GROUP BY category),
r AS (SELECT category, views, rank() OVER (ORDER BY views DESC) AS rank FROM t)
SELECT category, views, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 25"""

TOP_PAGES_PER_CATEGORY_SQL = _W + """,
r AS (SELECT d.view_date, m.category, d.domain_code, d.page_title, d.views,
        rank() OVER (PARTITION BY d.view_date, m.category ORDER BY d.views DESC) AS rank
      FROM daily d JOIN members m
        ON d.domain_code = m.domain_code AND d.page_title = m.page_title)
SELECT view_date, category, domain_code, page_title, views, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 25"""

TOP_PAGES_PER_CATEGORY_OVERALL_SQL = _W + """,
t AS (SELECT domain_code, page_title, CAST(sum(views) AS BIGINT) AS views FROM daily
      GROUP BY domain_code, page_title),
r AS (SELECT m.category, t.domain_code, t.page_title, t.views,
        rank() OVER (PARTITION BY m.category ORDER BY t.views DESC) AS rank
      FROM t JOIN members m ON t.domain_code = m.domain_code AND t.page_title = m.page_title)
SELECT category, domain_code, page_title, views, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 25"""

CATEGORISED_STORE_ROWS_SQL = _W + """
SELECT s.hour_ts, s.domain_code, s.page_title, s.count_views, s.rank, m.category
FROM store s LEFT JOIN members m
  ON s.domain_code = m.domain_code AND s.page_title = m.page_title"""

CATEGORY_TREND_SQL = _W + """,
lagged AS (
  SELECT category, view_date, views,
    lag(view_date) OVER (PARTITION BY category ORDER BY view_date) AS prev_date,
    lag(views) OVER (PARTITION BY category ORDER BY view_date) AS prev_views
  FROM cat_daily),
varied AS (SELECT *, """ + VARIATION_SQL + """ AS variation FROM lagged)
SELECT category, view_date, views, prev_date, prev_views, variation,
       abs(variation) AS abs_variation FROM varied"""

CATEGORY_NAME_VARIANTS_SQL = r"""
WITH names AS (
  SELECT category, count(*) AS pages FROM (
    SELECT DISTINCT domain_code, page_title, category FROM page_categories
    WHERE category IS NOT NULL) GROUP BY category),
f AS (SELECT category, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS folded, pages
      FROM names),
c AS (SELECT *, count(*) OVER (PARTITION BY folded) AS n FROM f)
SELECT category, folded, pages FROM c WHERE n > 1"""

CATEGORY_SHARE_OF_DOMAIN_SQL = _W + """,
h AS (SELECT d.view_date, d.domain_code, m.category, CAST(sum(d.views) AS BIGINT) AS views
      FROM daily d LEFT JOIN members m
        ON d.domain_code = m.domain_code AND d.page_title = m.page_title GROUP BY ALL),
w AS (SELECT view_date, domain_code, CAST(sum(views) AS BIGINT) AS domain_views
      FROM daily GROUP BY ALL)
SELECT view_date, domain_code, category, views, domain_views,
       views / nullif(domain_views, 0) AS share FROM h JOIN w USING (view_date, domain_code)"""
