"""One-pass approximate summaries of the current dump rows.

Tasks build one sketch per output key from their own rows; the sketches meet
after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal
from pagetide.operators import deliveries
from pagetide.operators.trends import PAGE, views_or_zero

# Theta sketch size (log2 of nominal entries).  Below 2**14 distinct values
# a Theta sketch keeps every hash, so the estimate is the exact count; above
# it the relative standard error is about 1 / sqrt(2**14) = 0.8%.
THETA_LG_NOMINAL_ENTRIES = 14

# KLL sketch size.  Normalised rank error is about 0.3% at this size, well
# inside a 1% rank tolerance.
KLL_K = 2000


def approx_distinct_pages_per_domain_day(views: DataFrame) -> DataFrame:
    """Estimated distinct non-null titles per (view_date, domain_code); 0 where
    a domain's day has none."""
    return (deliveries.latest_rows(views)
            .groupBy(cal.view_date("hour_ts").alias("view_date"), "domain_code")
            .agg(F.theta_sketch_agg("page_title", THETA_LG_NOMINAL_ENTRIES).alias("sketch"))
            .select("view_date", "domain_code",
                    F.theta_sketch_estimate("sketch").cast("bigint").alias("pages")))


def approx_view_percentiles(views: DataFrame, k: int = KLL_K) -> DataFrame:
    """Exact row count and estimated median, 90th and 99th percentile of
    hourly counts per domain (identical rows once, null counts left out)."""
    per_domain = (deliveries.current_rows(views).where(F.col("count_views").isNotNull())
                  .groupBy("domain_code")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                       F.kll_sketch_agg_bigint("count_views", k).alias("sketch")))
    q = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("bigint") for p in
         (0.5, 0.9, 0.99)]
    return per_domain.select("domain_code", "n", q[0].alias("p50"), q[1].alias("p90"),
                             q[2].alias("p99"))


def heavy_hitters(views: DataFrame, share: float = 0.001) -> DataFrame:
    """Pages holding at least ``share`` of their domain's views.

    Page totals are exact sums, combined in each task before the shuffle, so
    they meet any heavy-hitter error bound.  A domain's total comes from them.
    """
    pages = (deliveries.current_rows(views)
             .groupBy(*PAGE).agg(F.sum(views_or_zero()).cast("bigint").alias("views")))
    domain_total = pages.groupBy("domain_code").agg(F.sum("views").alias("total"))
    return (pages.join(domain_total, "domain_code")
            .where(F.col("views") >= F.lit(share) * F.col("total"))
            .select(*PAGE, "views"))
