"""Model jobs against brute-force versions on small inputs built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from pagetide.operators import deliveries, sketches, trends
from pagetide.plans import inputs


def _daily(spark, series: dict[str, list[int]], start=dt.date(2031, 3, 3)):
    rows = []
    for title, values in series.items():
        for i, v in enumerate(values):
            if v is not None:
                rows.append(("fr", title, start + dt.timedelta(days=i), v))
    return spark.createDataFrame(rows, "domain_code string, page_title string, "
                                       "view_date date, views long")


def test_smoothing_starts_at_the_first_day_however_long_ago(spark):
    values = [10 ** 15] + [0] * 199
    rows = trends.smoothed_series(_daily(spark, {"Old": values, "New": [5]})).collect()
    old = {r.view_date: r.smoothed for r in rows if r.page_title == "Old"}
    smoothed = float(values[0])
    for i, v in enumerate(values):
        smoothed = smoothed if i == 0 else 0.3 * v + 0.7 * smoothed
        assert abs(old[dt.date(2031, 3, 3) + dt.timedelta(days=i)] - smoothed) <= 1e-12 * smoothed
    assert [r.smoothed for r in rows if r.page_title == "New"] == [5.0]


def test_view_percentiles_lie_within_one_percent_of_rank(spark, sf001):
    views = inputs.views(spark, sf001)
    got = sketches.approx_view_percentiles(views).toPandas().set_index("domain_code")
    cur = deliveries.current_rows(views).where("count_views is not null").select(
        "domain_code", "count_views").toPandas()
    for dom, grp in cur.groupby("domain_code"):
        vals = np.sort(grp.count_views.to_numpy())
        n = len(vals)
        assert got.loc[dom, "n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = int(np.ceil(q * n))
            v = got.loc[dom, col]
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            tol = 0.01 * n
            assert lo - tol <= target <= hi + tol, (dom, col)


def test_distinct_page_estimate_is_exact_for_small_counts(spark, sf001):
    views = inputs.views(spark, sf001)
    got = sketches.approx_distinct_pages_per_domain_day(views).toPandas()
    cur = deliveries.current_rows(views).toPandas()
    cur["view_date"] = pd.to_datetime(cur.hour_ts).dt.date
    exact = cur.groupby(["view_date", "domain_code"]).page_title.nunique()
    merged = got.set_index(["view_date", "domain_code"]).pages
    assert len(merged) == len(exact)
    for k, v in exact.items():
        assert merged[k] == v
