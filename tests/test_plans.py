"""The physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations
from pagetide.plans import category_reports, inputs, trend_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_uses_anti_join_and_group_limit(spark, sf001):
    plan = _plan(inputs.store_rows(spark, sf001))
    assert "LeftAnti" in plan
    assert "WindowGroupLimit" in plan


def test_top_n_reports_are_single_top_k(spark, sf001):
    plan = _plan(trend_reports.largest_view_swings(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_domain_filter_reaches_the_scan(spark, sf001):
    plan = _plan(trend_reports.largest_view_swings(spark, sf001))
    assert "StringContains(domain_code,fr)" in plan


def test_category_rank_cut_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(category_reports.top_categories_overall(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_raw_rows_are_cut_before_the_first_shuffle(spark, sf001):
    plan = _plan(inputs.store_rows(spark, sf001)).split("\n")
    limit = max(i for i, line in enumerate(plan) if "WindowGroupLimit" in line)
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(hour_ts" in line]
    # The plan is printed from the result down to the scan.
    assert any(i < limit for i in shuffles)
    assert not [line for line in plan[limit:] if "Exchange hashpartitioning" in line
                and "count_views" in line]
