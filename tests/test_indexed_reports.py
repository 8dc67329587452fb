"""Reports from derived tables equal those from all store rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagetide.functions.titles import normalize_text, title_key
from pagetide.plans import indexed_reports, inputs, trend_reports
from pagetide.sources import extremes, title_store
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark, odd):
    return inputs.store_rows(spark, odd).cache()


@pytest.fixture(scope="module")
def titles_path(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("titles"))
    title_store.write_title_store(rows, path, tasks=6)
    return path


def test_index_finds_every_title_that_contains_the_subject(spark, rows, titles_path):
    keys = sorted({r.k for r in rows.select(title_key("page_title").alias("k")).distinct().collect()
                   if r.k is not None})
    pick = random.Random(3)
    subjects = ["", "-", "e", "re", "Lunar_Regatta", "nosuchtitle", "aaaa", keys[0], keys[-1]]
    for n in (1, 2, 3, 5, 12):
        key = pick.choice(keys)
        at = pick.randrange(len(key))
        subjects.append(key[at:at + n])
    for subject in subjects:
        found = sorted(r.title_key for r in title_store.find_title_keys(
            spark, titles_path, subject).collect())
        assert found == [k for k in keys if normalize_text(subject) in k], subject


def test_a_search_with_many_results_reads_by_join(spark, rows, titles_path, monkeypatch):
    few = title_store.scan_subject(spark, titles_path, "e").count()
    monkeypatch.setattr(title_store, "FEW_KEYS", 3)
    assert title_store.scan_subject(spark, titles_path, "e").count() == few == rows.where(
        title_key("page_title").contains("e")).count()


def test_subject_and_series_equal_the_reports(spark, odd, titles_path):
    assert_same_rows(
        indexed_reports.subject_pages(spark, odd, titles_path=titles_path).toPandas(),
        trend_reports.subject_pages(spark, odd).toPandas())
    assert_same_rows(
        indexed_reports.page_view_series(spark, odd, titles_path=titles_path).toPandas(),
        trend_reports.page_view_series(spark, odd).toPandas(), ordered=True)


def test_one_title_needs_few_blocks(spark, titles_path):
    blocks = []
    for file in glob.glob(f"{titles_path}/rows/*/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        column = meta.schema.to_arrow_schema().get_field_index("title_key")
        for i in range(meta.num_row_groups):
            stats = meta.row_group(i).column(column).statistics
            blocks.append(stats.min <= "lunarregatta" <= stats.max)
    assert len(blocks) >= 5 and sum(blocks) <= 2
    plan = title_store.scan_title(spark, titles_path, "Lunar_Regatta")._jdf.queryExecution()
    assert "EqualTo(title_key,lunarregatta)" in plan.toString()


def test_extremes_answer_any_period(spark, odd, rows, tmp_path):
    daily = trend_reports.trends.daily_page_views(rows).cache()
    extremes.write_extremes(daily, str(tmp_path), longest=8)
    pick, start = random.Random(6), dt.date(2031, 2, 25)
    periods = [(0, 0), (6, 6), (0, 60), (10, 9)] + [
        sorted((pick.randrange(40), pick.randrange(40))) for _ in range(8)]
    for first, last in periods:
        days = [str(start + dt.timedelta(days=d)) for d in (first, last)]
        inside = daily.where(F.col("view_date").between(*[F.lit(d).cast("date") for d in days]))
        expected = trend_reports.trends.page_view_spread(inside, ["domain_code", "page_title"])
        found = extremes.page_extremes(spark, str(tmp_path), *days)
        assert_same_rows(found.toPandas(), expected.toPandas())


def test_spans_cover_a_period_exactly():
    for longest in (1, 4, 64):
        for n in range(1, 200):
            span, starts = extremes.covering_spans(100, 99 + n, longest)
            days = {d for s in starts for d in range(s, s + span)}
            assert days == set(range(100, 100 + n)) and len(starts) <= n // longest + 2
