"""Category reports over the page store.

A page belongs to zero or more categories through a bridge table
``(domain_code, page_title, category)``.  Category names are compared
exactly (case, white space and Unicode form matter).  Pages are reduced to
daily totals before meeting the bridge, so the join moves one row per page
and day instead of one per stored hour, and a page in ``k`` categories adds
its views to each of them without touching any other total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.trends import PAGE, daily_page_views, totals


def memberships(page_categories: DataFrame) -> DataFrame:
    """Distinct (domain_code, page_title, category) rows with a category."""
    return (page_categories.select(*PAGE, "category")
            .where(F.col("category").isNotNull())
            .distinct())


def attach_categories(store: DataFrame, members: DataFrame) -> DataFrame:
    """One row per store row and category; uncategorised rows keep a null."""
    return store.join(members, PAGE, "left")


def daily_category_views(store: DataFrame, members: DataFrame) -> DataFrame:
    """Per (view_date, category): summed views of member pages and the number
    of contributing pages."""
    daily = daily_page_views(store)
    joined = daily.join(members, PAGE, "inner")
    return (joined.groupBy("view_date", "category")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.count(F.lit(1)).cast("bigint").alias("pages")))


def category_shares(store: DataFrame, members: DataFrame) -> DataFrame:
    """Per domain and day, the share of stored views that each category holds.

    Pages without a category form one row with a null category.  A page counts
    fully in each of its categories, so shares can add up to more than 1.
    """
    daily = daily_page_views(store)
    day = ["view_date", "domain_code"]
    held = (attach_categories(daily, members).groupBy(*day, "category")
            .agg(F.sum("views").alias("views")))
    whole = daily.groupBy(*day).agg(F.sum("views").alias("domain_views"))
    return held.join(whole, day).select(
        *day, "category", "views", "domain_views",
        F.try_divide("views", "domain_views").alias("share"))


def shared_rank(df: DataFrame, group: list[str], n: int) -> DataFrame:
    """``rank`` (ties share, gaps follow) by views descending within ``group``,
    kept up to ``n``; the literal cut lets Spark limit each task's rows per
    group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(F.desc("views"))
    return (df.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= F.lit(n)))


def top_categories_per_day(store: DataFrame, members: DataFrame, n: int = 25) -> DataFrame:
    """Each day's most viewed categories, rank n or better."""
    daily = daily_category_views(store, members).select("view_date", "category", "views")
    return shared_rank(daily, ["view_date"], n)


def top_categories_overall(store: DataFrame, members: DataFrame, n: int = 25) -> DataFrame:
    """The most viewed categories over the whole range, rank n or better.

    Categories are summed per day first, then over days; the global ranking
    window sees one row per category and keeps ``n`` per task before it
    gathers them.
    """
    daily = daily_category_views(store, members)
    overall = daily.groupBy("category").agg(F.sum("views").cast("bigint").alias("views"))
    return shared_rank(overall, [], n)


def top_pages_per_category(store: DataFrame, members: DataFrame, n: int = 25) -> DataFrame:
    """Each day's most viewed pages within each category, rank n or better."""
    daily = daily_page_views(store).join(members, PAGE, "inner")
    return shared_rank(daily, ["view_date", "category"], n).select(
        "view_date", "category", *PAGE, "views", "rank")


def top_pages_per_category_overall(store: DataFrame, members: DataFrame,
                                   n: int = 25) -> DataFrame:
    """The most viewed pages in each category over the whole range."""
    page_totals = totals(store, PAGE).join(members, PAGE, "inner")
    return shared_rank(page_totals, ["category"], n).select(
        "category", *PAGE, "views", "rank")


def category_name_variants(page_categories: DataFrame) -> DataFrame:
    """Category names that differ only by letter case or surrounding white space."""
    folded = F.lower(F.regexp_replace(F.col("category"), r"^\s+|\s+$", ""))
    per_name = (memberships(page_categories)
                .groupBy("category")
                .agg(F.count(F.lit(1)).cast("bigint").alias("pages"))
                .withColumn("folded", folded))
    w = Window.partitionBy("folded")
    return (per_name.withColumn("names", F.count(F.lit(1)).over(w))
            .where(F.col("names") > 1)
            .select("category", "folded", "pages"))
