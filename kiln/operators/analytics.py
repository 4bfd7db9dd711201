"""Grouped aggregates, pivots, period-over-period change and top-k reports.

All grouped work is ``groupBy().agg()`` with partial (map-side) aggregation;
windows run only on already-aggregated rows or through the range-split
helpers in :mod:`kiln.operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.collections import map_total, split_list
from kiln.functions.labels import PROFIT_BANDS, profit_band
from kiln.operators.ordering import ordered_lag, ordered_rank


def count_by(df: DataFrame, keys: Sequence[str | Column], where: Column | None = None,
             alias: str = "count") -> DataFrame:
    """Rows per key (NULL keys form their own group)."""
    src = df if where is None else df.filter(F.coalesce(where, F.lit(False)))
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def summary_stats(df: DataFrame, col: str, scale: int = 2, half_even: bool = True,
                  count_alias: str = "count") -> DataFrame:
    """Count, mean (rounded to ``scale``), min, max and population stdev, NULLs ignored.

    Columns are ``count_alias`` and ``avg_<col>``, ``min_<col>``, ``max_<col>``,
    ``stddev_<col>``.
    """
    rnd = F.bround if half_even else F.round
    c = F.col(col)
    return df.agg(
        F.count(c).alias(count_alias),
        rnd(F.avg(c), scale).alias(f"avg_{col}"),
        F.min(c).alias(f"min_{col}"),
        F.max(c).alias(f"max_{col}"),
        F.stddev_pop(c).alias(f"stddev_{col}"),
    )


def average_by(df: DataFrame, key: str | Column, value: str, scale: int | None = None,
               alias: str = "avg", where: Column | None = None) -> DataFrame:
    """Mean of ``value`` per group, rounded half up to ``scale`` when given."""
    src = df if where is None else df.filter(F.coalesce(where, F.lit(False)))
    mean = F.avg(F.col(value))
    if scale is not None:
        mean = F.round(mean, scale)
    return src.groupBy(key).agg(mean.alias(alias))


def seasonal_average(df: DataFrame, date: str, value: str, part: str = "weekday",
                     alias: str = "avg_total") -> DataFrame:
    """Unrounded mean of ``value`` per weekday (Sunday 1) or per month."""
    key = (F.dayofweek(date).alias("day_of_week") if part == "weekday"
           else F.month(date).alias("month"))
    return df.groupBy(key).agg(F.avg(value).alias(alias))


def total_by(df: DataFrame, key: str, value: str | Column, alias: str = "total") -> DataFrame:
    """Sum of ``value`` per key."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(F.sum(v).alias(alias))


def map_totals_by(df: DataFrame, key: str, map_col: str, keys: Sequence[str],
                  alias: str = "total_sessions") -> DataFrame:
    """Per key, the chosen map entries summed over all rows; missing entries count 0."""
    return df.groupBy(key).agg(F.sum(map_total(map_col, keys)).cast("bigint").alias(alias))


def distinct_elements_by(df: DataFrame, key: str, array_col: str,
                         alias: str = "distinct_elements") -> DataFrame:
    """Per key, the number of distinct non-NULL elements over all its arrays.

    ``explode_outer`` keeps keys whose arrays are all empty (they count 0).
    Catalyst plans the distinct count as a partial aggregate on (key, element).
    """
    exploded = df.select(key, F.explode_outer(array_col).alias("_e"))
    return exploded.groupBy(key).agg(F.count_distinct("_e").alias(alias))


def band_summary(df: DataFrame, value: str, period: str, band: str = "band",
                 labels: tuple[str, ...] = PROFIT_BANDS, sales: Sequence[str] = ()) -> DataFrame:
    """Per profit band: periods, mean value (2 places, half up), first and last period.

    With ``sales`` also the mean of these columns' sum, over rows where none is NULL.
    """
    banded = df.withColumn(band, profit_band(value, labels))
    total = [F.round(F.avg(sum((F.col(c) for c in sales[1:]), F.col(sales[0]))), 2).alias("avg_total_sales")] if sales else []
    return banded.groupBy(band).agg(
        F.count(F.lit(1)).alias("periods"),
        *total,
        F.round(F.avg(value), 2).alias("avg_profit"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
    )


def category_report(df: DataFrame, category: str = "category", price: str = "price") -> DataFrame:
    """Per category count and mean price, with the overall count and two overall means.

    ``weighted_avg_price`` weights each category mean by the category's row
    count, NULL prices included (so they pull it down);
    ``plain_avg_price`` is the mean of all non-NULL prices. The table is
    aggregated once per category; the overall figures come from those rows
    (one per category) in a single scalar subquery.
    """
    per = df.groupBy(category).agg(
        F.count(F.lit(1)).alias("products"), F.try_divide(F.sum(price), F.count(price)).alias("_avg"),
        F.sum(price).alias("_sum"), F.count(price).alias("_priced"))
    dec = "decimal(14,2)"
    overall = per.agg(F.struct(
        F.sum("products").cast("bigint").alias("total"),
        F.round(F.try_divide(F.sum(F.col("products") * F.col("_avg")), F.sum("products")), 2)
        .cast(dec).alias("weighted"),
        F.round(F.try_divide(F.sum("_sum"), F.sum("_priced")), 2).cast(dec).alias("plain"),
    ).alias("o")).scalar()
    return per.select(
        category,
        F.col("products").cast("bigint").alias("products"),
        F.round(F.col("_avg"), 2).cast(dec).alias("avg_price"),
        overall["total"].alias("total_products"),
        overall["weighted"].alias("weighted_avg_price"),
        overall["plain"].alias("plain_avg_price"),
    )


def pivot_counts(df: DataFrame, key: str | Column, pivot: str, values: Sequence[str]) -> DataFrame:
    """Rows per key and pivot value as columns; an empty cell is NULL.

    The pivot values are passed in, so Spark runs no extra job to find them.
    """
    counts = df.groupBy(key, pivot).agg(F.count(F.lit(1)).alias("_n"))
    key_name = key if isinstance(key, str) else counts.columns[0]
    return counts.groupBy(key_name).pivot(pivot, list(values)).agg(F.first("_n"))


def latest(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the greatest non-NULL ``key`` (a top-k report)."""
    return df.filter(F.col(key).isNotNull()).orderBy(F.col(key).desc()).limit(k)


def explode_tags(df: DataFrame, text: str, sep: str = " ", alias: str = "tag") -> DataFrame:
    """One row per tag of a separated text; empty pieces are dropped, a NULL text
    gives one NULL tag, and a repeated tag gives a row per occurrence."""
    tags = F.filter(split_list(text, sep), lambda t: t != "")
    tags = F.when(F.col(text).isNull(), F.array(F.lit(None).cast("string"))).otherwise(tags)
    return df.withColumn(alias, F.explode(tags))


def tag_pivot(df: DataFrame, tag: str, pivot: str, values: Sequence[str], k: int) -> DataFrame:
    """Per tag counts of each pivot value, keeping the ``k`` tags with the largest total."""
    table = pivot_counts(df, tag, pivot, values)
    total = sum((F.coalesce(F.col(f"`{v}`"), F.lit(0)) for v in values), F.lit(0))
    return (table.orderBy(total.desc(), F.col(tag).asc_nulls_last()).limit(k))


def tag_stats(df: DataFrame, tag: str, rating: str, votes: str) -> DataFrame:
    """Per tag: unweighted mean rating (2 places, half up) and total votes."""
    return df.groupBy(tag).agg(
        F.round(F.avg(rating), 2).alias("avg_rating"),
        F.sum(votes).cast("bigint").alias("total_votes"))


def period_trend(df: DataFrame, period: str | Column, value: str) -> DataFrame:
    """Per period: rows and the unrounded mean of ``value``."""
    return df.groupBy(period).agg(F.count(F.lit(1)).alias("items"), F.avg(value).alias("avg_value"))


def period_change(df: DataFrame, order: str, value: str, ranges: int | None = None) -> DataFrame:
    """Previous row's value in ``order`` order and the signed change.

    Runs over the whole table in parallel ranges (see
    :func:`kiln.operators.ordering.ordered_lag`).
    """
    out = ordered_lag(df, order, value, "prev_value", ranges=ranges)
    return out.withColumn("change", F.col(value) - F.col("prev_value"))


def rank_by_change(df: DataFrame, change: str = "change", alias: str = "change_rank",
                   ranges: int | None = None) -> DataFrame:
    """Rank by change, largest first; ties share a rank with gaps; NULLs last."""
    return ordered_rank(df, change, alias, descending=True, ranges=ranges)


def count_growth(df: DataFrame, period: str, k: int = 10) -> DataFrame:
    """Rows per period and the change on the previous period present; top ``k`` by it.

    Periods are aggregated first, so the window runs over one row per period.
    """
    counts = df.filter(F.col(period).isNotNull()).groupBy(period).agg(
        F.count(F.lit(1)).alias("items"))
    growth = counts.withColumn(
        "growth", F.col("items") - F.lag("items").over(Window.orderBy(period)))
    return growth.orderBy(F.col("growth").desc_nulls_last(), F.col(period).asc()).limit(k)


def top_rows(df: DataFrame, order: str, k: int, ascending: bool = True,
             tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the smallest (or largest) non-NULL ``order`` value."""
    o = F.col(order).asc() if ascending else F.col(order).desc()
    return (df.filter(F.col(order).isNotNull())
            .orderBy(o, *[F.col(t).asc() for t in tie_break]).limit(k))


def extreme_rows(df: DataFrame, value: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """``kind`` 'lowest' and 'highest': the ``k`` smallest and largest rows by ``value``."""
    low = top_rows(df, value, k, True, tie_break).withColumn("kind", F.lit("lowest"))
    high = top_rows(df, value, k, False, tie_break).withColumn("kind", F.lit("highest"))
    return low.unionByName(high)


def top_groups(df: DataFrame, key: str, value: str, k: int, alias: str) -> DataFrame:
    """Groups with the largest sum of ``value``; ties by key ascending."""
    return (df.groupBy(key).agg(F.sum(value).alias(alias))
            .orderBy(F.col(alias).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k))


def customer_lifetime_value(df: DataFrame, customer: str, amount: str, k: int = 10,
                            alias: str = "lifetime_value") -> DataFrame:
    """Total spend per customer, the ``k`` largest."""
    return top_groups(df, customer, amount, k, alias)


def top_by_ratio(df: DataFrame, weight: str, height: str, k: int, key: str,
                 alias: str = "ratio") -> DataFrame:
    """``round(weight / height^2, 2)`` (half up), the ``k`` largest; rows without
    a ratio (NULL input or zero height) are excluded."""
    ratio = F.round(F.try_divide(F.col(weight), F.pow(F.col(height), 2)), 2)
    ratio = F.when(F.col(height) != 0, ratio)
    return (df.select(key, ratio.alias(alias)).filter(F.col(alias).isNotNull())
            .orderBy(F.col(alias).desc(), F.col(key).asc()).limit(k))


def union_members(df: DataFrame, name: str, leader: str, members: str,
                  groups: Sequence[str] | None = None, sep: str = ", ") -> DataFrame:
    """One row per leader and per listed member of the chosen groups.

    Duplicates stay; a NULL member list gives one member row with a NULL person.
    """
    src = df if groups is None else df.filter(F.col(name).isin(list(groups)))
    leaders = src.select(F.col(name).alias("organization"), F.lit("leader").alias("role"),
                         F.col(leader).alias("person"))
    mems = src.select(F.col(name).alias("organization"), F.lit("member").alias("role"),
                      F.explode_outer(split_list(members, sep)).alias("person"))
    return leaders.unionByName(mems)
