"""Whole-table order without a single-partition window.

A window with no partition key puts every row in one task. These helpers
split the table into contiguous key ranges (bounds from a quantile sketch
of the order key), run the window inside each range in parallel, and then
stitch the ranges together from one summary row per range. The summary is
bounded by the number of ranges, so broadcasting it is safe at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return max(1, ranges)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _search(k: Column, bounds: list[float], lo: int, hi: int) -> Column:
    """Number of ``bounds`` below ``k``, as a balanced tree of comparisons, so a
    row costs about log2(len(bounds)) comparisons, not one per bound."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(k > F.lit(bounds[mid]), _search(k, bounds, mid + 1, hi)).otherwise(
        _search(k, bounds, lo, mid))


def range_bucket(df: DataFrame, key: str, ranges: int | None = None,
                 descending: bool = False) -> Column:
    """Bucket number of ``key`` so that buckets follow the key order.

    Bounds come from ``approxQuantile`` (a small list, one entry per range);
    equal keys always share a bucket. NULL keys get their own bucket after
    all others. With ``descending`` bucket 0 holds the largest keys.
    """
    n = _range_count(df, ranges)
    probs = [i / n for i in range(1, n)]
    numeric = df.select(F.col(key).cast("double").alias("_k")).filter("_k IS NOT NULL")
    bounds = sorted(set(numeric.approxQuantile("_k", probs, 0.001))) if probs else []
    bucket = _search(F.col(key).cast("double"), bounds, 0, len(bounds))
    if descending:
        bucket = F.lit(len(bounds)) - bucket
    return F.when(F.col(key).isNull(), F.lit(len(bounds) + 1)).otherwise(bucket)


def _null_safe_join(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on equal keys, where NULL equals NULL."""
    renamed = other.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_other_{k}"))
    return df.join(renamed, same, how).drop(*[f"_other_{k}" for k in keys])


def ordered_lag(df: DataFrame, order: str, value: str | Sequence[str], alias: str | None = None,
                partition: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Add the previous row's values in ``order`` order within ``partition``.

    For one ``value`` the new column is ``alias`` (default ``prev_value``);
    for several it is ``prev_<name>`` each. The first row of a partition
    gets NULL. Rows are split by (partition, range of ``order``), so a hot
    partition key is spread over many tasks; the first row of each range
    takes the last row of the previous non-empty range of its partition.
    """
    values = [value] if isinstance(value, str) else list(value)
    names = ([alias or "prev_value"] if isinstance(value, str)
             else [f"prev_{v}" for v in values])
    part = list(partition)
    body = F.struct(*[F.col(v) for v in values])
    bucketed = df.withColumn("_b", range_bucket(df, order, ranges)).withColumn("_v", body)
    w = Window.partitionBy(*part, "_b").orderBy(F.col(order).asc_nulls_last())
    local = (bucketed.withColumn("_pv", F.lag("_v").over(w))
             .withColumn("_rn", F.row_number().over(w)))
    tails = bucketed.groupBy(*part, "_b").agg(F.max_by(F.col("_v"), F.col(order)).alias("_last"))
    carry = tails.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*part).orderBy("_b"))
    ).select(*part, "_b", "_carry")
    if not part:
        carry = F.broadcast(carry)
    out = _null_safe_join(local, carry, [*part, "_b"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_pv"))
    out = out.withColumn("_prev", prev)
    out = out.withColumns({n: F.col("_prev")[v] for n, v in zip(names, values)})
    return out.drop("_b", "_v", "_pv", "_rn", "_carry", "_prev")


def ordered_number(df: DataFrame, order: str, alias: str = "number", partition: Sequence[str] = (),
                   ranges: int | None = None) -> DataFrame:
    """Number the rows of each ``partition`` from 1 in ``order`` order.

    Like :func:`ordered_lag` it splits a hot partition key into ranges of
    ``order``; a range's numbers follow the row counts of the ranges before it.
    ``order`` must not repeat within a partition. NULL is a partition key like others.
    """
    part = list(partition)
    bucketed = df.withColumn("_b", range_bucket(df, order, ranges))
    local = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy(*part, "_b").orderBy(order)))
    earlier = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(*part, "_b").agg(F.count(F.lit(1)).alias("_n"))
               .select(*part, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")))
    return (_null_safe_join(local, offsets, [*part, "_b"], "inner")
            .withColumn(alias, (F.col("_r") + F.col("_off")).cast("bigint")).drop("_b", "_r", "_off"))


def ordered_total(df: DataFrame, order: str, value: str, alias: str, partition: Sequence[str] = (),
                  ranges: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` up to each row, in ``order`` order within ``partition``.

    Ranges of ``order`` are summed apart, and each adds the total of those before
    it, so a hot partition key is spread over many tasks.
    """
    part = list(partition)
    bucketed = df.withColumn("_b", range_bucket(df, order, ranges))
    local = bucketed.withColumn("_s", F.sum(value).over(Window.partitionBy(*part, "_b").orderBy(order)))
    earlier = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(*part, "_b").agg(F.sum(value).alias("_n"))
               .select(*part, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")))
    return (_null_safe_join(local, offsets, [*part, "_b"], "inner")
            .withColumn(alias, F.col("_s") + F.col("_off")).drop("_b", "_s", "_off"))


def ordered_rank(df: DataFrame, key: str, alias: str = "rank", descending: bool = True,
                 ranges: int | None = None) -> DataFrame:
    """SQL ``rank()`` over the whole table by ``key`` (NULLs last, sharing a rank).

    Ties share a rank and leave gaps. Ranks are running counts over the distinct
    values, joined back to the rows. Values that hold more than one ``ranges``-th
    of the rows (fewer than ``ranges`` of them) are broadcast, and their rows are
    dealt over all tasks of the join, so no task gets all rows of a common value.
    """
    n = _range_count(df, ranges)
    total, known = df.agg(F.count(F.lit(1)), F.count(key)).first()
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    upto = ordered_total(counts, "_key", "_n", "_upto", ranges=ranges)
    before = F.lit(known) - F.col("_upto") if descending else F.col("_upto") - F.col("_n")
    ranks = upto.select("_key", "_n", (F.when(F.col("_key").isNull(), F.lit(known)).otherwise(before) + 1).alias("_rank"))
    common = F.col("_n") > F.lit(total / n)
    hot = ranks.filter(common).select(F.col("_key").alias("_hot_key"), F.col("_rank").alias("_hot_rank"))
    rows = df.withColumn("_deal", F.monotonically_increasing_id()).join(
        F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    is_hot = F.col("_hot_rank").isNotNull()
    rows = rows.withColumns({"_at": F.when(~is_hot, F.col(key)),
                             "_deal": F.when(is_hot, F.col("_deal")).otherwise(F.lit(-1))})
    rest = ranks.filter(~common).select("_key", F.lit(-1).cast("bigint").alias("_none"), "_rank")
    out = rows.join(rest, F.col("_at").eqNullSafe(F.col("_key")) & (F.col("_deal") == F.col("_none")), "left")
    return out.withColumn(alias, F.coalesce("_hot_rank", "_rank").cast("int")).drop(
        "_hot_key", "_hot_rank", "_at", "_deal", "_key", "_none", "_rank")
