"""Projections, renames, casts, filters, de-duplication and key splits."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.parsing import try_cast


def project(df: DataFrame, cols: Sequence[str | Column] | None = None,
            add: Mapping[str, Column] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Select (and alias) columns, then add and drop some."""
    out = df.select(*cols) if cols else df
    if add:
        out = out.withColumns(dict(add))
    if drop:
        out = out.drop(*drop)
    return out


def _simple_name(name: str) -> str:
    return name.replace(" ", "_").lower()


def _strict_name(name: str) -> str:
    text = re.sub(r"\W+", "_", name.strip().lower())
    return text.rstrip("_")


def normalize_column_names(df: DataFrame, mode: str = "simple") -> DataFrame:
    """Rename columns to snake case.

    ``simple``: spaces to ``_`` and lower case. ``strict``: strip, lower
    case, every run of non-word characters to one ``_``, trailing ``_``
    removed (leading ones stay); Cyrillic letters are word characters.
    """
    rename = _simple_name if mode == "simple" else _strict_name
    return df.toDF(*[rename(c) for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns by a name-to-type map; text that does not cast is NULL."""
    return df.withColumns({name: try_cast(F.col(name), t) for name, t in types.items()})


def filter_above(df: DataFrame, thresholds: Mapping[str, float],
                 order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Rows whose every listed column is non-NULL and strictly above its threshold."""
    cond = F.lit(True)
    for name, value in thresholds.items():
        cond = cond & F.col(name).isNotNull() & (F.col(name) > F.lit(value))
    out = df.filter(cond)
    return out.orderBy(*order_by) if order_by else out


def find_documents(df: DataFrame, predicate: Column, limit: int | None = None,
                   order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Documents matching a predicate on (nested) fields.

    A missing or NULL field makes the test NULL, which never matches.
    ``limit=1`` with an ``order_by`` is a deterministic find-one.
    """
    out = df.filter(F.coalesce(predicate, F.lit(False)))
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(limit) if limit is not None else out


def filter_in(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Rows whose value is in a list."""
    return df.filter(F.col(col).isin(list(values)))


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column."""
    return df.dropna(how="any", subset=list(subset))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(col).distinct()


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 last: bool = False) -> DataFrame:
    """The first (or, with ``last``, the final) row per key in ``order`` order.

    Runs as an aggregate (``min_by``/``max_by`` of the whole row), so a hot
    key is reduced map-side instead of being sorted in one task. ``order``
    should end with a unique column (such as the storage position) so the
    survivor is deterministic; its values must not be NULL.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    pick = F.max_by if last else F.min_by
    body = F.struct(*[F.col(f"`{c}`") for c in rest]) if rest else F.lit(None)
    out = df.groupBy(*keys).agg(pick(body, ordering).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def deduplicate(df: DataFrame, keys: Sequence[str],
                order_by: Sequence[str | Column] = (), last: bool = False) -> DataFrame:
    """One row per key.

    With ``order_by`` the first row in that order survives (the last with
    ``last``); without it any one does.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    return pick_per_key(df, keys, order_by, last).select(*df.columns)


def split_by_keys(df: DataFrame, keys_df: DataFrame,
                  on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is in ``keys_df`` and the rest (semi and anti join).

    Both joins read ``keys_df`` de-duplicated; Spark broadcasts it when its
    measured size is small and splits a skewed key otherwise.
    """
    keys = keys_df.select(*on).distinct()
    return (df.join(keys, list(on), "left_semi"), df.join(keys, list(on), "left_anti"))


def count_by_dimension(dim: DataFrame, fact: DataFrame, on: Sequence[tuple[str, str]],
                       group: Sequence[str]) -> DataFrame:
    """Left-join a dimension to its facts and count rows per dimension class.

    ``joined_rows`` counts the joined rows, so a dimension row without facts
    counts 1; ``matched_rows`` counts only rows that found a fact.
    Facts are first reduced to one count per join key, so the join sees one
    row per key however many facts there are.
    """
    fact_keys = [f for _, f in on]
    per_key = fact.groupBy(*fact_keys).agg(F.count(F.lit(1)).alias("_facts"))
    cond = [dim[d] == per_key[f] for d, f in on]
    joined = dim.join(per_key, cond, "left")
    return (joined.groupBy(*group)
            .agg(F.sum(F.coalesce(F.col("_facts"), F.lit(1))).cast("bigint").alias("joined_rows"),
                 F.sum(F.coalesce(F.col("_facts"), F.lit(0))).cast("bigint").alias("matched_rows")))


def calendar_features(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``day_of_week`` (Sunday 1 to Saturday 7) and ``month`` of a date column."""
    return df.withColumns({"day_of_week": F.dayofweek(date_col), "month": F.month(date_col)})


def stamp_load_time(df: DataFrame, load_time: Column, fmt: str = "yyyy-MM-dd HH:mm:ss",
                    alias: str = "upload_at") -> DataFrame:
    """Add the load time as a formatted string column."""
    return df.withColumn(alias, F.date_format(load_time, fmt))
