"""Cleaning and imputation from a catalogue of known (category, item, price).

Imputation joins each row to a catalogue reduced to *unambiguous* keys (one
value per key), so the joins never multiply rows and every step keeps the
row count. The catalogue is a distinct set; Spark broadcasts it when its
measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.parsing import try_cast


def build_catalog(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``cols`` that have no NULL."""
    return df.select(*cols).dropna(how="any").distinct()


def catalog_conflicts(catalog: DataFrame, keys: Sequence[str], value: str,
                      alias: str = "prices") -> DataFrame:
    """Keys that appear with more than one distinct value, and how many."""
    return (catalog.groupBy(*keys).agg(F.count_distinct(value).alias(alias))
            .filter(F.col(alias) > 1))


def unambiguous(catalog: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """One row per key that maps to exactly one non-NULL value, holding that value.

    Every step is a hash aggregate or join on the reduced catalogue: the
    distinct (key, value) pairs, the keys with a single pair, and a semi-join
    back to those pairs. (A ``min``/``max`` of a text value would instead sort
    the raw rows.)
    """
    pairs = catalog.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    single = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n = 1").drop("_n")
    return pairs.join(single, list(keys), "left_semi").withColumnRenamed(value, alias)


def _fill_from(df: DataFrame, lookup: DataFrame, keys: Sequence[str], target: str,
               filled: Column) -> DataFrame:
    original = df.columns
    joined = df.join(lookup, list(keys), "left")
    return joined.withColumn(target, filled).select(*original)


def impute_item(df: DataFrame, catalog: DataFrame, category: str = "category",
                item: str = "item", price: str = "price_per_unit") -> DataFrame:
    """A NULL item takes the catalogue item of its (category, price) if only one exists."""
    lookup = unambiguous(catalog, [category, price], item, "_item")
    return _fill_from(df, lookup, [category, price], item,
                      F.coalesce(F.col(item), F.col("_item")))


def impute_total(df: DataFrame, catalog: DataFrame, category: str = "category",
                 item: str = "item", price: str = "price_per_unit",
                 quantity: str = "quantity", total: str = "total_spent") -> DataFrame:
    """A NULL total = round(quantity * catalogue price, 1) for an unambiguous item."""
    lookup = unambiguous(catalog, [category, item], price, "_price")
    estimate = F.round(F.col(quantity) * F.col("_price"), 1)
    return _fill_from(df, lookup, [category, item], total, F.coalesce(F.col(total), estimate))


def impute_quantity(df: DataFrame, price: str = "price_per_unit", quantity: str = "quantity",
                    total: str = "total_spent") -> DataFrame:
    """A NULL quantity = round(total / price) as an integer, when price is not 0."""
    estimate = F.round(F.try_divide(F.col(total), F.col(price)), 0)
    estimate = F.when(F.col(price) != 0, try_cast(estimate, "int"))
    return df.withColumn(quantity, F.coalesce(F.col(quantity), estimate))


def impute_unit_price(df: DataFrame, price: str = "price_per_unit", quantity: str = "quantity",
                      total: str = "total_spent") -> DataFrame:
    """A NULL price = round(total / quantity, 2), when quantity is not 0."""
    estimate = F.when(F.col(quantity) != 0,
                      F.round(F.try_divide(F.col(total), F.col(quantity).cast("double")), 2))
    return df.withColumn(price, F.coalesce(F.col(price), estimate))


def cleaning_summary(before: DataFrame, after: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column NULLs before and after, with rows kept, dropped and percent dropped.

    Each side is one aggregate pass; the two one-row results are combined as
    scalar subqueries.
    """
    b = before.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    a = after.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    nb = b.unpivot([], list(cols), "column_name", "nulls_before")
    na = a.unpivot([], list(cols), "column_name", "nulls_after")
    rows_before = b.select("_rows").scalar()
    rows_after = a.select("_rows").scalar()
    out = nb.join(na, "column_name").select(
        "column_name",
        F.col("nulls_before").cast("bigint").alias("nulls_before"),
        F.col("nulls_after").cast("bigint").alias("nulls_after"),
        rows_before.cast("bigint").alias("rows_before"),
        rows_after.cast("bigint").alias("rows_after"))
    out = out.withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))
    return out.withColumn(
        "pct_dropped",
        F.round(F.try_divide(F.col("rows_dropped") * F.lit(100.0), F.col("rows_before")), 2))


def fill_default(df: DataFrame, col: str, default: str = "Unknown") -> DataFrame:
    """A NULL or empty value becomes ``default``."""
    return df.withColumn(col, F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit(default)))


def recode_by_keyword(df: DataFrame, text: str, target: str,
                      rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """The first rule whose keyword occurs in the lower-cased text sets ``target``.

    A match overwrites even a valid value; no match keeps it. ``rules`` maps
    each new value to its keywords, in priority order.
    """
    lowered = F.lower(F.col(text))
    expr = None
    for value, words in rules.items():
        hit = F.lit(False)
        for word in words:
            hit = hit | F.coalesce(lowered.contains(word.lower()), F.lit(False))
        expr = F.when(hit, F.lit(value)) if expr is None else expr.when(hit, F.lit(value))
    if expr is None:
        return df
    return df.withColumn(target, expr.otherwise(F.col(target)))
