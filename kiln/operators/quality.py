"""Data-quality profiles and checks. Each profile is one aggregate pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln.functions.parsing import MINUS_SIGN, nullify_blank, reads_as_integer, try_cast


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` for every column, from a single scan."""
    names = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in names])
    return counts.unpivot([], names, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count"))


def any_null(cols: Sequence[str]) -> Column:
    """True when any listed column is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, unchanged, with a NULL in any listed column (empty text is not NULL)."""
    return df.filter(any_null(cols))


def key_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Row count, distinct key count (NULL counts as one key) and their difference."""
    distinct = F.count_distinct(F.struct(*key))
    return df.agg(F.count(F.lit(1)).alias("row_count"), distinct.alias("distinct_keys")).select(
        "row_count", "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("repeated_keys"))


def domain_violations(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is NULL or not exactly one of ``allowed``."""
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(list(allowed)))


def cast_failures(df: DataFrame, col: str, data_type: str = "int") -> DataFrame:
    """Rows whose value is NULL or does not read as ``data_type``.

    Integral types are checked by shape (sign, digits, spaces around), so a
    long digit string counts as an integer even if it would overflow.
    """
    if data_type in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        bad = ~reads_as_integer(col)
    else:
        bad = try_cast(F.col(col), data_type).isNull()
    return df.filter(F.col(col).isNull() | bad)


def suffix_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct last characters of non-empty texts over several columns, with counts."""
    pieces = F.explode(F.array(*[F.col(c) for c in cols]))
    values = df.select(pieces.alias("v")).filter(F.col("v").isNotNull() & (F.col("v") != ""))
    return (values.groupBy(F.substring("v", -1, 1).alias("last_char"))
            .agg(F.count(F.lit(1)).alias("value_count")))


def is_negative_text(c: Column | str) -> Column:
    """Text that, without any white space, starts with a minus sign and a digit."""
    col = F.col(c) if isinstance(c, str) else c
    compact = F.regexp_replace(col, r"(?U)\s+", "")
    return compact.rlike(f"^[-{MINUS_SIGN}][0-9]")


def negative_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed price text carries a minus sign (checked before parsing)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(is_negative_text(c), F.lit(False))
    return df.filter(cond)


def check_constraints(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_rules``: the sorted names of the rules a row breaks.

    Each rule maps a name to a condition that is TRUE when the row breaks
    it; a NULL condition passes (as a SQL CHECK does).
    """
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn("failed_rules", F.array_sort(F.array_compact(F.array(*names))))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with no failed rule (without the column) and rows with some."""
    ok = F.size("failed_rules") == 0
    return checked.filter(ok).drop("failed_rules"), checked.filter(~ok)


def price_quality_report(df: DataFrame, price: str = "price") -> DataFrame:
    """Rows with a NULL or non-positive price and ``problem_count`` on every row.

    The count is a scalar subquery, so no window gathers the whole table
    into one partition.
    """
    bad = df.filter(F.col(price).isNull() | (F.col(price) <= 0))
    total = bad.agg(F.count(F.lit(1)))
    return bad.withColumn("problem_count", total.scalar())


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns with its types; a NULL in a non-nullable
    column stops the job with an error naming the column."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))
                       .cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def clean_required(df: DataFrame, types: Mapping[str, str], required: Sequence[str],
                   strip: bool = True) -> tuple[DataFrame, DataFrame]:
    """Strip, blank to NULL, cast; rows missing a required value or holding a
    value that does not cast are rejected with a ``reject_reason``.

    Integral types are checked by shape, so ``'7'`` and ``' 7 '`` read as 7
    and ``'7.5'`` or ``'seven'`` is a rejection, never an error.
    """
    text = df.withColumns({c: nullify_blank(c, strip=strip) for c in types})
    reason = None
    for c in required:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"{c}_null")) if reason is None else reason.when(cond, f"{c}_null")
    for c, t in types.items():
        if t == "string":
            continue
        ok = reads_as_integer(c) if t in ("int", "integer", "bigint", "long") else F.lit(True)
        bad = F.col(c).isNotNull() & (~ok | try_cast(c, t).isNull())
        reason = F.when(bad, F.lit(f"{c}_not_{t}")) if reason is None else reason.when(bad, f"{c}_not_{t}")
    flagged = text.withColumn("reject_reason",
                              reason if reason is not None else F.lit(None).cast("string"))
    valid = (flagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
             .withColumns({c: try_cast(c, t) for c, t in types.items() if t != "string"}))
    rejected = flagged.filter(F.col("reject_reason").isNotNull())
    return valid, rejected
