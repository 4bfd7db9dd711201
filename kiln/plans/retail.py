"""Retail sales cleaning and the sales reports built on the cleaned table.

``retail_txns`` arrives as CSV text (all strings) with missing-value
tokens, lenient numbers and booleans, repeated rows and ambiguous
catalogue entries. The cleaning job is one Catalyst plan: typed parsing,
a catalogue of known (category, item, price), four imputation steps in a
fixed order, then dropping incomplete rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

from kiln.functions.parsing import parse_boolean, parse_date, safe_cast
from kiln.operators import analytics as an
from kiln.operators import cleaning as cl
from kiln.operators.quality import enforce_schema
from kiln.operators.relational import calendar_features, drop_nulls, normalize_column_names
from kiln.session import run_dir
from kiln.sources import read_table, write_snapshot

# The typed schema of a sales row; only its id must be present. Incomplete rows are dropped later.
RETAIL_SCHEMA = StructType([
    StructField("transaction_id", StringType(), False),
    StructField("customer_id", StringType(), True),
    StructField("category", StringType(), True),
    StructField("item", StringType(), True),
    StructField("price_per_unit", DoubleType(), True),
    StructField("quantity", IntegerType(), True),
    StructField("total_spent", DoubleType(), True),
    StructField("payment_method", StringType(), True),
    StructField("location", StringType(), True),
    StructField("transaction_date", DateType(), True),
    StructField("discount_applied", BooleanType(), True),
])
RETAIL_COLUMNS = [f.name for f in RETAIL_SCHEMA.fields]
# Columns a complete sales row must have.
REQUIRED = ["category", "item", "price_per_unit", "quantity", "total_spent"]
CATALOG_COLUMNS = ["category", "item", "price_per_unit"]


def parse_sales(raw: DataFrame) -> DataFrame:
    """Step 1: snake-case names, missing tokens to NULL, typed values; strings untrimmed."""
    df = normalize_column_names(raw, "strict")
    typed = df.select(
        *[safe_cast(c, "string").alias(c) for c in
          ("transaction_id", "customer_id", "category", "item")],
        safe_cast("price_per_unit", "double").alias("price_per_unit"),
        safe_cast("quantity", "int").alias("quantity"),
        safe_cast("total_spent", "double").alias("total_spent"),
        safe_cast("payment_method", "string").alias("payment_method"),
        safe_cast("location", "string").alias("location"),
        parse_date("transaction_date").alias("transaction_date"),
        parse_boolean("discount_applied").alias("discount_applied"),
    )
    return enforce_schema(typed, RETAIL_SCHEMA)


def clean_sales(typed: DataFrame, second_pass: bool = False) -> DataFrame:
    """Steps 2-7: catalogue, impute item, total, quantity, price; drop incomplete rows;
    add weekday (Sunday 1) and month.

    The item is imputed before the price, so a row missing both loses its
    item even though its price is recovered later; ``second_pass`` imputes
    the item once more after the price, keeping those rows. Each lookup
    reads only the three catalogue columns of the input and reduces them
    with hash aggregates before its (size-checked) join.
    """
    catalog = cl.build_catalog(typed, CATALOG_COLUMNS)
    out = cl.impute_item(typed, catalog)
    out = cl.impute_total(out, catalog)
    out = cl.impute_quantity(out)
    out = cl.impute_unit_price(out)
    if second_pass:
        out = cl.impute_item(out, catalog)
    out = drop_nulls(out, REQUIRED)
    return calendar_features(out, "transaction_date")


def retail_pipeline(raw: DataFrame, second_pass: bool = False) -> DataFrame:
    """Raw sales text to the cleaned sales table, in one plan."""
    return clean_sales(parse_sales(raw), second_pass)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "retail_txns")


def cleaned_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned sales table (computed, not stored)."""
    return clean_sales(parse_sales(_raw(spark, base_dir)))


def retail_clean_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw sales text and write the cleaned table; returns what was written."""
    path = write_snapshot(cleaned_sales(spark, base_dir),
                          f"{run_dir(spark, 'retail_clean_load')}/sales")
    return spark.read.parquet(path)


def retail_clean_load_second_pass(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned sales table with the item imputed again after the price."""
    path = write_snapshot(retail_pipeline(_raw(spark, base_dir), second_pass=True),
                          f"{run_dir(spark, 'retail_clean_load_second_pass')}/sales")
    return spark.read.parquet(path)


def retail_catalog_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue items seen with more than one unit price."""
    catalog = cl.build_catalog(parse_sales(_raw(spark, base_dir)), CATALOG_COLUMNS)
    return cl.catalog_conflicts(catalog, ["category", "item"], "price_per_unit")


def retail_cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column before and after cleaning, and rows kept and dropped."""
    typed = parse_sales(_raw(spark, base_dir))
    return cl.cleaning_summary(typed, clean_sales(typed), RETAIL_COLUMNS)


def retail_top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five categories with the most units sold."""
    return an.top_groups(cleaned_sales(spark, base_dir), "category", "quantity", 5, "units").select(
        "category", F.col("units").cast("bigint").alias("units"))


def retail_avg_ticket_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean total per payment method, 2 places."""
    return an.average_by(cleaned_sales(spark, base_dir), "payment_method", "total_spent", 2,
                         "avg_total")


def retail_avg_ticket_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean total per location, 2 places."""
    return an.average_by(cleaned_sales(spark, base_dir), "location", "total_spent", 2, "avg_total")


def retail_sales_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean total per weekday (Sunday 1)."""
    return an.seasonal_average(cleaned_sales(spark, base_dir), "transaction_date", "total_spent",
                               "weekday")


def retail_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean total per calendar month."""
    return an.seasonal_average(cleaned_sales(spark, base_dir), "transaction_date", "total_spent",
                               "month")


def retail_customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the largest total spend."""
    return an.customer_lifetime_value(cleaned_sales(spark, base_dir), "customer_id",
                                      "total_spent", 10)


_TOKENS = "('', 'null', 'na', 'none', 'nan')"


def _tok(c: str) -> str:
    stripped = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(lower({stripped}) IN {_TOKENS})"


def _str(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {_tok(c)} THEN NULL ELSE {c} END AS {c}"


def _round(expr: str, places: int) -> str:
    return f"ROUND(({expr})::DECIMAL(38, 10), {places})::DOUBLE"


_BOOL = ("CASE WHEN lower(regexp_replace(discount_applied, '^\\s+|\\s+$', '', 'g')) "
         "IN ('true','yes','1','t','y') THEN TRUE "
         "WHEN lower(regexp_replace(discount_applied, '^\\s+|\\s+$', '', 'g')) "
         "IN ('false','no','0','f','n') THEN FALSE END AS discount_applied")

RETAIL_TYPED_SQL = f"""
SELECT {_str('transaction_id')}, {_str('customer_id')}, {_str('category')}, {_str('item')},
  CASE WHEN {_tok('price_per_unit')} THEN NULL ELSE TRY_CAST(price_per_unit AS DOUBLE) END AS price_per_unit,
  CASE WHEN {_tok('quantity')} THEN NULL
       ELSE TRY_CAST(trunc(TRY_CAST(quantity AS DOUBLE)) AS INTEGER) END AS quantity,
  CASE WHEN {_tok('total_spent')} THEN NULL ELSE TRY_CAST(total_spent AS DOUBLE) END AS total_spent,
  {_str('payment_method')}, {_str('location')},
  CASE WHEN {_tok('transaction_date')} THEN NULL
       ELSE CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
  {_BOOL}
FROM retail_txns
"""

RETAIL_CLEAN_LOAD_SQL = f"""
WITH t AS ({RETAIL_TYPED_SQL}),
cat AS (SELECT DISTINCT category, item, price_per_unit FROM t
        WHERE category IS NOT NULL AND item IS NOT NULL AND price_per_unit IS NOT NULL),
by_price AS (SELECT category, price_per_unit, MIN(item) AS c_item FROM cat
             GROUP BY 1, 2 HAVING COUNT(DISTINCT item) = 1),
by_item AS (SELECT category, item, MIN(price_per_unit) AS c_price FROM cat
            GROUP BY 1, 2 HAVING COUNT(DISTINCT price_per_unit) = 1),
s3 AS (SELECT t.* REPLACE (COALESCE(t.item, b.c_item) AS item) FROM t
       LEFT JOIN by_price b ON t.category = b.category AND t.price_per_unit = b.price_per_unit),
s4 AS (SELECT s3.* REPLACE (COALESCE(s3.total_spent, {_round('s3.quantity * b.c_price', 1)}) AS total_spent)
       FROM s3 LEFT JOIN by_item b ON s3.category = b.category AND s3.item = b.item),
s5 AS (SELECT * REPLACE (COALESCE(quantity, CASE WHEN price_per_unit <> 0 THEN
         TRY_CAST({_round('total_spent / price_per_unit', 0)} AS INTEGER) END) AS quantity) FROM s4),
s6 AS (SELECT * REPLACE (COALESCE(price_per_unit, CASE WHEN quantity <> 0 THEN
         {_round('total_spent / quantity', 2)} END) AS price_per_unit) FROM s5)
SELECT *, (dayofweek(transaction_date) + 1)::INTEGER AS day_of_week,
       month(transaction_date)::INTEGER AS month
FROM s6
WHERE category IS NOT NULL AND item IS NOT NULL AND price_per_unit IS NOT NULL
  AND quantity IS NOT NULL AND total_spent IS NOT NULL
"""

RETAIL_CATALOG_CONFLICTS_SQL = f"""
WITH t AS ({RETAIL_TYPED_SQL})
SELECT category, item, COUNT(DISTINCT price_per_unit)::BIGINT AS prices FROM t
WHERE category IS NOT NULL AND item IS NOT NULL AND price_per_unit IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT price_per_unit) > 1
"""

_NULLS = ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RETAIL_COLUMNS)
_COLS = ", ".join(RETAIL_COLUMNS)

RETAIL_CLEANING_SUMMARY_SQL = f"""
WITH b AS (SELECT COUNT(*) AS n, {_NULLS} FROM ({RETAIL_TYPED_SQL})),
a AS (SELECT COUNT(*) AS n, {_NULLS} FROM ({RETAIL_CLEAN_LOAD_SQL})),
nb AS (UNPIVOT (SELECT {_COLS} FROM b) ON {_COLS} INTO NAME column_name VALUE nulls_before),
na AS (UNPIVOT (SELECT {_COLS} FROM a) ON {_COLS} INTO NAME column_name VALUE nulls_after)
SELECT nb.column_name, nb.nulls_before::BIGINT AS nulls_before, na.nulls_after::BIGINT AS nulls_after,
       (SELECT n FROM b)::BIGINT AS rows_before, (SELECT n FROM a)::BIGINT AS rows_after,
       ((SELECT n FROM b) - (SELECT n FROM a))::BIGINT AS rows_dropped,
       {_round('((SELECT n FROM b) - (SELECT n FROM a)) * 100.0 / (SELECT n FROM b)', 2)} AS pct_dropped
FROM nb JOIN na USING (column_name)
"""

RETAIL_TOP_CATEGORIES_SQL = f"""
SELECT category, SUM(quantity)::BIGINT AS units FROM ({RETAIL_CLEAN_LOAD_SQL})
GROUP BY category ORDER BY units DESC, category LIMIT 5
"""

RETAIL_AVG_TICKET_BY_PAYMENT_SQL = f"""
SELECT payment_method, {_round('AVG(total_spent)', 2)} AS avg_total FROM ({RETAIL_CLEAN_LOAD_SQL})
GROUP BY payment_method
"""

RETAIL_AVG_TICKET_BY_LOCATION_SQL = f"""
SELECT location, {_round('AVG(total_spent)', 2)} AS avg_total FROM ({RETAIL_CLEAN_LOAD_SQL})
GROUP BY location
"""

RETAIL_SALES_BY_WEEKDAY_SQL = f"""
SELECT day_of_week, AVG(total_spent) AS avg_total FROM ({RETAIL_CLEAN_LOAD_SQL}) GROUP BY 1
"""

RETAIL_SALES_BY_MONTH_SQL = f"""
SELECT month, AVG(total_spent) AS avg_total FROM ({RETAIL_CLEAN_LOAD_SQL}) GROUP BY 1
"""

RETAIL_CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, SUM(total_spent) AS lifetime_value FROM ({RETAIL_CLEAN_LOAD_SQL})
GROUP BY 1 ORDER BY lifetime_value DESC, customer_id LIMIT 10
"""
