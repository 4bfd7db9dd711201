"""The product catalogue: raw scraped rows, quality profiles and the clean load.

``raw_products`` holds scraped product rows as text. The clean catalogue
has typed columns, a recoded category, cleaned URLs and passes the clean
table's constraints; it is keyed by ``sku``. Stored web responses in
``crawl_store`` feed the same load through HTML extraction.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.parsing import (clean_url, parse_discount, parse_price, parse_review_count,
                                    try_cast)
from kiln.operators import extract as ex
from kiln.operators import quality as qa
from kiln.operators.cleaning import recode_by_keyword
from kiln.operators.events import utc_instant
from kiln.operators.relational import pick_per_key
from kiln.operators.tables import insert_if_absent, upsert
from kiln.session import run_dir
from kiln.sources import read_table, write_csv_by, write_snapshot

RAW_COLUMNS = ["sku", "category", "subcategory", "name", "price", "old_price", "discount",
               "rating", "reviews", "product_url", "parsed_date"]
CLEAN_COLUMNS = ["sku", "category", "subcategory", "name", "price", "old_price", "discount",
                 "rating", "reviews", "parsed_date", "product_url"]
# The six categories the crawl collects, exactly as the site names them.
CRAWLED_CATEGORIES = ("Кольца", "Серьги", "Цепи", "Браслеты", "Подвески", "Часы")
# Name keywords that put a product in the rings category ("ring", "signet ring").
RECODE_RULES = {"Кольца": ("кольцо", "печатка")}
STORED = ["_file", "_row"]


def catalog_rules() -> dict[str, Column]:
    """The clean table's constraints, each TRUE when a row breaks it."""
    c = F.col
    return {
        "sku_null": c("sku").isNull(),
        "name_null": c("name").isNull(),
        "reviews_null": c("reviews").isNull(),
        "url_null": c("product_url").isNull(),
        "date_null": c("parsed_date").isNull(),
        "price_negative": c("price") < 0,
        "old_price_negative": c("old_price") < 0,
        "discount_range": (c("discount") < 0) | (c("discount") > 100),
        "rating_range": (c("rating") < 0) | (c("rating") > 5),
    }


def parse_raw(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed catalogue rows: recoded category, cleaned URL, digits-only prices,
    absolute discount, review count, integer rating and sku.

    Storage-order columns and the ``carry`` columns pass through unchanged.
    """
    recoded = recode_by_keyword(raw, "name", "category", RECODE_RULES)
    extra = [c for c in (*carry, *STORED) if c in raw.columns]
    return recoded.select(
        try_cast("sku", "bigint").alias("sku"), "category", "subcategory", "name",
        parse_price("price").alias("price"), parse_price("old_price").alias("old_price"),
        parse_discount("discount").alias("discount"), try_cast("rating", "int").alias("rating"),
        parse_review_count("reviews").alias("reviews"), "parsed_date",
        clean_url("product_url").alias("product_url"), *extra)


def checked(raw: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Parsed rows that pass every constraint, and those that fail (with rule names)."""
    return qa.split_valid(qa.check_constraints(parse_raw(raw, carry), catalog_rules()))


def load_time(as_of: datetime | None = None) -> Column:
    """The load time stamped on written rows (now, unless given)."""
    return utc_instant(as_of or datetime.now(timezone.utc))


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_products", storage_order=True)


def _raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_products").select(*RAW_COLUMNS)


def clean_catalog(raw: DataFrame, stored: DataFrame | None, order: list[str | Column],
                  as_of: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The next clean table (upsert by sku, last row in ``order`` wins) and the rejects."""
    valid, rejected = checked(raw)
    table = upsert(stored, valid.select(*CLEAN_COLUMNS, *[c for c in STORED if c in valid.columns]),
                   ["sku"], order, preserve=None)
    table = table.select(*CLEAN_COLUMNS).withColumn("upload_at", load_time(as_of))
    return table, rejected


def catalog_pipeline(raw: DataFrame, out_dir: str, as_of: datetime | None = None,
                     stored: DataFrame | None = None) -> DataFrame:
    """Raw rows to the clean table: recode, clean URL, parse, check, upsert by
    sku into ``stored``; writes the rejects and the next clean table and
    returns it as written."""
    order = ["parsed_date", *[c for c in STORED if c in raw.columns]]
    table, rejected = clean_catalog(raw, stored, order, as_of)
    write_snapshot(rejected.drop(*[c for c in STORED if c in rejected.columns]), f"{out_dir}/rejected")
    return raw.sparkSession.read.parquet(write_snapshot(table, f"{out_dir}/products"))


def catalog_clean_load(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Raw scraped rows to the clean catalogue: writes rejects and the upserted table."""
    return catalog_pipeline(_raw(spark, base_dir), run_dir(spark, "catalog_clean_load"), as_of)


def catalog_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed rows that break a constraint, with the sorted names of the rules broken."""
    rejected = checked(_raw_rows(spark, base_dir))[1]
    return rejected.select("sku", "name", "parsed_date", "failed_rules")


def catalog_insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load accepted rows keeping the first row per sku; stored rows never change."""
    valid = checked(_raw(spark, base_dir))[0]
    new_rows = insert_if_absent(None, valid, ["sku"], ["parsed_date", *STORED])
    path = write_snapshot(new_rows.select(*CLEAN_COLUMNS),
                          f"{run_dir(spark, 'catalog_insert_if_absent')}/products", mode="append")
    return spark.read.parquet(path)


def append_new_products(spark: SparkSession, table_path: str, raw: DataFrame) -> int:
    """Append to the stored table only the skus it does not hold yet; returns how many."""
    stored = spark.read.parquet(table_path)
    valid = checked(raw)[0]
    new_rows = insert_if_absent(stored, valid, ["sku"],
                                ["parsed_date", *[c for c in STORED if c in valid.columns]])
    new_rows = new_rows.select(*CLEAN_COLUMNS)
    staged = f"{table_path}_staged_{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    write_snapshot(new_rows, staged)
    added = spark.read.parquet(staged)
    count = added.count()
    if count:
        added.write.mode("append").parquet(table_path)
    return count


def catalog_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per category in the clean catalogue."""
    table, _ = clean_catalog(_raw(spark, base_dir), None, ["parsed_date", *STORED])
    return table.groupBy("category").agg(F.count(F.lit(1)).alias("products"))


def price_changes(raw: DataFrame) -> DataFrame:
    """Every change of a product's price from one scrape date to the next in the data.

    Rows that break a constraint or have no price are left out; of several rows
    of a product and date the one stored last counts, so a product has at most
    one row a day when its dates are put in order.
    """
    priced = checked(raw)[0].filter("price IS NOT NULL").select("sku", "parsed_date", "price", *STORED)
    daily = pick_per_key(priced, ["sku", "parsed_date"], STORED, last=True)
    dates = Window.partitionBy("sku").orderBy("parsed_date")
    change = F.col("price") - F.col("previous_price")
    return (daily.select("sku", "parsed_date", "price", F.lag("parsed_date").over(dates).alias("previous_date"),
                         F.lag("price").over(dates).alias("previous_price"))
            .filter("price <> previous_price")
            .withColumns({"price_change": change,
                          "change_pct": F.try_divide(F.lit(100.0) * change, F.col("previous_price"))}))


def catalog_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price changes of all scraped products."""
    return price_changes(_raw(spark, base_dir))


def catalog_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs in every column of the raw rows."""
    return qa.null_profile(_raw_rows(spark, base_dir))


def catalog_rows_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows missing a category, subcategory, name or price."""
    return qa.rows_with_nulls(_raw_rows(spark, base_dir),
                              ["category", "subcategory", "name", "price"])


def catalog_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows against distinct skus."""
    return qa.key_profile(_raw_rows(spark, base_dir), ["sku"])


def catalog_domain_violations(spark: SparkSession, base_dir: str,
                              allowed: tuple[str, ...] = CRAWLED_CATEGORIES) -> DataFrame:
    """Raw rows whose category is missing or not a crawled category."""
    return qa.domain_violations(_raw_rows(spark, base_dir), "category", allowed)


def catalog_cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose rating is missing or not an integer."""
    return qa.cast_failures(_raw_rows(spark, base_dir), "rating", "int")


def price_suffix_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct last characters of raw price texts."""
    return qa.suffix_profile(_raw_rows(spark, base_dir), ["price", "old_price"])


def catalog_negative_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose price or old price text is negative."""
    return qa.negative_values(_raw_rows(spark, base_dir), ["price", "old_price"])


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_store", storage_order=True)


def product_page_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product fields from stored product pages."""
    return ex.extract_products(_responses(spark, base_dir)).drop(*STORED)


def product_links_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product links on stored category pages."""
    return ex.extract_product_links(read_table(spark, base_dir, "crawl_store"))


def listing_articles_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles from stored listing responses, each category cut at its stop page."""
    return ex.extract_listing_articles(_responses(spark, base_dir))


def crawl_retry_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products that the crawl knows of but has no usable page for: what to fetch next."""
    return ex.crawl_retries(_responses(spark, base_dir))


def category_product_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product behind every listed article, from stored listing and product pages.

    An article's latest fetched product page counts (then the one stored last).
    An article listed several times gives as many rows. Writes one CSV folder
    per run and listing category, and sets aside the articles without a page.
    """
    responses = _responses(spark, base_dir)
    fields = ["category", "subcategory", "name", "price", "old_price", "discount", "rating", "reviews",
              "parsed_date", F.col("url").alias("product_url")]
    pages = ex.extract_products(responses).groupBy("sku").agg(
        F.max_by(F.struct(*fields), F.struct("fetched_at", *STORED)).alias("_product"))
    listed = ex.extract_listing_articles(responses).withColumnsRenamed({"category": "listing_category"})
    out = run_dir(spark, "category_product_scrape")
    matched = spark.read.parquet(write_snapshot(
        listed.join(pages, F.col("article") == F.col("sku"), "left"), f"{out}/listed"))
    write_snapshot(matched.filter("sku IS NULL").select("run", "listing_category", "page", "article"), f"{out}/without_page")
    products = matched.filter("sku IS NOT NULL").select("run", "listing_category", "page", "sku", "_product.*")
    write_csv_by(products.withColumns({"_run": F.col("run"), "_category": F.col("listing_category")}),
                 f"{out}/products_csv", ["_run", "_category"])
    return products


def page_catalog_load(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Stored product pages to the clean catalogue, end to end.

    Extracted rows are the raw rows (product URL = page URL, sku = article):
    they are written as one CSV folder per category and date, parsed and
    checked; rejects are written; the clean table is upserted by sku, the
    latest parsed date winning (then the latest fetch, then storage order).
    """
    pages = ex.extract_products(_responses(spark, base_dir))
    raw = pages.withColumn("product_url", F.col("url"))
    out = run_dir(spark, "page_catalog_load")
    staged = write_snapshot(raw.select(*RAW_COLUMNS, "fetched_at", *STORED), f"{out}/raw_rows")
    raw = spark.read.parquet(staged)
    write_csv_by(raw.select(*RAW_COLUMNS).withColumn("_category", F.coalesce("category", F.lit("none")))
                 .withColumn("_date", F.col("parsed_date").cast("string")),
                 f"{out}/raw_csv", ["_category", "_date"])
    valid, rejected = checked(raw, carry=("fetched_at",))
    write_snapshot(rejected.drop(*STORED, "fetched_at"), f"{out}/rejected")
    table = upsert(None, valid, ["sku"], ["parsed_date", "fetched_at", *STORED])
    table = table.select(*CLEAN_COLUMNS).withColumn("upload_at", load_time(as_of))
    path = write_snapshot(table, f"{out}/products")
    return spark.read.parquet(path)


_RAW = ", ".join(RAW_COLUMNS)
# Unicode white space for DuckDB, whose \s is ASCII only.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CATALOG_NULL_PROFILE_SQL = "UNPIVOT (SELECT " + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c in RAW_COLUMNS
) + f" FROM raw_products) ON {_RAW} INTO NAME column_name VALUE null_count"

CATALOG_ROWS_WITH_NULLS_SQL = f"""
SELECT {_RAW} FROM raw_products
WHERE category IS NULL OR subcategory IS NULL OR name IS NULL OR price IS NULL
"""

CATALOG_KEY_PROFILE_SQL = """
SELECT COUNT(*)::BIGINT AS row_count, COUNT(DISTINCT COALESCE(sku, chr(0) || 'null'))::BIGINT AS distinct_keys,
       (COUNT(*) - COUNT(DISTINCT COALESCE(sku, chr(0) || 'null')))::BIGINT AS repeated_keys
FROM raw_products
"""

CATALOG_DOMAIN_VIOLATIONS_SQL = f"""
SELECT {_RAW} FROM raw_products
WHERE category IS NULL OR category NOT IN ({", ".join(f"'{c}'" for c in CRAWLED_CATEGORIES)})
"""

CATALOG_CAST_FAILURES_SQL = f"""
SELECT {_RAW} FROM raw_products
WHERE rating IS NULL OR NOT regexp_full_match(rating, '\\s*[+-]?[0-9]+\\s*')
"""

PRICE_SUFFIX_PROFILE_SQL = """
SELECT right(v, 1) AS last_char, COUNT(*)::BIGINT AS value_count
FROM (SELECT price AS v FROM raw_products UNION ALL SELECT old_price FROM raw_products)
WHERE v IS NOT NULL AND v <> '' GROUP BY 1
"""

CATALOG_NEGATIVE_PRICES_SQL = f"""
SELECT {_RAW} FROM raw_products
WHERE COALESCE(regexp_matches(regexp_replace(price, '{_WS}+', '', 'g'), '^[-−][0-9]'), FALSE)
   OR COALESCE(regexp_matches(regexp_replace(old_price, '{_WS}+', '', 'g'), '^[-−][0-9]'), FALSE)
"""

_PARSED = """
SELECT TRY_CAST(sku AS BIGINT) AS sku, name, parsed_date, product_url,
  TRY_CAST(NULLIF(regexp_replace(price, '[^0-9]', '', 'g'), '') AS INTEGER) AS price,
  TRY_CAST(NULLIF(regexp_replace(old_price, '[^0-9]', '', 'g'), '') AS INTEGER) AS old_price,
  abs(TRY_CAST(replace(replace(discount, '−', '-'), '%', '') AS INTEGER)) AS discount,
  TRY_CAST(rating AS INTEGER) AS rating,
  TRY_CAST(replace(reviews, 'Без', '0') AS INTEGER) AS reviews
FROM raw_products
"""

CATALOG_CONSTRAINT_CHECK_SQL = f"""
SELECT sku, name, parsed_date, failed_rules FROM (
  SELECT sku, name, parsed_date, list_sort(list_filter([
    CASE WHEN sku IS NULL THEN 'sku_null' END,
    CASE WHEN name IS NULL THEN 'name_null' END,
    CASE WHEN reviews IS NULL THEN 'reviews_null' END,
    CASE WHEN product_url IS NULL THEN 'url_null' END,
    CASE WHEN parsed_date IS NULL THEN 'date_null' END,
    CASE WHEN price < 0 THEN 'price_negative' END,
    CASE WHEN old_price < 0 THEN 'old_price_negative' END,
    CASE WHEN discount < 0 OR discount > 100 THEN 'discount_range' END,
    CASE WHEN rating < 0 OR rating > 5 THEN 'rating_range' END], lambda r: r IS NOT NULL)) AS failed_rules
  FROM ({_PARSED}))
WHERE len(failed_rules) > 0
"""


# Reference SQL for the loads whose winner depends on storage order. They read
# ``raw_products_stored``: the raw table with each row's position in its file
# as ``_row`` (one file). Load-time columns are left out.
_PARSED_STORED = """
SELECT TRY_CAST(sku AS BIGINT) AS sku,
  CASE WHEN contains(lower(name), 'кольцо') OR contains(lower(name), 'печатка') THEN 'Кольца'
       ELSE category END AS category,
  subcategory, name,
  TRY_CAST(NULLIF(regexp_replace(price, '[^0-9]', '', 'g'), '') AS INTEGER) AS price,
  TRY_CAST(NULLIF(regexp_replace(old_price, '[^0-9]', '', 'g'), '') AS INTEGER) AS old_price,
  abs(TRY_CAST(replace(replace(discount, '−', '-'), '%', '') AS INTEGER)) AS discount,
  TRY_CAST(rating AS INTEGER) AS rating,
  TRY_CAST(replace(reviews, 'Без', '0') AS INTEGER) AS reviews,
  parsed_date, regexp_replace(product_url, '%7C$', '') AS product_url, _row
FROM raw_products_stored
"""

_ACCEPTED_STORED = f"""
SELECT * FROM ({_PARSED_STORED})
WHERE sku IS NOT NULL AND name IS NOT NULL AND reviews IS NOT NULL AND product_url IS NOT NULL
  AND parsed_date IS NOT NULL AND NOT COALESCE(price < 0, FALSE) AND NOT COALESCE(old_price < 0, FALSE)
  AND NOT COALESCE(discount < 0 OR discount > 100, FALSE) AND NOT COALESCE(rating < 0 OR rating > 5, FALSE)
"""

_CLEAN = ", ".join(CLEAN_COLUMNS)

CATALOG_CLEAN_LOAD_STORED_SQL = f"""
SELECT {_CLEAN} FROM ({_ACCEPTED_STORED})
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY parsed_date DESC, _row DESC) = 1
"""

CATALOG_INSERT_IF_ABSENT_STORED_SQL = f"""
SELECT {_CLEAN} FROM ({_ACCEPTED_STORED})
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY parsed_date ASC, _row ASC) = 1
"""

CATALOG_CATEGORY_COUNTS_STORED_SQL = f"""
SELECT category, COUNT(*)::BIGINT AS products FROM ({CATALOG_CLEAN_LOAD_STORED_SQL}) GROUP BY category
"""
