"""Daily product CSV drops: load, upsert, transform, and the two daily reports.

One ordered job replaces three independently scheduled ones: the load
upserts the ``products`` table, the transform upserts ``products_transformed``
(default category and price tier), and the reports read the loaded table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.labels import price_tier
from kiln.functions.parsing import nullify_blank, read_number, reads_as_integer, try_cast
from kiln.operators.analytics import category_report
from kiln.operators.events import utc_instant
from kiln.operators.quality import price_quality_report
from kiln.operators.relational import pick_per_key
from kiln.operators.tables import upsert
from kiln.session import run_dir
from kiln.sources import read_table, write_csv_by, write_report, write_snapshot
from kiln.sources.store import LastingTables, run_days
from kiln.sources.writers import report_name

PRODUCT_COLUMNS = ["id", "name", "price", "category"]
# Label the quality report prints for a product without a category.
NO_CATEGORY_LABEL = "Без категории"
DEFAULT_CATEGORY = "Unknown"
STORED = ["_file", "_row"]


def parse_drops(drops: DataFrame) -> DataFrame:
    """Typed drop rows with a ``reject_reason`` (NULL for accepted rows).

    Empty text is NULL; id must read as an integer, price (when present) as a
    number; name is required. Text is otherwise kept as written.
    """
    blank = {c: nullify_blank(c) for c in PRODUCT_COLUMNS}
    df = drops.withColumns(blank)
    id_ok = reads_as_integer("id") & try_cast(F.trim("id"), "int").isNotNull()
    price_ok = F.col("price").isNull() | read_number(F.trim("price"), "decimal(10,2)").isNotNull()
    reason = (F.when(F.col("id").isNull(), "id_null")
              .when(~id_ok, "id_not_integer")
              .when(F.col("name").isNull(), "name_null")
              .when(~price_ok, "price_not_number"))
    return df.select(
        try_cast(F.trim("id"), "int").alias("id"), "name",
        read_number(F.trim("price"), "decimal(10,2)").alias("price"), "category", "load_date",
        *[c for c in STORED if c in df.columns],
        reason.alias("reject_reason"),
        F.col("id").alias("raw_id"), F.col("price").alias("raw_price"))


def load_products(drops: DataFrame, stored: DataFrame | None, load_time: Column
                  ) -> tuple[DataFrame, DataFrame]:
    """Next ``products`` table and the rejected rows.

    Per id the accepted row of the latest drop wins (within a drop, the row
    stored last); its NULLs overwrite. ``created_at`` is kept from the
    stored row, else it is this load's time.
    """
    parsed = parse_drops(drops)
    accepted = parsed.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "raw_id", "raw_price")
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        F.col("raw_id").alias("id"), "name", F.col("raw_price").alias("price"), "category",
        "load_date", "reject_reason")
    order = ["load_date", *[c for c in STORED if c in accepted.columns]]
    table = upsert(stored, accepted.select("id", "name", "price", "category", *order), ["id"],
                   order, preserve={"created_at": load_time})
    return table.select(*PRODUCT_COLUMNS, "created_at"), rejected


def transform_products(products: DataFrame) -> DataFrame:
    """Default category and price tier (NULL price falls into the top tier)."""
    return products.select(
        "id", "name", "price",
        F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)).alias("category"),
        price_tier("price").alias("price_category"), "created_at")


def product_pipeline(drops: DataFrame, out_dir: str, as_of: datetime,
                     stored_products: DataFrame | None = None) -> DataFrame:
    """Load, then transform, in that order.

    Upserts the products table from the drops (``created_at`` survives from
    ``stored_products``), writes it and the rejects, then derives the
    transformed table from the written products table, so it always holds
    every product. Returns the transformed table as written.
    """
    spark = drops.sparkSession
    products, rejected = load_products(drops, stored_products, utc_instant(as_of))
    write_snapshot(rejected, f"{out_dir}/rejected")
    stored = spark.read.parquet(write_snapshot(products, f"{out_dir}/products"))
    path = write_snapshot(transform_products(stored), f"{out_dir}/products_transformed")
    return spark.read.parquet(path)


def _drops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_csv", storage_order=True)


def loaded_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``products`` table as one load of all drops leaves it, written once for all its readers."""
    products = load_products(_drops(spark, base_dir), None, utc_instant(datetime.now(timezone.utc)))[0]
    return spark.read.parquet(write_snapshot(products, f"{run_dir(spark, 'loaded_products')}/products"))


def product_feed_load(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Load all drops, then transform; writes rejects and both tables, returns the transformed one."""
    as_of = as_of or datetime.now(timezone.utc)
    return product_pipeline(_drops(spark, base_dir), run_dir(spark, "product_feed_load"), as_of)


def write_category_report(report: DataFrame, path: str, as_of: datetime) -> None:
    """Products and mean price of each category as text, with the overall figures."""
    line = F.format_string("%s: %d products, average price %s", "category", "products",
                           F.coalesce(F.col("avg_price").cast("string"), F.lit("n/a")))
    footer = [F.format_string("Total products: %d", F.max("total_products")),
              F.format_string("Weighted average price: %s", F.max("weighted_avg_price").cast("string"))]
    write_report(report, line, f"{path}/{report_name('products_report', as_of)}",
                 "Products report", as_of, order_by=["category"], footer=footer)


def write_quality_report(problems: DataFrame, path: str, as_of: datetime) -> None:
    """Products whose price is missing or not positive as text."""
    line = F.format_string("id %d, %s, price %s, category %s", "id", "name",
                           F.coalesce(F.col("price").cast("string"), F.lit("NULL")),
                           F.coalesce("category", F.lit(NO_CATEGORY_LABEL)))
    write_report(problems, line, f"{path}/{report_name('products_quality_report', as_of)}",
                 "Price quality report", as_of, order_by=["id"],
                 empty_message="No price problems found.")


def product_category_report(spark: SparkSession, base_dir: str, as_of: datetime | None = None
                            ) -> DataFrame:
    """Per category count and mean price with the overall figures; writes a text report.

    Products without a category are in the row ``Unknown``.
    """
    report = category_report(transform_products(loaded_products(spark, base_dir)), "category", "price")
    write_category_report(report, run_dir(spark, "product_category_report"), as_of or datetime.now(timezone.utc))
    return report


def product_price_quality_report(spark: SparkSession, base_dir: str,
                                 as_of: datetime | None = None) -> DataFrame:
    """Products with a missing or non-positive price; writes a text report."""
    bad = price_quality_report(loaded_products(spark, base_dir).select(*PRODUCT_COLUMNS), "price")
    write_quality_report(bad, run_dir(spark, "product_price_quality_report"), as_of or datetime.now(timezone.utc))
    return bad


RUN_LOG = ("load_date date, rows_read bigint, rejected bigint, inserted bigint, updated bigint, total_products bigint, "
           "problem_products bigint, weighted_avg_price decimal(14,2)")


def run_product_loads(store: LastingTables, drops: DataFrame) -> None:
    """Load every drop later than the last one loaded into the lasting tables, each day as a run of its own.

    ``store`` has ``products``, ``products_transformed``, ``rejected`` and
    ``run_log``, which change together; each run's category and quality reports
    are CSV files by date. However many days are waiting, they are loaded in one
    pass over versions of products (one for each id and day), with the results
    of one run after the other. Repeating the latest run changes nothing.
    """
    last = store.facts.get("last_day")
    pending = drops.filter(F.col("load_date") > F.lit(last).cast("date")) if last else drops.filter("load_date is not null")
    parsed = parse_drops(pending)
    reads = parsed.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_read"), F.count("reject_reason").alias("rejected"))
    days = run_days(reads, "load_date")
    if not days:
        return
    fields = ["id", "name", "price", "category"]
    midnight = F.timestamp_seconds(F.unix_date("load_date").cast("bigint") * 86_400)
    versions = pick_per_key(parsed.filter("reject_reason is null").select(*fields, "load_date", *STORED), ["id", "load_date"],
                            STORED, last=True).select(*fields, "load_date", midnight.alias("created_at"))
    before = store.read("products")
    if before is not None:
        versions = versions.union(before.select(*fields, F.lit(None).cast("date"), "created_at"))
    one_id = Window.partitionBy("id")
    group, problem = F.coalesce("category", F.lit(DEFAULT_CATEGORY)), F.col("price").isNull() | (F.col("price") <= 0)
    state = F.struct(group.alias("category"), F.lit(1).alias("n"), F.coalesce("price", F.lit(0)).alias("total"),
                     F.col("price").isNotNull().cast("int").alias("priced"), problem.cast("int").alias("problems"))
    versions = versions.withColumn("state", state).withColumns({
        "old": F.lag("state").over(one_id.orderBy("load_date")), "until": F.lead("load_date").over(one_id.orderBy("load_date")),
        "created_at": F.min("created_at").over(one_id)})
    versions = store.spark.read.schema(versions.schema).parquet(write_snapshot(versions, store.new_files("versions")))

    # A version adds its figures to its category and takes the old version's away.
    sums = ["n", "total", "priced", "problems"]
    taken = F.struct("old.category", *[(-F.col(f"old.{name}")).alias(name) for name in sums])
    moves = versions.select("load_date", F.explode(F.array("state", F.when(F.col("old").isNotNull(), taken))).alias("m")).filter("m is not null")
    changed = moves.select("load_date", "m.*").groupBy("load_date", "category").agg(*[F.sum(name).alias(name) for name in sums])
    in_order = Window.partitionBy("category").orderBy("load_date")
    now = {f"{name}_now": F.sum(name).over(in_order) for name in ("n", "total", "priced")}
    weight = F.coalesce(F.try_divide(F.col("n_now") * F.col("total_now"), "priced_now"), F.lit(0)).cast("decimal(38,10)")
    categories = changed.withColumns(now | {"until": F.lead("load_date").over(in_order)}).withColumn("weight_now", weight).withColumn(
        "weight", F.col("weight_now") - F.lag("weight_now", 1).over(in_order))
    categories = categories.withColumn("weight", F.coalesce("weight", "weight_now"))
    # One row for each day from here on; days without an accepted row keep the figures of the day before.
    in_order = Window.orderBy("load_date")
    daily = categories.groupBy("load_date").agg(*[F.sum(name).alias(name) for name in ("weight", "n", "problems")])
    loaded = versions.filter("load_date is not null").groupBy("load_date").agg(
        F.count_if(F.col("old").isNull()).alias("inserted"), F.count_if(F.col("old").isNotNull()).alias("updated"))
    zero = F.lit(0).cast("bigint")
    log = (reads.join(loaded, "load_date", "left").join(daily, "load_date", "full")
           .withColumns({name: F.coalesce(F.sum(name).over(in_order), F.lit(0)) for name in ("weight", "n", "problems")})
           .filter("rows_read is not null").select(
            "load_date", "rows_read", "rejected", F.coalesce("inserted", zero).alias("inserted"), F.coalesce("updated", zero).alias("updated"),
            F.col("n").cast("bigint").alias("total_products"), F.col("problems").cast("bigint").alias("problem_products"),
            F.coalesce(F.round(F.try_divide("weight", "n"), 2), F.lit(0)).cast("decimal(14,2)").alias("weighted_avg_price")))

    def on_each_day(rows: DataFrame) -> DataFrame:
        """Each row once for every run that found it in the table."""
        holds = F.filter(F.array(*map(F.lit, days)), lambda d: F.coalesce(d >= F.col("load_date"), F.lit(True)) & F.coalesce(d < F.col("until"), F.lit(True)))
        return rows.withColumn("load_date", F.explode(holds))

    write_csv_by(on_each_day(categories).filter("n_now > 0").select(
        "load_date", "category", F.col("n_now").alias("products"), F.round(F.try_divide("total_now", "priced_now"), 2).alias("avg_price")),
        store.new_files("category_reports"), ["load_date"])
    write_csv_by(on_each_day(versions.filter(problem)).select("load_date", *fields), store.new_files("quality_reports"), ["load_date"])
    products = versions.filter("until is null").select(*fields, "created_at")
    tables = {"products": products, "products_transformed": transform_products(products)}
    added = {"run_log": log, "rejected": parsed.filter("reject_reason is not null").select(
        F.col("raw_id").alias("id"), "name", F.col("raw_price").alias("price"), "category", "load_date", "reject_reason")}
    files = {name: write_snapshot(rows, store.new_files(name)) for name, rows in (tables | added).items()}
    store.commit(days[-1].isoformat(), {n: files[n] for n in tables}, {n: files[n] for n in added}, {"last_day": days[-1].isoformat()})


def product_daily_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all drops, day by day, into one lasting products table; returns the log of the runs."""
    store = LastingTables(spark, run_dir(spark, "product_daily_runs"))
    run_product_loads(store, _drops(spark, base_dir))
    log = store.read("run_log")
    return spark.createDataFrame([], RUN_LOG) if log is None else log


# Reference SQL over ``product_csv_stored``: the drops with each row's position
# in its file as ``_row`` (one file). Load-time columns are left out.
_LOADED_STORED = """
WITH b AS (
  SELECT NULLIF(id, '') AS id, NULLIF(name, '') AS name, NULLIF(price, '') AS price,
         NULLIF(category, '') AS category, load_date, _row FROM product_csv_stored
), ok AS (
  SELECT TRY_CAST(trim(id) AS INTEGER) AS id, name, TRY_CAST(trim(price) AS DECIMAL(10, 2)) AS price,
         category, load_date, _row
  FROM b
  WHERE id IS NOT NULL AND regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*')
    AND TRY_CAST(trim(id) AS INTEGER) IS NOT NULL AND name IS NOT NULL
    AND (price IS NULL OR TRY_CAST(price AS DOUBLE) IS NOT NULL)
)
SELECT id, name, price, category FROM ok
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, _row DESC) = 1
"""

PRODUCT_FEED_LOAD_STORED_SQL = f"""
SELECT id, name, price, COALESCE(category, 'Unknown') AS category,
       CASE WHEN price < 1000 THEN 'Budget' WHEN price BETWEEN 1000 AND 5000 THEN 'Medium'
            ELSE 'Premium' END AS price_category
FROM ({_LOADED_STORED})
"""

PRODUCT_CATEGORY_REPORT_STORED_SQL = f"""
WITH p AS (SELECT COALESCE(category, 'Unknown') AS category, price FROM ({_LOADED_STORED})),
c AS (SELECT category, COUNT(*) AS products, AVG(price::DOUBLE) AS a FROM p GROUP BY category)
SELECT category, products::BIGINT AS products, ROUND(a::DECIMAL(38, 10), 2)::DECIMAL(14, 2) AS avg_price,
       (SELECT SUM(products) FROM c)::BIGINT AS total_products,
       ROUND(((SELECT SUM(products * a) FROM c) / (SELECT SUM(products) FROM c))::DECIMAL(38, 10), 2)
         ::DECIMAL(14, 2) AS weighted_avg_price,
       ROUND((SELECT AVG(price::DOUBLE) FROM p)::DECIMAL(38, 10), 2)::DECIMAL(14, 2) AS plain_avg_price
FROM c
"""

PRODUCT_PRICE_QUALITY_REPORT_STORED_SQL = f"""
WITH p AS ({_LOADED_STORED}), bad AS (SELECT * FROM p WHERE price IS NULL OR price <= 0)
SELECT id, name, price, category, (SELECT COUNT(*) FROM bad)::BIGINT AS problem_count FROM bad
"""
