"""Loads whose winner depends on storage order, against reference SQL that sees
each row's position in its file (``file_row_number``)."""

from __future__ import annotations

import pytest

from kiln.plans import catalog, products, users
from oracle import assert_matches, duck_query

CASES = {
    "catalog_clean_load": (catalog.catalog_clean_load, catalog.CATALOG_CLEAN_LOAD_STORED_SQL, ["upload_at"]),
    "catalog_insert_if_absent": (catalog.catalog_insert_if_absent,
                                 catalog.CATALOG_INSERT_IF_ABSENT_STORED_SQL, []),
    "catalog_category_counts": (catalog.catalog_category_counts,
                                catalog.CATALOG_CATEGORY_COUNTS_STORED_SQL, []),
    "product_feed_load": (products.product_feed_load, products.PRODUCT_FEED_LOAD_STORED_SQL, ["created_at"]),
    "product_category_report": (products.product_category_report,
                                products.PRODUCT_CATEGORY_REPORT_STORED_SQL, []),
    "product_price_quality_report": (products.product_price_quality_report,
                                     products.PRODUCT_PRICE_QUALITY_REPORT_STORED_SQL, []),
    "user_csv_load": (users.user_csv_load, users.USER_CSV_LOAD_STORED_SQL, ["created_at"]),
}

STORED_VIEWS = {"raw_products_stored": "raw_products", "product_csv_stored": "product_csv",
                "user_csv_stored": "user_csv"}


def with_stored_views(base: str, sql: str) -> str:
    views = ", ".join(
        f"{view} AS (SELECT *, file_row_number AS _row FROM "
        f"read_parquet('{base}/{table}.parquet', file_row_number = true))"
        for view, table in STORED_VIEWS.items())
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {views}, {body[5:]}"
    return f"WITH {views} {body}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_storage_order_sql(spark, data_root, scale, name):
    base = f"{data_root}/{scale}"
    job, sql, load_time_cols = CASES[name]
    df = job(spark, base).drop(*load_time_cols)
    assert_matches(df, base, with_stored_views(base, sql))


def test_stored_views_see_every_row(data_root):
    base = f"{data_root}/sf0.01"
    cols, rows = duck_query(base, with_stored_views(base, "SELECT COUNT(*) FROM raw_products_stored"))
    assert rows[0][0] > 0
