"""Product drops and reports, and retail cleaning, on hand-made rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from kiln.operators.analytics import category_report
from kiln.operators.events import utc_instant
from kiln.operators.quality import price_quality_report
from kiln.plans.products import load_products, transform_products
from kiln.plans.retail import clean_sales, parse_sales

# made-up product drop rows for the test: a negative price, a bare quote in a
# name, a missing category and a missing price
PRODUCTS = [
    ("1", "Laptop", "45000", "Electronics"), ("2", "Refund", "-1200", "Kitchen"),
    ("3", "Phone", "18000", "Electronics"), ("4", 'Mug "', "5600", "Kitchen"),
    ("5", "Pen", "300", ""), ("6", "Pot", "3200", "Kitchen"), ("7", "Pan", "2500", "Kitchen"),
    ("8", "Desk", "", "Furniture"), ("9", "Chair", "4500", "Furniture"),
    ("10", "Sofa", "7500", "Living"),
]


def product_drops(spark):
    rows = [(i, n, p, c, date(2025, 8, 22), "f", k) for k, (i, n, p, c) in enumerate(PRODUCTS)]
    rows.append(("x1", "bad id", "1", "Kitchen", date(2025, 8, 22), "f", 99))
    rows.append(("11", "bad price", "n/a", "Kitchen", date(2025, 8, 22), "f", 100))
    return spark.createDataFrame(rows, "id string, name string, price string, category string, "
                                       "load_date date, _file string, _row bigint")


def test_product_report_reproduces_saved_figures(spark):
    products, rejected = load_products(product_drops(spark), None, utc_instant(datetime(2025, 8, 22)))
    assert sorted(r.reject_reason for r in rejected.collect()) == ["id_not_integer", "price_not_number"]
    report = category_report(products, "category", "price").collect()
    assert {r.total_products for r in report} == {10}
    assert {r.weighted_avg_price for r in report} == {Decimal("8990.00")}
    assert {r.plain_avg_price for r in report} == {Decimal("9488.89")}
    assert sorted(r.products for r in report) == [1, 1, 2, 2, 4]
    bad = price_quality_report(products, "price").collect()
    assert sorted(r.id for r in bad) == [2, 8] and {r.problem_count for r in bad} == {2}
    tiers = transform_products(products).groupBy("price_category").count().collect()
    assert {r.price_category: r["count"] for r in tiers} == {"Budget": 2, "Medium": 3, "Premium": 5}
    assert transform_products(products).filter(F.col("id") == 5).first().category == "Unknown"


def test_product_reload_changes_nothing(spark):
    first, _ = load_products(product_drops(spark), None, utc_instant(datetime(2025, 8, 22)))
    again, _ = load_products(product_drops(spark), first, utc_instant(datetime(2025, 8, 23)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def sales(spark, rows):
    cols = ["Transaction ID", "Customer ID", "Category", "Item", "Price Per Unit", "Quantity",
            "Total Spent", "Payment Method", "Location", "Transaction Date", "Discount Applied"]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def test_retail_cleaning_order_and_ambiguity(spark):
    # made-up sales rows for the test
    rows = [
        ("T1", "C1", "Food", "Item_1", "2.0", "3", "6.0", "Cash", "Online", "2024-01-07", "yes"),
        ("T2", "C1", "Food", "Item_2", "2.0", "1", "2.0", "Cash", "Online", "2024-01-08", "no"),
        ("T3", "C2", "Food", None, "2.0", "2", "4.0", " NaN ", None, "2024-01-09", "1"),
        ("T4", "C2", "Food", "Item_3", "5.0", " 7.0 ", "null", "Card", "Online", "n/a", "maybe"),
        ("T5", "C3", "Food", None, None, "2", "10.0", "Card", "Online", "2024-01-10", "t"),
        ("T6", "C3", "Food", "Item_3", None, "4", "20.0", "Card", "Online", "2024-01-11", "f"),
        ("T7", "C4", "Food", "Item_3", "5.0", None, "15.0", "Card", "Online", "2024-01-12", ""),
        ("T8", "C4", "Food", "Item_4", "0", None, "15.0", "Card", "Online", "2024-01-13", "N"),
    ]
    typed = parse_sales(sales(spark, rows))
    cleaned = {r.transaction_id: r for r in clean_sales(typed).collect()}
    # (Food, 2.0) maps to two items, so T3's item stays missing and the row is dropped
    assert "T3" not in cleaned
    # T4: quantity 7.0 reads as 7; total from the catalogue price of Item_3
    assert cleaned["T4"].quantity == 7 and cleaned["T4"].total_spent == 35.0
    assert cleaned["T4"].transaction_date is None and cleaned["T4"].discount_applied is None
    # T5: item is imputed before price, so a row missing both is dropped
    assert "T5" not in cleaned
    assert cleaned["T6"].price_per_unit == 5.0
    assert cleaned["T7"].quantity == 3
    assert "T8" not in cleaned
    assert cleaned["T1"].day_of_week == 1 and cleaned["T1"].month == 1
    assert typed.count() == len(rows)
    # a second item pass after the price pass recovers T5: price 10 / 2 = 5.0 -> Item_3
    second = {r.transaction_id: r for r in clean_sales(typed, second_pass=True).collect()}
    assert second["T5"].item == "Item_3" and second["T5"].price_per_unit == 5.0
    assert set(cleaned) <= set(second)
