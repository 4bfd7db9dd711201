"""Bucketing of numbers into labelled classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tiers of the product table: below 1000, 1000 to 5000 inclusive, above.
PRICE_TIERS = ("Budget", "Medium", "Premium")

# Profit bands: above 5000 (high), above 1000 up to 5000 (medium), above 0 up
# to 1000 (low), below 0 (loss), and everything else, 0 and NULL (zero).
PROFIT_BANDS = ("Высокоприбыльный", "Среднеприбыльный", "Низкоприбыльный",
                "Убыточный", "Нулевая прибыль")


def price_tier(c: Column | str, null_label: str | None = None) -> Column:
    """Budget below 1000, Medium from 1000 to 5000 inclusive, otherwise Premium.

    A NULL price falls into the last branch (Premium) unless ``null_label``
    names its own label.
    """
    price = F.col(c) if isinstance(c, str) else c
    budget, medium, premium = PRICE_TIERS
    expr = F.when(price < 1000, budget).when(price.between(1000, 5000), medium)
    if null_label is not None:
        expr = expr.when(price.isNull(), null_label)
    return expr.otherwise(premium)


def profit_band(c: Column | str, labels: tuple[str, ...] = PROFIT_BANDS,
                null_label: str | None = None) -> Column:
    """Band of a profit figure; 0 and NULL land in the last (zero) band."""
    profit = F.col(c) if isinstance(c, str) else c
    high, medium, low, loss, zero = labels
    # Each band by the figure it lies above, best first.
    band = F.when(profit.isNull(), null_label or zero)
    for above, label in ((5000, high), (1000, medium), (0, low)):
        band = band.when(profit > above, label)
    return band.when(profit == 0, zero).otherwise(loss)
