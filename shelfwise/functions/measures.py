"""Derived flags and measures of the staging models and reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

def _hundred():
    return F.lit(Decimal("100"))


def is_low_stock(quantity: Column, threshold: Column) -> Column:
    """At or below the reorder threshold; false when either value is NULL."""
    return F.when(quantity <= threshold, True).otherwise(False)


def stock_buffer_pct(quantity: Column, threshold: Column) -> Column:
    """(quantity - threshold) * 100 / threshold, half up to 2 places; NULL for a 0 threshold."""
    q = quantity.cast(DecimalType(20, 0))
    t = F.nullif(threshold, F.lit(0)).cast(DecimalType(20, 0))
    return F.round((q - t) * _hundred() / t, 2).cast(DecimalType(17, 2))


def is_late_delivery(delay_days: Column) -> Column:
    """Delivered after the expected date; false when either date is missing."""
    return F.when(delay_days > 0, True).otherwise(False)


def delivery_status(delay_days: Column) -> Column:
    """early / on_time / slightly_late (1-2 days) / significantly_late (else, NULL included)."""
    return (F.when(delay_days < 0, "early")
            .when(delay_days == 0, "on_time")
            .when(delay_days.isin(1, 2), "slightly_late")
            .otherwise("significantly_late"))


def net_sale_amount(amount: Column, discount_pct: Column) -> Column:
    """amount * (1 - pct / 100), half up to 2 places; the percentage is applied as stored."""
    return F.round(amount * (F.lit(Decimal("1")) - discount_pct / _hundred()), 2).cast(DecimalType(16, 2))


def rate(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """numerator / denominator half up to ``places`` as decimal(10, places); NULL for 0."""
    # decimal(20,0) operands keep 18 exact fractional digits, so the final
    # half-up rounding never sees an already-rounded value.
    num = numerator.cast(DecimalType(20, 0))
    den = F.nullif(denominator, F.lit(0)).cast(DecimalType(20, 0))
    return F.round(num / den, places).cast(DecimalType(10, places))


def mean(total: Column, count: Column, places: int = 2, precision: int = 10,
         total_scale: int = 0) -> Column:
    """total / count half up to ``places``; NULL when count is 0 or total NULL."""
    num = total.cast(DecimalType(20, total_scale))
    den = F.nullif(count, F.lit(0)).cast(DecimalType(20, 0))
    return F.round(num / den, places).cast(DecimalType(precision, places))
