"""The seven staging models: latest version per key, typed and enriched.

Each function takes the raw rows of one entity (declared raw schema, possibly
already cut to a delta by the load cursor) and returns the staging rows.
Deduplication runs on the raw, untyped values; typing comes after it, in one
``select`` so that derived columns read the uncast inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.functions.measures import (
    delivery_status, is_late_delivery, is_low_stock, net_sale_amount, stock_buffer_pct)
from shelfwise.functions.typing import day_first_date, iso_date, money, percent, utc_ntz
from shelfwise.operators.dedup import latest_per_key
from shelfwise.schemas import INVENTORY, PRODUCTS, SALES, SHIPMENTS, STORES, SUPPLIERS, Entity


def _latest(raw: DataFrame, entity: Entity) -> DataFrame:
    return latest_per_key(raw, entity.key, entity.tie_break)


def stg_products(raw: DataFrame) -> DataFrame:
    p = _latest(raw, PRODUCTS)
    return p.select("product_id", "product_name", "category", "brand", "supplier_id",
                    money(F.col("unit_price")).alias("unit_price"),
                    utc_ntz(F.col("ingested_at")).alias("ingested_at"))


def stg_suppliers(raw: DataFrame) -> DataFrame:
    s = _latest(raw, SUPPLIERS)
    return s.select("supplier_id", "supplier_name", "category", "country",
                    utc_ntz(F.col("ingested_at")).alias("ingested_at"))


def stg_warehouses(raw: DataFrame) -> DataFrame:
    """Every warehouse row projected; repeats are kept and reported by the checks."""
    return raw.select("warehouse_id", "city", "state",
                      utc_ntz(F.col("ingested_at")).alias("ingested_at"))


def stg_stores(raw: DataFrame) -> DataFrame:
    s = _latest(raw, STORES)
    return s.select("store_id", "store_name", "city", "state", "region",
                    day_first_date(F.col("store_open_date"), "store_open_date")
                    .alias("store_open_date"),
                    utc_ntz(F.col("ingested_at")).alias("ingested_at"))


def stg_inventory(raw: DataFrame) -> DataFrame:
    """Deduplicated on the date text as received; typed keys may then repeat."""
    i = _latest(raw, INVENTORY)
    q, t = F.col("quantity_available"), F.col("reorder_threshold")
    return i.select("warehouse_id", "product_id",
                    q.cast("int").alias("quantity_available"),
                    t.cast("int").alias("reorder_threshold"),
                    iso_date(F.col("snapshot_date"), "snapshot_date").alias("snapshot_date"),
                    is_low_stock(q, t).alias("is_low_stock"),
                    stock_buffer_pct(q, t).alias("stock_buffer_pct"),
                    utc_ntz(F.col("ingested_at")).alias("ingested_at"))


def stg_shipments(raw: DataFrame) -> DataFrame:
    s = _latest(raw, SHIPMENTS)
    expected = iso_date(F.col("expected_delivery_date"), "expected_delivery_date")
    actual = iso_date(F.col("actual_delivery_date"), "actual_delivery_date")
    typed = s.select("shipment_id", "warehouse_id", "store_id", "product_id",
                     F.col("quantity_shipped").cast("int").alias("quantity_shipped"),
                     iso_date(F.col("shipment_date"), "shipment_date").alias("shipment_date"),
                     expected.alias("expected_delivery_date"),
                     actual.alias("actual_delivery_date"),
                     "carrier", "ingested_at")
    delay = F.datediff(F.col("actual_delivery_date"), F.col("expected_delivery_date"))
    return typed.select(
        "shipment_id", "warehouse_id", "store_id", "product_id", "quantity_shipped",
        "shipment_date", "expected_delivery_date", "actual_delivery_date", "carrier",
        delay.alias("delivery_delay_days"),
        is_late_delivery(delay).alias("is_late_delivery"),
        delivery_status(delay).alias("delivery_status"),
        utc_ntz(F.col("ingested_at")).alias("ingested_at"))


def stg_sales(raw: DataFrame) -> DataFrame:
    s = _latest(raw, SALES)
    ts = F.col("transaction_timestamp").cast("timestamp_ntz")
    amount = money(F.col("sale_amount"))
    pct = percent(F.col("discount_pct"))
    return s.select(
        "transaction_id", "store_id", "product_id",
        F.col("quantity_sold").cast("int").alias("quantity_sold"),
        money(F.col("unit_price")).alias("unit_price"),
        pct.alias("discount_pct"),
        amount.alias("sale_amount"),
        ts.alias("transaction_timestamp"),
        F.to_date(ts).alias("sale_date"),
        F.year(ts).alias("sale_year"),
        F.month(ts).alias("sale_month"),
        (F.dayofweek(ts) - 1).alias("sale_day_of_week"),
        net_sale_amount(amount, pct).alias("net_sale_amount"),
        utc_ntz(F.col("ingested_at")).alias("ingested_at"))


STAGING_MODELS = {
    "stg_products": ("products", stg_products),
    "stg_suppliers": ("suppliers", stg_suppliers),
    "stg_warehouses": ("warehouses", stg_warehouses),
    "stg_stores": ("stores", stg_stores),
    "stg_inventory": ("inventory", stg_inventory),
    "stg_shipments": ("shipments", stg_shipments),
    "stg_sales": ("sales", stg_sales),
}
