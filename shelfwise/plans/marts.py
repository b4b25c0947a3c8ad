"""Dimensions and facts of the star schema.

Dimensions are overwritten by key (no history). Facts keep the staging grain;
``fact_shipments`` reaches a supplier only through the shipped product.
Joins are plain equi-joins: Spark broadcasts a side only when its measured
size is below ``spark.sql.autoBroadcastJoinThreshold`` (also re-checked at
run time by adaptive execution) and otherwise sort-merges, splitting skewed
keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def dim_products(stg_products: DataFrame, stg_suppliers: DataFrame) -> DataFrame:
    """Product with its supplier's id, name and country, all from the supplier side."""
    p, s = stg_products.alias("p"), stg_suppliers.alias("s")
    return (p.join(s, F.col("p.supplier_id") == F.col("s.supplier_id"), "left")
             .select(F.col("p.product_id"), F.col("p.product_name"), F.col("p.category"),
                     F.col("p.brand"), F.col("p.unit_price"),
                     F.col("s.supplier_id").alias("supplier_id"),
                     F.col("s.supplier_name").alias("supplier_name"),
                     F.col("s.country").alias("supplier_country"),
                     F.col("p.ingested_at")))


def dim_suppliers(stg_suppliers: DataFrame) -> DataFrame:
    return stg_suppliers.select("supplier_id", "supplier_name", "category", "country", "ingested_at")


def dim_warehouses(stg_warehouses: DataFrame) -> DataFrame:
    return stg_warehouses.select("warehouse_id", "city", "state", "ingested_at")


def dim_stores(stg_stores: DataFrame) -> DataFrame:
    return stg_stores.select("store_id", "store_name", "city", "state", "region",
                             "store_open_date", "ingested_at")


def fact_sales(stg_sales: DataFrame) -> DataFrame:
    return stg_sales.select("transaction_id", "sale_date", "transaction_timestamp", "store_id",
                            "product_id", "quantity_sold", "unit_price", "discount_pct",
                            "sale_amount", F.col("ingested_at").alias("loaded_at"))


def fact_inventory(stg_inventory: DataFrame) -> DataFrame:
    return stg_inventory.select("snapshot_date", "warehouse_id", "product_id",
                                "quantity_available", "reorder_threshold", "is_low_stock",
                                F.col("ingested_at").alias("loaded_at"))


def fact_shipments(stg_shipments: DataFrame, dim_products: DataFrame) -> DataFrame:
    s = stg_shipments.alias("s")
    p = dim_products.select("product_id", "supplier_id").alias("p")
    return (s.join(p, F.col("s.product_id") == F.col("p.product_id"), "left")
             .select(F.col("s.shipment_id"), F.col("s.shipment_date"), F.col("s.warehouse_id"),
                     F.col("s.store_id"), F.col("s.product_id"), F.col("p.supplier_id"),
                     F.col("s.quantity_shipped"), F.col("s.carrier"),
                     F.col("s.expected_delivery_date"), F.col("s.actual_delivery_date"),
                     F.col("s.delivery_delay_days"), F.col("s.is_late_delivery"),
                     F.col("s.ingested_at").alias("loaded_at")))


# Sort keys the facts are clustered on when stored.
FACT_CLUSTER_KEYS = {
    "fact_sales": ("sale_date", "store_id", "product_id"),
    "fact_inventory": ("snapshot_date", "warehouse_id", "product_id"),
    "fact_shipments": ("shipment_date", "warehouse_id", "store_id"),
}
