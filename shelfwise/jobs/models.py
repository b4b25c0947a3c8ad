"""One job per model: build it (and what it reads) as a stored table and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.common import build_stored
from shelfwise.plans.models import LAYER


def _stored(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    store = build_stored(spark, tables_dir, [model], label=model)
    return store.read(LAYER[model], model)


def stg_products(spark, tables_dir): return _stored(spark, tables_dir, "stg_products")
def stg_suppliers(spark, tables_dir): return _stored(spark, tables_dir, "stg_suppliers")
def stg_warehouses(spark, tables_dir): return _stored(spark, tables_dir, "stg_warehouses")
def stg_stores(spark, tables_dir): return _stored(spark, tables_dir, "stg_stores")
def stg_inventory(spark, tables_dir): return _stored(spark, tables_dir, "stg_inventory")
def stg_shipments(spark, tables_dir): return _stored(spark, tables_dir, "stg_shipments")
def stg_sales(spark, tables_dir): return _stored(spark, tables_dir, "stg_sales")
def dim_products(spark, tables_dir): return _stored(spark, tables_dir, "dim_products")
def dim_suppliers(spark, tables_dir): return _stored(spark, tables_dir, "dim_suppliers")
def dim_warehouses(spark, tables_dir): return _stored(spark, tables_dir, "dim_warehouses")
def dim_stores(spark, tables_dir): return _stored(spark, tables_dir, "dim_stores")
def fact_sales(spark, tables_dir): return _stored(spark, tables_dir, "fact_sales")
def fact_inventory(spark, tables_dir): return _stored(spark, tables_dir, "fact_inventory")
def fact_shipments(spark, tables_dir): return _stored(spark, tables_dir, "fact_shipments")
