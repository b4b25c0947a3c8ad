"""Report jobs: business questions and operational reports over the models.

The models are planned lazily from the raw tables, so each report reads only
the columns and rows it needs; nothing is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.common import models, new_store, raw_tables
from shelfwise.plans import audits, reports as r, stock, supply


# dim_products has exactly the rows and product columns of stg_products (suppliers are
# unique per key); reports that need no supplier column read the staged products and
# skip the supplier join.
def _products(m):
    return m["stg_products"]


def product_stockouts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    m = models(spark, tables_dir)
    return r.product_stockouts(m["fact_inventory"], _products(m), k)


def warehouse_efficiency(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.warehouse_efficiency(m["dim_warehouses"], m["stg_shipments"], m["fact_inventory"])


def supplier_lateness(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.supplier_lateness(m["fact_shipments"], m["dim_suppliers"])


def regional_demand(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.regional_demand(m["fact_sales"], m["dim_stores"], _products(m))


def carrier_performance(spark, tables_dir):
    return r.carrier_performance(models(spark, tables_dir)["stg_shipments"])


def warehouse_store_lanes(spark, tables_dir):
    return r.warehouse_store_lanes(models(spark, tables_dir)["stg_shipments"])


def supplier_scorecard(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.supplier_scorecard(m["dim_suppliers"], m["dim_products"], m["fact_shipments"],
                                m["fact_inventory"])


def reorder_alerts(spark, tables_dir):
    return r.reorder_alerts(models(spark, tables_dir)["fact_inventory"])


def inventory_days_of_cover(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.inventory_days_of_cover(m["fact_inventory"], m["stg_shipments"])


def stockout_streaks(spark, tables_dir):
    return r.stockout_streaks(models(spark, tables_dir)["fact_inventory"])


def inventory_daily_change(spark, tables_dir):
    return r.inventory_daily_change(models(spark, tables_dir)["fact_inventory"])


def warehouse_stock_value(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.warehouse_stock_value(m["fact_inventory"], _products(m))


def daily_store_sales(spark, tables_dir):
    return r.daily_store_sales(models(spark, tables_dir)["stg_sales"])


def product_rolling_demand(spark, tables_dir):
    return r.product_rolling_demand(models(spark, tables_dir)["fact_sales"])


def abc_product_classes(spark, tables_dir):
    return r.abc_product_classes(models(spark, tables_dir)["fact_sales"])


def store_revenue_share(spark, tables_dir):
    return r.store_revenue_share(models(spark, tables_dir)["fact_sales"])


def weekday_sales_profile(spark, tables_dir):
    return r.weekday_sales_profile(models(spark, tables_dir)["stg_sales"])


def discount_revenue(spark, tables_dir):
    return r.discount_revenue(models(spark, tables_dir)["stg_sales"])


def catalog_price_drift(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.catalog_price_drift(m["fact_sales"], _products(m))


def store_cohort_sales(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.store_cohort_sales(m["fact_sales"], m["dim_stores"])


def top_products_per_category(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.top_products_per_category(m["fact_sales"], _products(m))


def shipped_vs_sold(spark, tables_dir):
    m = models(spark, tables_dir)
    return r.shipped_vs_sold(m["stg_shipments"], m["fact_sales"])


def delivery_status_by_week(spark, tables_dir):
    return r.delivery_status_by_week(models(spark, tables_dir)["stg_shipments"])


def overdue_shipments(spark, tables_dir, as_of: dt.date = dt.date(2026, 3, 20)):
    return r.overdue_shipments(models(spark, tables_dir)["stg_shipments"], as_of)


def delivery_delay_histogram(spark, tables_dir):
    return r.delivery_delay_histogram(models(spark, tables_dir)["stg_shipments"])


def product_price_history(spark, tables_dir):
    return r.product_price_history(raw_tables(spark, tables_dir)["products"])


def supplier_change_history(spark, tables_dir):
    return r.supplier_change_history(raw_tables(spark, tables_dir)["suppliers"])


def supplier_lead_time(spark, tables_dir):
    return supply.supplier_lead_time(models(spark, tables_dir)["fact_shipments"])


def late_deliveries_by_stock(spark, tables_dir):
    m = models(spark, tables_dir)
    return supply.late_deliveries_by_stock(m["stg_shipments"], m["fact_inventory"])


def stock_transfer_plan(spark, tables_dir):
    return supply.stock_transfer_plan(models(spark, tables_dir)["fact_inventory"])


def sale_amount_audit(spark, tables_dir):
    return audits.sale_amount_audit(models(spark, tables_dir)["stg_sales"])


def sales_restatement(spark, tables_dir):
    return audits.sales_restatement(raw_tables(spark, tables_dir)["sales"])


def standardise_text_values(spark, tables_dir):
    return audits.standardise_text_values(raw_tables(spark, tables_dir))


def supplier_consistency(spark: SparkSession, tables_dir: str, last_day: dt.date = dt.date(2026, 3, 18)) -> DataFrame:
    return supply.supplier_consistency(models(spark, tables_dir)["fact_shipments"], last_day)


def reorder_levels(spark: SparkSession, tables_dir: str, service_level: float = 0.95) -> DataFrame:
    m = models(spark, tables_dir)
    return supply.reorder_levels(m["fact_inventory"], m["fact_shipments"], m["dim_products"], service_level)


def sales_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with subtotals, stored as ``marts.sales_drilldown``."""
    m, store = models(spark, tables_dir), new_store(spark, "drilldown")
    spellings = audits.standardise_text_values(raw_tables(spark, tables_dir))

    def keep(sums: DataFrame) -> DataFrame:
        store.write(sums, "marts", "sales_by_store_product_day")
        return store.read("marts", "sales_by_store_product_day")

    store.write(r.sales_drilldown(m["fact_sales"], m["dim_stores"], _products(m), spellings, keep),
                "marts", "sales_drilldown")
    return store.read("marts", "sales_drilldown")


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return stock.stock_ledger(m["fact_inventory"], m["stg_shipments"], _products(m))


def stockout_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return stock.stockout_cost(m["fact_inventory"], m["stg_shipments"], _products(m))
