"""Business questions and operational reports over the star schema.

Every report takes model DataFrames and returns a DataFrame. Large facts are
aggregated to the grain of the answer (or of the join key) before they are
joined to a dimension, so a join moves one row per key instead of every fact
row, and a hot key is collapsed by map-side partial aggregation first.
Rates are half-up rounded to four places and NULL for a zero denominator.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

from shelfwise.functions.measures import mean, rate
from shelfwise.functions.typing import money, utc_ntz
from shelfwise.operators.dedup import latest_order
from shelfwise.operators.ranking import global_rank
from shelfwise.schemas import PRODUCTS, SUPPLIERS

def _one():
    return F.lit(1)


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _count():
    return F.count(_one())


def _delivery_aggs():
    delay = F.col("delivery_delay_days")
    return [_count().alias("shipments"),
            F.count(delay).alias("delivered"),
            F.count_if(F.col("is_late_delivery")).alias("late"),
            F.sum(delay).alias("_delay_sum")]


def daily_kpis(fact_sales: DataFrame, fact_inventory: DataFrame, fact_shipments: DataFrame) -> DataFrame:
    """Key figures of every day with a sale, a stock snapshot, a dispatch or a delivery.

    Each fact is summed up by itself first, so no row counts more than once
    per date column.
    """
    def per_day(fact: DataFrame, date: str, *measures) -> DataFrame:
        return fact.where(F.col(date).isNotNull()).groupBy(F.col(date).alias("day")).agg(*measures)

    parts = [
        per_day(fact_sales, "sale_date", _count().alias("transactions"), F.sum("quantity_sold").alias("units"),
                F.sum("sale_amount").alias("revenue")),
        per_day(fact_inventory, "snapshot_date", _count().alias("snapshots"),
                F.count_if(F.col("quantity_available") <= 0).alias("stockouts")),
        per_day(fact_shipments, "shipment_date", _count().alias("dispatched")),
        per_day(fact_shipments, "actual_delivery_date", _count().alias("delivered"),
                F.count_if(F.col("is_late_delivery")).alias("late"))]
    days = reduce(lambda a, b: a.join(b, "day", "full"), parts)
    return days.select(
        "day", _zero_if_null("transactions").alias("transactions"), _zero_if_null("units").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(DecimalType(20, 2)).alias("revenue"),
        _zero_if_null("snapshots").alias("snapshots"), rate(F.col("stockouts"), F.col("snapshots")).alias("stockout_rate"),
        *(_zero_if_null(c).alias(c) for c in ("dispatched", "delivered", "late")))


# -- the four questions the warehouse exists to answer ---------------------------

def product_stockouts(fact_inventory: DataFrame, dim_products: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` products by stockout snapshots (quantity <= 0), ties by product id."""
    per_product = (fact_inventory.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(_count().alias("snapshots"),
                        F.count_if(F.col("quantity_available") <= 0).alias("stockouts"),
                        F.count_if(F.col("is_low_stock")).alias("low_stock")))
    # A top-k: each partition keeps its best k before the final merge.
    top = per_product.orderBy(F.desc("stockouts"), F.asc("product_id")).limit(k)
    names = dim_products.select("product_id", "product_name", "category")
    ranked = top.join(names, "product_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("stockouts"), F.asc("product_id"))))
    return ranked.select(F.col("rank").cast("int"), "product_id", "product_name", "category",
                         "snapshots", "stockouts", "low_stock",
                         rate(F.col("stockouts"), F.col("snapshots")).alias("stockout_rate"))


def warehouse_efficiency(dim_warehouses: DataFrame, fact_shipments: DataFrame,
                         fact_inventory: DataFrame) -> DataFrame:
    """Delivery lateness and stock health per warehouse; the facts are aggregated separately."""
    wh = dim_warehouses.select("warehouse_id").distinct()
    ship = fact_shipments.groupBy("warehouse_id").agg(*_delivery_aggs())
    inv = (fact_inventory.groupBy("warehouse_id")
           .agg(_count().alias("snapshots"),
                F.count_if(F.col("quantity_available") <= 0).alias("_stockouts"),
                F.count_if(F.col("is_low_stock")).alias("_low")))
    j = wh.join(ship, "warehouse_id", "left").join(inv, "warehouse_id", "left")
    z = _zero_if_null
    return j.select("warehouse_id", z("shipments").alias("shipments"),
                    z("delivered").alias("delivered"), z("late").alias("late"),
                    rate(z("late"), z("delivered")).alias("late_rate"),
                    mean(F.col("_delay_sum"), z("delivered")).alias("avg_delay_days"),
                    z("snapshots").alias("snapshots"),
                    rate(z("_stockouts"), z("snapshots")).alias("stockout_rate"),
                    rate(z("_low"), z("snapshots")).alias("low_stock_rate"))


def supplier_lateness(fact_shipments: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Delivery record per supplier of the shipped products; no supplier is one NULL group."""
    per = (fact_shipments.groupBy("supplier_id")
           .agg(*_delivery_aggs(), F.max("delivery_delay_days").alias("max_delay_days")))
    names = dim_suppliers.select("supplier_id", "supplier_name")
    return per.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "shipments", "delivered", "late",
        rate(F.col("late"), F.col("delivered")).alias("late_rate"),
        mean(F.col("_delay_sum"), F.col("delivered")).alias("avg_delay_days"),
        F.col("max_delay_days").cast("int"))


def regional_demand(fact_sales: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Transactions, units and revenue per region, product category and month."""
    month = F.trunc(F.col("sale_date"), "month")
    pre = (fact_sales.groupBy("store_id", "product_id", month.alias("month"))
           .agg(_count().alias("_n"), F.sum("quantity_sold").alias("_units"),
                F.sum("sale_amount").alias("_revenue")))
    j = (pre.join(dim_stores.select("store_id", "region"), "store_id", "left")
            .join(dim_products.select("product_id", "category"), "product_id", "left"))
    return (j.groupBy("region", "category", "month")
             .agg(F.sum("_n").cast("long").alias("transactions"),
                  F.sum("_units").cast("long").alias("units"),
                  F.sum("_revenue").cast(DecimalType(20, 2)).alias("revenue")))


# -- delivery -----------------------------------------------------------------

def sales_drilldown(fact_sales: DataFrame, dim_stores: DataFrame, dim_products: DataFrame, spellings: DataFrame,
                    keep: Callable[[DataFrame], DataFrame] = lambda sums: sums) -> DataFrame:
    """Sales at every level of place, product category and time, subtotals included.

    ``spellings`` gives the standard form of regions and categories. Where a
    value is NULL, the level columns tell whether it is missing or summed over.
    Sales are summed per store, product and day before levels are formed;
    ``keep`` may store these sums, which are read three times. Levels above the
    store are formed from sums over all stores, and each query counts only one
    kind of distinct value, so no sale is repeated for every level and count.
    """
    def standard(table: str, column: str) -> DataFrame:
        return (spellings.where((F.col("table_name") == table) & (F.col("column_name") == column))
                .select(F.col("value").alias(column), F.col("standard_value").alias("standard")))

    regions = (dim_stores.join(standard("raw_stores", "region"), "region", "left")
               .select(F.col("store_id").alias("store"), F.col("standard").alias("region")))
    categories = (dim_products.join(standard("raw_products", "category"), "category", "left")
                  .select(F.col("product_id").alias("product"), F.col("standard").alias("category")))
    sales = (fact_sales.groupBy("store_id", "product_id", "sale_date")
             .agg(_count().alias("n"), F.sum("quantity_sold").alias("units"), F.sum("sale_amount").alias("revenue")))
    sales = (sales.join(regions, F.col("store_id") == F.col("store"), "left").drop("store")
             .join(categories, F.col("product_id") == F.col("product"), "left").drop("product")
             .select("region", "store_id", "category", "product_id", "sale_date", "n", "units", "revenue"))
    sales = keep(sales)

    def level(name: str, *finer) -> Column:
        """The finest of the given (column, level name) pairs that a row is not summed over."""
        found = F.lit("all")
        for column, value in finer:
            found = F.when(F.grouping(column) == 0, value).otherwise(found)
        return found.alias(name)

    def levels(rows: DataFrame, places: list[tuple[str, ...]], *measures: Column) -> DataFrame:
        """``measures`` at each of these places, for all products and each category, over all time and each day."""
        finest = places[-1]
        sets = [[F.col(c) for c in (*place, *product, *time)] for place in places
                for product in ((), ("category",)) for time in ((), ("sale_date",))]
        place = F.lit("store").alias("place_level") if "store_id" in finest else level("place_level", ("region", "region"))
        return rows.groupingSets(sets, *finest, "category", "sale_date").agg(
            place, level("product_level", ("category", "category")), level("time_level", ("sale_date", "date")), *measures)

    sums = [F.sum(c).alias(c) for c in ("n", "units", "revenue")]
    products = F.count_distinct("product_id").alias("products")
    per_store = levels(sales, [("region", "store_id")], *sums, products).withColumn(
        "stores", F.col("store_id").isNotNull().cast("long"))
    above = [(), ("region",)]
    over_stores = levels(sales.groupBy("region", "category", "product_id", "sale_date").agg(*sums), above, *sums, products)
    stores = levels(sales.select("region", "store_id", "category", "sale_date").distinct(), above,
                    F.count_distinct("store_id").alias("stores"))
    key = ["place_level", "region", "product_level", "category", "time_level", "sale_date"]
    same = reduce(Column.__and__, (F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}")) for c in key))
    higher = (over_stores.alias("a").join(stores.alias("s"), same)
              .select("a.*", "s.stores", F.lit(None).cast(per_store.schema["store_id"].dataType).alias("store_id")))
    return per_store.unionByName(higher).select(
        "place_level", "region", "store_id", "product_level", "category", "time_level", "sale_date",
        F.col("n").alias("transactions"), _zero_if_null("units").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(DecimalType(20, 2)).alias("revenue"), "stores", "products")


def carrier_performance(stg_shipments: DataFrame) -> DataFrame:
    per = (stg_shipments.groupBy("carrier")
           .agg(*_delivery_aggs(),
                F.count_if(F.col("delivery_status") == "significantly_late").alias("significantly_late")))
    return per.select("carrier", "shipments", "delivered", "late",
                      rate(F.col("late"), F.col("delivered")).alias("late_rate"),
                      mean(F.col("_delay_sum"), F.col("delivered")).alias("avg_delay_days"),
                      "significantly_late")


def warehouse_store_lanes(fact_shipments: DataFrame) -> DataFrame:
    per = (fact_shipments.groupBy("warehouse_id", "store_id")
           .agg(*_delivery_aggs(), F.sum("quantity_shipped").alias("units")))
    return per.select("warehouse_id", "store_id", "shipments", F.col("units").cast("long"), "delivered",
                      rate(F.col("late"), F.col("delivered")).alias("late_rate"),
                      mean(F.col("_delay_sum"), F.col("delivered")).alias("avg_delay_days"))


def delivery_status_by_week(stg_shipments: DataFrame) -> DataFrame:
    week = F.trunc(F.col("shipment_date"), "week")  # the Monday on or before the date
    return (stg_shipments.groupBy(week.alias("week"), "delivery_status")
            .agg(_count().alias("shipments"), F.sum("quantity_shipped").cast("long").alias("units")))


def overdue_shipments(stg_shipments: DataFrame, as_of: dt.date = dt.date(2026, 3, 20)) -> DataFrame:
    """Undelivered shipments expected before ``as_of``, per warehouse."""
    open_late = stg_shipments.where(F.col("actual_delivery_date").isNull()
                                    & (F.col("expected_delivery_date") < F.lit(as_of)))
    per = (open_late.groupBy("warehouse_id")
           .agg(_count().alias("overdue"), F.sum("quantity_shipped").cast("long").alias("units"),
                F.min("expected_delivery_date").alias("oldest_expected")))
    return per.withColumn("max_days_overdue",
                          F.datediff(F.lit(as_of), F.col("oldest_expected")).cast("int"))


def delivery_delay_histogram(stg_shipments: DataFrame) -> DataFrame:
    per = (stg_shipments.where(F.col("delivery_delay_days").isNotNull())
           .groupBy("carrier", "delivery_delay_days").agg(_count().alias("shipments")))
    # One row per (carrier, delay): a bounded set per carrier.
    carrier_total = F.sum("shipments").over(Window.partitionBy("carrier"))
    return per.select("carrier", "delivery_delay_days", "shipments",
                      rate(F.col("shipments"), carrier_total).alias("share"))


def supplier_scorecard(dim_suppliers: DataFrame, dim_products: DataFrame, fact_shipments: DataFrame,
                       fact_inventory: DataFrame) -> DataFrame:
    """Catalog size, delivery lateness and stockout rate per supplier."""
    catalog = dim_products.groupBy("supplier_id").agg(_count().alias("_products"))
    ship = (fact_shipments.groupBy("supplier_id")
            .agg(F.count("delivery_delay_days").alias("_delivered"),
                 F.count_if(F.col("is_late_delivery")).alias("_late")))
    inv_per_product = (fact_inventory.groupBy("product_id")
                       .agg(_count().alias("_rows"),
                            F.count_if(F.col("quantity_available") <= 0).alias("_out")))
    inv = (inv_per_product.join(dim_products.select("product_id", "supplier_id"), "product_id")
           .groupBy("supplier_id").agg(F.sum("_rows").alias("_inv_rows"), F.sum("_out").alias("_inv_out")))
    s = dim_suppliers.select("supplier_id", "supplier_name", "country")
    j = s.join(catalog, "supplier_id", "left").join(ship, "supplier_id", "left").join(inv, "supplier_id", "left")
    z = _zero_if_null
    return j.select("supplier_id", "supplier_name", "country", z("_products").alias("products"),
                    rate(z("_late"), z("_delivered")).alias("late_rate"),
                    rate(z("_inv_out"), z("_inv_rows")).alias("stockout_rate"))


# -- inventory ----------------------------------------------------------------

def latest_snapshot_per_pair(fact_inventory: DataFrame) -> DataFrame:
    """Each (warehouse, product)'s row with the latest date, then latest load, lower quantity, higher threshold."""
    w = Window.partitionBy("warehouse_id", "product_id").orderBy(
        F.col("snapshot_date").desc_nulls_last(), F.col("loaded_at").desc_nulls_last(),
        F.col("quantity_available").asc_nulls_last(), F.col("reorder_threshold").desc_nulls_last())
    return (fact_inventory.where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r"))


def reorder_alerts(fact_inventory: DataFrame) -> DataFrame:
    latest = latest_snapshot_per_pair(fact_inventory).where(F.col("is_low_stock"))
    return latest.select("warehouse_id", "product_id", "snapshot_date", "quantity_available",
                         "reorder_threshold",
                         (F.col("reorder_threshold") - F.col("quantity_available")).cast("int")
                         .alias("shortfall"))


def inventory_days_of_cover(fact_inventory: DataFrame, fact_shipments: DataFrame,
                            start: dt.date = dt.date(2026, 3, 10), days: int = 7) -> DataFrame:
    """Days of stock left at the average daily shipping rate of the given week."""
    end = start + dt.timedelta(days=days - 1)
    shipped = (fact_shipments.where(F.col("shipment_date").between(F.lit(start), F.lit(end)))
               .groupBy("warehouse_id", "product_id").agg(F.sum("quantity_shipped").alias("_units")))
    latest = latest_snapshot_per_pair(fact_inventory)
    j = latest.join(shipped, ["warehouse_id", "product_id"], "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast(DecimalType(20, 0))
    daily = units / F.lit(days)
    cover = F.col("quantity_available").cast(DecimalType(20, 0)) * F.lit(days) / F.nullif(units, F.lit(0))
    return j.select("warehouse_id", "product_id", "snapshot_date", "quantity_available",
                    F.round(daily, 4).cast(DecimalType(20, 4)).alias("daily_units"),
                    F.round(cover, 2).cast(DecimalType(20, 2)).alias("days_of_cover"))


def stockout_streaks(fact_inventory: DataFrame) -> DataFrame:
    """Longest run of consecutive out-of-stock calendar days per warehouse and product."""
    keys = ["warehouse_id", "product_id"]
    days = (fact_inventory.where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull()
                                 & F.col("snapshot_date").isNotNull())
            .groupBy(*keys, "snapshot_date")
            .agg(F.bool_or(F.col("quantity_available") <= 0).alias("_out"))
            .where(F.col("_out")))
    # Consecutive days share (date - position); one group per streak.
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("snapshot_date"))
    streaks = (days.withColumn("_grp", F.date_sub(F.col("snapshot_date"), pos))
               .groupBy(*keys, "_grp")
               .agg(_count().alias("_len"), F.min("snapshot_date").alias("_start")))
    best = Window.partitionBy(*keys).orderBy(F.desc("_len"), F.asc("_start"))
    total = F.sum("_len").over(Window.partitionBy(*keys))
    return (streaks.withColumn("out_of_stock_days", total.cast("int"))
            .withColumn("_r", F.row_number().over(best)).where("_r = 1")
            .select(*keys, F.col("_len").cast("int").alias("longest_streak_days"),
                    F.col("_start").alias("streak_start"), "out_of_stock_days"))


def inventory_daily_change(fact_inventory: DataFrame) -> DataFrame:
    keys = ["warehouse_id", "product_id"]
    rows = fact_inventory.where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull()
                                & F.col("snapshot_date").isNotNull())
    pick = Window.partitionBy(*keys, "snapshot_date").orderBy(
        F.col("loaded_at").desc_nulls_last(), F.col("quantity_available").asc_nulls_last())
    one = rows.withColumn("_r", F.row_number().over(pick)).where("_r = 1")
    w = Window.partitionBy(*keys).orderBy("snapshot_date")
    return one.select(*keys, "snapshot_date", "quantity_available",
                      F.lag("snapshot_date").over(w).alias("previous_date"),
                      (F.col("quantity_available") - F.lag("quantity_available").over(w))
                      .cast("int").alias("change"))


def warehouse_stock_value(fact_inventory: DataFrame, dim_products: DataFrame) -> DataFrame:
    prices = dim_products.where(F.col("product_id").isNotNull()).select("product_id", "unit_price")
    j = fact_inventory.join(prices, "product_id", "left")
    value = F.col("quantity_available").cast(DecimalType(12, 0)) * F.col("unit_price")
    return (j.groupBy("warehouse_id", "snapshot_date")
            .agg(_count().alias("snapshots"), F.count(value).alias("valued"),
                 F.coalesce(F.sum(value), F.lit(0)).cast(DecimalType(22, 2)).alias("stock_value")))


# -- sales ----------------------------------------------------------------------

def daily_store_sales(stg_sales: DataFrame) -> DataFrame:
    return (stg_sales.groupBy("store_id", "sale_date")
            .agg(_count().alias("transactions"), F.sum("quantity_sold").cast("long").alias("units"),
                 F.sum("sale_amount").cast(DecimalType(20, 2)).alias("revenue"),
                 F.sum("net_sale_amount").cast(DecimalType(26, 2)).alias("net_revenue")))


def product_rolling_demand(fact_sales: DataFrame) -> DataFrame:
    daily = (fact_sales.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy("product_id", "sale_date")
             .agg(F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("long").alias("units")))
    # One row per product and day: the window holds at most one row per calendar day.
    day_no = F.unix_date(F.col("sale_date"))
    w = Window.partitionBy("product_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("product_id", "sale_date", "units",
                        F.sum("units").over(w).cast("long").alias("units_7d"))


def abc_product_classes(fact_sales: DataFrame) -> DataFrame:
    revenue = (fact_sales.where(F.col("product_id").isNotNull()).groupBy("product_id")
               .agg(F.sum(F.coalesce(F.col("sale_amount"), F.lit(0))).cast(DecimalType(20, 2))
                    .alias("revenue")))
    ranked = global_rank(revenue, [F.desc("revenue"), F.asc("product_id")], value="revenue")
    share = F.col("running").cast(DecimalType(38, 2)) / F.nullif(F.col("total"), F.lit(0))
    return ranked.select("product_id", "revenue", F.col("rank").cast("int"),
                         F.round(share, 6).cast(DecimalType(10, 6)).alias("cumulative_share"),
                         # Compared without dividing, which would round the share.
                         F.when(F.col("running") * 100 <= F.col("total") * 80, "A")
                          .when(F.col("running") * 100 <= F.col("total") * 95, "B")
                          .otherwise("C").alias("abc_class"))


def store_revenue_share(fact_sales: DataFrame) -> DataFrame:
    per = (fact_sales.groupBy("store_id")
           .agg(_count().alias("transactions"),
                F.sum(F.coalesce(F.col("sale_amount"), F.lit(0))).cast(DecimalType(20, 2)).alias("revenue")))
    ranked = global_rank(per, [F.desc("revenue"), F.col("store_id").asc_nulls_last()], value="revenue")
    share = F.col("revenue") / F.nullif(F.col("total"), F.lit(0))
    return ranked.select("store_id", "transactions", "revenue",
                         F.round(share, 6).cast(DecimalType(10, 6)).alias("share"), F.col("rank").cast("int"))


def weekday_sales_profile(stg_sales: DataFrame) -> DataFrame:
    per = (stg_sales.groupBy("sale_day_of_week")
           .agg(_count().alias("transactions"), F.sum("quantity_sold").cast("long").alias("units"),
                F.sum("sale_amount").cast(DecimalType(20, 2)).alias("revenue")))
    return per.withColumn("avg_ticket", mean(F.col("revenue"), F.col("transactions"), places=2,
                                             precision=20, total_scale=2))


def discount_revenue(stg_sales: DataFrame) -> DataFrame:
    both = F.col("sale_amount").isNotNull() & F.col("net_sale_amount").isNotNull()
    return (stg_sales.groupBy("discount_pct")
            .agg(_count().alias("transactions"),
                 F.sum("sale_amount").cast(DecimalType(20, 2)).alias("revenue"),
                 F.sum("net_sale_amount").cast(DecimalType(26, 2)).alias("net_revenue"),
                 F.sum(F.when(both, F.col("sale_amount") - F.col("net_sale_amount")))
                  .cast(DecimalType(26, 2)).alias("net_gap")))


def catalog_price_drift(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Products sold at a unit price different from their catalog price."""
    by_price = (fact_sales.where(F.col("product_id").isNotNull())
                .groupBy("product_id", "unit_price").agg(_count().alias("_n")))
    catalog = dim_products.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("unit_price").alias("catalog_price"))
    j = by_price.join(catalog, "product_id")
    drift = F.col("unit_price").isNotNull() & F.col("catalog_price").isNotNull() \
        & (F.col("unit_price") != F.col("catalog_price"))
    per = (j.groupBy("product_id", "catalog_price")
           .agg(F.sum("_n").cast("long").alias("sold_rows"),
                F.coalesce(F.sum(F.when(drift, F.col("_n"))), F.lit(0)).cast("long").alias("drift_rows"),
                F.min("unit_price").alias("min_sold_price"), F.max("unit_price").alias("max_sold_price")))
    return per.where(F.col("drift_rows") > 0)


def store_cohort_sales(fact_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    month = F.trunc(F.col("sale_date"), "month")
    pre = (fact_sales.groupBy("store_id", month.alias("month"))
           .agg(_count().alias("_n"), F.sum("sale_amount").alias("_revenue")))
    stores = dim_stores.select("store_id", F.year("store_open_date").alias("open_year"))
    j = pre.join(stores, "store_id", "left")
    return (j.groupBy("open_year", "month")
            .agg(F.count("store_id").alias("stores"), F.sum("_n").cast("long").alias("transactions"),
                 F.sum("_revenue").cast(DecimalType(20, 2)).alias("revenue")))


def top_products_per_category(fact_sales: DataFrame, dim_products: DataFrame, k: int = 5) -> DataFrame:
    units = (fact_sales.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.sum("quantity_sold").cast("long").alias("units")))
    j = units.join(dim_products.select("product_id", "category"), "product_id", "left")
    w = Window.partitionBy("category").orderBy(F.col("units").desc_nulls_last(), F.asc("product_id"))
    return (j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
             .select("category", F.col("rank").cast("int"), "product_id", "units"))


def shipped_vs_sold(fact_shipments: DataFrame, fact_sales: DataFrame,
                    start: dt.date = dt.date(2026, 3, 10), end: dt.date = dt.date(2026, 3, 16)) -> DataFrame:
    keys = ["store_id", "product_id"]
    present = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    shipped = (fact_shipments.where(present & F.col("shipment_date").between(F.lit(start), F.lit(end)))
               .groupBy(*keys).agg(F.sum("quantity_shipped").alias("_s")))
    sold = (fact_sales.where(present & F.col("sale_date").between(F.lit(start), F.lit(end)))
            .groupBy(*keys).agg(F.sum("quantity_sold").alias("_q")))
    j = shipped.join(sold, keys, "full")
    s = F.coalesce(F.col("_s"), F.lit(0)).cast("long")
    q = F.coalesce(F.col("_q"), F.lit(0)).cast("long")
    return j.select(*keys, s.alias("units_shipped"), q.alias("units_sold"), (s - q).alias("gap"))


# -- histories of the master data ---------------------------------------------------

def _versions_per_load(raw: DataFrame, key: str, tie_break, typed) -> DataFrame:
    """The version of each key chosen within each load stamp, with its typed attributes."""
    w = Window.partitionBy(key, "ingested_at").orderBy(*latest_order("ingested_at", tie_break))
    return (raw.where(F.col(key).isNotNull()).withColumn("_r", F.row_number().over(w)).where("_r = 1")
               .select(key, "ingested_at", *typed))


def _periods(versions: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy("ingested_at")
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.lag("ingested_at").over(w).isNull()
    marked = versions.withColumn("_new", F.when(first | changed, 1).otherwise(0))
    marked = marked.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = (marked.groupBy(key, "_period")
               .agg(F.min("ingested_at").alias("_from"),
                    *[F.first(a).alias(a) for a in attrs]))
    # ``first`` is safe here: attributes are equal within a period.
    nxt = F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))
    return periods.select(key, utc_ntz(F.col("_from")).alias("valid_from"), *attrs,
                          utc_ntz(nxt).alias("valid_to"), nxt.isNull().alias("is_current"))


def product_price_history(raw_products: DataFrame) -> DataFrame:
    v = _versions_per_load(raw_products, "product_id", PRODUCTS.tie_break,
                           [money(F.col("unit_price")).alias("unit_price")])
    return _periods(v, "product_id", ["unit_price"]).select(
        "product_id", "valid_from", "unit_price", "valid_to", "is_current")


def supplier_change_history(raw_suppliers: DataFrame) -> DataFrame:
    v = _versions_per_load(raw_suppliers, "supplier_id", SUPPLIERS.tie_break,
                           ["supplier_name", "country"])
    return _periods(v, "supplier_id", ["supplier_name", "country"]).select(
        "supplier_id", "valid_from", "supplier_name", "country", "valid_to", "is_current")
