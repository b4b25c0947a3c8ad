"""Accounts of stock: where every unit went, and what empty shelves cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

PLACE = ["warehouse_id", "product_id"]


def stock_days(fact_inventory: DataFrame, fact_shipments: DataFrame) -> DataFrame:
    """Stock at the end of each day (NULL without a snapshot) and units shipped on it, per warehouse and product.

    Of several snapshots of one day the latest loaded counts, then the lower quantity.
    """
    newest = F.max(F.struct("loaded_at", (-F.col("quantity_available").cast("long")).alias("minus_quantity")))
    snapshots = (fact_inventory.dropna(subset=[*PLACE, "snapshot_date", "quantity_available"])
                 .groupBy(*PLACE, F.col("snapshot_date").alias("day")).agg(newest.alias("newest"))
                 .select(*PLACE, "day", (-F.col("newest.minus_quantity")).alias("stock")))
    shipped = (fact_shipments.dropna(subset=[*PLACE, "shipment_date"])
               .groupBy(*PLACE, F.col("shipment_date").alias("day"))
               .agg(F.sum(F.col("quantity_shipped").cast("long")).alias("shipped")))
    return (snapshots.unionByName(shipped, allowMissingColumns=True).groupBy(*PLACE, "day")
            .agg(F.max("stock").alias("stock"), F.coalesce(F.sum("shipped"), F.lit(0)).alias("shipped")))


def _prices(products: DataFrame) -> DataFrame:
    return products.select("product_id", "unit_price")


def stock_ledger(fact_inventory: DataFrame, fact_shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Opening and closing stock of every warehouse and product, and the units that explain the difference.

    Between two snapshots, stock that grew beyond what shipments leave must
    have been received; stock that shipments don't account for is missing.
    """
    days = Window.partitionBy(*PLACE).orderBy("day")
    counted = (stock_days(fact_inventory, fact_shipments).withColumn("so_far", F.sum("shipped").over(days))
               .where("stock IS NOT NULL")
               .withColumn("left", F.col("so_far") - F.lag("so_far").over(days))
               .withColumn("gained", F.col("stock") - F.lag("stock").over(days) + F.col("left")))
    total = lambda units: F.coalesce(F.sum(units), F.lit(0))
    return (counted.groupBy(*PLACE)
            .agg(F.min_by("stock", "day").alias("opening"), F.max_by("stock", "day").alias("closing"),
                 total(F.col("left")).alias("shipped"), total(F.greatest("gained", F.lit(0))).alias("received"),
                 total(F.greatest(-F.col("gained"), F.lit(0))).alias("missing"))
            .join(_prices(products), "product_id", "left")
            .select(*PLACE, "opening", "closing", "shipped", "received", "missing",
                    (F.col("missing") * F.col("unit_price")).cast("decimal(30,2)").alias("missing_value")))


def stockout_cost(fact_inventory: DataFrame, fact_shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Units that warehouses would usually have shipped on days without stock, and their value, per product.

    Usual is the mean of the warehouse's days with stock; where it had none,
    the mean of the product's days with stock anywhere.
    """
    days = stock_days(fact_inventory, fact_shipments).where("stock IS NOT NULL")
    # Stockouts of a warehouse and product on which equally many units left count together.
    levels = days.groupBy(*PLACE, "shipped").agg(F.count_if(F.col("stock") > 0).alias("stocked"),
                                                 F.count_if(F.col("stock") <= 0).alias("stockouts"))
    place = Window.partitionBy(*PLACE)
    units = F.col("shipped") * F.col("stocked")
    usual = F.try_divide(F.sum(units).over(place), F.sum("stocked").over(place))
    anywhere = levels.groupBy("product_id").agg(
        F.try_divide(F.sum(units), F.sum("stocked")).alias("anywhere"))
    lost = F.greatest(F.coalesce("usual", "anywhere", F.lit(0.0)) - F.col("shipped"), F.lit(0.0)) * F.col("stockouts")
    return (levels.withColumn("usual", usual).where("stockouts > 0").join(anywhere, "product_id")
            .groupBy("product_id").agg(F.sum("stockouts").alias("stockouts"), F.sum(lost).alias("lost_units"))
            .join(_prices(products), "product_id", "left")
            .select("product_id", "stockouts", "lost_units",
                    (F.col("lost_units") * F.col("unit_price").cast("double")).alias("lost_value")))
