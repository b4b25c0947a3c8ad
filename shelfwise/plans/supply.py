"""Where deliveries lose time and which stock could cover which shortage."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions.measures import is_low_stock, mean, rate
from shelfwise.operators.ranking import global_rank
from shelfwise.plans.reports import latest_snapshot_per_pair


def supplier_lead_time(fact_shipments: DataFrame) -> DataFrame:
    """Days from shipment to delivery per supplier, beside the mean its carriers need for anyone.

    Deliveries are first counted per supplier, carrier and number of days, so
    percentiles are exact and come from a few rows per supplier.
    """
    lead = F.datediff("actual_delivery_date", "shipment_date")
    counted = (fact_shipments.where(lead.isNotNull())
               .groupBy("supplier_id", "carrier", lead.alias("lead")).agg(F.count(F.lit(1)).alias("n")))
    carriers = counted.groupBy(F.col("carrier").alias("_carrier")).agg(
        (F.sum(F.col("lead") * F.col("n")) / F.sum("n")).alias("_usual"))
    days = (counted.join(carriers, F.col("carrier").eqNullSafe(F.col("_carrier")))
            .groupBy("supplier_id", "lead")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("_usual")).alias("_explained")))
    supplier = Window.partitionBy("supplier_id")
    days = (days.withColumn("_reached", F.sum("n").over(supplier.orderBy("lead")))
            .withColumn("_all", F.sum("n").over(supplier)))

    def percentile(percent: int):
        return F.min(F.when(F.col("_reached") * 100 >= F.col("_all") * percent, F.col("lead")))

    return days.groupBy("supplier_id").agg(
        F.sum("n").alias("deliveries"),
        (F.sum(F.col("lead") * F.col("n")) / F.sum("n")).alias("avg_lead_days"),
        F.min("lead").alias("min_lead_days"), percentile(50).alias("p50_lead_days"),
        percentile(90).alias("p90_lead_days"), F.max("lead").alias("max_lead_days"),
        (F.sum("_explained") / F.sum("n")).alias("carrier_lead_days"))


def late_deliveries_by_stock(fact_shipments: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """Delivery record per warehouse and stock state of the product on the day it was shipped.

    Shipments and snapshots are reduced to one row per warehouse, product and
    day; in date order, each shipping day then takes the last state before it.
    """
    place = ["warehouse_id", "product_id"]
    # The greatest struct is the latest load, then the lower quantity, then the higher threshold.
    newest = F.max(F.struct("loaded_at", (-F.col("quantity_available")).alias("minus_quantity"), "reorder_threshold"))
    quantity, threshold = -F.col("_s.minus_quantity"), F.col("_s.reorder_threshold")
    state = (F.when(quantity.isNull(), "unknown").when(quantity <= 0, "out")
             .when(is_low_stock(quantity, threshold), "low").otherwise("ok"))
    snapshots = (fact_inventory.dropna(subset=[*place, "snapshot_date"])
                 .groupBy(*place, F.col("snapshot_date").alias("day")).agg(newest.alias("_s"))
                 .select(*place, "day", state.alias("state")))
    shipped = (fact_shipments.groupBy(*place, F.col("shipment_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.count("delivery_delay_days").alias("delivered"),
                    F.count_if("is_late_delivery").alias("late"), F.sum("delivery_delay_days").alias("delay")))
    # Without a frame of rows, a day sees its own snapshot whichever comes first.
    known = F.last("state", ignorenulls=True).over(Window.partitionBy(*place).orderBy("day"))
    days = (shipped.unionByName(snapshots, allowMissingColumns=True)
            .withColumn("stock_state", F.coalesce(known, F.lit("unknown"))).where(F.col("n").isNotNull()))
    totals = days.groupBy("warehouse_id", "stock_state").agg(
        F.sum("n").alias("shipments"), F.sum("delivered").alias("delivered"), F.sum("late").alias("late"),
        F.sum("delay").alias("_delay"))
    return totals.select("warehouse_id", "stock_state", "shipments", "delivered", "late",
                         rate(F.col("late"), F.col("delivered")).alias("late_rate"),
                         mean(F.col("_delay"), F.col("delivered")).alias("avg_delay_days"))


def stock_transfer_plan(fact_inventory: DataFrame) -> DataFrame:
    """Units of each product to move between warehouses so that surpluses cover shortages.

    Surpluses and shortages, largest first, are laid end to end on two parallel
    lines. Each stretch between two neighbouring starts belongs to one sender
    and one receiver, so the plan needs no pairing of warehouses.
    """
    over = F.col("quantity_available").cast("long") - F.col("reorder_threshold")
    stock = (latest_snapshot_per_pair(fact_inventory).withColumn("_over", over).where("_over <> 0")
             .select("product_id", "warehouse_id", (F.col("_over") > 0).alias("_sends"),
                     F.abs("_over").alias("_units")))
    line = Window.partitionBy("product_id", "_sends")
    before = line.orderBy(F.desc("_units"), "warehouse_id").rowsBetween(Window.unboundedPreceding, -1)
    stock = stock.withColumn("_start", F.coalesce(F.sum("_units").over(before), F.lit(0)))
    product = Window.partitionBy("product_id")
    order = product.orderBy("_start")

    def total(sends: bool):
        return F.coalesce(F.sum(F.when(F.col("_sends") == sends, F.col("_units"))).over(product), F.lit(0))

    def at_start(sends: bool):
        return F.last(F.when(F.col("_sends") == sends, F.col("warehouse_id")), ignorenulls=True).over(order)

    moved = F.least(total(True), total(False))
    end = F.least(F.coalesce(F.lead("_start").over(order), moved), moved)
    return (stock.select("product_id", at_start(True).alias("from_warehouse_id"),
                         at_start(False).alias("to_warehouse_id"), (end - F.col("_start")).alias("units"))
            .where("units > 0"))


def supplier_consistency(fact_shipments: DataFrame, last_day: dt.date = dt.date(2026, 3, 18)) -> DataFrame:
    """Late rate of every supplier with its 95% bounds, and the week in which the rate changed most.

    Shipments expected up to ``last_day`` count; one that was never delivered
    is late. Ranking by the lower bound keeps suppliers with few shipments from
    leading by chance. Shipments are counted per supplier and week first, so
    the rest works on a few rows per supplier.
    """
    late = F.col("is_late_delivery") | F.col("actual_delivery_date").isNull()
    weeks = (fact_shipments.where(F.col("expected_delivery_date") <= last_day)
             .groupBy("supplier_id", F.date_trunc("week", "expected_delivery_date").cast("date").alias("week"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late")))
    supplier = Window.partitionBy("supplier_id")
    earlier = supplier.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.select("supplier_id", "week", *(F.sum(c).over(w).cast("double").alias(f"{c}_{name}")
                                                  for c in ("n", "late") for name, w in (("all", supplier), ("before", earlier))))
    n, n_before, rate_all = F.col("n_all"), F.col("n_before"), F.col("late_all") / F.col("n_all")
    n_after = n - n_before
    spread = F.sqrt(rate_all * (1 - rate_all) * (1 / n_before + 1 / n_after))
    step = (F.col("late_all") - F.col("late_before")) / n_after - F.col("late_before") / n_before
    weeks = weeks.withColumn("score", F.when(n_before.isNotNull(), F.round(
        F.when(spread > 0, step / F.nullif(spread, F.lit(0.0))).otherwise(0.0), 6)))
    # The greatest struct has the largest change and, among equals, the earliest week.
    change = F.max(F.when(F.col("score").isNotNull(), F.struct(
        F.abs("score").alias("size"), (-F.unix_date("week")).alias("early"), "week", "score")))
    totals = weeks.groupBy("supplier_id", "n_all", "late_all").agg(change.alias("change"))

    z = 1.96
    centre = rate_all + z * z / (2 * n)
    width = z * F.sqrt(rate_all * (1 - rate_all) / n + z * z / (4 * n * n))
    bounded = totals.select(
        "supplier_id", n.cast("long").alias("shipments"), F.col("late_all").cast("long").alias("late"),
        F.round(rate_all, 6).alias("late_rate"), F.round((centre - width) / (1 + z * z / n), 6).alias("late_rate_low"),
        F.round((centre + width) / (1 + z * z / n), 6).alias("late_rate_high"),
        F.col("change.week").alias("change_week"), F.col("change.score").alias("change_score"))
    return global_rank(bounded, [F.desc("late_rate_low"), F.asc_nulls_last("supplier_id")]).select(
        "supplier_id", "shipments", "late", "late_rate", "late_rate_low", "late_rate_high", F.col("rank").cast("int"),
        "change_week", "change_score")


def _demand_quantile(service_level: float):
    @F.pandas_udf("long")
    def quantile(demands: pd.Series, leads: pd.Series, deliveries: pd.Series) -> pd.Series:
        """Smallest number that the units of a whole lead time exceed with probability 1 - service_level at most."""
        def level(demand: np.ndarray, lead: np.ndarray, n: np.ndarray) -> int:
            unit = math.gcd(*map(int, demand))
            if unit == 0 or len(lead) == 0:
                return 0
            order = np.argsort(lead)
            lead, share = lead[order], n[order] / n.sum()
            # The rarest long lead times, a thousandth in all, would only make the table below longer.
            kept = np.append(True, np.cumsum(share[::-1])[::-1][1:] > 0.001)
            lead, share = lead[kept], share[kept] / share[kept].sum()
            size = int(demand.max()) // unit * int(lead[-1]) + 1
            # Adding independent days multiplies the transforms of their distributions.
            day = np.fft.rfft(np.bincount(demand // unit, minlength=size)[:size] / len(demand), size) if size > 1 else None
            if day is None:
                return 0
            total = sum(s * day ** int(days) for days, s in zip(lead, share))
            reached = np.cumsum(np.fft.irfft(total, size))
            return int(np.argmax(reached >= service_level - 1e-9)) * unit

        return pd.Series([level(*map(np.asarray, row)) for row in zip(demands, leads, deliveries)], dtype="int64")
    return quantile


def reorder_levels(fact_inventory: DataFrame, fact_shipments: DataFrame, dim_products: DataFrame,
                   service_level: float = 0.95, first_day: dt.date = dt.date(2026, 3, 10), days: int = 7) -> DataFrame:
    """Stock at which a product must be reordered to last through its lead time, beside the present threshold.

    A day's demand is what the warehouse shipped on one of ``days`` days, all
    equally likely. The lead time is that of one of the supplier's deliveries,
    or of any delivery when the supplier is unknown or has none. The level is
    the quantile of the demand summed over the days of the lead time.
    """
    pair = ["warehouse_id", "product_id"]
    window = F.col("shipment_date").between(first_day, first_day + dt.timedelta(days - 1))
    shipped = (fact_shipments.where(window).groupBy(*pair, "shipment_date")
               .agg(F.greatest(F.coalesce(F.sum("quantity_shipped"), F.lit(0)), F.lit(0)).alias("units"))
               .groupBy(*pair).agg(F.collect_list("units").alias("demands")))
    lead = F.greatest(F.datediff("actual_delivery_date", "shipment_date"), F.lit(0))
    counted = (fact_shipments.where("actual_delivery_date IS NOT NULL AND shipment_date IS NOT NULL")
               .groupBy("supplier_id", lead.alias("lead")).agg(F.count(F.lit(1)).alias("n")))
    leads = counted.where("supplier_id IS NOT NULL").groupBy("supplier_id").agg(
        F.collect_list(F.struct("lead", "n")).alias("leads"))
    # One row per number of days that any delivery took.
    usual = counted.groupBy("lead").agg(F.sum("n").alias("n")).collect()
    usual = F.array(*(F.struct(F.lit(r["lead"]).alias("lead"), F.lit(r["n"]).cast("long").alias("n")) for r in usual)
                    ).cast("array<struct<lead:int,n:bigint>>")
    suppliers = dim_products.select("product_id", "supplier_id").dropDuplicates(["product_id"])

    stock = (latest_snapshot_per_pair(fact_inventory.dropna(subset=pair)).select(*pair, "reorder_threshold")
             .join(shipped, pair, "left").join(suppliers, "product_id", "left").join(leads, "supplier_id", "left")
             .withColumn("leads", F.coalesce("leads", usual))
             .withColumn("demands", F.coalesce("demands", F.array().cast("array<bigint>"))))
    # Days without shipments have a demand of 0.
    stock = stock.withColumn("demands", F.concat("demands", F.array_repeat(F.lit(0).cast("long"), days - F.size("demands"))))

    def total(array, value):
        return F.aggregate(array, F.lit(0.0), lambda so_far, x: so_far + value(x))

    mean_lead = F.coalesce(total("leads", lambda x: x["lead"] * x["n"])
                           / F.nullif(total("leads", lambda x: x["n"]), F.lit(0.0)), F.lit(0.0))
    return stock.select(*pair, "reorder_threshold", (total("demands", lambda x: x) / days * mean_lead).alias("expected_demand"),
                        _demand_quantile(service_level)("demands", F.col("leads.lead"), F.col("leads.n")).alias("reorder_level"))
