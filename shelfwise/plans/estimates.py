"""Approximate answers, a demand forecast and a late-delivery risk score.

Quantile sketches merge map-side, so a category holding a third of all rows
costs one small sketch per task instead of a shuffle of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DecimalType

from shelfwise.functions.measures import rate

def _one():
    return F.lit(1)


def approx_distinct_products_per_store(fact_sales: DataFrame) -> DataFrame:
    """Distinct products and transactions of every store.

    Rows are first reduced to (store, product) pairs, map-side, so the count
    is exact for every store and costs no more than its number of products.
    """
    pairs = fact_sales.groupBy("store_id", "product_id").agg(F.count(_one()).alias("n"))
    return pairs.groupBy("store_id").agg(F.count("product_id").alias("distinct_products"),
                                         F.sum("n").alias("transactions"))


def approx_sale_amount_quantiles(fact_sales: DataFrame, dim_products: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per category: exact count and approximate 50th, 90th and 99th percentile of sale amount.

    ``accuracy`` bounds the rank error at n / accuracy.
    """
    j = (fact_sales.where(F.col("sale_amount").isNotNull()).select("product_id", "sale_amount")
         .join(dim_products.select("product_id", "category"), "product_id", "left"))
    q = (j.groupBy("category")
         .agg(F.count(_one()).alias("n"),
              F.percentile_approx("sale_amount", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    money = DecimalType(10, 2)
    return q.select("category", "n", F.col("_q")[0].cast(money).alias("p50"),
                    F.col("_q")[1].cast(money).alias("p90"), F.col("_q")[2].cast(money).alias("p99"))


def heavy_hitter_products(fact_sales: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all units sold.

    Units are summed with map-side partial aggregation, which already bounds
    what crosses the network to one row per product and task, so the counts
    are exact (no under- or over-estimate).
    """
    units = (fact_sales.where(F.col("product_id").isNotNull() & F.col("quantity_sold").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity_sold").alias("units")))
    total = (fact_sales.where(F.col("product_id").isNotNull() & F.col("quantity_sold").isNotNull())
             .agg(F.sum("quantity_sold")).first()[0])
    j = units.withColumn("_t", F.lit(total).cast("long"))
    share = F.col("units").cast(DecimalType(20, 0)) / F.nullif(F.col("_t"), F.lit(0)).cast(DecimalType(20, 0))
    return (j.where(share >= F.lit(threshold)).select(
        "product_id", F.col("units").cast("long"), F.round(share, 4).cast(DecimalType(10, 4)).alias("share")))


def demand_forecast(fact_sales: DataFrame, horizon_days: int = 7, history_weeks: int = 4,
                    first_date: dt.date | None = None) -> DataFrame:
    """Daily units per store and product for ``horizon_days`` days.

    They start at ``first_date``, by default the day after the last sale date.
    forecast = the pair's mean daily units over the history (days without
    sales count as 0) times the store's weekday factor, rounded to 2 places.
    The history is the last ``history_weeks`` weeks, from the first day with
    more than a tenth of the busiest day's units: a few late rows of earlier
    days do not stretch it. A weekday's factor is its mean units relative to
    the store's mean day, drawn toward 1 as if by one more, average occurrence.
    """
    sales = fact_sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                             & F.col("sale_date").isNotNull() & F.col("quantity_sold").isNotNull())
    # One row per date.
    per_day = {r.sale_date: r.units for r in
               sales.groupBy("sale_date").agg(F.sum("quantity_sold").alias("units")).collect()}
    last_day = max(per_day, default=dt.date(1970, 1, 1))
    recent = {d: n for d, n in per_day.items() if d > last_day - dt.timedelta(weeks=history_weeks)}
    first_day = min((d for d, n in recent.items() if n * 10 > max(recent.values())), default=last_day)
    days = (last_day - first_day).days + 1
    sales = sales.where(F.col("sale_date") >= F.lit(first_day))
    pair = sales.groupBy("store_id", "product_id").agg((F.sum("quantity_sold") / days).alias("avg_daily_units"))
    weekday = F.dayofweek("sale_date")
    store = sales.groupBy("store_id").agg(
        (F.sum("quantity_sold") / days).alias("_mean"),
        F.array(*(F.coalesce(F.sum(F.when(weekday == d, F.col("quantity_sold"))), F.lit(0))
                  for d in range(1, 8))).alias("_by_weekday"))
    start = first_date or last_day + dt.timedelta(days=1)
    ahead = [start + dt.timedelta(days=i) for i in range(horizon_days)]
    history = [first_day + dt.timedelta(days=i) for i in range(days)]
    seen = F.array(*(F.lit(sum(d.isoweekday() % 7 == k for d in history)) for k in range(7)))
    at = F.dayofweek("forecast_date") - 1
    factor = (F.coalesce(F.get("_by_weekday", at) / F.nullif(F.col("_mean"), F.lit(0.0)), F.get(seen, at)) + 1) \
        / (F.get(seen, at) + 1)
    out = pair.join(store, "store_id").withColumn("forecast_date", F.explode(F.array(*map(F.lit, ahead))))
    forecast = F.greatest(F.col("avg_daily_units") * factor, F.lit(0.0))
    return out.select("store_id", "product_id", "forecast_date", F.lit(days).alias("history_days"),
                      F.round("avg_daily_units", 4).cast(DecimalType(20, 4)).alias("avg_daily_units"),
                      F.round(forecast, 2).cast(DecimalType(20, 2)).alias("forecast_units"))


def forecast_accuracy(fact_sales: DataFrame, held_out_days: int = 2) -> DataFrame:
    """Error of :func:`demand_forecast` per store on the latest sale dates, which it does not learn from.

    ``naive_mae`` is the error of the store's daily mean over the seven
    calendar days before the first held-out day.
    """
    sales = fact_sales.dropna(subset=["store_id", "product_id", "sale_date"])
    latest = sales.select("sale_date").distinct().orderBy(F.desc("sale_date")).limit(held_out_days)
    days = sorted(r.sale_date for r in latest.collect()) or [dt.date(1970, 1, 1)]
    before = sales.where(F.col("sale_date") < F.lit(days[0]))
    forecast = demand_forecast(before, horizon_days=(days[-1] - days[0]).days + 1, first_date=days[0])

    def units(value: str, date: str, found):
        return F.coalesce(F.sum(F.when(found(F.col(date)), F.col(value))), F.lit(0))

    def per_day(value: str, date: str):
        return F.array(*(units(value, date, lambda c, d=d: c == F.lit(d)) for d in days))

    week = (F.lit(days[0] - dt.timedelta(days=7)), F.lit(days[0] - dt.timedelta(days=1)))
    actual = sales.groupBy("store_id").agg(
        per_day("quantity_sold", "sale_date").cast("array<double>").alias("_actual"),
        (units("quantity_sold", "sale_date", lambda c: c.between(*week)) / 7).alias("_naive"))
    expected = forecast.groupBy("store_id").agg(
        per_day("forecast_units", "forecast_date").cast("array<double>").alias("_forecast"))
    none = F.array(*(F.lit(0.0) for _ in days))
    both = actual.join(expected, "store_id", "left").withColumn("_forecast", F.coalesce("_forecast", none))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    error = F.zip_with("_forecast", "_actual", lambda f, a: F.abs(f - a))
    naive_error = F.transform("_actual", lambda a: F.abs(F.col("_naive") - a))
    return both.select("store_id", total("_actual").cast("long").alias("actual_units"),
                       total("_forecast").alias("forecast_units"), (total(error) / len(days)).alias("mae"),
                       (total(naive_error) / len(days)).alias("naive_mae"))


def late_delivery_risk(fact_shipments: DataFrame, prior_weight: float = 20.0,
                       as_of: dt.date | None = None) -> DataFrame:
    """Risk that an undelivered shipment arrives late, from delivered shipments.

    A shipment due before ``as_of`` (by default the day of the newest load) is
    late for certain and scores 1.

    The late rate of its (carrier, warehouse) lane is shrunk toward the
    carrier's rate, and that toward the overall rate, each with
    ``prior_weight`` pseudo-shipments, so thin lanes borrow strength.
    """
    delivered = fact_shipments.where(F.col("delivery_delay_days").isNotNull())
    late = F.col("is_late_delivery").cast("int")
    overall = delivered.agg(F.avg(late)).first()[0]
    carrier = delivered.groupBy(F.col("carrier").alias("_c_carrier")).agg(
        F.sum(late).alias("_cl"), F.count(_one()).alias("_cn"))
    lane = delivered.groupBy(F.col("carrier").alias("_l_carrier"), F.col("warehouse_id").alias("_l_wh")).agg(
        F.sum(late).alias("_ll"), F.count(_one()).alias("_ln"))
    as_of = as_of or fact_shipments.agg(F.to_date(F.max("loaded_at"))).first()[0]
    overdue = F.coalesce(F.col("expected_delivery_date") < F.lit(as_of), F.lit(False))
    k = F.lit(prior_weight)
    open_ = fact_shipments.where(F.col("actual_delivery_date").isNull())
    j = (open_.withColumn("_p0", F.lit(overall).cast("double"))
         .join(carrier, F.col("carrier").eqNullSafe(F.col("_c_carrier")), "left")
         .join(lane, F.col("carrier").eqNullSafe(F.col("_l_carrier"))
               & F.col("warehouse_id").eqNullSafe(F.col("_l_wh")), "left"))
    p0 = F.coalesce(F.col("_p0"), F.lit(0.0))
    pc = (F.coalesce(F.col("_cl"), F.lit(0)) + k * p0) / (F.coalesce(F.col("_cn"), F.lit(0)) + k)
    pl = (F.coalesce(F.col("_ll"), F.lit(0)) + k * pc) / (F.coalesce(F.col("_ln"), F.lit(0)) + k)
    return j.select("shipment_id", "warehouse_id", "store_id", "product_id", "supplier_id", "carrier",
                    "shipment_date", "expected_delivery_date",
                    F.coalesce(F.col("_ln"), F.lit(0)).cast("long").alias("lane_delivered"),
                    F.when(overdue, 1).otherwise(F.round(pl, 4)).cast(DecimalType(6, 4)).alias("late_risk"))
