"""Approximate-answer, forecast and risk-scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.common import models
from shelfwise.plans import estimates as est


def approx_distinct_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.approx_distinct_products_per_store(models(spark, tables_dir)["fact_sales"])


def approx_sale_amount_quantiles(spark, tables_dir):
    m = models(spark, tables_dir)
    return est.approx_sale_amount_quantiles(m["fact_sales"], m["stg_products"])  # same product rows as dim_products


def approx_top_products(spark, tables_dir):
    return est.heavy_hitter_products(models(spark, tables_dir)["fact_sales"])


def demand_forecast(spark, tables_dir):
    return est.demand_forecast(models(spark, tables_dir)["fact_sales"])


def forecast_accuracy(spark, tables_dir):
    return est.forecast_accuracy(models(spark, tables_dir)["fact_sales"])


def late_delivery_risk(spark, tables_dir):
    return est.late_delivery_risk(models(spark, tables_dir)["fact_shipments"])
