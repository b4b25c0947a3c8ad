"""Rules of single reports and operators, on hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.typing import try_iso_date
from shelfwise.operators.layout import cluster_by
from shelfwise.plans import estimates, reports


def test_abc_class_compares_the_unrounded_share(spark):
    rows = [("a", Decimal("8000003.00")), ("b", Decimal("1499997.00")), ("c", Decimal("500000.00"))]
    sales = spark.createDataFrame(rows, "product_id string, sale_amount decimal(10,2)")
    found = {r.product_id: r.abc_class for r in reports.abc_product_classes(sales).collect()}
    assert found == {"a": "B", "b": "B", "c": "C"}


def test_every_store_keeps_its_id_and_exact_count(spark):
    sales = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, concat('S', id % 3)) AS store_id",
                                         "IF(id < 3, NULL, CAST(id % 900 AS STRING)) AS product_id")
    found = {r.store_id: (r.distinct_products, r.transactions)
             for r in estimates.approx_distinct_products_per_store(sales).collect()}
    assert found == {None: (300, 1000), "S1": (300, 1000), "S2": (300, 1000)}


def test_only_iso_text_is_a_date(spark):
    texts = ["2026-03-12", "2026-03-12T00:00:00", "2026-03-12 18:42:00", " 2026-03-12 ", "2026", "2026-03-12 junk",
             "2026-02-30", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(try_iso_date(F.col("t")).alias("d")).collect()
    day = dt.date(2026, 3, 12)
    assert [r.d for r in rows] == [day, day, day, None, None, None, None, None]


def test_late_rows_do_not_stretch_the_forecast_history(spark):
    last = dt.date(2026, 3, 16)
    rows = [("S", "P", last - dt.timedelta(days=d), 10) for d in range(7)] + [("S", "P", last - dt.timedelta(days=15), 1)]
    sales = spark.createDataFrame(rows, "store_id string, product_id string, sale_date date, quantity_sold int")
    found = estimates.demand_forecast(sales).collect()
    assert len(found) == 7 and all(r.forecast_units == 10 and r.history_days == 7 for r in found)


def test_overdue_shipments_are_late_for_certain(spark):
    loaded, due = dt.datetime(2026, 3, 20), dt.date(2026, 3, 18)
    rows = [(i, "W", "S", "P", "U", "C", dt.date(2026, 3, 10), due, due, 0, False, loaded) for i in range(5)]
    rows += [(10, "W", "S", "P", "U", "C", dt.date(2026, 3, 10), due, None, None, False, loaded),
             (11, "W", "S", "P", "U", "C", dt.date(2026, 3, 10), dt.date(2026, 3, 25), None, None, False, loaded)]
    shipments = spark.createDataFrame(
        rows, "shipment_id int, warehouse_id string, store_id string, product_id string, supplier_id string, "
              "carrier string, shipment_date date, expected_delivery_date date, actual_delivery_date date, "
              "delivery_delay_days int, is_late_delivery boolean, loaded_at timestamp_ntz")
    found = {r.shipment_id: r.late_risk for r in estimates.late_delivery_risk(shipments).collect()}
    assert found == {10: 1, 11: 0}


def test_clustering_narrows_every_key_and_splits_a_hot_cell(spark):
    rows = spark.range(8000).selectExpr("id", "CAST(id % 20 AS INT) AS a", "CAST(id div 400 AS INT) AS b",
                                        "CAST(id * 7 % 20 AS INT) AS c").unionByName(
        spark.range(4000).selectExpr("id + 8000 AS id", "5 AS a", "5 AS b", "5 AS c"))
    parts = (cluster_by(rows, ["a", "b", "c"], rows_per_file=1000).groupBy(F.spark_partition_id().alias("part"))
             .agg(F.count("*").alias("n"), *(F.count_distinct(k).alias(k) for k in "abc")).collect())
    assert max(r.n for r in parts) < 2500 and sum(r.n for r in parts) == 12000
    assert all(sum(r[k] for r in parts) / len(parts) < 16 for k in "abc")
