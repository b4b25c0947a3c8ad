"""Edge cases of typing, flags and deduplication on small hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import staging
from shelfwise.schemas import INVENTORY, SALES, SHIPMENTS, STORES

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)


def raw(spark, entity, rows):
    return spark.createDataFrame([r + (T0, "f") if len(r) == len(entity.columns) else r for r in rows],
                                 entity.raw_schema)


def test_inventory_flag_and_buffer(spark):
    rows = [("W", f"P{i}", q, t, "2026-03-12") for i, (q, t) in
            enumerate([(150, 100), (100, 100), (0, 40), (33, 32), (31, 32), (5, 0), (None, 10)])]
    out = {r.product_id: r for r in staging.stg_inventory(raw(spark, INVENTORY, rows)).collect()}
    expect = [(False, Decimal("50.00")), (True, Decimal("0.00")), (True, Decimal("-100.00")),
              (False, Decimal("3.13")), (True, Decimal("-3.13")), (False, None), (False, None)]
    for i, (low, buf) in enumerate(expect):
        assert (out[f"P{i}"].is_low_stock, out[f"P{i}"].stock_buffer_pct) == (low, buf)


def test_inventory_date_text_variants_both_survive(spark):
    rows = [("W", "P", 5, 1, "2026-03-12"), ("W", "P", 7, 1, "2026-03-12T00:00:00")]
    out = staging.stg_inventory(raw(spark, INVENTORY, rows)).collect()
    assert len(out) == 2 and {r.snapshot_date for r in out} == {dt.date(2026, 3, 12)}


def test_shipment_delay_and_status(spark):
    cases = [("2026-03-11", -1, False, "early"), ("2026-03-12 23:59:00", 0, False, "on_time"),
             ("2026-03-14", 2, True, "slightly_late"), ("2026-03-15", 3, True, "significantly_late"),
             (None, None, False, "significantly_late")]
    rows = [(f"S{i}", "W", "ST", "P", 1, "2026-03-10", "2026-03-12", a, "C")
            for i, (a, *_rest) in enumerate(cases)]
    rows.append(("S9", "W", "ST", "P", 1, "2026-03-10", None, "2026-03-12", "C"))
    out = {r.shipment_id: r for r in staging.stg_shipments(raw(spark, SHIPMENTS, rows)).collect()}
    for i, (_, delay, late, status) in enumerate(cases):
        r = out[f"S{i}"]
        assert (r.delivery_delay_days, r.is_late_delivery, r.delivery_status) == (delay, late, status)
    assert (out["S9"].delivery_delay_days, out["S9"].is_late_delivery) == (None, False)


def test_sales_net_amount_and_weekday(spark):
    cases = [(90.0, 10.0, dt.datetime(2026, 3, 15), 0, Decimal("81.00")),
             (100.0, 0.10, dt.datetime(2026, 3, 14, 23, 59, 59), 6, Decimal("99.90")),
             (0.05, 50.0, dt.datetime(2026, 3, 16, 12), 1, Decimal("0.03")),
             (20.0, None, dt.datetime(2026, 3, 10, 8), 2, None)]
    rows = [(f"T{i}", "ST", "P", 1, 1.0, pct, amt, ts) for i, (amt, pct, ts, _, _) in enumerate(cases)]
    out = {r.transaction_id: r for r in staging.stg_sales(raw(spark, SALES, rows)).collect()}
    for i, (_, _, _, dow, net) in enumerate(cases):
        assert (out[f"T{i}"].sale_day_of_week, out[f"T{i}"].net_sale_amount) == (dow, net)


def test_price_rounds_half_up_from_shortest_form(spark):
    rows = [("T", "ST", "P", 1, 1.005, 0.0, 2.675, dt.datetime(2026, 3, 10))]
    r = staging.stg_sales(raw(spark, SALES, rows)).first()
    assert (r.unit_price, r.sale_amount) == (Decimal("1.01"), Decimal("2.68"))


def test_store_dates_day_first_and_invalid_fails(spark):
    rows = [(f"S{i}", "n", "c", "s", "West", d) for i, d in
            enumerate(["05/03/2020", "5/3/2020", "29/02/2020", None])]
    out = {r.store_id: r.store_open_date for r in staging.stg_stores(raw(spark, STORES, rows)).collect()}
    assert out == {"S0": dt.date(2020, 3, 5), "S1": dt.date(2020, 3, 5), "S2": dt.date(2020, 2, 29), "S3": None}
    bad = raw(spark, STORES, [("S", "n", "c", "s", "West", "31/06/2020")])
    with pytest.raises(Exception):
        staging.stg_stores(bad).collect()


def test_latest_version_and_ties_ignore_partitioning(spark):
    # Two versions in one load (same stamp) and a newer one; NULL ids collapse to one row.
    rows = [("T1", "A", "P", 1, 1.0, 0.0, 5.0, dt.datetime(2026, 3, 10), T0, "f"),
            ("T1", "B", "P", 1, 1.0, 0.0, 9.0, dt.datetime(2026, 3, 10), T0, "f"),
            ("T2", "A", "P", 1, 1.0, 0.0, 5.0, dt.datetime(2026, 3, 10), T0, "f"),
            ("T2", "Z", "P", 1, 1.0, 0.0, 1.0, dt.datetime(2026, 3, 10), T1, "g"),
            (None, "A", "P", 1, 1.0, 0.0, 5.0, dt.datetime(2026, 3, 10), T0, "f"),
            (None, "B", "P", 1, 1.0, 0.0, None, dt.datetime(2026, 3, 10), T0, "f")]
    df = spark.createDataFrame(rows, SALES.raw_schema)
    results = [sorted(map(tuple, staging.stg_sales(df.repartition(n)).select("transaction_id", "store_id")
                          .collect()), key=str) for n in (1, 3, 7)]
    assert results[0] == results[1] == results[2]
    assert dict(results[0]) == {"T1": "B", "T2": "Z", None: "A"}


def test_dedup_plans_partial_top1_before_shuffle(spark):
    df = spark.createDataFrame([], SALES.raw_schema)
    plan = staging.stg_sales(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
