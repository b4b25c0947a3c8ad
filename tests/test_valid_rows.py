"""Models built from valid rows alone: malformed rows are set apart with every reason and change no model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.typing import iso_date
from shelfwise.jobs.builds import build_valid
from shelfwise.plans import builds
from shelfwise.plans.models import LAYER, MODEL_ORDER
from shelfwise.schemas import ENTITIES
from shelfwise.session import new_workspace
from shelfwise.storage import TableStore

# Made-up rows; later loads are newer versions of the same keys.
GOOD = {
    "products": [{"product_id": "P", "unit_price": 2.005}],
    "suppliers": [{"supplier_id": "U"}], "warehouses": [{"warehouse_id": "W"}],
    "stores": [{"store_id": "S", "store_open_date": "5/3/2020"}],
    "inventory": [{"warehouse_id": "W", "product_id": "P", "snapshot_date": "2026-03-12T00:00:00",
                   "quantity_available": 2**31 - 1, "reorder_threshold": 1}],
    "shipments": [{"shipment_id": "H", "shipment_date": "2026-03-12", "actual_delivery_date": "2026-03-14 18:42:00"}],
    "sales": [{"transaction_id": "T", "sale_amount": 99999999.99, "discount_pct": 10.0, "quantity_sold": -1}],
}
BAD = {
    "products": [({"product_id": "P", "unit_price": float("inf")}, {"bad_number"}), ({"unit_price": 1.0}, {"null_key"})],
    "stores": [({"store_id": "S", "store_open_date": "31/6/2020"}, {"bad_date"})],
    "inventory": [({"warehouse_id": "W", "product_id": "P", "snapshot_date": " 2026-03-12 "}, {"bad_date"}),
                  ({"warehouse_id": "W", "product_id": "P", "snapshot_date": "2026-03-12", "reorder_threshold": 2**31},
                   {"bad_number"})],
    "shipments": [({"shipment_id": "H", "shipment_date": "soon", "quantity_shipped": 2**40}, {"bad_date", "bad_number"})],
    "sales": [({"transaction_id": "T", "sale_amount": 99999999.996}, {"bad_number"}),
              ({"transaction_id": "T", "discount_pct": float("nan")}, {"bad_number"}),
              ({"transaction_id": None, "unit_price": 1e9}, {"null_key", "bad_number"})],
}


def frames(spark, with_bad):
    out = {}
    for name, entity in ENTITIES.items():
        rows = [(r, 1) for r in GOOD[name]] + ([(r, 2) for r, _ in BAD.get(name, []) * 2] if with_bad else [])
        out[name] = spark.createDataFrame(
            [tuple({**r, "ingested_at": dt.datetime(2026, 3, 10 + load), "source_file": "f"}.get(c)
                   for c in entity.raw_schema.fieldNames()) for r, load in rows], entity.raw_schema)
    return out


def tables(store):
    return {m: sorted(map(str, store.read(LAYER[m], m).collect())) for m in MODEL_ORDER}


def test_malformed_rows_change_no_model(spark):
    plain, valid = (TableStore(spark, new_workspace(spark, "valid-test")) for _ in range(2))
    builds.build_all(plain, frames(spark, False), incremental=False)
    expected = tables(plain)
    build_valid(valid, frames(spark, True), incremental=False)
    assert tables(valid) == expected
    found = {}
    for r in valid.read("raw", "quarantine").collect():
        found.setdefault((r.table_name, r.record), []).append((r.reason, r.fault))
    assert len(found) == sum(map(len, BAD.values()))
    reasons = sorted((t, sorted({r for r, _ in v})) for (t, _), v in found.items())
    assert reasons == sorted((f"raw_{n}", sorted(why)) for n, rows in BAD.items() for _, why in rows)
    # Every row was given twice, and only one of its faults is the first.
    assert all(sum(fault == 0 for _, fault in v) == 2 for v in found.values())


@pytest.mark.parametrize("text, valid", [("2026-03-12", True), ("2026-3-5 08:00:00", True), ("2026", False),
                                         ("2026-03-12 junk", False), (" 2026-03-12 ", False), (None, True)])
def test_only_whole_dates_are_staged(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(iso_date(F.col("t")).alias("d"))
    if valid:
        assert (row.first().d is None) == (text is None)
    else:
        with pytest.raises(Exception, match="invalid date"):
            row.collect()
