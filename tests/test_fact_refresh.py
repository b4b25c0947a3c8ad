"""Two runs of the models over made-up loads: keyed replacement, touched dates, stops and names in SQL."""

import datetime as dt

import pytest

from shelfwise.plans import builds, reports
from shelfwise.plans.marts import FACT_CLUSTER_KEYS
from shelfwise.plans.models import LAYER, MODEL_ORDER
from shelfwise.schemas import ENTITIES
from shelfwise.session import new_workspace
from shelfwise.storage import TableStore

DAY = [dt.date(2026, 3, d) for d in range(1, 6)]


def sale(key, day, load, amount=1.0):
    return {"transaction_id": key, "store_id": "S", "product_id": "P", "quantity_sold": 1, "sale_amount": amount,
            "transaction_timestamp": day and dt.datetime(day.year, day.month, day.day, 9), "load": load}


def shipment(key, day, load, actual=None):
    return {"shipment_id": key, "product_id": "P", "shipment_date": str(day), "expected_delivery_date": str(DAY[2]),
            "actual_delivery_date": actual and str(actual), "load": load}


ROWS = {
    "warehouses": [{"warehouse_id": "W", "load": 1}],
    "stores": [{"store_id": "S", "load": 1}],
    "products": [{"product_id": "P", "supplier_id": "U", "unit_price": 2.0, "load": 1}],
    "suppliers": [{"supplier_id": "U", "supplier_name": "One", "load": 1},
                  {"supplier_id": "U", "supplier_name": "Two", "load": 2}],
    "inventory": [{"warehouse_id": "W", "product_id": "P", "quantity_available": q, "reorder_threshold": 5,
                   "snapshot_date": str(d), "load": n} for q, d, n in ((9, DAY[0], 1), (0, DAY[1], 1), (3, DAY[1], 2))],
    "shipments": [shipment("a", DAY[0], 1), shipment("b", DAY[1], 1), shipment("a", DAY[0], 2, DAY[3])],
    # Moves from day 0 to day 3, an equal repeat on day 1, a new sale without a time, and sales without an id.
    "sales": [sale("m", DAY[0], 1), sale("r", DAY[1], 1), sale("s", DAY[2], 1), sale(None, DAY[3], 1),
              sale("m", DAY[3], 2), sale("r", DAY[1], 2), sale("n", None, 2), sale(None, DAY[3], 2, 7.0)],
}


@pytest.fixture
def raw(spark):
    def upto(load):
        frames = {}
        for name, entity in ENTITIES.items():
            names = entity.raw_schema.fieldNames()
            rows = [tuple({**r, "ingested_at": dt.datetime(2026, 3, 10 + r["load"]), "source_file": "f"}.get(c)
                          for c in names) for r in ROWS.get(name, []) if r["load"] <= load]
            frames[name] = spark.createDataFrame(rows, entity.raw_schema)
        return frames
    return upto


@pytest.fixture
def store(spark, raw):
    found = TableStore(spark, new_workspace(spark, "fact-refresh"))
    builds.build_all(found, raw(1))
    return found


def sales(store):
    return sorted(((r.transaction_id or "", str(r.sale_date), float(r.sale_amount))
                   for r in store.read("marts", "fact_sales").collect()))


AFTER = [("", "2026-03-04", 1.0), ("", "2026-03-04", 7.0), ("m", "2026-03-04", 1.0), ("n", "None", 1.0),
         ("r", "2026-03-02", 1.0), ("s", "2026-03-03", 1.0)]
OTHERS = [m for m in MODEL_ORDER if m not in FACT_CLUSTER_KEYS]


def test_second_run_touches_only_changed_dates(spark, raw, store):
    untouched = store.read("marts", "fact_sales").where("sale_date = '2026-03-03'").inputFiles()
    builds.build_all(store, raw(2), OTHERS)
    touched = {fact: set(builds.refresh_fact(store, fact)) for fact in FACT_CLUSTER_KEYS}
    assert touched == {"fact_sales": {DAY[0], DAY[1], DAY[3], None}, "fact_inventory": {DAY[1]},
                       "fact_shipments": {DAY[0]}}
    assert sales(store) == AFTER
    assert store.read("marts", "fact_sales").where("sale_date = '2026-03-03'").inputFiles() == untouched
    assert not any(builds.build_all(store, raw(2)).values())  # a third run without new rows
    assert spark.table("marts.dim_products").first().supplier_name == "One"  # the product itself did not change
    assert all(spark.table(f"{LAYER[m]}.{m}").count() == store.read(LAYER[m], m).count() for m in MODEL_ORDER)


def test_a_stopped_refresh_gives_the_same_rows_when_repeated(raw, store, monkeypatch):
    builds.build_all(store, raw(2), OTHERS)
    run, left = TableStore._catalog, [0]

    def maybe_stop(self, statement):
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("stopped")
        run(self, statement)

    before = sales(store)
    for statements in range(4):  # stops before the first date, between dates, and before the mark
        with monkeypatch.context() as m:
            left[0] = statements
            m.setattr(TableStore, "_catalog", maybe_stop)
            with pytest.raises(RuntimeError, match="stopped"):
                builds.refresh_fact(store, "fact_sales")
        if statements == 0:
            assert sales(store) == before
    builds.refresh_fact(store, "fact_sales")
    assert sales(store) == AFTER


def test_daily_figures_count_each_row_once(raw, store):
    builds.build_all(store, raw(2))
    rows = reports.daily_kpis(*(store.read("marts", f) for f in FACT_CLUSTER_KEYS)).orderBy("day").collect()
    assert [(r.day, r.transactions, r.units, float(r.revenue), r.snapshots, r.stockout_rate and float(r.stockout_rate),
             r.dispatched, r.delivered, r.late) for r in rows] == [
        (DAY[0], 0, 0, 0.0, 1, 0.0, 1, 0, 0), (DAY[1], 1, 1, 1.0, 1, 0.0, 1, 0, 0), (DAY[2], 1, 1, 1.0, 0, None, 0, 0, 0),
        (DAY[3], 3, 3, 9.0, 0, None, 0, 1, 1)]


def test_stored_rows_are_exchanged_once_to_merge_new_ones(spark, store, raw, monkeypatch, capsys):
    replace = TableStore.replace_partitions

    def explained(self, df, layer, name, column, values):
        if name == "fact_sales":
            df.explain()
        replace(self, df, layer, name, column, values)

    monkeypatch.setattr(TableStore, "replace_partitions", explained)
    builds.build_all(store, raw(2))
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "Join" not in plan
    assert sales(store) == AFTER
