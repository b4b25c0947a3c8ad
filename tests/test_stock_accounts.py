"""Stock accounts against a day-by-day count in plain Python, and the comparison of stored with rebuilt tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfwise.jobs import builds
from shelfwise.jobs.builds import compare_with_rebuild
from shelfwise.jobs.common import new_store
from shelfwise.plans import stock

FIRST = dt.date(2026, 3, 1)
PRICES = {"P1": Decimal("2.50"), "P2": None}


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    places = [(w, p) for w in ("W1", "W2", "W3", None) for p in ("P1", "P2", "P3", None)]
    inventory = [(*rng.choice(places), rng.choice([None, *(FIRST + dt.timedelta(i) for i in range(12))]),
                  rng.choice([None, 0, 0, -1, 3, 8, 20]), dt.datetime(2026, 3, rng.randint(10, 14))) for _ in range(250)]
    shipments = [(*rng.choice(places), rng.choice([None, *(FIRST + dt.timedelta(i) for i in range(-2, 14))]),
                  rng.choice([None, 1, 4, 9])) for _ in range(200)]
    # A product that is never in stock and never shipped.
    inventory.append(("W1", "P9", FIRST, 0, None))
    frames = (
        spark.createDataFrame(inventory, "warehouse_id string, product_id string, snapshot_date date, "
                                         "quantity_available int, loaded_at timestamp_ntz"),
        spark.createDataFrame(shipments, "warehouse_id string, product_id string, shipment_date date, "
                                         "quantity_shipped int"),
        spark.createDataFrame([*PRICES.items(), (None, Decimal("9.00"))], "product_id string, unit_price decimal(12,2)"))
    snapshots = defaultdict(dict)
    for w, p, day, quantity, loaded in sorted(
            (r for r in inventory if None not in r[:4]), key=lambda r: (r[4] or dt.datetime.min, -r[3])):
        snapshots[w, p][day] = quantity
    return frames, snapshots, [(w, p, day, q or 0) for w, p, day, q in shipments if day]


def test_stock_ledger_explains_every_change(tables):
    frames, snapshots, shipments = tables
    expected = {}
    for place, stocks in snapshots.items():
        days, totals = sorted(stocks), [0, 0, 0]
        for a, b in zip(days, days[1:]):
            left = sum(q for w, p, day, q in shipments if (w, p) == place and a < day <= b)
            gained = stocks[b] - stocks[a] + left
            totals = [x + y for x, y in zip(totals, (left, max(gained, 0), max(-gained, 0)))]
        price = PRICES.get(place[1])
        expected[place] = (stocks[days[0]], stocks[days[-1]], *totals, None if price is None else totals[2] * price)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in stock.stock_ledger(*frames).collect()}
    assert found == expected
    assert all(closing == opening - out + got - lost for opening, closing, out, got, lost, _ in found.values())


def test_stockouts_cost_what_usually_leaves(tables):
    frames, snapshots, shipments = tables
    left = lambda place, day: sum(q for w, p, d, q in shipments if (w, p) == place and d == day)
    mean = lambda values: sum(values) / len(values) if values else None
    stocked = {place: [left(place, d) for d, q in days.items() if q > 0] for place, days in snapshots.items()}
    expected = defaultdict(lambda: [0, 0.0])
    for place, days in snapshots.items():
        usual = mean(stocked[place])
        if usual is None:
            usual = mean([u for other, units in stocked.items() if other[1] == place[1] for u in units]) or 0
        for day in (d for d, q in days.items() if q <= 0):
            expected[place[1]][0] += 1
            expected[place[1]][1] += max(usual - left(place, day), 0)
    found = {r.product_id: r for r in stock.stockout_cost(*frames).collect()}
    assert found.keys() == expected.keys() and found["P9"].lost_units == 0
    for product, (stockouts, units) in expected.items():
        assert found[product].stockouts == stockouts and found[product].lost_units == pytest.approx(units)
        price = PRICES.get(product)
        assert found[product].lost_value == (None if price is None else pytest.approx(units * float(price)))


def test_drift_counts_each_row_without_a_partner(spark):
    schema = "supplier_id string, name string"
    store = new_store(spark, "drift-test")
    store.write(spark.createDataFrame(
        [("a", "old"), ("b", "x"), ("b", "x"), (None, "n"), (None, "gone"), ("c", None)], schema), "marts", "dim_suppliers")
    full = spark.createDataFrame([("a", "new"), ("b", "x"), (None, "n"), ("c", None), ("d", "D")], schema)
    assert [tuple(r) for r in compare_with_rebuild(store, {"dim_suppliers": full}).collect()] == [
        ("dim_suppliers", 6, 5, 3, 2, 3)]
    kept = store.read("drift", "dim_suppliers").collect()
    assert {(r.supplier_id, r.name, r._side, r._rows) for r in kept} == {
        ("a", "old", "incremental", 1), ("a", "new", "full", 1), ("b", "x", "incremental", 1),
        (None, "gone", "incremental", 1), ("d", "D", "full", 1)}


def test_only_rows_near_a_drifted_key_are_compared_one_by_one(spark, monkeypatch):
    compared, count_both = [], builds.count_both

    def counted(left, right):
        compared.append((left.count(), right.count()))
        return count_both(left, right)

    monkeypatch.setattr(builds, "count_both", counted)
    store, schema = new_store(spark, "drift-cells"), "supplier_id string, name string, country string"
    rows = [(f"S{i}", None, "Chile") for i in range(2000)]
    store.write(spark.createDataFrame(rows, schema), "marts", "dim_suppliers")
    # The last row has its value in another column.
    full = spark.createDataFrame([*rows[:-1], ("S1999", "Chile", None)], schema)
    assert [tuple(r) for r in compare_with_rebuild(store, {"dim_suppliers": full}).collect()] == [
        ("dim_suppliers", 2000, 2000, 1, 1, 1)]
    assert 1 <= compared[0][0] < 50 and 1 <= compared[0][1] < 50
