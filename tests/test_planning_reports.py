"""Supplier consistency, reorder levels and sales with subtotals against plain computations."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from shelfwise.plans import reports, supply

SHIPMENTS = ("supplier_id string, warehouse_id string, product_id string, quantity_shipped int, shipment_date date, "
             "expected_delivery_date date, actual_delivery_date date, is_late_delivery boolean")


def rounded(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def shipment(supplier, expected, late, delivered=True):
    actual = expected + dt.timedelta(2 if late else 0) if delivered else None
    return (supplier, "W", "P", 1, expected, expected, actual, bool(late and delivered))


def plain_consistency(rows, last_day):
    groups = defaultdict(list)
    for r in rows:
        if r[5] and r[5] <= last_day:
            groups[r[0]].append((r[5] - dt.timedelta(r[5].weekday()), r[6] is None or r[7]))
    found = {}
    for supplier, weeks in groups.items():
        n, late = len(weeks), sum(x for _, x in weeks)
        p, z = late / n, 1.96
        width = z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
        low, high = ((p + z * z / (2 * n) + s * width) / (1 + z * z / n) for s in (-1, 1))
        scores = []
        for week in sorted({w for w, _ in weeks})[1:]:
            before, after = [x for w, x in weeks if w < week], [x for w, x in weeks if w >= week]
            root = math.sqrt(p * (1 - p) * (1 / len(before) + 1 / len(after)))
            change = sum(after) / len(after) - sum(before) / len(before)
            scores.append((week, rounded(change / root) if root else 0.0))
        best = min(scores, key=lambda x: (-abs(x[1]), x[0])) if scores else (None, None)
        found[supplier] = (n, late, rounded(p), rounded(low), rounded(high), *best)
    order = sorted(found, key=lambda s: (-found[s][3], s is None, s or ""))
    return [(s, *found[s][:5], order.index(s) + 1, *found[s][5:]) for s in order]


def test_few_late_deliveries_do_not_lead_and_a_change_is_found_in_its_week(spark):
    monday, rng = dt.date(2026, 2, 2), np.random.default_rng(4)
    day = lambda i: monday + dt.timedelta(int(i))
    rows = [shipment("few", day(1), True), shipment("few", day(2), True)]
    rows += [shipment("steady", day(i % 42), i % 5 < 4) for i in range(200)]
    rows += [shipment("changed", day(i % 42), (i % 42 >= 21) ^ (i % 13 == 0)) for i in range(210)]
    rows += [shipment(None, day(i), rng.random() < 0.4, rng.random() < 0.8) for i in rng.integers(0, 60, 90)]
    rows += [shipment("never late", day(i), False) for i in range(20)] + [shipment("too late", day(300), True)]
    rows.append(("few", "W", "P", 1, None, None, None, False))
    last_day = day(45)
    found = list(map(tuple, supply.supplier_consistency(spark.createDataFrame(rows, SHIPMENTS), last_day)
                     .orderBy("rank").collect()))
    assert found == plain_consistency(rows, last_day)
    assert found[0][0] == "steady"
    assert {r[0]: r[7] for r in found}["changed"] == day(21)


def plain_level(demands, leads, service_level):
    """Distribution of the summed demand, one day after the other."""
    total, day = Counter(), {0: 1.0}
    for lead in range(max(leads) + 1):
        share = leads.count(lead) / len(leads)
        for units, p in day.items():
            total[units] += share * p
        following = defaultdict(float)
        for (units, p), d in itertools.product(day.items(), demands):
            following[units + d] += p / len(demands)
        day = following
    reached, level = 0.0, 0
    for level in sorted(total):
        reached += total[level]
        if reached >= service_level - 1e-9:
            break
    return sum(u * p for u, p in total.items()), level


@pytest.mark.parametrize("service_level", [0.5, 0.95])
def test_reorder_levels_equal_the_summed_distributions(spark, service_level):
    start = dt.date(2026, 3, 10)
    demands = {("W", "A"): [4, 0, 7, 0, 0, 2, 9], ("W", "B"): [30] * 7, ("V", "A"): [0] * 7, ("V", "C"): [0, 0, 500, 0, 0, 0, 0]}
    leads = {"S": [0, 2, 2, 5], None: [1]}
    rows = [(None, w, p, q, start + dt.timedelta(i), None, None, False)
            for (w, p), week in demands.items() for i, q in enumerate(week) if q]
    rows += [(None, "W", "A", 99, start - dt.timedelta(1), None, None, False), (None, "V", "A", -5, start, None, None, False)]
    rows += [(s, "X", "X", 1, start, start, start + dt.timedelta(n), False) for s, days in leads.items() for n in days]
    rows.append(("S", "X", "X", 1, start, start, start - dt.timedelta(3), False))
    leads["S"].append(0)
    inventory = spark.createDataFrame(
        [(w, p, start, 1, 5, start) for w, p in demands] + [("W", "A", start + dt.timedelta(1), 1, 8, start), (None, "A", start, 1, 1, start)],
        "warehouse_id string, product_id string, snapshot_date date, quantity_available int, reorder_threshold int, "
        "loaded_at date")
    products = spark.createDataFrame([("A", "S"), ("B", "none"), ("C", None)], "product_id string, supplier_id string")
    found = supply.reorder_levels(inventory, spark.createDataFrame(rows, SHIPMENTS), products, service_level).collect()
    every = leads["S"] + leads[None]
    expected = {pair: plain_level(week, leads["S"] if pair[1] == "A" else every, service_level) for pair, week in demands.items()}
    assert {(r.warehouse_id, r.product_id): r.reorder_level for r in found} == {k: v[1] for k, v in expected.items()}
    assert all(r.expected_demand == pytest.approx(expected[r.warehouse_id, r.product_id][0]) for r in found)
    assert {(r.warehouse_id, r.product_id): r.reorder_threshold for r in found}["W", "A"] == 8


def test_subtotals_add_up_and_missing_values_stay_apart(spark):
    a, b = dt.date(2026, 3, 10), None
    stores = {"S1": "West", "S2": " west", "S3": None}
    products = {"P1": "Toys", "P2": "TOYS", "P3": "Food"}
    sales = [("S1", "P1", a, 2, Decimal("3.00")), ("S1", "P1", a, None, None), ("S2", "P2", a, 1, Decimal("1.00")),
             ("S3", "P3", b, 1, Decimal("5.00")), (None, "P1", a, 1, Decimal("7.00")), ("gone", None, b, 4, Decimal("9.00"))]
    standard = {"West": "West", " west": "West", "Toys": "Toys", "TOYS": "Toys", "Food": "Food", None: None}
    spellings = spark.createDataFrame(
        [(t, c, v, standard[v]) for t, c, vs in (("raw_stores", "region", ("West", " west")),
                                                 ("raw_products", "category", ("Toys", "TOYS", "Food"))) for v in vs],
        "table_name string, column_name string, value string, standard_value string")
    found = reports.sales_drilldown(
        spark.createDataFrame(sales, "store_id string, product_id string, sale_date date, quantity_sold int, "
                                     "sale_amount decimal(10,2)"),
        spark.createDataFrame(list(stores.items()), "store_id string, region string"),
        spark.createDataFrame(list(products.items()), "product_id string, category string"), spellings)
    expected = defaultdict(list)
    for store, product, day, units, revenue in sales:
        region, category = standard[stores.get(store)], standard[products.get(product)]
        for place in (("all", None, None), ("region", region, None), ("store", region, store)):
            for kind in (("all", None), ("category", category)):
                for time in (("all", None), ("date", day)):
                    expected[*place, *kind, *time].append((store, product, units or 0, revenue or 0))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        str((*key, len(rows), sum(r[2] for r in rows), sum((r[3] for r in rows), Decimal("0.00")),
             len({r[0] for r in rows} - {None}), len({r[1] for r in rows} - {None}))) for key, rows in expected.items())


def test_subtotals_do_not_repeat_sales_for_every_count(spark, capsys):
    sales = spark.createDataFrame([("S", "P", dt.date(2026, 3, 10), 2, Decimal("3.00"))],
                                  "store_id string, product_id string, sale_date date, quantity_sold int, sale_amount decimal(10,2)")
    names = "store_id string, region string", "product_id string, category string"
    stores, products = (spark.createDataFrame([row], schema) for row, schema in zip((("S", "West"), ("P", "Toys")), names))
    spellings = spark.createDataFrame([("raw_stores", "region", "West", "West"), ("raw_products", "category", "Toys", "Toys")],
                                      "table_name string, column_name string, value string, standard_value string")
    found = reports.sales_drilldown(sales, stores, products, spellings)
    assert found.count() == 12
    found.explain()
    # Spark numbers the copies of a row by this column when one query counts several kinds of distinct values.
    assert "gid#" not in capsys.readouterr().out
