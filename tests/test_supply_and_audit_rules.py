"""Rules of the supply reports, audits and the forecast check, on hand-made rows."""

import datetime as dt
from decimal import Decimal

from shelfwise.plans import audits, checks, estimates, supply
from shelfwise.schemas import ENTITIES, SALES


def day(n):
    return dt.date(2026, 3, n)


def load(n):
    return dt.datetime(2026, 3, n)


def test_lead_time_separates_supplier_from_carrier(spark):
    leads = [("A", "slow", 9), ("A", "slow", 9), ("B", "slow", 3), ("B", None, 1), (None, None, 1), ("A", "slow", None)]
    rows = [(s, c, day(1), n and day(1 + n)) for s, c, n in leads]
    shipments = spark.createDataFrame(
        rows, "supplier_id string, carrier string, shipment_date date, actual_delivery_date date")
    found = {r.supplier_id: tuple(r)[1:] for r in supply.supplier_lead_time(shipments).collect()}
    assert found == {"A": (2, 9.0, 9, 9, 9, 9, 7.0), "B": (2, 2.0, 1, 1, 3, 3, 4.0), None: (1, 1.0, 1, 1, 1, 1, 1.0)}


def test_a_shipment_takes_the_stock_state_of_its_day(spark):
    inventory = spark.createDataFrame(
        [("W", "P", day(2), 0, 5, load(3)), ("W", "P", day(2), 9, 5, load(2)), ("W", "P", day(4), 3, 5, load(5)),
         ("W", "P", day(6), 9, 5, load(7)), ("W", "P", day(8), None, 5, load(9)), ("W", None, day(1), 9, 5, load(2))],
        "warehouse_id string, product_id string, snapshot_date date, quantity_available int, "
        "reorder_threshold int, loaded_at timestamp_ntz")
    shipments = spark.createDataFrame(
        [("W", "P", day(1), 1, True), ("W", "P", day(2), 3, True), ("W", "P", day(3), -1, False),
         ("W", "P", day(4), None, False), ("W", "P", day(7), 0, False), ("W", "P", day(9), 0, False),
         ("W", None, day(9), 0, False), (None, "P", None, 0, False)],
        "warehouse_id string, product_id string, shipment_date date, delivery_delay_days int, is_late_delivery boolean")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in supply.late_deliveries_by_stock(shipments, inventory).collect()}
    assert found == {
        ("W", "unknown"): (3, 3, 1, Decimal("0.3333"), Decimal("0.33")),
        ("W", "out"): (2, 2, 1, Decimal("0.5000"), Decimal("1.00")),
        ("W", "low"): (1, 0, 0, None, None),
        ("W", "ok"): (1, 1, 0, Decimal("0.0000"), Decimal("0.00")),
        (None, "unknown"): (1, 1, 0, Decimal("0.0000"), Decimal("0.00"))}


def test_transfers_cover_the_largest_shortages_first(spark):
    over = {"P": {"a": 5, "b": 8, "c": -8, "d": -3, "e": -9, "f": 0}, "Q": {"a": 4, "b": 4}, "R": {"a": 2, "b": -2}}
    rows = [(w, p, day(1), 10 + n, 10, load(1)) for p, stock in over.items() for w, n in stock.items()]
    rows += [("a", "P", day(2), 15, 10, load(2)), ("z", "R", day(1), None, 10, load(1))]
    inventory = spark.createDataFrame(rows, "warehouse_id string, product_id string, snapshot_date date, "
                                            "quantity_available int, reorder_threshold int, loaded_at timestamp_ntz")
    assert {tuple(r) for r in supply.stock_transfer_plan(inventory).collect()} == {
        ("P", "b", "e", 8), ("P", "a", "e", 1), ("P", "a", "c", 4), ("R", "a", "b", 2)}


def test_amounts_off_by_more_than_a_cent_are_listed(spark):
    rows = [("exact", 2, "10.00", "10.00", "18.00"), ("cent", 2, "10.00", "10.00", "18.01"),
            ("missed", 2, "10.00", "10.00", "20.00"), ("return", -1, "0.50", "1.00", "-0.30"),
            ("unknown", 1, "1.00", None, "9.00")]
    sales = spark.createDataFrame(
        [(i, "S", n, *(x and Decimal(x) for x in amounts)) for i, n, *amounts in rows],
        "transaction_id string, store_id string, quantity_sold int, unit_price decimal(10,2), "
        "discount_pct decimal(5,2), sale_amount decimal(10,2)")
    found = {r.transaction_id: (r.expected_amount, r.difference, r.discount_missed)
             for r in audits.sale_amount_audit(sales).collect()}
    assert found == {"missed": (Decimal("18.00"), Decimal("2.00"), True),
                     "return": (Decimal("-0.50"), Decimal("0.20"), False)}


def test_restated_revenue_follows_each_load(spark):
    def sale(key, date, amount, loaded):
        return {"transaction_id": key, "transaction_timestamp": dt.datetime(2026, 3, date), "sale_amount": amount,
                "ingested_at": dt.datetime(2026, 3, loaded, tzinfo=dt.timezone.utc), "source_file": "t"}
    rows = [sale("a", 1, 10.0, 2), sale("b", 1, 5.0, 2), sale("a", 2, 12.0, 3), sale("b", 1, 5.0, 4),
            sale(None, 2, None, 4)]
    names = SALES.raw_schema.fieldNames()
    raw = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SALES.raw_schema)
    found = {(r.as_of.day, r.sale_date.day): (r.transactions, int(r.revenue), int(r.change))
             for r in audits.sales_restatement(raw).collect()}
    assert found == {(2, 1): (2, 15, 15), (3, 1): (1, 5, -10), (4, 1): (1, 5, 0), (3, 2): (1, 12, 12), (4, 2): (2, 12, 0)}


def test_spellings_share_the_most_frequent_form(spark):
    carriers = ["FastShip"] * 2 + [" FastShip ", "fastship", "FASTSHIP", "Fast-Ship", " \t", None, "B  x", "b x"]
    raw = {e: spark.createDataFrame([], ENTITIES[e].raw_schema) for e in ENTITIES}
    raw["shipments"] = spark.createDataFrame([(c,) for c in carriers], "carrier string")
    found = {r.value: (r.row_count, r.standard_value) for r in audits.standardise_text_values(raw).collect()}
    assert found == {"FastShip": (2, "FastShip"), " FastShip ": (1, "FastShip"), "fastship": (1, "FastShip"),
                     "FASTSHIP": (1, "FastShip"), "Fast-Ship": (1, "Fast-Ship"), " \t": (1, None),
                     "B  x": (1, "B x"), "b x": (1, "B x")}


def test_forecast_is_checked_on_days_it_did_not_see(spark):
    def sales(last):
        rows = [("S", "P", day(n), 10) for n in range(10, 15)] + [("S", "P", day(15), last), ("S", "P", day(16), last)]
        return spark.createDataFrame(rows + [("new", "P", day(16), None)],
                                     "store_id string, product_id string, sale_date date, quantity_sold int")
    found = {r.store_id: tuple(r)[1:] for r in estimates.forecast_accuracy(sales(12)).collect()}
    assert found["new"] == (0, 0.0, 0.0, 0.0)
    assert found["S"][:3] == (24, 20.0, 2.0) and abs(found["S"][3] - (12 - 50 / 7)) < 1e-9
    assert estimates.forecast_accuracy(sales(99)).where("store_id = 'S'").first().forecast_units == 20.0


def test_bad_rows_are_quarantined_and_good_rows_stay_unchanged(spark):
    raw = {e: spark.createDataFrame([], ENTITIES[e].raw_schema) for e in ENTITIES}
    names = ENTITIES["stores"].raw_schema.fieldNames()
    rows = [{"store_id": i, "store_open_date": d, "ingested_at": load(2), "source_file": "f"}
            for i, d in [("S1", "5/3/2020"), ("S2", "2020-03-05"), (None, " 05/03/2020"), (None, None)]]
    raw["stores"] = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ENTITIES["stores"].raw_schema)
    bad, good = checks.validate_raw_records(raw)
    assert {(r.reason, r.bad_rows) for r in checks.summarize_quarantine(bad).collect()} == {
        ("null_key", 2), ("bad_date", 2)}
    assert good["stores"].collect() == raw["stores"].where("store_id = 'S1'").collect()
