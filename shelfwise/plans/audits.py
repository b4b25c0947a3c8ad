"""Audits of what was loaded: sale amounts, restated revenue and spellings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

from shelfwise.functions.typing import money, utc_ntz
from shelfwise.operators.dedup import latest_per_key
from shelfwise.schemas import SALES

CENT = Decimal("0.01")
# Columns with free spellings, by entity.
SPELLED_COLUMNS = {
    "products": ("category", "brand"),
    "suppliers": ("category", "country"),
    "warehouses": ("city", "state"),
    "stores": ("city", "state", "region"),
    "shipments": ("carrier",),
}


def count_both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of both sides, with the number of times that ``_left`` and ``_right`` hold each.

    NULL equals NULL. Equal rows are counted before they are exchanged.
    """
    sides = [side.select(*left.columns, F.lit(n).alias("_left"), F.lit(1 - n).alias("_right"))
             for side, n in ((left, 1), (right, 0))]
    return sides[0].unionByName(sides[1]).groupBy(*left.columns).agg(
        F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))


def sale_amount_audit(stg_sales: DataFrame) -> DataFrame:
    """Sales whose amount is more than a cent away from quantity times price after discount."""
    full = F.col("quantity_sold").cast(DecimalType(10, 0)) * F.col("unit_price")
    discounted = full * (F.lit(Decimal(100)) - F.col("discount_pct")) * F.lit(CENT)
    amount = F.col("sale_amount")
    return (stg_sales.dropna(subset=["transaction_id", "quantity_sold", "unit_price", "discount_pct", "sale_amount"])
            .withColumn("expected_amount", F.round(discounted, 2).cast(DecimalType(22, 2)))
            .withColumn("difference", (amount - F.col("expected_amount")).cast(DecimalType(22, 2)))
            .where(F.abs("difference") > F.lit(CENT))
            .select("transaction_id", "store_id", "sale_amount", "expected_amount", "difference",
                    (F.abs(amount - full) <= F.lit(CENT)).alias("discount_missed")))


def sales_restatement(raw_sales: DataFrame) -> DataFrame:
    """Transactions and revenue of every sale date as they were known after each load.

    A version of a transaction counts from its own load up to the next load
    that sends it again. Only these two changes are summed, per date and load,
    instead of building the sales once for every load.
    """
    sent = latest_per_key(raw_sales, [*SALES.key, "ingested_at"], SALES.tie_break)
    again = F.lead("ingested_at").over(Window.partitionBy(*SALES.key).orderBy("ingested_at"))
    amount = F.coalesce(money(F.col("sale_amount")), F.lit(0)).cast(DecimalType(20, 2))
    versions = sent.select(F.to_date(F.col("transaction_timestamp").cast("timestamp_ntz")).alias("sale_date"),
                           F.col("ingested_at").alias("load"), again.alias("again"), amount.alias("amount"))
    changes = (versions.where("sale_date IS NOT NULL")
               .select("sale_date", F.explode(F.array(
                   F.struct("load", F.lit(1).alias("n"), "amount"),
                   F.struct(F.col("again").alias("load"), F.lit(-1).alias("n"),
                            (-F.col("amount")).alias("amount")))).alias("c"))
               .where("c.load IS NOT NULL")
               .groupBy("sale_date", "c.load")
               .agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("change")))
    # One row per date and load from here on.
    date = Window.partitionBy("sale_date").orderBy("load")
    known = changes.select("sale_date", "load", "change", F.sum("n").over(date).alias("transactions"),
                           F.sum("change").over(date).alias("revenue"), F.lead("load").over(date).alias("until"))
    loads = [r[0] for r in raw_sales.select(F.unix_micros("ingested_at")).distinct().collect()]
    every = F.transform(F.array(*map(F.lit, loads)).cast("array<bigint>"), F.timestamp_micros)
    held = F.filter(every, lambda x: (x >= F.col("load")) & (F.col("until").isNull() | (x < F.col("until"))))
    return (known.where("transactions > 0").withColumn("at", F.explode(held))
            .select(utc_ntz(F.col("at")).alias("as_of"), "sale_date", "transactions",
                    F.col("revenue").cast(DecimalType(20, 2)).alias("revenue"),
                    F.when(F.col("at") == F.col("load"), F.col("change")).otherwise(0)
                    .cast(DecimalType(20, 2)).alias("change")))


def standardise_text_values(raw: dict[str, DataFrame]) -> DataFrame:
    """A standard form for every spelling: the most frequent one among those that differ in case or spaces."""
    counted = None
    for entity, columns in SPELLED_COLUMNS.items():
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
        found = (raw[entity].select(cells.alias("c")).where("c.value IS NOT NULL")
                 .groupBy(F.lit(f"raw_{entity}").alias("table_name"), "c.column_name", "c.value")
                 .agg(F.count(F.lit(1)).alias("row_count")))
        counted = found if counted is None else counted.unionByName(found)
    # (?U): any Unicode white space.
    tidy = F.trim(F.regexp_replace("value", r"(?U)\s+", " "))
    same = Window.partitionBy("table_name", "column_name", "_folded")
    form = Window.partitionBy("table_name", "column_name", "_folded", "_tidy")
    return (counted.withColumn("_tidy", tidy).withColumn("_folded", F.lower("_tidy"))
            .withColumn("_rows", F.sum("row_count").over(form))
            .withColumn("_best", F.min(F.struct((-F.col("_rows")).alias("rows"), "_tidy")).over(same))
            .select("table_name", "column_name", "value", "row_count",
                    F.nullif(F.col("_best._tidy"), F.lit("")).alias("standard_value")))
