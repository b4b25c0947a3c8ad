"""The declared assertions of the models, and reports built from them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import NumericType

from shelfwise.functions.typing import try_day_first_date, try_iso_date
from shelfwise.operators import quality
from shelfwise.plans.staging import STAGING_MODELS
from shelfwise.schemas import ENTITIES

# Declared uniqueness assertions: (model, column).
UNIQUE = [
    ("stg_products", "product_id"), ("stg_suppliers", "supplier_id"),
    ("stg_warehouses", "warehouse_id"), ("stg_stores", "store_id"),
    ("stg_shipments", "shipment_id"), ("stg_sales", "transaction_id"),
    ("dim_products", "product_id"), ("dim_suppliers", "supplier_id"),
    ("dim_warehouses", "warehouse_id"), ("dim_stores", "store_id"),
    ("fact_sales", "transaction_id"), ("fact_shipments", "shipment_id"),
]

# Declared not-null assertions: model -> columns.
NOT_NULL = [
    ("stg_products", ("product_id", "supplier_id", "unit_price")),
    ("stg_suppliers", ("supplier_id", "supplier_name")),
    ("stg_warehouses", ("warehouse_id", "city")),
    ("stg_stores", ("store_id", "region")),
    ("stg_inventory", ("warehouse_id", "product_id", "snapshot_date", "quantity_available",
                       "is_low_stock")),
    ("stg_shipments", ("shipment_id", "carrier", "is_late_delivery")),
    ("stg_sales", ("transaction_id", "sale_amount", "quantity_sold")),
    ("dim_products", ("product_id", "supplier_id")),
    ("dim_suppliers", ("supplier_id",)),
    ("dim_warehouses", ("warehouse_id",)),
    ("dim_stores", ("store_id",)),
    ("fact_sales", ("transaction_id", "store_id", "product_id", "sale_amount")),
    ("fact_inventory", ("warehouse_id", "product_id", "snapshot_date")),
    ("fact_shipments", ("shipment_id", "is_late_delivery")),
]

# Accepted store regions.
REGIONS = ("West", "East", "South", "North", "Midwest")

# Declared accepted-values assertions: (model, column, accepted values).
ACCEPTED = [
    ("stg_stores", "region", REGIONS),
    ("stg_inventory", "is_low_stock", (True, False)),
    ("stg_shipments", "is_late_delivery", (True, False)),
]

# Freshness limits in days (warn, error): master lists change slowly.
FRESHNESS_LIMITS = {
    "raw_products": (7, 30), "raw_suppliers": (7, 30), "raw_warehouses": (7, 30),
    "raw_stores": (7, 30), "raw_inventory": (1, 3), "raw_shipments": (1, 3), "raw_sales": (1, 3),
}


def unique_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    return quality.unique_violations(models, UNIQUE)


def not_null_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    return quality.not_null_counts(models, NOT_NULL)


def accepted_values_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    return quality.accepted_values_violations(models, ACCEPTED)


def source_freshness(raw: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    stamps = {f"raw_{name}": raw[name].select("ingested_at") for name in
              ("suppliers", "warehouses", "stores", "products", "inventory", "shipments", "sales")}
    return quality.freshness(stamps, FRESHNESS_LIMITS, as_of)


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """All 49 assertions: failures and pass/fail; failing checks never stop the run."""
    frames = []
    for m, c in UNIQUE:
        frames.append(quality.duplicated_values(models[m], c)
                      .agg(F.count(F.lit(1)).alias("failures"))
                      .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                              F.lit("unique").alias("check"), "failures"))
    frames.append(quality.not_null_counts(models, NOT_NULL)
                  .select("model", "column_name", F.lit("not_null").alias("check"),
                          F.col("null_rows").alias("failures")))
    for m, c, vals in ACCEPTED:
        frames.append(quality.outside_values(models[m], c, vals)
                      .agg(F.count(F.lit(1)).alias("failures"))
                      .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                              F.lit("accepted_values").alias("check"), "failures"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("model", "column_name", "check", F.col("failures").cast("long"),
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def inventory_key_duplicates(fact_inventory: DataFrame) -> DataFrame:
    keys = ["snapshot_date", "warehouse_id", "product_id"]
    return (fact_inventory.where(F.col("snapshot_date").isNotNull() & F.col("warehouse_id").isNotNull()
                                 & F.col("product_id").isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


# Foreign keys: (source model, column, target model, target column).
RELATIONS = [
    ("fact_sales", "store_id", "dim_stores", "store_id"),
    ("fact_sales", "product_id", "dim_products", "product_id"),
    ("fact_inventory", "warehouse_id", "dim_warehouses", "warehouse_id"),
    ("fact_inventory", "product_id", "dim_products", "product_id"),
    ("fact_shipments", "warehouse_id", "dim_warehouses", "warehouse_id"),
    ("fact_shipments", "store_id", "dim_stores", "store_id"),
    ("fact_shipments", "product_id", "dim_products", "product_id"),
    ("stg_products", "supplier_id", "dim_suppliers", "supplier_id"),
]


def orphan_references(models: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct values of each foreign key with no matching dimension row.

    The source is first reduced to (value, rows) so that the anti-join moves
    one row per distinct value, however skewed the fact is.
    """
    frames = []
    for src, col, tgt, tcol in RELATIONS:
        values = (models[src].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v"))
                  .agg(F.count(F.lit(1)).alias("_rows")))
        keys = models[tgt].select(F.col(tcol).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        orphans = values.join(keys, "_v", "left_anti")
        frames.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                                  F.count(F.lit(1)).alias("orphan_values"))
                      .select(F.lit(src).alias("source"), F.lit(col).alias("column_name"),
                              F.lit(tgt).alias("target"), "orphan_rows", "orphan_values"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_version_audit(raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, exact-distinct rows, distinct keys (NULL key counts once), staged rows."""
    frames = []
    for name, model in (("suppliers", "stg_suppliers"), ("warehouses", "stg_warehouses"),
                        ("stores", "stg_stores"), ("products", "stg_products"),
                        ("inventory", "stg_inventory"), ("shipments", "stg_shipments"),
                        ("sales", "stg_sales")):
        df = raw[name]
        # A struct is never NULL itself, so rows with NULL fields still count.
        everything = F.struct(*df.columns)
        key = F.struct(*ENTITIES[name].key)
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"),
                             F.count_distinct(everything).alias("distinct_rows"),
                             F.count_distinct(key).alias("distinct_keys"),
                             F.lit(None).cast("long").alias("staged_rows"))
                      .withColumn("table_name", F.lit(f"raw_{name}")))
        frames.append(staged[model].agg(F.count(F.lit(1)).alias("staged_rows"))
                      .select(F.lit(f"raw_{name}").alias("table_name"),
                              *[F.lit(None).cast("long").alias(c)
                                for c in ("rows", "distinct_rows", "distinct_keys")],
                              "staged_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("table_name").agg(*[F.max(c).alias(c) for c in
                                           ("rows", "distinct_rows", "distinct_keys", "staged_rows")])


def late_arrival_report(raw_sales: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Rows whose load date is two or more days after their business date."""
    def late(df: DataFrame, business: object, table: str) -> DataFrame:
        load_date = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                                 F.col("ingested_at").cast("timestamp_ntz")))
        d = df.select(F.datediff(load_date, business).alias("days_late"))
        return (d.where(F.col("days_late") >= 2).groupBy("days_late")
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(table).alias("table_name"), F.col("days_late").cast("int"), "rows"))
    return late(raw_sales, F.to_date(F.col("transaction_timestamp")), "raw_sales").unionByName(
        late(raw_inventory, try_iso_date(F.col("snapshot_date")), "raw_inventory"))


def _unfit_number(name: str, df: DataFrame) -> Column:
    """True when the staged column of any number can't hold it: too large, infinite or not a number."""
    staged = next(model for entity, model in STAGING_MODELS.values() if entity == name)(df).schema
    unfit = F.lit(False)
    for f in ENTITIES[name].source_schema:
        if isinstance(f.dataType, NumericType):
            unfit = unfit | (F.col(f.name).isNotNull() & F.col(f.name).try_cast(staged[f.name].dataType).isNull())
    return unfit


def validate_raw_records(raw: Mapping[str, DataFrame], numbers: bool = False
                         ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split raw rows into (quarantined rows with a reason, unchanged good rows per entity).

    Reasons: ``null_key`` (key NULL), ``bad_date`` (a present date text that
    does not parse), ``null_stamp`` and, with ``numbers``, ``bad_number`` (a
    number that its staged column can't hold). A row with two faults appears
    under both reasons; ``fault`` counts a row's reasons from 0.
    """
    date_cols = {"stores": [("store_open_date", True)], "inventory": [("snapshot_date", False)],
                 "shipments": [("shipment_date", False), ("expected_delivery_date", False),
                               ("actual_delivery_date", False)]}
    quarantined, good = [], {}
    for name, entity in ENTITIES.items():
        df = raw[name]
        null_key = F.lit(False)
        for k in entity.key:
            null_key = null_key | F.col(k).isNull()
        bad_date = F.lit(False)
        for c, day_first in date_cols.get(name, []):
            parsed = try_day_first_date(F.col(c)) if day_first else try_iso_date(F.col(c))
            bad_date = bad_date | (F.col(c).isNotNull() & parsed.isNull())
        reasons = F.filter(F.array(F.when(null_key, F.lit("null_key")),
                                   F.when(bad_date, F.lit("bad_date")),
                                   F.when(F.col("ingested_at").isNull(), F.lit("null_stamp")),
                                   F.when(_unfit_number(name, df) if numbers else F.lit(False), F.lit("bad_number"))),
                           lambda r: r.isNotNull())
        bad = (df.withColumn("_reasons", reasons).where(F.size("_reasons") > 0)
                 .select(F.lit(f"raw_{name}").alias("table_name"), "source_file",
                         F.posexplode("_reasons").alias("fault", "reason"),
                         F.to_json(F.struct(*entity.source_columns)).alias("record"),
                         "ingested_at"))
        quarantined.append(bad)
        good[name] = df.where(F.size(reasons) == 0)
    q = quarantined[0]
    for f in quarantined[1:]:
        q = q.unionByName(f)
    return q, good


def summarize_quarantine(quarantined: DataFrame) -> DataFrame:
    return (quarantined.groupBy("table_name", "source_file", "reason")
            .agg(F.count(F.lit(1)).alias("bad_rows")))
