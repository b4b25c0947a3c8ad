"""Declared schemas of the seven source entities and their staging keys.

Ids are text and never guessed from content. Every raw table ends in the two
load columns ``ingested_at`` (load time, stored as a UTC instant) and
``source_file`` (the input it came from).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Entity:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    # Tie-break order after the load stamp when picking the latest version.
    tie_break: tuple[str, ...]
    deduplicated: bool = True

    @property
    def source_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def source_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(self.source_schema.fields + [
            T.StructField("ingested_at", T.TimestampType(), True),
            T.StructField("source_file", T.StringType(), True),
        ])

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def no_of_columns(self) -> int:
        """Source columns plus the load stamp, as recorded in the manifest."""
        return len(self.columns) + 1


S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()

SUPPLIERS = Entity(
    "suppliers",
    (("supplier_id", S), ("supplier_name", S), ("category", S), ("country", S)),
    key=("supplier_id",),
    tie_break=("supplier_name", "category", "country"),
)
WAREHOUSES = Entity(
    "warehouses",
    (("warehouse_id", S), ("city", S), ("state", S)),
    key=("warehouse_id",),
    tie_break=("city", "state"),
    deduplicated=False,
)
STORES = Entity(
    "stores",
    (("store_id", S), ("store_name", S), ("city", S), ("state", S), ("region", S),
     ("store_open_date", S)),
    key=("store_id",),
    tie_break=("store_name", "city", "state", "region", "store_open_date"),
)
PRODUCTS = Entity(
    "products",
    (("product_id", S), ("product_name", S), ("category", S), ("brand", S),
     ("supplier_id", S), ("unit_price", D)),
    key=("product_id",),
    tie_break=("product_name", "category", "brand", "supplier_id", "unit_price"),
)
INVENTORY = Entity(
    "inventory",
    (("warehouse_id", S), ("product_id", S), ("quantity_available", L),
     ("reorder_threshold", L), ("snapshot_date", S)),
    key=("warehouse_id", "product_id", "snapshot_date"),
    tie_break=("quantity_available", "reorder_threshold"),
)
SHIPMENTS = Entity(
    "shipments",
    (("shipment_id", S), ("warehouse_id", S), ("store_id", S), ("product_id", S),
     ("quantity_shipped", L), ("shipment_date", S), ("expected_delivery_date", S),
     ("actual_delivery_date", S), ("carrier", S)),
    key=("shipment_id",),
    tie_break=("warehouse_id", "store_id", "product_id", "quantity_shipped", "shipment_date",
               "expected_delivery_date", "actual_delivery_date", "carrier"),
)
SALES = Entity(
    "sales",
    (("transaction_id", S), ("store_id", S), ("product_id", S), ("quantity_sold", L),
     ("unit_price", D), ("discount_pct", D), ("sale_amount", D), ("transaction_timestamp", TS)),
    key=("transaction_id",),
    tie_break=("sale_amount", "store_id", "product_id", "quantity_sold", "unit_price",
               "discount_pct", "transaction_timestamp"),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in
                               (SUPPLIERS, WAREHOUSES, STORES, PRODUCTS, INVENTORY, SHIPMENTS, SALES)}

# Entities that arrive as CSV or JSON files in the landing bucket.
FILE_ENTITIES = ("products", "suppliers", "warehouses", "inventory", "shipments")
