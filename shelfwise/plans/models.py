"""The fourteen models wired together as lazy DataFrames.

``model_frames`` builds the whole star schema from raw DataFrames in one
logical plan per model; reports use it so that Catalyst prunes every column
and row they do not need. Stored builds live in :mod:`shelfwise.plans.builds`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfwise.plans import marts, staging

STAGING_ORDER = ("stg_products", "stg_suppliers", "stg_warehouses", "stg_stores",
                 "stg_inventory", "stg_shipments", "stg_sales")
MART_ORDER = ("dim_products", "dim_suppliers", "dim_warehouses", "dim_stores",
              "fact_sales", "fact_inventory", "fact_shipments")
MODEL_ORDER = STAGING_ORDER + MART_ORDER

# Model -> the raw entities that feed it.
MODEL_SOURCES = {
    "stg_products": ("products",), "stg_suppliers": ("suppliers",),
    "stg_warehouses": ("warehouses",), "stg_stores": ("stores",),
    "stg_inventory": ("inventory",), "stg_shipments": ("shipments",), "stg_sales": ("sales",),
    "dim_products": ("products", "suppliers"), "dim_suppliers": ("suppliers",),
    "dim_warehouses": ("warehouses",), "dim_stores": ("stores",),
    "fact_sales": ("sales",), "fact_inventory": ("inventory",),
    "fact_shipments": ("shipments", "products", "suppliers"),
}

# Key each model is maintained on; None means no key (rows are only added).
MODEL_KEYS: dict[str, tuple[str, ...]] = {
    "stg_products": ("product_id",), "stg_suppliers": ("supplier_id",),
    "stg_warehouses": ("warehouse_id",), "stg_stores": ("store_id",),
    "stg_inventory": ("warehouse_id", "product_id", "snapshot_date"),
    "stg_shipments": ("shipment_id",), "stg_sales": ("transaction_id",),
    "dim_products": ("product_id",), "dim_suppliers": ("supplier_id",),
    "dim_warehouses": ("warehouse_id",), "dim_stores": ("store_id",),
    "fact_sales": ("transaction_id",),
    "fact_inventory": ("warehouse_id", "product_id", "snapshot_date"),
    "fact_shipments": ("shipment_id",),
}

# Column holding the load stamp of each model.
STAMP_COLUMN = {m: ("loaded_at" if m.startswith("fact_") else "ingested_at") for m in MODEL_ORDER}

LAYER = {m: ("staging" if m.startswith("stg_") else "marts") for m in MODEL_ORDER}


def staging_frames(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: fn(raw[entity]) for name, (entity, fn) in staging.STAGING_MODELS.items()}


def mart_frames(stg: Mapping[str, DataFrame], dim_products: DataFrame | None = None
                ) -> dict[str, DataFrame]:
    dp = marts.dim_products(stg["stg_products"], stg["stg_suppliers"])
    return {
        "dim_products": dp,
        "dim_suppliers": marts.dim_suppliers(stg["stg_suppliers"]),
        "dim_warehouses": marts.dim_warehouses(stg["stg_warehouses"]),
        "dim_stores": marts.dim_stores(stg["stg_stores"]),
        "fact_sales": marts.fact_sales(stg["stg_sales"]),
        "fact_inventory": marts.fact_inventory(stg["stg_inventory"]),
        "fact_shipments": marts.fact_shipments(stg["stg_shipments"],
                                               dp if dim_products is None else dim_products),
    }


def model_frames(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All fourteen models as lazy DataFrames over the given raw DataFrames."""
    stg = staging_frames(raw)
    return {**stg, **mart_frames(stg)}
