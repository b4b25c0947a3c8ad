"""Shared plumbing of the jobs: raw inputs, model frames and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.builds import build_all
from shelfwise.plans.models import MODEL_ORDER, model_frames
from shelfwise.session import new_workspace
from shelfwise.sources.raw import read_all_raw
from shelfwise.storage import TableStore

# Models each model reads, directly or through another model.
DEPENDS_ON = {
    "dim_products": ("stg_products", "stg_suppliers"),
    "dim_suppliers": ("stg_suppliers",), "dim_warehouses": ("stg_warehouses",),
    "dim_stores": ("stg_stores",), "fact_sales": ("stg_sales",),
    "fact_inventory": ("stg_inventory",),
    "fact_shipments": ("stg_shipments", "dim_products", "stg_products", "stg_suppliers"),
}


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_all_raw(spark, tables_dir)


def models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All fourteen models as lazy frames over the raw tables (nothing stored)."""
    return model_frames(read_all_raw(spark, tables_dir))


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, label))


def with_dependencies(targets) -> list[str]:
    wanted = set(targets)
    for t in targets:
        wanted.update(DEPENDS_ON.get(t, ()))
    return [m for m in MODEL_ORDER if m in wanted]


def build_stored(spark: SparkSession, tables_dir: str, targets=MODEL_ORDER, label: str = "build") -> TableStore:
    """Full build of ``targets`` (and what they read) into a fresh store."""
    store = new_store(spark, label)
    build_all(store, read_all_raw(spark, tables_dir), with_dependencies(targets), incremental=False)
    return store
