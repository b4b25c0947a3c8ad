"""Jobs over the landing listing and the raw tables' load columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.functions.typing import utc_ntz
from shelfwise.schemas import ENTITIES, FILE_ENTITIES
from shelfwise.sources.landing import not_yet_loaded, route_objects
from shelfwise.sources.raw import read_raw, read_table


def route_source_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_objects(read_table(spark, tables_dir, "source_objects"))


def detect_new_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = route_objects(read_table(spark, tables_dir, "source_objects"))
    loaded = None
    for e in FILE_ENTITIES:
        part = read_raw(spark, tables_dir, e).select("source_file")
        loaded = part if loaded is None else loaded.unionByName(part)
    return not_yet_loaded(routed, loaded)


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per loaded input and load time, over the seven raw tables."""
    out = None
    for name, e in ENTITIES.items():
        f = (read_raw(spark, tables_dir, name).groupBy("source_file", "ingested_at")
             .agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(e.raw_table).alias("table_name"), "source_file",
                     utc_ntz(F.col("ingested_at")).alias("load_time"), "record_count",
                     F.lit(e.no_of_columns).alias("no_of_columns")))
        out = f if out is None else out.unionByName(f)
    return out
