"""Explicit reload of inputs whose content changed after they were landed.

Load-once skips an input whose name was seen before, so an edited file is
only picked up when it is named here. Its landing output is rewritten with a
new load stamp and its rows in the raw table are replaced, never added to.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType

from shelfwise.functions.typing import utc_instant
from shelfwise.schemas import ENTITIES
from shelfwise.sources.landing import land, land_empty, landed_outputs, read_inputs, stamp
from shelfwise.sources.bulk import read_landed
from shelfwise.storage import TableStore


def _per_input(df: DataFrame, price: str | None) -> DataFrame:
    value = F.col(price) if price else F.lit(0)
    return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                         F.sum(value.cast(DecimalType(20, 6))).alias("price_sum"))


def reload_inputs(spark: SparkSession, keys: Sequence[str], bucket_root: str, landing_root: str,
                  manifest_path: str, store: TableStore, entity: str, now: datetime,
                  price_column: str | None = "unit_price") -> DataFrame:
    """Re-land ``keys`` and replace their rows in the raw table; report old and new rows."""
    ent = ENTITIES[entity]
    keys = list(keys)
    table = ent.raw_table
    before = store.read("raw", table)
    old = _per_input(before.where(F.col("source_file").isin(keys)), price_column).checkpoint(eager=True)
    csv_keys = [k for k in keys if k.endswith(".csv")]
    json_keys = [k for k in keys if k.endswith(".json")]
    incoming = stamp(read_inputs(spark, bucket_root, entity, csv_keys, json_keys), now)
    filled = {r.source_file for r in incoming.select("source_file").distinct().collect()}
    land(incoming, landing_root, entity)
    land_empty(spark, landing_root, entity, set(keys) - filled)
    outputs = landed_outputs(spark, landing_root, entity)
    fresh = (read_landed(spark, landing_root, entity, [outputs[k] for k in keys if k in filled])
             if filled else before.limit(0))
    store.replace_rows(F.col("source_file").isin(keys), fresh, "raw", table)
    new = _per_input(fresh, price_column)
    requested = spark.createDataFrame([(k,) for k in keys], "source_file string")
    (requested.join(new, "source_file", "left")
        .select("source_file", F.lit(entity).alias("entity"), F.coalesce("rows", F.lit(0)).cast("long").alias("record_count"),
                F.lit(ent.no_of_columns).alias("no_of_columns"), utc_instant(now).alias("load_time"))
        .write.mode("append").parquet(manifest_path))
    j = (requested.join(old.select("source_file", F.col("rows").alias("old_rows"),
                                   F.col("price_sum").alias("_old_sum")), "source_file", "left")
                  .join(new.select("source_file", F.col("rows").alias("new_rows"),
                                   F.col("price_sum").alias("_new_sum")), "source_file", "left"))
    return j.select("source_file", F.coalesce("old_rows", F.lit(0)).cast("long").alias("old_rows"),
                    F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
                    F.round(F.coalesce("_new_sum", F.lit(0)) - F.coalesce("_old_sum", F.lit(0)), 2)
                    .cast(DecimalType(20, 2)).alias("price_delta"))
