"""Global rank and running total without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Here the rows are range-sorted across partitions instead; each
partition numbers and sums its own rows, the per-partition totals (one row
per partition, a bounded set) give each partition's offset, and a
broadcast join of those offsets finishes the global rank and running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def global_rank(df: DataFrame, order: Sequence[Column], value: str | None = None) -> DataFrame:
    """Add ``rank`` (1..n in ``order``), and for ``value`` also ``running`` and ``total``.

    ``order`` must be a total order (break ties explicitly) so that ranks are
    deterministic.
    """
    order = list(order)
    # Sorting range-partitions the rows: partition i holds only rows ordered
    # before those of partition i + 1. Checkpointing fixes that layout once.
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    in_part = Window.partitionBy("_part").orderBy(*order)
    local = sorted_df.withColumn("_local_rank", F.row_number().over(in_part))
    part_aggs = [F.count(F.lit(1)).alias("_part_rows")]
    if value is not None:
        local = local.withColumn("_local_running",
                                 F.sum(F.coalesce(F.col(value), F.lit(0)))
                                 .over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
        part_aggs.append(F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_part_sum"))
    parts = sorted_df.groupBy("_part").agg(*part_aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    # ``parts`` holds one row per partition, so this window and broadcast are bounded.
    offsets = parts.select("_part", F.coalesce(F.sum("_part_rows").over(before), F.lit(0))
                           .alias("_rows_before"),
                           *([F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_sum_before"),
                              F.sum("_part_sum").over(everything).alias("total")]
                             if value is not None else []))
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn("rank", F.col("_local_rank") + F.col("_rows_before"))
    if value is not None:
        out = out.withColumn("running", F.col("_local_running") + F.col("_sum_before"))
    return out.drop("_part", "_local_rank", "_rows_before", "_local_running", "_sum_before")
