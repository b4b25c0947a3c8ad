"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's
rank over its source's size is its fractional rank; sorting all rows by it
interleaves the sources in proportion, so every contiguous cut of that order
holds the mixture of the whole. Ranks are counted in small hash buckets whose
sizes are then summed up, so that a source of any size is ranked in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.llm.common import stored

SHARDS = 24
SEED = 17


def _rank(rows: DataFrame, groups: list[str], unit: str, buckets: int, order: list[str],
          rank: str, size: str) -> DataFrame:
    """Add each row's 0-based ``rank`` within ``groups`` and the group's ``size``.

    ``unit`` holds values from 0 up to 1 that ascend with ``order``. Rows are
    numbered within buckets of it; only the buckets' sizes are summed up over
    a whole group.
    """
    rows = rows.withColumn("_bucket", F.floor(F.col(unit) * buckets))
    keys = [*groups, "_bucket"]
    in_order = Window.partitionBy(*groups).orderBy("_bucket")
    whole = Window.partitionBy(*groups)
    sizes = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .select(*keys, (F.sum("_n").over(in_order) - F.col("_n")).alias("_before"),
                     F.sum("_n").over(whole).alias(size)))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.withColumn("_local", local).join(sizes, keys)
            .withColumn(rank, F.col("_before") + F.col("_local") - 1).drop("_bucket", "_before", "_local"))


def interleave_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, id_column: str = "doc_id",
                      text: str = "text", source: str = "source") -> DataFrame:
    """Deal all documents to ``shards`` shards whose row counts differ by at most one.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 8), text_crc32,
    shard and slot, which counts from 0 in each shard. A null text is empty,
    and rows without a source form a source of their own. Equal rows get
    places of their own; other columns of ``docs`` are ignored. The same rows
    and seed always give the same shards.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source).alias("source"),
        (F.octet_length(content) + F.lit(8).cast("long")).alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32")), "shard-rows")
    total = max(1, rows.count())
    # About as many buckets as rows in each, so that neither side grows in proportion to the input.
    buckets = 4 * math.isqrt(total)
    rows = (rows.withColumn("_stratum", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
            .withColumn("_shuffle", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
            .withColumn("_unit", F.shiftrightunsigned("_shuffle", 11) / F.lit(float(1 << 53))))
    ties = ["_shuffle", "doc_id", "text_crc32", "size"]
    ranked = _rank(rows, ["_stratum"], "_unit", buckets, ["_unit", *ties], "_rank", "_size")
    # Each source starts at a place of its own between two ranks, so that small ones don't all step at once.
    phase = F.pmod(F.xxhash64(F.lit(seed), "_stratum"), F.lit(1000)) / 1000
    ranked = stored(ranked.withColumn("_fraction", (F.col("_rank") + phase) / F.col("_size"))
                    .drop("_unit", "_rank", "_size").withColumn("_all", F.lit(0)), "shard-ranks")
    placed = _rank(ranked, ["_all"], "_fraction", buckets, ["_fraction", "_stratum", *ties], "_place", "_rows")
    return (placed.withColumn("shard", F.expr(f"CAST(_place * {shards} div {total} AS INT)"))
            .withColumn("slot", F.expr(f"_place - (CAST(shard AS LONG) * {total} + {shards - 1}) div {shards}"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))
