"""Interleaved (Z-order) clustering of a table on several keys.

Each key is mapped to an order-preserving bucket number from range
boundaries taken from a bounded sample, the bucket bits of all keys are
interleaved into one number, and the rows are range-partitioned and sorted on
it. Every output file then covers a narrow range of each key, so Parquet
min/max statistics let a filter on any one key skip most files. The rows
themselves never change.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# At most this many sampled rows reach the driver to pick range boundaries.
MAX_SAMPLE_ROWS = 100_000


def _boundaries(values: list, buckets: int) -> list:
    """Up to ``buckets - 1`` increasing cut points splitting ``values`` evenly."""
    values = sorted(v for v in values if v is not None)
    if not values:
        return []
    cuts = []
    for i in range(1, buckets):
        v = values[min(len(values) - 1, (i * len(values)) // buckets)]
        if not cuts or v > cuts[-1]:
            cuts.append(v)
    return cuts


def _bucket_expr(col: Column, cuts: list, lo: int = 0, hi: int | None = None) -> Column:
    """Bucket number = number of cut points <= value, as a balanced CASE tree."""
    if hi is None:
        hi = len(cuts)
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(col < F.lit(cuts[mid]), _bucket_expr(col, cuts, lo, mid)) \
            .otherwise(_bucket_expr(col, cuts, mid + 1, hi))


def bucket_columns(df: DataFrame, keys: Sequence[str], bits: int = 8,
                   row_count: int | None = None) -> list[Column]:
    """One order-preserving bucket number in [0, 2^bits) per key.

    Boundaries come from an even sample of about ``MAX_SAMPLE_ROWS`` rows of
    the whole table, so what reaches the driver is bounded whatever its size.
    """
    buckets = 1 << bits
    if row_count is None:
        row_count = df.count()
    fraction = min(1.0, MAX_SAMPLE_ROWS / max(row_count, 1))
    sample = df.select(*keys).sample(withReplacement=False, fraction=fraction, seed=17).collect()
    cols = []
    for j, k in enumerate(keys):
        cuts = _boundaries([r[j] for r in sample], buckets)
        # NULLs go to bucket 0, where ascending order puts them.
        b = F.when(F.col(k).isNull(), F.lit(0)).otherwise(_bucket_expr(F.col(k), cuts))
        cols.append(b.cast("long"))
    return cols


def interleave(bucket_cols: Sequence[Column], bits: int = 8) -> Column:
    """Interleave the low ``bits`` bits of each bucket number, first key most significant."""
    n = len(bucket_cols)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, b in enumerate(bucket_cols):
            bit = F.shiftleft(F.shiftright(b, i).bitwiseAND(F.lit(1)), i * n + (n - 1 - j))
            z = z.bitwiseOR(bit)
    return z


def cluster_by(df: DataFrame, keys: Sequence[str], rows_per_file: int = 1_000_000,
               row_count: int | None = None, bits: int = 8) -> DataFrame:
    """Range-partition and sort ``df`` on the interleaved key; one partition per output file.

    The keys and a row hash break ties, so that a cell with many rows is split over several files.
    """
    if row_count is None:
        row_count = df.count()
    files = max(1, math.ceil(row_count / rows_per_file))
    names = [f"_zb{j}" for j in range(len(keys))]
    with_buckets = df.select("*", *[c.alias(n) for c, n in
                                    zip(bucket_columns(df, keys, bits, row_count), names)])
    return (with_buckets.withColumn("_zorder", interleave([F.col(n) for n in names], bits))
                        .drop(*names)
                        .withColumn("_row", F.xxhash64(*df.columns))
                        .repartitionByRange(files, "_zorder", *keys, "_row")
                        .sortWithinPartitions("_zorder", *keys)
                        .drop("_zorder", "_row"))
