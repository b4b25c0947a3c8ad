"""Latest version per key.

``row_number() = 1`` over the key lets Spark plan a partial
``WindowGroupLimit`` before the shuffle: every map task keeps one row per key,
so a key holding a large share of all rows (a NULL key, a flagship store)
reaches the reducer as one row per map task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_order(stamp: str, tie_break: Sequence[str]) -> list[Column]:
    """Newest stamp first, then each tie-break column descending, NULLs last."""
    return [F.col(stamp).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]


def latest_per_key(df: DataFrame, key: Sequence[str], tie_break: Sequence[str],
                   stamp: str = "ingested_at") -> DataFrame:
    """Keep the newest row of each key; NULL keys form one group.

    Ties on the stamp are broken by ``tie_break`` so that the survivor never
    depends on partitioning. Text compares as UTF-8 bytes.
    """
    w = Window.partitionBy(*key).orderBy(*latest_order(stamp, tie_break))
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
