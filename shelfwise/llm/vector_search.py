"""Exact top-k inner products by the threshold algorithm.

Candidates are cut into blocks. A block keeps one sorted list of its
candidates per dimension; for a query, the lists are read from their best
ends, and every candidate met is scored in full. The values reached in the
lists bound the score of all candidates not met yet, so reading stops once the
k-th best score exceeds that bound. The best of every block are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfwise.llm.common import ship_package, stored


SCALE = 256
BLOCK_ROWS = 2048
# List entries read per dimension before the bound is checked the first time; doubled after each check.
FIRST_DEPTH = 8


def best_by_threshold(values: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray,
                      k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of ``values`` for ``query``, ties to smaller ids.

    ``order`` holds, for each dimension, the rows by ascending value.
    """
    n = len(values)
    used = np.flatnonzero(query)  # a list with weight zero says nothing
    weights, rising = query[used], query[used] < 0
    seen = np.zeros(n, bool)
    best_ids, best = ids[:0], values[:0, 0]
    start, end = 0, min(n, FIRST_DEPTH) if len(used) else n
    while True:
        if len(used) and end < n:
            rows = np.concatenate([order[start:end, used[rising]].ravel(), order[n - end:n - start, used[~rising]].ravel()])
            fresh = np.zeros(n, bool)
            fresh[rows] = True
            fresh &= ~seen
        else:
            fresh = ~seen
        seen |= fresh
        best_ids = np.concatenate([best_ids, ids[fresh]])
        best = np.concatenate([best, values[fresh] @ query])
        if len(best) > k:
            least = np.partition(best, len(best) - k)[len(best) - k]
            keep = best >= least
            best_ids, best = best_ids[keep], best[keep]
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        if end >= n:
            break
        reached = np.where(rising, values[order[end - 1, used], used], values[order[n - end, used], used])
        if len(best) == k and best.min() > reached @ weights:
            break
        start, end = end, min(n, 2 * end)
    top = np.lexsort((best_ids, -best))[:k]
    return best_ids[top], best[top]


def _own(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks))


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def top_inner_products(vectors: DataFrame, k: int = 5, query_divisor: int = 50, id_column: str = "vec_id",
                       vector: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row whose id is divisible by ``query_divisor``, the ``k`` other rows with the highest scores.

    Components become floor(256 * x), and a score is the integer inner
    product, which must fit 64 bits. Returns query_id, rank (from 1), vec_id
    and score; equal scores go to the smaller vec_id, and fewer than ``k``
    other rows give fewer results. Vectors that are null or hold a null or
    non-finite component take no part; shorter vectors count as zero where
    they end. Rows that repeat an id are candidates of their own, though never
    for a query with that id. Other columns of ``vectors`` are ignored.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = stored(vectors.where(F.col(vector).isNotNull() & F.col(id_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double"))).alias("vector")),
        "scaled-vectors")
    total = rows.count()
    blocks, query_blocks = max(1, -(-total // block_rows)), max(1, -(-total // (query_divisor * block_rows)))
    # Every block of candidates meets every block of queries in a task of its own.
    tiles = (rows.select("id", "vector", F.lit(False).alias("query"), _own(blocks).alias("block"),
                         _every(query_blocks).alias("query_block"))
             .unionByName(rows.where(F.col("id") % query_divisor == 0)
                          .select("id", "vector", F.lit(True).alias("query"), _every(blocks).alias("block"),
                                  _own(query_blocks).alias("query_block"))))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, frame["vector"]), default=0)
        values = np.zeros((len(frame), max(1, width)), np.int64)
        for row, x in enumerate(frame["vector"]):
            values[row, :len(x)] = x
        # Sums below 2**53 are exact as floating point numbers, which multiply faster.
        if int(np.abs(values).max(initial=0)) ** 2 * max(1, width) < 1 << 53:
            values = values.astype(np.float64)
        asked, ids = frame["query"].to_numpy(), frame["id"].to_numpy()
        candidates, candidate_ids = values[~asked], ids[~asked]
        order = np.argsort(candidates, axis=0, kind="stable")
        found = []
        for query_id, query in zip(ids[asked], values[asked]):
            own_rows = int((candidate_ids == query_id).sum())
            near, scores = best_by_threshold(candidates, candidate_ids, order, query, k + own_rows)
            other = near != query_id
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": near[other][:k],
                                       "score": scores[other][:k].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = tiles.groupBy("block", "query_block").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
