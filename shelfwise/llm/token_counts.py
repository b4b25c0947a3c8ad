"""Token counts of whole documents by a two-tier lookup, without shuffling pieces.

A first pass finds the text pieces that are frequent in the whole corpus; the
driver encodes those and broadcasts their lengths. Counting is then a lookup:
frequent pieces in the broadcast table, the others in each worker's cache,
which encodes a piece when it first meets it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm import tokens
from shelfwise.llm.common import map_batches, values

# Entries of the broadcast table; with the longest cached piece this bounds its size.
FREQUENT_PIECES = 4096


def _heavy_pieces(limit: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """At most ``limit`` rows: the pieces that make up 1/limit of this task's text or more."""
        counts: Counter[str] = Counter()
        total = removed = 0
        for batch in batches:
            for text in values(batch.column(0)):
                for part in tokens.slices(text or ""):
                    found = tokens.pieces(part)
                    total += len(found)
                    counts.update(found)
                    if len(counts) > 64 * limit:
                        # As in Misra-Gries summaries: lower every count alike, drop what reaches zero.
                        cut = sorted(counts.values(), reverse=True)[8 * limit]
                        removed += cut
                        counts = Counter({p: n - cut for p, n in counts.items() if n > cut})
        heavy = [(p, n) for p, n in counts.items()
                 if (n + removed) * limit >= total and 0 < len(p) <= tokens.CACHE_PIECE_CHARS]
        heavy = sorted(heavy, key=lambda x: (-x[1], x[0]))[:limit]
        yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in heavy], pa.string()),
                                          "n": pa.array([n for _, n in heavy], pa.int64())})
    return summarise


def frequent_pieces(docs: DataFrame, text: str = "text", limit: int = FREQUENT_PIECES) -> list[str]:
    """The ``limit`` most frequent text pieces of all documents.

    Every task reads whole texts and passes on a summary of at most ``limit``
    pieces, so what is exchanged does not grow with the length of the texts.
    """
    summaries = docs.select(F.col(text).cast("string").alias("text")).transform(
        map_batches, _heavy_pieces(limit), "piece string, n long")
    top = (summaries.groupBy("piece").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "piece").limit(limit).collect())
    return [r.piece for r in top]


class _Lengths(dict):
    """Token counts of frequent pieces; any other piece is looked up in the worker's cache."""

    def __init__(self, frequent: dict[str, int], ids: tokens.PieceIds):
        super().__init__(frequent)
        self.ids = ids

    def __missing__(self, piece: str) -> int:
        return len(self.ids[piece]) // 4

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.ids.by_piece or any(s in text for s in self.ids.special):
            return len(self.ids.whole(text)) // 4
        return sum(sum(map(self.__getitem__, tokens.pieces(part))) for part in tokens.slices(text))


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                 max_tokens: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds ``max_tokens``.

    ``tokenizer`` is the content of a tokenizer JSON file. Special tokens
    written in a text count as the tokenizer treats them; none are added. A
    null text counts as empty. Repeated rows and ids each give their own row,
    and other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))
    ids = tokens.piece_ids(tokenizer)
    frequent = {p: len(ids[p]) // 4 for p in frequent_pieces(source)} if ids.by_piece else {}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _Lengths(shared.value[1], tokens.piece_ids(shared.value[0]))
        for batch in batches:
            n = [lengths.of(t) for t in values(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()),
                 pa.array([x > max_tokens for x in n], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return source.select("doc_id", n_bytes, "text").transform(
        map_batches, count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
