"""Packing of documents into training sequences by the sum-of-squares rule.

Documents are turned into pieces of at most one sequence each. Every piece
goes where it leaves the smallest sum, over all residual gaps, of the squared
number of open sequences with that gap: this keeps gaps of every size on hand
and so finds close fits later. Only lengths matter, so the packing tasks
exchange a few numbers per piece and never a text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm import tokens
from shelfwise.llm.common import map_batches, ship_package, stored, values

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces packed by one task. More waste less at the end of each group.
GROUP_PIECES = 4000
# Share of its tokens from which a sequence counts as full.
FULL = 0.995


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which takes the remainder."""
    first = n % capacity
    return ([first] if first else []) + [capacity] * (n // capacity)


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids.

    A document is its token ids and then ``end_id``; a null text is empty.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = tokens.piece_ids(shared.value)
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, value in enumerate(values(batch.column(1))):
                data, at = memoryview(ids.of(value) + end), 0
                for i, n in enumerate(cut_lengths(len(data) // 4, capacity)):
                    rows.append(row)
                    piece.append(i)
                    start.append(at)
                    length.append(n)
                    crc.append(zlib.crc32(data[4 * at:4 * (at + n)]))
                    at += n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.transform(map_batches, cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first."""
    sequence = np.empty(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    gaps = np.zeros(capacity + 1, np.int64)  # open sequences by residual gap
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # Change of the sum of squares when a sequence of gap n, n + 1, ... takes the piece.
        change = 2 * (gaps[:capacity - n + 1] - gaps[n:]) + 2
        change[0] = 1 - 2 * gaps[n]
        change[gaps[n:] == 0] = np.iinfo(np.int64).max
        gap = n + int(change.argmin())
        if members[gap]:
            sequence[i] = members[gap].pop()
            gaps[gap] -= 1
        else:  # no open sequence has room
            gap, sequence[i] = capacity, opened
            opened += 1
        offset[i] = capacity - gap
        if gap > n:
            gaps[gap - n] += 1
            members[gap - n].append(int(sequence[i]))
    return sequence, offset


def _pack_groups(pieces: DataFrame, capacity: int, group_pieces: int, first_group: int) -> DataFrame:
    """Pack the rows of a stored table in even groups, each by itself."""
    ship_package(pieces.sparkSession)
    groups = max(1, round(pieces.count() / group_pieces))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(frame["length"].to_numpy(), capacity)
        filled = np.bincount(sequence, weights=frame["length"]).astype(np.int64)
        group = frame.pop("packing_group").to_numpy() + first_group
        return frame.assign(sequence_id=(group << 32) + sequence, offset=offset, filled=filled[sequence])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("packing_group",
                              F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("packing_group")
            .applyInPandas(place, f"{schema}, sequence_id long, offset long, filled long"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    ``pieces`` must be a stored table: its rows are dealt evenly to groups of
    about ``group_pieces`` by their position in it, so equal ids or lengths
    never gather in one group. Sequences that a group leaves less than full
    are taken apart and packed again with those of other groups. Pieces in a
    sequence follow each other without gaps from offset 0.
    """
    first = stored(_pack_groups(pieces, capacity, group_pieces, 0), "packed-groups")
    full = F.col("filled") >= FULL * capacity
    rest = stored(first.where(~full).select(pieces.columns), "packing-rest")
    again = _pack_groups(rest, capacity, group_pieces, 1 << 30)
    return first.where(full).unionByName(again).drop("filled")


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    one row per piece. A null text is an empty document, which still has its
    end id. Repeated rows are packed as separate documents, an empty table
    gives an empty result, and other columns of ``docs`` are ignored.
    """
    return pack(stored(token_pieces(docs, tokenizer, id_column, text, capacity), "token-pieces"), capacity)
