"""Byte-level byte-pair encoding of whole texts, and its way back.

A text is cut by the vocabulary's split pattern, and each piece is encoded
alone. Pieces that a worker has not met yet are encoded together: those of
similar length form one matrix with a piece per row, and in every round each
row merges the leftmost of its pairs with the lowest rank and closes the gap.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.common import map_batches, values
from shelfwise.llm.tokens import slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Contractions, then words, numbers and marks with an optional space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Texts are split in groups of about this many characters, so that one matrix serves many texts.
GROUP_CHARS = 1 << 20
# Encoded pieces that a worker keeps, and the longest of them in characters.
CACHE_PIECES = 350_000
CACHE_PIECE_CHARS = 64
# Longer pieces are merged one by one, since a matrix needs time that grows with the square of its width.
MATRIX_BYTES = 256
# Rank of a pair that can't be merged, and the key of a free place in the table of pairs.
_NO_RANK = np.iinfo(np.int32).max
_FREE = np.uint64(2**64 - 1)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A vocabulary file's content: per line, a token in base64 and its rank. ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Vocabulary:
    """Tokens with their ranks, which are their ids as well, and the pairs that form them."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.cache: dict[str, bytes] = {}

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash table from (left id, right id) to the rank of the two tokens joined."""
        found = [(self.ids[token[:i]] << 32 | self.ids[token[i:]], rank) for token, rank in self.ids.items()
                 for i in range(1, len(token)) if token[:i] in self.ids and token[i:] in self.ids]
        keys, ranks = np.array(found, np.uint64).reshape(-1, 2).T
        size = 1 << (4 * len(keys) + 1).bit_length()
        table, rank_at = np.full(size, _FREE), np.full(size, _NO_RANK, np.int32)
        place = self._first_place(keys, size)
        while len(keys):
            free = table[place] == _FREE
            table[place[free]] = keys[free]
            # Of several keys for one place, the last one written has it; the others try the next place.
            done = table[place] == keys
            rank_at[place[done]] = ranks[done]
            keys, ranks, place = keys[~done], ranks[~done], (place[~done] + 1) % size
        return table, rank_at

    @staticmethod
    def _first_place(keys: np.ndarray, size: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; an id of -1 is the empty end of a row and joins nothing."""
        table, rank_at = self._pairs
        keys = (left.astype(np.int64) << 32 | right).astype(np.uint64)
        place = self._first_place(keys, len(table))
        ranks = np.full(keys.shape, _NO_RANK, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys, place = keys.ravel()[open_], place.ravel()[open_]
        while len(open_):
            seen = table[place]
            hit = seen == keys
            ranks.ravel()[open_[hit]] = rank_at[place[hit]]
            go_on = ~hit & (seen != _FREE)
            open_, keys, place = open_[go_on], keys[go_on], (place[go_on] + 1) % len(table)
        return ranks

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length, all merged side by side."""
        width = max(map(len, pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < np.array([[len(p)] for p in pieces]), self.bytes[raw], -1)
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        rows, result = np.arange(len(pieces)), [None] * len(pieces)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NO_RANK)
            merging = lowest < _NO_RANK
            done = ids[~merging]
            raw, ends = done[done >= 0].astype("<i4", copy=False).tobytes(), 4 * np.cumsum((done >= 0).sum(1))
            start = 0
            for row, end in zip(rows[~merging].tolist(), ends.tolist()):
                result[row], start = raw[start:end], end
            rows, ids, ranks, at, lowest = (x[merging] for x in (rows, ids, ranks, at, lowest))
            every, n = np.arange(len(rows)), ids.shape[1]
            ids[every, at] = lowest
            ids = ids[np.arange(n) != at[:, None] + 1].reshape(len(rows), n - 1)
            ranks = ranks[np.arange(n - 1) != at[:, None]].reshape(len(rows), n - 2)
            # Only the pairs on both sides of the new token have changed.
            for shift in (-1, 0):
                near = np.flatnonzero((at + shift >= 0) & (at + shift < n - 2))
                left = at[near] + shift
                ranks[near, left] = self.pair_ranks(ids[near, left], ids[near, left + 1])
        return result

    def _merge_long(self, piece: bytes) -> bytes:
        """Ids of one long piece by the same rule, with the pairs waiting in a heap."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        ranks = self.pair_ranks(ids[:-1], ids[1:]).tolist() + [_NO_RANK]
        ids, after = ids.tolist(), list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        waiting = [(rank, i) for i, rank in enumerate(ranks) if rank < _NO_RANK]
        heapq.heapify(waiting)

        def joined(i: int) -> None:
            j = after[i]
            pair = j < len(ids) and self._token_of[ids[i]] + self._token_of[ids[j]]
            ranks[i] = self.ids.get(pair, _NO_RANK) if pair else _NO_RANK
            if ranks[i] < _NO_RANK:
                heapq.heappush(waiting, (ranks[i], i))

        while waiting:
            rank, i = heapq.heappop(waiting)
            if ranks[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], ranks[gone], after[i] = rank, -1, _NO_RANK, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            joined(i)
            if before[i] >= 0:
                joined(before[i])
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()

    @cached_property
    def _token_of(self) -> dict[int, bytes]:
        return {i: token for token, i in self.ids.items()}

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of every piece: its own id if the vocabulary holds it, else what its bytes merge to.

        Ids are little-endian 32-bit integers.
        """
        found, by_width = {}, {}
        for piece in pieces:
            if piece in self.ids:
                found[piece] = self.ids[piece].to_bytes(4, "little")
            elif len(piece) > MATRIX_BYTES:
                found[piece] = self._merge_long(piece)
            else:
                by_width.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for bucket in by_width.values():
            found |= zip(bucket, self._merge_rows(bucket))
        return found

    def _join(self, split: list[list[str]]) -> list[bytes]:
        """Ids of split texts as little-endian 32-bit integers."""
        new = {piece: piece.encode() for piece in set().union(*split).difference(self.cache)}
        encoded = self.encode_pieces(new.values())
        self.cache |= zip(new, map(encoded.__getitem__, new.values()))
        joined = [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]
        room = CACHE_PIECES - (len(self.cache) - len(new))
        for i, piece in enumerate(new):
            if i >= room or len(piece) > CACHE_PIECE_CHARS:
                del self.cache[piece]
        return joined

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers; null counts as empty."""
        split, pending, ids = regex.compile(SPLIT_PATTERN).findall, [], []
        held = 0

        def flush() -> None:
            for (i, _), part in zip(pending, self._join([pieces for _, pieces in pending])):
                ids[i].append(part)
            pending.clear()

        for i, text in enumerate(texts):
            ids.append([])
            # A part ends before a space or newline with a visible character after it, where a piece starts too.
            for part in slices(text or "", GROUP_CHARS):
                pending.append((i, split(part)))
                held += len(part)
                if held >= GROUP_CHARS:
                    flush()
                    held = 0
        flush()
        return [b"".join(parts) for parts in ids]

    @cached_property
    def _spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes in a row, with the start and length of each id's own (-1 for ids without a token)."""
        lengths = np.full(max(self.ids.values()) + 1, -1, np.int64)
        lengths[list(self._token_of)] = [len(t) for t in self._token_of.values()]
        text = np.frombuffer(b"".join(self._token_of[i] for i in sorted(self._token_of)), np.uint8)
        return text, np.cumsum(np.maximum(lengths, 0)) - lengths, lengths

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for. An id without a token is an error."""
        text, starts, lengths = self._spelling
        if len(ids) and (ids.min() < 0 or ids.max() >= len(lengths) or lengths[ids].min() < 0):
            raise ValueError("an id is not in the vocabulary")
        size = lengths[ids]
        ends = np.cumsum(size)
        return text[np.arange(size.sum()) + np.repeat(starts[ids] - ends + size, size)].tobytes()


_workers: dict[int, Vocabulary] = {}


def vocabulary(ranks: bytes) -> Vocabulary:
    """This worker's vocabulary with its cache of pieces; it lives as long as the worker."""
    key = hash(ranks)
    if key not in _workers:
        _workers.clear()
        _workers[key] = Vocabulary(ranks)
    return _workers[key]


def encode(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: doc_id and ``ids``, an array of int.

    ``ranks`` is the content of a vocabulary file (see ``read_ranks``).
    Strings that look like special tokens are ordinary text. A null or empty
    text has no ids. Texts of any length are encoded whole; repeated rows and
    ids each give their own row, and other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            ids = words.encode(values(batch.column(1)))
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                           pa.array(np.frombuffer(b"".join(ids), "<i4")))],
                ["doc_id", "ids"])

    return map_batches(source, run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id and ``ids``) with ``decoded``, the binary text that the ids stand for.

    Null ids count as none, and null members of ``ids`` are skipped. An id
    that the vocabulary lacks fails the run. Other columns are left out.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            texts = [words.decode(x.values.drop_null().to_numpy()) if x.is_valid else b"" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")), run,
                       f"doc_id {id_type}, ids array<int>, decoded binary")
