"""Binary files of token ids in document order.

A file holds blocks of whole documents. Within a block, ids are replaced by
their frequency rank, so that the commonest ids need one byte. Each rank takes
one to four bytes; two bits per rank, kept apart in control bytes, say how
many. A reader turns control bytes into byte masks by table lookup and so
decodes a block with a few array operations.

The blocks are rows of Parquet files, which gives them Spark's atomic writes
and any storage that Spark reaches:

=============  ==========================================================
file, block    place in the order of all documents
start          ids in this file before the block
n_ids          ids in the block
doc_ids        the block's documents, in order
lengths        ids of each document
vocabulary     the block's distinct ids by falling frequency (4 bytes each)
control, data  length codes and rank bytes
=============  ==========================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfwise.llm import tokens
from shelfwise.llm.common import map_batches, values

END_ID = 0
# Documents are gathered into blocks until they have this many ids.
BLOCK_IDS = 1 << 20
# Control bytes decoded at a time, which bounds the memory for a very long document.
DECODE_CONTROLS = 1 << 18

# For each control byte, which of 4 x 4 bytes are present: the low bits belong to the first rank.
_MASKS = np.array([[byte <= (code >> 2 * i & 3) for i in range(4) for byte in range(4)]
                   for code in range(256)])


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    extra = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = (extra << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_MASKS[control]].tobytes()


def decode_ranks(control: bytes, data: bytes) -> Iterator[np.ndarray]:
    """The numbers behind ``control`` and ``data``, in slices, with the padding at the end."""
    controls, values, at = np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), 0
    for start in range(0, len(controls), DECODE_CONTROLS):
        present = _MASKS[controls[start:start + DECODE_CONTROLS]]
        out = np.zeros(present.shape, np.uint8)
        n = int(np.count_nonzero(present))
        out[present] = values[at:at + n]
        at += n
        yield out.view("<u4").reshape(-1)


def _block(file: int, block: int, start: int, rows: list, id_type: pa.DataType) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(data for _, data in rows), "<u4")
    counts = np.bincount(ids)
    vocabulary = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[vocabulary] = np.arange(len(vocabulary))
    control, data = encode_ranks(rank[ids])
    return pa.RecordBatch.from_pydict({
        "file": pa.array([file], pa.int32()), "block": pa.array([block], pa.int32()),
        "start": pa.array([start], pa.int64()), "n_ids": pa.array([len(ids)], pa.int64()),
        "doc_ids": pa.array([[doc for doc, _ in rows]], pa.list_(id_type)),
        "lengths": pa.array([[len(data) // 4 for _, data in rows]], pa.list_(pa.int64())),
        "vocabulary": pa.array([vocabulary.tobytes()], pa.binary()),
        "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary())})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id",
                      text: str = "text", end_id: int = END_ID) -> None:
    """Write the ids of all documents to ``path`` in ascending order of ``id_column``.

    Every document ends with ``end_id``; a null text is an empty document.
    Null ids come first, and rows that share an id are ordered by their text.
    Other columns are ignored. An empty table writes no blocks.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"),
                         F.xxhash64(F.col(text).cast("string")).alias("tie"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = tokens.piece_ids(shared.value)
        file, block, start, rows, n = TaskContext.get().partitionId(), 0, 0, [], 0
        for batch in batches:
            for doc, value in zip(values(batch.column(0)), values(batch.column(1))):
                rows.append((doc, ids.of(value) + end))
                n += len(rows[-1][1]) // 4
                if n >= BLOCK_IDS:
                    yield _block(file, block, start, rows, batch.schema.field(0).type)
                    block, start, rows, n = block + 1, start + n, [], 0
            if rows:
                id_type = batch.schema.field(0).type
        if rows:
            yield _block(file, block, start, rows, id_type)

    id_type = source.schema["doc_id"].dataType.simpleString()
    (source.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select("doc_id", "text")
     .transform(map_batches, encode, f"file int, block int, start long, n_ids long, doc_ids array<{id_type}>, "
                         "lengths array<long>, vocabulary binary, control binary, data binary")
     .write.option("compression", "uncompressed").parquet(path))


def decode_block(block: dict) -> Iterator[np.ndarray]:
    """Token ids of one block in slices."""
    vocabulary, left = np.frombuffer(block["vocabulary"], "<u4"), block["n_ids"]
    for ranks in decode_ranks(block["control"], block["data"]):
        yield vocabulary[ranks[:left]]
        left -= len(ranks)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its place in the file and the CRC-32 of its ids."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = {name: batch.column(name)[i].as_py()
                     for name in ("file", "start", "n_ids", "vocabulary", "control", "data")}
            lengths = batch.column("lengths")[i].values.to_numpy(zero_copy_only=False)
            parts, crcs = decode_block(block), np.zeros(len(lengths), np.int64)
            part = np.empty(0, "<u4")
            for k, length in enumerate(lengths.tolist()):
                crc = 0
                while length:
                    if not len(part):
                        part = next(parts)
                    crc = zlib.crc32(part[:length].tobytes(), crc)
                    length, part = length - len(part[:length]), part[length:]
                crcs[k] = crc
            starts = block["start"] + np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(lengths), block["file"], np.int32)), batch.column("doc_ids")[i].values,
                 *(pa.array(x.astype(np.int64)) for x in (starts, lengths, crcs))],
                ["file", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    docs = blocks.drop("block").transform(
        map_batches, _documents, f"file int, doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
    # One row per file, so the window over all of them stays small.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (blocks.groupBy("file").agg(F.sum("n_ids").alias("ids"))
             .select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    return docs.join(files, "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
