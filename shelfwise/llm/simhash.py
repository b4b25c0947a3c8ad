"""Near-duplicate documents by SimHash fingerprints and covering codes.

Fingerprints that differ in a few bits are found through anchors: the words of
a perfect code (the binary Golay code), which has exactly one word within
three bits of any 23 bits. Each fingerprint lives at the anchor nearest to its
leading bits and is copied to every other anchor within the covering radius
plus the threshold. Two fingerprints within the threshold then always meet at
an anchor, and comparisons stay within anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.llm.common import map_batches, ship_package, stored, values
from shelfwise.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory for a very long text.
HASH_SLICE = 1 << 16

CODE_BITS, CODE_RADIUS = 23, 3
# Coefficients of the code's generator polynomial.
CODE_GENERATOR = 0b110001110101
# Fingerprints up to which one code word names an anchor; beyond it, two do.
ONE_CODE_FINGERPRINTS = 10_000_000
# Rows of an anchor compared in one task with each other or with as many others.
SLICE_ROWS = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Only A-Z are lower-cased, and words are split at ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASH_SLICE):
        shingles = (b" ".join(words[i:i + shingle_words]) for i in range(start, min(n, start + HASH_SLICE)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): the fingerprint of every whole text as a signed 64-bit number."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in values(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.transform(map_batches, compute, f"doc_id {id_type}, print long")


def code_words() -> np.ndarray:
    """All words of the code: the multiples of its generator over two elements."""
    words = np.zeros(1, np.uint32)
    for shift in range(CODE_BITS - CODE_GENERATOR.bit_length() + 1):
        words = np.concatenate([words, words ^ np.uint32(CODE_GENERATOR << shift)])
    return np.sort(words)


def _near_anchors(bits: np.ndarray, words: np.ndarray, max_bits: int) -> tuple[np.ndarray, ...]:
    """(row, anchor, bits beyond the covering radius) for each anchor that a row must visit."""
    distance = np.bitwise_count(bits[:, None] ^ words[None, :])
    row, anchor = np.nonzero(distance <= CODE_RADIUS + max_bits)
    return row, anchor, np.maximum(distance[row, anchor].astype(np.int64) - CODE_RADIUS, 0)


def place_at_anchors(prints: np.ndarray, max_bits: int, codes: int) -> pd.DataFrame:
    """Rows (anchor, print, home) that bring every pair within ``max_bits`` together.

    Of two fingerprints, it is enough that one visits the other's home, so
    each is only copied to anchors above its own.
    """
    words = code_words()
    values, rows = prints.view(np.uint64), None
    for code in range(codes):
        bits = (values >> np.uint64(code * CODE_BITS)).astype(np.uint32) & np.uint32((1 << CODE_BITS) - 1)
        row, anchor, over = _near_anchors(bits, words, max_bits)
        found = pd.DataFrame({"row": row, "anchor": anchor, "over": over})
        if rows is None:
            rows = found
        else:
            rows = rows.merge(found, on="row", suffixes=("", "_2"))
            rows["anchor"] = rows["anchor"] * len(words) + rows.pop("anchor_2")
            rows["over"] += rows.pop("over_2")
            rows = rows[rows["over"] <= max_bits]
    home = rows["over"] == 0
    own = np.empty(len(prints), np.int64)
    own[rows["row"][home]] = rows["anchor"][home]
    rows = rows[rows["anchor"].to_numpy() >= own[rows["row"]]]
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy(), "print": prints[rows["row"]],
                         "home": rows["over"].to_numpy() == 0})


def link_within(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (a, b) that connect all pairs of ``left`` x ``right`` within ``max_bits``.

    One link joins two groups that are not connected yet; further pairs of
    the same groups add none, so the links stay fewer than the fingerprints.
    """
    nodes, where = np.unique(np.concatenate([left, right]), return_inverse=True)
    at_left, at_right = where[:len(left)], where[len(left):]
    group, links = np.arange(len(nodes)), []
    bits = right.view(np.uint64)
    for i, value in enumerate(left.view(np.uint64)):
        near = at_right[np.bitwise_count(bits ^ value) <= max_bits]
        others = near[group[near] != group[at_left[i]]]
        if len(others):
            joined, first = np.unique(group[others], return_index=True)
            links += [(nodes[at_left[i]], nodes[k]) for k in others[first]]
            group[np.isin(group, joined)] = group[at_left[i]]
    return np.array(links, np.int64).reshape(-1, 2)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` is a stored table of distinct fingerprints. An anchor with many
    rows is cut into slices, and every pair of slices is compared by itself.
    """
    ship_package(prints.sparkSession)
    codes = 1 if prints.count() <= ONE_CODE_FINGERPRINTS else 2

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["print"].to_numpy()
            for start in range(0, len(values), 2000):
                yield place_at_anchors(values[start:start + 2000], max_bits, codes)

    placed = prints.select("print").mapInPandas(place, "anchor long, print long, home boolean")
    slices = (placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > SLICE_ROWS)
              .select("anchor", F.ceil(F.col("n") / SLICE_ROWS).alias("slices")))
    own = F.pmod(F.xxhash64("print"), F.coalesce("slices", F.lit(1)))
    tiles = (placed.join(slices, "anchor", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("slices", F.lit(1)) - 1)))
             .select("anchor", "print", "home", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        low, high = frame["own"].to_numpy() == key[1], frame["own"].to_numpy() == key[2]
        values, home = frame["print"].to_numpy(), frame["home"].to_numpy()
        links = [link_within(values[low & home], values[high], max_bits)]
        if key[1] != key[2]:
            links.append(link_within(values[high & home], values[low], max_bits))
        return pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    return tiles.groupBy("anchor", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group. A document without near copies is a group of
    its own. Texts that are null or have no words share the fingerprint zero
    and so form one group. Repeated rows each give a row; other columns of
    ``docs`` are ignored.
    """
    rows = stored(fingerprints(docs, id_column, text, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(prints, max_bits))
    linked = groups.join(prints, groups["node"] == prints["print"])
    first = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(first, "root").select(F.col("node").alias("print"), "component_id")
    labels = prints.join(named, "print", "left").select(
        "print", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    All columns stay. A row without an id stays only if its whole group has
    none. Ids need not be unique: different texts under one id all stay. Null
    and empty texts form one group, texts of any length are read whole, and an
    empty table gives an empty result.
    """
    position = docs.columns.index(text)
    # Longer than any column name of the documents, so that no name clashes.
    mark, key = (name + "_" * max(map(len, docs.columns)) for name in ("_print", "_row"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in values(batch.column(position))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints.view(np.int64))],
                                             [*batch.schema.names, mark])

    # Stored with the documents, a row's key is the same whenever it is read.
    rows = stored(docs.transform(map_batches, compute, StructType([*docs.schema, StructField(mark, LongType())]))
                  .withColumn(key, F.monotonically_increasing_id()), "fingerprinted-documents")
    prints = stored(rows.select(F.col(mark).alias("print")).distinct(), "distinct-fingerprints")
    groups = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "_print")
    order = F.struct(F.col(id_column).isNull().alias("missing"), F.col(id_column).alias("id"), F.col(key).alias("row"))
    kept = (rows.select(F.col(mark).alias("_print"), order.alias("order")).join(groups, "_print", "left")
            .groupBy(F.coalesce("root", "_print").alias("root")).agg(F.min("order")["row"].alias(key)))
    return rows.join(kept, key, "left_semi").select(docs.columns)
