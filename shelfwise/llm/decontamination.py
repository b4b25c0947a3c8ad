"""Benchmark items that occur in documents, word for word or paraphrased.

Items become TF-IDF vectors, with document frequencies counted over the whole
corpus, and a randomised singular value decomposition turns them into a latent
space, long items in parts. Every stretch of every document is placed there;
those with a high cosine to a part, or that hold much of its weight whatever
else they hold, are candidates. A candidate counts when most of the item's
words occur in it in order (longest common subsequence), or when many do and
the item's answer is there as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise.llm.common import map_batches, stored, values
from shelfwise.llm.passages import common_words
from shelfwise.llm.tokens import slices

# Words per step; two steps make the window that is compared with the items.
STEP_WORDS = 32
MIN_COSINE = 0.3
# Share of a part's own length in the latent space that also makes a candidate. Of two
# neighbouring windows over a copy, one always holds half of it.
MIN_HELD = 0.3
# Share of an item's words, in order, that shows a copy, and that suffices beside the answer.
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.55
# Bytes of benchmark text searched for at a time. They hold some 30,000 words in 600 parts at
# most, and there are no more latent dimensions than parts: that bounds what is broadcast.
BLOCK_BYTES = 200_000
# Latent dimensions to begin with; they are doubled until each part keeps this share of its length.
FIRST_RANK = 64
KEPT_LENGTH = 0.9
SEED = 7

_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def last_sentence(text: str) -> str:
    """What serves as an item's answer when the benchmark has no column for it."""
    return [s for s in re.split(r"[.!?\n]+", text) if _words(s)][-1]


@dataclass
class Item:
    id: object
    words: list[str]
    answer: set[str]
    columns: list[int] = field(default_factory=list)  # of each word
    rare: dict[int, int] = field(default_factory=dict)  # columns of the rarer half of its words -> place


@dataclass
class LatentIndex:
    """Benchmark items with their vocabulary and latent vectors."""

    items: list[Item]
    columns: dict[str, int]  # word -> column
    idf: np.ndarray
    vectors: np.ndarray  # latent vector and squared weight of each word
    targets: np.ndarray  # unit latent vectors of the items' parts, one per column
    owners: list[int]  # item of each part
    limits: np.ndarray  # projection on each part from which a window is a candidate
    longest: int  # words of the longest item

    def find(self, text: str | None) -> dict[int, tuple[float, float, int]]:
        """For each item in ``text``: share of its words in order, cosine and first word."""
        found: dict[int, tuple[float, float, int]] = {}
        overlap = 2 * self.longest + 2 * STEP_WORDS
        tail: list[str] = []
        passed = 0
        for part in slices(text or ""):
            words = tail + _words(part)
            for item, *result in self._scan(words):
                if item not in found or found[item][0] < result[0]:
                    found[item] = (result[0], result[1], result[2] + passed)
            tail = words[-overlap:]
            passed += len(words) - len(tail)
        return found

    def _scan(self, words: list[str]) -> Iterator[tuple[int, float, float, int]]:
        if not words:
            return
        unknown = len(self.idf)
        at = np.fromiter(map(self.columns.get, words, repeat(unknown)), np.int64, len(words))
        known = np.flatnonzero(at != unknown)
        steps = np.zeros((-(-len(at) // STEP_WORDS), self.vectors.shape[1]), np.float32)
        filled, first = np.unique(known // STEP_WORDS, return_index=True)
        if not len(filled):
            return
        steps[filled] = np.add.reduceat(self.vectors[at[known]], first, axis=0)
        steps[:-1] += steps[1:]
        held = steps[:, :-1] @ self.targets
        cosine = held / np.sqrt(np.maximum(steps[:, -1:], 1e-9))
        near, last = set(), -1
        for window, part in np.argwhere((cosine >= MIN_COSINE) | (held >= self.limits)).tolist():
            item = self.owners[part]
            start, end = window * STEP_WORDS, (window + 2) * STEP_WORDS
            if window != last:
                near, last = set(at[max(0, start - self.longest):end + self.longest].tolist()), window
            # With too few of the item's words, in whatever order, no closer look is needed.
            columns = self.items[item].columns
            if sum(map(near.__contains__, columns)) < PARAPHRASE_SHARE * len(columns):
                continue
            share, first_word = self._check(self.items[item], words, at, start, end)
            if share:
                yield item, share, min(1.0, float(cosine[window, part])), first_word

    def _check(self, item: Item, words: list[str], at: np.ndarray, start: int, end: int) -> tuple[float, int]:
        """Share of the item's words found in order near a window, or 0 if that is not enough."""
        n = len(item.words)
        low = max(0, start - n)
        # Rare words that both have tell where the item would begin.
        begins = sorted(low + i - item.rare[c] for i, c in enumerate(at[low:end + n].tolist()) if c in item.rare)
        if not begins:
            return 0.0, 0
        room = max(3, n // 5)
        # Edits shift single words, so the middle is tried first; common words elsewhere can move it off a copy.
        for begin in dict.fromkeys((begins[len(begins) // 2], mode(begins))):
            near = words[max(0, begin - room):max(0, begin + n + room)]
            share = common_words(item.words, near) / n
            answered = len(item.answer & set(near)) >= 0.5 * len(item.answer)
            if share >= COPY_SHARE or share >= PARAPHRASE_SHARE and answered:
                return share, max(0, begin)
        return 0.0, 0


def _weights(columns: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The distinct columns of some words, their TF-IDF weights scaled to length 1, and the length before."""
    at, n = np.unique(columns, return_counts=True)
    weights = n * idf[at]
    length = float(np.linalg.norm(weights))
    return at, weights / length, length


def _gram_product(rows: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """A' A M for the sparse matrix A whose rows (columns, weights) are ``rows``; each task sums its own rows."""
    shared = rows.sparkSession.sparkContext.broadcast(matrix)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shared.value.shape)
        for batch in batches:
            for columns, weights in zip(values(batch.column(0)), values(batch.column(1))):
                total[columns] += np.outer(weights, np.asarray(weights) @ shared.value[columns])
        yield pa.RecordBatch.from_pydict({"part": pa.array([total.tobytes()], pa.binary())})

    parts = rows.transform(map_batches, multiply, "part binary").toLocalIterator()
    return sum((np.frombuffer(p.part).reshape(matrix.shape) for p in parts), np.zeros(matrix.shape))


def latent_basis(rows: DataFrame, columns: int, rank: int) -> np.ndarray:
    """The leading right singular vectors of the rows, by a randomised range finder."""
    rank = min(rank, columns)
    width = min(columns, rank + 10)
    sample = np.random.default_rng(SEED).standard_normal((columns, width))
    basis = np.linalg.qr(_gram_product(rows, sample))[0]
    small = basis.T @ _gram_product(rows, basis)
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    return basis @ vectors[:, np.argsort(-values)[:rank]]


def _document_frequencies(docs: DataFrame, columns: dict[str, int]) -> tuple[np.ndarray, int]:
    """How many documents hold each word, and how many documents there are."""
    shared = docs.sparkSession.sparkContext.broadcast(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, total = shared.value, np.zeros(len(shared.value) + 1, np.int64), 0
        for batch in batches:
            for text in values(batch.column(0)):
                held: set[str] = set()
                for part in slices(text or ""):
                    held |= known.keys() & _words(part)
                n[[known[w] for w in held]] += 1
                total += 1
        n[-1] = total
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["word", "n"])

    # A row per benchmark word and one for the total.
    rows = (docs.select("text").transform(map_batches, count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    n = np.zeros(len(columns) + 1, np.int64)
    for r in rows:
        n[r.word] = r.n
    return n[:-1], int(n[-1])


def build_indexes(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
                  answer: str | None = None) -> Iterator[LatentIndex]:
    """An index for each block of the benchmark, one at a time; ``docs`` has a column ``text``."""
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).alias("id"), F.col(item_text).cast("string").alias("text"),
        (F.col(answer).cast("string") if answer else F.lit(None).cast("string")).alias("answer"))
    size = items.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        chosen = [Item(r.id, _words(r.text), set(_words(r.answer or last_sentence(r.text))))
                  for r in sorted(rows, key=lambda r: (str(r.id), r.text)) if _words(r.text)]
        if not chosen:
            continue
        columns = {w: i for i, w in enumerate(sorted({w for i in chosen for w in i.words}))}
        n, total = _document_frequencies(docs, columns)
        idf = np.log((total + 2) / (n + 1))
        for item in chosen:
            item.columns = [columns[w] for w in item.words]
            usual = np.median(idf[sorted(set(item.columns))])
            item.rare = {c: i for i, c in enumerate(item.columns) if idf[c] >= usual}
        parts = [(owner, part) for owner, i in enumerate(chosen)
                 for part in np.array_split(i.columns, -(-len(i.columns) // (2 * STEP_WORDS)))]
        weighted = [_weights(part, idf) for _, part in parts]
        spark = docs.sparkSession
        table = spark.createDataFrame([(c.tolist(), w.tolist()) for c, w, _ in weighted],
                                      "columns array<int>, weights array<double>").repartition(8)
        full = min(len(columns), len(parts))
        rank = min(FIRST_RANK, full)
        while True:
            basis = latent_basis(table, len(columns), rank)
            targets = np.array([w @ basis[c] for c, w, _ in weighted])
            kept = np.linalg.norm(targets, axis=1)
            if kept.min() >= KEPT_LENGTH or rank == full:
                break
            rank = min(2 * rank, full)
        vectors = np.hstack([basis * idf[:, None], idf[:, None] ** 2]).astype(np.float32)
        yield LatentIndex(chosen, columns, idf, vectors,
                          (targets / np.maximum(kept, 1e-9)[:, None]).T.astype(np.float32),
                          [owner for owner, _ in parts],
                          (MIN_HELD * kept * [length for *_, length in weighted]).astype(np.float32),
                          max(len(i.words) for i in chosen))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", answer: str | None = None) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, word_share, cosine and first_word.

    All documents are searched in full for all items. ``answer`` names the
    benchmark's answer column; without one, an item's last sentence serves.
    Null or wordless texts hold nothing and items without words are never
    found; repeated rows each give rows, and other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))
    types = source.schema["doc_id"].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"doc_id {types[0]}, item_id {types[1]}, word_share double, cosine double, first_word long"
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    found, shared = docs.sparkSession.createDataFrame([], schema), None
    for index in build_indexes(source, benchmark, item_id, item_text, answer):
        if shared:
            # One block is held at a time.
            found = stored(found, "benchmark-items")
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(row, shared.value.items[item].id, *result)
                        for row, t in enumerate(values(batch.column(1)))
                        for item, result in sorted(shared.value.find(t).items())]
                row, item, share, cosine, first = zip(*rows) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, item_type),
                     pa.array(share, pa.float64()), pa.array(cosine, pa.float64()), pa.array(first, pa.int64())],
                    ["doc_id", "item_id", "word_share", "cosine", "first_word"])

        found = found.unionByName(source.transform(map_batches, search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", answer: str | None = None) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay.

    Null, empty and wordless texts stay, texts of any length are searched whole,
    and each of several equal rows is judged alike.
    """
    position = docs.columns.index(text)
    source = docs.select(F.col(text).cast("string").alias("text"))
    shared = None
    for index in build_indexes(source, benchmark, item_id, item_text, answer):
        if shared:
            docs = stored(docs, "clean-documents")
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not shared.value.find(t) for t in values(batch.column(position))],
                                            pa.bool_()))

        docs = docs.transform(map_batches, keep, docs.schema)
    return docs
