"""Drawing the documents that are most like a target corpus, by importance resampling.

Every text becomes a bag of hashed word runs. A hash bucket's gain says how
much more often the target uses it than the corpus does; a document's weight is
the sum of its gains. A seeded Gumbel number is added to each weight, and the
documents with the highest scores are a sample without replacement in which
likelier ones come more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelfwise.llm.common import map_batches, stored, values
from shelfwise.operators.ranking import global_rank

# Everything but digits, small ASCII letters and characters outside ASCII stands between words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Texts are split in parts of about this many characters.
PART_CHARS = 1 << 20
# Hashed words that a worker keeps, and the longest of them.
CACHE_WORDS = 300_000
CACHE_WORD_CHARS = 64


class _Checksums(dict):
    """CRC-32 of word runs in UTF-8, filled on demand."""

    def __missing__(self, word: str) -> int:
        checksum = crc32(word.encode())
        if len(self) < CACHE_WORDS and len(word) <= CACHE_WORD_CHARS:
            self[word] = checksum
        return checksum


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts that end between words."""
    between, start = re.compile(NO_WORD), 0
    while len(text) - start > PART_CHARS:
        gap = between.search(text, start + PART_CHARS)
        if gap is None:
            break
        yield text[start:gap.start()]
        start = gap.end()
    yield text[start:]


def _hash_runs(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of words and the buckets of all word runs, repeats included, of every text."""
        split, between, checksums = Split(Regex(NO_WORD), "removed"), re.compile(NO_WORD), _Checksums()

        def hashed(text: bytes | None) -> tuple[int, np.ndarray]:
            words, tail, carried, sums = 0, "", 0, []
            # Lower-casing bytes changes ASCII letters only.
            for part in _parts((text or b"").lower().decode()):
                part = tail + part
                found = split.pre_tokenize_str(part)
                words += len(found) - carried
                sums += [checksums[word] for word, _ in found[carried:]]
                spans = [span for _, span in found] if longest > 1 else []
                for length in range(2, longest + 1):
                    # A run reaches from its first word's start to its last word's end.
                    first = max(carried - length + 1, 0)
                    sums += [checksums[between.sub(" ", part[start:end])]
                             for (start, _), (_, end) in zip(spans[first:], spans[first + length - 1:])]
                if spans:
                    # Runs may begin with the last words of this part and end in the next one.
                    carried = min(longest - 1, len(spans))
                    tail = part[spans[-carried][0]:spans[-1][1]] + " "
            return words, np.array(sums, np.uint32) % buckets

        for batch in batches:
            words, runs = zip(*map(hashed, values(batch.column(1))))
            ends = np.cumsum([0, *map(len, runs)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(runs).astype(np.int32)))],
                ["doc_id", "words", "buckets"])
    return run


def hash_runs(docs: DataFrame, longest: int = 1, buckets: int = 10_000, id_column: str = "doc_id",
              text: str = "text") -> DataFrame:
    """doc_id, ``words`` and the ``buckets`` of all runs of 1 to ``longest`` words; a null text has none."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, _hash_runs(longest, buckets), f"doc_id {id_type}, words long, buckets array<int>")


def bucket_gains(runs: DataFrame, target_runs: DataFrame, buckets: int) -> np.ndarray:
    """Gain of every bucket in thousandths: how much likelier the target uses it, on a log scale.

    At most one row per bucket comes to the driver from either side.
    """
    counts = []
    for side in (runs, target_runs):
        counts.append(np.zeros(buckets))
        for r in side.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
            counts[-1][r["bucket"]] = r["count"]
    here, there = counts
    return np.floor(1000 * np.log((there + 1) * (here.sum() + buckets) / ((here + 1) * (there.sum() + buckets)))
                    ).astype(np.int64)


def _sum_gains(gains):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            ends = runs.offsets.to_numpy() - runs.offsets[0].as_py()
            sums = np.cumsum(np.append(0, gains.value[runs.flatten().to_numpy()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums[ends[1:]] - sums[ends[:-1]])], ["doc_id", "words", "n_features", "weight"])
    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id", text: str = "text",
             target_text: str = "text") -> DataFrame:
    """Weight, score and rank of every document; only drawn documents have a rank.

    ``percent`` of the documents with ``min_words`` words or more are drawn,
    those with the highest scores; ties go to the smaller id. Null and empty
    texts have no features and weight 0. Repeated rows are drawn each for
    itself, rows without an id come first among equals, and texts of any length
    are read whole. An empty table gives an empty result, and with an empty
    ``target`` rare words weigh more. Other columns of both are ignored.
    """
    runs = stored(hash_runs(docs, longest, buckets, id_column, text), "word-runs")
    wanted = stored(hash_runs(target.withColumn("doc_id", F.lit(0)), longest, buckets, "doc_id", target_text),
                    "target-runs")
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(runs, wanted, buckets))
    drawn = runs.where(F.col("words") >= min_words).count() * percent // 100

    id_type = runs.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = (map_batches(runs, _sum_gains(gains), f"doc_id {id_type}, words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
              .withColumn("enough", F.col("words") >= min_words))
    ranked = global_rank(scored, [F.desc("enough"), F.desc("score"), F.asc("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("enough") & (F.col("rank") <= drawn), F.col("rank").cast("long")).alias("rank"))
