"""Language of documents by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent letter n-grams. A
document is ranked in the same way, and its distance to a language is the sum
of how far each of its n-grams is out of place in that language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.llm.common import map_batches, values
from shelfwise.llm.tokens import slices

UNKNOWN = "und"
PROFILE_SIZE = 400
# Documents per language from which its profile is learned, on average.
TRAINING_DOCS = 2000
HELD_OUT_FOLDS = 5

_SPACE = 32
_CHAR_BITS = 21  # enough for any code point


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of a text's words, a space at either end included."""
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for part in slices(text or ""):
        chars = np.frombuffer(f" {part.lower()} ".encode("utf-32-le"), "<u4").astype(np.int64)
        chars = np.where(_is_letter()[chars], chars, _SPACE)
        chars = chars[np.append(True, (chars[1:] != _SPACE) | (chars[:-1] != _SPACE))]
        if len(chars) < 3:
            continue
        pairs = chars[:-1] << _CHAR_BITS | chars[1:]
        triples = (chars[:-2] << 2 * _CHAR_BITS | pairs[1:])[chars[1:-1] != _SPACE]
        found, n = np.unique(np.concatenate([chars[chars != _SPACE], pairs, triples]), return_counts=True)
        if len(codes):
            found, where = np.unique(np.concatenate([codes, found]), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate([counts, n])).astype(np.int64)
        codes, counts = found, n
    return codes, counts


class Profiles:
    """Ranks of the most frequent n-grams of each language."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(ranked), size
        self.codes = np.unique(np.concatenate([np.empty(0, np.int64), *map(np.array, ranked.values())]).astype(np.int64))
        # The last column stands for n-grams that no profile holds.
        self.ranks = np.full((len(ranked), len(self.codes) + 1), np.iinfo(np.int32).max, np.int64)
        for row, language in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.codes, ranked[language])] = np.arange(len(ranked[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance over the largest possible one."""
        codes, counts = ngrams(text)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        top = codes[np.lexsort((codes, -counts))[:self.size]]
        at = np.searchsorted(self.codes, top)
        at[(at == len(self.codes)) | (self.codes[np.minimum(at, len(self.codes) - 1)] != top)] = len(self.codes)
        out_of_place = np.minimum(np.abs(self.ranks[:, at] - np.arange(len(top))), self.size).sum(axis=1)
        nearest = int(out_of_place.argmin())
        return self.languages[nearest], 1 - float(out_of_place[nearest]) / (self.size * len(top))


def learn_profiles(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang",
                   training_docs: int = TRAINING_DOCS, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language in ``labelled``, from about ``training_docs`` whole documents of each.

    The documents are chosen by a hash of their id. Rows without text or
    language are ignored. The result holds ``size`` numbers per language.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"),
        F.col(language).cast("string").alias("lang"))
    shares = {r.lang: min(1.0, training_docs / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return Profiles({}, size)
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(x)) for lang, x in shares.items()))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, lang in zip(values(batch.column(0)), values(batch.column(1))):
                codes, counts = ngrams(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts.astype(np.int64))],
                    ["lang", "code", "n"])

    totals = (chosen.select("text", "lang").transform(map_batches, count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    ranked: dict[str, list[int]] = {lang: [] for lang in shares}
    for r in totals.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        ranked[r.lang].append(r.code)
    return Profiles({lang: codes for lang, codes in ranked.items() if codes}, size)


def held_out(id_column: str = "doc_id"):
    """Whether a row belongs to the fold that profiles are never learned from."""
    return F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8")) % HELD_OUT_FOLDS == 0


def identify(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Predict the language of every whole text, learned from the labelled rows that are not held out.

    Returns doc_id, held_out, lang_pred and score (0 to 1). A text that is
    null or has no letter gives ``und`` with score 0, as does every text when
    nothing is labelled. Equal distances go to the language that sorts first.
    Repeated rows each give a row; other columns of ``docs`` are ignored.
    """
    profiles = learn_profiles(docs.where(~held_out(id_column)), id_column, text, language)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out(id_column), F.lit(False)).alias("held_out"),
                         F.col(text).cast("string").alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in values(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.transform(
        map_batches, predict, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      language: str = "lang") -> DataFrame:
    """``docs`` without the documents that have no language, and with missing labels filled in.

    Null texts and those without a letter go. Of the others, those without a
    label get the predicted language; given labels stay as they are, and a
    label stays null when nothing is labelled from which :func:`identify` could
    learn. All columns stay, and repeated rows are treated alike. Texts of any
    length are read whole; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        learn_profiles(docs.where(~held_out(id_column)), id_column, text, language))
    position, label = docs.columns.index(text), docs.columns.index(language)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([any(map(str.isalpha, t or "")) for t in values(batch.column(position))],
                                          pa.bool_()))
            found = [given if given is not None else shared.value.predict(t)[0]
                     for given, t in zip(values(batch.column(label)), values(batch.column(position)))]
            columns = list(batch.columns)
            columns[label] = pa.array([None if x == UNKNOWN else x for x in found], batch.schema.field(label).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.transform(map_batches, fill, docs.schema)
