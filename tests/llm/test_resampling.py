"""Importance resampling against a plain computation of every step."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from shelfwise.llm import resampling


def plain_runs(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, min_words, longest, buckets, seed):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    runs = [plain_runs(t, longest) for _, t in docs]
    here = Counter(bucket(r) for _, found in runs for r in found)
    there = Counter(bucket(r) for t in target for r in plain_runs(t, longest)[1])
    all_here, all_there = here.total() + buckets, there.total() + buckets
    rows = []
    for (doc, _), (words, found) in zip(docs, runs):
        weight = sum(math.floor(1000 * math.log((there[b] + 1) * all_here / ((here[b] + 1) * all_there)))
                     for b in map(bucket, found))
        h = int(sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(found), weight, score, None, len(words)])
    enough = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for i, row in enumerate(enough[:percent * len(enough) // 100], 1):
        row[4] = i
    return sorted((r[:5] for r in rows), key=str)


@pytest.fixture(scope="module")
def texts():
    # Made-up sentences; every third one is about the target's subject.
    subjects = ["stars and Planets in the night sky", "a ledger of grain, oil and salt", "Größe 42 des Schiffs — naïve!"]
    docs = [(i, " ".join([subjects[i % 3]] * (1 + i % 7)) + f" no{i % 11}") for i in range(60)]
    return docs + [(60, None), (61, ""), (62, "?!"), (3, docs[3][1]), (3, docs[3][1]), (None, docs[4][1]),
                   (63, "sky " * 3000)]


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 45)])
def test_equals_plain_computation(spark, texts, longest, percent, monkeypatch):
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "doc_id long, text string, rank int, words string")
    target = spark.createDataFrame([(t,) for t in ("planets of the night sky", "Stars", None, "")], "text string")
    found = resampling.resample(docs, target, percent=percent, min_words=8, longest=longest, buckets=97)
    expected = plain_resample(texts, [r.text for r in target.collect()], percent, 8, longest, 97, 2024)
    assert sorted(map(list, found.collect()), key=str) == expected
    assert any(r[4] for r in expected)


def test_parts_of_long_texts_lose_no_run(monkeypatch):
    import pyarrow as pa

    text = "one Two, three four -- five six seven eight nine".encode()
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([1]), "text": pa.array([text], pa.binary())})
    whole = next(resampling._hash_runs(3, 10**6)([batch])).to_pylist()[0]
    monkeypatch.setattr(resampling, "PART_CHARS", 6)
    parts = next(resampling._hash_runs(3, 10**6)([batch])).to_pylist()[0]
    assert parts["words"] == whole["words"] == 9
    assert sorted(parts["buckets"]) == sorted(whole["buckets"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).collect() == []
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [r.n_features for r in resampling.resample(one, docs, min_words=1, percent=100).collect()] == [3]
