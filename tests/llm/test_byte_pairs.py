"""Byte-pair encoding against the tokenizer library, and exact round trips."""

import numpy as np
import pytest
import tiktoken

from shelfwise.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def words(ranks):
    return byte_pairs.Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(words):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=words.ids, special_tokens={})


def ids_of(words, texts):
    return [np.frombuffer(i, "<i4").tolist() for i in words.encode(texts)]


def test_equals_the_library(words, library):
    parts = [" ", "  ", "\n", "\n\n", "\t", "a", "É", "×", "1", "'s", "'", "!", "\xa0", "\x1c", "　", "漢", "\0", "foo",
             "..", "\r\n", "<|endoftext|>", "_", "\x85", "straße", "ing", "🙂"]
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    assert ids_of(words, texts) == [library.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("width", [256, 4])
def test_long_pieces_equal_the_library(words, library, monkeypatch, width):
    monkeypatch.setattr(byte_pairs, "MATRIX_BYTES", width)
    letters = np.random.default_rng(2).choice(list("abcdefé"), 20_000)
    texts = ["".join(letters), " " * 3000 + "x", "ab" * 2000, "漢字" * 300, "internationalisation", "".join(letters[:300])]
    assert ids_of(words, texts) == [library.encode_ordinary(t) for t in texts]


def test_groups_and_a_full_cache_change_nothing(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "GROUP_CHARS", 7)
    monkeypatch.setattr(byte_pairs, "CACHE_PIECES", 3)
    texts = ["one two  three\n\n four's five", None, "", "seventeen " * 9]
    assert ids_of(byte_pairs.Vocabulary(ranks), texts) == [library.encode_ordinary(t or "") for t in texts]


def test_vocabulary_in_which_a_later_token_has_a_lower_rank():
    # Made-up ranks: "bc" joins before "ab", and the whole "abcd" is known although its halves are not.
    import base64

    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"ab", b"abc", b"abcde"]
    lines = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    own = byte_pairs.Vocabulary(lines)
    assert ids_of(own, ["abcd", "abab", "abcde"]) == [[258, ord("d")], [257, 257], [259]]


def test_round_trip_of_odd_rows(spark, ranks):
    texts = [None, "", " \n ", "Ça va? 漢字 <|endoftext|>", "word " * 5000, "twice", "twice"]
    docs = spark.createDataFrame([(i if i < 5 else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    encoded = byte_pairs.encode(docs, ranks)
    found = byte_pairs.decode(encoded, ranks).collect()
    assert sorted(r.decoded.decode() for r in found) == sorted(t or "" for t in texts)
    assert {r.doc_id: len(r.ids) for r in found if r.doc_id in (0, 1)} == {0: 0, 1: 0}
    assert byte_pairs.decode(encoded.limit(0), ranks).collect() == []


def test_unknown_ids_are_an_error(spark, words, ranks):
    with pytest.raises(ValueError):
        words.decode(np.array([10**6]))
    odd = spark.createDataFrame([(1, None), (2, [None, 0])], "doc_id long, ids array<int>")
    assert [len(r.decoded) for r in byte_pairs.decode(odd, ranks).orderBy("doc_id").collect()] == [0, 1]
