"""Corpus operators against brute force, exact round trips and hand-made odd rows."""

import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import (
    components, decontamination, jobs, language, packing, passages, personal_data, sharding, simhash, token_counts,
    token_files, tokens, vector_search,
)
from shelfwise.session import new_workspace

# Invented sentences; the numbers and addresses in them belong to nobody.
ODD_TEXTS = [
    (0, "The quick brown fox jumps over the lazy dog and runs home.", "a"),
    (1, "The quick brown fox jumps over the lazy dog and runs home.", "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \n\t ", "b"),
    (5, "Ça va? Größe  doppelt \n \n naïve <|endoftext|> 漢字 it's", "b"),
    (6, "mail a.b@mail.example.com, +1 (017) 555-7713, 4111 1111 1111 1111", "b"),
    (7, "word " * 5000, "b"),
]


@pytest.fixture(scope="module")
def source():
    return tokens.tokenizer_json()


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the results use as well.
    return spark.createDataFrame([(*r, 1, "x") for r in ODD_TEXTS],
                                 "doc_id long, text string, source string, shard int, component_id string")


@pytest.fixture(scope="module")
def plain_ids(source):
    tokenizer = Tokenizer.from_str(source)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_piecewise_ids_equal_the_tokenizer(source, plain_ids):
    parts = [" ", "  ", "\n", "\n\n", "\t", "a", "É", "×", "1", "'s", "'", "!", "\xa0", "\x1c", "　", "漢", "\0",
             "foo", "..", "\r\n", "<|endoftext|>", "_"]
    rng, ids = np.random.default_rng(0), tokens.piece_ids(source)
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(0, 9)))
        assert np.frombuffer(ids.of(text), "<u4").tolist() == plain_ids(text), repr(text)


def test_slices_give_the_text_back():
    text = "some words\nand lines  " * 50
    assert "".join(tokens.slices(text, 37)) == text
    assert "".join(tokens.pieces(text)) == text


def test_token_counts(docs, source, plain_ids):
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, source).collect()}
    for i, text, _ in ODD_TEXTS:
        n = len(plain_ids(text))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 512)


def test_packing_fills_sequences_without_gaps(docs, source, plain_ids):
    rows = packing.pack_documents(docs, source).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append(r)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    for i, text, _ in ODD_TEXTS:
        ids, at = [*plain_ids(text), 0], 0
        for r in sorted(by_doc[i], key=lambda r: r.piece):
            assert (r.start, r.ids_crc32) == (at, crc(ids[at:at + r.length]))
            assert r.length == 2048 or r.piece == 0
            at += r.length
        assert at == len(ids)


def test_packing_wastes_little():
    lengths = np.random.default_rng(0).integers(1, 2049, 4000)
    sequence, _ = packing.pack_lengths(lengths, 2048)
    assert np.bincount(sequence, weights=lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048


def test_token_files_round_trip(spark, docs, source, plain_ids):
    path = new_workspace(spark, "token-files-test")
    token_files.write_token_files(docs.repartition(3), path, source)
    rows, start = token_files.read_token_files(spark, path).orderBy("doc_id").collect(), 0
    for (i, text, _), r in zip(ODD_TEXTS, rows, strict=True):
        ids = [*plain_ids(text), 0]
        assert tuple(r) == (i, start, len(ids), crc(ids))
        start += len(ids)


def test_rank_coding_round_trip():
    for n in (0, 1, 5, 1000):
        ranks = (np.random.default_rng(n).integers(0, 2**32, n) >> np.random.default_rng(1).integers(0, 32, n)).astype("<u4")
        decoded = [x for part in token_files.decode_ranks(*token_files.encode_ranks(ranks)) for x in part]
        assert decoded[:n] == ranks.tolist()


def test_shards_hold_the_mixture(spark):
    rows = [(i, f"text {i}", "hot" if i % 3 else (None if i % 2 else f"s{i % 5}"), 1) for i in range(1501)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    placed = sharding.interleave_shards(frame, shards=7).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(sizes) == 7 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    mixture = placed.fillna({"source": "-"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "One  "), (4, "one two")]
    for group in range(12):
        base = rng.choice(words, 400)
        for _ in range(6):
            copy = base.copy()
            copy[rng.integers(0, 400, rng.integers(0, 3))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    prints = np.array([simhash.fingerprint(t) for _, t in rows], np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group
    assert [int(r.fingerprint, 16) for r in found] == prints.tolist()


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = np.random.default_rng(11)
    a, b, c, d, e = (" ".join(f"v{x}" for x in rng.integers(0, 10**6, 60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (None, e), (9, e), (8, e)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)


@pytest.mark.parametrize("codes", [1, 2])
def test_anchors_bring_all_near_pairs_together(codes):
    rng = np.random.default_rng(5)
    left = rng.integers(0, 2**63, 60)
    right = left.copy()
    for i in range(len(right)):
        for bit in rng.integers(0, 63, rng.integers(0, 4)):
            right[i] ^= 1 << int(bit)
    placed = simhash.place_at_anchors(np.concatenate([left, right]), 3, codes)
    at, home = {}, set()
    for anchor, value, own in placed.itertuples(index=False):
        at.setdefault(value, set()).add(anchor)
        if own:
            home.add((anchor, value))
    for a, b in zip(left.tolist(), right.tolist()):
        assert any((c, a) in home or (c, b) in home for c in at[a] & at[b])


def test_components_of_chain_and_hub(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    roots = {r.node: r.root for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 160)}}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(500)]  # many equal scores
    rows += [(500, None), (550, [1.0, None, 0.0, 0.0]), (600, [float("nan")] * 4), (650, [0.0] * 4), (651, [])]
    found = vector_search.top_inner_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block_rows=64).collect()
    usable = {i: np.floor(256 * np.array([*v, *[0] * (4 - len(v))])).astype(int) for i, v in rows
              if v is not None and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_personal_data_equals_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": all(int(x) <= 255 for x in text.split(".") if kind == "ip"),
                "card": 14 <= len(digits) <= 19 and personal_data.luhn_valid(digits),
                "phone": 10 <= len(digits) <= 15}[kind]

    rng = np.random.default_rng(4)
    parts = ["a", "@", ".", "b.c", "1", "23", "+1", " ", "-", "(", ")", "255", "4111111111111111", "%", "é", "300.1.2.3"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(0, 14)))
        want = {(m.start(), kind, m.end()) for kind, p in patterns.items() for m in re.finditer(p, text)
                if valid(kind, m[0])}
        assert want == {s[:3] for s in personal_data.find_spans(text) if s.kind in personal_data.BASE_KINDS}, text


def test_personal_data_checks_and_context():
    # Made-up secret and the account number that standards use as their example.
    text = 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" IBAN GB82 WEST 1234 5698 7654 32 OK'
    assert [s.kind for s in personal_data.find_spans(text)] == ["secret", "iban"]
    assert personal_data.mask_spans(text, personal_data.find_spans(text)) == 'token = "[SECRET]" IBAN [IBAN] OK'
    assert personal_data.find_spans("commit 24be64439e3e49cf46b2d7c90f3602a3d0b907ff") == []
    assert not personal_data.iban_valid("GB82 WEST 1234 5698 7654 33")


def test_long_secrets_are_found_whole():
    # A made-up key.
    text = f"private key: {'aB3/' * 250} end"
    assert personal_data.mask_spans(text, personal_data.find_spans(text)) == "private key: [SECRET] end"


def test_personal_data_of_odd_rows(docs):
    rows = {r.doc_id: r for r in personal_data.detect(docs).collect()}
    assert (rows[6].n_email, rows[6].n_phone, rows[6].n_card, rows[2].spans) == (1, 1, 1, "")
    masked = {r.doc_id: r for r in personal_data.mask(docs).collect()}
    assert masked[6].text == "mail [EMAIL], [PHONE], [CARD]" and masked[2].text is None and len(masked) == 8


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify(documents).join(documents.select("doc_id", "lang"), "doc_id")
    tested = found.where("held_out AND lang_pred <> 'und'").collect()
    assert len(tested) > 100 and np.mean([r.lang == r.lang_pred for r in tested]) > 0.97


def test_languages_of_odd_rows(docs):
    rows = {r.doc_id: r for r in language.identify(docs, language="source").collect()}
    assert [rows[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3 and 0 <= rows[0].score <= 1
    kept = language.drop_unidentified(docs, language="source")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5, 6, 7]


def test_unlabelled_documents_with_letters_stay(docs):
    kept = language.drop_unidentified(docs.withColumn("source", F.lit(None).cast("string")), language="source")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5, 6, 7]


def test_missing_labels_are_filled_with_the_predicted_language(spark):
    # Made-up languages: one has words of a to f, the other words of m to r.
    rng = np.random.default_rng(3)
    write = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(60))
    rows = [(i, write("abcdef" if i % 2 else "mnopqr"), None if i % 10 < 2 else f"l{i % 2}") for i in range(200)]
    kept = language.drop_unidentified(spark.createDataFrame(rows + [(200, "12 !", "l0")],
                                                            "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.lang for r in kept} == {i: f"l{i % 2}" for i in range(200)}
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.drop_unidentified(empty).collect() == []


def test_lists_of_account_numbers_are_found_whole():
    # Published sample numbers that belong to nobody.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "FR14 2004 1010 0505 0001 3M02 606"]
    text = "IBAN " + " ".join(numbers) + " AB12 NO NUMBER AT ALL " + numbers[0]
    found = [text[s.start:s.end] for s in personal_data.find_spans(text) if s.kind == "iban"]
    assert found == [*numbers, numbers[0]]


def test_near_duplicates_with_clashing_column_names(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, 5, 6, 7), (2, text, 5, 6, 7), (3, None, 5, 6, 7)],
                                 "doc_id long, text string, _print int, _row int, _row_ int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, text, 5, 6, 7), (3, None, 5, 6, 7)]


def test_shared_passages(spark):
    rng = np.random.default_rng(6)
    fresh = lambda n: " ".join(f"v{x}" for x in rng.integers(0, 10**6, n))
    passage = fresh(70)
    edited = passage.split()
    edited[20:22] = ["other"]
    rows = [(1, f"{fresh(90)} {passage} {fresh(20)}"), (2, f"{passage} {fresh(200)}"), (3, fresh(300)), (4, None),
            (5, f"{fresh(40)} {' '.join(edited)}"), (6, ""), (7, fresh(3))]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} | {r.other_doc_id for r in found} == {1, 2, 5}
    assert all(r.similarity >= 0.8 and r.end_word - r.start_word >= 50 for r in found)
    first = next(r for r in found if (r.doc_id, r.other_doc_id) == (2, 1))
    assert (first.start_word, first.end_word, first.other_start, first.other_end) == (0, 70, 90, 160)


def test_every_holder_of_a_passage_has_rows_under_its_own_id(spark, tmp_path):
    rng = np.random.default_rng(8)
    fresh = lambda n: " ".join(f"v{x}" for x in rng.integers(0, 10**6, n))
    passage = fresh(60)
    rows = [(1, f"{fresh(30)} {passage}"), (2, f"{passage} {fresh(40)}"), (3, fresh(100))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.shared_passages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, 30, 90, 2, 0, 60, 1.0), (2, 0, 60, 1, 30, 90, 1.0)]


def test_passages_are_found_beside_documents_with_fragments(spark):
    rng = np.random.default_rng(12)
    fresh = lambda n: [f"v{x}" for x in rng.integers(0, 10**6, n)]
    passage = fresh(60)
    # The first and the last documents hold one sentence of the passage each.
    rows = [(i, fresh(50) + passage[10 * i:10 * i + 10] + fresh(50)) for i in range(6)]
    rows += [(10, fresh(30) + passage + fresh(30)), (11, passage[:10] + fresh(80) + passage)]
    rows += [(20 + i, fresh(50) + passage[10 * i:10 * i + 10] + fresh(50)) for i in range(6)]
    found = passages.shared_passages(
        spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(11, 90, 150, 10, 30, 90, 1.0)]


def test_edited_passages_around_a_common_line_are_found(spark, monkeypatch):
    rng = np.random.default_rng(14)
    fresh = lambda n: [f"v{x}" for x in rng.integers(0, 10**6, n)]
    line = fresh(12)
    rows = [(i, fresh(40) + line + fresh(40)) for i in range(40)]
    want = set()
    for i in range(50, 60, 2):
        # Besides the line, no five words in a row stay.
        passage = fresh(24) + line + fresh(24)
        edited = [f"new{j}" if j % 5 == 4 and not 24 <= j < 36 else w for j, w in enumerate(passage)]
        rows += [(i, fresh(30) + passage + fresh(30)), (i + 1, fresh(45) + edited + fresh(15))]
        want.add((i + 1, i))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == want
    # The same when the holders of the line are compared in several blocks.
    monkeypatch.setattr(passages, "BLOCK", 7)
    assert sorted(passages.shared_passages(docs).collect()) == sorted(found)


def test_passages_with_regular_edits_are_found(spark):
    rng = np.random.default_rng(13)
    fresh = lambda n: [f"v{x}" for x in rng.integers(0, 10**6, n)]
    rows, want = [], set()
    for pair in range(40):
        passage = fresh(60 if pair % 2 else 52)
        edited = passage.copy()
        for i in range(9, 60, 10) if pair % 2 else [10]:
            edited[i] = "other"
        rows += [(2 * pair, fresh(30) + passage + fresh(30)), (2 * pair + 1, fresh(45) + edited + fresh(15))]
        want.add((2 * pair + 1, 2 * pair))
    found = passages.shared_passages(
        spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == want


def test_chains_rise_in_both_texts():
    chains = passages.best_chains(np.array([0, 10, 20, 30, 15]), np.array([100, 110, 120, 130, 5]))
    assert chains[0] == (0, 35, 100, 135) and len(chains) == 2


def test_common_words_equals_table():
    rng = np.random.default_rng(8)
    for _ in range(200):
        a, b = (rng.choice(list("abcd"), rng.integers(0, 12)).tolist() for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert passages.common_words(a, b) == table[-1, -1]


def test_decontamination_finds_copies_and_paraphrases(spark):
    rng = np.random.default_rng(9)
    fresh = lambda n: [f"v{x}" for x in rng.integers(0, 10**6, n)]
    items = [(i, " ".join(fresh(24)) + ". Answer is " + " ".join(fresh(4)) + ".") for i in range(20)] + [(99, None), (98, "?")]
    words = items[3][1].split()
    reworded = [w if i % 5 else "other" for i, w in enumerate(words[:24])] + words[24:]
    no_answer = [w if i % 3 else "other" for i, w in enumerate(words[:24])]
    rows = [(1, " ".join([*fresh(300), *words, *fresh(50)])), (2, " ".join([*fresh(33), *reworded])),
            (3, " ".join(fresh(200))), (4, None), (5, ""), (6, " ".join(no_answer + fresh(60)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_contamination(frame, benchmark).collect()) == [
        (1, 3), (2, 3)]
    kept = decontamination.drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_copies_of_items_of_any_length_are_found(spark):
    rng = np.random.default_rng(14)
    fresh = lambda n: [f"v{x}" for x in rng.integers(0, 10**6, n)]
    items = [fresh(n) for n in (2, 4, 30, 100, 900, 2000)]
    other = fresh(400)  # words of the benchmark, around the short copies
    rows = [(i, other[:150] + words + other[150:300]) for i, words in enumerate(items)] + [(9, other[::-1])]
    found = decontamination.find_contamination(
        spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([*items, other])], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect() if r.item_id < 6} == {(i, i) for i in range(6)}


def test_empty_tables(spark, docs, source):
    empty = docs.limit(0)
    benchmark = spark.createDataFrame([(1, "some item text")], "item_id long, text string")
    path = new_workspace(spark, "empty-token-files")
    token_files.write_token_files(empty, path, source)
    for result in (token_counts.count_tokens(empty, source), packing.pack_documents(empty, source),
                   token_files.read_token_files(spark, path), sharding.interleave_shards(empty),
                   simhash.near_duplicates(empty), personal_data.detect(empty), passages.shared_passages(empty),
                   language.identify(empty, language="source"), decontamination.find_contamination(empty, benchmark),
                   decontamination.find_contamination(docs, benchmark.limit(0)),
                   vector_search.top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.collect() == []


def test_edited_passage_is_found_among_many_holders_of_its_lines(spark):
    words = (f"w{i}" for i in itertools.count())
    fresh = lambda n: [next(words) for _ in range(n)]
    passage = fresh(60)
    edited = passage[:33] + ["changed"] + passage[34:]
    # Forty documents hold each ten-word line of the passage, and go on differently.
    rows = [(100 * line + i, fresh(40) + passage[10 * line:10 * line + 10] + fresh(40))
            for line in range(6) for i in range(40)]
    rows += [(1001, fresh(30) + passage + fresh(30)), (1002, fresh(20) + edited + fresh(20))]
    found = passages.shared_passages(
        spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.start_word, r.end_word, r.other_doc_id) for r in found] == [(1002, 20, 80, 1001)]


def test_passages_of_very_long_texts_keep_their_positions(spark):
    words = (f"w{i}" for i in itertools.count())
    fresh = lambda n: [next(words) for _ in range(n)]
    passage = fresh(60)
    rows = [(1, fresh(20_000) + passage + fresh(9_000)), (2, fresh(4_070) + passage + fresh(100))]
    found = passages.shared_passages(
        spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.other_doc_id, r.other_start, r.other_end) for r in found} == {
        (2, 4_070, 4_130, 1, 20_000, 20_060)}


def test_benchmark_in_several_blocks_is_found_whole(spark, monkeypatch):
    rng = np.random.default_rng(4)
    fresh = lambda n: " ".join(f"v{x}" for x in rng.integers(0, 3000, n))
    items = [(i, fresh(30) + ".") for i in range(90)]
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 6_000)
    frame = spark.createDataFrame(
        [(i, f"{fresh(40)} {text} {fresh(40)}") for i, text in items] + [(1000 + i, fresh(120)) for i in range(50)],
        "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(90)]
    kept = decontamination.drop_contaminated(frame, benchmark).collect()
    assert sorted(r.doc_id for r in kept) == list(range(1000, 1050))
