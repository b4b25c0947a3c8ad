"""Distances between sources against a plain computation over every term and pair."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import source_audit

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plain_audit(docs, min_documents, top_terms):
    """The same rules, term by term and pair by pair. ``docs`` holds (text, lang, source)."""
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    rows = []
    for lang in {g[0] for g in uses}:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        groups = {s: c for (g, s), c in uses.items() if g == lang}
        together = sum(groups.values(), Counter())

        def share(counts, term):
            total = sum(counts[t] for t in kept)
            return 1 + 1_000_000_000 * (counts[term] + 2) // (total + 2 * len(kept))

        shares = {s: {t: share(c, t) for t in kept} for s, c in groups.items()}
        whole = {t: share(together, t) for t in kept}
        price = lambda p, q: (p - q) ** 2 // (p + q)
        for s, own in shares.items():
            pairs = [(sum(price(own[t], q[t]) for t in kept), o) for o, q in shares.items() if o != s]
            terms = [(price(own[t], whole[t]), t) for t in kept if groups[s][t] and own[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1)
                         if part == "pair" or i <= top_terms]
    return sorted(rows)


def audited(spark, docs, **options):
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                  "text string, lang string, source string, value long, term string")
    return sorted(tuple(r) for r in source_audit.audit_sources(frame, **options).select(*COLUMNS).collect())


@pytest.fixture(scope="module")
def docs():
    # Made-up words; the frequent ones occur in every source, the others in a few.
    rng = np.random.default_rng(5)
    words = [w for i in range(60) for w in (f"{chr(97 + i % 26)}w{'x' * (i // 26)}", f"Éa{chr(0x4E00 + i)}")]
    found = [(" ".join(rng.choice(words, 12, p=np.arange(120, 0, -1) / 7260)) + " A-b_C", lang, f"s{i % n}")
             for lang, n in (("en", 7), ("de", 3)) for i in range(90)]
    return found + found[:5] + [(None, "en", "none"), ("", None, None), ("...", "en", None), ("only here", "xx", "s1"),
                                ("a " * 5000, "en", "s1")]


def test_equals_plain_computation(spark, docs):
    assert audited(spark, docs, min_documents=3, top_terms=4) == plain_audit(docs, 3, 4)


def test_small_tiles_and_parts_give_the_same(spark, docs, monkeypatch):
    monkeypatch.setattr(source_audit, "TILE_SOURCES", 2)
    monkeypatch.setattr(source_audit, "TILE_TERMS", 7)
    assert audited(spark, docs, min_documents=2, top_terms=3) == plain_audit(docs, 2, 3)


def test_no_kept_term_gives_zero_distances_and_an_empty_table_nothing(spark, docs):
    assert audited(spark, docs, min_documents=10_000) == plain_audit(docs, 10_000, 10)
    assert audited(spark, []) == []


@pytest.mark.parametrize("sources, terms", [((1, 1), 1), ((3, 5), 1), ((4, 1), 9), ((6, 6), 33)])
def test_quadtree_traversal_equals_the_full_matrix(sources, terms):
    rng = np.random.default_rng(terms)
    absent = tuple(rng.integers(1, 50, n) for n in sources)
    dense = [np.repeat(a[:, None], terms, 1) for a in absent]
    cells = []
    for matrix in dense:
        rows, columns = np.nonzero(rng.random(matrix.shape) < 0.3)
        share = rng.integers(50, 10**9, len(rows))
        matrix[rows, columns] = share
        cells.append((rows, columns, share))
    p, q = dense[0][:, None, :], dense[1][None, :, :]
    expected = ((p - q) ** 2 // (p + q)).sum(2)
    assert np.array_equal(source_audit.compare_sources(absent, tuple(cells), terms), expected)


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(source_audit, "_PART_BYTES", 5)
    text = "Abc déf  ghijklmnop 1 Q".encode()
    assert [t.decode() for part in source_audit._parts(text) for t in part] == ["abc", "déf", "ghijklmnop", "q"]
