"""Passages that documents share, found by chaining seeds.

Texts are cut into overlapping sections, so that no step grows with the length
of a text. Seeds are five-word shingles, chosen so that eight equal words in a
row always have one in common. Occurrences of a seed that also agree in the
words after it, as far as a shortest passage reaches, belong together: each is
linked to the first of them, which holds those words as well. Occurrences that
go on differently are linked pair by pair. Where those are many, as with a
common line, the words around every two of them are compared first, and those
in which too few agree for a shortest passage are not linked. The links of two
sections are chained: in a chain, positions rise in both texts, and distance
between neighbours costs score. A Fenwick tree finds each link's best
predecessor. Chains are then extended by alignment, across edited words, until
too few words agree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.common import map_batches, ship_package, stored, values


SEED_WORDS = 5
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
# Score lost per word of distance between chained seeds, both texts together.
GAP_COST = 0.05
# Of as many shingles in a row, the one with the smallest hash is a seed.
SEED_WINDOW = 4
# Words of a section, and shortest passages in the overlap of two sections.
SECTION_WORDS = 4096
OVERLAP_PASSAGES = 4
# Different continuations of a seed up to which all pairs of them are linked at once; beyond it,
# the words around each pair are compared first.
ALL_PAIRS = 16
# Occurrences of one seed that a task compares with as many others.
BLOCK = 1024
# Links that two sections need to be compared, if no shortest passage is the same in both:
# by chance, many share one line or turn of phrase.
MIN_LINKS = 2
# Cells that section numbers are hashed into, to leave sections without links out of joins.
CELLS = 1 << 20
# Words looked at for an extension across edits, and the share of them that must agree.
REACH = 50
REACH_SHARE = 0.5
# Words whose seeds are sent on at a time, and bytes of text for each group of seeds.
SLICE_WORDS = 500_000
GROUP_BYTES = 24_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def sections(words: list[str], size: int, overlap: int) -> Iterator[tuple[int, list[str]]]:
    """Stretches of ``size`` words with their first word's position; neighbours share ``overlap`` words."""
    for start in range(0, max(1, len(words) - overlap), size - overlap):
        yield start, words[start:start + size]


def seeds(words: list[str], k: int = SEED_WORDS, reach: int = MIN_WORDS
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the seeds, their hashes and hashes of the words after them.

    The last one covers the words that a passage of ``reach`` words always has
    from its first seed on, or those left; it is odd where all of them are there.
    """
    n = len(words) - k + 1
    if n < 1:
        return np.empty(0, np.int32), np.empty(0, np.uint64), np.empty(0, np.uint32)
    hashes = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(k):
        mixed = (mixed ^ hashes[i:i + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    if n > SEED_WINDOW:
        inner = np.lib.stride_tricks.sliding_window_view(mixed, SEED_WINDOW).min(axis=1)
        edge = np.zeros(SEED_WINDOW - 1, np.uint64)
        around = np.concatenate([edge, inner, edge])
        at = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(around, SEED_WINDOW).max(axis=1) == mixed)
    else:
        at = np.arange(n)
    # Differences of a running polynomial, brought to the same power by the inverse of its base.
    powers = np.cumprod(np.full(len(words), _MIX))
    total = np.append(np.uint64(0), np.cumsum((hashes + np.uint64(1)) * _MIX * powers))
    inverse = np.cumprod(np.full(n, np.uint64(pow(int(_MIX), -1, 1 << 64))))
    end = at + reach - SEED_WINDOW + 1
    after = (total[np.minimum(end, len(words))] - total[at]) * inverse[at] >> np.uint64(32)
    after = after & ~np.uint64(1) | (end <= len(words)).astype(np.uint64)
    return at.astype(np.int32), mixed[at], after.astype(np.uint32)


def link_seeds(seed: np.ndarray, after: np.ndarray, doc: np.ndarray, at: np.ndarray,
               reach: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Links between occurrences of seeds, and occurrences that are still to be compared with each other.

    Links are (doc, other, position, other position, weight), with other < doc.
    The weight is ``MIN_LINKS`` where the words after the seed are the same as
    far as a shortest passage reaches, else 1. Occurrences (doc, position, seed)
    are those of seeds that go on in more than ``ALL_PAIRS`` ways, one for each way.
    """
    order = np.argsort(seed, kind="stable")
    same = seed[order[1:]] == seed[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    order = order[np.lexsort((at[order], doc[order], after[order], seed[order]))]
    seed, after, doc, at = seed[order], after[order], doc[order], at[order]
    n = len(seed)
    if not n:
        return np.empty((0, 5), np.int64), np.empty((0, 3), np.int64)
    place = np.arange(n)
    new_seed = np.append(True, seed[1:] != seed[:-1])
    new_class = new_seed | np.append(True, after[1:] != after[:-1])
    new_doc = new_class | np.append(True, doc[1:] != doc[:-1])
    first, own = (np.maximum.accumulate(np.where(new, place, 0)) for new in (new_class, new_doc))
    runs = np.flatnonzero(new_doc)
    length = np.zeros(n, np.int64)
    length[runs] = np.diff(np.append(runs, n))
    # The nth occurrence in a document goes with the nth in the first document, or with its last.
    rank, most = place - own, length[first] - 1
    overlaps = (rank > most) & (at - np.append(0, at[:-1]) < reach)
    a = np.flatnonzero((doc != doc[first]) & ~overlaps)
    left, right = [a], [first[a] + np.minimum(rank, most)[a]]
    weight = [np.where(after[a] & 1, MIN_LINKS, 1)]
    # One occurrence for each way in which a seed goes on.
    rest = np.flatnonzero(new_class)
    group = np.cumsum(new_seed)[rest]
    many = np.bincount(group)[group] > ALL_PAIRS
    few, few_group = rest[~many], group[~many]
    for step in range(1, min(ALL_PAIRS, len(few))):
        pair = few_group[step:] == few_group[:-step]
        left.append(few[step:][pair])
        right.append(few[:-step][pair])
        weight.append(np.ones(pair.sum(), np.int64))
    many = rest[many]
    many = many[np.lexsort((at[many], doc[many], seed[many]))]
    # Where a text repeats a word or two over and over, the ends of that stretch stand for it.
    start = np.append(True, (np.diff(seed[many]) != 0) | (np.diff(doc[many]) != 0)
                      | (np.diff(at[many]) >= SEED_WORDS))[:len(many)]
    many = many[start | np.append(start[1:], True)[:len(many)]]
    left, right, weight = np.concatenate(left), np.concatenate(right), np.concatenate(weight)
    left, right = np.where(doc[left] > doc[right], left, right), np.where(doc[left] > doc[right], right, left)
    links = np.stack([doc[left], doc[right], at[left], at[right], weight], axis=1)
    return links[links[:, 0] != links[:, 1]], np.stack([doc[many], at[many], seed[many]], axis=1)


def _word_sets(texts: list[bytes], near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of 256 bits for the first ``near`` and the first ``far`` words, one byte each, of every text.

    A word's second, third and later occurrences have bits of their own.
    """
    words = np.frombuffer(b"".join(t[:far].ljust(far, b"\0") for t in texts), np.uint8).reshape(-1, far)
    there = np.arange(far) < np.array([len(t) for t in texts])[:, None]
    sets, first, row = np.zeros((len(texts), 4), np.uint64), None, np.arange(len(texts))
    for j in range(far):
        bit = words[:, j] + (words[:, :j] == words[:, j:j + 1]).sum(axis=1).astype(np.uint8) * np.uint8(101)
        sets[row, bit >> 6] |= there[:, j].astype(np.uint64) << (bit & 63).astype(np.uint64)
        if j == near - 1:
            first = sets.copy()
    return first, sets


def alike(before: list[bytes], behind: list[bytes], part: np.ndarray | None = None, min_words: int = MIN_WORDS,
          min_similarity: float = MIN_SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of occurrences of a seed that can lie in a common passage, by the words on both sides.

    Of a passage of ``min_words`` words, at least half of those beside the seed
    are on one side. All but the edited ones must be among the other text's
    words there. With ``part``, only rows of its first part are compared with the others.
    """
    near, edits = _side(min_words, min_similarity)
    sides = [(*_word_sets(texts, near, near + edits), np.array([len(t) >= near for t in texts]))
             for texts in (before, behind)]
    left, right = [], []
    rows = others = np.arange(len(before))
    if part is not None:
        rows, others = np.flatnonzero(part == part.min()), np.flatnonzero(part != part.min())
    for i in rows.tolist():
        at = others[i + 1:] if part is None else others
        for swap in (False, True):
            fits = np.zeros(len(at), bool)
            for first, full, whole in sides:
                missing = first[at] & ~full[i] if swap else first[i] & ~full[at]
                fits |= (np.bitwise_count(missing).sum(axis=1) <= edits) & (whole[at] if swap else whole[i])
            at = at[fits]
        left.append(np.full(len(at), i))
        right.append(at)
    return np.concatenate(left), np.concatenate(right)


def _side(min_words: int, min_similarity: float) -> tuple[int, int]:
    """Words that a shortest passage has on one side of a seed at least, and words of it that may be edited."""
    return max(1, (min_words - SEED_WORDS + 1) // 2), int((1 - min_similarity) * min_words + 1e-6)


def thin_out(left: np.ndarray, right: np.ndarray, k: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The links without those close behind a kept one in a stretch of equal words; its last one stays."""
    order = np.lexsort((left, left - right))
    left, right = left[order], right[order]
    # Seeds that touch on one diagonal lie in one stretch of equal words.
    start = np.append(True, (np.diff(left) > k) | (np.diff(left - right) != 0))
    first = np.maximum.accumulate(np.where(start, np.arange(len(left)), 0))
    block = (left - left[first]) // (4 * k)
    kept = start | np.append(True, np.diff(block) != 0) | np.append(start[1:], True)
    return left[kept], right[kept]


def best_chains(left: np.ndarray, right: np.ndarray, k: int = SEED_WORDS,
                gap_cost: float = GAP_COST) -> list[tuple[int, int, int, int]]:
    """Chains of links (left[i], right[i]) as (left start, left end, right start, right end) in words.

    A link scores ``k``; the sum of both gaps to its predecessor costs
    ``gap_cost`` a word. Chains are taken from the best on, each link once.
    """
    links = np.unique(np.stack([left, right], axis=1), axis=0)
    column = np.unique(links[:, 1], return_inverse=True)[1] + 1
    size = int(column.max())
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = np.zeros(len(links)), np.full(len(links), -1)
    waiting: list[int] = []
    for i, (a, b) in enumerate(links.tolist()):
        if waiting and links[waiting[0], 0] < a:
            # Links enter the tree only once the left position has moved on.
            for j in waiting:
                value, at = (score[j] + gap_cost * (links[j, 0] + links[j, 1]), j), int(column[j])
                while at <= size:
                    tree[at] = max(tree[at], value)
                    at += at & -at
            waiting = []
        best, at = (-np.inf, -1), int(column[i]) - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - gap_cost * (a + b)
        score[i] = k + max(0.0, gain)
        if gain > 0:
            before[i] = best[1]
        waiting.append(i)
    chains, used = [], np.zeros(len(links), bool)
    for end in np.argsort(-score, kind="stable").tolist():
        if used[end]:
            continue
        start = end
        used[end] = True
        while before[start] >= 0 and not used[before[start]]:
            start = int(before[start])
            used[start] = True
        chains.append((int(links[start, 0]), int(links[end, 0]) + k, int(links[start, 1]), int(links[end, 1]) + k))
    return chains


def common_words(left: list[str], right: list[str]) -> int:
    """Length of the longest common subsequence, one bit per word of ``left``."""
    where: dict[str, int] = {}
    for i, word in enumerate(left):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    row = full
    for word in right:
        match = row & where.get(word, 0)
        row = (row + match | row - match) & full
    return len(left) - row.bit_count()


def _reach(left: list[str], right: list[str], common: int, sizes: tuple[int, int],
           min_similarity: float) -> tuple[int, int, int]:
    """How far a passage goes on in the words that follow it: words of either text and common ones."""
    if set(left).isdisjoint(right):
        return 0, 0, 0
    where: dict[str, int] = {}
    for i, word in enumerate(left):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    row, best, known = full, (0, 0, 0), 0
    for q, word in enumerate(right, 1):
        places = where.get(word)
        if not places:
            continue
        match = row & places
        row = (row + match | row - match) & full
        # No more words can be common than are known on both sides.
        known += 1
        if known < REACH_SHARE * q or common + known < min_similarity * (sizes[1] + q):
            continue
        while places:
            p = places.bit_length()
            places ^= 1 << p - 1
            if p + q <= best[0] + best[1]:
                break
            same = p - (row & (1 << p) - 1).bit_count()
            if (same >= REACH_SHARE * max(p, q)
                    and common + same >= min_similarity * max(sizes[0] + p, sizes[1] + q)):
                best = p, q, same
    return best


def align(left: list[str], right: list[str], left_core: tuple[int, int], right_core: tuple[int, int],
          min_similarity: float = MIN_SIMILARITY) -> tuple[int, int, int, int, float]:
    """Extend a core in both directions, across edits, as long as enough words agree."""
    (a, b), (c, d) = left_core, right_core
    common = b - a if left[a:b] == right[c:d] else common_words(left[a:b], right[c:d])
    moved = common >= min_similarity * max(b - a, d - c)
    while moved:
        start = a, b
        while b < len(left) and d < len(right) and left[b] == right[d]:
            b, d, common = b + 1, d + 1, common + 1
        while a > 0 and c > 0 and left[a - 1] == right[c - 1]:
            a, c, common = a - 1, c - 1, common + 1
        p, q, same = _reach(left[b:b + REACH], right[d:d + REACH], common, (b - a, d - c), min_similarity)
        b, d, common = b + p, d + q, common + same
        p, q, same = _reach(left[max(0, a - REACH):a][::-1], right[max(0, c - REACH):c][::-1], common,
                            (b - a, d - c), min_similarity)
        a, c, common = a - p, c - q, common + same
        moved = (a, b) != start
    return a, b, c, d, common / max(b - a, d - c, 1)


def compare(left: list[str], right: list[str], left_at: np.ndarray, right_at: np.ndarray,
            min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY
            ) -> list[tuple[int, int, int, int, float]]:
    """Passages of two texts around their links: start and end in either, and similarity.

    Where a chain as a whole is too dissimilar, each of its links is extended by itself.
    """
    if left == right:
        return [(0, len(left), 0, len(right), 1.0)] if len(left) >= min_words else []
    tried: list[tuple[int, int, int, int, float]] = []

    def extend(a: int, b: int, c: int, d: int) -> bool:
        if any(t[0] <= a and b <= t[1] and t[2] <= c and d <= t[3] for t in tried):
            return True
        found = align(left, right, (a, b), (c, d), min_similarity)
        if found[4] >= min_similarity:
            tried.append(found)
        return found[4] >= min_similarity

    left_at, right_at = thin_out(left_at, right_at)
    for a, b, c, d in best_chains(left_at, right_at):
        if not extend(a, b, c, d):
            inside = (left_at >= a) & (left_at < b) & (right_at >= c) & (right_at < d)
            for i, j in zip(left_at[inside].tolist(), right_at[inside].tolist()):
                extend(i, i + SEED_WORDS, j, j + SEED_WORDS)
    return sorted({t for t in tried if min(t[1] - t[0], t[3] - t[2]) >= min_words})


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _lists(starts: np.ndarray, column: np.ndarray | pa.Array) -> pa.ListArray:
    """``column`` cut into lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(column)).astype(np.int32)), pa.array(column))


def _by_sections(links: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Links in order of their two sections, the first of each pair, and its columns key, other, a and b."""
    links = links[np.lexsort((links[:, 1], links[:, 0]))]
    starts = np.flatnonzero(np.append(True, (links[1:, :2] != links[:-1, :2]).any(axis=1))[:len(links)])
    return links, starts, [pa.array(links[starts, 0]), pa.array(links[starts, 1]),
                           _lists(starts, links[:, 2].astype(np.int32)), _lists(starts, links[:, 3].astype(np.int32))]


def _sections(docs: DataFrame, id_column: str, text: str, min_words: int) -> DataFrame:
    """Sections of all texts, stored with a number each: key, doc, start (in words) and text."""
    source = docs.where(F.col(text).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc"), F.col(text).cast("string").alias("text"))
    overlap = OVERLAP_PASSAGES * min_words
    size = max(SECTION_WORDS, 4 * overlap)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in enumerate(values(batch.column(1))):
                words = _words(value)
                if len(words) < max(min_words, SEED_WORDS):
                    continue
                starts, texts = zip(*((start, " ".join(part)) for start, part in sections(words, size, overlap)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([row] * len(starts))), pa.array(starts, pa.int32()),
                     pa.array(texts, pa.string())], ["doc", "start", "text"])

    id_type = source.schema["doc"].dataType.simpleString()
    return stored(source.transform(map_batches, cut, f"doc {id_type}, start int, text string")
                  .withColumn("key", F.monotonically_increasing_id()), "sections")


def _linked_sections(parts: DataFrame, min_words: int, min_similarity: float) -> DataFrame:
    """Pairs of sections to compare: key, other (smaller) and links, the positions of their common seeds."""
    groups = 1 + (parts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES

    def pack(keys: list[int], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        at, seed, after = (np.concatenate(x) for x in zip(*found))
        doc = np.repeat(np.array(keys, np.int64), [len(f[0]) for f in found])
        group = (seed >> np.uint64(32)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        group, doc = group[order], doc[order]
        new_group = np.append(True, group[1:] != group[:-1])
        runs = np.flatnonzero(new_group | np.append(True, doc[1:] != doc[:-1]))
        starts = np.flatnonzero(new_group)
        first_run = np.searchsorted(runs, starts)
        return pa.RecordBatch.from_arrays(
            [pa.array(group[starts].astype(np.int64)), _lists(first_run, doc[runs]),
             _lists(first_run, np.diff(np.append(runs, len(doc))).astype(np.int32)),
             _lists(starts, seed[order].astype(np.uint32).view(np.int32)), _lists(starts, after[order].view(np.int32)),
             _lists(starts, at[order])],
            ["group", "docs", "sizes", "seed", "after", "at"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found, n = [], [], 0
        for batch in batches:
            for key, value in zip(values(batch.column(0)), values(batch.column(1))):
                words = value.split(" ")
                keys.append(key)
                found.append(seeds(words, reach=min_words))
                n += len(words)
                if n >= SLICE_WORDS:
                    yield pack(keys, found)
                    keys, found, n = [], [], 0
        if keys:
            yield pack(keys, found)

    def link(table: pa.Table) -> pa.Table:
        docs, sizes, seed, after, at = (
            pc.list_flatten(table[c]).combine_chunks().to_numpy() for c in ("docs", "sizes", "seed", "after", "at"))
        links, many = link_seeds(seed, after, np.repeat(docs, sizes), at, min_words)
        links, starts, columns = _by_sections(links)
        weight = np.add.reduceat(links[:, 4], starts) if len(starts) else links[:, 4]
        names = ["key", "other", "a", "b", "weight"]
        # Occurrences still to be compared have no other section; their seeds stand in b.
        _, first, open_columns = _by_sections(np.insert(many, 1, 0, axis=1))
        open_columns[1] = pa.nulls(len(first), pa.int64())
        return pa.concat_tables([pa.table([*columns, weight], names=names),
                                 pa.table([*open_columns, np.full(len(first), MIN_LINKS)], names=names)])

    found = stored(
        parts.select("key", "text").transform(
            map_batches, sample, "group long, docs array<long>, sizes array<int>, seed array<int>, after array<int>, "
                                 "at array<int>")
        .groupBy("group").applyInArrow(link, "key long, other long, a array<int>, b array<int>, weight long")
        .groupBy("key", "other").agg(F.collect_list(F.struct("a", "b")).alias("links"), F.sum("weight").alias("weight"))
        .where(F.col("weight") >= MIN_LINKS).drop("weight"), "seed-links")
    frequent = _frequent_links(parts, found.where("other IS NULL"), min_words, min_similarity)
    return stored(found.where("other IS NOT NULL").unionByName(frequent)
                  .groupBy("key", "other").agg(F.flatten(F.collect_list("links")).alias("links")), "section-pairs")


def _frequent_links(parts: DataFrame, occurrences: DataFrame, min_words: int, min_similarity: float) -> DataFrame:
    """Links between occurrences of frequent seeds that have enough words around them in common.

    Every two occurrences of a seed are compared, in blocks that share the work among the tasks.
    """
    width = sum(_side(min_words, min_similarity))
    held = occurrences.select("key", F.flatten("links.a").alias("places"), F.flatten("links.b").alias("seeds"))
    blocks = (held.select(F.explode("seeds").alias("seed")).groupBy("seed").count().where(F.col("count") > BLOCK)
              .select("seed", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, behind = [], []
            for text, places in zip(values(batch.column(1)), values(batch.column(2))):
                words = bytes(zlib.crc32(w.encode()) & 255 for w in text.split(" "))
                before += [words[max(0, at - width):at][::-1] for at in places]
                behind += [words[at + SEED_WORDS:at + SEED_WORDS + width] for at in places]
            yield pa.RecordBatch.from_arrays(
                [pc.list_flatten(batch.column(3)), batch.column(0).take(pc.list_parent_indices(batch.column(2))),
                 pc.list_flatten(batch.column(2)), pa.array(before, pa.binary()), pa.array(behind, pa.binary())],
                ["seed", "key", "at", "before", "behind"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, key, at, before, behind = batch.column(1)[row].values.flatten()
                key, at = key.to_numpy(), at.to_numpy()
                i, j = alike(before.to_pylist(), behind.to_pylist(),
                             part.to_numpy() if batch.column(0)[row].as_py() else None, min_words, min_similarity)
                i, j = np.where(key[i] > key[j], i, j), np.where(key[i] > key[j], j, i)
                links = np.stack([key[i], key[j], at[i], at[j]], axis=1)[key[i] != key[j]]
                if len(links):
                    yield pa.RecordBatch.from_arrays(_by_sections(links)[2], ["key", "other", "a", "b"])

    blocks_of = F.coalesce("blocks", F.lit(1))
    return (_linked_only(parts, held, "key").select("key", "text").join(held, "key")
            .transform(map_batches, surround, "seed int, key long, at int, before binary, behind binary")
            .join(F.broadcast(blocks), "seed", "left")
            .withColumn("part", F.pmod(F.xxhash64("key", "at"), blocks_of).cast("int"))
            .withColumn("step", F.explode(F.sequence(F.lit(0), blocks_of - 1)))
            .groupBy("seed", F.least("part", "step").alias("one"), F.greatest("part", "step").alias("two"))
            .agg(F.collect_list(F.struct("part", "key", "at", "before", "behind")).alias("held"))
            .select(F.expr("one < two"), "held")
            .transform(map_batches, link, "key long, other long, a array<int>, b array<int>")
            .select("key", "other", F.array(F.struct("a", "b")).alias("links")))


def _linked_only(parts: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """``parts`` without most of those that no pair has on this side.

    At most ``CELLS`` numbers are broadcast, whatever the number of pairs.
    """
    cell = lambda column: F.pmod(F.xxhash64(column), F.lit(CELLS)).alias("cell")
    used = pairs.select(cell(side)).distinct()
    return parts.select("*", cell("key")).join(F.broadcast(used), "cell", "left_semi").drop("cell")


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that two documents share, edits included.

    Returns doc_id, start_word, end_word (exclusive), other_doc_id (smaller),
    other_start, other_end and similarity: common words in order over the
    longer passage. All documents with the same ``min_words`` words in a row
    are linked to the first that has them, so they are connected without
    listing every pair; whole copies appear as one long passage. An edited
    passage is found from the places where eight words in a row stayed; it
    needs ``MIN_LINKS`` of them, or one in a line that many texts hold and go on
    from differently, and is followed for 100 words beyond the last one. Words are compared in lower case. Texts of any
    length are searched whole; passages longer than ``SECTION_WORDS`` words come
    in overlapping pieces. Null, empty and short texts have no passages, rows
    with one id count as one document, and other columns of ``docs`` are ignored.
    """
    parts = _sections(docs, id_column, text, min_words)
    id_type = parts.schema["doc"].dataType.simpleString()
    pairs = _linked_sections(parts, min_words, min_similarity)
    margin = 2 * max(min_words, REACH)
    places = F.flatten("links.b")
    cut = F.greatest(F.array_min(places) - margin, F.lit(0))
    # Many pairs can have the same first section; joined last, the other one spreads them over the tasks.
    # Of the first one, only the words around the links go on.
    right = (pairs.join(_linked_only(parts, pairs, "other").select(
        F.col("key").alias("other"), F.col("doc").alias("other_doc"), F.col("start").alias("other_start"),
        F.col("text").alias("right")), "other")
             .select("key", "links", "other_doc", "other_start", cut.alias("cut"), F.array_join(F.slice(
                 F.split("right", " "), cut + 1, F.array_max(places) + margin - cut), " ").alias("right")))
    texts = (right.join(_linked_only(parts, pairs, "key").withColumnRenamed("text", "left"), "key")
             .where("doc <> other_doc")
             .select("doc", "start", "left", "other_doc", (F.col("other_start") + F.col("cut")).alias("other_start"),
                     "right", "links", "cut"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = [], []
            for row, (left, right) in enumerate(zip(values(batch.column(2)), values(batch.column(5)))):
                lists = batch.column(6)[row].values
                left_at, right_at = (lists.field(side).flatten().to_numpy().astype(np.int64) for side in ("a", "b"))
                found = compare(left.split(" "), right.split(" "), left_at, right_at - batch.column(7)[row].as_py(),
                                min_words, min_similarity)
                rows += [row] * len(found)
                spans += found
            take = pa.array(rows, pa.int64())
            a, b, c, d, same = zip(*spans) if spans else ((),) * 5
            start, other_start = batch.column(1).take(take), batch.column(4).take(take)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), pc.add(start, pa.array(a, pa.int32())),
                 pc.add(start, pa.array(b, pa.int32())), batch.column(3).take(take),
                 pc.add(other_start, pa.array(c, pa.int32())), pc.add(other_start, pa.array(d, pa.int32())),
                 pa.array(same, pa.float64())],
                ["doc_id", "start_word", "end_word", "other_doc_id", "other_start", "other_end", "similarity"])

    found = texts.transform(
        map_batches, search, f"doc_id {id_type}, start_word int, end_word int, other_doc_id {id_type}, "
                             "other_start int, other_end int, similarity double")
    sides = ("doc_id", "start_word", "end_word"), ("other_doc_id", "other_start", "other_end")
    swapped = F.col("doc_id") < F.col("other_doc_id")
    return found.select(
        *(F.when(swapped, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in zip(*sides)),
        *(F.when(swapped, F.col(a)).otherwise(F.col(b)).alias(b) for a, b in zip(*sides)), "similarity").distinct()


def by_document(found: DataFrame) -> DataFrame:
    """Shared passages as seen from both of their documents, so that each holder has rows under its own id."""
    own, other = ("doc_id", "start_word", "end_word"), ("other_doc_id", "other_start", "other_end")
    names = (*own, *other)
    views = [F.struct(*(F.col(c).alias(name) for c, name in zip(columns, names)), "similarity")
             for columns in (names, (*other, *own))]
    return found.select(F.explode(F.array(*views)).alias("view")).select("view.*")
