"""How far the sources of each language differ in their words.

The counts of a language's terms in its sources form a matrix with one row per
source and one column per term, most of it zero. It is cut into tiles of a
bounded size, and every tile is held as a quadtree (a K²-tree with K = 2) that
stores only quadrants with a count in them. Two sources are compared by going
down both trees together: where neither has a count, all terms of the quadrant
cost the same and are priced at once; only the other leaves are visited.

All arithmetic is in integers. A share of 1 is written as 1,000,000,000.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfwise.llm.common import map_batches, ship_package, stored, values

# A term is a run of ASCII letters and of characters outside ASCII; capital ASCII letters count as small ones.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
# Texts are read in parts of about this many bytes.
_PART_BYTES = 1 << 20
# Entries that a task holds before it passes its counts on.
_HELD_ENTRIES = 400_000
# Sources and terms in a tile, on average for terms.
TILE_SOURCES = 32
TILE_TERMS = 1024


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text``, some at a time."""
    marked, start = text.translate(_TERM_BYTES), 0
    while start < len(marked):
        end = marked.find(b" ", start + _PART_BYTES)
        end = len(marked) if end < 0 else end
        yield marked[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term in every source of this task's documents."""
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms.keys(), pa.binary()), pa.array(terms.values(), pa.int64()),
                 pa.array(map(documents[lang, source].__getitem__, terms), pa.int64())],
                ["lang", "source", "term", "uses", "documents"])

    for batch in batches:
        for lang, source, text in zip(*map(values, batch.columns)):
            seen = set()
            for terms in _parts(text):
                uses[lang, source].update(terms)
                seen.update(terms)
            documents[lang, source].update(seen)
            held += len(seen)
            if held > _HELD_ENTRIES:
                held = sum(map(len, uses.values()))
                if held > _HELD_ENTRIES // 2:
                    yield from counted()
                    uses.clear(), documents.clear()
                    held = 0
    yield from counted()


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a source (or language) with ``total`` uses of ``terms`` terms."""
    return F.call_function("div", (uses + 2).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"),
                           (total + 2 * terms).cast("decimal(38,0)")) + 1


def _quadtree(rows: np.ndarray, columns: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The quadtree of a matrix with side 2**depth and something in the given cells.

    Returns the order of the cells as leaves, and per level a table with the
    number of each node's four quadrants on the next level. -1 stands for a
    quadrant of zeros, and so do all quadrants of node -1.
    """
    codes = np.zeros(len(rows), np.int64)
    for bit in range(depth):
        codes |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
    order = np.argsort(codes)
    below, levels = codes[order], []
    for _ in range(depth):
        nodes, parent = np.unique(below >> 2, return_inverse=True)
        quadrants = np.full((len(nodes) + 1, 4), -1)
        quadrants[parent, below & 3] = np.arange(len(below))
        levels.append(quadrants)
        below = nodes
    return order, levels[::-1]


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(absent: tuple[np.ndarray, np.ndarray], cells: tuple[tuple, tuple], terms: int) -> np.ndarray:
    """Summed price of all ``terms`` for every source of one band against every source of another.

    ``absent`` holds, per band, each source's share for a term that it lacks;
    ``cells`` the rows, columns and shares of the terms that it has.
    """
    depth = int(max(len(absent[0]), len(absent[1]), terms, 1) - 1).bit_length()
    trees = [_quadtree(rows, columns, depth) for rows, columns, _ in cells]
    shares = [share[order] for (_, _, share), (order, _) in zip(cells, trees)]
    rows = [np.arange(len(a)) for a in absent]
    total = np.zeros((len(rows[0]), len(rows[1])), np.int64)
    lacking = np.zeros_like(total)
    # One entry per pair of quadrants with the same columns; a tree without cells has no node at all.
    nodes = [np.array([0 if len(s) else -1]) for s in shares]
    at = [np.zeros(1, np.int64) for _ in range(3)]
    halves = np.indices((2, 2, 2)).reshape(3, 8, 1)
    for level in range(depth):
        size = depth - level - 1
        nodes = [tree[level][node, 2 * half + halves[2]].ravel()
                 for (_, tree), node, half in zip(trees, nodes, halves)]
        at = [(2 * a + half).ravel() for a, half in zip(at, halves)]
        inside = (at[0] << size < len(rows[0])) & (at[1] << size < len(rows[1])) & (at[2] << size < terms)
        zeros = (nodes[0] < 0) & (nodes[1] < 0)
        i, j, k = (a[inside & zeros] for a in at)
        blocks = np.zeros([(len(r) - 1 >> size) + 1 for r in rows], np.int64)
        np.add.at(blocks, (i, j), np.minimum(terms - (k << size), 1 << size))
        lacking += blocks[np.ix_(rows[0] >> size, rows[1] >> size)]
        nodes, at = [n[inside & ~zeros] for n in nodes], [a[inside & ~zeros] for a in at]
    if depth == 0 and nodes[0][0] < 0 and nodes[1][0] < 0:
        lacking += terms
    else:
        found = [np.where(n < 0, a[i], np.append(s, 0)[n]) for n, a, i, s in zip(nodes, absent, at, shares)]
        np.add.at(total, (at[0], at[1]), _price(*found))
    return total + lacking * _price(absent[0][:, None], absent[1][None, :])


def _compare_tile(key: tuple, sources: pa.Table, cells: pa.Table) -> pa.Table:
    """Prices of one tile's terms for every pair of its sources, in both directions."""
    lang, _, *bands = (k.as_py() for k in key)
    terms = cells["term"].combine_chunks().dictionary_encode()
    column, share, band = terms.indices.to_numpy(), cells["share"].to_numpy(), cells["band"].to_numpy()
    # Columns with many counts come first, so that zeros lie together.
    place = np.empty(len(terms.dictionary), np.int64)
    place[np.argsort(-np.bincount(column, minlength=len(place)), kind="stable")] = np.arange(len(place))
    names, absent, parts = [], [], []
    for wanted in bands:
        here = sources.filter(pa.compute.equal(sources["band"], wanted))
        names.append(here["source"].to_pylist())
        absent.append(here["absent"].to_numpy())
        number = {name: i for i, name in enumerate(names[-1])}
        mine = np.flatnonzero(band == wanted)
        rows = np.array([number[s] for s in values(cells["source"].take(mine))], np.int64)
        parts.append((rows, place[column[mine]], share[mine]))
    prices = compare_sources(tuple(absent), tuple(parts), sources["tile_terms"][0].as_py())
    found = [(a, b, int(prices[i, j])) for i, a in enumerate(names[0]) for j, b in enumerate(names[1]) if a != b]
    if bands[0] != bands[1]:
        found += [(b, a, price) for a, b, price in found]
    a, b, price = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": pa.array(a, pa.string()),
                     "item": pa.array(b, pa.string()), "value": pa.array(price, pa.int64())})


def _bands(frame: DataFrame) -> DataFrame:
    """One copy of each row per pair of bands that its source belongs to."""
    return (frame.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
            .withColumn("a", F.least("band", "other")).withColumn("b", F.greatest("band", "other")))


def audit_sources(docs: DataFrame, min_documents: int = 10, top_terms: int = 10, text: str = "text",
                  lang: str = "lang", source: str = "source") -> DataFrame:
    """Distance of every source to the others of its language, and the terms that set it apart.

    Terms in fewer than ``min_documents`` documents of a language are left
    out. Rows of part ``pair`` hold the distance to each other source, those
    of part ``term`` the ``top_terms`` terms that a source uses most above its
    language's share; both are ranked by value. Null texts, languages and
    sources count as empty ones. Repeated rows count each time, texts of any
    length are read whole, and a source without terms is compared as well. An
    empty table gives an empty result; other columns are ignored.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    word = Window.partitionBy("lang", "term")
    # All counts of a term meet in one task, one row per source; its first source stands for the term itself.
    cells = stored(
        named.withColumn("text", F.col("text").cast("binary"))
        .transform(map_batches, _count, "lang string, source string, term binary, uses long, documents long")
        .withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .select("lang", "source", "term", "uses", F.sum("uses").over(word).alias("lang_uses"),
                F.sum("documents").over(word).alias("documents"),
                (F.col("source") == F.min("source").over(word)).alias("first"))
        .where(F.col("documents") >= min_documents).drop("documents"), "term-counts")

    words = cells.where("first")
    sizes = words.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_uses").alias("lang_total"))
    groups = named.select("lang", "source").distinct()
    groups = stored(
        groups.join(cells.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
        .join(groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")), "lang")
        .join(sizes, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("bands", F.ceil(F.col("sources") / TILE_SOURCES))
        .withColumn("band", F.pmod(F.xxhash64("source"), "bands"))
        .withColumn("tiles", F.greatest(F.lit(1), F.ceil(F.col("terms") / TILE_TERMS)))
        .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
                    .otherwise(F.lit(1))), "sources")
    cells = (cells.join(groups.toDF(*groups.columns), ["lang", "source"])
             .withColumn("share", _share(F.col("uses"), F.col("total"), F.col("terms")))
             .withColumn("lang_share", _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))))

    ship_package(docs.sparkSession)
    tile, tile_of_term = ["lang", "tile", "a", "b"], F.pmod(F.xxhash64("term"), "tiles").alias("tile")
    tile_sizes = (words.join(groups.select("lang", "tiles").distinct(), "lang")
                  .groupBy("lang", tile_of_term).agg(F.count(F.lit(1)).alias("tile_terms")))
    pairs = (
        _bands(groups.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
               .join(tile_sizes, ["lang", "tile"], "left").na.fill(0, ["tile_terms"]))
        .select(*tile, "source", "band", "absent", "tile_terms").groupBy(*tile)
        .cogroup(_bands(cells.withColumn("tile", tile_of_term))
                 .select(*tile, "source", "band", "term", "share").groupBy(*tile))
        .applyInArrow(_compare_tile, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    above = F.col("share") - F.col("lang_share")
    terms = cells.where(above > 0).select(
        "lang", "source", F.col("term").alias("item"),
        F.call_function("div", above * above, F.col("share") + F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(*columns)
            .unionByName(terms.withColumn("part", F.lit("term")).withColumn("rank", rank)
                         .where(F.col("rank") <= top_terms).select(*columns)))
