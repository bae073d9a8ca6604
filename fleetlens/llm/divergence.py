"""How far the sources of a language differ in their use of words.

The counts of terms by (language, source) form a sparse matrix.  It is cut
into tiles of columns, and each tile becomes a k²-tree with k = 2: a quadrant
without counts is one zero bit.  All pairs of sources walk down a tile's tree
together.  Where both are in empty quadrants they stop, and the columns they
skipped are priced by one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.counts import TermCounter
from fleetlens.llm.scan import text_slices, word_spans
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table

#: A term counts for a language when this many of its documents hold it.
MIN_DOCS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Shares of terms are whole numbers of this part of one.
UNIT = 1_000_000_000
#: Counts in one tile, on average; a tile also gets a row for each source of its language.
TILE_COUNTS = 1 << 16
#: Pairs of quadrants that walk down together.
WALK = 1 << 17

_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_LETTER = np.array([b >= 0x80 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A for b in range(256)])
_GROUP = ["lang", "source"]


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences and documents of every term.

    A term is a run of letters and of characters beyond ASCII, A-Z in lower
    case.  Nulls count as empty.  Rows may repeat; each is a document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, groups = TermCounter(), {}
        for batch in batches:
            names = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            group_of = np.array([groups.setdefault(name, len(groups)) for name in names], np.int64)
            row = 0
            for rows, data, offsets in text_slices(batch, "text"):
                starts, ends = word_spans(_LETTER[data], offsets)
                counter.add(_LOWER[data], starts, ends, offsets, group_of[row : row + rows.num_rows])
                row += rows.num_rows
                if counter.is_full():
                    yield _named(counter.take(), list(groups))
        yield _named(counter.take(), list(groups))

    text_rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = text_rows.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _named(counts: tuple, groups: list[tuple[str, str]]) -> pa.RecordBatch:
    group, *columns = counts
    names = [pa.array([g[i] for g in groups], pa.string()).take(pa.array(group)) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([*names, *map(pa.array, columns)], [*_GROUP, "term", "n", "n_docs"])


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of its group's terms, in units, exactly."""
    return (F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(UNIT), total + terms) + 1).cast("long")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


@dataclass(frozen=True)
class Divergence:
    """What ``compare_sources`` finds."""

    #: (lang, source, other, value): how far a source's shares are from those of another source.
    pairs: DataFrame
    #: (lang, source, term, value): terms that a source uses more than its language does.
    terms: DataFrame


def compare_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = MIN_DOCS
) -> Divergence:
    """Compare the word use of all sources of each language.

    A language's terms are those found in ``min_docs`` of its documents.  A
    term's share p in a source is 1 + its count plus one, over all counts of
    the source plus the number of terms, in billionths, rounded down; the
    distance of p from another share q is (p - q)² / q, rounded down, and that
    of two sources its sum over all terms.  Every source of a language is
    compared, also one without any term.

    Nulls in the three columns count as empty text and repeated rows count each
    time; other columns aren't read.  An empty table gives empty results.
    """
    by_term = Window.partitionBy("lang", "term")
    counts = count_terms(docs, text, lang, source).withColumns(
        {
            "lang_n": F.sum("n").over(by_term),
            "lang_docs": F.sum("n_docs").over(by_term),
            "once": F.col("source") == F.min("source").over(by_term),
        }
    )
    counts = stage(counts.where(F.col("lang_docs") >= min_docs).drop("lang_docs", "n_docs"), "term-counts")

    names = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source")))).distinct()
    totals = counts.groupBy(*_GROUP).agg(F.sum("n").alias("total"), F.count("*").alias("cells"), F.count_if("once").alias("new"))
    groups = names.join(totals, _GROUP, "left").fillna(0, ["total", "cells", "new"])
    langs = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("new").alias("n_terms"),
        # Enough counts to a tile that its rows of sources are few beside them.
        F.ceil(F.sum("cells") / F.greatest(F.lit(TILE_COUNTS), 4 * F.count("*"))).alias("tiles"),
    )
    groups = groups.select(*_GROUP, "total").join(langs, "lang")
    groups = stage(groups.withColumn("base", F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("total"), F.col("n_terms")))), "sources")

    cells = counts.join(groups, _GROUP).withColumn("p", _share(F.col("n"), F.col("total"), F.col("n_terms")))
    mean = _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    terms = cells.withColumn("q", mean).where("p > q").select(*_GROUP, "term", _distance(F.col("p"), F.col("q")).alias("value"))
    return Divergence(_pairs(cells, groups), terms)


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    column = F.xxhash64("term")
    placed = cells.select("lang", F.pmod(column, F.col("tiles")).alias("tile"), "source", column.alias("column"), "p")
    rows = groups.where("tiles > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"), "source", F.lit(None).cast("long").alias("column"), F.col("base").alias("p")
    )
    tiles = placed.union(rows).groupBy("lang", "tile")
    met = tiles.applyInArrow(_compare_tile, "lang string, source string, other string, columns long, value long")
    met = met.groupBy(*_GROUP, "other").agg(F.sum("columns").alias("columns"), F.sum("value").alias("value"))
    one, two = groups.select(*_GROUP, "base", "n_terms"), groups.select("lang", F.col("source").alias("other"), F.col("base").alias("other_base"))
    empty = (F.col("n_terms") - F.coalesce("columns", F.lit(0))) * _distance(F.col("base"), F.col("other_base"))
    pairs = one.join(two, "lang").where("source != other").join(met, [*_GROUP, "other"], "left")
    return pairs.select(*_GROUP, "other", F.coalesce(F.coalesce("value", F.lit(0)) + empty, F.lit(0)).cast("long").alias("value"))


class QuadTree:
    """A k²-tree (k = 2) over the nonzero cells of a matrix.

    ``children[level][4 * node + quadrant]`` is a quadrant's node on the next
    level, or -1 where all its cells are zero.  The last four entries of each
    level belong to node -1, so an empty quadrant has empty quadrants.
    """

    def __init__(self, n_rows: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        self.n_rows = n_rows
        largest = int(max(n_rows - 1, columns.max(initial=0)))
        self.levels = max(1, largest.bit_length())
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.levels):
            code |= ((columns >> bit) & 1) << (2 * bit) | ((rows >> bit) & 1) << (2 * bit + 1)
        order = np.argsort(code)
        code, self.values = code[order], values[order]
        self.children = []
        nodes = np.zeros(1, np.int64)
        for level in range(1, self.levels + 1):
            below = np.unique(code >> 2 * (self.levels - level))
            slots = np.full(4 * len(nodes) + 4, -1, np.int64)
            slots[4 * np.searchsorted(nodes, below >> 2) + (below & 3)] = np.arange(len(below))
            self.children.append(slots)
            nodes = below

    def meetings(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(row, later row, their cells or -1) for all columns where either row has a cell."""
        root = np.zeros(1, np.int64)
        waiting = [(0, root, root, root, root)]
        while waiting:
            level, one, two, node, other = waiting.pop()
            if level == self.levels:
                apart = one < two
                yield one[apart], two[apart], node[apart], other[apart]
                continue
            for low in range(0, len(one), WALK):
                part = slice(low, low + WALK)
                waiting.append((level + 1, *self._down(level, one[part], two[part], node[part], other[part])))

    def _down(self, level: int, *pairs: np.ndarray) -> list[np.ndarray]:
        one, two, node, other = pairs
        # A quadrant's rows start at its number, shifted by the levels below it.
        end = -(-self.n_rows >> (self.levels - level - 1))
        found = []
        for upper in (0, 1):
            for lower in (0, 1):
                for column in (0, 1):
                    a = self.children[level][4 * node + 2 * upper + column]
                    b = self.children[level][4 * other + 2 * lower + column]
                    row, later = 2 * one + upper, 2 * two + lower
                    on = ((a >= 0) | (b >= 0)) & (row <= later) & (later < end)
                    found.append((row[on], later[on], a[on], b[on]))
        return [np.concatenate(f) for f in zip(*found, strict=True)]


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Sum the distances of all pairs of a tile's sources over the columns where either has a count."""
    share = tile.column("p").to_numpy()
    is_base = tile.column("column").is_null().to_numpy()
    names, row = np.unique(tile.column("source").to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    base = np.zeros(len(names), np.int64)
    base[row[is_base]] = share[is_base]
    cells = tile.filter(pa.array(~is_base))
    _, column = np.unique(cells.column("column").to_numpy(), return_inverse=True)
    tree = QuadTree(len(names), row[~is_base], column, share[~is_base])

    sums: list[np.ndarray] = []
    for one, two, node, other in tree.meetings():
        if not len(one):
            continue
        p = np.where(node >= 0, tree.values[node], base[one])
        q = np.where(other >= 0, tree.values[other], base[two])
        square = (p - q) ** 2
        pair = one * len(names) + two
        order = np.argsort(pair, kind="stable")
        at = np.flatnonzero(np.append(True, np.diff(pair[order]) != 0))
        parts = (np.ones(len(pair), np.int64), square // q, square // p)
        sums.append(np.stack([pair[order][at], *(np.add.reduceat(v[order], at) for v in parts)]))
    pair, columns, forth, back = np.concatenate(sums, axis=1) if sums else np.zeros((4, 0), np.int64)
    one, two = names[pair // len(names)], names[pair % len(names)]
    return pa.table(
        {
            "lang": pa.array([tile.column("lang")[0].as_py()] * (2 * len(pair)), pa.string()),
            "source": pa.array(np.concatenate([one, two]), pa.string()),
            "other": pa.array(np.concatenate([two, one]), pa.string()),
            "columns": np.concatenate([columns, columns]),
            "value": np.concatenate([forth, back]),
        }
    )


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source of a language, how far the other sources are, and the terms that set it apart."""
    found = compare_sources(read_table(spark, tables_dir, "documents").select("text", "lang", "source"))
    ranked = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    pairs = found.pairs.withColumnRenamed("other", "item").withColumn("rank", F.row_number().over(ranked))
    terms = found.terms.withColumnRenamed("term", "item").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_TERMS)
    columns = ["item", "value", "rank"]
    return pairs.select(*_GROUP, F.lit("pair").alias("part"), *columns).union(terms.select(*_GROUP, F.lit("term").alias("part"), *columns))
