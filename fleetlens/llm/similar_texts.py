"""Join of texts whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Every distinct text gets a MinHash signature for each tree of an LSH forest.  A
tree is the sorted list of its signatures, so texts below one node of its trie
stand next to each other.  Texts are candidates if they share a prefix of some
tree.  The longest prefix that finds a pair at the threshold with the target
recall always counts; where few texts share a shorter one, that counts instead,
which finds more.  Candidates are grouped, and all pairs within a group are
verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.components import connected_components
from fleetlens.llm.groups import bounds as group_bounds, reach, runs
from fleetlens.llm.scan import WordHasher, mix, text_slices, word_spans
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table

#: Lower case for A-Z, zero for ASCII characters that are no letter or digit.
_FOLDED = np.array(
    [b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0 for b in range(256)],
    np.uint8,
)
#: Shingles of at most so many compared texts are counted pair by pair.
_RARE = 12
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_LINKS = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("leader", pa.int64())])


@dataclass(frozen=True)
class Forest:
    """Shape of the LSH forest, and what counts as similar."""

    words: int = 5
    similarity: float = 0.8
    trees: int = 16
    longest_prefix: int = 8
    recall: float = 0.998
    #: Nodes of at most so many texts are matched by prefixes up to two values shorter.
    sparse: int = 16
    #: Signature bytes kept to tell likely pairs from chance neighbours in a trie.
    sketch: int = 64
    #: Texts of one group that a task compares at once.
    block: int = 512

    def prefix(self) -> int:
        """The longest prefix that finds pairs at the threshold with the target recall."""
        for length in range(self.longest_prefix, 1, -1):
            if 1 - (1 - self.similarity**length) ** self.trees >= self.recall:
                return length
        return 1

    def agreement(self) -> int:
        """Equal sketch bytes of a likely pair: five standard deviations below the threshold."""
        s = self.similarity
        return int(self.sketch * (s - 5 * (s * (1 - s) / self.sketch) ** 0.5))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hashes: WordHasher, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 44-bit hashes: (values, offsets).

    A text of fewer words than a shingle has one shingle of all its words.
    """
    folded = _FOLDED[data]
    starts, ends = word_spans(folded != 0, offsets)
    own = hashes(folded, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(own)) - bounds[text]
    value = np.zeros(len(own), np.uint64)
    for i in range(words):
        inside = place + i < counts[text]
        following = np.where(inside, np.roll(own, -i), np.uint64(0))
        value = mix(value * np.uint64(31) + following)
    whole = place <= np.maximum(counts[text] - words, 0)
    keys = np.unique((text[whole].astype(np.uint64) << np.uint64(44)) | (value[whole] >> np.uint64(20)))
    edges = np.searchsorted(keys, np.arange(len(counts) + 1).astype(np.uint64) << np.uint64(44))
    return keys & np.uint64((1 << 44) - 1), edges


def _signatures(docs: DataFrame, forest: Forest) -> DataFrame:
    """(id, mark, node, roots, paths, sketch) of every row; equal shingle sets are one node.

    A tree's root is the hash of its shortest prefix, the path holds the next
    two values.  Texts without words have an id and a mark only.
    """
    length = forest.prefix()
    shortest = max(1, length - 2)
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, forest.trees * length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = random.integers(0, 1 << 32, len(factors), dtype=np.uint32)
    salts = random.integers(1, 1 << 63, forest.trees, dtype=np.uint64)
    names = ["id", "mark", "node", "roots", "paths", "sketch"]

    def per_tree(values: np.ndarray) -> pa.Array:
        ends = np.arange(len(values) + 1) * forest.trees
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel().view(np.int64)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                sets, bounds = shingle_sets(data, offsets, hashes, forest.words)
                wordless = rows.filter(pa.array(np.diff(bounds) == 0))
                nothing = [pa.nulls(len(wordless), kind) for kind in (pa.int64(), *(pa.list_(pa.int64()),) * 2, pa.binary())]
                yield pa.RecordBatch.from_arrays([wordless.column("id"), wordless.column("mark"), *nothing], names)
                chosen = np.flatnonzero(np.diff(bounds))
                if not len(chosen):
                    continue
                first = bounds[chosen]
                low = mix(sets).astype(np.uint32)
                least = np.stack([np.minimum.reduceat((low ^ m) * f, first) for f, m in zip(factors, masks, strict=True)], axis=1)
                node = np.add.reduceat(mix(sets + np.uint64(1)), first)
                root = np.tile(salts, (len(chosen), 1))
                for i in range(shortest):
                    root = mix(root * np.uint64(31) + least[:, i::length])
                path = np.zeros_like(root)
                for i in range(shortest, length):
                    path = path << np.uint64(32) | least[:, i::length]
                sketch = np.ascontiguousarray(least[:, : forest.sketch].astype(np.uint8))
                texts = rows.take(pa.array(chosen))
                yield pa.RecordBatch.from_arrays(
                    [
                        texts.column("id"),
                        texts.column("mark"),
                        pa.array(node.view(np.int64)),
                        per_tree(root),
                        per_tree(path),
                        pa.FixedSizeBinaryArray.from_buffers(
                            pa.binary(forest.sketch), len(chosen), [None, pa.py_buffer(sketch)]
                        ).cast(pa.binary()),
                    ],
                    names,
                )

    return docs.mapInArrow(sign, "id long, mark long, node long, roots array<long>, paths array<long>, sketch binary")


def matched_nodes(root: np.ndarray, path: np.ndarray, sparse: int) -> np.ndarray:
    """Bounds of the trie nodes whose texts are compared, over rows sorted by root and path.

    A node of more than ``sparse`` texts gives way to its children, down to
    the longest prefix.
    """
    edges = group_bounds(root)
    for finer in (group_bounds(root, path >> 32), group_bounds(root, path)):
        crowded = np.diff(edges) > sparse
        edges = np.union1d(edges, finer[:-1][crowded[np.searchsorted(edges, finer[:-1], "right") - 1]])
    return edges


def _candidates(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Edges (a, b) that hold together all likely pairs sharing a matched prefix in some tree."""
    least = forest.agreement()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["root"]):
            nodes = table.column("node").to_numpy()
            bounds = matched_nodes(table.column("root").to_numpy(), table.column("path").to_numpy(), forest.sparse)
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(nodes), -1)
            a, b = [], []
            pairs = bounds[:-1][np.diff(bounds) == 2]
            pairs = pairs[(sketches[pairs] == sketches[pairs + 1]).sum(axis=1) >= least]
            a.append(nodes[pairs + 1])
            b.append(nodes[pairs])
            larger = np.flatnonzero(np.diff(bounds) > 2)
            for start, end in zip(bounds[larger].tolist(), bounds[larger + 1].tolist(), strict=True):
                own = sketches[start:end]
                labels = reach(end - start, lambda i, others, own=own: (own[others] == own[i]).sum(axis=1) >= least)
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                a.append(nodes[start + moved])
                b.append(nodes[start + labels[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], schema=_EDGES)

    rows = signatures.select("node", "sketch", F.explode(F.arrays_zip("roots", "paths")).alias("tree"))
    rows = rows.select("node", "sketch", F.col("tree.roots").alias("root"), F.col("tree.paths").alias("path"))
    return rows.repartition("root").sortWithinPartitions("root", "path").mapInArrow(walk, "a long, b long")


def _overlaps(sets: list[np.ndarray], cut: int) -> np.ndarray:
    """How many shingles sets share: sets before ``cut`` with those from it on, or all pairs if it is 0."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    row, column, counts = row[order], column[order], counts[column[order]]
    out = np.zeros((n, n), np.float32)

    # Shingles of few sets: count their pairs one by one.
    rare = counts <= _RARE
    few, which = row[rare], column[rare]
    for lag in range(1, _RARE):
        pairs = np.flatnonzero(which[lag:] == which[:-lag])
        np.add.at(out, (few[pairs], few[pairs + lag]), 1)
    out += out.T

    # Common shingles: matrix products over a few thousand at a time.
    row, column = row[~rare], np.unique(column[~rare], return_inverse=True)[1]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        part = np.zeros((n, 2048), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        if cut:
            cross = part[:cut] @ part[cut:].T
            out[:cut, cut:] += cross
            out[cut:, :cut] += cross.T
        else:
            out += part @ part.T
    return out


def _linked(sets: list[np.ndarray], cut: int, similarity: float) -> np.ndarray:
    """Which pairs are similar, as a symmetric matrix."""
    common = _overlaps(sets, cut)
    sizes = np.array([len(s) for s in sets])
    # Sizes are whole numbers, so a pair at the threshold is off by rounding only.
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    if cut:
        linked[:cut, :cut] = linked[cut:, cut:] = False
    return linked


def _verify(rows: DataFrame, forest: Forest) -> DataFrame:
    """Exact links within each pair of blocks of a group: (node, number of linked texts, leader)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher()
        for table in runs(batches, ["group_id", "x", "y"]):
            x, y, second = (table.column(c).to_numpy() for c in ("x", "y", "second"))
            bounds = group_bounds(table.column("group_id").to_numpy(), x, y)
            nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            sets = []
            for batch in table.select(["text"]).to_batches():
                for _, data, offsets in text_slices(batch, "text"):
                    values, edges = shingle_sets(data, offsets, hashes, forest.words)
                    sets += np.split(values, edges[1:-1])
            found = [(np.zeros(0, np.int64),) * 3]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                cut = int((~second[start:end]).sum()) if x[start] != y[start] else 0
                if end - start < 2 or cut == end - start or (x[start] != y[start] and not cut):
                    continue
                linked = _linked(sets[start:end], cut, forest.similarity)
                some = np.flatnonzero(linked.any(axis=1))
                labels = reach(end - start, lambda i, others, linked=linked: linked[i, others])
                found.append((nodes[start + some], linked[some] @ copies[start:end], nodes[start + labels[some]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], schema=_LINKS)

    return rows.mapInArrow(compare, "node long, links long, leader long")


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", forest: Forest = Forest()) -> DataFrame:
    """For every document its class of similar texts and its number of links.

    Returns (id, ``n_links``, ``class_id``): how many other documents are
    similar to this one, and the smallest id reachable through such links.
    Equal texts, or texts that differ in case and punctuation only, are
    similar and go through the join as one.  Null texts and texts without a
    word are linked with nothing, and so are rows without an id.  Every row has
    its own result: rows that repeat an id count as documents of their own,
    whether their texts are equal or not.
    """
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.when(F.col(id_column).isNotNull(), F.col(text)).alias("text"))
    # Tells apart the texts of one id.
    named = named.withColumn("mark", F.xxhash64("text"))
    signed = stage(_signatures(named, forest), "signatures")
    distinct = stage(
        signed.where("node is not null")
        .groupBy("node", "roots", "paths", "sketch")
        .agg(F.min("id").alias("id"), F.min_by("mark", "id").alias("mark"), F.count("id").alias("copies")),
        "distinct",
    )
    groups = connected_components(_candidates(distinct, forest))

    sizes = groups.groupBy("component").agg(F.count("node").alias("size"))
    blocks = F.ceil(F.col("size") / forest.block).cast("int")
    dealt = (
        groups.join(sizes, "component")
        .join(distinct.select("node", "id", "mark", "copies"), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "node",
            "id",
            "mark",
            F.col("component").alias("group_id"),
            "copies",
            F.least("own", "other").alias("x"),
            F.greatest("own", "other").alias("y"),
            (F.col("own") > F.col("other")).alias("second"),
        )
    )
    keys = ["group_id", "x", "y"]
    texts = dealt.join(named, ["id", "mark"]).dropDuplicates(["node", *keys]).drop("id", "mark")
    links = stage(_verify(texts.repartition(*keys).sortWithinPartitions(*keys, "second"), forest), "links")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    classes = stage(classes.join(distinct.select("node", "id"), "node"), "classes")
    smallest = classes.groupBy("component").agg(F.min("id").alias("class"))
    found = links.groupBy("node").agg(F.sum("links").alias("links")).join(classes.join(smallest, "component"), "node")
    by_node = distinct.join(found.select("node", "links", "class"), "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("class", "id").alias("class_id")
    )
    compared = signed.where("node is not null").select("id", "node").join(by_node, "node").select("id", "n_links", "class_id")
    alone = signed.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("class_id"))
    return compared.union(alone).withColumnRenamed("id", id_column)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of similar texts and number of links of every document."""
    return similar_texts(read_table(spark, tables_dir, "documents"))
