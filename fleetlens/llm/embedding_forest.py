"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits all vectors again and again at the median of a random
projection; vectors near a split go to both sides.  Links found within the
leaves join vectors to components, and what one tree cuts apart another keeps
together.  Links are then counted exactly among all vectors of a component,
however many leaves it fills.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.components import connected_components
from fleetlens.llm.groups import bounds, reach, runs
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table

_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_COUNTS = pa.schema([("id", pa.int64()), ("links", pa.int64())])
#: Rows of a similarity matrix held at once.
_STRIPE = 256
#: Levels whose split points are few enough to broadcast: at most trees x 2^12 rows.
_BROADCAST_LEVELS = 12
#: Projections, of about unit spread, are moved by up to this much, so that equal ones can be split.
_JITTER = 1e-6


@dataclass(frozen=True)
class Trees:
    """Shape of the forest."""

    similarity: float = 0.9
    trees: int = 12
    #: Vectors of a leaf, about.
    leaf: int = 512
    #: Share of a node's vectors, around the median, that go to both sides.
    spill: float = 0.12
    #: Vectors of a component that a task compares with as many others at once.
    block: int = 4096

    def levels(self, vectors: int) -> int:
        """Splits until leaves are small enough."""
        return max(0, math.ceil(math.log(max(vectors, 1) / self.leaf) / -math.log(0.5 + self.spill / 2)))


def _unit_vectors(batch: pa.RecordBatch, column: str) -> np.ndarray:
    lists = batch.column(column)
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    # Scaling by the largest part first keeps squares within a double's range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project(vectors: DataFrame, trees: Trees, levels: int) -> DataFrame:
    """(id, tree, leaf, places): each vector at every tree's root, with its projections by level."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                axes = np.random.default_rng(int(size)).normal(size=(int(size), trees.trees * levels))
                places = (_unit_vectors(rows, "vector") @ axes).astype(np.float32).reshape(-1)
                n = len(rows) * trees.trees
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(rows.column("id").to_numpy(), trees.trees)),
                        pa.array(np.tile(np.arange(trees.trees), len(rows)), pa.int32()),
                        pa.array(np.full(n, size), pa.int32()),
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * levels, pa.int32()), pa.array(places)),
                    ],
                    ["id", "tree", "size", "places"],
                )

    projected = vectors.select("id", "vector", "size").mapInArrow(project, "id long, tree int, size int, places array<float>")
    return projected.select("id", F.xxhash64("tree", "size").alias("leaf"), "places")


def _grow(members: DataFrame, trees: Trees, levels: int) -> DataFrame:
    """(id, leaf) after splitting every node ``levels`` times."""
    low, high = 0.5 - trees.spill / 2, 0.5 + trees.spill / 2
    for level in range(levels):
        moved = F.pmod(F.xxhash64("id", "leaf"), F.lit(1 << 20)) / F.lit(1 << 20) * _JITTER
        place = F.col("places")[level].cast("double") + moved
        splits = members.groupBy("leaf").agg(F.percentile_approx(place, [low, high], 1000).alias("at"))
        if level < _BROADCAST_LEVELS:
            splits = F.broadcast(splits)
        sides = F.array_compact(F.array(F.when(place <= F.col("at")[1], F.lit(0)), F.when(place >= F.col("at")[0], F.lit(1))))
        split = members.join(splits, "leaf").withColumn("side", F.explode(sides))
        members = stage(split.select("id", F.xxhash64("leaf", "side").alias("leaf"), "places"), "leaves")
    return members.select("id", "leaf")


def _connect(rows: DataFrame, trees: Trees) -> DataFrame:
    """Edges (a, b) that hold together all vectors linked within a leaf."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["leaf"]):
            edges = bounds(table.column("leaf").to_numpy())
            found = [(np.zeros(0, np.int64),) * 2]
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if end - start < 2:
                    continue
                own = table.slice(start, end - start).combine_chunks().to_batches()[0]
                vectors = _unit_vectors(own, "vector")
                linked = vectors @ vectors.T >= trees.similarity
                np.fill_diagonal(linked, False)
                some = np.flatnonzero(linked.any(axis=1))
                linked = linked[np.ix_(some, some)]
                ids = own.column("id").to_numpy()[some]
                labels = reach(len(some), lambda i, others, linked=linked: linked[i, others])
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                found.append((ids[moved], ids[labels[moved]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], schema=_EDGES)

    return rows.mapInArrow(connect, "a long, b long")


def _deal(components: DataFrame, block: int) -> DataFrame:
    """(id, component, x, y, second): every vector in each pair of its component's blocks that has its own."""
    sizes = components.groupBy("component").agg(F.count("id").alias("n"))
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = components.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "id",
        "component",
        F.least("own", "other").alias("x"),
        F.greatest("own", "other").alias("y"),
        (F.col("own") > F.col("other")).alias("second"),
    )


def _count(rows: DataFrame, trees: Trees) -> DataFrame:
    """Exact links within each pair of blocks of a component: (id, number of linked vectors)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["component", "x", "y"]):
            component, x, y, second = (table.column(c).to_numpy() for c in ("component", "x", "y", "second"))
            edges = bounds(component, x, y)
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            links = np.zeros(len(ids), np.int64)
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                vectors = _unit_vectors(table.slice(start, end - start).combine_chunks().to_batches()[0], "vector")
                same = x[start] == y[start]
                cut = end - start if same else int((~second[start:end]).sum())
                for low in range(0, cut, _STRIPE):
                    high = min(low + _STRIPE, cut)
                    other = low if same else cut
                    linked = vectors[low:high] @ vectors[other:].T >= trees.similarity
                    if same:
                        # Each pair counts once, for both of its vectors.
                        linked = np.triu(linked, 1)
                    links[start + low : start + high] += linked @ copies[start + other : end]
                    links[start + other : end] += copies[start + low : start + high] @ linked
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], schema=_COUNTS)

    return rows.mapInArrow(count, "id long, links long")


def similar_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", trees: Trees = Trees()) -> DataFrame:
    """For every vector its number of links and the smallest id reachable through links.

    Returns (id, ``n_links``, ``component_id``, ``kept``).  Vectors link at a
    cosine of ``trees.similarity`` or more; those of one direction, whatever
    their lengths, go through the forest as one.  Null, empty and zero vectors,
    vectors with null or non-finite parts and rows without an id link with
    nothing, and vectors of different dimensions don't link.  An empty table
    gives an empty result.  Every row has its own result: rows that repeat an
    id count as vectors of their own, whether these are equal or not.
    """
    usable = (
        F.col("given").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = table.select(F.col(id_column).cast("long").alias("given"), F.col(vector).cast("array<double>").alias("vector"))
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    rows = rows.withColumn("largest", F.when(usable, largest))
    # Parts in steps of 2^-40 of the largest one are equal for vectors of one direction.
    direction = F.transform("vector", lambda x: F.floor(x / F.col("largest") * float(1 << 40) + 0.5))
    rows = rows.withColumn("id", F.when(F.col("largest").isNotNull(), F.xxhash64(direction)))
    distinct = stage(
        rows.where("id is not null")
        .groupBy("id")
        .agg(F.min("given").alias("first"), F.count("given").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector")),
        "vectors",
    )
    levels = trees.levels(distinct.count())
    leaves = _grow(stage(_project(distinct, trees, levels), "projections"), trees, levels)
    held = distinct.select("id", "vector").join(leaves, "id")
    edges = stage(_connect(held.repartition("leaf").sortWithinPartitions("leaf"), trees), "links")
    components = stage(connected_components(edges).withColumnRenamed("node", "id"), "components")
    keys = ["component", "x", "y"]
    dealt = distinct.select("id", "copies", "vector").join(_deal(components, trees.block), "id")
    counts = _count(dealt.repartition(*keys).sortWithinPartitions(*keys, "second"), trees)
    found = counts.groupBy("id").agg(F.sum("links").alias("links"))
    named = components.join(distinct.select("id", "first"), "id").groupBy("component").agg(F.min("first").alias("smallest"))
    result = distinct.select("id", "first", "copies").join(found, "id", "left")
    result = result.join(components.join(named, "component"), "id", "left").select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "first").alias("component_id"),
    )
    # Rows that link with nothing get keys of their own, so that they spread.
    return (
        rows.select("given", F.coalesce("id", F.xxhash64("given", "vector", F.lit("alone"))).alias("id"))
        .join(result, "id", "left")
        .select(
            F.col("given").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "given").alias("component_id"),
            F.coalesce(F.col("component_id") == F.col("given"), F.lit(True)).alias("kept"),
        )
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding, whatever its label."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
