"""Families of similar sets, found exactly and without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.components import connected_components
from fleetlens.sources.staging import stage

# Keeps a product such as 0.8 * 15 from being rounded up past a whole number.
_SLACK = 1e-9


def _at_least(share: float, size: Column) -> Column:
    """The smallest whole number that is at least ``share`` of ``size``."""
    return F.ceil(F.lit(share) * size - _SLACK).cast("int")


def similar_families(sets: DataFrame, likeness: float = 0.8) -> DataFrame:
    """(id, family) of every set; a family is the smallest id that similar sets lead to.

    ``sets`` has ``kind``, ``id`` (unique, not null) and ``items``, an array
    of distinct texts.  Two sets of one kind are similar when the items they
    share are at least ``likeness`` of all distinct items of the two.  Empty
    and null sets are similar to none.

    Sets that differ in a single item are linked first, by what is left of
    them without it, which costs one row for each item however many sets
    agree.  All other similar sets meet on an item among the first few of
    both, rarest first (the prefix filter), and only across the families
    known so far.  So a large family of near copies never meets itself.
    """
    own = sets.select("kind", "id", F.array_sort("items").alias("items"))
    distinct = own.where(F.size("items") > 0).groupBy("kind", "items").agg(F.min("id").alias("first"))
    distinct = stage(distinct.select("kind", F.col("first").alias("id"), "items", F.size("items").alias("size")), "sets")
    near = stage(_one_item_apart(distinct, likeness), "near-sets")
    known = distinct.join(connected_components(near).withColumnRenamed("node", "id"), "id", "left")
    known = known.withColumn("group", F.coalesce("component", "id")).drop("component")
    known = stage(known, "set-groups")

    linked = connected_components(_across_groups(known, likeness))
    groups = known.join(linked.withColumnRenamed("node", "group"), "group", "left")
    families = groups.select("kind", "items", F.coalesce("component", "group").alias("family"))
    found = own.join(families, ["kind", "items"], "left").select("id", F.coalesce("family", "id").alias("family"))
    return found


def _one_item_apart(sets: DataFrame, likeness: float) -> DataFrame:
    """Edges between sets that agree without one item, each to the smallest of them."""
    rest = F.explode(F.transform("items", lambda item: F.array_remove("items", item)))
    # Two sets with n items in common and one more each share n of n + 2.
    alike = F.col("size") - 1 >= F.lit(likeness) * (F.col("size") + 1) - _SLACK
    left = sets.where(alike).select("kind", "id", rest.alias("rest")).withColumn("rest", F.sha2(F.to_json("rest"), 256))
    smallest = left.groupBy("kind", "rest").agg(F.min("id").alias("b"))
    return left.join(smallest, ["kind", "rest"]).where("id != b").select(F.col("id").alias("a"), "b").distinct()


def _across_groups(sets: DataFrame, likeness: float) -> DataFrame:
    """Edges between groups that hold similar sets."""
    single = sets.select("kind", "id", F.explode("items").alias("item"))
    held = single.groupBy("kind", "item").agg(F.count("*").alias("n_sets"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n_sets", "item")))
    ordered = single.join(held, ["kind", "item"]).groupBy("id").agg(by_rarity.alias("ordered"))
    ordered = sets.drop("items").join(ordered, "id").withColumn("items", F.col("ordered.item")).drop("ordered")
    prefix = F.slice("items", F.lit(1), F.col("size") - _at_least(likeness, F.col("size")) + 1)
    listed = stage(ordered.select("*", F.posexplode(prefix).alias("place", "item")), "set-prefixes")

    # The largest group on an item only waits for the others to come.
    counted = listed.groupBy("kind", "item", "group").agg(F.count("*").alias("n"))
    largest = counted.groupBy("kind", "item").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    coming = listed.join(largest, ["kind", "item"]).where("group != largest").drop("largest")
    sizes = F.sequence(_at_least(likeness, F.col("size")), F.floor(F.col("size") / likeness + _SLACK).cast("int"))
    coming = coming.select(
        "kind", "item", F.col("group").alias("a"), F.col("items").alias("a_items"), F.col("size").alias("a_size"),
        F.col("place").alias("a_place"), F.explode(sizes).alias("size"),
    )
    met = coming.join(listed, ["kind", "item", "size"]).where("a != group")
    # At the first item that two sets share, this many can still be shared.
    room = F.least(F.col("a_size") - F.col("a_place"), F.col("size") - F.col("place"))
    total = F.col("a_size") + F.col("size")
    shared = F.size(F.array_intersect("a_items", "items"))
    alike = met.where(room >= _at_least(likeness / (1 + likeness), total)).where(shared / (total - shared) >= likeness)
    return alike.select("a", F.col("group").alias("b")).distinct()
