"""Dealing linked documents to shards of equal size by balanced label propagation.

Documents start on shards by hash.  In every round each one moves towards the
shard where most of its neighbours are, as far as that shard's quota allows.
At the end documents with the same closest link lie side by side, near those of
the wider link that draws them, and the shards' borders are set so that row
counts differ by one at most.  Each border cuts at most one such close group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.staging import stage
from fleetlens.operators.ordering import with_position
from fleetlens.sources.tables import read_table

ROUNDS = 5


def _majorities(state: DataFrame) -> DataFrame:
    """Each link's commonest shard, how many are there, and how many share the link."""
    there = state.groupBy("link", "shard").agg(F.count("id").alias("n"))
    return there.groupBy("link").agg(
        F.max_by("shard", F.struct("n", "shard")).alias("to"), F.max("n").alias("n"), F.sum("n").alias("size")
    )


def _settle_round(state: DataFrame, shards: int, quota: float, round_number: int) -> DataFrame:
    """Let linked documents, (id, link, shard), follow their neighbours once."""
    wishes = state.join(_majorities(state), "link")
    pull = F.struct("n", "to", "link", "size")
    wishes = wishes.groupBy("id").agg(F.max("shard").alias("shard"), F.max(pull).alias("pull"))
    wishes = wishes.select("id", "shard", "pull.to", "pull.link", "pull.size")
    # Whole groups are let in or kept out, unless one alone is larger than a shard.
    draw = F.when(F.col("size") > quota, F.xxhash64("id")).otherwise(F.xxhash64("link", F.lit(round_number)))
    wishes = stage(wishes.withColumn("draw", F.pmod(draw, F.lit(1 << 20)) / (1 << 20)), "wishes")
    load = wishes.groupBy("to").agg(
        F.count_if(F.col("shard") == F.col("to")).alias("stay"), F.count_if(F.col("shard") != F.col("to")).alias("come")
    )
    load = load.withColumn("open", (F.lit(quota) - F.col("stay")) / F.greatest("come", F.lit(1)))
    # One row for each shard.
    moved = wishes.join(F.broadcast(load), "to")
    return moved.select("id", F.when(F.col("draw") < F.col("open"), F.col("to")).otherwise(F.col("shard")).alias("shard"))


def _homes(state: DataFrame) -> DataFrame:
    """(id, shard, link, near): where each linked document belongs, and what draws it there.

    ``near`` is the document's link with the fewest others.  Those who have it
    in common go together to where most of them are drawn.
    """
    drawn = state.join(_majorities(state), "link").groupBy("id").agg(
        F.max(F.struct("n", "to", "link")).alias("pull"), F.min(F.struct("size", "link")).alias("closest")
    )
    drawn = stage(drawn.select("id", F.col("closest.link").alias("near"), "pull.to", "pull.link"), "homes")
    votes = drawn.groupBy("near", "to", "link").agg(F.count("id").alias("n"))
    chosen = votes.groupBy("near").agg(F.max(F.struct("n", "to", "link")).alias("home"))
    return drawn.select("id", "near").join(chosen, "near").select("id", F.col("home.to").alias("shard"), "home.link", "near")


def assign_shards(docs: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with a ``shard`` from 0 on and a gapless ``slot`` within it.

    ``docs`` has an ``id``; ``links`` (id, link) names what documents share,
    and those with a link in common are neighbours.  Shards' row counts differ
    by one at most, also where a group is larger than a shard.  Documents
    without links or without an id go where room is, rows that repeat an id
    lie side by side, and with fewer rows than shards some stay empty.  Columns
    named ``shard`` and ``slot`` are replaced, all others stay.
    """
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    # The caller's columns travel as one, so that none meets a column made here.
    docs = docs.select("id", F.struct("*").alias("row"))
    start = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    total = docs.count()
    shared = links.groupBy("link").agg(F.count("id").alias("n")).where("n > 1").select("link")
    links = stage(links.dropna().join(shared, "link").select("id", "link"), "links")
    linked = links.select("id").distinct().withColumn("shard", start)
    quota = total / shards
    for number in range(rounds):
        before = linked
        linked = stage(_settle_round(links.join(linked, "id"), shards, quota, number), "shards")
        if linked.join(before, ["id", "shard"], "left_anti").isEmpty():
            break
    # Who was kept out by a quota joins its group again; borders make room.
    homes = _homes(links.join(linked, "id"))
    placed = docs.join(homes, "id", "left").withColumn("shard", F.coalesce("shard", start))
    placed = with_position(placed, ["shard", "link", "near", "id"])
    place = F.col("position") - 1
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.floor(place * shards / F.lit(max(total, 1)))
    first = F.floor((F.col("shard") * F.lit(total) + shards - 1) / F.lit(shards))
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (place - first).cast("long"))
        .select(*kept, "shard", "slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shards of equal row counts for all documents, keeping equal texts together."""
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").isNotNull().alias("has_text"),
    )
    docs = stage(docs, "documents")
    links = docs.where("has_text").select("id", F.col("text_hash").alias("link"))
    return assign_shards(docs, links, shards).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
