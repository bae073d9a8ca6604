"""Dropping lines that many documents share, such as menus and licence notes.

Only hashes of lines are shuffled.  They are range-partitioned and sorted by
document and place, so a line that a third of all documents hold spreads over
many tasks, and each task streams past repeats within a document.  What comes
back to a document is a bitmap of its lines, compressed to the places where it
changes between keeping and dropping.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table

#: A line found in this many documents is no document's own.
MIN_DOCS = 10
#: Parts that the rows of one line are dealt to when they meet its count.  A
#: repeated line has at least ``MIN_DOCS`` rows, so its copies stay few beside them.
PARTS = 16

_WHITE_SPACE = " \t\n\v\f\r"
_LINE = ["line", "check"]
_DOC = ["doc", "version"]


def _lower(text: Column) -> Column:
    """Lower case for A-Z alone; texts of ASCII letters take the fast function."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_bitmaps(docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """The lines that each document loses, as a compressed bitmap.

    Lines are equal when they agree without white space at both ends and
    without regard to the case of A-Z; lines of white space alone are never
    dropped.  A line found in ``min_docs`` documents is dropped everywhere,
    or, with ``keep_first``, everywhere but at its first place in the
    document of smallest id.

    Returns ``doc`` (the id), ``version`` (a hash of the text), ``n_dropped``
    and ``edges`` for documents that lose lines: line numbers, from 0, at
    which dropping starts, ends, starts again and so on.  Rows equal in id and
    text are one document; rows of one id with other texts are others, also
    where the id is null.
    """
    source = docs.select(F.col(id).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(_lines(_lower(F.col(text)))).alias("at", "key"))
    source = source.withColumn("key", F.trim("key", F.lit(_WHITE_SPACE))).where("key != ''")
    # 96 bits of hash tell lines apart in a corpus of any size.
    lines = stage(source.select(*_DOC, "at", F.xxhash64("key").alias("line"), F.hash("key").alias("check")), "lines")

    placed = lines.repartitionByRange(*_LINE, *_DOC).sortWithinPartitions(*_LINE, *_DOC, "at")
    nth = F.row_number().over(Window.partitionBy(*_LINE, *_DOC).orderBy("at"))
    firsts = placed.withColumn("nth", nth).where("nth = 1")
    shared = firsts.groupBy(*_LINE).agg(F.count("*").alias("n_docs"), F.min(F.struct(*_DOC, "at")).alias("first"))
    shared = shared.where(F.col("n_docs") >= min_docs)
    if not keep_first:
        shared = shared.drop("first")

    part = F.pmod(F.xxhash64(*_DOC), F.lit(PARTS)).cast("int")
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dropped = lines.withColumn("part", part).join(shared, [*_LINE, "part"])
    if keep_first:
        dropped = dropped.where(~F.struct(*_DOC, "at").eqNullSafe(F.col("first")))
    places = F.array_sort(F.collect_set("at"))
    after = F.transform("places", lambda place: place + 1)
    edges = F.concat(F.array_except("places", after), F.array_except(after, "places"))
    return (
        dropped.groupBy(*_DOC)
        .agg(places.alias("places"))
        .select(*_DOC, F.size("places").cast("long").alias("n_dropped"), F.array_sort(edges).alias("edges"))
    )


def kept_text(text: Column, edges: Column) -> Column:
    """``text`` without the lines that the bitmap ``edges`` drops; all of it where that is null."""

    def join_kept(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own.bounds) - 2, F.lit(2))
        runs = F.transform(starts, lambda i: F.slice(own.lines, own.bounds[i] + 1, own.bounds[i + 1] - own.bounds[i]))
        return F.array_join(F.flatten(runs), "\n")

    lines = _lines(text)
    bounds = F.concat(F.array(F.lit(0)), edges, F.array(F.size(lines)))
    # As a variable of the function, the text is split once and not for every run.
    own = F.array(F.struct(lines.alias("lines"), bounds.alias("bounds")))
    return F.when(edges.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.transform(own, join_kept)[0])


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts, as ``drop_bitmaps`` finds them.

    Adds ``n_lines``, the number of lines before, and ``n_dropped``; columns
    of these names are replaced, all others stay.  Every row stays, repeated
    ones too.  A null or empty text is one empty line and becomes an empty
    text.  An empty table stays empty.
    """
    bitmaps = drop_bitmaps(docs, id, text, min_docs, keep_first)
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("own_id"), F.xxhash64(text).alias("own_version"))
    found = rows.join(bitmaps, F.col("own_id").eqNullSafe(F.col("doc")) & (F.col("own_version") == F.col("version")), "left")
    own_text = F.col("row").getField(text)
    values = {
        text: kept_text(own_text, F.col("edges")),
        "n_lines": F.size(_lines(own_text)).cast("long"),
        "n_dropped": F.coalesce("n_dropped", F.lit(0).cast("long")),
    }
    names = [*docs.columns, *(name for name in values if name not in docs.columns)]
    return found.select(*((values[n] if n in values else F.col("row").getField(n)).alias(n) for n in names))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because many others hold them, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
