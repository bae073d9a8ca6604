"""Token ids of a corpus as flat binary blocks in document order.

A written folder is a Parquet table whose rows are blocks.  A block holds the
ids of consecutive documents as one little-endian array and where each
document ends as Elias-Fano code, a few bits a document instead of a 64-bit
offset.  Readers of a whole folder copy each block's ``ids`` straight into memory;
readers of single documents find them by ``select``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import bpe
from fleetlens.llm.elias_fano import EliasFano
from fleetlens.llm.scan import text_slices
from fleetlens.sources import sinks
from fleetlens.sources.tables import read_table

#: A block closes once it holds this many ids; documents are never split.
BLOCK_IDS = 1 << 20
#: Texts are dealt over tasks in ranges of about this many bytes.
RANGE_BYTES = 32 << 20

_CODE = "struct<size:int,low_width:int,low:binary,high:binary,samples:binary>"
_BLOCK = f"part int, part_start long, n_ids long, id_bytes int, ids binary, ends {_CODE}, first_key long, keys {_CODE}, n_null int"
_DOCUMENT = "{key} long, start long, ids binary"


def _struct(code: EliasFano) -> dict:
    return {"size": code.size, "low_width": code.low_width, "low": code.low, "high": code.high, "samples": code.samples}


def write_token_files(docs: DataFrame, encoder: bpe.SharedEncoder, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``key``.

    Null texts are empty: they hold the end id alone.  Rows with a null key
    come first, repeated keys stay repeated.  Columns besides key and text
    are not read, and an empty table gives an empty folder of blocks.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranged = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ranged = ranged.repartitionByRange(1 + size // RANGE_BYTES, "key").sortWithinPartitions("key")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start = encoder.open(), TaskContext.get().partitionId(), 0
        width = 2 if max(own.top_id, end_id) < 1 << 16 else 4
        ids, sizes, keys, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            known = [k for k in keys if k is not None]
            row = {
                "part": part,
                "part_start": start,
                "n_ids": held,
                "id_bytes": width,
                "ids": np.concatenate(ids).astype(f"<u{width}").tobytes(),
                "ends": _struct(EliasFano.encode(np.cumsum(np.concatenate(sizes)))),
                "first_key": known[0] if known else None,
                "keys": _struct(EliasFano.encode(np.array(known, np.int64) - known[0] if known else [])),
                "n_null": len(keys) - len(known),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found, ends = own.encode(data, offsets)
                ids.append(np.insert(found, ends[1:], end_id))
                sizes.append(np.diff(ends) + 1)
                keys += rows.column("key").to_pylist()
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield close()
                    start += held
                    ids, sizes, keys, held = [], [], [], 0
        if keys:
            yield close()

    ranged.mapInArrow(blocks, _BLOCK).write.mode("overwrite").parquet(path)


_CODE_ARROW = pa.struct([("size", pa.int32()), ("low_width", pa.int32()), *((n, pa.binary()) for n in ("low", "high", "samples"))])
_BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("n_ids", pa.int64()),
        ("id_bytes", pa.int32()),
        ("ids", pa.binary()),
        ("ends", _CODE_ARROW),
        ("first_key", pa.int64()),
        ("keys", _CODE_ARROW),
        ("n_null", pa.int32()),
    ]
)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of a written folder: its key, the ids before it, and its ids.

    ``ids`` holds little-endian 32-bit numbers, whatever width they have in
    the file, with the end id last.
    """
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row for each range of the written table.
    placed = stored.join(F.broadcast(parts), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                ends = EliasFano(**row["ends"]).decode()
                keys = EliasFano(**row["keys"]).decode() + (row["first_key"] or 0)
                starts = np.concatenate([[0], ends[:-1]])
                binary = pa.BinaryArray.from_buffers(
                    pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)]
                )
                keys = pa.array([None] * row["n_null"] + keys.tolist(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(starts + row["before"] + row["part_start"]), binary], [key, "start", "ids"]
                )

    return placed.mapInArrow(documents, _DOCUMENT.format(key=key))


def find_documents(spark: SparkSession, path: str, keys: Sequence[int], key: str = "doc_id") -> DataFrame:
    """The ids of the documents with the given keys: ``key`` and ``ids``, as ``read_token_files`` returns them.

    Only blocks that can hold one of the keys are opened, and there ``select``
    finds each document's place without decoding the others.  A repeated key
    gives all its documents, an unknown one gives none.
    """
    asked = sorted(set(keys))
    if not asked:
        return spark.createDataFrame([], f"{key} long, ids binary")
    near = spark.read.parquet(path).where(F.col("first_key") <= asked[-1])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held, ends = EliasFano(**row["keys"]), EliasFano(**row["ends"])
                found = []
                for wanted in asked[bisect_left(asked, row["first_key"]) :]:
                    at = bisect_left(range(held.size), wanted - row["first_key"], key=held.select)
                    if at == held.size:
                        break
                    while at < held.size and held.select(at) == wanted - row["first_key"]:
                        place = at + row["n_null"]
                        start = ends.select(place - 1) if place else 0
                        width = row["id_bytes"]
                        ids = np.frombuffer(row["ids"], f"<u{width}", ends.select(place) - start, start * width)
                        found.append((wanted, ids.astype("<u4").tobytes()))
                        at += 1
                if found:
                    own, ids = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(ids, pa.binary())], [key, "ids"])

    return near.mapInArrow(documents, f"{key} long, ids binary")


def write_and_read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as token files; return each document's place and checksum in them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = sinks.fresh_path(spark, "token_files")
    write_token_files(docs, bpe.build_encoder(docs, bpe.default_tokenizer()), path, end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
