"""Finding benchmark passages in training documents.

The words of all benchmark items are numbered, and one Aho-Corasick automaton
over these numbers finds pieces of the items in a text.  Any 13 consecutive
words of an item hold one whole piece of 7, as pieces lie end to end; the
words around a found piece then tell whether a window of 13 is there.  The
automaton so has about one state a benchmark word, and each text is scanned
once.  Matches are mapped back to places in the original text.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.scan import gather_runs, set_column, text_slices, word_spans
from fleetlens.sources.tables import read_table

WINDOW_WORDS = 13
#: Benchmark text in one automaton; more text takes further automata, one after the other.
AUTOMATON_BYTES = 16 << 20
#: Places of found pieces that are compared at once.
_AT_ONCE = 1 << 16

#: Lower case for A-Z, a space for every other ASCII character that is no digit or letter.
_NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
_SPAN = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
_built: dict[str, Windows] = {}


class Windows:
    """All windows of ``words`` consecutive words of benchmark items, findable in a text.

    An item shorter than a window is one window; an item without words has none.
    """

    def __init__(self, items: Sequence[tuple[object, str | None]], words: int = WINDOW_WORDS) -> None:
        import ahocorasick

        size = (words + 1) // 2
        self.reach = words - size
        self.numbers: dict[bytes, int] = {}
        self.ids, starts, lengths = [], [], []
        gap = [-1] * self.reach
        stream = [*gap]
        for item, text in items:
            own = (text or "").encode().translate(_NORMAL).split()
            if own:
                self.ids.append(item)
                starts.append(len(stream))
                lengths.append(len(own))
                stream += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in own]
                stream += gap
        self.base = math.isqrt(len(self.numbers)) + 1
        self.stream, self.starts = np.array(stream, np.int32), np.array(starts, np.int64)
        self.needed = np.minimum(lengths, words)
        coded, pieces = self._code(self.stream), {}
        for start, length in zip(starts, lengths, strict=True):
            piece = size if length >= words else length
            for place in range(start, start + length - piece + 1, piece):
                pieces.setdefault(coded[2 * place : 2 * (place + piece)], []).append(place)
        self.sizes = np.array([len(p) // 2 for p in pieces], np.int64)
        self.counts = np.array([len(p) for p in pieces.values()], np.int64)
        self.places = np.array([place for p in pieces.values() for place in p], np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, piece in enumerate(pieces):
            self.automaton.add_word(piece, number)
        if pieces:
            self.automaton.make_automaton()

    def _code(self, numbers: np.ndarray) -> str:
        """Two characters a word, of separate ranges: the automaton searches a state's successors one by one."""
        high, low = np.divmod(np.maximum(numbers, 0), self.base)
        return np.stack([high, low + self.base + 1], axis=1).astype("<u4").tobytes().decode("utf-32-le")

    def find(self, own: list[bytes]) -> tuple[np.ndarray, np.ndarray, set]:
        """(first words, end words, ids of items) of every stretch of ``own`` that windows cover."""
        numbers = np.array([self.numbers.get(w, 0) for w in own], np.int32)
        found = list(self.automaton.iter(self._code(numbers))) if len(self.automaton) else []
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), set()
        last, which = np.array(found, np.int64).T
        last //= 2
        text = np.pad(numbers, self.reach, constant_values=-2)
        steps = np.arange(1, self.reach + 1)
        places_before = np.cumsum(self.counts[which])
        firsts, ends, items = [], [], []
        low = 0
        while low < len(which):
            done = places_before[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(places_before, done + _AT_ONCE, "right")))
            part = which[low:high]
            size = np.repeat(self.sizes[part], self.counts[part])
            end = np.repeat(last[low:high] + 1, self.counts[part])
            place = gather_runs(self.places, self.first[part], self.counts[part])
            item = np.searchsorted(self.starts, place, "right") - 1
            start = end - size
            before = text[(start + self.reach)[:, None] - steps] == self.stream[place[:, None] - steps]
            after = text[(end + self.reach - 1)[:, None] + steps] == self.stream[(place + size - 1)[:, None] + steps]
            left, right = (np.logical_and.accumulate(same, axis=1).sum(axis=1) for same in (before, after))
            whole = left + size + right >= self.needed[item]
            spans = np.unique(np.stack([start - left, end + right])[:, whole], axis=1)
            firsts.append(spans[0])
            ends.append(spans[1])
            items.append(np.unique(item[whole]))
            low = high
        return np.concatenate(firsts), np.concatenate(ends), {self.ids[i] for i in np.unique(np.concatenate(items)).tolist()}


def _scan_text(windows: Windows, data: np.ndarray, normal: bytes, earlier: list[dict], items: set) -> tuple[int, list[dict], set]:
    """(number of words, hit spans, items found) of one text; ``earlier`` spans are kept."""
    own = normal.split()
    firsts, ends, found = windows.find(own)
    if not len(firsts):
        return len(own), earlier, items
    change = np.zeros(len(own) + 1, np.int32)
    np.add.at(change, firsts, 1)
    np.add.at(change, ends, -1)
    for span in earlier:
        change[span["first_word"]] += 1
        change[span["end_word"]] -= 1
    hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    first, end = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    starts, stops = word_spans(np.frombuffer(normal, np.uint8) != 0x20, np.array([0, len(data)]))
    character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    columns = first, end, character[starts[first]], character[stops[end - 1]]
    spans = [dict(zip(("first_word", "end_word", "start", "end"), s, strict=True)) for s in zip(*(c.tolist() for c in columns), strict=True)]
    return len(own), spans, items | found


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Adds ``n_words``; ``passages``, the runs of words inside any window, by
    word and by character; and ``items``, the ids of the items that they come
    from.  Columns of these names are replaced, all others stay.  Null and
    empty texts have no words and no passages, an item without an id marks
    passages but is not listed, and an empty benchmark marks nothing.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = 1 + size // AUTOMATON_BYTES
    item_type = benchmark.schema[item].dataType
    added = {
        "n_words": T.LongType(),
        "passages": T._parse_datatype_string(_SPAN),
        "items": T.ArrayType(item_type),
    }
    kept = [f for f in docs.schema.fields if f.name not in added]
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in added.items())])
    found = docs.drop(*added).withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()})
    part_of = F.pmod(F.xxhash64(item, item_text), F.lit(parts))
    for part in range(parts):
        rows = benchmark.where(part_of == part).select(item, item_text).collect()
        items = spark.sparkContext.broadcast([tuple(r) for r in rows])
        found = found.mapInArrow(_scanner(uuid.uuid4().hex, items, text, schema.fieldNames()), schema)
    return found


def _scanner(name: str, items, text: str, columns: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _built:
            _built.clear()
            _built[name] = Windows(items.value)
        windows = _built[name]
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                normal = data.tobytes().translate(_NORMAL)
                earlier, known = (rows.column(c).to_pylist() for c in ("passages", "items"))
                results = [
                    _scan_text(windows, data[a:b], normal[a:b], spans or [], set(ids or ()))
                    for a, b, spans, ids in zip(offsets[:-1].tolist(), offsets[1:].tolist(), earlier, known, strict=True)
                ]
                n_words, spans, ids = zip(*results, strict=True)
                rows = set_column(rows, "n_words", pa.array(n_words, pa.int64()))
                rows = set_column(rows, "passages", pa.array(spans, rows.schema.field("passages").type))
                ids = [[i for i in own if i is not None] for own in ids]
                yield set_column(rows, "items", pa.array(ids, rows.schema.field("items").type)).select(columns)

    return scan


def hit_words() -> Column:
    """How many words of a text lie in benchmark passages."""
    return F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p.end_word - p.first_word)


def is_contaminated() -> Column:
    """Whether at least a twentieth of a text's words, and at least one, are in passages."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def documents_with_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    names = F.array_sort(F.col("items").cast("array<string>"))
    return find_passages(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
