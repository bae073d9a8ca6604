"""Byte-level BPE encoding and decoding of whole texts.

Frequent words of the corpus are compiled, with the ids they encode to, into
a minimal acyclic transducer that every task memory-maps.  A text is cut into
words by array operations, all its words walk the transducer together, and
only words it doesn't hold are merged pair by pair.  The ids are those that
the vocabulary file's own tokenizer gives.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import lexicon
from fleetlens.llm.merges import WordMerger
from fleetlens.llm.scan import WordHasher, gather_runs, set_column, text_slices
from fleetlens.sources.tables import read_table

#: Words in the transducer; the rest are merged when met.
LEXICON_WORDS = 32_768
#: Longer words are merged where they occur, so the lexicon's size is bounded.
LEXICON_WORD_BYTES = 64

OTHER, LETTER, NUMBER, SPACE = range(4)
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_staged: list[tempfile.TemporaryDirectory] = []
_loaded: dict[str, Encoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, ids by bytes, merges in order of rank, and special strings."""

    tokens: list[bytes]
    ids: dict[bytes, int]
    pairs: np.ndarray
    special: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE file of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocab = spec["model"]["vocab"]
        ids = {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a], vocab[b]) for a, b in merges], np.int32).reshape(-1, 2)
        special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in (ids | special).items():
            tokens[i] = token
        return cls(tokens, ids, pairs, special)

    def merger(self) -> WordMerger:
        """Merges single words to ids."""
        byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        merged = np.array([self.ids[self.tokens[a] + self.tokens[b]] for a, b in self.pairs.tolist()], np.int32)
        return WordMerger(byte_ids, self.pairs, merged, self._merge_long)

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids in order, number of ids of each word); special strings have one id."""
        ends = np.cumsum([0, *map(len, words)])
        ids, counts = self.merger()(np.frombuffer(b"".join(words), np.uint8), ends[:-1], ends[1:])
        lists = np.split(ids, np.cumsum(counts)[:-1])
        lists = [[self.special[w]] if w in self.special else own for w, own in zip(words, lists, strict=True)]
        return np.concatenate(lists).astype(np.int32), np.array([len(own) for own in lists], np.int64)

    def _merge_long(self, word: bytes) -> list[int]:
        """One word of any length, with a heap of its pairs."""
        rank = self.__dict__.get("_rank")
        if rank is None:
            rank = {(a, b): i for i, (a, b) in enumerate(self.pairs.tolist())}
            object.__setattr__(self, "_rank", rank)
        ids = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        heap = [(rank[p], i, p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in rank]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i] = self.ids[self.tokens[pair[0]] + self.tokens[pair[1]]]
            ids[j] = -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (ids[a], ids[b]) in rank:
                    heapq.heappush(heap, (rank[ids[a], ids[b]], a, (ids[a], ids[b])))
        return [i for i in ids if i >= 0]


def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[_SPACES] = SPACE
    return table


class WordSplitter:
    """Cuts texts into the words that byte-level BPE merges within.

    A word is a contraction, or a run of letters, of numbers or of other
    signs with the space before it; white space that is left stands alone.
    Special strings are words of their own, and texts end where they start.
    """

    def __init__(self, special: Sequence[bytes]) -> None:
        self.classes = _character_classes()
        self.special = re.compile(b"|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) or rb"(?!)")

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets where words start and end; together they cover every byte."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        raw = data.tobytes()
        characters = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        n = len(characters)
        first = np.zeros(n + 1, bool)
        first[np.searchsorted(at, offsets)] = True
        specials = [np.searchsorted(at, m.span()) for m in self.special.finditer(raw)]
        specials = [(a, b) for a, b in specials if not first[a + 1 : b].any()]
        for a, b in specials:
            first[[a, b]] = True
        first = first[:n]

        kinds = self.classes[characters]
        before = np.concatenate([[SPACE], kinds[:-1]])
        runs = (kinds != before) | first
        after_space = runs & (kinds != SPACE) & ~first & (before == SPACE)
        starts = runs.copy()
        starts[1:] &= ~(after_space[1:] & (characters[:-1] == 0x20))
        starts[:-1] |= after_space[1:]
        self._split_contractions(characters, kinds, first, starts)
        for a, b in specials:
            starts[a + 1 : b] = False
        spans = np.append(at[starts], len(data))
        return spans[:-1], spans[1:]

    @staticmethod
    def _split_contractions(characters, kinds, first, starts) -> None:
        n = len(characters)
        for i in np.flatnonzero((characters == 0x27) & starts).tolist():
            tail = "".join(map(chr, characters[i + 1 : i + 3].tolist()))
            length = 2 if tail[:1] in ("s", "t", "m", "d") else 3 if tail in ("re", "ve", "ll") else 0
            if not length or first[i + 1 : i + length].any():
                continue
            starts[i + 1 : i + length] = False
            if i + length < n and kinds[i + length] == LETTER:
                starts[i + length] = True


class Encoder:
    """Turns slices of texts into ids and back, inside a task."""

    def __init__(self, vocabulary: Vocabulary, words: lexicon.Lexicon, ids: np.ndarray, counts: np.ndarray) -> None:
        self.split = WordSplitter(list(vocabulary.special))
        self.words = words
        self.ids, self.counts = ids, counts
        self.merge = vocabulary.merger()
        self.top_id = len(vocabulary.tokens) - 1
        self.token_sizes = np.array([len(t) for t in vocabulary.tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets into them) of the texts ``data[offsets[i]:offsets[i + 1]]``."""
        starts, ends = self.split(data, offsets)
        which = self.words.ranks(data, starts, ends)
        new = np.flatnonzero(which < 0)
        merged, sizes = self.merge(data, starts[new], ends[new])
        which[new] = np.arange(len(new)) + len(self.counts)
        counts = np.concatenate([self.counts, sizes])
        table = np.concatenate([self.ids, merged])
        table_starts = np.cumsum(counts) - counts
        per_word = counts[which]
        ids = gather_runs(table, table_starts[which], per_word)
        return ids, np.concatenate([[0], np.cumsum(per_word)])[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that ids stand for; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.token_sizes[ids]
        data = gather_runs(self.token_bytes, self.token_starts[ids], sizes).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        try:
            data.decode("utf-8")
        except UnicodeDecodeError:
            pairs = zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)
            return pa.array([data[a:b].decode("utf-8", "replace") for a, b in pairs], pa.string())
        return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def frequent_words(docs: DataFrame, special: Sequence[bytes], text: str = "text", top: int = LEXICON_WORDS) -> list[bytes]:
    """The ``top`` most frequent words of up to ``LEXICON_WORD_BYTES`` over all texts, sorted.

    Each task counts slice by slice and leaves out what a slice holds once,
    so a count is low by at most one per megabyte of text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, hashes, totals = WordSplitter(special), WordHasher(), Counter()
        for batch in batches:
            for _, data, offsets in text_slices(batch, text):
                starts, ends = split(data, offsets)
                short = ends - starts <= LEXICON_WORD_BYTES
                starts, ends = starts[short], ends[short]
                _, first, n = np.unique(hashes(data, starts, ends), return_index=True, return_counts=True)
                first, n = first[n > 1], n[n > 1]
                raw = data.tobytes()
                for a, b, c in zip(starts[first].tolist(), ends[first].tolist(), n.tolist(), strict=True):
                    totals[raw[a:b]] += c
        yield pa.RecordBatch.from_pydict({"word": pa.array(totals, pa.binary()), "n": pa.array(totals.values(), pa.int64())})

    counted = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "word").limit(top).collect()
    return sorted(bytes(r.word) for r in rows if bytes(r.word) not in special)


def _stage(spark: SparkSession, array: np.ndarray) -> str:
    """Have Spark hand an array to every executor as a file; returns its name."""
    folder = tempfile.TemporaryDirectory(prefix="lexicon-")
    _staged.append(folder)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(os.path.join(folder.name, name), array)
    spark.sparkContext.addFile(os.path.join(folder.name, name))
    return name


class SharedEncoder:
    """An encoder that tasks open by name: compiled once, memory-mapped by each."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, words: Sequence[bytes]) -> None:
        vocabulary = Vocabulary.from_file(tokenizer_path)
        # A special string is cut out as one word only where it stands for itself.
        words = sorted({*words, *vocabulary.special})
        ids, counts = vocabulary.encode_words(words)
        columns, table = lexicon.narrow(lexicon.build(words))
        self.name = _stage(spark, table)
        self.parts = spark.sparkContext.broadcast(
            (
                vocabulary,
                columns,
                max(map(len, words), default=0),
                ids,
                counts,
            )
        )

    def open(self) -> Encoder:
        """The encoder of this Python worker, loaded on first use."""
        if self.name not in _loaded:
            vocabulary, columns, longest, ids, counts = self.parts.value
            table = np.load(SparkFiles.get(self.name), mmap_mode="r")
            _loaded.clear()
            _loaded[self.name] = Encoder(vocabulary, lexicon.Lexicon(columns, table, longest), ids, counts)
        return _loaded[self.name]

    def __getstate__(self) -> dict:
        return {"name": self.name, "parts": self.parts}


def build_encoder(docs: DataFrame, tokenizer_path: str, text: str = "text") -> SharedEncoder:
    """Compile the corpus's frequent words for ``tokenizer_path`` and share them."""
    special = list(Vocabulary.from_file(tokenizer_path).special)
    return SharedEncoder(docs.sparkSession, tokenizer_path, frequent_words(docs, special, text))


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with its texts' token ids in ``ids``, and what they decode to in ``decoded`` if asked.

    Null and empty texts have no ids.  Columns of these names are replaced;
    all others stay.  Repeated rows are encoded alike, an empty table gives an
    empty one, and a text of any length is encoded whole.
    """
    encoder = build_encoder(docs, tokenizer_path, text)
    added = ["ids", "decoded"] if decode else ["ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder.open()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                ids, ends = own.encode(data, offsets)
                if decode:
                    rows = set_column(rows, "decoded", own.decode(ids, ends))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                rows = set_column(rows, "ids", lists)
                yield rows.select(names)

    kept = [f for f in docs.schema.fields if f.name not in added]
    types = {"ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType()}
    schema = T.StructType([*kept, *(T.StructField(name, types[name]) for name in added)])
    names = schema.fieldNames()
    return docs.mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The 50,000-merge vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, default_tokenizer(), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
