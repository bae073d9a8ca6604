"""Grouping spelling variants of words.

Letters are hashed to a few symbols, so that all words one edit away from a
word can be listed: on a small alphabet they are few.  Each word's list meets
the reduced vocabulary in one join on a 64-bit key, and the original words of
a match are then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.counts import TermCounter
from fleetlens.llm.scan import text_slices, word_spans
from fleetlens.sources.staging import stage

#: Symbols that letters are hashed to.  More make longer lists and fewer false matches.
SYMBOLS = 8
#: Words below this length have near words by chance.
MIN_LETTERS = 7
#: A near word is a word's usual form when it is this many times as frequent.
TIMES_AS_FREQUENT = 10
#: Longer words go through the join as a number, as each is listed once for every letter.
LONG_LETTERS = 64
#: Letters whose neighbourhoods are listed at once.
LISTED_LETTERS = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_ASCII_LETTER = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A for b in range(256)])
#: First byte of the UTF-8 form of U+00C0 to U+00FF.
_LATIN = 0xC3


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 texts."""
    inside = _ASCII_LETTER[data] | (data == _LATIN)
    inside[1:] |= data[:-1] == _LATIN
    return word_spans(inside, offsets)


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = 2) -> DataFrame:
    """(word, n) for words of ``min_letters`` letters that occur ``min_count`` times in all texts.

    Words are runs of Latin letters, A-Z in lower case.  Null texts have none,
    and repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter()

        def taken() -> pa.RecordBatch:
            _, words, n, _ = counter.take()
            return pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                starts, ends = letter_runs(data, offsets)
                latin = np.append(0, np.cumsum(data == _LATIN))
                long = ends - starts - (latin[ends] - latin[starts]) >= min_letters
                counter.add(_LOWER[data], starts[long], ends[long], offsets, np.zeros(rows.num_rows, np.int64))
                if counter.is_full():
                    yield taken()
        yield taken()

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class ReducedWords:
    """Many words on the small alphabet, each summed up in a 64-bit key of its symbols."""

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) for w in words], np.int64)
        self.word = np.repeat(np.arange(len(words)), sizes)
        first = np.cumsum(sizes) - sizes
        place = np.arange(len(letters)) - first[self.word]
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, _BASE, np.uint64))
            self.weight = powers[place]
            self.symbol = ((letters.astype(np.uint64) * np.uint64(0x9E3779B1)) >> np.uint64(12)) % np.uint64(SYMBOLS) + np.uint64(1)
            self.term = self.symbol * self.weight
            sums = np.append(np.uint64(0), np.cumsum(self.term))
        self.before = sums[:-1] - sums[first][self.word]
        self.keys = sums[first + sizes] - sums[first]
        self.starts = place == 0

    def neighbourhood(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word, key) of all reduced words that one edit makes, each once for a pair of words.

        Insertions are the other word's deletions, and of two words that
        differ in one symbol, the one with the greater symbol lists the other.
        """
        keys = self.keys[self.word]
        # Deleting any symbol of a run of equal ones gives the same word.
        new = self.starts | np.append(True, self.symbol[1:] != self.symbol[:-1])[: len(self.symbol)]
        after = (keys - self.before - self.term) * np.uint64(pow(_BASE, -1, 1 << 64))
        yield self.word[new], (self.before + after)[new]
        for symbol in range(1, SYMBOLS):
            greater = self.symbol > symbol
            yield self.word[greater], (keys - (self.symbol - np.uint64(symbol)) * self.weight)[greater]


def _few_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, ReducedWords]]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        part = np.cumsum([len(w) for w in words]) // LISTED_LETTERS
        for low, high in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right")), strict=True):
            yield batch.slice(low, high - low), ReducedWords(words[low:high])


def _own_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, reduced in _few_letters(batches):
        yield pa.RecordBatch.from_arrays([pa.array(reduced.keys.view(np.int64)), *rows.columns[1:]], ["key", "other", "other_n"])


def _near_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, reduced in _few_letters(batches):
        parts = [(False, np.arange(rows.num_rows), reduced.keys), *((True, *edited) for edited in reduced.neighbourhood())]
        for edited, word, keys in parts:
            own = rows.take(pa.array(word))
            columns = [pa.array(keys.view(np.int64)), pa.array(np.full(len(word), edited)), *own.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, ["key", "edited", "name", "n"])


def _near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for each two words that are one edit apart, once."""
    one_apart = F.levenshtein("name", "other", 1) == 1

    def candidates(named: DataFrame, kind: str) -> DataFrame:
        near = named.mapInArrow(_near_keys, f"key long, edited boolean, name {kind}, n long")
        own = named.mapInArrow(_own_keys, f"key long, other {kind}, other_n long")
        return near.join(own, "key").where("edited OR name < other").drop("key", "edited")

    letters = F.char_length("word")
    short = candidates(words.where(letters <= LONG_LETTERS).select("word", F.col("word").alias("name"), "n"), "string").where(one_apart)

    long = words.where(letters >= LONG_LETTERS).withColumn("number", F.xxhash64("word"))
    numbered = candidates(long.select("word", F.col("number").alias("name"), "n"), "long")
    names, others = (long.select(F.col("number").alias(n), F.col("word").alias(w)) for n, w in (("name", "a"), ("other", "b")))
    spelt = numbered.join(names, "name").join(others, "other").select(F.col("a").alias("name"), "n", F.col("b").alias("other"), "other_n")
    beyond = F.greatest(F.char_length("name"), F.char_length("other")) > LONG_LETTERS
    return short.union(spelt.where(one_apart & beyond))


def group_spellings(words: DataFrame) -> DataFrame:
    """Find each word's near words, its usual form and the root of its group.

    ``words`` has one row (word, n) for each word, as ``count_words`` returns;
    other columns aren't read.  Two words are near when one inserted, deleted
    or replaced letter turns one into the other.  A word's ``form`` is its
    most frequent near word (the first in code-point order, if several are),
    when that is ``TIMES_AS_FREQUENT`` times as frequent; ``root`` follows
    forms to the last.  Adds ``n_near``, the number of near words, and
    ``form_n``.  Rows without a word are left out.
    """
    words = stage(words.select("word", F.col("n").cast("long").alias("n")).where("word IS NOT NULL"), "words")
    pairs = _near_pairs(words)
    both = F.array(
        F.struct(F.col("name").alias("word"), F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word")).alias("near")),
        F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("name").alias("word")).alias("near")),
    )
    near = pairs.select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    is_form = -F.col("best.less") >= TIMES_AS_FREQUENT * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = stage(found, "forms")
    roots = _last_forms(found)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(found: DataFrame) -> DataFrame:
    """(word, root) of words with a form.  Every join doubles the steps taken."""
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    # Each step leads to a word that is so many times as frequent.
    steps = int(math.log(most, TIMES_AS_FREQUENT)) + 1
    for _ in range(steps.bit_length()):
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return links
