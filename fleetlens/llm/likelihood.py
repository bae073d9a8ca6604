"""Log-probability of texts under a subword lattice.

A word's probability is the sum over all ways to cut it into pieces of an
existing vocabulary.  The vocabulary's scores weight the pieces at first; rounds of expectation and
maximisation over the corpus's distinct words fit the weights to it.  Words of
the corpus also have their own share of occurrences, and words that a text has
used before a share that grows with its length, so frequent and repeated words
cost what they should and new ones remain possible.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import lexicon
from fleetlens.llm.scan import WordHasher, gather_runs, text_slices, word_spans
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table

#: Text that one task scores together with the counts of its words.
BLOCK_BYTES = 8 << 20
#: Rounds that fit the pieces' weights to the corpus.
ROUNDS = 2
#: Largest share of a text's next word that repeats an earlier one, and the words until half of it.
REPEATED_SHARE, REPEATED_AFTER = 0.3, 100
#: Words whose lattices are walked together.
LATTICE_WORDS = 1 << 15

#: Lower case for A-Z; white space ends words.
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_WORD_BYTE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a SentencePiece vocabulary, sorted, with the log weight that their scores stand for.

    Pieces of a merge vocabulary are scored by rank; by Zipf's law a rank's
    weight is its inverse.  A word starts with a space, and every byte is a
    piece, so each word has a segmentation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(ids, key=model.get_score, reverse=True)
    weights = {bytes([b]): 1 / (len(ranked) + 10) for b in range(256)}
    weights |= {model.id_to_piece(i).replace("▁", " ").encode(): 1 / (rank + 10) for rank, i in enumerate(ranked)}
    pieces = sorted(weights)
    share = np.array([weights[p] for p in pieces])
    return pieces, np.log(share / share.sum())


class Lattice:
    """Sums over all segmentations of many words at once."""

    def __init__(self, columns: np.ndarray, table: np.ndarray, weights: np.ndarray) -> None:
        self.pieces = lexicon.Lexicon(columns, table, 0)
        self.weights = weights

    @classmethod
    def of(cls, pieces: Sequence[bytes], weights: np.ndarray) -> Lattice:
        """A lattice over sorted pieces with log weights."""
        return cls(*lexicon.narrow(lexicon.build(pieces)), weights)

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word ``data[start:end]``."""
        scores = np.empty(len(starts))
        for low in range(0, len(starts), LATTICE_WORDS):
            part = slice(low, low + LATTICE_WORDS)
            order, _, _, forward, last = self._forward(data, starts[part], ends[part])
            scores[low + order] = forward[last]
        return scores

    def expected_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each piece is used when every word is written once."""
        expected = np.zeros(len(self.weights))
        for low in range(0, len(starts), LATTICE_WORDS):
            part = slice(low, low + LATTICE_WORDS)
            order, word_of, edges, forward, last = self._forward(data, starts[part], ends[part], keep=True)
            backward = np.full(len(forward), -np.inf)
            backward[last] = 0.0
            for source, target, piece in reversed(edges):
                through = backward[target] + self.weights[piece]
                used = np.exp(forward[source] + through - forward[last[word_of[source]]])
                expected += np.bincount(piece, used, len(expected))
                backward[source] = np.logaddexp(backward[source], through)
        return expected

    def _forward(self, data, starts, ends, keep=False):
        """Forward log sums at every byte place of the words, longest word first."""
        order = np.argsort(starts - ends, kind="stable")
        sizes = (ends - starts)[order] + 1
        at = np.cumsum(sizes) - sizes
        # Each word is read with a space in front of it.
        text = np.full(int(sizes.sum()), 0x20, np.uint8)
        inner = np.ones(len(text), bool)
        inner[at] = False
        text[inner] = gather_runs(data, starts[order], sizes - 1)
        first = at + np.arange(len(at))
        last = first + sizes
        forward = np.full(len(text) + len(at), -np.inf)
        forward[first] = 0.0
        edges = []
        for place in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -place, "left"))
            for length, which, piece in self.pieces.prefixes(text, at[:n] + place, at[:n] + sizes[:n]):
                source = first[which] + place
                target = source + length
                forward[target] = np.logaddexp(forward[target], forward[source] + self.weights[piece])
                if keep:
                    edges.append((source, target, piece))
        word_of = np.repeat(np.arange(len(at)), sizes + 1) if keep else None
        return order, word_of, edges, forward, last


@dataclass(frozen=True)
class LanguageModel:
    """Counts and piece weights learned from a corpus."""

    #: (hash long, n long): how often each word occurs.
    words: DataFrame
    texts: int
    occurrences: int
    distinct: int
    #: Share of word occurrences that go to words never met before.
    new_share: float
    pieces: Sequence[bytes]
    weights: np.ndarray

    @property
    def tokens(self) -> int:
        """Words and text ends."""
        return self.occurrences + self.texts


def _words_of(data: np.ndarray, offsets: np.ndarray, hashes: WordHasher):
    lower = _LOWER[data]
    starts, ends = word_spans(_WORD_BYTE[data], offsets)
    return lower, starts, ends, hashes(lower, starts, ends)


def learn(docs: DataFrame, pieces_path: str, text: str = "text") -> LanguageModel:
    """Count all words of ``docs`` and fit the pieces' weights to them.

    Null and empty texts count as texts without a word; an empty table gives
    a model that knows only the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher()
        for batch in batches:
            parts = []
            for _, data, offsets in text_slices(batch, text):
                lower, starts, ends, own = _words_of(data, offsets, hashes)
                values, first, n = np.unique(own, return_index=True, return_counts=True)
                sizes = (ends - starts)[first]
                parts.append((values, n, sizes, gather_runs(lower, starts[first], sizes)))
            if not parts:
                continue
            values, n, sizes, letters = (np.concatenate(p) for p in zip(*parts, strict=True))
            distinct, first, which = np.unique(values, return_index=True, return_inverse=True)
            totals = np.bincount(which, n, len(distinct)).astype(np.int64)
            at = np.cumsum(sizes) - sizes
            word_ends = np.append(0, np.cumsum(sizes[first])).astype(np.int32)
            letters = gather_runs(letters, at[first], sizes[first])
            words = pa.BinaryArray.from_buffers(pa.binary(), len(distinct), [None, pa.py_buffer(word_ends), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), words, pa.array(totals)], ["hash", "word", "n"])

    counted = docs.select(text).mapInArrow(count, "hash long, word binary, n long")
    words = stage(counted.groupBy("hash", "word").agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1)).first()
    pieces, weights = read_pieces(pieces_path)
    automaton = lexicon.narrow(lexicon.build(pieces))
    prior = np.exp(weights)
    for _ in range(ROUNDS):
        expected = prior + _expected_pieces(words.select("word"), automaton, weights)
        weights = np.log(expected / expected.sum())
    occurrences = total[0] or 0
    return LanguageModel(
        words.select("hash", "n"),
        docs.count(),
        occurrences,
        total[1],
        min(0.5, (total[2] + 1) / (occurrences + 2)),
        pieces,
        weights,
    )


def _expected_pieces(words: DataFrame, automaton: tuple, weights: np.ndarray) -> np.ndarray:
    """How often each piece is used when every distinct word is written once."""
    shared = words.sparkSession.sparkContext.broadcast((*automaton, weights))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        expected = np.zeros(len(lattice.weights))
        for batch in batches:
            for _, data, offsets in text_slices(batch, "word"):
                expected += lattice.expected_pieces(data, offsets[:-1], offsets[1:])
        used = np.flatnonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(expected[used])], ["piece", "n"])

    uses = words.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    expected = np.zeros(len(weights))
    # At most one row for each piece of the vocabulary.
    for row in uses.collect():
        expected[row.piece] = row.n
    return expected


def _repeats(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in its text, and how often the text has used the word before."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(words)) - bounds[text]
    keys = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else np.zeros(0, np.int64)
    earlier = np.empty(len(words), np.int64)
    earlier[order] = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
    return place, earlier


def score(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts and log10 probabilities of every text.

    Returns (id, ``n_tokens``, ``n_known``, ``base_score``, ``score``,
    ``lattice_score``).  Tokens are the words and one text end; known ones
    occur in the model's corpus.  ``base_score`` is the add-one unigram
    probability.  ``lattice_score`` sums over all ways to cut the text into
    pieces, and ``score`` mixes that with the words' own counts.  A null text
    is empty and has its end alone; repeated rows and null ids are scored like
    any other, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    dealt = docs.select(
        F.pmod(F.xxhash64(id_column, text), F.lit(blocks)).alias("block"), F.col(id_column).alias("id"), F.col(text).alias("text")
    )

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        hashes, own = WordHasher(), []
        for batch in table.to_batches():
            for _, data, offsets in text_slices(batch, "text"):
                own.append(np.unique(_words_of(data, offsets, hashes)[3]))
        own = np.unique(np.concatenate(own))
        return pa.table({"block": np.full(len(own), key[0].as_py()), "hash": own.view(np.int64)})

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, hash long")
    answers = asked.join(model.words, "hash").select("block", "hash", "n")

    shared = spark.sparkContext.broadcast((*lexicon.narrow(lexicon.build(model.pieces)), model.weights))
    texts, tokens, occurrences, distinct, new_share = (
        model.texts, model.tokens, max(model.occurrences, 1), model.distinct + (model.texts > 0), model.new_share
    )
    end_share = (texts + 1) / (tokens + 2)
    smoothed = tokens + distinct + 1

    def judge(table: pa.Table, known: pa.Table) -> pa.Table:
        lattice, hashes = Lattice(*shared.value), WordHasher()
        order = np.argsort(words := known.column("hash").to_numpy().view(np.uint64))
        words, counts = np.append(words[order], np.uint64(0)), np.append(known.column("n").to_numpy()[order], 0)
        out = []
        for batch in table.to_batches():
            for rows, data, offsets in text_slices(batch, "text"):
                lower, starts, ends, own = _words_of(data, offsets, hashes)
                values, first, which = np.unique(own, return_index=True, return_inverse=True)
                at = np.searchsorted(words[:-1], values)
                n = np.where(words[at] == values, counts[at], 0)
                pieces = lattice.word_scores(lower, starts[first], ends[first])
                new = math.log(new_share) + pieces
                with np.errstate(divide="ignore"):
                    seen = np.log((1 - new_share) * n / occurrences)
                bounds = np.searchsorted(starts, offsets)
                place, earlier = _repeats(which, bounds)
                repeated = REPEATED_SHARE * place / (place + REPEATED_AFTER)
                with np.errstate(divide="ignore"):
                    again = np.log(repeated * earlier / np.maximum(place, 1))
                log_share = np.logaddexp(np.logaddexp(seen, new)[which] + np.log1p(-repeated), again)
                log_share, pieces = ((v + math.log(1 - end_share)) / math.log(10) for v in (log_share, pieces[which]))
                base = np.log10((n + 1) / smoothed)
                sums = [np.append(0.0, np.cumsum(v))[bounds] for v in ((n > 0)[which], base[which], log_share, pieces)]
                n_known, base, log_share, pieces = (np.diff(s) for s in sums)
                out.append(
                    pa.table(
                        {
                            "id": rows.column("id"),
                            "n_tokens": np.diff(bounds) + 1,
                            "n_known": np.rint(n_known).astype(np.int64) + (texts > 0),
                            "base_score": base + math.log10((texts + 1) / smoothed),
                            "score": log_share + math.log10(end_share),
                            "lattice_score": pieces + math.log10(end_share),
                        }
                    )
                )
        return pa.concat_tables(out)

    schema = f"id {docs.schema[id_column].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, lattice_score double"
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(judge, schema)
    return scored.withColumnRenamed("id", id_column)


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that nothing is learned from."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def default_pieces() -> str:
    """The 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen every seventh of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    apart = held_out("doc_id", 7, 2)
    model = learn(docs.where(~apart), default_pieces())
    return score(docs, model).select(
        "doc_id",
        apart.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "lattice_score",
    )
