"""Language identification with a convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of a
text; each filter's highest response in a window feeds a softmax over the
languages.  The network is trained in numpy on a bounded sample of labelled
texts and applied to every window of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.likelihood import held_out
from fleetlens.llm.scan import set_column, text_slices
from fleetlens.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 256
FILTERS = 16
#: Labelled texts of each language that the network is trained on, at most about so many.
SAMPLE_TEXTS = 1500
STEPS, BATCH = 500, 192
#: Windows that go through the network at once.
_AT_ONCE = 256

#: 0 for ASCII without letters, 1 to 26 for letters in either case, then one symbol for each other byte.
_SYMBOLS = np.array(
    [(b | 0x20) - 0x60 if chr(b).isascii() and chr(b).isalpha() else b - 101 if b >= 0x80 else 0 for b in range(256)], np.int32
)
_N = 155
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class ByteNetwork:
    """Weights: one table of responses for every width and place, then a dense layer."""

    languages: list[str]
    #: For widths 2, 3 and 4: (place, symbol, filter).
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], random: np.random.Generator) -> ByteNetwork:
        """Random first weights."""
        filters = [random.normal(0, 0.3, (width, _N, FILTERS)).astype(np.float32) for width in (2, 3, 4)]
        dense = random.normal(0, 0.1, (3 * FILTERS, len(languages))).astype(np.float32)
        return cls(languages, filters, dense, np.zeros(len(languages), np.float32))

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to pairs of symbols: where a filter starts, and two places on."""
        two, three, four = self.filters
        pair = [w[0][:, None] + w[1][None] for w in (two, three, four)]
        start = np.concatenate(pair, axis=2).reshape(_N * _N, -1)
        later = np.concatenate([np.broadcast_to(three[2][:, None], pair[1].shape), four[2][:, None] + four[3][None]], axis=2)
        return start, later.reshape(_N * _N, -1)

    def responses(self, symbols: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """(window, place, filter) for windows of symbols with three more behind each."""
        pairs = symbols[:, :-1] * _N + symbols[:, 1:]
        out = tables[0].take(pairs[:, :-2], axis=0)
        out[:, :, FILTERS:] += tables[1].take(pairs[:, 2:], axis=0)
        return out

    def probabilities(self, symbols: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Each window's probability of every language."""
        highest = np.maximum(self.responses(symbols, tables).max(axis=1), 0)
        return _softmax(highest @ self.dense + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Symbols from each start on, three more than a window; 0 from each end on."""
    at = starts[:, None] + np.arange(WINDOW + 3)
    return np.where(at < ends[:, None], _SYMBOLS[data[np.minimum(at, len(data) - 1)]], 0)


def train(texts: list[str], labels: list[str], seed: int = 5) -> ByteNetwork:
    """Fit a network to labelled texts, by Adam steps on balanced batches of cut-outs."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = ByteNetwork.new(languages, random)
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw) + b" ", np.uint8)
    ends = np.cumsum([len(r) for r in raw])
    starts = ends - [len(r) for r in raw]
    target = np.array([languages.index(x) for x in labels])
    members = [np.flatnonzero(target == i) for i in range(len(languages))]
    weights = [*network.filters, network.dense, network.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    rows = np.arange(BATCH)
    for step in range(1, STEPS + 1):
        own = random.integers(0, len(languages), BATCH)
        chosen = np.array([random.choice(members[i]) for i in own])
        # Short cut-outs teach the network to read single words.
        size = np.where(rows % 2 == 0, WINDOW, np.exp(random.uniform(1.5, np.log(WINDOW), BATCH)).astype(int))
        start = starts[chosen] + (random.random(BATCH) * np.maximum(ends[chosen] - starts[chosen] - size, 1)).astype(int)
        symbols = _windows(data, start, np.minimum(start + size, ends[chosen]))
        out = network.responses(symbols, network.tables())
        place = out.argmax(axis=1)
        highest = np.take_along_axis(out, place[:, None], axis=1)[:, 0]
        active = np.maximum(highest, 0)
        error = _softmax(active @ network.dense + network.bias)
        error[rows, own] -= 1
        error /= BATCH
        back = (error @ network.dense.T) * (highest > 0)
        slopes = []
        for i, filters in enumerate(network.filters):
            slope = np.zeros_like(filters)
            part = slice(i * FILTERS, (i + 1) * FILTERS)
            for offset in range(len(filters)):
                seen = symbols[rows[:, None], place[:, part] + offset]
                np.add.at(slope[offset], (seen, np.arange(FILTERS)), back[:, part])
            slopes.append(slope)
        slopes += [active.T @ error, error.sum(axis=0)]
        rate = 0.02 * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weight -= rate * mean / (np.sqrt(square) + 1e-8)
    return network


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> ByteNetwork:
    """Train on at most about ``SAMPLE_TEXTS`` texts of each language, drawn by a hash of the text.

    Copies of a text count once, however many there are, and each text teaches
    by one piece of ``2 * WINDOW`` characters from anywhere in it.  Rows without a text or a language teach nothing; with no other row the
    network knows no language and calls every text unknown.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    # One row for each language.
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork.new([], np.random.default_rng(0))
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_TEXTS / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    size = 2 * WINDOW
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int")
    sample = known.where(draw < share[F.col("lang")] * 1_000_003).select("lang", F.substring("text", place + 1, F.lit(size))).distinct()
    rows = sorted(tuple(r) for r in sample.collect())
    return train([r[1] for r in rows], [r[0] for r in rows])


def _judge(network: ByteNetwork, tables, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
    sizes = np.diff(offsets)
    if not network.languages:
        return [UNKNOWN] * len(sizes), np.zeros(len(sizes))
    per_text = (sizes + WINDOW - 1) // WINDOW
    text = np.repeat(np.arange(len(sizes)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts, ends = offsets[text] + number * WINDOW, offsets[text + 1]
    total = np.zeros((len(sizes), len(network.languages)))
    for low in range(0, len(text), _AT_ONCE):
        part = slice(low, low + _AT_ONCE)
        symbols = _windows(data, starts[part], ends[part])
        read = np.minimum(ends[part] - starts[part], WINDOW)[:, None]
        np.add.at(total, text[part], network.probabilities(symbols, tables) * read)
    total /= np.maximum(sizes, 1)[:, None]
    best = total.argmax(axis=1)
    raw = data.tobytes()
    pairs = enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
    blank = [i for i, (a, b) in pairs if not _ASCII_LETTER.search(raw, a, b) and not _has_letter(raw[a:b])]
    names = np.array([*network.languages, UNKNOWN], object)[best]
    score = total[np.arange(len(best)), best]
    names[blank], score[blank] = UNKNOWN, 0.0
    return names.tolist(), np.clip(score, 0, 1)


def _has_letter(raw: bytes) -> bool:
    return any(c.isalpha() for c in raw.decode("utf-8", "replace"))


def identify(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with each text's most likely language in ``lang_pred`` and its probability in ``score``.

    All windows of a text count, by their length.  Null texts and texts
    without a letter are ``und`` with score 0.  Columns of these names are
    replaced, all others stay, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        tables = own.tables()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                names, score = _judge(own, tables, data, offsets)
                rows = set_column(rows, "lang_pred", pa.array(names, pa.string()))
                yield set_column(rows, "score", pa.array(score, pa.float64())).select(columns)

    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    columns = schema.fieldNames()
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that has not seen every fifth of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    apart = held_out("doc_id", 5, 0)
    network = learn_languages(docs.where(~apart))
    return identify(docs.select("doc_id", "text"), network).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
