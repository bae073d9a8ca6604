import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import bpe, lexicon, token_files
from fleetlens.llm.elias_fano import EliasFano

# Made-up texts with contractions, odd white space, special strings and long words.
TEXTS = [
    None, "", "  ", "I'm they're 'twas ''s !'s\n's  's 'll've", "a  b\n\n c \t\n", "ñé ½² Ⅷ９　x",
    "<|endoftext|>x <|endoftext|><|endoftext|> ", "<|endof", "日本語 テスト😀😀 \r\n end ", "\x1c\x1d a\x85b\xa0c",
    "a" * 3000 + "xyzthe" * 200, "the the the", "the the the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.default_tokenizer())


def test_ids_and_decoded_texts_equal_the_vocabularys_tokenizer(spark, tokenizer):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("'srtmdvel \n\t!a1 ñ½") for _ in range(rng.randint(0, 14))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = bpe.encode(docs, bpe.default_tokenizer(), decode=True).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoding_an_empty_table_gives_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, bpe.default_tokenizer()).columns == ["doc_id", "text", "ids"]
    assert bpe.encode(docs, bpe.default_tokenizer()).count() == 0


def test_transducer_ranks_its_words_and_no_others():
    words = sorted({b"tops", b"top", b"stop", b"stops", b"a", b"\xc3\xa9"})
    table = lexicon.build(words)
    own = lexicon.Lexicon(*lexicon.narrow(table), max(map(len, words)))
    asked = [*words, b"to", b"stopsx", b"z", b"st"]
    ends = np.cumsum([len(w) for w in asked])
    ranks = own.ranks(np.frombuffer(b"".join(asked), np.uint8), ends - [len(w) for w in asked], ends)
    assert ranks.tolist() == [*range(len(words)), -1, -1, -1, -1]
    # "top(s)" and "stop(s)" end in the same states.
    assert len(table) < sum(map(len, words))


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 9, 1000000], list(range(0, 30000, 7))])
def test_elias_fano_returns_every_value(values):
    code = EliasFano.encode(np.array(values, np.int64))
    assert code.decode().tolist() == values
    assert [code.select(i) for i in range(0, len(values), 13)] == values[::13]


def test_token_files_hold_all_ids_in_document_order(spark, tokenizer, out_dir):
    rows = [(i * 3 - 5, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (4, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoder = bpe.build_encoder(docs, bpe.default_tokenizer())
    token_files.write_token_files(docs, encoder, os.path.join(out_dir, "ids"), end_id=0)
    read = token_files.read_token_files(spark, os.path.join(out_dir, "ids")).orderBy("start").collect()
    assert [r.doc_id for r in read] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    at, left = 0, sorted((k is not None, k or 0, tuple(tokenizer.encode(t or "").ids)) for k, t in rows)
    for row in read:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == at
        assert ids[-1] == 0
        left.remove((row.doc_id is not None, row.doc_id or 0, tuple(ids[:-1])))
        at += len(ids)
    assert not left


def test_single_documents_are_found_in_token_files(spark, tokenizer, out_dir):
    rows = [(i * 3 - 5, f"text {i} " * (i % 7)) for i in range(200)] + [(None, "no id"), (4, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, bpe.build_encoder(docs, bpe.default_tokenizer()), out_dir, end_id=0)
    asked = [-5, 4, 5, 301, 592, 10_000, -9]
    found = token_files.find_documents(spark, out_dir, asked).collect()
    expected = [(k, [*tokenizer.encode(t).ids, 0]) for k, t in rows if k in asked]
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(expected)
    assert token_files.find_documents(spark, out_dir, []).count() == 0


def test_token_files_of_an_empty_table(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, bpe.build_encoder(docs, bpe.default_tokenizer()), out_dir, end_id=0)
    assert token_files.read_token_files(spark, out_dir).agg(F.count("start")).first()[0] == 0


def test_long_repeated_words_stay_out_of_the_lexicon(spark):
    # A made-up word of 200 KB that repeats within one slice of text.
    docs = spark.createDataFrame([(("x" * 200_000 + " ") * 3 + "tram tram",)], "text string")
    assert {w.strip() for w in bpe.frequent_words(docs, [])} == {b"tram"}
