"""Token counts and token files against plain calls of the tokenizer."""

import random
import zlib

import numpy as np
import pytest

from pricewake.llm.encoder import PieceEncoder, default_tokenizer
from pricewake.llm.token_counts import count_long, token_counts
from pricewake.llm.token_files import token_files

#: Fragments that are awkward to split: white space of all kinds, contractions, marks, a special token.
FRAGMENTS = [" ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", " ", " ", "​", "a", "Z", "é", "ß", "1", "23", ".", ",", "'s", "'t", "don't",
             "—", "…", "日本", "<|endoftext|>", "<|", "|>", "_", "́", "²", "½", "\x00", "\U0001f642"]


@pytest.fixture(scope="module")
def encoder():
    with open(default_tokenizer(), encoding="utf-8") as file:
        return PieceEncoder(file.read())


def odd_texts(count, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def plain_ids(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_encode_like_whole_texts(encoder):
    assert encoder.splits
    texts = odd_texts(5000)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, dtype="<u2").tolist() == plain_ids(encoder, text), repr(text)


def test_spliced_chunks_count_like_whole_texts(encoder):
    for text in odd_texts(1500, seed=4):
        assert count_long(encoder, text * 5, chunk=7, overlap=2) == len(plain_ids(encoder, text * 5)), repr(text)


ROWS = [(5, "Hello there, world."), (1, ""), (2, None), (9, "tail"), (5, "Hello there, world."), (None, "no id"), (3, "long words " * 9000), (4, "x" * 40_000)]


def test_token_counts(spark, encoder):
    docs = spark.createDataFrame([(i, t, 7) for i, t in ROWS], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts(docs, default_tokenizer()).collect()), key=str)
    want = []
    for i, text in ROWS:
        n = len(plain_ids(encoder, text or ""))
        want.append((i, len((text or "").encode()), n, n > 512))
    assert got == sorted(want, key=str)


def test_token_files_round_trip(spark, encoder):
    docs = spark.createDataFrame([(i, t, 7) for i, t in ROWS], "doc_id long, text string, start int").repartition(3)
    got = sorted(token_files(docs, default_tokenizer()).collect(), key=lambda r: r.start)
    start, want = 0, []
    for i, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = plain_ids(encoder, text or "") + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert list(map(tuple, got)) == want


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(empty, default_tokenizer()).collect() == []
    assert token_files(empty, default_tokenizer()).collect() == []
