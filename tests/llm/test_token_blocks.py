"""Encoding equals the tokenizer's own, and stored ids come back unchanged."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkrank.llm.encoding import TextEncoder, default_tokenizer_file
from linkrank.llm.token_blocks import from_planes, read_token_documents, to_planes, write_token_blocks

ODD_TEXTS = [
    "", " ", "  ", "a  b", "a   b", "x\n \ny", "a \nb", "a\n b", " lead", "trail ", "tab\t x", "it's 's é è  ",
    "<|endoftext|> hi <|endoftext|>", "a" * 3000, "a\x1c b", "don 't 12 345!? ok", "😀 😀 日本 語",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.mark.parametrize("max_words", [3, 100_000])
def test_encoder_equals_the_tokenizer(tokenizer, max_words):
    encoder = TextEncoder(default_tokenizer_file(), max_words)
    for _ in range(2):  # the second time from memory
        for text, ids in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS)):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("unit, planes", [("bit", 32), ("byte", 4)])
def test_planes_round_trip(unit, planes):
    ids = np.random.default_rng(0).integers(0, 2**32, 1001, np.uint32)
    made = to_planes(ids, unit)
    assert len(made) == planes
    assert from_planes(made, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("unit", ["bit", "byte"])
def test_documents_come_back_across_small_blocks(spark, tmp_path, tokenizer, unit):
    texts = ODD_TEXTS + [None, "word " * 200]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "a  b", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string")
    path = os.path.join(tmp_path, "tokens")
    write_token_blocks(docs, path, default_tokenizer_file(), unit=unit, block_ids=16, shards=3)
    found = sorted(read_token_documents(spark, path).collect(), key=lambda r: r["start"])
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected


def test_documents_follow_a_given_order(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", 7), (2, "b", None), (3, "c", 2), (4, "d", 7)], "doc_id bigint, text string, place int")
    path = os.path.join(tmp_path, "tokens")
    write_token_blocks(docs, path, default_tokenizer_file(), shards=2, order="place")
    assert [r["doc_id"] for r in read_token_documents(spark, path).orderBy("start").collect()] == [3, 1, 4, 2]


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    path = os.path.join(tmp_path, "tokens")
    write_token_blocks(docs, path, default_tokenizer_file(), shards=2)
    assert read_token_documents(spark, path).count() == 0
