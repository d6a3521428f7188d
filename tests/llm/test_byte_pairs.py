"""Byte-level BPE by distinct words against encoding each text by itself."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from gridlake.llm import byte_pairs, words

TEXTS = [None, "", " ", "\n\n  x", "it's we'll I'd 'S  don't", "a b c\x1cd\x85e", "½²Ⅷ٣ 12,5", "日本語 のテキスト", "<|endoftext|>",
         "é ​ ﻿", "\U0001f600\U0001f601 ok", "a" * 50_000, "word " * 20_000,
         # characters of the newest Unicode versions, letters and not
         "x࢏1 ౜2՘ a\U000323b0b \U00016d70\U00016d71"]


@pytest.fixture(scope="module")
def encoder():
    ranks = byte_pairs.load_ranks(byte_pairs.rank_file())
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("block", [32_000_000, 60_000, 1])
def test_equals_the_encoder_and_decodes(spark, encoder, monkeypatch, block):
    monkeypatch.setattr(words, "BLOCK_CHARS", block)
    deal = random.Random(4)
    made = ["".join(chr(deal.choice([deal.randint(1, 0x2FF), deal.randint(0x2000, 0x33FF), 32, 10])) for _ in range(60)) for _ in range(40)]
    rows = [(i, t, i) for i, t in enumerate(TEXTS + made)] + [(None, "it's", 0), (4, "it's", 0), (4, "it's", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int").repartition(3)
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).collect()
    ids = lambda text: np.array(encoder.encode_ordinary(text or ""), dtype="<u4").tobytes()
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found), key=str) == sorted(
        ((i, ids(t), (t or "").encode()) for i, t, _ in rows), key=str)


def test_split_agrees_on_every_character():
    """Each character after a letter, a digit, a mark and a space; pairs of bytes merge inside words only."""
    ranks = {bytes([i]): i for i in range(256)} | {bytes([i, j]): 256 + 256 * i + j for i in range(256) for j in range(256)}
    encode = tiktoken.Encoding("pairs", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    cut = byte_pairs.make_splitter()
    for start in range(0x80, 0x33500, 64):
        text = "".join(f"a{c}a1{c}1-{c}- {c}  {c}\n" for c in map(chr, range(start, start + 64)) if not 0xD800 <= ord(c) < 0xE000)
        assert [i for word in cut(text) for i in encode(word)] == encode(text), hex(start)


def test_missing_ids(spark):
    rows = spark.createDataFrame([(1, None), (2, bytearray()), (3, bytearray(b"\x40\0\0\0"))], "doc_id int, ids binary")
    assert [r.decoded for r in byte_pairs.decode_ids(rows).sort("doc_id").collect()] == [None, b"", b"a"]
    assert byte_pairs.encode_texts(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_batches_are_cut_by_size(monkeypatch):
    monkeypatch.setattr(words, "HELD_BYTES", 10)
    sizes = [4, 4, None, 4, 30, 0, 1, 9]
    column = pa.array([None if n is None else b"x" * n for n in [7, *sizes]]).slice(1)
    parts = list(words.in_parts(column))
    assert [row for start, rows in parts for row in range(start, start + rows)] == list(range(len(sizes)))
    assert all(sum(n or 0 for n in sizes[start + 1:start + rows]) < 10 for start, rows in parts)
    assert len(parts) > 2
    assert list(words.in_parts(column[:0])) == []
