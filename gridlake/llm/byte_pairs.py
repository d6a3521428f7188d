"""Byte-level BPE: encoding by one global shuffle of distinct words, and decoding.

Texts are cut by the vocabulary's split pattern, every distinct word is encoded once for the
whole corpus, and its ids are joined back and put in place by position. The result equals encoding
each text by itself. Decoding joins the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.storage import store
from gridlake.llm.words import in_parts, join_values, list_words, look_up, place_texts

#: How texts are split before any merge, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(path: str | None = None) -> str:
    """The given rank file, or the 50k one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=load_ranks(path), special_tokens={})


@cache
def make_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """The split of a text into words, exactly as the encoder itself makes it.

    The two regular expression libraries know different versions of Unicode. Characters that
    are newer than Python's own tables are looked up in the encoder and, for the split, replaced by
    an old character of the same kind.
    """
    split = regex.compile(pattern).findall
    unknown = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    doubtful = set(regex.findall(r"[\p{L}\p{N}]", unknown))
    tails = [bytes([b]) for b in range(0x80, 0xC0)]
    ranks = {t: i for i, t in enumerate([bytes([b]) for b in range(256)] + [t + x for t in tails for x in (b"a", b"1")])}
    joins = tiktoken.Encoding("joins", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cache
    def stand_in(char: str) -> str:
        return next((old for old in "a1" if joins(char + old)[-1] >= 256), "-")

    def cut(text: str) -> list[str]:
        try:
            text.encode("latin-1")  # far quicker than a look at every character
            return split(text)
        except UnicodeEncodeError:
            found = doubtful.intersection(text)
        if not found:
            return split(text)
        known, at, out = text.translate({ord(c): stand_in(c) for c in found}), 0, []
        for word in split(known):
            out.append(text[at:at + len(word)])
            at += len(word)
        return out

    return cut


def joined_runs(parts: pa.LargeBinaryArray, ends: np.ndarray) -> pa.BinaryArray:
    """Join neighbouring parts: run i holds the parts from ``ends[i]`` to ``ends[i + 1]``."""
    _, starts, data = parts.buffers()
    starts = np.frombuffer(starts, dtype="<i8")[ends] if len(parts) else np.zeros(len(ends), dtype="<i8")
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(starts), data]).cast(pa.binary())


def encode_texts(docs: DataFrame, path: str | None = None, text_col: str = "text",
                 pattern: str = SPLIT_PATTERN, stored: bool = False) -> DataFrame:
    """Token ids of every text: the columns of ``docs`` but for the text, and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit numbers, in order. A null or empty text has
    none. Special tokens are ordinary text. Every row gives one row, repeated ones too; a column
    named ``ids`` is replaced. ``docs`` is stored first, as it is read twice; pass ``stored=True`` if it comes
    straight from a table's files.
    """
    path = rank_file(path)

    def make_encode():
        encode = _encoding(path, pattern).encode_ordinary
        return lambda words: [np.array(encode(word), dtype="<u4").tobytes() for word in words]

    def build(docs: pa.Array, places: list[np.ndarray], ids: pa.Array) -> pa.Table:
        ends = np.cumsum([0, *map(len, places)])
        found = joined_runs(ids.take(pa.array(np.concatenate(places))), ends)
        return pa.Table.from_arrays([docs, found], ["doc", "ids"])

    docs = docs.drop("ids") if stored else store(docs.drop("ids"))
    make_cut = lambda: make_splitter(pattern)
    texts = place_texts(docs, text_col, make_cut)
    values = look_up(list_words(docs, text_col, make_cut), make_encode)
    doc_type = texts.schema["doc"].dataType.simpleString()
    return join_values(texts, values, build, f"doc {doc_type}, ids binary").select("doc.*", "ids")


def token_bytes(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The vocabulary as a table: ``id``, ``token``."""
    return spark.createDataFrame([(i, bytearray(t)) for t, i in load_ranks(rank_file(path)).items()], "id int, token binary")


def decode_ids(encoded: DataFrame, path: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give null.

    Every task joins its ids with the table of token bytes, which never outgrows the vocabulary. An id
    that is not in the table stops the job.
    """
    path = rank_file(path)
    schema = encoded.drop("decoded").withColumn("decoded", F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(path)
        tokens = np.full(max(ranks.values()) + 1, None, dtype=object)
        tokens[list(ranks.values())] = list(ranks)
        table = pa.array(tokens, pa.large_binary())
        for batch in (whole.slice(*part) for whole in batches for part in in_parts(whole.column(ids_col))):
            ids = batch.column(ids_col).fill_null(b"")
            ends = np.frombuffer(ids.buffers()[1], dtype="<i4")[ids.offset:ids.offset + len(ids) + 1]
            token = table.take(pa.array(np.frombuffer(ids.buffers()[2] or b"", dtype="u1")[ends[0]:ends[-1]].view("<u4")))
            if token.null_count:
                raise ValueError("an id is not in the vocabulary")
            found = joined_runs(token, (ends - ends[0]) // 4)
            known = pc.if_else(batch.column(ids_col).is_valid(), found, None)
            yield pa.RecordBatch.from_arrays([*batch.columns, known], schema.fieldNames())

    return encoded.drop("decoded").mapInArrow(run, schema)
