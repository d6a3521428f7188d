"""Benchmark decontamination by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with document frequencies from the whole
corpus, and randomised SVDs of their matrix, computed on Spark, give latent spaces. Passages are
indexed in pieces no longer than a window, and a space has half as many dimensions as pieces, so
words that occur in like passages stand for each other. Windows of every document are compared with
the pieces there; for each pair that is close enough, the longest common subsequence of
words with the whole passage and a check of its last sentence, its answer, decide. Rewording and
insertions survive such a match, and no verbatim copy is lost to the missing dimensions: words never count
against a piece, and a piece asks for no more than half of what its own words give it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STRIDE = 12  # words; a window is two strides long
SLICE = 50  # windows of one text that are compared at once
#: ASCII punctuation becomes a space, and letters lose their case.
_PLAIN = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else ord(chr(i).lower()) if i < 128 else i
               for i in range(256))


class Settings(NamedTuple):
    """What counts as a leak, and how far the search goes."""

    cosine: float = 0.25  # least cosine of a window and a passage
    common: float = 0.6  # least share of the passage's words in the common subsequence
    answer: float = 0.5  # least share of the last sentence's words in it
    rank: int = 128  # most dimensions of a latent space, which holds twice as many pieces
    block: int = 1_000  # passages searched together; more of them take further passes


class Space(NamedTuple):
    rows: np.ndarray  # row in ``products`` of each term of the index, and of unknown words at the end
    products: np.ndarray  # [own terms, pieces]: what a word adds to the latent product with each piece, 0 at least; last row 0
    lengths: np.ndarray  # of the pieces' vectors
    halves: np.ndarray  # half of each piece's product with itself
    items: np.ndarray  # the passage of each piece


class Index(NamedTuple):
    terms: dict[bytes, int]
    weight: np.ndarray  # squared idf of each term, and of unknown words at the end
    spaces: list[Space]
    items: list[tuple[object, list[bytes], int]]  # id, words, words before the answer
    words: np.ndarray  # terms of all passages, one passage after the other
    starts: np.ndarray  # where each passage begins in ``words``


def plain_words(text: bytes | None) -> list[bytes]:
    """Words without case and ASCII punctuation."""
    return (text or b"").translate(_PLAIN).split()


def answer_start(text: bytes) -> int:
    """Number of words before the last sentence of a passage; 0 if it is a single one."""
    body = text.rstrip(b" .!?\n\t\r")
    cut = max(body.rfind(mark) for mark in (b". ", b"? ", b"! ", b"\n", b": "))
    return len(plain_words(body[:cut + 1])) if cut > 0 else 0


def document_frequencies(docs: DataFrame, terms: dict[bytes, int], text_col: str) -> np.ndarray:
    """In how many of all documents each term occurs; the last entry counts the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = [terms[w] for w in terms.keys() & set(plain_words(text))]
                total[found] += 1
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    out = np.zeros(len(terms) + 1)
    for term, n in docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "term bigint, n bigint").groupBy(
            "term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def randomised_svd(passages: DataFrame, terms: dict[bytes, int], idf: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Right singular vectors [terms, rank] of the TF-IDF matrix of ``passages``.

    Each task multiplies its rows with a random test matrix and back; Spark adds the products
    up, and only their orthonormal basis is computed on the driver. Three rounds
    sharpen the leading directions.
    """
    width = min(rank + 10, len(terms))
    basis = np.random.default_rng(seed).standard_normal((len(terms), width))

    def product(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    row = [terms[w] for w in plain_words(text) if w in terms]
                    if row:
                        weight = idf[row]
                        np.add.at(total, row, weight[:, None] * (weight @ basis[row]))
            rows = np.flatnonzero(np.abs(total).sum(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(list(total[rows]), pa.list_(pa.float64()))], ["term", "sums"])

        added = passages.mapInArrow(run, "term bigint, sums array<double>").select(
            "term", F.posexplode("sums").alias("column", "x")).groupBy("term", "column").agg(F.sum("x")).toArrow()
        out = np.zeros_like(basis)
        out[added[0].to_numpy(), added[1].to_numpy()] = added[2].to_numpy()
        return out

    for _ in range(3):
        basis = np.linalg.qr(product(basis))[0]
    core = basis.T @ product(basis)
    values, turn = np.linalg.eigh((core + core.T) / 2)
    best = np.argsort(-values)[:rank]
    return basis @ turn[:, best[values[best] > 1e-9]]


def cut_pieces(words: list[bytes]) -> list[list[bytes]]:
    """A passage in equal parts, none longer than a window."""
    parts = math.ceil(len(words) / (2 * STRIDE))
    ends = [len(words) * n // parts for n in range(parts + 1)]
    return [words[a:b] for a, b in zip(ends, ends[1:])]


def latent_space(spark: SparkSession, pieces: list[tuple[int, list[bytes]]], terms: dict[bytes, int], idf: np.ndarray,
                 rank: int, seed: int) -> Space:
    """The latent space of some pieces, given with the number of their passage.

    It has ``rank`` dimensions, and never more than half as many as there are pieces.
    """
    own = {w: n for n, w in enumerate(sorted({w for _, piece in pieces for w in piece}))}
    places = np.array([terms[w] for w in own])
    weight = idf[places]
    table = spark.createDataFrame([(b" ".join(piece),) for _, piece in pieces], "text binary").coalesce(1)
    latent = randomised_svd(table, own, weight, min(rank, math.ceil(len(pieces) / 2)), seed) * weight[:, None]
    ids = [[own[w] for w in piece] for _, piece in pieces]
    # Words that speak against a piece count as 0: else those around a verbatim copy could hide it.
    products = np.maximum(latent @ np.array([latent[i].sum(0) for i in ids]).T, 0)
    rows = np.full(len(terms) + 1, len(own), dtype=np.int32)
    rows[places] = np.arange(len(own))
    # lengths in the whole space, so that a window must match in full and not just in its known words
    lengths = np.sqrt([(weight[i] ** 2).sum() for i in ids])
    halves = np.array([products[i, n].sum() for n, i in enumerate(ids)]) / 2
    return Space(rows, np.vstack([products, np.zeros(len(pieces))]).astype(np.float32), lengths.astype(np.float32),
                 halves.astype(np.float32), np.array([item for item, _ in pieces]))


def build_indexes(docs: DataFrame, benchmark: DataFrame, settings: Settings, text_col: str = "text",
                  seed: int = 1) -> list[Index]:
    """Indexes of all passages of ``benchmark`` (``item_id``, ``text``), a bounded block in each."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    blocks = math.ceil(items.count() / settings.block)
    out = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).dropDuplicates()
        rows = [(i, text, plain_words(text)) for i, text in part.collect()]
        rows = [(i, words, answer_start(text)) for i, text, words in rows if words]
        terms = {w: n for n, w in enumerate(sorted({w for _, words, _ in rows for w in words}))}
        if not terms:
            continue
        found = document_frequencies(docs, terms, text_col)
        idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 1  # never 0: a passage may consist of common words only
        pieces = [(item, piece) for item, (_, words, _) in enumerate(rows) for piece in cut_pieces(words)]
        with ThreadPoolExecutor(4) as pool:  # the jobs are small, so several run together
            spaces = list(pool.map(
                lambda start: latent_space(
                    docs.sparkSession, pieces[start:start + 2 * settings.rank], terms, idf, settings.rank, seed),
                range(0, len(pieces), 2 * settings.rank)))
        unknown = (math.log(1 + found[-1]) + 1) ** 2
        sizes = [len(words) for _, words, _ in rows]
        out.append(Index(terms, np.append(idf ** 2, unknown), spaces, rows,
                         np.array([terms[w] for _, words, _ in rows for w in words]), np.cumsum([0, *sizes[:-1]])))
    return out


def common_words(passage: list[bytes], text: list[bytes], least: float = 0.0) -> list[bool]:
    """Which words of ``passage`` are in a longest common subsequence with ``text``.

    None are named if they are less than the share ``least`` of the passage. The rows of the
    dynamic programme are the bits of one integer each.
    """
    if sum(map(set(text).__contains__, passage)) < least * len(passage):
        return [False] * len(passage)
    places: dict[bytes, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row, rows = full, [full]
    for word in text:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    out, i, j = [False] * len(passage), len(passage), len(text)
    if i - row.bit_count() < least * i:
        return out
    reach = lambda j, i: i - (rows[j] & ((1 << i) - 1)).bit_count()
    while i and j:
        if reach(j, i) == reach(j - 1, i):
            j -= 1
        elif reach(j, i) == reach(j, i - 1):
            i -= 1
        else:
            i, j = i - 1, j - 1
            out[i] = True
    return out


def find_leaks(text: bytes | None, index: Index, settings: Settings) -> dict[int, tuple[int, float, float]]:
    """Passages found in a text: number to (first word, share of its words in common, cosine)."""
    words = plain_words(text)
    if not words:
        return {}
    get = index.terms.get
    ids = np.array([get(w, -1) for w in words])
    pair = lambda x: x[:-1] + x[1:] if len(x) > 1 else x
    lengths = np.sqrt(pair(np.add.reduceat(index.weight[ids], np.arange(0, len(words), STRIDE)))).astype(np.float32)
    ids = np.append(ids, np.full(-len(words) % STRIDE, -1))
    near: dict[tuple[int, int], float] = {}
    sizes = np.diff(index.starts, append=len(index.words))
    for start in range(0, len(lengths), SLICE):
        size = lengths[start:start + SLICE]
        part = ids[start * STRIDE:(start + len(size) + 1) * STRIDE]
        # A passage that the text around these windows has too few words of cannot be in it.
        around = np.zeros(len(index.weight), dtype=bool)
        around[ids[max(0, start * STRIDE - sizes.max()):(start + len(size) + 1) * STRIDE + sizes.max()]] = True
        around[-1] = False
        possible = np.add.reduceat(around[index.words], index.starts, dtype=np.int64) >= settings.common * sizes
        for space in index.spaces:
            pieces = np.flatnonzero(possible[space.items])
            if not len(pieces):
                continue
            added = space.products[np.ix_(space.rows[part], pieces)]
            products = pair(added.reshape(-1, STRIDE, len(pieces)).sum(1))
            # Two windows cover every stretch as long as a piece, so one of them has half of a verbatim copy,
            # however heavy the words around it are.
            least = np.minimum(size[:, None] * (settings.cosine * space.lengths[pieces]), 0.999 * space.halves[pieces])
            for window, n in zip(*(x.tolist() for x in np.nonzero(products >= least))):
                key = start + window, int(space.items[pieces[n]])
                cosine = float(products[window, n] / size[window] / space.lengths[pieces[n]])
                near[key] = max(near.get(key, 0.0), cosine)
    best: dict[int, tuple[int, float, float]] = {}
    for (window, item), cosine in near.items():
        _, passage, before_answer = index.items[item]
        if item in best and best[item][1] == 1:
            continue
        begin = max(0, window * STRIDE - len(passage))
        region = words[begin:(window + 2) * STRIDE + len(passage)]
        common = common_words(passage, region, settings.common)
        share, answer = sum(common) / len(passage), common[before_answer:] or common
        if share >= settings.common and sum(answer) >= settings.answer * len(answer):
            if item not in best or share > best[item][1]:
                best[item] = (begin, share, cosine)
    return best


def leaked_passages(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings(),
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every benchmark passage found in a document: one row per document row and passage.

    Columns: ``doc_id``, ``item_id``, ``near_word`` (the match lies after this word), ``common_share`` and
    ``cosine``. Clean documents have no row; null texts and passages match nothing. Repeated benchmark rows count once.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, near_word bigint, common_share double, cosine double"
    result = docs.sparkSession.createDataFrame([], schema)
    for index in build_indexes(docs, benchmark, settings, text_col):
        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, index.items[item][0], *found)
                        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                        for item, found in find_leaks(text, index, settings).items()]
                if rows:
                    names = ["doc_id", "item_id", "near_word", "common_share", "cosine"]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
                        [("doc_id", batch.schema.field(0).type), ("item_id", pa.scalar(index.items[0][0]).type),
                         ("near_word", pa.int64()), ("common_share", pa.float64()), ("cosine", pa.float64())]))

        result = result.unionAll(docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema))
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings(),
                 text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark passage is found, with their columns as they are.

    Each block of passages filters the rows in one pass, without a shuffle.
    """
    place = docs.columns.index(text_col)
    kept = docs
    for index in build_indexes(docs, benchmark, settings, text_col):
        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(place).cast(pa.binary()).to_pylist()
                yield batch.filter(pa.array([not find_leaks(t, index, settings) for t in texts], pa.bool_()))

        kept = kept.mapInArrow(run, docs.schema)
    return kept
