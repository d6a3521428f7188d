"""Distinct words of a corpus, each looked up once for all places where it occurs.

Texts are cut into words block by block. A block has a list of its distinct words, in the order
of their first occurrence, and each of its texts keeps the places of its words in that list. The
lists are exploded and shuffled by word, so that what a word stands for is worked out once for the
whole corpus; joined back to the blocks, it reaches every text by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 32_000_000  # text in a block; a longer text is a block of its own
LIST_WORDS = 100_000  # words in one row of a block's list
HELD_ROWS = 500_000  # words that a task packs together
BUILT_WORDS = 200_000  # words in texts that get their values together; a longer text is alone
HELD_BYTES = 4_000_000  # of a batch's column that are worked on together, besides the first value

#: Makes, once a task, the function from a text to its words. They have the text's type: string or binary.
MakeCut = Callable[[], Callable[[str | bytes], list]]


def pack_places(places: np.ndarray) -> bytes:
    """Compress word places; early words are the frequent ones, so most high bytes are zero."""
    planes = np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack_places(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def in_parts(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a batch by the size of its texts or binary values: first row and number of rows of each part.

    Spark's batches are bounded by rows, not bytes, and what is worked out takes many times their room.
    """
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // HELD_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield start, end - start


def _texts(column: pa.Array) -> Iterator[str | bytes | None]:
    for part in in_parts(column):
        yield from column.slice(*part).to_pylist()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Deal out rows to blocks: the block's number, whether these rows end it, the rows."""
    number, filled, held = TaskContext.get().partitionId() << 32, 0, None
    for batch in batches:
        start = 0
        for at, text in enumerate(batch.column(0)):
            size = len(text.as_py() or "")
            if filled and filled + size > BLOCK_CHARS:
                if at > start:
                    if held:
                        yield number, False, held
                    held = batch.slice(start, at - start)
                yield number, True, held
                number, filled, held, start = number + 1, 0, None, at
            filled += size
        if start < len(batch):
            if held:
                yield number, False, held
            held = batch.slice(start)
    if held:
        yield number, True, held


def list_words(docs: DataFrame, text_col: str, make_cut: MakeCut) -> DataFrame:
    """Every block's distinct words: ``block``, ``place``, ``word``. See ``place_texts``."""
    kind = docs.schema[text_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, words = make_cut(), {}
        for number, ends, rows in _blocks(batches):
            for text in _texts(rows.column(0)):
                if text:
                    words |= dict.fromkeys(cut(text))
            if ends:
                found, words = pa.array(words, rows.schema.types[0]), {}
                for first in range(0, len(found), LIST_WORDS):
                    some = found.slice(first, LIST_WORDS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([first], pa.int32()), pa.ListArray.from_arrays([0, len(some)], some)],
                        ["block", "first", "words"])

    lists = docs.select(text_col).mapInArrow(run, f"block bigint, first int, words array<{kind}>")
    return lists.select("block", "first", F.posexplode("words").alias("at", "word")).select(
        "block", (F.col("first") + F.col("at")).alias("place"), "word")


def place_texts(docs: DataFrame, text_col: str, make_cut: MakeCut) -> DataFrame:
    """Every text by the places of its words: ``block``, ``doc`` (all columns but the text), ``places``.

    A null or empty text has no words. ``docs`` is read twice, here and by ``list_words``, and has to be
    stored: only then do its rows stand in the same order both times.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc")
    rows = docs.select(text_col, doc)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, places = make_cut(), {}
        for number, ends, rows in _blocks(batches):
            packed = []
            for text in _texts(rows.column(0)):
                words = cut(text) if text else ()
                packed.append(pack_places(np.fromiter(
                    (places.setdefault(word, len(places)) for word in words), np.uint32, len(words))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(rows)), rows.column(1), pa.array(packed, pa.binary())], ["block", "doc", "places"])
            places = {} if ends else places

    return rows.mapInArrow(run, f"block bigint, doc {rows.schema['doc'].dataType.simpleString()}, places binary")


def look_up(words: DataFrame, make_value: Callable[[], Callable[[list], list[bytes]]]) -> DataFrame:
    """What the words of ``list_words`` stand for, found once for each distinct word.

    Equal words meet in one task and stand next to each other there. A word has one row for each block,
    not for each occurrence. ``make_value()`` returns the function from distinct words to their values.
    The result has rows of ``block``, ``places``, ``sizes`` and ``values``: what a task has found for a
    block, packed together.
    """
    def packed(rows: list[tuple[np.ndarray, np.ndarray, list[bytes]]]) -> pa.RecordBatch:
        blocks, places = (np.concatenate([r[k] for r in rows]) for k in (0, 1))
        values = pa.array([v for r in rows for v in r[2]], pa.binary())
        order = np.argsort(blocks, kind="stable")
        starts = np.flatnonzero(np.diff(blocks[order], prepend=-1))
        found = []
        for of_block in np.split(order, starts[1:]):
            some = values.take(pa.array(of_block))
            sizes = np.diff(np.frombuffer(some.buffers()[1], dtype="<i4")[:len(some) + 1])
            found.append((pack_places(places[of_block]), pack_places(sizes), zstandard.compress(some.buffers()[2], 1)))
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks[order][starts]), *(pa.array(column, pa.binary()) for column in zip(*found))],
            ["block", "places", "sizes", "values"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, last, rows = make_value(), None, []
        for batch in batches:
            if not len(batch):
                continue
            runs = pc.run_end_encode(batch.column("word"))
            distinct = runs.values.to_pylist()
            known = last is not None and distinct[0] == last[0]
            found = ([last[1]] if known else []) + value(distinct[known:])
            last = (distinct[-1], found[-1])
            each = np.repeat(np.arange(len(found)), np.diff(runs.run_ends.to_numpy(), prepend=0))
            rows.append((batch.column("block").to_numpy(), batch.column("place").to_numpy(), [found[i] for i in each]))
            if sum(len(r[0]) for r in rows) >= HELD_ROWS:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    return words.repartition("word").sortWithinPartitions("word").mapInArrow(
        run, "block bigint, places binary, sizes binary, values binary")


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def join_values(texts: DataFrame, values: DataFrame, build: Callable[[pa.Array, list[np.ndarray], pa.Array], pa.Table],
                schema: str) -> DataFrame:
    """Bring the values back to the texts of their block.

    ``build`` gets the ``doc`` column of some texts of a block, the places of each text's words and
    the block's values by place (large binary); it returns rows of ``schema``. A block's texts are built a few
    at a time, since unpacked places and values take many times the room of the packed ones.
    """
    most = BUILT_WORDS

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        places, sizes = (np.concatenate([np.zeros(0, "<u4"), *map(unpack_places, known[c].to_pylist())]) for c in ("places", "sizes"))
        ends = np.concatenate([[0], np.cumsum(sizes, dtype="<i8")])
        data = pa.py_buffer(b"".join(map(zstandard.decompress, known["values"].to_pylist())))
        values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(ends), data])
        values = values.take(pa.array(np.argsort(places)))
        docs, built, some, held = _whole(texts["doc"]), [], [], 0
        for end, packed in enumerate(texts["places"].to_pylist(), 1):
            some.append(unpack_places(packed))
            held += len(some[-1])
            if end == len(docs) or held >= most:
                built.append(build(docs.slice(end - len(some), len(some)), some, values))
                some, held = [], 0
        return pa.concat_tables(built)

    return texts.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(run, schema)
