"""SentencePiece BPE encoding with seeded merge-dropout, and its exact decoding.

Text is cut where no piece of the vocabulary can span, and each cut-out string
is merged by an agenda: the best-ranked adjacent pair first, the leftmost
of equals. A keyed hash of the document, the string's place in it and the candidate merge decides
whether the merge is skipped, so a word is segmented differently from place to place, but one
seed always gives the same. Every segmentation decodes to the original text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space inside pieces
TABLE = 1 << 16
SKIPS = 32  # decisions drawn for a string; the candidates of longer agendas use them in turn
CACHED = 900_000  # segmentations kept in each worker


class Vocabulary(NamedTuple):
    ids: dict[str, int]  # ordinary pieces
    ranks: dict[str, int]  # merge order: lower first, equal scores share a rank
    raw: list[bytes]  # what each id decodes to
    byte_ids: list[int]
    cuts: str  # characters beside the space that no longer piece contains


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a BPE model with byte fallback; the default is in the folder TOKENIZER_DIR names.

    The model must mark spaces only at the start of its pieces and normalize nothing else.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, scores, raw, byte_ids = {}, {}, [], [0] * 256
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            raw.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            raw.append(b"")
        else:
            if MARK in piece.lstrip(MARK):
                raise ValueError(f"piece {piece!r} spans a space")
            ids[piece], scores[piece] = i, model.get_score(i)
            raw.append(piece.replace(MARK, " ").encode())
    order = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
    cuts = "".join(c for c in "\n\t" if not any(c in piece for piece in ids))
    return Vocabulary(ids, {p: order[s] for p, s in scores.items()}, raw, byte_ids, cuts)


def skip_table(seed: int, dropout: float) -> np.ndarray:
    """Skip decisions for ``SKIPS`` candidate merges in a row, as bits, for each value of the keyed hash."""
    stream = hashlib.shake_128(b"merge-dropout %d" % seed).digest(4 * TABLE * SKIPS)
    skipped = np.frombuffer(stream, dtype="<u4").reshape(TABLE, SKIPS) < dropout * 2**32
    return (skipped.astype(np.uint64) << np.arange(SKIPS, dtype=np.uint64)).sum(1).astype(np.int64)


def drawn(key: int, n: int) -> np.ndarray:
    """The keyed hash of each of a text's ``n`` strings, as places in ``skip_table``."""
    with np.errstate(over="ignore"):
        mixed = (np.uint64(key % 2**64) + np.arange(n, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(48)).astype(np.int64)


def merge_pieces(chunk: str, vocabulary: Vocabulary, skipped: int) -> tuple[array, int]:
    """Ids of one string whose spaces are already marks, and how many candidate merges came up.

    ``skipped`` has a bit for each candidate in the order in which they come up.
    """
    ranks, symbols, n = vocabulary.ranks, list(chunk), len(chunk)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda = []
    for left in range(n - 1):
        rank = ranks.get(pair := symbols[left] + symbols[left + 1])
        if rank is not None:
            agenda.append((rank, left, pair))
    heapify(agenda)
    candidates = 0
    while agenda:
        rank, left, pair = heappop(agenda)
        right = after[left]
        if not symbols[left] or right >= n or symbols[left] + symbols[right] != pair:
            continue  # one of the two has been merged meanwhile
        candidates += 1
        if skipped >> (candidates - 1) % SKIPS & 1:
            continue
        symbols[left], symbols[right] = pair, ""
        after[left] = right = after[right]
        if right < n:
            before[right] = left
            if (rank := ranks.get(longer := pair + symbols[right])) is not None:
                heappush(agenda, (rank, left, longer))
        if (first := before[left]) >= 0 and (rank := ranks.get(longer := symbols[first] + pair)) is not None:
            heappush(agenda, (rank, first, longer))
    ids, out = vocabulary.ids, array("i")
    for symbol in symbols:
        if symbol:
            if (found := ids.get(symbol)) is not None:
                out.append(found)
            else:
                out.extend(vocabulary.byte_ids[b] for b in symbol.encode())
    return out, candidates


NEVER = np.int32(2**31 - 1)
SHORT = 32  # longer strings have an agenda of their own


class MergeTable:
    """The vocabulary's merges as arrays, to run the agendas of many short strings together."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.symbols = dict(vocabulary.ids)
        for piece in vocabulary.ids:
            for char in piece:
                self.symbols.setdefault(char, len(vocabulary.raw) + len(self.symbols))
        pairs = sorted((self.symbols[p[:i]] << 32 | self.symbols[p[i:]], vocabulary.ranks[p], vocabulary.ids[p])
                       for p in vocabulary.ids for i in range(1, len(p))
                       if p[:i] in self.symbols and p[i:] in self.symbols)
        self.keys, ranks, merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.ranks, self.merged = ranks.astype(np.int32), merged.astype(np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of each merged pair; rank NEVER where there is none."""
        key = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NEVER), self.merged[at]

    def merge(self, chunks: list[str], skipped: np.ndarray) -> tuple[list[bytes], list[int]]:
        """As ``merge_pieces`` for strings of one length; each round takes up every string's next candidate."""
        n, length = len(chunks), len(chunks[0])
        number = {c: self.symbols.get(MARK if c == " " else c, -1) for c in set("".join(chunks))}
        symbols = np.array([number[c] for chunk in chunks for c in chunk], dtype=np.int32).reshape(n, length)
        symbols = np.hstack([symbols, np.full((n, 1), -1, np.int32)])  # an end that never merges
        alive = np.ones((n, length), dtype=bool)
        after = np.tile(np.arange(1, length + 2), (n, 1))
        before = np.tile(np.arange(-1, length), (n, 1))
        ranks, merged = self.look_up(symbols[:, :-1], symbols[:, 1:])
        rows, candidates = np.arange(n), np.zeros(n, dtype=np.int64)
        while len(rows):
            left = ranks[rows].argmin(1)
            rank = ranks[rows, left]
            rows, left, rank = (x[rank < NEVER] for x in (rows, left, rank))
            skip = skipped[rows] >> candidates[rows] % SKIPS & 1 > 0
            candidates[rows] += 1
            ranks[rows[skip], left[skip]] = NEVER
            row, at = rows[~skip], left[~skip]
            gone = after[row, at]
            symbols[row, at], alive[row, gone], ranks[row, gone] = merged[row, at], False, NEVER
            after[row, at] = follow = after[row, gone]
            before[row, follow] = at
            ranks[row, at], merged[row, at] = self.look_up(symbols[row, at], symbols[row, follow])
            first = before[row, at]
            row, at, first = row[first >= 0], at[first >= 0], first[first >= 0]
            ranks[row, first], merged[row, first] = self.look_up(symbols[row, first], symbols[row, at])
        symbols = symbols[:, :-1]
        plain = ((symbols >= 0) & (symbols < len(self.vocabulary.raw)) | ~alive).all(1)
        out = []
        flat, ends = symbols[alive].tobytes(), np.cumsum(alive.sum(1)) * 4
        for i, (start, end) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
            if plain[i]:
                out.append(flat[start:end])
            else:  # characters without a piece are spelled in bytes
                ids = array("i")
                for place in np.flatnonzero(alive[i]):
                    symbol = int(symbols[i, place])
                    if 0 <= symbol < len(self.vocabulary.raw):
                        ids.append(symbol)
                    else:
                        ids.extend(self.vocabulary.byte_ids[b] for b in chunks[i][place].encode())
                out.append(ids.tobytes())
        return out, candidates.tolist()


class Encoder:
    """Encodes texts with one vocabulary, seed and dropout, remembering segmentations.

    A string is first merged without dropout. Where one of its candidates is to be skipped, it is merged
    again with these decisions, which later strings with the same decisions share. Candidates beyond as
    many as the string has without dropout are never skipped.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int):
        self.vocabulary, self.skips = vocabulary, skip_table(seed, dropout)
        self.table = MergeTable(vocabulary)
        cuts = re.escape(vocabulary.cuts)
        self.cut = re.compile(f" *[^ {MARK}{cuts}]+|[{MARK}{cuts}]| +").findall
        self.whole: dict[str, bytes] = {}
        self.open: dict[str, int] = {}  # bits of the candidates that can be skipped
        self.varied: defaultdict[int, dict[str, bytes]] = defaultdict(dict)  # by what is skipped
        self.kept = 0

    def _merge(self, chunks: list[str], skipped: np.ndarray) -> tuple[list[bytes], list[int]]:
        """Segment strings with the given skips: their ids and numbers of candidates."""
        ids, candidates = [b""] * len(chunks), [0] * len(chunks)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        order = np.argsort(lengths, kind="stable")
        short = order[:np.searchsorted(lengths[order], SHORT, "right")]
        for at in order[len(short):].tolist():
            found, candidates[at] = merge_pieces(chunks[at].replace(" ", MARK), self.vocabulary, int(skipped[at]))
            ids[at] = found.tobytes()
        for same in np.split(short, np.flatnonzero(np.diff(lengths[short])) + 1):
            for start in range(0, len(same), 20_000):
                some = same[start:start + 20_000].tolist()
                for at, found, n in zip(some, *self.table.merge([chunks[i] for i in some], skipped[some])):
                    ids[at], candidates[at] = found, n
        self.kept += len(chunks)
        return ids, candidates

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Ids of each text; the leading space that the model adds is included."""
        whole, varied = self.whole, self.varied
        if self.kept > CACHED:
            for known in (whole, self.open, varied):
                known.clear()
            self.kept = 0
        cut = [self.cut(" " + text) if text else [] for text in texts]
        new = [c for c in set().union(*cut) if c not in whole]
        ids, candidates = self._merge(new, np.zeros(len(new), dtype=np.int64))
        whole.update(zip(new, ids))
        self.open.update(zip(new, [(1 << min(n, SKIPS)) - 1 for n in candidates]))
        if MARK in whole:  # a real U+2581 is spelled in bytes, or it would decode to a space
            whole[MARK], self.open[MARK] = np.array([self.vocabulary.byte_ids[b] for b in MARK.encode()], np.int32).tobytes(), 0
        changed, missing = [], defaultdict(set)
        for key, chunks in zip(keys, cut):
            skipped = self.skips[drawn(key, len(chunks))] & np.fromiter(map(self.open.__getitem__, chunks), np.int64, len(chunks))
            at = np.flatnonzero(skipped)
            changed.append((at.tolist(), skipped[at].tolist()))
            for i, skips in zip(*changed[-1]):
                if chunks[i] not in varied[skips]:
                    missing[skips].add(chunks[i])
        new = [c for some in missing.values() for c in some]
        ids, _ = self._merge(new, np.repeat(np.array(list(missing), dtype=np.int64), [len(some) for some in missing.values()]))
        found = iter(ids)
        for skips, some in missing.items():
            varied[skips].update(zip(some, found))
        out = []
        for chunks, places in zip(cut, changed):
            ids = list(map(whole.__getitem__, chunks))
            for i, skips in zip(*places):
                ids[i] = varied[skips][chunks[i]]
            out.append(np.frombuffer(b"".join(ids), dtype=np.int32))
        return out


def decode(ids: list[np.ndarray], raw: pa.Array) -> list[str]:
    """The texts of some id sequences, without the leading space of their encoding."""
    ends = np.cumsum([0, *map(len, ids)])
    pieces = raw.take(pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
    _, starts, data = pieces.buffers()
    starts = np.frombuffer(starts, dtype="<i8")[ends].tolist() if len(pieces) else [0] * len(ends)
    data = memoryview(data or b"")
    return [str(data[start + 1:end], "utf-8") for start, end in zip(starts, starts[1:])]


def encode_documents(docs: DataFrame, model_path: str | None = None, dropout: float = 0.1, seed: int = 1,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Columns: ``doc_id``, ``token_ids``, ``n_tokens``, and ``lossless``, whether
    decoding gave the text back. A null text has null ``token_ids`` and counts as
    lossless with no tokens; an empty one has an empty array. A text with the same id and content
    is always segmented alike. The vocabulary travels with the tasks (about 1 MB).
    """
    vocabulary = load_vocabulary(model_path)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, raw = Encoder(vocabulary, dropout, seed), pa.array(vocabulary.raw, pa.large_binary())
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts, keys = batch.column(1).to_pylist(), batch.column(2).to_pylist()
                coded = encoder.encode([t or "" for t in texts], keys)
                sizes = np.array([len(ids) for ids in coded], dtype=np.int64)
                flat = np.concatenate([np.zeros(0, np.int32), *coded])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(flat), mask=pa.array([t is None for t in texts]))
                same = [found == (text or "") for found, text in zip(decode(coded, raw), texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), lists, pa.array(sizes), pa.array(same)],
                    ["doc_id", "token_ids", "n_tokens", "lossless"])

    return docs.select(F.col(id_col), F.col(text_col), F.xxhash64(id_col)).mapInArrow(
        run, f"doc_id {id_type}, token_ids array<int>, n_tokens bigint, lossless boolean")
