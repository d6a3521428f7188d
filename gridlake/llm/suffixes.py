"""Removal of repeated byte strings, by sorting suffixes deep and shallow.

The bytes that follow and precede each recurring phrase are put in suffix order: a multikey
sort settles most of them within their first bytes, and blind tries order
the groups that agree for longer. Neighbours in that order show how far any two
agree, and so which hundred-byte windows are the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from gridlake.llm import repeats

SHALLOW = 32  # bytes that the multikey sort looks at


def byte_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts in a row, and where each begins and the last ends."""
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])


def trie_order(strings: list[bytes]) -> list[int]:
    """Positions of equally long ``strings`` in sorted order, equal ones as given.

    The blind trie stores at which byte its branches part, not what lies between. A string first
    runs down on those bytes alone; one full comparison with the leaf it
    meets then shows where it really parts.
    """
    size = len(strings[0])
    root: list = [None, [0]]  # a node is [byte where it parts, branches] or, for a leaf, [None, members]
    numbers = [int.from_bytes(s) for s in strings]
    for i, string in enumerate(strings[1:], 1):
        node = root
        while node[0] is not None:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other = node[1][0]
        differing = numbers[i] ^ numbers[other]
        if not differing:
            node[1].append(i)
            continue
        part = size - (differing.bit_length() + 7) // 8
        node = root
        while node[0] is not None and node[0] < part:
            node = node[1][string[node[0]]]
        if node[0] == part:
            node[1][string[part]] = [None, [i]]
        else:
            node[:] = [part, {strings[other][part]: node[:], string[part]: [None, [i]]}]
    out, todo = [], [root]
    while todo:
        at, below = todo.pop()
        if at is None:
            out += below
        else:
            todo += [below[byte] for byte in sorted(below, reverse=True)]
    return out


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Stable sorted order of rows of numbers, by multikey quicksort.

    Each group of rows is split three ways by one number of a middle row: smaller, equal and larger. Equal
    rows go on with their next number, the others with the same one. All groups are split at once.
    """
    n, depth = keys.shape
    order, level, group = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    open_ = np.arange(n if depth and n > 1 else 0)  # places in groups that are not in order yet
    while len(open_):
        rows, at, mine = order[open_], level[open_], group[open_]
        new = np.flatnonzero(np.diff(mine, prepend=-1))
        sizes = np.diff(new, append=len(mine))
        number = keys[rows, at]
        pivot = np.repeat(number[new + sizes // 2], sizes)
        side = (number >= pivot).astype(np.int64) + (number > pivot)
        part = np.repeat(np.arange(len(new)), sizes) * 3 + side
        move = np.argsort(part, kind="stable")
        part, at = part[move], (at + (side == 1))[move]
        order[open_], level[open_] = rows[move], at
        new = np.flatnonzero(np.diff(part, prepend=-1))
        sizes = np.diff(new, append=len(part))
        group[open_] = np.repeat(open_[new], sizes)
        open_ = open_[(np.repeat(sizes, sizes) > 1) & (at < depth)]
    return order


def suffix_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the rows of a byte matrix, and how many bytes each shares with the row before it."""
    n, width = strings.shape
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth = min(SHALLOW, width - width % 8)
    keys = np.ascontiguousarray(strings[:, :depth]).view(">u8").astype(np.uint64)
    order = multikey_order(keys)
    tied = np.concatenate([[False], (keys[order[1:]] == keys[order[:-1]]).all(1)])
    starts = np.flatnonzero(~tied)
    for start, end in zip(starts, [*starts[1:], n]):
        group = order[start:end]
        if end - start > 1 and (strings[group] != strings[group[0]]).any():
            order[start:end] = group[trie_order([row.tobytes() for row in strings[group, depth:]])]
    differs = strings[order[1:]] != strings[order[:-1]]
    shared = np.where(differs.any(1), differs.argmax(1), width)
    return order, np.concatenate([[0], shared])


def suffix_numbers(units: np.ndarray, rule: repeats.Rule) -> Callable[..., np.ndarray]:
    """Numbers for ``repeats.reaches``: windows by the suffix classes left and right of their phrase."""
    before = rule.window - rule.phrase
    sides = [suffix_order(np.ascontiguousarray(side)) for side in (units[:, :before][:, ::-1], units[:, before:])]

    def classes(side: int, length: int) -> np.ndarray:
        order, shared = sides[side]
        out = np.empty(len(order), dtype=np.int64)
        out[order] = np.cumsum(shared < length)
        return out

    return lambda shift, rows: (classes(0, shift) * (len(units) + 1) + classes(1, rule.window - shift))[rows]


def remove_repeated_strings(docs: DataFrame, window: int = 100, phrase: int = 32,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte in a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one; strings never cross
    documents, may overlap, and are judged on the texts as given. Columns: ``doc_id``, ``n_units`` (bytes), ``n_removed``,
    ``n_spans``, ``kept_sha256`` and ``kept`` (the remaining bytes, which may split a character). One row per
    input row; rows without an id come first, and rows with one id go by a hash of their text, equal ones as one. A null text is empty.
    """
    rule = repeats.Rule(byte_units, window, phrase, within_text=True)
    texts = repeats.keyed(docs, id_col, text_col)
    found = repeats.find_occurrences(texts, rule)
    stretches = repeats.repeated_stretches(found, texts, rule, suffix_numbers)
    return repeats.remove_stretches(texts, stretches, bytes, b"")
