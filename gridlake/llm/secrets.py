"""Secret scan: known credential shapes and sliding-window entropy.

Candidate strings are long runs of key characters. A window slides over each
of them while character counts, class counts and the entropy sum are updated by the one
character that enters and the one that leaves. Windows above the threshold of
their character class become spans unless the allow-list knows the string.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds with a fixed shape: pattern, the group whose length counts, and its least length.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = (*SHAPES, "entropy")
ASSIGN_HINT = re.compile(r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{8}")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Least entropy in bits of a window, by character class.
HEX_BITS, MIXED_BITS, SINGLE_CASE_BITS = 3.0, 3.7, 3.5

#: Strings that look random but are no secrets.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",  # UUID
    r"\d{4}-\d{2}-\d{2}T?[\d-]*",  # date and time
    r".*(EXAMPLE|example|xxxx|XXXX|0123456789|abcdefgh).*",  # placeholders
)

#: Words in front of a key, as in example_key=..., name it and are no part of it.
NAMES = re.compile(r"(?:[A-Za-z]*[/_=+-]+)+")

_TERM = [0.0, 0.0] + [n * math.log2(n) for n in range(2, WINDOW + 1)]


def random_runs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches of ``text`` whose windows have high entropy.

    A window counts as hexadecimal if it has digits and letters a to f only, as
    mixed if it has at least two each of digits, upper-case and lower-case letters, and as single-case
    if it has nothing but letters of one case and at least two digits.
    """
    counts: dict[str, int] = {}
    total = 0.0
    kinds = {"digit": 0, "upper": 0, "lower": 0, "hex": 0}
    begin = end = -1

    def change(char: str, by: int) -> float:
        n = counts.get(char, 0)
        counts[char] = n + by
        if char.isdigit():
            kinds["digit"] += by
        elif char.isupper():
            kinds["upper"] += by
        elif char.islower():
            kinds["lower"] += by
        if char in "0123456789abcdefABCDEF":
            kinds["hex"] += by
        return _TERM[n + by] - _TERM[n]

    for at, char in enumerate(text):
        if at >= WINDOW:
            total += change(text[at - WINDOW], -1)
        total += change(char, 1)
        if at < WINDOW - 1:
            continue
        bits = math.log2(WINDOW) - total / WINDOW
        if kinds["hex"] == WINDOW:
            high = bits >= HEX_BITS and 0 < kinds["digit"] < WINDOW
        else:
            digits, upper, lower = kinds["digit"], kinds["upper"], kinds["lower"]
            high = bits >= MIXED_BITS and min(digits, upper, lower) >= 2 or (
                bits >= SINGLE_CASE_BITS and 2 <= digits < WINDOW and digits + max(upper, lower) == WINDOW)
        if high:
            first = at + 1 - WINDOW
            if begin >= 0 and first > end:
                yield begin, end
                begin = first
            begin = first if begin < 0 else begin
            end = at + 1
    if begin >= 0:
        yield begin, end


def is_allowed(run: str, begin: int, end: int, allowed: re.Pattern) -> bool:
    """Whether the allow-list knows the string that a span of ``run`` belongs to, without the names before it."""
    while begin and (run[begin - 1].isalnum() or run[begin - 1] == "-"):
        begin -= 1
    while end < len(run) and (run[end].isalnum() or run[end] == "-"):
        end += 1
    names = NAMES.match(run, begin, end)
    return bool(allowed.fullmatch(run, names.end() if names else begin, end))


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """Spans of ``text`` as (start, index in ``KINDS``, end), in order; ends are exclusive.

    Shapes are leftmost non-overlapping matches per kind. Entropy spans that lie within
    a span of a fixed shape are left out.
    """
    found = []
    for kind, (name, (pattern, group, least)) in enumerate(SHAPES.items()):
        if name == "assign" and not ASSIGN_HINT.search(text) or name == "access" and "AKIA" not in text:
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    shaped = sorted(found)
    starts, reach = [a for a, _, _ in shaped], list(accumulate((end for *_, end in shaped), max))
    for match in CANDIDATE.finditer(text):
        for begin, end in random_runs(match[0]):
            if is_allowed(match[0], begin, end, allowed):
                continue
            begin, end = begin + match.start(), end + match.start()
            before = bisect_right(starts, begin)
            if not before or reach[before - 1] < end:
                found.append((begin, len(SHAPES), end))
    return sorted(found)


def redact(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with every span, overlapping ones joined, replaced by ``mark``."""
    parts, at = [], 0
    for begin, _, end in spans:
        if begin >= at:
            parts += [text[at:begin], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, mark: str = "[SECRET]",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document, in one pass without a shuffle.

    Columns: ``doc_id``, the counts ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_entropy``, ``base_sha256`` (of the spans with a fixed shape), ``spans`` as
    ``kind:start:end`` joined by commas (code points, end exclusive) and
    ``redacted`` (the text with its spans replaced by ``mark``; null for a null
    text, which has no spans). Strings that match an ``allowed`` pattern as a whole, apart from names
    before them, give no entropy span.
    """
    known = "|".join(f"(?:{x})" for x in allowed) or r"(?!)"
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = re.compile(known)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = find_spans(text or "", skip)
                told = [f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans]
                base = ",".join(x for x, s in zip(told, spans) if s[1] < len(SHAPES))
                rows.append([*(sum(s[1] == k for s in spans) for k in range(len(KINDS))),
                             hashlib.sha256(base.encode()).hexdigest(), ",".join(told),
                             redact(text, spans, mark) if spans else text])
            columns = list(zip(*rows)) or [[]] * (len(KINDS) + 3)
            kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "redacted"])

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"doc_id {id_type}, {counts}, base_sha256 string, spans string, redacted string")


def redact_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, mark: str = "[SECRET]",
                   text_col: str = "text") -> DataFrame:
    """The documents with every secret in their text replaced by ``mark``; all rows and columns stay."""
    known = "|".join(f"(?:{x})" for x in allowed) or r"(?!)"
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = re.compile(known)
        for batch in batches:
            texts = [t and redact(t, find_spans(t, skip), mark) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
