"""SimHash near-duplicate groups, found by pigeonring filtering.

Every text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are linked, and linked texts form a group.

The fingerprint is cut into segments that stand in a ring. If two fingerprints
differ in at most ``max_bits`` bits, then some chain of consecutive segments
stays within its proportional share of that budget at every length: the first
segment within ``max_bits / segments``, the first two within twice that, and so
on around the ring. Candidates are found by an equi-join on the first segment
of the chain, whose few admissible neighbours are written out on one side, and
a pair is dropped as soon as its chain overspends; only what is left has its
full distance counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.components import component_labels
from gridlake.llm.storage import store

SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of every shingle of the lower-cased text; a shorter text is one shingle."""
    words = text.lower().split()  # bytes: only ASCII letters and ASCII white space count
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(joined, SEED)] if words else []
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], SEED)
            for a, b in zip([0, *ends], ends[shingle_words - 1:])]


def fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """One unsigned 64-bit SimHash per text; zero for a text without words.

    Bits are counted eight byte lanes at a time: 255 hashes fit a lane before
    it could overflow, so hashes are summed in runs of at most 255.
    """
    hashed = [shingle_hashes(t or b"", shingle_words) for t in texts]
    sizes = np.array([len(h) for h in hashed], dtype=np.int64)
    out = np.zeros(len(texts), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    flat = np.fromiter((x for h in hashed for x in h), dtype=np.uint64, count=int(sizes.sum()))
    starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
    runs = -(-sizes[filled] // 255)
    first_run = np.concatenate([[0], np.cumsum(runs)[:-1]])
    run_of = np.arange(runs.sum()) - np.repeat(first_run, runs)
    run_starts = np.repeat(starts, runs) + run_of * 255
    lanes = np.uint64(0x0101010101010101)
    found = np.zeros(len(filled), dtype=np.uint64)
    for bit in range(8):
        sums = np.add.reduceat((flat >> np.uint64(bit)) & lanes, run_starts)
        for lane in range(8):
            ones = np.add.reduceat((sums >> np.uint64(8 * lane)) & np.uint64(255), first_run)
            over = 2 * ones.astype(np.int64) > sizes[filled]
            found |= over.astype(np.uint64) << np.uint64(8 * lane + bit)
    out[filled] = found
    return out


def fingerprint_texts(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: its id, the fingerprint and a hash of the exact text.

    Columns: ``doc_id`` (the id), ``fingerprint`` (bigint holding the 64 bits)
    and ``text_hash``. A null text counts as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column(2).to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64)), batch.column(1)],
                ["doc_id", "fingerprint", "text_hash"])

    return docs.select(
        F.col(id_col), F.xxhash64(text_col), F.col(text_col).cast("binary"),
    ).mapInArrow(run, f"doc_id {id_type}, fingerprint bigint, text_hash bigint")


def similar_fingerprints(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per fingerprint in column ``fingerprint``. One side
    of each join writes out a segment with up to ``max_bits / segments``
    flipped bits, the other side brings it as it is, so the join key is one
    equality; a pair can be found from several segments. Both sides are shuffled: stored
    fingerprints look far smaller to Spark than these rows are, and would be broadcast.
    """
    edges = [64 * i // segments for i in range(segments + 1)]
    spans = [(low, high - low) for low, high in zip(edges, edges[1:])]
    full = (1 << 64) - 1
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    mask = lambda i: ((1 << spans[i][1]) - 1) << spans[i][0]
    found = []
    for first, (low, width) in enumerate(spans):
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1)
        flips = [sum(1 << bit for bit in some)
                 for n in range(max_bits // segments + 1) for some in combinations(range(width), n)]
        probes = prints.select(
            F.col("fingerprint").alias("a"),
            F.explode(F.transform(F.array(*map(F.lit, flips)),
                                  lambda flip: segment.bitwiseXOR(flip.cast("bigint")))).alias("segment"))
        index = prints.select(F.col("fingerprint").alias("b"), segment.alias("segment"))
        differing = F.col("a").bitwiseXOR(F.col("b"))
        keep, chain = F.col("a") < F.col("b"), 0
        for length in range(1, segments + 1):
            chain |= mask((first + length - 1) % segments)
            keep &= F.bit_count(differing.bitwiseAND(signed(chain & full))) <= max_bits * length // segments
        found.append(probes.join(index.hint("merge"), (probes["segment"] == index["segment"]) & keep).select("a", "b"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    return pairs


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its fingerprint and its group's smallest id.

    Columns: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (smallest id reachable over links) and ``text_hash``. One row per input
    row, repeated rows included. A null or empty text has fingerprint zero and
    is linked like any other. Rows without an id belong to groups but never
    name one; a group without any id has a null ``component_id``.
    """
    hashed = store(fingerprint_texts(docs, shingle_words, id_col, text_col))
    prints = store(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    labels = component_labels(similar_fingerprints(prints, max_bits))
    members = store(prints.join(labels.hint("merge"), prints["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("label", "fingerprint").alias("label")))
    groups = members.groupBy("label").agg(F.min("least_id").alias("component_id"))
    found = members.join(groups.hint("merge"), "label").select("fingerprint", "component_id")
    return hashed.join(found.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "text_hash")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate group kept: the smallest id.

    The columns stay as they are. Of rows that repeat an id and a text, one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    # one (id, text) per group; a row without an id is kept only if its group has no id at all
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("fingerprint", "doc_id").agg(
        F.min("text_hash").alias("text_hash"))
    kept = kept.groupBy("doc_id", "text_hash").agg(F.lit(True).alias("kept")).select(
        F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"))
    mark = "_" * (max(map(len, docs.columns)) + 1)  # longer than any column's name
    marked = docs.withColumn(mark, F.xxhash64(text_col))
    return marked.join(
        kept.hint("merge"), marked[id_col].eqNullSafe(kept["_kept_id"]) & (marked[mark] == kept["_kept_hash"]),
        "left_semi",
    ).dropDuplicates([id_col, mark]).drop(mark)
