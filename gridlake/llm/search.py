"""Ranked lexical search: the best documents for each query, by branch and bound over FP-trees.

Documents are reduced to how often they contain the queries' terms. Each task puts these vectors,
with terms in order of frequency, into prefix trees. A node knows the highest count of every
term and the smallest length factor below it, which bound any score there, so a depth-first search
leaves out branches that cannot reach a query's best documents so far. Nothing is approximated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import store

#: Bytes to what they become: letters A to Z lower case, all other ASCII but letters and digits a space.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

QUERY_TERMS = 4_000  # distinct terms searched for in one pass over the documents
CELLS = 8_000_000  # documents times terms in one tree
BUCKET = 128  # branches with fewer documents share a leaf
DEPTH = 300  # branchings above a leaf at most, however many documents it then holds
LAST_ID = 2**63 - 1  # stands for a missing id, which ranks last among equals


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(FOLDED).split() if text else []


def term_vectors(docs: DataFrame, terms: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with a term: ``doc_id``, ``length`` in terms, and ``terms`` and ``counts`` for the given terms only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, found, counts = [], [0], [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                places = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
                some, often = np.unique(places[places >= 0], return_counts=True)
                lengths.append(len(words))
                sizes.append(sizes[-1] + len(some))
                found.append(some)
                counts.append(often)
            of_each = lambda arrays: pa.ListArray.from_arrays(
                pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), of_each(found), of_each(counts)],
                ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary")).mapInArrow(
        run, "doc_id bigint, length bigint, terms array<int>, counts array<int>").where("length > 0")


def scores(counts: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each row of term counts; it grows with the counts and falls with the length factor."""
    return (1_000_000_000 * counts // (1000 * counts + 20 * factors[:, None])) @ weights


class DocumentTree:
    """A prefix tree over rows of term counts, whose columns stand in order of frequency.

    ``most`` and ``least`` hold each node's highest counts and smallest length factor. Leaves
    have ``rows``, all others ``children``.
    """

    def __init__(self, counts: np.ndarray, factors: np.ndarray):
        self.counts, self.factors = counts, factors
        self.most: list[np.ndarray] = []
        self.least: list[int] = []
        self.children: list[np.ndarray | None] = []
        self.rows: list[np.ndarray | None] = []
        self._grow(np.arange(len(counts)), 0, 0)
        self.highest, self.lowest = np.array(self.most), np.array(self.least)

    def _leaf(self, rows: np.ndarray) -> int:
        return self._node(rows, None, self.counts[rows].max(axis=0), self.factors[rows].min())

    def _node(self, rows, children, most, least) -> int:
        self.rows.append(rows)
        self.children.append(children)
        self.most.append(most)
        self.least.append(least)
        return len(self.rows) - 1

    def _grow(self, rows: np.ndarray, column: int, depth: int) -> int:
        """Add the subtree of documents that agree on all terms before ``column``; its node's number."""
        width = self.counts.shape[1]
        while len(rows) > BUCKET and column < width and depth < DEPTH:
            held = self.counts[np.ix_(rows, np.arange(column, min(column + 64, width)))] > 0
            first = np.where(held.any(axis=1), held.argmax(axis=1), held.shape[1])
            if first.min() == first.max():  # one path for all: the next term they share, or none so far
                column += int(first[0]) + (first[0] < held.shape[1])
                continue
            order = np.argsort(first, kind="stable")
            branches = np.split(rows[order], np.flatnonzero(np.diff(first[order])) + 1)
            steps = np.unique(first)
            children, small = [], []
            for branch, step in zip(branches, steps):
                if len(branch) > BUCKET:
                    children.append(self._grow(branch, column + int(step) + (step < held.shape[1]), depth + 1))
                else:
                    small.append(branch)
                if sum(map(len, small)) > BUCKET:
                    children.append(self._leaf(np.concatenate(small)))
                    small = []
            if small:
                children.append(self._leaf(np.concatenate(small)))
            return self._node(None, np.array(children), np.max([self.most[c] for c in children], axis=0),
                              min(self.least[c] for c in children))
        return self._leaf(rows)

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: tuple, top: int) -> tuple:
        """The ``top`` best of ``best`` (scores, ids) and this tree's documents, equal scores by id."""
        root = len(self.rows) - 1
        agenda = [(None, root)]
        found, named = best
        while agenda:
            bound, node = agenda.pop()
            least = found[-1] if len(found) == top else 1
            if bound is not None and bound < least:
                continue
            if self.children[node] is not None:
                below = self.children[node]
                bounds = scores(self.highest[np.ix_(below, terms)], self.lowest[below], weights)
                agenda += [(bounds[k], below[k]) for k in np.argsort(bounds) if bounds[k] >= least]
                continue
            rows = self.rows[node]
            new = scores(self.counts[np.ix_(rows, terms)], self.factors[rows], weights)
            if (good := new >= least).any():
                found, named = np.concatenate([found, new[good]]), np.concatenate([named, ids[rows[good]]])
                order = np.lexsort([named, -found])[:top]
                found, named = found[order], named[order]
        return found, named


def _search_round(docs: DataFrame, queries: list[tuple[int, set[bytes]]], top: int, id_col: str, text_col: str) -> DataFrame:
    """Best documents of some queries: ``query``, ``rank``, ``doc_id``, ``score``."""
    slots = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    vectors = store(term_vectors(docs, slots, id_col, text_col))
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("length")).first()
    held = np.zeros(len(slots), dtype=np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n  # one number for each query term
    order = np.argsort(-held, kind="stable")
    column = np.empty(len(order), dtype=np.int64)
    column[order] = np.arange(len(order))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held])
    asked = [(number, np.array([slots[t] for t in terms])) for number, terms in queries]
    asked = [(number, column[places], weight[places]) for number, places in asked]

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[DocumentTree, np.ndarray]]:
        size = max(BUCKET, CELLS // len(slots))
        for batch in batches:
            for start in range(0, len(batch), size):
                rows = batch.slice(start, size)
                terms, counts = rows.column("terms"), rows.column("counts")
                matrix = np.zeros((len(rows), len(slots)), dtype=np.int64)
                each = np.repeat(np.arange(len(rows)), np.diff(terms.offsets.to_numpy()))
                matrix[each, column[terms.flatten().to_numpy()]] = counts.flatten().to_numpy()
                factors = np.array([50 + 50 * n * n_docs // n_terms for n in rows.column("length").to_pylist()])
                yield DocumentTree(matrix, factors), rows.column("doc_id").fill_null(LAST_ID).to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number, _, _ in asked}
        for tree, ids in trees(batches):
            for number, terms, weights in asked:
                best[number] = tree.search(terms, weights, ids, best[number], top)
        for number, (found, ids) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(found), pa.int64()), pa.array(ids), pa.array(found)], ["query", "doc_id", "score"])

    found = vectors.mapInArrow(run, "query bigint, doc_id bigint, score bigint")
    # each task has sent its best; they are narrowed down in two steps, so no query's candidates fill one task
    by = [F.col("score").desc(), F.col("doc_id")]
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*by))).where(F.col("rank") <= top)
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 50, query_id: str = "item_id",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``top`` best documents of each query: the query's id, ``rank`` from 1, ``doc_id``, ``score``.

    Both tables have their text in ``text_col``. Terms are runs of letters, digits and characters beyond
    ASCII, with A to Z in lower case. A term's weight falls with the number of documents that hold it, its
    count saturates, and long documents need more of it. Only documents with a score above 0 are
    returned, equal scores by ascending id, a missing id last. Rows of ``docs`` that repeat are documents of
    their own; a repeated query is answered once, and one without terms not at all. Queries are read in
    rounds of about ``QUERY_TERMS`` terms, each with one pass over the documents.
    """
    spark = docs.sparkSession
    id_type = queries.schema[query_id].dataType.simpleString()
    results, names, waiting, terms = [], [], [], set()

    def answer() -> None:
        known = spark.createDataFrame([names[number] for number, _ in waiting], f"query bigint, {query_id} {id_type}")
        results.append(_search_round(docs, waiting, top, id_col, text_col).join(known, "query").select(
            query_id, F.col("rank").cast("int").alias("rank"), "doc_id", "score"))

    for name, text in queries.select(query_id, F.col(text_col).cast("binary")).distinct().toLocalIterator():
        own = set(terms_of(bytes(text or b"")))
        if not own:
            continue
        if waiting and len(terms | own) > QUERY_TERMS:
            answer()
            waiting, terms = [], set()
        waiting.append((len(names), own))
        names.append((len(names), name))
        terms |= own
    if waiting:
        answer()
    found = spark.createDataFrame([], f"{query_id} {id_type}, rank int, doc_id bigint, score bigint")
    for some in results:
        found = found.unionAll(some)
    return found
