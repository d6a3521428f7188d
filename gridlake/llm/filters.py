"""How document filters interact: what each removes, in every order they could run in.

Word counts come from a sparse document-term matrix. Words are numbered for the whole corpus, and
every few texts become one shard in compressed sparse row form; its row sums and
nonzero counts decide the filters on text length and on variety.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import store
from gridlake.llm.words import join_values, list_words, look_up, place_texts


def term_matrix(docs: DataFrame, text_col: str = "text", stored: bool = False) -> DataFrame:
    """The document-term matrix in CSR shards: ``shard``, ``docs``, ``indptr``, ``indices``, ``data``.

    Row i of a shard belongs to ``docs[i]``, which holds the other columns of the document, and spans
    ``indptr[i]`` to ``indptr[i + 1]`` of ``indices`` (the words' numbers, the same in all shards) and
    ``data`` (how often each occurs). Words are runs of anything but space and ASCII control
    spaces, case kept. A null or empty text has an empty row. ``docs`` is stored first, as it is read
    twice; pass ``stored=True`` if it comes straight from a table's files.
    """
    def make_number():
        numbers = count(TaskContext.get().partitionId() << 36)
        return lambda words: [next(numbers).to_bytes(8, "little") for _ in words]

    def build(docs: pa.Array, places: list[np.ndarray], numbers: pa.Array) -> pa.Table:
        width = max(1, len(numbers))
        rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
        cells, data = np.unique(rows * width + np.concatenate(places), return_counts=True)
        indptr = np.searchsorted(cells, np.arange(len(places) + 1) * width)
        indices = pa.array(np.frombuffer(numbers.buffers()[2] or b"", dtype="<i8")[cells % width])
        one = lambda array: pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), array)
        return pa.Table.from_arrays(
            [one(docs), one(pa.array(indptr)), one(indices), one(pa.array(data.astype(np.int32)))],
            ["docs", "indptr", "indices", "data"])

    docs = docs if stored else store(docs)
    docs = docs.withColumn(text_col, F.col(text_col).cast("binary"))
    texts = place_texts(docs, text_col, lambda: bytes.split)
    numbers = look_up(list_words(docs, text_col, lambda: bytes.split), make_number)
    doc_type = texts.schema["doc"].dataType.simpleString()
    return join_values(texts, numbers, build,
                       f"docs array<{doc_type}>, indptr array<bigint>, indices array<bigint>, data array<int>")


def row_totals(shards: DataFrame) -> DataFrame:
    """Per document: its columns, ``row_sum`` (words) and ``nonzeros`` (distinct words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, indptr, data in zip(*(batch.column(c) for c in ("docs", "indptr", "data"))):
                ends = indptr.values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(data.values.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(np.diff(sums[ends])), pa.array(np.diff(ends))], ["doc", "row_sum", "nonzeros"])

    doc_type = shards.schema["docs"].dataType.elementType.simpleString()
    return shards.select("docs", "indptr", "data").mapInArrow(
        run, f"doc {doc_type}, row_sum bigint, nonzeros bigint").select("doc.*", "row_sum", "nonzeros")


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
                   stored: bool = False) -> DataFrame:
    """The filters that each document fails: ``doc_id``, ``part``, ``failed`` (letters in order).

    A: under 200 words. B: under half of the words distinct. C: over 3 % of the characters are A to Z.
    D: any of ``#$%&*|``. E: a document with a smaller id has the same text. A null text
    counts as empty and a null part as an empty string. A document without an id fails E only if some
    document with an id has its text. ``stored`` is as in ``term_matrix``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"),
        (100 * (F.size(F.split(text, "[A-Z]", -1)) - 1) > 3 * F.length(text)).alias("upper"),
        text.rlike(r"[#$%&*|]").alias("marked"), F.sha2(text, 256).alias("digest"))
    totals = row_totals(term_matrix(rows, stored=stored))
    first = docs.groupBy(F.sha2(text, 256).alias("digest")).agg(F.min(id_col).alias("first_id"))
    fails = {
        "A": F.col("row_sum") < 200,
        "B": 100 * F.col("nonzeros") < 50 * F.col("row_sum"),
        "C": F.col("upper"),
        "D": F.col("marked"),
        "E": F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("first_id") < F.col("doc_id"))),
    }
    return totals.join(first, "digest").select(
        "doc_id", "part", F.concat(*[F.when(fail, F.lit(name)).otherwise("") for name, fail in fails.items()]).alias("failed"))


def audit_filters(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter does at every step of every order, per part.

    ``failed`` has ``doc_id``, ``part`` and ``failed``, the letters of the filters that a document fails;
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, where a repeated id counts with its larger values.
    One row for each part, ``filter_order`` and ``step`` with the documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing it, but removed before), ``unique_fails`` (failing
    no other), ``good_lost`` and ``toxic_lost`` of those removed, and ``shapley``: what the step's filter
    removes, summed over all orders. Documents are counted by part and failed filters
    first, so the orders multiply a table of a few rows.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counted = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    orders = ",".join(map("".join, permutations(filters)))
    steps = counted.withColumn("filter_order", F.explode(F.split(F.lit(orders), ","))).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    steps = steps.withColumns({
        "filter": F.expr("substring(filter_order, step, 1)"),
        "gone": F.expr("length(translate(substring(filter_order, 1, step - 1), failed, '')) < step - 1"),
    }).withColumn("fails", F.contains("failed", "filter"))
    total = lambda which, column="docs": F.sum(F.when(which, F.col(column)).otherwise(0))
    removed = F.col("fails") & ~F.col("gone")
    return steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
