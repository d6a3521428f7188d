"""Ranked search against scoring every document for every query, on rows made for the test."""

import math
import random
import re

import pytest

from gridlake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, top):
    split = [(i, terms(t)) for i, t in docs]
    split = [(i, t) for i, t in split if t]
    n_docs, n_terms = len(split), sum(len(t) for _, t in split)
    out = []
    for item, text in queries:
        found = []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in split) + 1))) for t in set(terms(text))}
        for i, d in split:
            m = 50 + 50 * len(d) * n_docs // n_terms
            score = sum(w * (1_000_000_000 * d.count(t) // (1000 * d.count(t) + 20 * m)) for t, w in weight.items())
            if score > 0:
                found.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs():
    deal = random.Random(3)
    vocabulary = [f"t{i}" for i in range(60)] + ["Ünder", "naïve", "日本", "x_y", "A9"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = [(i, " ".join(deal.choices(vocabulary, weights, k=deal.randint(1, 40)))) for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(200)]  # many equal scores
    return rows + [(5000, None), (5001, ""), (5002, " \t-_! "), (None, "t1 t2 t3"), (7, "t1 t2 t3"), (7, "t1 t2 t3"),
                   (5003, "t1 " * 30_000), (5004, "T1,t2;T3\x00t4")]


QUERIES = [(1, "t1 t2 t3 t59 t59"), (2, "Ünder NAÏVE 日本 a9"), (3, None), (4, "none of these"), (5, "T40-t41_t42"), (5, "T40-t41_t42"), (None, "t7")]


@pytest.mark.parametrize("round_terms, bucket, cells", [(4000, 32, 8_000_000), (5, 2, 1500)])
def test_equals_scoring_every_document(spark, docs, monkeypatch, round_terms, bucket, cells):
    monkeypatch.setattr(search, "QUERY_TERMS", round_terms)
    monkeypatch.setattr(search, "BUCKET", bucket)
    monkeypatch.setattr(search, "CELLS", cells)
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame(QUERIES, "item_id bigint, text string")
    for top in (1, 20, 1000):
        found = [tuple(r) for r in search.best_documents(table, asked, top).collect()]
        assert sorted(found, key=str) == brute_force(docs, list(dict.fromkeys(QUERIES)), top)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    asked = spark.createDataFrame(QUERIES, "item_id bigint, text string")
    assert search.best_documents(none, asked).count() == 0
    assert search.best_documents(spark.createDataFrame([(1, "t1")], none.schema), asked.limit(0)).count() == 0
