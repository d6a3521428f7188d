"""The filter audit against running every order of filters, on rows made for the test."""

import re
from collections import Counter
from itertools import permutations

import pytest

from gridlake.llm import filters, words


def texts():
    long = " ".join(f"w{i}" for i in range(250))
    return [None, "", " \t\x0b\x0c\r\n ", "one Two", long, long, long + " #", "DE " * 300, "de " * 300, "a\x1cb \x85 " * 120,
            "UPPER lower " * 3, "x|y", " ".join(f"w{i % 7000}" for i in range(30_000)), "Word " + long]


def rows():
    found = [(i, t, ("en", "de", None, "")[i % 4], i) for i, t in enumerate(texts())]
    return found + [(20, "one Two", "en", 0), (3, "one Two", "en", 0), (None, "one Two", "de", 0), (None, "alone", "fr", 0), (2, None, "en", 0)]


LABELS = [(0, 1, 1), (5, 1, 0), (5, 0, 1), (6, None, 1), (20, 1, 1), (None, 1, 1), (99, 1, 1)]


def failed(text, doc_id, same):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             bool(re.search(r"[#$%&*|]", text)), any(i is not None and (doc_id is None or i < doc_id) for i in same)]
    return "".join(name for name, fail in zip("ABCDE", fails) if fail)


@pytest.fixture(scope="module")
def table(spark):
    # columns named like results must not get in the way
    return spark.createDataFrame(rows(), "doc_id bigint, text string, lang string, failed int").repartition(3).cache()


@pytest.mark.parametrize("block", [32_000_000, 2_000])
def test_failed_filters(table, monkeypatch, block):
    monkeypatch.setattr(words, "BLOCK_CHARS", block)
    same = {}
    for i, t, _, _ in rows():
        same.setdefault(t or "", []).append(i)
    expected = Counter((i, lang or "", failed(t, i, same[t or ""])) for i, t, lang, _ in rows())
    assert Counter(tuple(r) for r in filters.failed_filters(table).collect()) == expected


def test_matrix_rows_hold_the_word_counts(table):
    """Equal words have one number in all shards, and different words different ones."""
    named = {}
    for shard in filters.term_matrix(table).collect():
        for k, doc in enumerate(shard.docs):
            start, end = shard.indptr[k], shard.indptr[k + 1]
            text = next(t for i, t, lang, extra in rows() if (i, lang, extra) == (doc.doc_id, doc.lang, doc.failed))
            counts = Counter((text or "").encode().split())
            assert sorted(shard.data[start:end]) == sorted(counts.values())
            for number, n in zip(shard.indices[start:end], shard.data[start:end]):
                named[number] = named.get(number, set(counts)) & {w for w, m in counts.items() if m == n}
    assert all(named.values())


def test_audit_equals_running_every_order(spark, table):
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    docs = [tuple(r) for r in filters.failed_filters(table).collect()]
    value = lambda i, k: i is not None and any(x[0] == i and x[k] == 1 for x in LABELS)
    expected, shapley = {}, Counter()
    for part in {d[1] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[1] == part]
            for step, name in enumerate(order, 1):
                fail = [d for d in docs if d[1] == part and name in d[2]]
                gone = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                shapley[part, name] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), len(fail) - len(gone), sum(d[2] == name for d in fail),
                    sum(value(d[0], 1) for d in gone), sum(value(d[0], 2) for d in gone))
    found = filters.audit_filters(spark.createDataFrame(docs, "doc_id bigint, part string, failed string"), labels).collect()
    assert len(found) == len(expected) == 600 * len({d[1] for d in docs})
    for r in found:
        got = (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert got == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_empty_tables(spark, table):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filters.audit_filters(filters.failed_filters(table.limit(0)), labels).count() == 0
    assert filters.audit_filters(filters.failed_filters(table), labels).agg({"toxic_lost": "max"}).first()[0] == 0


def test_texts_of_a_block_are_built_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(words, "BUILT_WORDS", 4)
    docs = spark.createDataFrame([(1, "a b c"), (2, "b c"), (3, None), (4, "c c a b b b"), (5, "a")], "doc_id int, text string").coalesce(1)
    shards = filters.term_matrix(docs)
    assert sorted([doc.doc_id for doc in row.docs] for row in shards.collect()) == [[1, 2], [3, 4], [5]]
    totals = {row.doc_id: (row.row_sum, row.nonzeros) for row in filters.row_totals(shards).collect()}
    assert totals == {1: (3, 3), 2: (2, 2), 3: (0, 0), 4: (6, 3), 5: (1, 1)}
