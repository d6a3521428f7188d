"""The language model against exact sums on rows made for the tests, and on held-out text."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from gridlake.llm import markov


def grammar(deal, n):
    """Subject, verb, object, over and over: an order that single word counts cannot know."""
    parts = ["meter gateway building".split(), "reads sends stores".split(), "energy status time".split()]
    return " ".join(deal.choice(parts[i % 3]) for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    deal = random.Random(1)
    rows = [(i, grammar(deal, deal.randrange(3, 90)), 1.5) for i in range(300)]
    rows += [(1000, None, 0.0), (1001, "", 0.0), (1002, "Meter METER unseenword ÄÄ\x1cb", 0.0), (None, "meter", 0.0),
             (1002, "rare once", 0.0), (1004, grammar(deal, 3000), 0.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score double").repartition(3).cache()


def tokens(text):
    return [t.decode() for t in (text or "").encode().lower().split()] + [""]


def test_base_scores_and_held_out_gain(docs):
    texts = docs.collect()
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    count = Counter(t for r in texts if not held(r.doc_id) for t in tokens(r.text))
    total, distinct = sum(count.values()), len(count)
    expected = Counter()
    for r in texts:
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(r.text))
        expected[(r.doc_id, held(r.doc_id), len(tokens(r.text)), sum(count[t] > 0 for t in tokens(r.text)), total,
                  round(base, 6))] += 1
    for frequent in (4, 1000):  # most words looked up by the join, or none
        rows = markov.score_texts(docs, rounds=12, frequent=frequent, states=4).collect()
        assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                       for r in rows) == expected
        assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    unseen = [r for r in rows if r.held_out and r.n_tokens > 3]
    assert sum(r.score for r in unseen) > 0.75 * sum(r.base_score for r in unseen)


def test_forward_recursion_and_counts_are_exact():
    model = markov.first_model(5, 3, seed=4)
    text = np.array([0, 3, 3, 1, 4], dtype=np.uint16)
    weight = {}
    for path in product(range(3), repeat=5):
        p = model.start[path[0]] * model.emits[text[0], path[0]]
        for a, b, symbol in zip(path, path[1:], text[1:]):
            p *= model.moves[a, b] * model.emits[symbol, b]
        weight[path] = p
    total = sum(weight.values())
    found = markov.log_likelihoods([text[:0], text, text[:2]], model)
    assert found[0] == 0 and math.isclose(found[1], math.log10(total))
    padded = np.stack([text, np.array([2, 0, 0, 0, 0])], axis=1).astype(np.int64)
    counts = markov.expected_counts(padded, np.array([5, 1]), np.array([True, True]), model)
    first = weight_of = np.zeros((5, 3))
    moves = np.zeros((3, 3))
    for path, p in weight.items():
        for symbol, state in zip(text, path):
            weight_of[symbol, state] += p / total
        for a, b in zip(path, path[1:]):
            moves[a, b] += p / total
    alone = model.start * model.emits[2]
    first[2] += alone / alone.sum()
    assert np.allclose(counts[:5], weight_of) and np.allclose(counts[5:8], moves)


def test_no_text_at_all(docs):
    assert markov.score_texts(docs.limit(0)).count() == 0
