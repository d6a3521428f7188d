"""Removal of repeated strings and passages against plain Python versions, on texts made for the tests."""

import hashlib
import random

import numpy as np
import pytest

from gridlake.llm import phrases, repeats, suffixes


@pytest.fixture(scope="module")
def rows():
    deal = random.Random(11)
    vocabulary = ["".join(deal.choices("abcdeé ", k=deal.randrange(1, 9))) for _ in range(400)]
    say = lambda n: " ".join(deal.choices(vocabulary, k=n))
    shared = [say(n) for n in (20, 45, 60, 90, 200)]
    out = [(i, " ".join(deal.choice([say(deal.randrange(40)), deal.choice(shared)]) for _ in range(deal.randrange(6))))
           for i in range(90)]
    whole = say(300).split(" ")
    for i in range(90, 120):  # near copies, each with one other word
        near = list(whole)
        near[deal.randrange(len(near))] = f"new{i}"
        out.append((i, " ".join(near)))
    out += [(200, None), (201, ""), (202, "x" * 99), (203, "x" * 100), (204, "x" * 350), (205, "ab " * 300), (206, "ab " * 300),
            (207, " ".join(f"u{i}" for i in range(49))), (208, " ".join(f"u{i}" for i in range(50))),
            (209, "\n".join(f"u{i}" for i in range(52))), (210, shared[4] + " " + shared[4]), (5, out[5][1])]
    deal.shuffle(out)
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id bigint, text string, n_units bigint").repartition(5)


def expected(rows, split, window, within):
    """Walk the documents in order and remember where every window came first."""
    seen, out = {}, {}
    for i, text in sorted(dict(rows).items()):
        units = split((text or "").encode())
        gone = [False] * len(units)
        for at in range(len(units) - window + 1):
            content = units[at:at + window] if isinstance(units, bytes) else tuple(units[at:at + window])
            if content in seen and (within or seen[content] != i):
                gone[at:at + window] = [True] * window
            seen.setdefault(content, i)
        kept = [u for u, g in zip(units, gone) if not g]
        whole = bytes(kept) if isinstance(units, bytes) else b" ".join(kept)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[i] = (len(units), sum(gone), spans, hashlib.sha256(whole).hexdigest())
    return out


def test_repeated_strings(docs, rows):
    want = expected(rows, bytes, 100, True)
    found = suffixes.remove_repeated_strings(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_units, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id], r.doc_id


def test_repeated_passages(docs, rows):
    want = expected(rows, bytes.split, 50, False)
    for shard in (250_000, 300):
        found = phrases.remove_repeated_passages(docs, shard=shard).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.n_units, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id], r.doc_id


def test_no_task_holds_all_contexts_of_a_common_phrase(docs, rows, monkeypatch):
    most = 8
    monkeypatch.setattr(repeats, "CROWD", most, raising=False)
    plain = suffixes.suffix_numbers

    def numbers(units, rule):
        middle = units[:, rule.window - rule.phrase:rule.window]
        assert np.unique(middle, axis=0, return_counts=True)[1].max() <= most
        return plain(units, rule)

    monkeypatch.setattr(suffixes, "suffix_numbers", numbers)
    for clean, want in ((suffixes.remove_repeated_strings, expected(rows, bytes, 100, True)),
                        (phrases.remove_repeated_passages, expected(rows, bytes.split, 50, False))):
        for r in clean(docs).collect():
            assert (r.n_units, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id], r.doc_id


def test_occurrences_of_common_phrases_are_spread(docs, rows, monkeypatch):
    """With every phrase taken for a common one, and with every second, results stay the same."""
    for part in (1, 2):
        monkeypatch.setattr(repeats, "common_phrases", lambda texts, rule, most: [
            r.seed for r in repeats.find_occurrences(texts, rule).select("seed").distinct().collect() if r.seed % part == 0])
        for clean, want in ((suffixes.remove_repeated_strings, expected(rows, bytes, 100, True)),
                            (phrases.remove_repeated_passages, expected(rows, bytes.split, 50, False))):
            for r in clean(docs).collect():
                assert (r.n_units, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id], r.doc_id


def test_common_phrases(spark):
    texts = repeats.keyed(spark.range(3000).selectExpr("id doc_id", """
        case when id % 3 = 0 then repeat('the same words again ', 9) else repeat(sha2(string(id), 256), 3) end text"""), "doc_id", "text")
    rule = repeats.Rule(suffixes.byte_units, 100, 32, within_text=True)
    found = repeats.common_phrases(texts, rule, 5)
    assert 0 < len(found) <= 5
    assert repeats.find_occurrences(texts, rule).where(repeats.F.col("seed").isin(found)).where("doc_id % 3 <> 0").count() == 0


def test_multikey_order():
    deal = np.random.default_rng(4)
    for n, depth, most in ((0, 4, 2), (1, 4, 2), (500, 4, 3), (500, 1, 1 << 60), (700, 3, 1), (9, 0, 1)):
        keys = deal.integers(0, most, (n, depth)).astype(np.uint64)
        assert suffixes.multikey_order(keys).tolist() == sorted(range(n), key=lambda i: (*keys[i].tolist(), i))


def test_words_have_equal_numbers_only_if_equal():
    text = " a b\tab\n\nab ba \x0b\x0cé\r e\u0301 a\x1cb \x00 \x00\x00 ".encode()
    texts = [b"", text, b"", text.strip(), b"a", b" ", b"b a", b""]
    numbers, bounds = phrases.word_numbers(texts)
    assert np.diff(bounds).tolist() == [len(t.split()) for t in texts]
    pairs = set(zip(numbers.tolist(), b" ".join(texts).split()))
    assert len(pairs) == len({n for n, _ in pairs}) == len({w for _, w in pairs})
    assert phrases.word_numbers([])[0].tolist() == phrases.word_numbers([b""])[0].tolist() == []


def test_suffix_order():
    deal = np.random.default_rng(2)
    strings = deal.integers(0, 2, (600, 70), dtype=np.uint8)
    strings[:500, :50] = strings[0, :50]
    strings[100:160] = strings[3]
    order, shared = suffixes.suffix_order(strings)
    whole = [s.tobytes() for s in strings]
    assert [whole[i] for i in order] == sorted(whole)
    for before, after, n in zip(order, order[1:], shared[1:]):
        assert whole[before][:n] == whole[after][:n] and (n == 70 or whole[before][n] != whole[after][n])


def test_nothing_to_compare(docs):
    for clean in (suffixes.remove_repeated_strings, phrases.remove_repeated_passages):
        assert clean(docs.limit(0)).count() == 0
        assert clean(docs.where("doc_id = 201")).collect()[0].n_units == 0
