"""Hidden Markov language model of word sequences.

Words are counted over the whole training corpus. The frequent ones are symbols of
their own; all others share classes by frequency, and a word's share of its
class completes its probability, so every text has an exact likelihood. Baum-Welch
runs over all training tokens: each task sums its expected counts, Spark adds them up, and the
new parameters are a table of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import store

END = ""  # no word is empty, so this can stand for the end of a text
SMOOTHING = 0.1
SPAN = 256  # tokens of a training span


class WordTable(NamedTuple):
    """The most frequent words, and the totals over all words."""

    counts: dict[str, int]
    total: int
    distinct: int
    rare_total: int  # tokens of words that are not in counts
    rare_distinct: int


class Model(NamedTuple):
    start: np.ndarray  # [states]
    moves: np.ndarray  # [states, states]
    emits: np.ndarray  # [symbols, states]


def _is_held_out(id_col: Column) -> Column:
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def count_words(docs: DataFrame) -> DataFrame:
    """Counts of the lower-cased words of ``text``, one end per text: ``word``, ``n``.

    Words are counted as they stand first, so that only distinct ones are lower-cased.
    """
    bare = F.trim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(bare == "", F.array(F.lit(END))).otherwise(
        F.array_append(F.split(bare, r"[\x20\x09-\x0D]+"), F.lit(END)))
    as_written = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return as_written.select(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"), "n").groupBy(
        "word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, size: int) -> WordTable:
    """The ``size`` most frequent words, ties by word, and the end; only they reach the driver."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = {r.word: r.n for r in counts.orderBy(F.desc(F.col("word") == END), F.desc("n"), "word").limit(size).collect()}
    return WordTable(top, total, distinct, total - sum(top.values()), distinct - len(top))


def symbol_classes(words: WordTable, symbols: int) -> tuple[dict[str, tuple[int, float]], int]:
    """Symbol of each frequent word and the log10 share of the word in it; and the rare symbol.

    The first ``symbols`` words and the end are symbols of their own, the rest share one
    per power of two of their count.
    """
    order = sorted(words.counts, key=lambda w: (w != END, -words.counts[w], w))
    own, shared = order[:symbols], order[symbols:]
    bands = sorted({words.counts[w].bit_length() for w in shared})
    band_total = dict.fromkeys(bands, 0)
    for w in shared:
        band_total[words.counts[w].bit_length()] += words.counts[w]
    out = {w: (i, 0.0) for i, w in enumerate(own)}
    for w in shared:
        band = words.counts[w].bit_length()
        out[w] = (len(own) + bands.index(band), math.log10(words.counts[w] / band_total[band]))
    return out, len(own) + len(bands)


def encode_texts(docs: DataFrame, words: WordTable, symbols: int) -> DataFrame:
    """Each text as symbols, with what is known of its frequent words and the rest by name.

    Columns: ``row``, ``doc_id``, ``held_out``, ``n_tokens``, ``n_frequent``, ``base`` and ``share``
    (log10 sums over frequent words), ``rare`` (the other words) and ``symbols`` (16-bit codes).
    """
    classes, rare_symbol = symbol_classes(words, symbols)
    floor = math.log10(words.total + SMOOTHING * (words.distinct + 1))
    table = {w.encode(): (symbol, share, math.log10(words.counts[w] + SMOOTHING) - floor)
             for w, (symbol, share) in classes.items()}
    table.setdefault(END.encode(), (rare_symbol, 0.0, math.log10(SMOOTHING) - floor))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {w: i for i, w in enumerate(table)}
        codes, shares, bases = (np.array(x) for x in zip(*table.values()))
        codes = np.append(codes, rare_symbol).astype(np.uint16)
        shares, bases = np.append(shares, 0.0), np.append(bases, 0.0)
        for whole in batches:
            for begin in range(0, whole.num_rows, 2000):
                batch = whole.slice(begin, 2000)
                columns: list[list] = [[], [], [], [], [], []]
                for text in batch.column(3).to_pylist():
                    tokens = [*(text or b"").lower().split(), b""]
                    known = np.array([names.get(t, -1) for t in tokens])
                    rare = [tokens[i] for i in np.flatnonzero(known < 0)]
                    for column, value in zip(columns, (len(tokens), len(tokens) - len(rare), bases[known].sum(),
                                                       shares[known].sum(), rare, codes[known].tobytes())):
                        column.append(value)
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "base", "share", "rare", "symbols"])

    return docs.select(
        F.monotonically_increasing_id(), "doc_id", _is_held_out(F.col("doc_id")), F.col("text").cast("binary"),
    ).mapInArrow(run, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_frequent bigint, "
                      "base double, share double, rare array<binary>, symbols binary")


def first_model(symbol_total: int, states: int, seed: int) -> Model:
    """Random parameters, the same for one seed; uneven ones, since from even ones training hardly moves."""
    random = np.random.default_rng(seed)
    emits = random.gamma(0.5, 1, (symbol_total, states)) + 1e-3
    moves = 0.9 * random.dirichlet(np.full(states, 0.5), states) + 0.1 / states
    return Model(np.full(states, 1 / states), moves, emits / emits.sum(0))


def expected_counts(spans: np.ndarray, lengths: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """Baum-Welch counts of token spans, one per column of ``spans`` [time, span].

    ``first`` marks spans that begin a text. Rows of the result: one per symbol, then one
    per state for the moves out of it, then one for the starts.
    """
    steps, n = spans.shape
    states = len(model.start)
    live = np.arange(steps)[:, None] < lengths
    forward, scale = np.zeros((steps, n, states)), np.ones((steps, n))
    average = np.linalg.matrix_power(model.moves, 64)[0]
    now = np.where(first[:, None], model.start, average)
    for t in range(steps):
        now = (now if t == 0 else now @ model.moves) * model.emits[spans[t]]
        scale[t] = now.sum(1)
        now = now / scale[t][:, None]
        forward[t] = now
    backward = np.ones((n, states))
    out = np.zeros((len(model.emits) + states + 1, states))
    for t in range(steps - 1, -1, -1):
        gamma = forward[t] * backward * live[t][:, None]
        forward[t], before = gamma, forward[t - 1] if t else None
        if t:
            here = (model.emits[spans[t]] * backward / scale[t][:, None])
            here[~live[t]] = 0
            out[len(model.emits):-1] += model.moves * (before.T @ here)
            backward = np.where(live[t][:, None], here @ model.moves.T, 1.0)
    out[-1] = forward[0][first].sum(0)
    flat = spans.ravel()
    for k in range(states):
        out[:len(model.emits), k] = np.bincount(flat, forward[:, :, k].ravel(), len(model.emits))
    return out


def improve(coded: DataFrame, model: Model) -> Model:
    """One Baum-Welch round over every training text."""
    states = len(model.start)
    names = [f"s{k}" for k in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.emits) + states + 1, states))
        for batch in batches:
            spans, first = [], []
            for codes in batch.column(0).to_pylist():
                text = np.frombuffer(codes, dtype=np.uint16)
                spans += [text[i:i + SPAN] for i in range(0, len(text), SPAN)]
                first += [True] + [False] * (-(-len(text) // SPAN) - 1)
            order = sorted(range(len(spans)), key=lambda i: len(spans[i]))
            for begin in range(0, len(order), 1000):
                some = order[begin:begin + 1000]
                lengths = np.array([len(spans[i]) for i in some])
                padded = np.zeros((lengths.max(), len(some)), dtype=np.int64)
                for column, i in enumerate(some):
                    padded[:len(spans[i]), column] = spans[i]
                total += expected_counts(padded, lengths, np.array([first[i] for i in some]), model)
        rows = np.flatnonzero(total.sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, k]) for k in range(states))],
                                         ["place", *names])

    sums = coded.where("not held_out").select("symbols").mapInArrow(
        run, "place bigint, " + ", ".join(f"{n} double" for n in names)).groupBy("place").agg(
        *(F.sum(n).alias(n) for n in names)).collect()
    counts = np.full((len(model.emits) + states + 1, states), 1e-2)
    for row in sums:
        counts[row[0]] += row[1:]
    emits, moves, start = counts[:len(model.emits)], counts[len(model.emits):-1], counts[-1]
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def log_likelihoods(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """Log10 likelihood of each symbol sequence, by the scaled forward recursion over its whole length."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    out = np.zeros(len(texts))
    ends = np.cumsum(lengths) - lengths
    flat = np.concatenate([texts[i] for i in order]) if order else np.zeros(0, np.uint16)
    now = np.tile(model.start, (len(order), 1))
    active = len(order)
    for t in range(int(lengths[0]) if order else 0):
        while lengths[active - 1] <= t:
            active -= 1
        now = now[:active]
        now = (now @ model.moves if t else now) * model.emits[flat[ends[:active] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        out[:active] += np.log10(scale)
    result = np.zeros(len(texts))
    result[order] = out
    return result


def score_texts(docs: DataFrame, states: int = 8, rounds: int = 6, frequent: int = 50_000, symbols: int = 4_000,
                seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on nine tenths of the texts and score all of them.

    A text is held out if the CRC-32 of its id (null as empty) is divisible by ten. Columns: ``doc_id``,
    ``held_out``, ``n_tokens`` (the end counts as one), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 of smoothed word frequencies) and ``score`` (log10 probability
    under the model). One row per input row; a null text is an empty one.

    The ``frequent`` most frequent words travel with the tasks. All other words are looked up
    by a join, so the vocabulary has no bound and no word is left out.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts = store(count_words(texts.where(~_is_held_out(F.col("doc_id")))))
    words = frequent_words(counts, frequent)
    coded = store(encode_texts(texts, words, symbols))
    model = first_model(symbol_classes(words, symbols)[1] + 1, states, seed)
    for _ in range(rounds):
        model = improve(coded, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log_likelihoods([np.frombuffer(c, np.uint16) for c in batch.column(6).to_pylist()], model)
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(found)],
                                             ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "base", "found"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = coded.select(
        "row", "doc_id", "held_out", "n_tokens", "n_frequent", F.struct("base", "share").alias("base"), "symbols",
    ).mapInArrow(run, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_frequent bigint, "
                      "base struct<base: double, share: double>, found double")
    rare = coded.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
    seen = counts.select(F.col("word").cast("binary").alias("token"), "n")
    n = F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING)
    total = F.lit(words.total + SMOOTHING * (words.distinct + 1))
    in_class = F.lit(words.rare_total + SMOOTHING * (words.rare_distinct + 1))
    looked_up = rare.join(seen, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(n / total)).alias("rare_base"),
        F.sum(F.col("times") * F.log10(n / in_class)).alias("rare_share"))
    zero = F.lit(0.0)
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        # the end is frequent whenever there is any training text
        (F.col("n_frequent") - F.lit(0 if words.total else 1) + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("bigint").alias("train_tokens"),
        (F.col("base.base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("found") + F.col("base.share") + F.coalesce("rare_share", zero)).alias("score"))
