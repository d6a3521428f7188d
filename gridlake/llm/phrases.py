"""Removal of repeated word passages, located by Aho-Corasick automata.

Phrases that recur in several documents are confirmed by counting, compiled into automata of
bounded size, and every document is streamed through each of them to
locate every occurrence. The passages around them are then compared word by word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm import repeats
from gridlake.llm.storage import store
from gridlake.session import shared_root


SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of texts in a row, and where each text begins and the last ends."""
    units = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[units], prepend=True, append=True))  # words begin and end by turns
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return repeats.Sums(units).of(edges[::2], edges[1::2]), np.searchsorted(edges[::2], begins)


def short(units: np.ndarray) -> np.ndarray:
    """16 bits per word, as the automata take them; phrases that clash are told apart later."""
    return (units >> np.uint64(48)).astype("<u2")


def openings(words: np.ndarray, length: int) -> np.ndarray:
    """A 22-bit number for the first words at each place where a phrase of ``length`` words fits."""
    n = len(words) - length + 1
    first = np.zeros(n, dtype=np.uint64)
    for i in range(min(length, 4)):
        first |= words[i:i + n].astype(np.uint64) << np.uint64(16 * i)
    return (first * np.uint64(repeats.FACTOR)) >> np.uint64(42)


@lru_cache(maxsize=1)
def load_automaton(folder: str, shard: int, length: int) -> tuple[ahocorasick.Automaton, np.ndarray]:
    """An automaton of one shard of the stored phrases, and which openings they have.

    Two characters stand for a word: the automaton searches a node's branches one by
    one, so a small alphabet keeps it fast. Tasks of one worker share the result.
    """
    system, path = fs.FileSystem.from_uri(folder)
    stored = ds.dataset(path, filesystem=system, format="parquet", partitioning="hive")
    phrases = stored.to_table(columns=["phrase"], filter=ds.field("shard") == shard)["phrase"].to_pylist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase in phrases:
        automaton.add_word(phrase.decode("latin-1"), 1)
    automaton.make_automaton()
    begins = np.zeros(1 << 22, dtype=bool)
    if phrases:
        begins[openings(np.frombuffer(b"".join(phrases), dtype="<u2"), length)[::length]] = True
    return automaton, begins


def places(units: np.ndarray, bounds: np.ndarray, automaton: ahocorasick.Automaton, begins: np.ndarray,
           length: int) -> np.ndarray:
    """Where any phrase of an automaton begins in texts that follow each other.

    Words that no phrase can cover, by its opening, are passed over; one character that is in
    no phrase stands for each such gap.
    """
    words = short(units)
    possible = begins[openings(words, length)].astype(np.int8)
    change = np.zeros(len(words) + 1, dtype=np.int8)
    change[:len(possible)] += possible
    change[length:] -= possible
    covered = np.cumsum(change) > 0
    kept = np.flatnonzero(covered | np.append(False, covered[:-1]))
    letters = np.append(words, words[:1])[kept].view(np.uint8).astype("<u2").reshape(-1, 2)
    letters[~covered[kept]] = 256
    ends = np.array([end for end, _ in automaton.iter(letters.tobytes().decode("utf-16-le"))], dtype=np.int64)
    found = kept[(ends[ends % 2 == 1] + 1) // 2 - length]
    return found[found + length <= bounds[np.searchsorted(bounds, found, side="right")]]  # not across two texts


def recurring_phrases(texts: DataFrame, rule: repeats.Rule) -> DataFrame:
    """Sampled phrases that occur in more than one document: ``seed`` and ``phrase`` (its ``short`` words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.slices(batches):
            units, bounds = rule.units(batch.column(2).to_pylist())
            text, seed, _, place = repeats.occurrence_columns(units, bounds, rule)
            words = short(units)[(place + bounds[text])[:, None] + np.arange(rule.phrase)]
            offsets = np.arange(len(words) + 1, dtype=np.int32) * (2 * rule.phrase)
            phrases = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(words.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(seed), phrases], ["doc_id", "seed", "phrase"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    sampled = texts.mapInArrow(run, f"doc_id {id_type}, seed bigint, phrase binary")
    key = F.xxhash64("doc_id")  # a missing id is a document of its own
    return sampled.groupBy("seed", "phrase").agg(F.min(key).alias("low"), F.max(key).alias("high")).where(
        "low <> high").select("seed", "phrase")


def remove_repeated_passages(docs: DataFrame, window: int = 50, phrase: int = 8, shard: int = 250_000,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a run of ``window`` words that a document with a smaller id also has.

    Columns: ``doc_id``, ``n_units`` (words), ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the
    remaining words joined by single spaces). One row per input row. Rows with one id are one document
    and never count against each other; rows without an id come before all others. A null text has no words.

    An automaton holds about ``shard`` phrases (200 MB); tasks load theirs from the shared folder, which pyarrow must be able to read. There are as many passes over the documents
    as automata, so time grows with the number of different recurring phrases. Only different texts are
    searched: a copy of a whole earlier text repeats all of its windows.
    """
    rule = repeats.Rule(word_numbers, window, phrase, within_text=False)
    texts = repeats.keyed(docs, id_col, text_col)
    firsts = store(repeats.first_of_copies(texts))
    phrases = store(recurring_phrases(firsts, rule))
    shards = -(-phrases.count() // shard)
    folder = f"{shared_root(docs.sparkSession)}/gridlake/phrases-{uuid.uuid4().hex}"
    if shards:
        phrases.select("phrase", F.pmod("seed", F.lit(shards)).cast("int").alias("shard")).repartition("shard").write.partitionBy(
            "shard").parquet(folder)
    found = None
    for number in range(shards):
        def locate(units: np.ndarray, bounds: np.ndarray, number: int = number) -> np.ndarray:
            return places(units, bounds, *load_automaton(folder, number, phrase), phrase)

        part = repeats.find_occurrences(firsts, rule, locate)
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = repeats.find_occurrences(firsts.limit(0), rule)
    stretches = repeats.repeated_stretches(found, firsts, rule).unionAll(
        firsts.select("doc_id", "text_hash", F.lit(0).alias("begin"), F.lit(0).alias("finish")))
    return repeats.remove_stretches(texts, stretches, bytes.split, b" ", copies_from=window)
