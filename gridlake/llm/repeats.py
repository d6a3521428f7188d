"""Exact removal of long passages that occurred earlier in a corpus.

A text is a sequence of units, bytes or words. A window of ``window`` units is a repeat if
the same units start earlier. To find all repeats without moving every window, each text
is sampled at anchors: phrases of ``phrase`` units whose hash is least among all phrases of
some window. Equal windows share an anchor at the same place, so only occurrences of one phrase
have to be compared, each with its context, the units of all windows around it. Occurrences with equal contexts
are settled by a hash; what is left are the edges of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import store

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
CROWD = 100_000  # contexts of one phrase that a task compares in memory; phrases with more are spread


class Rule(NamedTuple):
    """What repeats: units, lengths, and whether a text can repeat itself.

    Units are bytes as they are, or a 64-bit number each. Text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]  # of texts in a row, and their ``bounds``
    window: int
    phrase: int
    within_text: bool


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))  # a 64-bit number per byte


@lru_cache(maxsize=2)
def _first_powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1] + [base] * ((1 << 18) - 1), dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` from 0 on; those that most texts need are kept."""
    if n <= 1 << 18:
        return _first_powers(base)[:n]
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Sums:
    """Polynomial hashes of any stretch of one sequence, from prefix sums."""

    def __init__(self, units: np.ndarray):
        units = BYTES[units] if units.dtype == np.uint8 else units
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(units * _powers(FACTOR, len(units)))])
        self.back = _powers(INVERSE, len(units) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        x, done = pick(x[:-done], x[done:]), done * 2
    return pick(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def anchors(hashes: np.ndarray, width: int, inside: np.ndarray) -> np.ndarray:
    """Places whose hash is least in some run of ``width`` neighbours; ``inside`` tells which runs count, by their start."""
    least = np.where(inside, _sliding(hashes, width, np.minimum), 0)
    edge = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero((_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes) & (hashes > 0))


def context_ends(places: np.ndarray, begins: np.ndarray | int, ends: np.ndarray | int,
                 rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """The stretch of all windows that hold the phrase at each place, in texts from ``begins`` to ``ends``."""
    return np.maximum(places + rule.phrase - rule.window, begins), np.minimum(places + rule.window, ends)


def occurrence_columns(units: np.ndarray, bounds: np.ndarray, rule: Rule,
                       locate: Callable[..., np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """Number of the text, phrase hash, context hash and place of all anchors, or of the places that ``locate`` finds."""
    if len(units) < rule.window:
        return (np.zeros(0, dtype=np.int64),) * 4
    sums = Sums(units)
    if locate:
        places = locate(units, bounds)
    else:
        at = np.arange(len(units) - rule.phrase + 1)
        ends = np.repeat(bounds[1:], np.diff(bounds))[:len(units) - rule.window + 1]
        places = anchors(sums.of(at, at + rule.phrase), rule.window - rule.phrase + 1, at[:len(ends)] + rule.window <= ends)
    text = np.searchsorted(bounds, places, side="right") - 1
    long = bounds[text + 1] - bounds[text] >= rule.window
    places, text = places[long], text[long]
    starts, ends = context_ends(places, bounds[text], bounds[text + 1], rule)
    shape = (places - starts).astype(np.uint64) * np.uint64(1 << 32) + (ends - places).astype(np.uint64)
    seeds = sums.of(places, places + rule.phrase)
    return text, seeds.view(np.int64), mix(sums.of(starts, ends) + mix(shape)).view(np.int64), places - bounds[text]


def slices(batches: Iterator[pa.RecordBatch], size: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Batches of ``keyed`` texts in parts of about ``size`` bytes, which processor caches hold; a longer text stays whole."""
    for batch in batches:
        sums = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(sums)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


OCCURRENCE = "seed bigint, context bigint, text_hash bigint, place int"


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and the text as bytes: what tells the rows apart, and their content."""
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))


def first_of_copies(texts: DataFrame) -> DataFrame:
    """One row per different text of ``keyed`` texts, with the smallest id that has it.

    Copies are dropped before the shuffle where they share a task, so a text that a third of
    all rows repeat costs little more than any other.
    """
    return texts.groupBy(F.sha2("text", 256)).agg(
        F.min(F.struct("doc_id")).alias("first"), F.first("text_hash").alias("text_hash"), F.first("text").alias("text"),
    ).select("first.doc_id", "text_hash", "text")


def find_occurrences(texts: DataFrame, rule: Rule, locate: Callable[..., np.ndarray] | None = None) -> DataFrame:
    """All anchors of ``keyed`` texts, or the places that ``locate(units, bounds)`` finds."""
    id_field = texts.schema["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, seed, context, place = occurrence_columns(*rule.units(batch.column(2).to_pylist()), rule, locate)
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(seed), pa.array(context), batch.column(1).take(row),
                 pa.array(place.astype(np.int32))], ["doc_id", "seed", "context", "text_hash", "place"])

    return texts.mapInArrow(run, f"doc_id {id_field.dataType.simpleString()}, {OCCURRENCE}")


def reaches(units: np.ndarray, lefts: np.ndarray, rights: np.ndarray, groups: np.ndarray, documents: np.ndarray,
            rule: Rule, equal: Callable[..., np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated windows around each phrase reach to its left and right.

    Rows are contexts, ordered by phrase (``groups``) and then by first occurrence; ``units`` has
    one row each, with the phrase at column ``window - phrase``. ``equal(shift)`` numbers the windows that begin ``shift`` units before
    the phrase by content. All repeated windows hold the phrase, so together they are
    one stretch, and its ends are all that is kept; -1 where nothing repeats.
    """
    left, right = np.full(len(units), -1), np.full(len(units), -1)
    for shift in range(rule.window - rule.phrase + 1):
        rows = np.flatnonzero((lefts >= shift) & (rights >= rule.window - shift))
        if not len(rows):
            continue
        numbers = equal(shift, rows)
        order = np.lexsort((numbers, groups[rows]))  # stable: the earliest of equals comes first
        number, group = numbers[order], groups[rows][order]
        new = np.concatenate([[True], (number[1:] != number[:-1]) | (group[1:] != group[:-1])])
        first = rows[order][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        mine = rows[order]
        repeated = (first != mine) & (rule.within_text | (documents[first] != documents[mine]))
        found = mine[repeated]
        left[found] = shift
        right[found] = np.where(right[found] < 0, rule.window - shift, right[found])
    return left, right


def window_hashes(units: np.ndarray, rule: Rule) -> Callable[..., np.ndarray]:
    """Numbers for ``reaches``: windows by the hash of their units."""
    powers = _powers(FACTOR, rule.window)

    def equal(shift: int, rows: np.ndarray) -> np.ndarray:
        begin = rule.window - rule.phrase - shift
        return mix((units[rows, begin:begin + rule.window].astype(np.uint64) * powers).sum(1, dtype=np.uint64))

    return equal


def with_places(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """The texts that ``edges`` lie in, with their phrases and places."""
    wanted = edges.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("seed", "place")).alias("places"))
    return texts.alias("t").join(
        wanted.alias("w"), F.expr("t.doc_id <=> w.doc_id and t.text_hash = w.text_hash")).select("t.*", "w.places")


def settle_edges(edges: DataFrame, texts: DataFrame, rule: Rule, numbering: Callable = window_hashes) -> DataFrame:
    """Repeated stretches around the first occurrence of each context: ``doc_id``, ``text_hash``, ``begin``, ``finish``."""
    crowded = edges.groupBy("seed").count().where(F.col("count") > CROWD).collect()
    if not crowded:
        return settle_in_memory(edges, texts, rule, numbering)
    many = F.col("seed").isin([row["seed"] for row in crowded])
    shares = max(row["count"] for row in crowded) // CROWD + 1
    return settle_in_memory(edges.where(~many), texts, rule, numbering).unionAll(
        settle_crowds(edges.where(many), texts, rule, shares))


def settle_crowds(edges: DataFrame, texts: DataFrame, rule: Rule, shares: int) -> DataFrame:
    """As ``settle_in_memory``, for phrases with more contexts than a task can hold.

    Every window is a row, and the first of equal ones is found by an aggregate that combines within
    each task. It is joined back in ``shares`` parts, as most texts may have the same window.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 200):
                batch = whole.slice(begin, 200)
                parts = []
                for row, (text, places) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                    units = rule.units([text])[0]
                    seeds, at = (np.array([p[c] for p in places], dtype=np.int64) for c in ("seed", "place"))
                    starts = at[:, None] - np.arange(rule.window - rule.phrase + 1)
                    which, shift = np.nonzero((starts >= 0) & (starts + rule.window <= len(units)))
                    starts = starts[which, shift]
                    content = Sums(units).of(starts, starts + rule.window).view(np.int64)
                    parts.append(np.stack([np.full(len(which), row), seeds[which], at[which], shift, content]))
                row, seed, place, shift, content = np.concatenate(parts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(seed),
                     pa.array(place.astype(np.int32)), pa.array(shift.astype(np.int32)), pa.array(content)],
                    ["doc_id", "text_hash", "seed", "place", "shift", "content"])

    windows = store(with_places(texts, edges).mapInArrow(
        slide, f"doc_id {id_type}, text_hash bigint, seed bigint, place int, shift int, content bigint"))
    spot, window = F.struct("doc_id", "text_hash", "place"), ["seed", "shift", "content"]
    firsts = windows.groupBy(*window).agg(F.min(spot).alias("first"), F.count("*").alias("n")).where("n > 1").select(
        *window, "first", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    dealt = windows.withColumn("share", F.pmod(F.xxhash64("doc_id", "text_hash", "place"), F.lit(shares)))
    later = ~spot.eqNullSafe(F.col("first")) if rule.within_text else ~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return dealt.join(firsts, [*window, "share"]).where(later).groupBy("doc_id", "text_hash", "place").agg(
        F.max("shift").alias("left"), F.min("shift").alias("right")).select(
        "doc_id", "text_hash", (F.col("place") - F.col("left")).alias("begin"),
        (F.col("place") - F.col("right") + rule.window).alias("finish"))


def settle_in_memory(edges: DataFrame, texts: DataFrame, rule: Rule, numbering: Callable) -> DataFrame:
    """Repeated stretches around ``edges``, with all contexts of a phrase in one task."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    width = 2 * rule.window - rule.phrase

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 200):
                batch = whole.slice(begin, 200)
                parts, rows, seeds, all_places = [], [], [], []
                for row, (text, places) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                    units = rule.units([text])[0]
                    at = np.array([p["place"] for p in places])
                    start, end = context_ends(at, 0, len(units), rule)
                    padded = np.concatenate([np.zeros(rule.window, units.dtype), units, np.zeros(rule.window, units.dtype)])
                    index = at[:, None] + np.arange(width) + rule.phrase
                    parts.append(padded[index].view(np.uint8).reshape(len(at), -1))
                    rows += [row] * len(at)
                    seeds += [p["seed"] for p in places]
                    all_places.append(np.stack([at, at - start, end - at]))
                flat = np.concatenate(parts)
                at, left, right = np.concatenate(all_places, axis=1).astype(np.int32)
                offsets = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1])
                units = pa.Array.from_buffers(pa.binary(), len(flat), [None, offsets.buffers()[1], pa.py_buffer(flat.tobytes())])
                row = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(seeds, pa.int64()),
                     pa.array(at), pa.array(left), pa.array(right), units],
                    ["doc_id", "text_hash", "seed", "place", "lefts", "rights", "units"])

    contexts = with_places(texts, edges).mapInArrow(
        cut_out, f"doc_id {id_type}, text_hash bigint, seed bigint, place int, lefts int, rights int, units binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = rule.units([b""])[0].dtype
        held: list[pa.RecordBatch] = []

        def settle(table: pa.Table) -> pa.RecordBatch:
            places = np.stack([table[c].to_numpy() for c in ("seed", "document", "text_hash", "place")])
            repeated_row = (places[:, 1:] == places[:, :-1]).all(0)
            table = table.filter(pa.array(np.concatenate([[True], ~repeated_row]))).combine_chunks()
            seeds, documents, places, lefts, rights = (
                table[c].to_numpy() for c in ("seed", "document", "place", "lefts", "rights"))
            units = np.frombuffer(b"".join(table["units"].to_pylist()), dtype=kind).reshape(table.num_rows, width)
            left, right = reaches(units, lefts, rights, seeds, documents, rule, numbering(units, rule))
            some = np.flatnonzero(left >= 0)
            row = pa.array(some)
            return pa.RecordBatch.from_arrays(
                [*(table[c].take(row).combine_chunks() for c in ("doc_id", "text_hash")),
                 pa.array((places - left)[some].astype(np.int32)), pa.array((places + right)[some].astype(np.int32))],
                ["doc_id", "text_hash", "begin", "finish"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 20_000:
                continue
            table = pa.Table.from_batches(held)
            seeds = table["seed"].to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))  # the last phrase may go on in the next batch
            if cut:
                yield settle(table.slice(0, cut).combine_chunks())
                held = table.slice(cut).to_batches()
        if held:
            yield settle(pa.Table.from_batches(held).combine_chunks())

    return contexts.withColumn("document", F.xxhash64("doc_id")).repartition("seed").sortWithinPartitions(
        "seed", "doc_id", "text_hash", "place").mapInArrow(
        compare, f"doc_id {id_type}, text_hash bigint, begin int, finish int")


def common_phrases(texts: DataFrame, rule: Rule, most: int) -> list[int]:
    """Hashes of the ``most`` phrases that are most frequent in a fiftieth of the texts.

    Any other phrase holds less than a share of about ``1 / most`` of all occurrences. The list only decides how
    rows are spread over tasks, never what is found.
    """
    counted = find_occurrences(texts.sample(0.02, seed=1), rule).groupBy("seed").count().where("count >= 8")
    return [row["seed"] for row in counted.orderBy(F.desc("count"), "seed").limit(most).collect()]


def repeated_stretches(found: DataFrame, texts: DataFrame, rule: Rule, numbering: Callable = window_hashes) -> DataFrame:
    """Every repeated stretch of the texts, from their ``find_occurrences``.

    Stretches may overlap, and ``finish`` may lie behind the end of a text. Occurrences of a common phrase are
    dealt into shares: whatever repeats a context of its own share is settled there, and only the
    first of each share meet in a second step.
    """
    shares = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = common_phrases(texts, rule, shares)
    spot = F.struct("doc_id", "text_hash", "place")
    share = F.when(F.col("seed").isin(common), F.pmod(F.xxhash64("doc_id", "text_hash", "place"), F.lit(shares)).cast("int"))
    same, phrase = Window.partitionBy("seed", "share", "context"), Window.partitionBy("seed", "share")
    later = ~spot.eqNullSafe(F.col("first")) if rule.within_text else ~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    kept = ["doc_id", "text_hash", "seed", "place"]
    judged = store(found.withColumn("share", share).repartition("seed", "share").select(
        "*", F.min(spot).over(same).alias("first"), F.min("context").over(phrase).alias("low"),
        F.max("context").over(phrase).alias("high"), F.count("*").over(phrase).alias("n"),
    ).where("n > 1 or share is not null").select(
        *kept, F.when(F.col("share").isNotNull(), F.col("context")).alias("context"),
        (F.col("share").isNotNull() | (F.col("low") != F.col("high"))).alias("differs"), later.alias("settled")))
    if common:
        spread = F.col("context").isNotNull() & ~F.col("settled")
        firsts = judged.where(spread).withColumn("first", F.min(spot).over(Window.partitionBy("seed", "context")))
        judged = judged.where(~spread).unionAll(store(firsts.select(*kept, "context", "differs", later.alias("settled"))))
    whole = judged.where("settled").select(
        "doc_id", "text_hash", F.greatest(F.col("place") + rule.phrase - rule.window, F.lit(0)).alias("begin"),
        (F.col("place") + rule.window).alias("finish"))
    return whole.unionAll(settle_edges(judged.where("differs and not settled").select(*kept), texts, rule, numbering))


def merged(stretches: list[dict], n: int) -> list[tuple[int, int]]:
    """Overlapping and touching stretches of a text of ``n`` units joined; empty ones are left out."""
    out: list[tuple[int, int]] = []
    for begin, finish in sorted((s["begin"], min(s["finish"], n)) for s in stretches or () if s["begin"] < s["finish"]):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(finish, out[-1][1])
        else:
            out.append((begin, finish))
    return out


def remove_stretches(texts: DataFrame, stretches: DataFrame, split: Callable[[bytes], bytes | list[bytes]],
                     joint: bytes, copies_from: int | None = None) -> DataFrame:
    """One row per text: ``doc_id``, ``n_units``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (bytes).

    With ``copies_from``, texts without any stretch, not even an empty one, are copies of earlier
    texts: those of at least so many units are removed whole.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    cuts = store(stretches).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("begin", "finish")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                units, parts, at = split(text), [], 0
                copy = found is None and copies_from is not None and len(units) >= copies_from
                spans = [(0, len(units))] if copy else merged(found, len(units))
                for begin, finish in [*spans, (len(units), len(units))]:
                    if begin > at:
                        part = units[at:begin]
                        parts.append(part if isinstance(part, bytes) else joint.join(part))
                    at = finish
                kept = joint.join(parts)
                rows.append((len(units), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds))],
                ["doc_id", "n_units", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = texts.alias("t").join(cuts.alias("c"), F.expr("t.doc_id <=> c.doc_id and t.text_hash = c.text_hash"), "left")
    return joined.select("t.doc_id", "t.text", "c.cuts").mapInArrow(
        run, f"doc_id {id_type}, n_units bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
