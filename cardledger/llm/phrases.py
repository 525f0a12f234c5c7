"""Find phrases: words that stand together more often than chance would have it.

Nearly all sequences of two or three words are rare, so not all can be counted
by name. The first pass sums them up by hash. Hashes fall into partitions, and
each has a Misra-Gries summary with room for more counters than its sequences
divided by the least count of interest. Such a summary may lose rare hashes, never a
frequent one, and summaries of parts of the corpus merge into that of the
whole. The second pass counts the survivors exactly, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.batches import binary_rows, slices
from cardledger.llm.shared import Workspace
from cardledger.llm.words import Words, bytes_in, chained

LEAST = 10
MOST_WORDS = 3
#: A phrase goes if a longer one holds at least this percentage of its occurrences.
INSIDE_PERCENT = 50
TOP = 2000

DIVIDERS = bytes_in(".,;:!?\n\x0b\x0c\r")
INSIDE = ~(DIVIDERS | bytes_in(" \t"))

#: Bytes of text summed up at a time. Counting by name takes more memory for each word, and so takes fewer at once.
RUN_BYTES = 8_000_000
NAMED_BYTES = 3_000_000
#: Partial summaries that a task merges at a time; each has up to about 500 kB.
SUMMARY_ROWS = 64
#: Sequences that share a summary; its counters then take about 100 MB.
PARTITION_MASS = 64_000_000
LEAST_PARTITIONS = 64
#: The table of survivors has up to this many bytes. If it gets full, more rare sequences are counted in the second pass.
TABLE_BYTES = 1 << 26
#: Groups into which a language's phrases fall while they are ranked.
RANK_GROUPS = 64


class Sequences:
    """All sequences of 1 to ``most`` words within pieces of texts. A piece ends at a sign that divides sentences."""

    def __init__(self, batch: pa.RecordBatch, most: int):
        self.words = Words(batch["text"], INSIDE)
        self.text = np.repeat(np.arange(batch.num_rows), np.diff(self.words.bounds))
        piece = np.searchsorted(np.flatnonzero(DIVIDERS[self.words.data]), self.words.begin)
        #: Whether a word and the next one are neighbours.
        self.near = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.most = most
        self.salt = batch["salt"].to_numpy().view(np.uint64)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the places of the first words and the sequences' fingerprints."""
        prints = self.words.prints()
        value, at = chained(self.salt[self.text], prints), np.arange(len(prints))
        for length in range(1, self.most + 1):
            yield length, at, value
            more = at + length < len(prints)
            more[more] = self.near[at[more] + length - 1]
            at, value = at[more], value[more]
            value = chained(value, prints[at + length])


def _place(prints: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence's partition and its key there, which comes from the fingerprint's other half."""
    return ((prints >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32), prints & np.uint64(0xFFFFFFFF)


def combined(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _summaries(most: int, partitions: int):
    """Per slice of the corpus and partition the number of sequences, and in another row their keys and counts."""

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=RUN_BYTES):
            places = [_place(prints, partitions) for _, _, prints in Sequences(batch, most)]
            values = np.concatenate([partition << np.uint64(32) | key for partition, key in places])
            values.sort()
            first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(values)))
            values = values[first]
            partition = (values >> np.uint64(32)).astype(np.int64)
            edges = np.searchsorted(partition, np.arange(partitions + 1))
            used = np.flatnonzero(np.diff(edges))
            ends = np.append(edges[used], edges[-1:])
            mass = np.add.reduceat(counts, edges[used]) if len(used) else np.zeros(0, np.int64)
            part = pa.array(used.astype(np.int32))
            none = pa.nulls(len(used), pa.binary())
            yield pa.record_batch({"part": part, "mass": pa.array(mass), "keys": none, "counts": none})
            yield pa.record_batch({"part": part, "mass": pa.array(mass), "keys": binary_rows(values.astype(np.uint32), ends),
                                   "counts": binary_rows(counts.astype(np.uint32), ends)})

    return summaries


class Summary:
    """A Misra-Gries summary: counts of keys, none of them too low by ``least`` or more."""

    def __init__(self, mass: int, least: int):
        self.room, self.least = mass // least + 1, least
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.lost, self.waiting, self.size = 0, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.room:
            self.merge()

    def merge(self) -> None:
        """Add what is waiting; if counters run short, lower all by as much as empties enough of them."""
        keys, counts = zip((self.keys, self.counts), *self.waiting)
        self.keys, self.counts = combined(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
        self.waiting, self.size = [], 0
        if len(self.keys) > self.room:
            less = int(np.partition(self.counts, -self.room - 1)[-self.room - 1])
            kept = self.counts > less
            self.keys, self.counts = self.keys[kept], self.counts[kept] - less
            self.lost += less

    def frequent(self) -> np.ndarray:
        """All keys that may have ``least`` occurrences."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.least]


def _survivors(least: int):
    """Merges the summaries of each partition, whose rows come together, those without keys first."""

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def done() -> pa.RecordBatch:
            keys = summary.frequent() if summary else np.zeros(0, np.uint32)
            return pa.record_batch({"part": pa.array([part], pa.int32()), "n": pa.array([len(keys)], pa.int64()),
                                    "keys": pa.array([keys.tobytes()], pa.binary())})

        for batch in batches:
            for row in range(batch.num_rows):
                if batch["part"][row].as_py() != part:
                    if part is not None:
                        yield done()
                    part, mass, summary = batch["part"][row].as_py(), 0, None
                if not batch["keys"][row].is_valid:
                    mass += batch["mass"][row].as_py()
                    continue
                summary = summary or Summary(mass, least)
                summary.add(*(np.frombuffer(batch[c][row].as_buffer(), np.uint32).copy() for c in ("keys", "counts")))
        if part is not None:
            yield done()

    return survivors


def _bits(size: int):
    """Per partition its part of the table: ``size`` bytes with a bit for each surviving key."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = []
            for keys in batch["keys"]:
                table = np.zeros(8 * size, dtype=np.uint8)
                table[_slot(np.frombuffer(keys.as_buffer(), np.uint32).astype(np.uint64), size)] = 1
                tables.append(np.packbits(table, bitorder="little").tobytes())
            yield pa.record_batch({"part": batch["part"], "bits": pa.array(tables, pa.binary())})

    return bits


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys * np.uint64(8 * size)) >> np.uint64(32)).astype(np.int64)


def _counts(most: int, partitions: int, size: int, table):
    """Counts the surviving sequences of each slice by their words, and all words of each language."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=NAMED_BYTES):
            found = Sequences(batch, most)
            words, langs = found.words.strings(), []
            phrases = []
            for length, at, prints in found:
                part, key = _place(prints, partitions)
                slot = part.astype(np.int64) * 8 * size + _slot(key, size)
                at = at[table.value[slot >> 3] >> (slot & 7) & 1 == 1]
                phrases.append(pc.binary_join_element_wise(*(words.take(pa.array(at + i)) for i in range(length)), pa.scalar(" ", pa.large_string())))
                langs.append(batch["lang"].take(pa.array(found.text[at])))
            # A null phrase stands for any word.
            phrases.append(pa.nulls(len(words), pa.large_string()))
            langs.append(batch["lang"].take(pa.array(found.text)))
            rows = pa.table({"lang": pa.concat_arrays(langs), "phrase": pa.concat_arrays(phrases)})
            for part in rows.group_by(["lang", "phrase"]).aggregate([([], "count_all")]).to_batches():
                yield pa.record_batch({"lang": part["lang"], "phrase": part["phrase"].cast(pa.string()), "n": part["count_all"]})

    return counts


def frequent_sequences(docs: DataFrame, least: int = LEAST, most: int = MOST_WORDS, text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, f``: all sequences of up to ``most`` words with at least ``least`` occurrences in their language.

    Words are divided by spaces and tabs, and A-Z count as a-z. No sequence
    crosses a line end or one of ``.,;:!?``. The row with a null phrase has the
    number of all words. A null language is ``und``; a null text is empty.
    """
    work = Workspace(docs.sparkSession, "phrases")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col(text_col).cast("string").alias("text"))
    # A sequence of each length begins with every word, and a word with its blank takes two bytes at least.
    sequences = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * most // 2
    partitions = max(LEAST_PARTITIONS, sequences // PARTITION_MASS)
    parts = rows.mapInArrow(_summaries(most, partitions), "part int, mass long, keys binary, counts binary")
    parts = parts.repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull())
    survivors = work.store(parts.mapInArrow(_survivors(least), "part int, n long, keys binary"), "survivors", SUMMARY_ROWS)

    # Sixteen bits for each survivor on average, within the table's limit.
    wanted = 2 * (survivors.agg(F.sum("n")).first()[0] or 0) // partitions
    size = max(64, min(1 << wanted.bit_length(), TABLE_BYTES // partitions))
    table = np.zeros((partitions, size), dtype=np.uint8)
    for row in survivors.mapInArrow(_bits(size), "part int, bits binary").toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table.ravel())
    counts = rows.mapInArrow(_counts(most, partitions, size, shared), "lang string, phrase string, n long")
    counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    return work.store(counts.filter((F.col("f") >= least) | F.col("phrase").isNull()), "frequent")


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def phrases(docs: DataFrame, top: int = TOP, least: int = LEAST, most: int = MOST_WORDS, inside_percent: int = INSIDE_PERCENT,
            text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``most`` words and stands ``a`` times. It can be cut in
    two, of which the first part stands ``l`` times and the rest ``r`` times; its score is
    ``1000000 * a * a / (l * r)``, rounded down, for the cut that gives the
    lowest, the first if several do. Phrases that mostly stand inside a longer one are left
    out. Equal scores go by ``a``, then by the phrase. ``n`` is the number of the language's words. See
    :func:`frequent_sequences` for what counts as a word. A table without frequent sequences gives no rows.
    """
    work = Workspace(docs.sparkSession, "phrases")
    found = frequent_sequences(docs, least, most, text_col, lang_col)
    totals = found.filter("phrase is null").select("lang", F.col("f").alias("n"))
    named = found.filter("phrase is not null")
    words = F.split("phrase", " ")
    long = named.select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.size(words).alias("size")).filter("size > 1")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = long.select("lang", "phrase", "a", "words", "size", cut).select(
        "lang", "phrase", "a", "cut", _part(F.col("words"), 1, F.col("cut")).alias("first"),
        _part(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    cuts = cuts.join(named.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(named.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    # Products of counts may have more than 64 bits; decimals hold 38 digits exactly.
    score = F.expr("(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    # All shorter phrases inside each phrase, with its count.
    starts = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start")
    inner = long.filter("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).select("*", starts)
    around = inner.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    # Ranked in groups first, so that no task sees more than the best of each group of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    grouped = kept.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)))
    best = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return work.store(ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "phrases")
