"""Ranked search for texts by the words they share with a query.

The index is made of shards, each with the postings of a bounded stretch of the
corpus. A word's postings lie in compressed blocks, and beside each block
stand its highest count and its shortest text, which bound what any of its
documents can gain from the word.

A query takes its words in the order of the most they can add. Lists are read
whole as long as a document that has only words still to come could reach
the results. All later lists are only asked about documents already met: the
block bounds reject most of these before their blocks are decompressed. Each task
carries its best documents from shard to shard, and the tasks' best are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.batches import binary_rows, slices
from cardledger.llm.shared import Workspace, numbered
from cardledger.llm.words import ALPHANUMERIC, Words, words_of

TOP = 10
#: Postings in a block.
BLOCK = 128
#: Bytes of text in a shard; a longer text is a shard by itself.
SHARD_BYTES = 8_000_000
#: Words of the queries that a shard is asked for at once.
QUERY_WORDS = 100_000


def varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits, the last of each without its high bit, and where each number ends."""
    length = np.ones(len(values), dtype=np.int64)
    for bits in range(7, 64, 7):
        length += values >= 1 << bits
        if not len(values) or values.max() < 1 << bits:
            break
    ends = np.cumsum(length)
    data = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint8)
    for i in range(int(length.max(initial=0))):
        some = length > i
        more = (length[some] > i + 1).astype(np.uint8) << 7
        data[ends[some] - length[some] + i] = (values[some] >> 7 * i & 127).astype(np.uint8) | more
    return data, ends


def numbers(data: np.ndarray) -> np.ndarray:
    """The numbers in :func:`varints`."""
    first = np.concatenate([[0], np.flatnonzero(data < 128)[:-1] + 1]) if len(data) else np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, first) if len(data) else first


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard a row for its documents, without a word, and one for each word with its postings."""
    shard = 0
    for batch in slices(batches, size=SHARD_BYTES):
        words = Words(batch["text"], ALPHANUMERIC)
        sizes = np.diff(words.bounds)
        coded = words.strings().dictionary_encode()
        text = np.repeat(np.arange(len(sizes)), sizes)
        pairs = coded.indices.to_numpy().astype(np.int64) << 32 | text
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        count, pairs = np.diff(np.append(first, len(pairs))), pairs[first]
        word, doc = pairs >> 32, pairs & 0xFFFFFFFF
        lists = np.flatnonzero(np.diff(word, prepend=-1))
        length = np.diff(np.append(lists, len(word)))
        place = np.arange(len(word)) - np.repeat(lists, length)
        blocks = np.flatnonzero(place % BLOCK == 0)
        gap = np.diff(doc, prepend=0)
        gap[blocks] = doc[blocks]
        data, ends = varints(np.stack([gap, count], axis=1).ravel())
        per_list = np.concatenate([[0], np.cumsum(-(-length // BLOCK))])
        block_end = np.append(blocks[1:], len(word))[:len(blocks)]
        byte_end = np.concatenate([[0], ends[2 * block_end - 1]]) if len(blocks) else np.zeros(1, np.int64)
        list_start = byte_end[per_list[:-1]]
        n = len(lists)

        def per_block(values: np.ndarray) -> pa.Array:
            return binary_rows(values.astype(np.uint32), per_list)

        def reduced(how, values: np.ndarray) -> np.ndarray:
            return how.reduceat(values, blocks) if len(blocks) else values

        number = int(batch["part"][0].as_py()) << 32 | shard
        shard += 1
        yield pa.record_batch({
            "shard": pa.array([number]), "word": pa.nulls(1, pa.string()), "df": pa.array([int((sizes > 0).sum())]),
            "last": pa.nulls(1, pa.binary()), "most": pa.nulls(1, pa.binary()), "shortest": pa.nulls(1, pa.binary()),
            "ends": pa.nulls(1, pa.binary()), "postings": pa.nulls(1, pa.binary()), "words": pa.array([int(sizes.sum())]),
            "ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(batch["doc_id"].type)),
            "sizes": binary_rows(sizes.astype(np.int64), np.array([0, len(sizes)])),
        })
        yield pa.record_batch({
            "shard": pa.array(np.full(n, number)), "word": coded.dictionary.take(pa.array(word[lists])).cast(pa.string()), "df": pa.array(length),
            "last": per_block(doc[block_end - 1]), "most": per_block(reduced(np.maximum, count)),
            "shortest": per_block(reduced(np.minimum, sizes[doc])),
            "ends": per_block(byte_end[1:] - np.repeat(list_start, np.diff(per_list))),
            "postings": binary_rows(data, np.append(list_start, byte_end[-1])), "words": pa.nulls(n, pa.int64()),
            "ids": pa.nulls(n, pa.list_(batch["doc_id"].type)), "sizes": pa.nulls(n, pa.binary()),
        })


def index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index of a table of documents, for :func:`search`. Store it first, as it is read several times.

    Words are runs of letters, digits and characters outside ASCII; A-Z count as a-z. A null text has none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.spark_partition_id().alias("part"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_shards, "shard long, word string, df long, last binary, most binary, shortest binary, ends binary, "
                                    f"postings binary, words long, ids array<{kind}>, sizes binary")


class Postings:
    """A word's documents in a shard, and what each gains from it."""

    def __init__(self, row: dict, norms: np.ndarray, norm_of):
        self.weight, self.data, self.norms = row["weight"], np.frombuffer(row["postings"], np.uint8), norms
        self.last, most, shortest, self.ends = (np.frombuffer(row[c], np.uint32).astype(np.int64) for c in ("last", "most", "shortest", "ends"))
        #: The most that a document of each block can gain.
        self.bounds = self.gain(most, norm_of(shortest))
        self.bound = int(self.bounds.max())
        self.whole = None

    def gain(self, count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * count // (1000 * count + 8 * norm))

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some blocks, or of all, and their gains."""
        if self.whole is not None:
            return self.whole
        if blocks is None:
            data, sizes = self.data, np.diff(self.ends, prepend=0)
        else:
            starts = np.concatenate([[0], self.ends])[blocks]
            sizes = self.ends[blocks] - starts
            data = np.concatenate([self.data[a:a + n] for a, n in zip(starts, sizes)])
        values = numbers(data)
        gap, count = values[::2], values[1::2]
        # Each block begins with a document's own number; the others are steps from the one before.
        closed = np.cumsum(data < 128)
        first = np.concatenate([[0], closed[np.cumsum(sizes)[:-1] - 1] // 2])
        doc = np.cumsum(gap)
        doc -= np.repeat(doc[first] - gap[first], np.diff(np.append(first, len(gap))))
        found = doc, self.gain(count, self.norms[doc])
        if blocks is None:
            self.whole = found
        return found


def best_of(lists: list[tuple[Postings, int]], size: int, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the ``top``, with their scores; all of at least ``least`` that are.

    ``lists`` has the query's words, each with its repeats in the query.
    """
    lists = sorted(lists, key=lambda entry: -entry[0].bound * entry[1])
    #: The most that all lists from each one on can add.
    rest = np.append(np.cumsum([postings.bound * times for postings, times in lists][::-1])[::-1], 0)
    score = np.zeros(size, dtype=np.int64)
    at, least = 0, max(1, least)

    def raised(scores: np.ndarray) -> int:
        return max(least, int(np.partition(scores, -top)[-top])) if len(scores) >= top else least

    while at < len(lists) and rest[at] >= least:
        postings, times = lists[at]
        doc, gain = postings.read()
        score[doc] += gain * times
        least = raised(score)
        at += 1
    met = np.flatnonzero((score > 0) & (score + rest[at] >= least))
    for (postings, times), later in zip(lists[at:], rest[at + 1:]):
        block = np.searchsorted(postings.last, met)
        within = block < len(postings.last)
        possible = np.where(within, postings.bounds[np.minimum(block, len(postings.last) - 1)], 0) * times
        kept = score[met] + possible + later >= least
        met, block = met[kept], block[kept & within]
        if len(block):
            doc, gain = postings.read(np.unique(block))
            place = np.minimum(np.searchsorted(doc, met), len(doc) - 1)
            score[met] += np.where(doc[place] == met, gain[place], 0) * times
        least = raised(score[met])
    met = met[score[met] >= least]
    return met, score[met]


def _search(top: int, documents: int, words: int):
    """Searches shard after shard; the rows of one come together, the one for its documents first."""

    def norm_of(sizes: np.ndarray) -> np.ndarray:
        return 100 - 75 + 75 * sizes * documents // max(1, words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, object]]] = {}
        ids, norms, asked, kind = [], np.zeros(0, np.int64), {}, None

        def finish() -> None:
            for query, lists in asked.items():
                old = best.get(query, [])
                met, score = best_of(lists, len(ids), top, -old[-1][0] if len(old) == top else 0)
                found = old + [(-int(s), ids[doc]) for doc, s in zip(met, score)]
                best[query] = sorted(found, key=lambda entry: (entry[0], entry[1] is not None, entry[1]))[:top]
            asked.clear()

        for batch in batches:
            kind = batch["ids"].type.value_type
            for row in batch.to_pylist():
                if row["word"] is None:
                    finish()
                    ids, norms = row["ids"], norm_of(np.frombuffer(row["sizes"], np.int64))
                    continue
                postings = Postings(row, norms, norm_of)
                for query in row["asked"]:
                    asked.setdefault(query["query"], []).append((postings, query["times"]))
        if kind is None:
            return
        finish()
        rows = [(query, doc, -score) for query, found in best.items() for score, doc in found]
        query, doc, score = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"query": pa.array(query, pa.int64()), "doc_id": pa.array(doc, kind), "score": pa.array(score, pa.int64())})

    return search


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(query, word, times) for query, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist())
                for word, times in Counter(words_of(text)).items()]
        query, word, times = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"query": pa.array(query, pa.int64()), "word": pa.array(word, pa.string()), "times": pa.array(times, pa.int64())})


def search(index: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each query: ``item_id, rank, doc_id, score``, the best first.

    ``index`` is a stored result of :func:`index`. A document gains from each of the query's words, repeats included, by
    the word's weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, where ``df`` of ``N`` documents with words have it, times
    ``1000000000 * tf / (1000 * tf + 8 * m)``, rounded down, for ``tf`` occurrences; ``m`` is 100 for a text of average length,
    less for shorter and more for longer ones. Equal scores go by the smaller id, and documents without
    any score are left out. A query without known words has no rows. Repeated queries each give theirs.
    """
    spark = index.sparkSession
    work = Workspace(spark, "search")
    rows = numbered(queries, F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    words = work.store(rows.select("row", "text").mapInArrow(_query_words, "query long, word string, times long"), "words")
    groups = max(1, -(-words.count() // QUERY_WORDS))
    asked = words.groupBy("word", F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("query", "times")).alias("asked"))
    totals = index.filter("word is null").agg(F.coalesce(F.sum("df"), F.lit(0)).alias("n"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    wanted = index.join(words.select("word").distinct(), "word").groupBy("word").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(totals["n"]) + 2) / (2 * F.col("df") + 1)))
    asked = work.store(asked.join(wanted.select("word", weight.alias("weight")), "word").filter("weight > 0"), "asked")

    columns = ["shard", "group", "word", "weight", "asked", "last", "most", "shortest", "ends", "postings", "ids", "sizes"]
    lists = index.join(asked, "word").select(*columns)
    shards = index.filter("word is null").withColumns({
        "group": F.explode(F.expr(f"sequence(0L, {groups - 1}L)")), "weight": F.lit(0).cast("long"),
        "asked": F.array().cast(asked.schema["asked"].dataType)}).select(*columns)
    together = shards.union(lists).repartition("shard", "group").sortWithinPartitions("shard", "group", F.col("word").isNotNull())
    kind = index.schema["ids"].dataType.elementType.simpleString()
    found = together.mapInArrow(_search(top, totals["n"], totals["words"]), f"query long, doc_id {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return rows.select("row", "item_id").join(ranked, F.col("row") == F.col("query")).select("item_id", "rank", "doc_id", "score")
