"""Link documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

Two sets that similar share one of their rarest n-grams, if each gives enough
of them. So every document gives a prefix of its set, rarest first, and only
documents that meet in such an n-gram are compared. Their sizes and the places
where they meet bound the similarity from above and rule out most pairs.

Large groups of copies do not give all their pairs. Equal sets are joined
first. Then each document is compared with one typical text of those it meets,
which connects the groups. Pairs inside a component cannot change it
any more; what is left are pairs across components. Many texts can be almost similar
to a large group, and all share the group's common n-grams. So each is measured against one
head: two texts of which one is not similar to the head can only be similar if they share
n-grams that the head lacks. All pairs that these bounds leave are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.batches import binary_rows, slices
from cardledger.llm.components import components
from cardledger.llm.fingerprints import Fingerprints
from cardledger.llm.shared import Workspace, likely_among, numbered

WORDS = 5
PERCENT = 75
#: Counters that estimate how common an n-gram is. Only very common ones need to stand out.
SLOTS = 1 << 16
#: Shared n-grams asked of a pair before its sets are compared, if their prefixes are long enough to have as many.
MEETINGS = 6
#: Texts that a head needs to be worth comparing them all with it. Fewer are compared with each other.
FOLLOWERS = 16

#: Bytes of text handled at a time; the n-grams made of it take some fifty times as much memory.
RUN_BYTES = 1_500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as sorted fingerprints, and the texts' bounds among them.

    A text of fewer words is one n-gram of them all. A null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    words = pc.if_else(pc.equal(lists.flatten(), ""), None, lists.flatten()).dictionary_encode()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = words.indices.is_valid().to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(real)])[offsets]
    codes = words.indices.drop_null().to_numpy()
    distinct = words.dictionary.cast(pa.large_binary())
    places = np.frombuffer(distinct.buffers()[1], dtype=np.int64)[distinct.offset:distinct.offset + len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2] or b"", dtype=np.uint8)
    word = Fingerprints(data).of(places[:-1], places[1:])[codes] if len(codes) else np.zeros(0, np.uint64)
    count = np.diff(bounds)
    grams = np.maximum(count - n + 1, np.minimum(count, 1))
    ends = np.concatenate([[0], np.cumsum(grams)])
    start = np.repeat(bounds[:-1] - ends[:-1], grams) + np.arange(ends[-1])
    length = np.repeat(np.minimum(count, n), grams)
    value = np.zeros(len(start), dtype=np.uint64)
    for i in range(n):
        more = np.where(i < length, word[np.minimum(start + i, max(0, len(word) - 1))], np.uint64(i)) if len(word) else value
        value = (value ^ more) * _MIX
        value ^= value >> np.uint64(32)
    _sort_each(value, ends)
    first = np.ones(len(value), dtype=bool)
    first[1:] = value[1:] != value[:-1]
    first[ends[:-1][grams > 0]] = True
    return value[first], np.concatenate([[0], np.cumsum(first)])[ends]


def _sort_each(values: np.ndarray, ends: np.ndarray) -> None:
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        values[start:end].sort()


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _summary(n: int):
    """Per document the size of its set and two sums that identify it; at the end, how often each slot was hit."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(SLOTS, dtype=np.int64)
        for batch in slices(batches, size=RUN_BYTES):
            grams, ends = ngram_sets(batch["text"], n)
            hits += np.bincount(_slot(grams), minlength=SLOTS)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(g)]) for g in (grams, (grams ^ (grams >> np.uint64(29))) * _MIX)]
            yield pa.record_batch({
                "row": batch["row"], "size": pa.array(np.diff(ends).astype(np.int32)), "one": _signed(sums[0][ends[1:]] - sums[0][ends[:-1]]),
                "other": _signed(sums[1][ends[1:]] - sums[1][ends[:-1]]), "hits": pa.nulls(batch.num_rows, pa.list_(pa.int64()))})
        yield pa.record_batch({"row": pa.nulls(1, pa.int64()), "size": pa.nulls(1, pa.int32()), "one": pa.nulls(1, pa.int64()),
                               "other": pa.nulls(1, pa.int64()), "hits": pa.array([hits.tolist()], pa.list_(pa.int64()))})

    return summary


def _prefixes(n: int, percent: int, hits: np.ndarray):
    """The rarest n-grams of each set, enough of them for any similar set to share one.
    """
    rank = _ranks(hits)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=RUN_BYTES):
            grams, ends = ngram_sets(batch["text"], n)
            grams = _rare_first(grams, rank)
            _sort_each(grams, ends)
            size = np.diff(ends)
            count = np.where(size > 0, size - -(-size * percent // 100) + 1, 0)
            text = np.repeat(np.arange(len(size)), count)
            place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.record_batch({"gram": _signed(grams[ends[text] + place]), "row": batch["row"].take(pa.array(text)),
                                   "size": pa.array(size[text].astype(np.int32)), "place": pa.array(place.astype(np.int32))})

    return prefixes


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams >> np.uint64(40)) % np.uint64(SLOTS)).astype(np.int64)


def _ranks(hits: np.ndarray) -> np.ndarray:
    rank = np.empty(SLOTS, dtype=np.uint64)
    rank[np.argsort(hits, kind="stable")] = np.arange(SLOTS, dtype=np.uint64)
    return rank


def _rare_first(grams: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The rank of its slot makes up an n-gram's first 16 bits, so plain order has the rare ones first."""
    return (rank[_slot(grams)] << np.uint64(48)) | (grams >> np.uint64(16))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by n-gram, those whose n-gram another row has too."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        gram = rows["gram"].to_numpy()
        same = gram[1:] == gram[:-1]
        met = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        # The last row waits for the next batch; one that has met already is given now and once more only compared.
        done = met.copy()
        if held is not None and held_given:
            done[0] = False
        yield rows.filter(pa.array(done))
        held, held_given = rows.slice(len(gram) - 1), bool(met[-1])


def _overlap(a: Column, b: Column, percent: int) -> Column:
    """The least number of shared n-grams that makes sets of these sizes similar."""
    return F.ceil((a + b) * F.lit(percent) / F.lit(100 + percent))


def _meetings(percent: int) -> Column:
    """How often similar ``x`` and ``y`` meet at least in the places that :func:`_possible` allows."""
    x, y = F.col("x.size"), F.col("y.size")
    in_prefix = _overlap(x, y, percent) + 1 - F.ceil(F.greatest(x, y) * F.lit(percent) / 100)
    return F.greatest(F.lit(1), F.least(F.lit(MEETINGS), in_prefix))


def _possible(percent: int, meetings: Column | int = 1) -> Column:
    """Length and positional filter for one of the first ``meetings`` of ``x`` and ``y``."""
    x, y = F.col("x.size"), F.col("y.size")
    rest = F.least(x - F.col("x.place"), y - F.col("y.place"))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & (rest + meetings > _overlap(x, y, percent))


def _beside(percent: int, hits: np.ndarray):
    """Per pair of a text ``a`` and its head ``b`` whether they are similar, and a prefix of ``a`` that tells it from the head.

    In this order the n-grams that the head lacks come first, and the rare ones first among them. It is the same for all
    texts of a head. So two of them that are not similar to it meet only in what they share beyond it.
    """
    rank = _ranks(hits)

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, sizes, prefixes = [], [], []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (a, b))
                shared = np.isin(x, y, assume_unique=True)
                similar.append(100 * int(shared.sum()) >= percent * (len(x) + len(y) - int(shared.sum())))
                sizes.append(len(x))
                order = np.concatenate([np.sort(_rare_first(x[~shared], rank)), np.sort(_rare_first(x[shared], rank))])
                prefixes.append(order[:len(x) - -(-len(x) * percent // 100) + 1].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(prefix) for prefix in prefixes])]).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "similar": pa.array(similar, pa.bool_()),
                                   "size": pa.array(sizes, pa.int32()), "grams": grams})

    return beside


def _similar(percent: int):
    """Of pairs with both sets, the similar ones."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (a, b))
                need = -(-(len(x) + len(y)) * percent // (100 + percent))
                # The suffix filter: the halves of the value range bound what the sets can share.
                i, j = (int(np.searchsorted(s, np.uint64(1 << 63))) for s in (x, y))
                enough = min(i, j) + min(len(x) - i, len(y) - j) >= need
                keep.append(enough and len(x) + len(y) - len(np.union1d(x, y)) >= need)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def _sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=RUN_BYTES):
            grams, ends = ngram_sets(batch["text"], n)
            yield pa.record_batch({"row": batch["row"], "grams": binary_rows(grams, ends)})

    return sets


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``row, doc_id, n_shingles, component, component_id``.

    Words are divided by ASCII white space, and A-Z count as a-z. Documents are
    linked if the intersection of their sets has at least ``percent`` per cent
    of their union. ``component_id`` is the smallest id that links lead to,
    ``component`` its smallest row; ``row`` is the row's number in
    ``docs`` by :func:`~cardledger.llm.shared.numbered`. ``docs`` is read several
    times and should be a table in storage.
    A text without words has no n-grams and no links.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    rows = numbered(docs, F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = rows.select("row", "text")
    summary = work.store(texts.mapInArrow(_summary(words), "row long, size int, one long, other long, hits array<long>"), "summary")
    # One counter per slot reaches the driver, whatever the input.
    hits = np.zeros(SLOTS, dtype=np.int64)
    for slot, n in summary.filter("hits is not null").select(F.posexplode("hits")).groupBy("pos").agg(F.sum("col")).collect():
        hits[slot] = n
    filled = summary.filter("size > 0").select("row", "size", "one", "other")
    firsts = work.store(filled.groupBy("size", "one", "other").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "equal")
    equal = work.store(filled.join(firsts, ["size", "one", "other"]).filter("row != first").select(F.col("row").alias("a"), F.col("first").alias("b")), "copies")
    work.drop("equal")

    given = texts.mapInArrow(_prefixes(words, percent, hits), "gram long, row long, size int, place int")
    met = given.repartition("gram").sortWithinPartitions("gram").mapInArrow(_met, given.schema)
    met = work.store(met, "met")
    met = work.store(met.join(equal, met["row"] == equal["a"], "left_anti"), "distinct")
    work.drop("met")

    # The n-grams of a group's most typical text are the most widely shared. It heads them, as most others are similar to it.
    crowds = met.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    typical = met.select("gram", "row", "size").join(crowds, "gram").groupBy("row").agg((F.sum("n") / F.first("size")).alias("typical"))
    best = F.max(F.struct("typical", -F.col("row"), "row", "size", "place")).alias("y")
    heads = work.store(met.join(typical, "row").groupBy("gram").agg(best).select("gram", "y.row", "y.size", "y.place"), "heads")
    # Each document and the head that it meets most often.
    pairs = met.alias("x").join(heads.alias("y"), "gram").filter((F.col("x.row") != F.col("y.row")) & _possible(percent))
    pairs = pairs.groupBy(F.col("x.row").alias("a"), F.col("y.row").alias("b")).count()
    pairs = work.store(pairs.groupBy("a").agg(F.max_by("b", "count").alias("b")), "pairs")

    def compared(pairs: DataFrame, name: str, compare, schema: str) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("row")).union(pairs.select(F.col("b").alias("row"))).distinct()
        sets = likely_among(texts, wanted, "row").mapInArrow(_sets(words), "row long, grams binary")
        sets = work.store(sets, f"{name}-sets")
        both = pairs.join(sets.select(F.col("row").alias("a"), F.col("grams").alias("set_a")), "a").join(
            sets.select(F.col("row").alias("b"), F.col("grams").alias("set_b")), "b")
        found = work.store(both.select("a", "b", "set_a", "set_b").mapInArrow(compare, schema), name)
        work.drop(f"{name}-sets")
        return found

    links = compared(pairs, "first-links", _similar(percent), "a long, b long")
    named = components(work, links, "first-components")

    def mixed(met: DataFrame, name: str) -> DataFrame:
        """The rows whose n-gram is met in several components, with the largest of these."""
        placed = work.store(met.join(named, "row", "left").withColumn("component", F.coalesce("component", "row")), f"{name}-placed")
        crowds = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("n"))
        crowds = crowds.groupBy("gram").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("several"), F.sum("n").alias("crowd"))
        crowds = work.store(crowds.filter("several > 1").select("gram", "crowd", F.col("most.component").alias("largest")), f"{name}-crowds")
        placed = work.store(placed.join(crowds, "gram"), name)
        work.drop(f"{name}-placed")
        return placed

    def across(placed: DataFrame, apart: Column, meetings: Column) -> DataFrame:
        """Pairs of different components that meet often enough. Rows of all but an n-gram's largest component look for others."""
        found = placed.filter("component != largest").alias("x").join(
            placed.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component")) & apart
            & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.row") < F.col("y.row"))) & _possible(percent, meetings))
        return found.groupBy(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).agg(
            F.count(F.lit(1)).alias("met"), F.first(meetings).alias("least")).filter("met >= least").select("a", "b")

    # What is left are pairs across components. Each text that may have some follows the head of the largest crowds that it is in.
    strangers = mixed(met, "strangers")
    work.drop("distinct")
    led = strangers.select("gram", "row", "crowd").join(heads.select("gram", F.col("row").alias("head")), "gram")
    led = led.groupBy("row", "head").agg(F.sum("crowd").alias("crowd")).groupBy("row").agg(F.max_by("head", F.struct("crowd", "head")).alias("head"))
    led = work.store(led, "led")
    work.drop("heads")
    led = led.join(led.groupBy("head").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= FOLLOWERS), "head").filter("row != head")
    beside = compared(led.select(F.col("row").alias("a"), F.col("head").alias("b")), "beside", _beside(percent, hits),
                      "a long, b long, similar boolean, size int, grams array<long>")
    # Texts of one head meet in what they have beside it, all others in their rarest n-grams.
    place = beside.select(F.col("a").alias("row"), "size", "b", F.posexplode("grams").alias("place", "beyond"))
    siblings = mixed(place.select(F.xxhash64("b", "beyond").alias("gram"), "row", "size", "place"), "siblings")
    siblings = across(siblings, F.lit(True), F.lit(1))
    x, y = F.col("x.head"), F.col("y.head")
    strangers = strangers.join(led.select("row", "head"), "row", "left").withColumn("head", F.coalesce("head", "row"))
    strangers = across(strangers, (x != y) & (x != F.col("y.row")) & (y != F.col("x.row")), _meetings(percent))
    tried = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = work.store(strangers.union(siblings).distinct().join(tried, ["a", "b"], "left_anti"), "more-pairs")
    work.drop("strangers")
    work.drop("siblings")
    more = compared(more, "more-links", _similar(percent), "a long, b long").union(beside.filter("similar").select("a", "b"))

    named = components(work, equal.union(links).union(more), "components")
    ids = rows.select("row", "doc_id").join(summary.filter("hits is null").select("row", "size"), "row").join(named, "row", "left")
    ids = work.store(ids.withColumn("component", F.coalesce("component", "row")), "ids")
    least = work.store(ids.groupBy("component").agg(F.min("doc_id").alias("component_id")), "least")
    return ids.join(least, "component").select(
        "row", "doc_id", F.col("size").cast("long").alias("n_shingles"), "component", "component_id")
