"""Mix sources to target weights in blocks of words.

Each source's words are laid end to end and cut into blocks of fixed length.
A source gives its blocks in a pseudorandom order, and in another order each
time it begins anew, until its target is reached. How many of its blocks each
output shard receives is a multinomial draw; the counts' prefix sums say which
places of the source's order a shard takes, and the blocks are joined by index.

Positions come from prefix sums over parts, into which documents fall by the
hash of their ids, so a source of any size is spread over all tasks and the
mix does not depend on how the table is split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.shared import Workspace, numbered

BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
#: Parts into which every source falls; each is sorted by itself.
PARTS = 4096
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where each index goes in its own pseudorandom permutation of ``range(size)``.

    A keyed Feistel network permutes the next power of four; values beyond
    ``size`` pass through it again until they fall inside.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, seed = index.astype(np.uint64), seed.astype(np.uint64)
    walking = np.ones(len(value), dtype=bool)
    while walking.any():
        v, h, m, s = value[walking], half[walking], mask[walking], seed[walking]
        left, right = v >> h, v & m
        for step in range(4):
            mixed = (right + s + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        value[walking] = (left << h) | right
        walking = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Adds ``source_no`` and ``target`` to one row per source with its ``source_size``.

    Targets share the total size by weight. A source stops at ``most`` times
    its size, and the others share the rest by weight. In order of the share at which a
    source stops, those that stop come first, which running sums find at once.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
    most_words = F.lit(most) * F.col("source_size")
    by_stop = Window.orderBy(most_words / F.col("weight"), "source_no")
    before, after = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most_words).over(before), F.lit(0))) \
        / F.sum("weight").over(after)
    stops = most_words / F.col("weight") <= F.col("level")
    # The first source that does not stop has the level of all the others.
    return (
        ranked.withColumn("level", level).withColumn("stops", stops)
        .withColumn("level", F.min(F.when(~F.col("stops"), F.struct(most_words / F.col("weight"), "source_no", "level")))
                    .over(everything)["level"])
        .select("source", "source_no", "source_size",
                F.when(F.col("stops"), most_words.cast("double")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return numbered(
        docs, F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(id_col), F.lit(PARTS)).alias("part"),
    )


def _draw(block: int, shard_blocks: int, seed: int):
    """Per source, the places of its order that each output shard takes."""

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for source in frame.itertuples():
                epochs, rest = divmod(source.words, source.source_size)
                blocks = -(-source.source_size // block)
                slots = epochs * blocks + -(-rest // block)
                shards = max(1, -(-source.all_words // (block * shard_blocks)))
                left, at = slots, 0
                rng = np.random.default_rng([seed, source.source_no])
                for first in range(0, shards, 10_000):
                    some = min(10_000, shards - first)
                    here = rng.binomial(left, some / (shards - first))
                    counts = rng.multinomial(here, np.full(some, 1 / some))
                    starts = at + np.cumsum(counts) - counts
                    left, at = left - here, at + here
                    yield pd.DataFrame({"source_no": source.source_no, "source_size": source.source_size,
                                        "words": source.words, "blocks": blocks, "shard": first + np.arange(some),
                                        "first": starts, "count": counts})[counts > 0]

    return draw


def mixture(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MAX_REPEATS, block: int = BLOCK_WORDS,
            shard_blocks: int = SHARD_BLOCKS, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
            source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the mix itself.

    The first result has one row per document: ``row, doc_id, size, source_no,
    source_size, target``. The second has one row per run of a document's words
    in the mix: ``shard, slot, source_no, row, start, words``; ``slot`` orders
    the blocks of a source, ``start`` counts the document's words before the run.

    ``weights`` repeat over the sources in code point order, null last. A null
    text has no words. Documents without words are not in the mix, and without
    any words there is no mix. ``row`` is the row's number in
    ``docs`` by :func:`~cardledger.llm.shared.numbered`. The same table and seed give the same mix.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sized = work.store(_sized(docs, id_col, text_col, source_col), "sizes")
    totals = sized.groupBy("part", "source").agg(F.sum("size").alias("words"))
    per_source = targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    per_source = work.store(per_source, "sources")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.col("source").alias("named"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("place"))
    places = places.join(per_source, F.col("named").eqNullSafe(F.col("source"))).drop("named")
    within = Window.partitionBy("part", "source").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    local = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = local.alias("d").join(
        places.alias("p"), (F.col("d.part") == F.col("p.part")) & F.col("d.source").eqNullSafe(F.col("p.source")))
    placed = work.store(placed.select("row", "doc_id", "size", "source_no", "source_size", "target",
                                      (F.col("place") + F.col("before")).alias("begin")), "placed")

    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    pieces = placed.filter("size > 0").select(
        "row", "source_no", "begin", end.alias("end"),
        F.explode(F.sequence(_div(begin, block), _div(end - 1, block))).alias("block"),
    ).select("row", "source_no", "block", F.greatest("begin", F.col("block") * block).alias("from"),
             F.least("end", (F.col("block") + 1) * block).alias("to"), "begin")

    drawn = per_source.filter("source_size > 0").select(
        "source_no", "source_size", F.round("target").cast("long").alias("words"),
        F.sum("source_size").over(Window.partitionBy()).alias("all_words"))
    counts = drawn.mapInPandas(
        _draw(block, shard_blocks, seed),
        "source_no long, source_size long, words long, blocks long, shard long, first long, count long")

    @F.pandas_udf("long")
    def shuffled(index: pd.Series, size: pd.Series, source_no: pd.Series, epoch: pd.Series) -> pd.Series:
        key = (source_no.to_numpy() + 1) * 1_000_003 + epoch.to_numpy() * 7919 + seed
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key))

    slots = counts.repartition("source_no", "shard").select(
        "*", F.explode(F.expr("sequence(first, first + count - 1)")).alias("slot"))
    slots = slots.withColumn("epoch", _div(F.col("slot"), F.col("blocks"))).withColumn("nth", F.col("slot") % F.col("blocks"))
    # The last block may be short; it stays last, so that any number of words is drawn exactly.
    last = F.col("nth") == F.col("blocks") - 1
    slots = slots.select(
        "shard", "slot", "source_no",
        F.when(last, F.col("nth")).otherwise(
            shuffled(F.when(last, 0).otherwise(F.col("nth")), F.greatest(F.col("blocks") - 1, F.lit(1)), "source_no", "epoch")
        ).alias("block"),
        F.least(F.lit(block), F.col("words") - F.col("epoch") * F.col("source_size") - F.col("nth") * block).alias("take"))

    to = F.least("to", F.col("block") * block + F.col("take"))
    mixed = slots.join(pieces, ["source_no", "block"]).filter(F.col("from") < to).select(
        "shard", "slot", "source_no", "row", (F.col("from") - F.col("begin")).alias("start"), (to - F.col("from")).alias("words"))
    return placed.drop("begin"), mixed


def _div(a: Column, b: Column | int) -> Column:
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``row, doc_id, size, source_size, target, taken``; takes the options of :func:`mixture`.

    ``taken`` counts the document's words in the mix, repeats included.
    """
    placed, mixed = mixture(docs, **options)
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"))
    return placed.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
