"""Nearest neighbours with a forest of random-projection trees and an exact check.

Every tree halves a bounded sample of the vectors again and again at the
median of a random direction, until small leaves remain. All vectors are then
sorted into the leaves of every tree. A query walks all trees at once: one
priority queue holds the branches not taken, nearest to the query first,
until the leaves visited hold a given share of all vectors. The vectors in
these leaves are its candidates, and the nearest of them give it a radius.

How many true neighbours lie in these leaves depends on the vectors: few, if
they spread evenly in many dimensions or far along one. So a check follows that
finds whatever else lies within the radius. It takes one matrix product for each
pair of blocks; only what that cannot rule out is measured exactly.

Vectors and queries meet in blocks of bounded size, so no task holds more than
a block of each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.shared import Workspace

TREES = 24
#: Vectors to which the trees are fitted, taken by the hash of their ids. All vectors are indexed.
SAMPLE = 20_000
LEAF = 32
#: Part of all vectors that a query's leaves hold, on average per tree. More gives smaller radii, and a check with less to measure.
SHARE = 0.002
NEAREST = 10
BLOCK_VECTORS = 2048
BLOCK_QUERIES = 1024


class Tree:
    """Inner nodes in arrays; a child below 0 is the leaf ``-1 - child``."""

    def __init__(self, sample: np.ndarray, leaf: int, rng: np.random.Generator):
        self.directions, self.cuts, self.children, self.leaves = [], [], [], 0
        self.root = self._grow(sample, leaf, rng)
        self.directions = np.array(self.directions).reshape(-1, sample.shape[1])
        self.cuts, self.children = np.array(self.cuts), np.array(self.children, dtype=np.int64).reshape(-1, 2)

    def _grow(self, sample: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        along = sample @ direction
        cut = np.median(along) if len(sample) else 0.0
        right = along > cut
        if len(sample) <= leaf or right.all() or not right.any():
            self.leaves += 1
            return -self.leaves
        node = len(self.cuts)
        self.directions.append(direction)
        self.cuts.append(cut)
        self.children.append([0, 0])
        self.children[node] = [self._grow(sample[~right], leaf, rng), self._grow(sample[right], leaf, rng)]
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.full(len(vectors), self.root)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            right = np.einsum("ij,ij->i", vectors[inner], self.directions[at]) > self.cuts[at]
            node[inner] = self.children[at, right.astype(int)]
        return -1 - node


def visited(trees: list[Tree], sizes: list[np.ndarray], query: np.ndarray, budget: float) -> list[list[int]]:
    """The leaves of each tree that the query reaches before they hold ``budget`` vectors."""
    sides = [(tree.directions @ query - tree.cuts).tolist() for tree in trees]
    queue = [(0.0, t, tree.root) for t, tree in enumerate(trees)]
    found: list[list[int]] = [[] for _ in trees]
    while queue and budget > 0:
        away, t, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[t][node]
            near = int(side > 0)
            heapq.heappush(queue, (max(away, abs(side)), t, int(trees[t].children[node, 1 - near])))
            node = int(trees[t].children[node, near])
        found[t].append(-1 - node)
        budget -= sizes[t][-1 - node]
    return found


def within(vectors: np.ndarray, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Which vectors (columns) may lie within the radius of which queries (rows); none that does is left out."""
    with np.errstate(over="ignore", invalid="ignore"):
        # Distances do not change with the origin, and rounding errors are least near the middle.
        middle = vectors.mean(axis=0)
        vectors, queries = vectors - middle, queries - middle
        sizes, asked = (np.einsum("ij,ij->i", v, v) for v in (vectors, queries))
        both = sizes + asked[:, None]
        rounding = 8 * (vectors.shape[1] + 8) * np.finfo(float).eps
        # Numbers too large to square compare as false and stay in.
        return ~(both * (1 - rounding) - 2 * (queries @ vectors.T) > (radii**2 * (1 + rounding))[:, None])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the vectors that are not null or zero and hold finite numbers only."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, trees: int = TREES, share: float = SHARE,
            sample: int = SAMPLE, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 1) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. A query is not its own neighbour. Null and zero vectors, and
    those with null or non-finite numbers, take no part, nor do vectors of another length
    than most. Vectors that repeat with their id count once.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "neighbours")
    rows = usable(vectors, id_col, vector_col)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == common["n"])
    # Only the smallest ids of equal vectors can be among the nearest, and one of them may be the query.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = work.store(rows.distinct().withColumn("nth", first).filter(F.col("nth") <= k + 1).select("id", "vector"), "vectors")
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    rng = np.random.default_rng(seed)
    forest = [Tree(np.stack(drawn.to_list()), LEAF, rng) for _ in range(trees)]

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                places = np.stack([tree.leaf_of(np.stack(frame["vector"].to_list())) for tree in forest], axis=1)
                yield frame.assign(leaves=list(places.astype(np.int32)))

    index = work.store(rows.mapInPandas(leaves, "id long, vector array<double>, leaves array<int>"), "index")
    # A row per leaf of the forest, which the sample bounds.
    sizes = [np.zeros(tree.leaves) for tree in forest]
    for r in index.select(F.posexplode("leaves").alias("tree", "leaf")).groupBy("tree", "leaf").count().collect():
        sizes[r["tree"]][r["leaf"]] = r["count"]
    budget = share * trees * sizes[0].sum()

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(reached=[visited(forest, sizes, query, budget) for query in frame["vector"]])

    def best(query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        score = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        first = np.lexsort((ids, score))[:k]
        return pd.DataFrame({"query_id": query_id, "vec_id": ids[first], "score": score[first]})

    def search(_: tuple, asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, places = np.stack(block["vector"].to_list()), np.stack(block["leaves"].to_list())
        ids, out = block["id"].to_numpy(), []
        for query_id, query, reached in zip(asked["id"], asked["vector"], asked["reached"]):
            near = np.zeros(len(ids), dtype=bool)
            for t, found in enumerate(reached):
                if len(found):
                    near |= np.isin(places[:, t], found)
            at = np.flatnonzero(near & (ids != query_id))
            out.append(best(query_id, query, ids[at], vectors[at]))
        return pd.concat(out)

    def check(_: tuple, asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids = np.stack(block["vector"].to_list()), block["id"].to_numpy()
        near = within(vectors, np.stack(asked["vector"].to_list()), asked["radius"].to_numpy(dtype=float))
        near &= ids != asked["id"].to_numpy()[:, None]
        return pd.concat([best(query_id, query, ids[at], vectors[at]) for query_id, query, at in zip(asked["id"], asked["vector"], near)])

    asked = usable(queries, id_col, vector_col).filter(F.size("vector") == common["n"]).dropDuplicates(["id"])
    asked = work.store(asked.mapInPandas(reach, "id long, vector array<double>, reached array<array<int>>"), "queries")
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def first(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(by_distance)).filter(F.col("rank") <= k)

    found = work.store(first(_meet(index, asked, search)), "found")
    # A query with fewer candidates than it wants neighbours is compared with all vectors.
    radii = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("radius"))
    asked = asked.drop("reached").join(radii, "id", "left").fillna(float("inf"), "radius")
    more = _meet(index.drop("leaves"), work.store(asked, "radii"), check)
    return first(found.drop("rank").union(more).dropDuplicates(["query_id", "vec_id"])).select("query_id", "rank", "vec_id", "score")


def _meet(index: DataFrame, asked: DataFrame, search) -> DataFrame:
    """Every block of queries with every block of vectors."""
    n_index, n_asked = (max(1, -(-df.count() // size)) for df, size in ((index, BLOCK_VECTORS), (asked, BLOCK_QUERIES)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both numbers are ints on both sides: equal numbers of different types would be sent to different tasks.
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(asked, "asked", n_asked, "block", n_index).groupBy("block", "asked")
    right = dealt(index, "block", n_index, "asked", n_asked).groupBy("block", "asked")
    return left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
