"""Ranked search against scoring every document."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cardledger.llm import lexical_search as module
from cardledger.llm.lexical_search import index, numbers, search, varints
from cardledger.llm.words import words_of
from cardledger.session import scratch_dir


def by_loop(rows, queries, top):
    docs = {doc_id: Counter(words_of(text)) for doc_id, text, _ in rows}
    n, total = sum(bool(d) for d in docs.values()), sum(sum(d.values()) for d in docs.values())
    df = Counter(word for d in docs.values() for word in d)
    result = []
    for item_id, text in queries:
        scores = []
        for doc_id, words in docs.items():
            m = 100 - 75 + 75 * sum(words.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * words[w] // (1000 * words[w] + 8 * m))
                        for w in words_of(text) if words[w])
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return result


def invented(rng, n):
    """Words of which a few are very common and most are rare."""
    return " ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n))


@pytest.mark.parametrize("top, shard_bytes, block, query_words", [(10, 16_000_000, 128, 100_000), (3, 4000, 4, 40)])
def test_results_equal_scoring_every_document(spark, stored, monkeypatch, top, shard_bytes, block, query_words):
    for name, value in {"SHARD_BYTES": shard_bytes, "BLOCK": block, "QUERY_WORDS": query_words}.items():
        monkeypatch.setattr(module, name, value)
    rng = random.Random(top)
    texts = [invented(rng, rng.randint(0, 80)) for _ in range(400)]
    texts += [None, "", "...", "É é", "w1 W1", invented(rng, 9000), "w2 " * 70_000] + [texts[5]] * 20
    rows = [(3 * i, text, None) for i, text in enumerate(texts)]
    queries = [(i, invented(rng, 12)) for i in range(20)] + [(50, None), (51, "unknown"), (52, "É"), (53, "w1 w1 w2"), (54, texts[5])]
    stored_index = scratch_dir(spark, "index")
    index(stored(rows)).write.parquet(stored_index)
    found = search(spark.read.parquet(stored_index), spark.createDataFrame(queries, "item_id long, text string"), top)
    assert sorted(tuple(r) for r in found.collect()) == sorted(by_loop(rows, queries, top))


def test_empty_tables(spark, stored):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(index(stored([])), some).count() == 0
    assert search(index(stored([(1, "a", None)])), none).count() == 0


def test_numbers_survive_compression():
    values = np.array([0, 1, 127, 128, 300, 1 << 14, (1 << 35) + 5, 7])
    data, ends = varints(values)
    assert numbers(data).tolist() == values.tolist() and ends[-1] == len(data)
    assert not len(numbers(varints(values[:0])[0]))
