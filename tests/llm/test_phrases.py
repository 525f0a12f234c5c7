"""Phrases against counting every sequence of words by name."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cardledger.llm import phrases as module
from cardledger.llm.phrases import Summary, phrases

DOCS = "doc_id long, text string, lang string, score int, phrase string"


def by_loop(rows, top, least, most=3):
    counts, n = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, most + 1):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    result = []
    for (lang, *words), a in found.items():
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        left, right = min(cuts, key=lambda c: 1000000 * a * a // (c[0] * c[1]))
        longer = [b for (other, *more), b in found.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if not any(100 * b >= 50 * a for b in longer):
            result.append((lang, -(1000000 * a * a // (left * right)), -a, " ".join(words).encode(), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(result):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return ranked


def made_up(seed):
    """Invented words in three languages, a few of them mostly side by side."""
    rng = random.Random(seed)
    words = ["New", "york", "city", "é", "É", "a", "b", "-", "x" * 50] + [f"w{i}" for i in range(12)]
    rows = []
    for _ in range(150):
        text = "".join(rng.choice(["new York city", "a  b", rng.choice(words)]) + rng.choice([" ", " ", "\t", ". ", ",", "\n"]) for _ in range(40))
        rows.append((text, rng.choice(["en", "fr", None])))
    return rows + [(None, "en"), ("", "de"), ("...", "de"), (" word", "de"), ("a b " * 4000, "en")] + [("same words here", "en")] * 30


@pytest.mark.parametrize("top, least", [(2000, 10), (5, 3)])
def test_phrases_equal_counting_by_name(spark, top, least):
    rows = made_up(top)
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], DOCS).repartition(5)
    got = [tuple(r) for r in phrases(docs, top, least).collect()]
    assert sorted(got) == sorted(by_loop(rows, top, least))


def test_a_full_table_of_survivors_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "TABLE_BYTES", 64)
    rows = made_up(1)
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], DOCS)
    assert sorted(tuple(r) for r in phrases(docs, 50, 10).collect()) == sorted(by_loop(rows, 50, 10))


def test_an_empty_table_has_no_phrases(spark):
    assert phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_a_summary_keeps_every_frequent_key_with_few_counters():
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(0, 1 << 30, 50_000), np.repeat(np.arange(40), 100)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = Summary(len(keys), 100)
    for part in np.array_split(keys, 300):
        summary.add(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.room < 550
    assert set(range(40)) <= set(summary.frequent().tolist())
