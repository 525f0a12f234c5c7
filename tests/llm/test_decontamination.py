"""Passages of test items in texts, against looking for every window in every text."""

import random
import re

import pytest

from cardledger.llm.decontamination import SuffixAutomaton, contamination, decontaminated, words_of


def invented(rng, n, words="abcde"):
    return " ".join(rng.choice(words) for _ in range(n))


def texts_and_items(seed, most):
    """Made-up texts of few different words, and items of which some are shorter than a window."""
    rng = random.Random(seed)
    items = [(i, invented(rng, rng.randint(1, 30))) for i in range(most)] + [(90, None), (91, "..."), (92, "É é B"), (3, "b b")]
    texts = [invented(rng, rng.randint(0, 60), "abcdefgh") for _ in range(60)]
    texts += [f"{rng.choice(texts)}. {text.upper()}! {invented(rng, 5)}" for _, text in items if text]
    texts += [None, "", "---", "É", "É  É b", "a " * 300, "x" * 5000]
    return [(2 * i, text, None) for i, text in enumerate(texts)], items


def by_loop(rows, items, length, coverage):
    found = {}
    for doc_id, text, _ in rows:
        words, hit, names = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            window = max(1, min(length, -int(-coverage * len(item) // 1)))
            windows = {tuple(item[i:i + window]) for i in range(len(item) - window + 1)}
            for i in range(len(words) - window + 1):
                if tuple(words[i:i + window]) in windows:
                    hit |= set(range(i, i + window))
                    names.add(str(item_id))
        found[doc_id] = (len(words), len(hit), sorted(names))
    return found


@pytest.mark.parametrize("length, coverage, most", [(10, 1.0, 3), (4, 0.5, 8)])
def test_hits_equal_a_search_for_every_window(spark, stored, monkeypatch, length, coverage, most):
    from cardledger.llm import decontamination

    # Several blocks of items, and items in several pieces.
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 7)
    rows, items = texts_and_items(length, most)
    found = contamination(stored(rows), spark.createDataFrame(items, "item_id long, text string"), length, coverage)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == by_loop(rows, items, length, coverage)


def test_hit_words_are_cut_out_and_all_else_stays(spark, stored):
    items = spark.createDataFrame([(1, "one two three four five"), (2, "näh")], "item_id long, text string")
    rows = [(1, "Ö. One two, THREE four five! six", None), (2, "one two three four", None), (3, None, None), (4, "Näh", None),
            (5, "", None), (6, "a näh b näh", None)]
    cut = decontaminated(stored(rows), items, length=4)
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: "Ö. ! six", 2: "", 3: None, 4: "", 5: "", 6: "a  b "}
    assert cut.columns == stored(rows).columns


def test_empty_tables(spark, stored):
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(stored([]), items).count() == 0
    assert [r["n_hit"] for r in contamination(stored([(1, "a", None)]), items).collect()] == [0]


def test_the_automaton_finds_the_longest_common_sequences():
    rng = random.Random(5)
    item = [rng.choice("ab") for _ in range(200)]
    text = [rng.choice("ab") for _ in range(200)]
    got = {(a, b) for a, b, _ in SuffixAutomaton([("x", 8, item)]).hits(text)}
    joined = re.compile("(?=(" + "|".join({"".join(item[i:i + 8]) for i in range(193)}) + "))")
    assert got == {(m.start(), m.start() + 8) for m in joined.finditer("".join(text))}
