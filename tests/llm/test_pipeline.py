"""The corpus pipeline, stage by stage, on made-up documents with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from cardledger.session import scratch_dir

WORDS = "the of and to in river stone bridge evening light walked over old garden window letter winter harbour road was on that".split()
#: Null, empty, blank and very long texts, and a row that repeats id and text.
ODD = [(900, None, None), (901, "", "a"), (902, " \n", "b"), (903, None, "a"), (904, "the old garden " * 60_000, "a"), (905, "Tie", "b"), (905, "Tie", "b")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def rows_of(df):
    return Counter((r["doc_id"], r["text"], r["source"]) for r in df.collect())


def test_junk_goes_and_every_clean_document_stays(spark, stored):
    rng = random.Random(1)
    clean = [(i, prose(rng, 60), "a") for i in range(200)] + ODD[:4]
    # Made-up junk.
    junk = [(300 + i, prose(rng, 60).replace(" ", "%%% "), "a") for i in range(40)]
    docs = stored(clean + junk)
    kept = pipeline.keep_good(spark, docs, "")
    assert kept.columns == docs.columns and rows_of(kept) == Counter(clean)


def test_of_equal_texts_the_largest_id_stays(spark, stored):
    docs = stored([(1, "One text", "a"), (7, "ONE text", "b"), (3, "one text", "a"), (4, "another", "a"), *ODD])
    kept = pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert rows_of(kept) == Counter([(7, "ONE text", "b"), (4, "another", "a"), ODD[2], ODD[3], ODD[4], ODD[5]])


def test_one_of_each_group_of_near_copies_stays(spark, stored):
    rng = random.Random(2)
    groups = [[text, text + " more", "New " + text] for text in (prose(rng, 80) for _ in range(30))]
    rows = [(10 * g + i, text, "a") for g, texts in enumerate(groups) for i, text in enumerate(texts)]
    docs = stored(rows + ODD)
    kept = pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert Counter(d // 10 for d in ids if d < 900) == Counter(range(30))
    assert {d: n for d, n in ids.items() if d >= 900} == {d: 1 for d in range(900, 906)}


def test_mixed_sources_come_near_their_weights_with_whole_documents(spark, stored):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(5, 40)), "a" if i % 3 else "b") for i in range(900)]
    docs = stored(rows + ODD[:4])
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    times, known = rows_of(mixed), set(rows)
    assert set(times) <= known and max(times.values()) <= 3
    words = Counter()
    for (_, text, source), n in times.items():
        words[source] += n * len(text.split())
    # Weights by name: a 1, b 2, null 3 without words.  b is a third of all words and may double.
    total = sum(len(text.split()) for _, text, _ in rows)
    assert abs(words["a"] - total / 3) < 0.05 * total and abs(words["b"] - 2 * total / 3) < 0.05 * total


def test_all_stages_together(spark, stored):
    rng = random.Random(4)
    folder = scratch_dir(spark, "corpus")
    texts = [prose(rng, 70) for _ in range(60)]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts + texts[:20] + [t + " end" for t in texts[20:40]])]
    stored(rows + ODD).write.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder).collect()
    filled = Counter()
    for piece in pieces:
        filled[piece["sequence_id"]] += piece["length"]
    assert max(filled.values()) <= 2048
    # Of each text one copy is left, and the mix takes some of them.
    left = {r["doc_id"] for r in pieces} - {d for d, _, _ in ODD}
    assert left and len({texts.index(rows[d][1].removesuffix(" end")) for d in left}) == len(left)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, stored, stage):
    assert stage(spark, stored([]), "").count() == 0
