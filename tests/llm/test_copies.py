"""Exact copies, near copies and repeated passages against plain loops over small made-up texts."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardledger.llm import near_duplicates as near, repeated_passages
from cardledger.llm.exact_dedup import exact_duplicates
from cardledger.llm.near_duplicates import near_duplicates
from cardledger.llm.repeated_passages import without_repeats
from cardledger.llm.shared import numbered

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", " \t", "One two", "ONE two", "É", "é", "x" * 900, "y" * 200, "y" * 200, "z" * 201]


def edited_texts(seed, n):
    """Made-up texts, most of them edited copies of a few."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    bases = [[rng.choice(words) for _ in range(rng.randint(3, 90))] for _ in range(15)]
    texts = []
    for _ in range(n):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            at = rng.randrange(len(text))
            text[at:at + 1] = rng.choice([[rng.choice(words)], [text[at], "New"]])
        texts.append(" \n".join(text))
    return texts


def documents(seed, n=250):
    return [(3 * i, text, None) for i, text in enumerate([*edited_texts(seed, n), *ODD])]


def test_exact_duplicates_keep_the_largest_id(stored):
    rows = documents(1)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(stored(rows)).collect()}
    assert got == {d: (max(g), len(g), d == max(g)) for g in groups.values() for d in g}


def test_of_rows_that_repeat_id_and_text_one_is_kept(stored):
    got = exact_duplicates(stored([(1, "a", None), (1, "A", None), (None, "a", None), (None, None, None)])).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def test_no_copy_is_lost_when_files_are_split_anew_between_reads(spark, stored):
    rows = documents(4)
    docs = stored(rows)
    split = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    found = exact_duplicates(docs)
    try:
        for name, value in split.items():
            spark.conf.set(name, value)
        got = found.collect()
        again = {r["row"]: r["doc_id"] for r in numbered(docs, F.col("doc_id")).collect()}
    finally:
        for name in split:
            spark.conf.unset(name)
    assert sum(r["kept"] for r in got) == len({(text or "").translate(LOWER) for _, text, _ in rows})
    assert {r["row"]: r["doc_id"] for r in got} == again and len(again) == len(rows)


def test_rows_of_any_source_have_their_own_numbers(spark, stored):
    docs = stored(documents(5, 20))
    path = docs.inputFiles()[0]
    for source in (docs.filter("doc_id > 9"), docs.union(docs), spark.range(9).withColumnRenamed("id", "doc_id"), spark.read.parquet(path, path)):
        rows = [r["row"] for r in numbered(source, F.col("doc_id")).collect()]
        assert sorted(rows) == list(range(source.count()))


def components_by_loop(texts, n=5):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    name = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {d: new if c == old else c for d, c in name.items()}
    return {d: (len(sets[d]), name[d]) for d in sets}


def test_near_duplicates_equal_comparing_all_pairs(stored):
    rows = documents(2)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(stored(rows)).collect()}
    assert got == components_by_loop({d: t for d, t, _ in rows})


def test_members_far_from_their_group_s_head_keep_their_links(stored):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(4000)]
    chains = []
    for _ in range(4):
        # Each text differs a little from the one before, so a chain leads far away from where it began.
        text = [rng.choice(words) for _ in range(120)]
        for step in range(25):
            at = rng.randrange(len(text) - 8)
            text = text[:at] + [rng.choice(words) for _ in range(rng.randint(1, 9))] + text[at + rng.randint(1, 9):]
            chains.append(" ".join(text))
    common = " ".join(rng.choice(words) for _ in range(60))
    chains += [f"{common} {' '.join(rng.choice(words) for _ in range(rng.randint(1, 30)))}" for _ in range(60)]
    rng.shuffle(chains)
    rows = [(i, text, None) for i, text in enumerate(chains)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(stored(rows)).collect()}
    assert got == components_by_loop({d: t for d, t, _ in rows})


def test_texts_almost_similar_to_a_large_group_keep_their_links(stored, monkeypatch):
    monkeypatch.setattr(near, "FOLLOWERS", 2)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    # Made-up copies: a few changed words leave a copy similar to the base, five to seven do not. Half of the changes are shared.
    texts = [" ".join(base)]
    for changes in [1, 2, 3, 5, 6, 7] * 30:
        places = rng.sample(range(2, 150, 9), changes)
        texts.append(" ".join(rng.choice([f"changed{i}", f"new{rng.random()}"]) if i in places else word for i, word in enumerate(base)))
    got = near_duplicates(stored([(i, text, None) for i, text in enumerate(texts)])).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components_by_loop(dict(enumerate(texts)))


def test_a_text_not_similar_to_its_head_is_looked_up_only_by_what_the_head_lacks():
    head, beyond = np.arange(1, 101, dtype=np.uint64) << np.uint64(20), np.arange(201, 301, dtype=np.uint64) << np.uint64(20)
    texts = [np.concatenate([head[:70], beyond[:30]]), np.concatenate([head[:95], beyond[:5]])]
    pairs = pa.record_batch({"a": [1, 2], "b": [0, 0], "set_a": [t.tobytes() for t in texts], "set_b": [head.tobytes()] * 2})
    far, close = pa.Table.from_batches(near._beside(75, np.zeros(near.SLOTS))(iter([pairs]))).to_pylist()
    known = set(near._rare_first(head, near._ranks(np.zeros(near.SLOTS))).view(np.int64).tolist())
    assert (far["similar"], len(far["grams"]), len(known & set(far["grams"]))) == (False, 26, 0)
    assert (close["similar"], len(close["grams"]), len(known & set(close["grams"]))) == (True, 26, 21)


def without_repeats_by_loop(rows):
    texts = {d: (t or "").encode() for d, t, _ in rows}
    counts = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    expected = {}
    for doc_id, text in texts.items():
        covered = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            covered[i:i + 200] |= counts[text[i:i + 200]] > 1
        spans = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        expected[doc_id] = (len(text), int(covered.sum()), spans, np.frombuffer(text, np.uint8)[~covered].tobytes())
    return expected


def cut_texts(df):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in df.collect()}


#: Texts that repeat themselves in steps of 1 to 250 bytes, and parts of them in other texts.
PERIODIC = ["-" * 700, "a" + "-" * 230 + "b", "ab" * 300, "x" + "ab" * 150 + "y", "0123456789" * 60, "z" * 201 + "0123456789" * 21,
            "".join(map(chr, range(33, 120))) * 9, "".join(map(str, range(90))) * 4, "q" * 199 + "r" + "q" * 200]


def test_repeated_passages_equal_counting_all_of_them(stored, monkeypatch):
    rows = documents(3, 60) + [(900 + i, text, None) for i, text in enumerate(PERIODIC)]
    docs, expected = stored(rows), without_repeats_by_loop(rows)
    assert cut_texts(without_repeats(docs)) == expected
    # Windows that cut nearly every text.
    monkeypatch.setattr(repeated_passages, "WINDOW", 150)
    assert cut_texts(without_repeats(docs)) == expected


def test_passages_are_cut_from_the_right_texts_when_files_are_split_anew(spark, stored):
    rows = documents(7, 60)
    found = without_repeats(stored(rows))
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert cut_texts(found) == without_repeats_by_loop(rows)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_long_text_of_one_letter_goes_at_once(stored):
    rows = [(1, "a" * 2_000_000, None), (2, "b" + "a" * 200, None), (3, "a" * 199, None)]
    assert cut_texts(without_repeats(stored(rows))) == {1: (2_000_000, 2_000_000, 1, b""), 2: (201, 200, 1, b"b"), 3: (199, 0, 0, b"a" * 199)}


def test_empty_tables_have_no_copies(stored):
    docs = stored([])
    assert [f(docs).count() for f in (exact_duplicates, near_duplicates, without_repeats)] == [0, 0, 0]
