"""Personal data, quality, mixing and neighbours on small made-up tables."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cardledger.llm import mixing, neighbours, quality
from cardledger.llm.private_data import private_spans
from cardledger.llm.weak_labels import posteriors

FORMS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
]
#: Made-up addresses and numbers, and text that nearly looks like them.
PARTS = ["a@b.com", "_x@y.zz", "1.2.3.4", "256.1.1.1", "001.2.3.4.5.6.7.8", ".", "@", "é😀", " ", "-", "+1 (297) 555-8151",
         "4111 1111 1111 1111", "0", "12", "+", "%", "call 415-555-2671", "x [at] y.com", "\n", "..", "١", "+4(4)"]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_certain_spans_equal_plain_searches(stored):
    rng = random.Random(3)
    texts = {i: "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 14))) for i in range(800)} | {-1: None, -2: "", -3: "1 " * 20_000}
    got = {r["doc_id"]: r for r in private_spans(stored([(d, t, None) for d, t in texts.items()])).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts.items():
        expected = sorted((m.start(), k, m.end()) for k, (_, form, valid) in enumerate(FORMS) for m in re.finditer(form, text or "") if valid(m.group()))
        certain = [(s["start"], s["rank"], s["end"]) for s in got[doc_id]["certain"]]
        assert certain == expected, text
        assert all(a["end"] <= s or a["start"] >= e for a in got[doc_id]["added"] for s, _, e in certain)


def test_one_text_may_hold_very_many_spans(stored):
    # Made-up addresses and numbers.
    part = "write a@b.com or call 415-555-2671, é "
    times = 50_000
    (got,) = private_spans(stored([(1, part * times, None)] + [(2 + i, "call 415-555-2671", None) for i in range(20)])).filter("doc_id = 1").collect()
    assert [(s["start"], s["end"]) for s in got["certain"]] == [(6 + len(part) * i, 13 + len(part) * i) for i in range(times)]
    assert [s["start"] for s in got["added"]] == [part.index("415") + len(part) * i for i in range(times)]


def test_reliable_labellers_outvote_a_careless_one():
    counts = {(1, 1, -1): 300, (1, 1, 1): 300, (-1, -1, 1): 300, (-1, -1, -1): 300}
    chances = posteriors(counts)
    assert chances[1, 1, -1] > 0.9 and chances[-1, -1, 1] < 0.1


def test_quality_tells_prose_from_junk(stored):
    rng = random.Random(1)

    def prose():
        return " ".join(rng.choice(["the", "of", "and", "river", "stone", "walked", "over", "bridge", "light,", "evening."]) for _ in range(60))

    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "%%% "), lambda t: t.replace(" ", " | "), lambda t: " ".join(w + " " + w + " " + w for w in t.split())]
    rows = [(i, prose() if i % 5 else junk[i // 5 % 4](prose()), None) for i in range(400)] + [(1000, None, None), (1001, "", None), (1002, "!!", None)]
    got = {r["doc_id"]: r["kept"] for r in quality.quality(stored(rows)).collect()}
    right = sum(got[i] == bool(i % 5) for i in range(400))
    assert right >= 392 and got[1000] and got[1001] and got[1002]
    assert {r["doc_id"] for r in quality.good(stored(rows)).collect()} == {d for d, kept in got.items() if kept}


def test_short_junk_goes_and_short_prose_stays(stored):
    prose = "the river and the old stone bridge lay in the evening light, and we walked over it of an evening"
    # Made-up junk.
    junk = ["stone*** river$$$ and&&& light###", "Bridge | walked | evening. |", "%%% light***"]
    short = ["Light over the bridge.", "Evening,", "We walked over stone bridges."]
    rows = [(i, prose.replace(" ", "%%% ") if i % 5 == 0 else prose, None) for i in range(200)]
    rows += [(1000 + i, text, None) for i, text in enumerate(junk)] + [(2000 + i, text, None) for i, text in enumerate(short)]
    got = {r["doc_id"]: r["kept"] for r in quality.quality(stored(rows)).collect()}
    assert [got[1000 + i] for i in range(3)] == [False] * 3 and [got[2000 + i] for i in range(3)] == [True] * 3


def test_profiles_cover_whole_texts_and_weigh_the_same_in_pieces(monkeypatch):
    monkeypatch.setattr(quality, "PIECE", 50)
    weights = np.random.default_rng(1).normal(size=1 << quality.TRIPLES_BITS)
    for text in (b"", b"ab", b"abc", b"the river and the old stone bridge " * 9):
        data = np.frombuffer(text, dtype=np.uint8)
        expected = np.zeros(len(weights))
        for i in range(len(text) - 2):
            expected[quality.triples(data[i:i + 3])[0]] += 1 / (len(text) - 2)
        assert np.allclose(quality.profile(data), expected) and abs(quality.weighed(data, weights) - expected @ weights) < 1e-9


def test_the_classifier_learns_the_letters_of_junk(stored):
    rng = random.Random(6)
    words = "the of and river stone walked over bridge light evening".split()
    # Made-up junk, whose odd words come with clear signs here.
    odd = ["zqx*vkj", "qxzv", "xkqz", "vqzk"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(50)), None) for i in range(300)]
    rows += [(1000 + i, " ".join(rng.choice(odd) for _ in range(50)) + " zqx*vkj" * 20, None) for i in range(100)]
    docs = stored(rows).select("doc_id", "text")
    scorer = quality.fit(docs, quality.measured(docs).select("row.doc_id", "measures"))
    # New texts without any sign: only their letters tell them apart.
    junk, prose = (quality.weighed(np.frombuffer(text, dtype=np.uint8), scorer.triples) for text in (b"qxzv xkqz vqzk qxzv", b"stone bridge river light"))
    assert junk < prose - 0.5


def test_mix_meets_capped_targets_and_repeats_itself(stored):
    rng = random.Random(2)
    sizes = {"a": 9000, "b": 40, "c": 3000, None: 2000, "empty": 0}
    rows = []
    for source, size in sizes.items():
        while size > 0:
            n = min(size, rng.randint(1, 700))
            rows.append((len(rows), "w " * n, source))
            size -= n
        rows += [(10_000 + len(rows), None, source)]
    got = mixing.taken_words(stored(rows)).collect()
    taken, target = defaultdict(int), {}
    source_of = {d: s for d, _, s in rows}
    for r in got:
        assert r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[source_of[r["doc_id"]]]
        taken[source_of[r["doc_id"]]] += r["taken"]
        target[source_of[r["doc_id"]]] = r["target"]
    # Weights by name: a 1, b 2, c 3, empty 1, null 2; b stops at 120 words, empty at none.
    rest = sum(sizes.values()) - 120
    expected = {"a": rest / 6, "b": 120, "c": rest / 2, "empty": 0, None: rest / 3}
    assert all(abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - expected[s]) <= 1 for s in sizes)
    again = mixing.taken_words(stored(rows)).collect()
    assert {(r["doc_id"], r["taken"]) for r in got} == {(r["doc_id"], r["taken"]) for r in again}


def test_every_index_has_its_own_place():
    for n in (1, 2, 3, 7, 100):
        assert sorted(mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 5))) == list(range(n))


def test_neighbours_reach_nine_of_ten(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1500, 16))
    vectors[:40] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(dict)
    for r in neighbours.nearest(df, df.filter("vec_id % 50 = 0")).collect():
        got[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    found = 0
    assert sorted(got) == list(range(0, 1500, 50))
    for query, ranks in got.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        found += len(set(np.lexsort((np.arange(1500), distance))[:10]) & {v for v, _ in ranks.values()})
        assert sorted(ranks) == list(range(1, 11)) and all(abs(s - distance[v]) < 1e-9 for v, s in ranks.values())
    assert found >= 0.9 * 10 * len(got)
    assert [got[0][k][0] for k in range(1, 11)] == list(range(1, 11))


@pytest.fixture(params=["true", "false"])
def coalescing(spark, request):
    option = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(option)
    spark.conf.set(option, request.param)
    yield
    spark.conf.set(option, before)


def test_neighbours_are_exact_however_blocks_are_dealt_to_tasks(spark, coalescing):
    rng = np.random.default_rng(11)
    # Far apart along one direction, which every tree then follows, and far from the origin.
    vectors = rng.normal(size=(3000, 96)) + 50
    vectors[:, 0] += rng.normal(size=3000) * 12
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, df.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert got[query] == np.lexsort((np.arange(3000), distance))[:10].tolist()


def test_empty_tables(spark, stored):
    docs = stored([])
    assert [f(docs).count() for f in (private_spans, quality.quality, quality.good, mixing.taken_words)] == [0] * 4
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, none).count() == 0
