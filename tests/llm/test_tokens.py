"""Packing and token files lose no id: every document's ids are found again."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardledger.llm import matrices, packing
from cardledger.llm.batches import slices
from cardledger.llm.token_files import count_tokens
from cardledger.llm.tokens import WordEncoder
from cardledger.session import scratch_dir

LENGTH = 64
TEXTS = [None, "", "  ", "It's <|endoftext|> A<|ENDOFTEXT|>b 'S x.'s é. É b ΑΣ. a,b.c 12.5%", "😀a.b!?c", "\x00a\x0bb\x1cc", "word " * 500]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made_up = [" ".join(rng.choice(["the", "Ofer,", "thing.", "12", "ß"]) for _ in range(rng.randint(0, 120))) for _ in range(60)]
    return [(i, text, None) for i, text in enumerate(TEXTS + made_up)]


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    return {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for d, t, _ in rows}


def test_words_encoded_once_give_the_ids_of_whole_texts(rows, ids):
    texts = pa.record_batch({"text": pa.array([t for _, t, _ in rows])})
    encoder, at = WordEncoder(packing.default_tokenizer()), 0
    for part in slices([texts], size=500):
        found, ends = encoder.encode(part["text"])
        for i in range(part.num_rows):
            assert found[ends[i]:ends[i + 1]].tolist() == ids[at][:-1]
            at += 1
    assert at == len(rows)


def test_packed_pieces_fill_sequences_without_gaps(stored, rows, ids):
    pieces = packing.pack(stored(rows), packing.default_tokenizer(), LENGTH)
    back, places = defaultdict(dict), defaultdict(list)
    for r in pieces.collect():
        back[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in back.items()} == ids
    for number, spans in places.items():
        assert [o for o, _ in sorted(spans)] == np.cumsum([0, *(n for _, n in sorted(spans))]).tolist()[:-1]
        assert sum(n for _, n in spans) == LENGTH or number == max(places)
    whole = packing.sequences(pieces, LENGTH).collect()
    assert len(whole) == len(places) and {len(r["ids"]) for r in whole} == {4 * LENGTH}


def test_packed_matrices_hold_every_document(stored, rows, ids):
    back = defaultdict(dict)
    for r in matrices.packed_matrices(stored(rows), packing.default_tokenizer(), LENGTH).collect():
        matrix, positions = np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["positions"], "<u2")
        assert len(matrix) == len(positions) == LENGTH
        for doc_id, start, a, b in zip(r["doc_ids"], r["starts"], r["segments"][:-1], r["segments"][1:], strict=True):
            back[doc_id][start] = matrix[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in back.items()} == ids


def test_best_fit_takes_the_fullest_row_with_room():
    rows, used = matrices.best_fit(np.array([2, 7, 3, 6, 4, 1]), 10)
    assert rows.tolist() == [2, 0, 0, 1, 1, 2] and used == 3


def test_token_files_are_counted_across_blocks(spark):
    folder, end = scratch_dir(spark, "flat"), 9
    # Made-up ids; the last document is not closed.
    counts = [1, 1, 30, 2, 8, 17, 3]
    data = b"".join(b"\x01\x00" * (n - 1) + bytes([end, 0]) for n in counts) + b"\x01\x00" * 5
    spark.createDataFrame([(data[:-1].decode("latin-1"),)], "value string").write.option("encoding", "ISO-8859-1").option("lineSep", "\0").text(folder)
    got = count_tokens(spark, folder, end, block_tokens=7).orderBy("start").collect()
    assert [(r["document"], r["tokens"], r["closed"]) for r in got] == [*((i, n, True) for i, n in enumerate(counts)), (7, 5, False)]
    assert [r["start"] for r in got] == np.cumsum([0, *counts]).tolist()


def test_token_files_may_be_larger_than_a_spark_row(spark, tmp_path):
    # Made-up ids: zeros, which take no disk, and three ends.
    places = [5, 700_000_000, 1_100_000_000]
    with open(tmp_path / "a b%20.bin", "wb") as file:
        for place in places:
            file.seek(2 * place)
            file.write(b"\x09\x00")
        file.truncate(2 * places[-1] + 9)
    got = count_tokens(spark, str(tmp_path), 9).orderBy("start").collect()
    assert [(r["document"], r["start"], r["tokens"], r["closed"]) for r in got] == [
        (0, 0, 6, True), (1, 6, 699_999_995, True), (2, 700_000_001, 400_000_000, True), (3, 1_100_000_001, 3, False)]


def test_empty_tables_pack_to_nothing(stored):
    assert packing.pack(stored([]), packing.default_tokenizer()).count() == 0
    assert matrices.packed_matrices(stored([]), packing.default_tokenizer()).count() == 0
