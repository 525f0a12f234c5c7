"""Find and cut out passages of test items that stand in training texts.

A suffix automaton holds every word sequence of the items. A text runs through
it word by word, and at each word the automaton knows the longest sequence
ending there that stands in an item too. Where that is as long as the limits
ask, the words are hit.

Most texts share no more than single words with the items. One pass over the
corpus therefore finds the runs of words whose neighbours are also neighbours
in some item, by a table of fixed size. Only these runs, which hold every
longer match, meet the automaton. Items are taken in blocks of bounded size, so
there may be any number of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.batches import slices
from cardledger.llm.shared import Workspace, in_files, likely_among, numbered
from cardledger.llm.words import ALPHANUMERIC, Words, chained, words_of

#: Words in a row that a text may not share with an item.
LENGTH = 10
#: Or this share of an item's words, if that is fewer.
COVERAGE = 1.0
#: Words of items in one automaton, which takes about 100 MB then.
BLOCK_WORDS = 250_000
#: Words of an item kept together; longer items are cut into overlapping pieces.
PIECE_WORDS = 10_000
#: The table of neighbouring words has ``2 ** TABLE_BITS`` bits, 8 MB in all.
TABLE_BITS = 26

class SuffixAutomaton:
    """All sequences of words in some items, with the windows that count as hits.

    ``items`` are triples of an item's name, the words that make up a window of it, and its own words.
    A state stands for sequences that end at the same places; ``length`` is that of the longest, and
    ``link`` leads to the state of the next shorter ones.
    """

    def __init__(self, items: Sequence[tuple[str, int, list[str]]]):
        self.steps: list[dict[str, int]] = [{}]
        self.length, self.link = [0], [-1]
        for _, _, words in items:
            state = 0
            for word in words:
                state = self._add(state, word)
        #: Per state its windows: their length, and the items that have them.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, window, words in items:
            state = matched = 0
            for word in words:
                state, matched = self.steps[state][word], min(matched + 1, window)
                while self.length[self.link[state]] >= matched:
                    state = self.link[state]
                if matched == window:
                    self.windows.setdefault(state, {}).setdefault(window, set()).add(name)
        # The nearest state with windows on the way to the root, the state itself included.
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _new(self, length: int, link: int, steps: dict[str, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.length) - 1

    def _split(self, state: int, word: str) -> int:
        """The state for exactly one word more than ``state``, made out of the one that ``word`` leads to."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: str) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def hits(self, words: Sequence[str]) -> Iterator[tuple[int, int, set[str]]]:
        """Every window in ``words``: its first word, the word after its last, and the items that have it."""
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.steps[state]:
                continue
            state, matched = self.steps[state][word], matched + 1
            near = self.nearest[state]
            while near > 0:
                for window, names in self.windows[near].items():
                    if window <= matched:
                        yield at + 1 - window, at + 1, names
                near = self.nearest[self.link[near]]


def _pieces(length: int, coverage: float):
    """Cuts items into pieces that together hold all their windows."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = words_of(text)
                window = max(1, min(length, math.ceil(round(coverage * len(words), 6))))
                for at in range(0, max(0, len(words) - window + 1), PIECE_WORDS):
                    part = words[at:at + PIECE_WORDS + window - 1]
                    rows.append((name, window, len(part), " ".join(part)))
            name, window, n, text = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch({"item_id": pa.array(name, pa.string()), "window": pa.array(window, pa.int32()),
                                   "n": pa.array(n, pa.int64()), "text": pa.array(text, pa.string())})

    return pieces


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places in the table for each word, and for each word with the one before it."""
    prints = words.prints()
    pairs = np.concatenate([np.zeros(min(1, len(prints)), np.uint64), chained(prints[:-1], prints[1:])])
    shift = np.uint64(64 - TABLE_BITS)
    return (prints >> shift).astype(np.int64), (pairs >> shift).astype(np.int64)


def _firsts(words: Words) -> np.ndarray:
    """The first word of each text that has any."""
    return words.bounds[:-1][np.diff(words.bounds) > 0]


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch["text"], ALPHANUMERIC)
        single, pair = _slots(words)
        slots = np.unique(np.concatenate([single, np.delete(pair, _firsts(words))]))
        yield pa.record_batch({"byte": pa.array((slots >> 3).astype(np.int32)),
                               "bits": pa.array((1 << (slots & 7)).astype(np.int32))})


def _neighbours(pieces: DataFrame) -> np.ndarray:
    """The table's bytes: a bit for each word of the items and each pair of neighbouring words."""
    table = np.zeros(1 << (TABLE_BITS - 3), dtype=np.uint8)
    bits = pieces.select("text").mapInArrow(_set_bits, "byte int, bits int")
    found = bits.groupBy("byte").agg(F.bit_or("bits").alias("bits")).toPandas()
    table[found["byte"]] = found["bits"]
    return table


RUN = "struct<first:long,begin:long,text:string>"


def _runs(table: np.ndarray, shortest: int):
    """Per text its number of words, and the runs of at least ``shortest`` words that the table lets pass.

    A run has the number of its first word, where that begins in the text's bytes, and the run's own text.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch["text"], ALPHANUMERIC)
            single, pair = (table[slots >> 3] >> (slots & 7) & 1 for slots in _slots(words))
            breaks = pair == 0
            breaks[_firsts(words)] = True
            first = np.flatnonzero(breaks)
            last = np.concatenate([first[1:], [len(words)]]) - 1 if len(first) else first
            keep = (last - first + 1 >= shortest) & ((last > first) | (single[first] == 1))
            first, last = first[keep], last[keep]
            doc = np.searchsorted(words.bounds, first, side="right") - 1
            texts = [words.data[a:b].tobytes().decode() for a, b in zip(words.begin[first], words.end[last])]
            run = pa.StructArray.from_arrays(
                [pa.array(first - words.bounds[doc]), pa.array(words.begin[first] - words.edges[doc]), pa.array(texts, pa.string())],
                ["first", "begin", "text"])
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "row": batch["row"], "doc_id": batch["doc_id"], "n_words": pa.array(np.diff(words.bounds)),
                "runs": pa.ListArray.from_arrays(pa.array(ends), run),
                "hit": pa.array([b""] * batch.num_rows, pa.binary()), "items": pa.array([[]] * batch.num_rows, pa.list_(pa.string())),
            })

    return runs


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, int, str], ...]) -> SuffixAutomaton:
    return SuffixAutomaton([(name, window, text.split(" ")) for name, window, text in items])


def _match(items: tuple[tuple[str, int, str], ...]):
    """Adds to each text the hits of a block of items. ``hit`` has a byte for each word of the text's runs."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for batch in batches:
            hit, found = batch["hit"].to_pylist(), batch["items"].to_pylist()
            for row in np.flatnonzero(np.diff(batch["runs"].offsets.to_numpy())):
                automaton = automaton or _automaton(items)
                runs = [words_of(run["text"].as_py()) for run in batch["runs"][int(row)]]
                marks = bytearray(hit[row] or sum(map(len, runs)))
                names, at = set(found[row]), 0
                for words in runs:
                    for begin, end, having in automaton.hits(words):
                        marks[at + begin:at + end] = b"\1" * (end - begin)
                        names |= having
                    at += len(words)
                hit[row], found[row] = bytes(marks), sorted(names)
            yield batch.set_column(4, "hit", pa.array(hit, pa.binary())).set_column(5, "items", pa.array(found, pa.list_(pa.string())))

    return match


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns marked words into places in the text's bytes."""
    for batch in batches:
        hits, spans = np.zeros(batch.num_rows, dtype=np.int64), [[]] * batch.num_rows
        for row, marks in enumerate(batch["hit"].to_pylist()):
            hits[row] = marks.count(1)
            if hits[row]:
                spans[row], at = [], 0
                for run in batch["runs"][row].as_py():
                    text = run["text"].encode()
                    places = [(m.start(), m.end()) for m in re.finditer(rb"[0-9a-z\x80-\xff]+", text)]
                    mark = np.frombuffer(marks, np.uint8)[at:at + len(places)]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], mark, [0]]).astype(np.int8)))
                    for a, b in zip(edges[::2], edges[1::2]):
                        spans[row].append({"begin": run["begin"] + places[a][0], "end": run["begin"] + places[b - 1][1]})
                    at += len(places)
        yield pa.record_batch({
            "row": batch["row"], "doc_id": batch["doc_id"], "n_words": batch["n_words"], "n_hit": pa.array(hits), "items": batch["items"],
            "spans": pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))})


def contamination(docs: DataFrame, items: DataFrame, length: int = LENGTH, coverage: float = COVERAGE,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``row, doc_id, n_words, n_hit, items, spans``.

    Words are runs of letters, digits and characters outside ASCII; A-Z count
    as a-z. A word is hit if it is part of ``length`` words in a row that an
    item has too, or of at least the share ``coverage`` of an item. ``items`` are the
    ids of the items found, as sorted strings, and ``spans`` the places of
    neighbouring hit words in the text's UTF-8 bytes, ``end`` exclusive.

    A null or empty text has no words; an item without words is never found, and its null id counts as empty.
    Repeated documents each give a row; repeated items count once by their id.
    ``row`` is the document's number by :func:`~cardledger.llm.shared.numbered`.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "decontamination")
    texts = items.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    pieces = work.store(texts.mapInArrow(_pieces(length, coverage), "item_id string, window int, n long, text string"), "pieces")
    size = pieces.agg(F.sum("n").alias("n"), F.min("window").alias("shortest")).first()
    rows = numbered(docs, F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_words long, runs array<{RUN}>, hit binary, items array<string>"
    found = rows.mapInArrow(_runs(_neighbours(pieces), size["shortest"] or 1), schema)
    found = work.store(found, "runs")
    blocks = -(-(size["n"] or 0) // BLOCK_WORDS)
    for block in range(blocks):
        here = pieces.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        # About BLOCK_WORDS words, whatever the number of items.
        held = tuple(sorted((r["item_id"] or "", r["window"], r["text"]) for r in here.collect()))
        found = found.mapInArrow(_match(held), schema)
        if block < blocks - 1:
            found = work.store(found, f"runs-{block}")
    return found.mapInArrow(_spans, f"row long, doc_id {kind}, n_words long, n_hit long, items array<string>, "
                                    "spans array<struct<begin:long,end:long>>")


def _without(text: Column, spans: Column) -> Column:
    """The text without the given places in its bytes."""
    data = text.cast("binary")

    def add(done: Column, span: Column) -> Column:
        piece = F.substring(data, (done["at"] + 1).cast("int"), (span["begin"] - done["at"]).cast("int"))
        return F.struct(span["end"].alias("at"), F.concat(done["kept"], F.array(piece)).alias("kept"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<binary>").alias("kept"))
    rest = F.aggregate(spans, start, add)
    kept = F.concat(rest["kept"], F.array(F.substring(data, (rest["at"] + 1).cast("int"), F.octet_length(data))))
    return F.array_join(F.transform(kept, lambda piece: piece.cast("string")), "")


def decontaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with all hit words cut out of their texts, and what stands between them; see :func:`contamination`.

    A text without hits stays as it is, null included. All columns are returned.
    """
    docs = in_files(docs)
    hit = contamination(docs, items, text_col=text_col, **limits).filter("n_hit > 0").select("row", "spans")
    hit = Workspace(docs.sparkSession, "decontamination").store(hit, "spans")
    rows = numbered(docs, F.struct("*").alias("doc"))
    clean = likely_among(rows, hit, "row", others=True).select("doc.*")
    rest = likely_among(rows, hit, "row").join(hit, "row", "left")
    text = F.col("doc").getField(text_col)
    cut = F.when(F.col("spans").isNull(), text).otherwise(_without(text, F.col("spans")))
    return clean.union(rest.select(F.col("doc").withField(f"`{text_col}`", cut).alias("doc")).select("doc.*"))
