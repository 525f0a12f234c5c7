"""Find every passage of a given length that stands more than once in a corpus.

All suffixes of all texts, compared only to the threshold length, would sort
into groups of which those with several members are exactly the repeated
passages. The sort here goes by most significant digits, and a suffix leaves
it as soon as it is alone in its group:

1. The first digit is a short gram inside the passage, the one with the
   smallest hash. Neighbouring passages share it, so a whole run of them takes
   part as one row.
2. The next digit is what all passages of a block of the run have in common.
3. The last digit is the passage itself.

In each pass rows that are alone with their digit leave. Where the whole text
of a row repeats, so do all its passages, and the row is settled. Only rows that
share the digit and differ elsewhere go on, one for each distinct text.

Digits are 64-bit fingerprints, and two of them must agree. Groups are counted
by partial sums, whatever their size, and of the texts only those that have
rows in the later passes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.batches import joined, slices
from cardledger.llm.fingerprints import Fingerprints
from cardledger.llm.shared import Workspace, in_files, likely_among, numbered

LENGTH = 200
#: Bytes of the gram that stands for a run of passages.
GRAM = 32
#: Neighbouring passages that make up a block in the second pass.
BLOCK = 16
#: Passages looked at together, which take about 100 MB; longer texts are looked at in several windows.
WINDOW = 1_000_000


def smallest_grams(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of so many neighbouring hashes, the place of the smallest, the last if several are.

    Windows double in width; two overlapping ones make up the width asked for.
    """
    place, best, width = np.arange(len(hashes)), hashes, 1

    def merge(shift: int) -> None:
        nonlocal place, best
        later = best[shift:] <= best[:-shift]
        place = np.where(later, place[shift:], place[:-shift])
        best = np.where(later, best[shift:], best[:-shift])

    while 2 * width <= window:
        merge(width)
        width *= 2
    if width < window:
        merge(window - width)
    return place


def windows(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of ``data`` that hold every passage once, each with where it begins and the texts' bounds in it.

    A run that a window's end cuts in two is compared in the later passes, like any runs that differ.
    """
    for at in range(0, len(data), WINDOW):
        part = data[at:at + WINDOW + length - 1]
        yield at, part, np.clip(ends - at, 0, len(part))


def runs(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[Fingerprints, dict[str, np.ndarray]]:
    """Runs of neighbouring passages that share their smallest gram: ``doc, gram, first, last, place``.

    ``first`` and ``last`` are where the run's passages begin in ``data``, ``place`` is where the gram does.
    """
    prints = Fingerprints(data)
    at = np.arange(max(0, len(data) - gram + 1))
    hashes = prints.of(at, at + gram)
    window = length - gram + 1
    place = smallest_grams(hashes, window) if len(hashes) >= window else np.zeros(0, dtype=np.int64)
    start = np.arange(len(place))
    doc = np.searchsorted(ends, start, side="right") - 1
    inside = start + length <= ends[doc + 1]
    first = inside & np.concatenate([[True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])]) if len(place) else inside
    last = np.concatenate([first[1:] | ~inside[1:], [True]]) & inside if len(place) else inside
    begin = start[first]
    return prints, {"doc": doc[first], "gram": hashes[place[begin]], "first": begin, "last": start[last], "place": place[begin]}


def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a batch's texts, the texts' bounds among them, and their rows."""
    texts = batch["text"].cast(pa.binary())
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])
    return joined(texts, "u1"), ends, batch["row"].to_numpy()


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


ITEM = "row long, run int, place int, key long, whole long, first int, last int"


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return numbered(docs, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select("row", "text")


def repeating(doc: np.ndarray, first: np.ndarray, last: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in a row that all have the same text, as in a long line of dashes.

    Returns which runs stand inside such a series, and the first and last run inside of each. Its two ends, which
    stay, show the series to the rest of the corpus; what is between them certainly repeats.
    """
    same = np.zeros(len(doc) + 1, dtype=bool)
    same[1:-1] = (whole[1:] == whole[:-1]) & (doc[1:] == doc[:-1]) & (first[1:] == last[:-1] + 1)
    inside = same[:-1] & same[1:]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    return inside, edges[::2], edges[1::2] - 1


def _first_digits(length: int, gram: int):
    """A row per run. Rows without a key are settled: all their passages repeat."""

    def first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, ends, rows = flat(batch)
            for at, part, bounds in windows(data, ends, length):
                prints, run = runs(part, bounds, length, gram)
                doc, first, last = run["doc"], run["first"], run["last"]
                whole = prints.of(first, last + length)
                inside, begin, end = repeating(doc, first, last, whole)
                key = pa.array(run["gram"].view(np.int64), mask=inside)
                last[begin] = last[end]
                inside[begin] = False
                kept = pa.array(np.flatnonzero(~inside))
                base = ends[doc] - at
                place = pa.array((first - base).astype(np.int32))
                yield pa.record_batch({
                    "row": pa.array(rows[doc]), "run": place, "place": pa.array((run["place"] - base).astype(np.int32)), "key": key,
                    "whole": _signed(whole), "first": place, "last": pa.array((last - base).astype(np.int32)),
                }).take(kept)

    return first_digits


def _later_digits(length: int, gram: int, block: int):
    """Cuts rows, given with the text from their first to the end of their last passage, into blocks of passages."""

    def later_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=WINDOW):
            first, last, place = (batch[c].to_numpy().astype(np.int64) for c in ("first", "last", "place"))
            prints = Fingerprints(joined(batch["text"], "u1"))
            base = np.concatenate([[0], np.cumsum(last - first + length)])[:-1] - first
            # Blocks are counted from the gram, so that equal passages fall into equal blocks.
            lowest, highest = (place - last) // block, (place - first) // block
            n = highest - lowest + 1
            item = np.repeat(np.arange(len(first)), n)
            number = lowest[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
            latest = place[item] - number * block
            begin, end = np.maximum(first[item], latest - block + 1), np.minimum(last[item], latest)
            at = base[item]
            key = prints.of(at + latest, at + latest - block + 1 + length)
            whole = prints.of(at + begin, at + end + length)
            if block == 1:
                whole = prints.of(at + place[item], at + place[item] + gram)
            yield pa.record_batch({
                "row": batch["row"].take(pa.array(item)), "run": batch["run"].take(pa.array(item)),
                "place": batch["place"].take(pa.array(item)), "key": _signed(key), "whole": _signed(whole),
                "first": pa.array(begin.astype(np.int32)), "last": pa.array(end.astype(np.int32)),
            })

    return later_digits


def _settle(work: Workspace, items: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose whole text repeats, and rows that share their key only; of the latter one per distinct text."""
    place = ["row", "first", "last"]
    sure = work.store(items.filter("key is null").select(*place), f"{name}-sure")
    groups = items.filter("key is not null").groupBy("key").agg(F.min("whole").alias("low"), F.max("whole").alias("high"), F.count(F.lit(1)).alias("n"))
    groups = work.store(groups.filter("n > 1").select("key", (F.col("low") == F.col("high")).alias("alike")), f"{name}-groups")
    shared = work.store(items.join(groups, "key"), f"{name}-shared")
    mixed = shared.filter("not alike")
    # If a row gives its text twice here, the text does repeat, and all is well.
    wholes = mixed.groupBy("key", "whole").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("giver"))
    mixed = work.store(mixed.join(work.store(wholes, f"{name}-wholes"), ["key", "whole"]), f"{name}-mixed")
    settled = sure.union(shared.filter("alike").select(*place)).union(mixed.filter("n > 1").select(*place))
    return settled, mixed.filter("row = giver").select("row", "run", "place", "first", "last")


def repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, block: int = BLOCK,
                      text_col: str = "text") -> DataFrame:
    """Rows of ``row, begin, end``: bytes of a text that repeated passages cover.

    A byte is covered if a string of ``length`` bytes around it begins anywhere
    else too, in this or another text. ``end`` is exclusive, and rows may
    overlap. ``row`` is the text's number in ``docs`` by :func:`~cardledger.llm.shared.numbered`;
    ``docs`` is read several times and should be a table in storage. Null and
    short texts have no passages; repeated rows repeat all of their text.
    """
    work = Workspace(docs.sparkSession, "passages")
    texts = _texts(docs, text_col)
    items = work.store(texts.mapInArrow(_first_digits(length, gram), ITEM), "runs")
    found, left = _settle(work, items, "runs")
    work.drop("runs")
    # The later passes need the text of what is left only.
    part = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + length)
    left = work.store(likely_among(texts, left, "row").join(left, "row").withColumn("text", part), "texts")
    blocks, left_blocks = _settle(work, left.mapInArrow(_later_digits(length, gram, block), ITEM), "blocks")
    cut = F.substring("text", F.col("b.first") - F.col("r.first") + 1, F.col("b.last") - F.col("b.first") + length)
    passages = left_blocks.alias("b").join(left.alias("r"), ["row", "run"]).select(
        "row", "run", "b.place", "b.first", "b.last", cut.alias("text"))
    single, _ = _settle(work, passages.mapInArrow(_later_digits(length, gram, 1), ITEM), "passages")
    return found.union(blocks).union(single).select("row", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``, with all repeated passages cut out.

    ``kept`` holds the remaining bytes; a cut may fall inside a character.
    ``n_spans`` counts the stretches removed. A null text counts as empty.
    """
    docs = in_files(docs)
    covered = repeated_passages(docs, length, text_col=text_col)
    # Series of equal runs come as one, so a text has no more than one for every few dozen bytes.
    spans = Workspace(docs.sparkSession, "passages").store(
        covered.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")), "spans")
    texts = numbered(docs, F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    clean = likely_among(texts, spans, "row", others=True).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"))
    cut = likely_among(texts, spans, "row").join(spans, "row", "left").select("doc_id", "text", "spans")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return clean.union(cut.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data, kept, done, removed, n = text.as_py(), [], 0, 0, 0
            for span in spans.as_py() or ():
                if span["begin"] > done or not n:
                    kept.append(data[done:span["begin"]])
                    done, n = span["begin"], n + 1
                if span["end"] > done:
                    removed, done = removed + span["end"] - done, span["end"]
            rows.append((len(data), removed, n, b"".join([*kept, data[done:]])))
        size, removed, n, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                               "n_spans": pa.array(n, pa.int64()), "kept": pa.array(kept, pa.binary())})
