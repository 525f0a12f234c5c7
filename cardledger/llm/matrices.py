"""Best-fit-decreasing packing of documents into rows of a fixed number of token ids.

Documents longer than a row are split without loss. The pieces of a run of
documents are placed longest first, each into the fullest row that still has
room for it; a segment tree over the free room finds that row in a few steps.
Runs are packed where they lie, so nothing is shuffled and memory is bounded
by the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.batches import binary_rows, slices
from cardledger.llm.packing import END_ID, LENGTH, RUN_BYTES, with_ends
from cardledger.llm.tokens import word_encoder


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, int]:
    """The row of each piece, and the number of rows; every length is from 1 to ``room``."""
    size = 1 << room.bit_length()
    open_rows: list[list[int]] = [[] for _ in range(room + 1)]
    #: Leaf ``size + c`` counts the open rows with ``c`` ids free; a node has the sum of its two children.
    tree = [0] * (2 * size)

    def change(free: int, by: int) -> None:
        node = size + free
        while node:
            tree[node] += by
            node >>= 1

    def least_at_or_above(need: int) -> int:
        node = size + need
        if tree[node]:
            return need
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < size:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - size
            node >>= 1
        return -1

    rows, used = np.empty(len(lengths), dtype=np.int64), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        free = least_at_or_above(need) if need < room else -1
        if free < 0:
            row, free, used = used, room, used + 1
        else:
            row = open_rows[free].pop()
            change(free, -1)
        rows[piece] = row
        if free > need:
            open_rows[free - need].append(row)
            change(free - need, 1)
    return rows, used


def packed_matrices(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, pad_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per packed sequence: ``part, run, row, doc_ids, starts, segments, ids, positions``.

    ``ids`` and ``positions`` are ``length`` little-endian unsigned 32-bit and
    16-bit numbers. ``segments`` holds 0 and the cumulative lengths of the
    row's pieces, as attention kernels take them; positions start again at 0
    with every piece, and are 0 in the padding. ``doc_ids`` and ``starts``
    tell of each piece its document and how many of its ids stand elsewhere
    before it. A null or empty text is a document of ``end_id`` alone; an
    empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, size=RUN_BYTES)):
            ids, ends = with_ends(*word_encoder(tokenizer).encode(batch["text"]), end_id)
            tokens = np.diff(ends)
            pieces = -(-tokens // length)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            size = np.minimum(tokens[doc] - start, length)
            row, used = best_fit(size, length)
            order = np.argsort(row, kind="stable")
            doc, start, size, row = doc[order], start[order], size[order], row[order]
            first = np.searchsorted(row, np.arange(used + 1))
            total = np.concatenate([[0], np.cumsum(size)])
            offset = total[:-1] - total[first[row]]
            within = np.arange(total[-1]) - np.repeat(total[:-1], size)
            place = np.repeat(row * length + offset, size) + within
            matrix = np.full(used * length, pad_id, dtype="<u4")
            matrix[place] = ids[np.repeat(ends[doc] + start, size) + within]
            positions = np.zeros(used * length, dtype="<u2")
            positions[place] = within
            # Each row's segments: a 0, then the ends of its pieces.
            segments = np.insert(offset + size, first[:-1], 0)
            lists = pa.array(first.astype(np.int32))
            bounds = np.arange(used + 1) * length
            yield pa.record_batch({
                "part": pa.array(np.full(used, batch["part"][0].as_py(), dtype=np.int32)),
                "run": pa.array(np.full(used, number, dtype=np.int32)),
                "row": pa.array(np.arange(used, dtype=np.int32)),
                "doc_ids": pa.ListArray.from_arrays(lists, batch["doc_id"].take(pa.array(doc))),
                "starts": pa.ListArray.from_arrays(lists, pa.array(start)),
                "segments": pa.ListArray.from_arrays(
                    pa.array((first + np.arange(used + 1)).astype(np.int32)), pa.array(segments.astype(np.int32))),
                "ids": binary_rows(matrix, bounds), "positions": binary_rows(positions, bounds),
            })

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.spark_partition_id().alias("part"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"part int, run int, row int, doc_ids array<{kind}>, starts array<long>, "
                                "segments array<int>, ids binary, positions binary")
