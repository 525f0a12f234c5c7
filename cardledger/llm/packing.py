"""Concatenate documents into one token stream and cut it into sequences of fixed length.

Nothing is shuffled. The first pass encodes every partition and stores its
ids and its token total; prefix sums over the totals give each partition its
place in the stream. The second pass cuts the stored ids at the sequences'
bounds. A document that crosses a bound gives a piece on either side, so only
the stream's last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.batches import binary_rows, joined, slices
from cardledger.llm.shared import Workspace
from cardledger.llm.tokens import word_encoder

LENGTH = 2048
END_ID = 1
#: Bytes of text encoded at a time. Larger than elsewhere, as looking up the known words has a fixed cost.
RUN_BYTES = 16_000_000
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """The word-end tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def with_ends(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the new bounds."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def encoded(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
            special: bool = True) -> DataFrame:
    """``doc_id, ids, tokens, before, part``: each text's ids and ``end_id`` as little-endian unsigned 16-bit numbers.

    ``before`` counts the ids before the document in its partition ``part``.
    Unless ``special``, strings that spell special tokens are ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in slices(batches, size=RUN_BYTES):
            ids, ends = with_ends(*word_encoder(tokenizer, special).encode(batch["text"]), end_id)
            tokens = np.diff(ends)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "ids": binary_rows(ids.astype("<u2"), ends), "tokens": pa.array(tokens),
                "before": pa.array(before + ends[:-1]), "part": batch["part"],
            })
            before += int(ends[-1])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.spark_partition_id().alias("part"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids binary, tokens long, before long, part int")


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers. A null or empty text is a document of ``end_id`` alone. Repeated
    rows are packed each time; an empty table gives no rows.
    """
    stored = Workspace(docs.sparkSession, "packing").store(encoded(docs, tokenizer, end_id, id_col, text_col), "ids")
    # One row per partition of the input: small at any scale, so one task may sum and all may read it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("part").agg(F.sum("tokens").alias("total"))
    places = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("place"))
    placed = stored.join(F.broadcast(places), "part").select(
        "doc_id", "ids", "tokens", (F.col("place") + F.col("before")).alias("first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, tokens = batch["first"].to_numpy(), batch["tokens"].to_numpy()
            pieces = (first + tokens - 1) // length - first // length + 1
            doc = np.repeat(np.arange(len(first)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[doc] // length + nth
            begin = np.maximum(first[doc], sequence * length)
            end = np.minimum((first + tokens)[doc], (sequence + 1) * length)
            ends = np.concatenate([[0], np.cumsum(end - begin)])
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(doc)), "start": pa.array(begin - first[doc]),
                "length": pa.array(end - begin), "ids": binary_rows(joined(batch["ids"], "<u2").astype("<u4"), ends),
                "doc_tokens": pa.array(tokens[doc]), "sequence_id": pa.array(sequence),
                "offset": pa.array(begin - sequence * length),
            })

    kind = stored.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids``, padded with ``pad_id`` to ``length`` ids.

    A sequence holds at most ``length`` pieces, so a group is always small.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    padding = F.lit(pad_id.to_bytes(4, "little") * length)
    ids = F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(ids.alias("ids")).select(
        "sequence_id", F.substring(F.concat("ids", padding), 1, 4 * length).alias("ids"))
