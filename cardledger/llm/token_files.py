"""Count the documents' tokens in flat token files that have no index.

A flat file is nothing but token ids of fixed width, one document after the
other, each closed by an end id. Files are read in blocks; a vectorised search
finds the end ids of a block, and a prefix scan over the blocks carries the
open document across their bounds, however many blocks it spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.shared import Workspace

BLOCK_TOKENS = 1 << 20
#: Blocks that a task reads, one at a time.
TASK_BLOCKS = 8


def _opened(path: str) -> pa.NativeFile:
    """The file at a path as Spark gives it, which has no escapes."""
    if path.startswith("file:"):
        return LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, place = FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(place)


def _opens(path: str) -> bool:
    try:
        _opened(path).close()
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path, document, start, tokens, closed``.

    ``document`` numbers a file's documents from 0, ``start`` is the position
    of the first id in the file, ``tokens`` counts the ids with the end id.
    Ids after the last end id are a document that is not ``closed``. A file's
    tail of less than ``width`` bytes is no token; an empty file has no
    documents. Each task reads only its blocks, so files may have any size. Only
    from a store that Spark opens but Python does not, a file comes whole, as one
    Spark row of less than 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    listed = files.select("path", "length").filter(F.col("length") >= width)

    def found(path: str, first: int, data) -> Iterator[pa.RecordBatch]:
        """The ends among the ids in ``data``, whose first block is the file's block ``first``."""
        ids = np.frombuffer(data, dtype=f"<u{width}", count=len(data) // width)
        for number, at in enumerate(range(0, len(ids), block_tokens), first):
            block, before = ids[at:at + block_tokens], number * block_tokens
            ends = np.flatnonzero(block == end_id) + before + 1
            yield pa.record_batch({
                "path": pa.array([path]), "block": pa.array([number], pa.int64()),
                "until": pa.array([before + len(block)], pa.int64()),
                "ends": pa.array([ends], pa.list_(pa.int64())),
            })

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = row["block"] * block_tokens * width
                size = min(block_tokens * width, row["length"] - at)
                with _opened(row["path"]) as file:
                    data = file.read_at(size, at)
                if len(data) < size:
                    raise OSError(f"{row['path']} ends before byte {at + size}")
                yield from found(row["path"], row["block"], data)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from found(path.as_py(), 0, content.as_buffer())

    kind = "path string, block long, until long, ends array<long>"
    some = listed.first()
    if some is None or _opens(some["path"]):
        count = F.ceil(F.floor(F.col("length") / width) / block_tokens)
        tasks = (listed.agg(F.sum(count)).first()[0] or 0) // TASK_BLOCKS + 1
        ranges = listed.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("block"))
        ends = ranges.repartition(tasks).mapInArrow(scan_blocks, kind)
    else:
        ends = files.select("path", "content").mapInArrow(scan_files, kind)
    blocks = Workspace(spark, "token-files").store(ends, "blocks")
    # The scan needs no ends, only each block's count and last end: a few numbers per block.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = Window.partitionBy("path")
    scanned = blocks.select("path", "block", "until", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("document"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open"),
        F.max("until").over(last).alias("until"),
        (F.max("block").over(last) == F.col("block")).alias("tail"),
    )
    whole = blocks.select("path", "block", "ends").join(scanned, ["path", "block"])
    # A file's last block also closes what is left open.
    reached = F.coalesce(F.array_max("ends"), F.col("open"))
    rest = F.when(F.col("tail") & (F.col("until") > reached), F.array("until")).otherwise(F.array().cast("array<long>"))
    return (
        whole.withColumn("closed_ends", F.size("ends"))
        .withColumn("starts", F.concat(F.array("open"), F.col("ends")))
        .select("path", "document", "starts", "closed_ends", F.posexplode(F.concat("ends", rest)).alias("nth", "end"))
        .withColumn("start", F.col("starts")[F.col("nth")])
        .select("path", (F.col("document") + F.col("nth")).alias("document"), "start",
                (F.col("end") - F.col("start")).alias("tokens"), (F.col("nth") < F.col("closed_ends")).alias("closed"))
    )
