"""Tables shared between the steps of one job, and small helpers for text columns."""

from __future__ import annotations

import atexit
import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.session import scratch_dir


#: Removes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows that Python functions get at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Bytes that Python functions get at a time. A longer row comes by itself.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Every running task holds some copies of a batch, on both sides of the way to Python.
LEAN_BATCH = 4_000_000


@contextmanager
def options(spark: SparkSession, wanted: dict[str, str | int]) -> Iterator[None]:
    """Session options for the jobs that run inside the block."""
    before = {option: spark.conf.get(option) for option in wanted}
    try:
        for option, value in wanted.items():
            spark.conf.set(option, value)
        yield
    finally:
        for option, value in before.items():
            spark.conf.set(option, value)


class Workspace:
    """Intermediate tables of one job, in a new folder below the shared checkpoint folder.

    A stored table cuts the lineage and survives the loss of executors.
    Tables are removed when the job drops them, the rest when the session's
    process ends, because lazy results may still read them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_dir(spark, name)
        atexit.register(self._close)

    def store(self, df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
        """Write the rows and read them back. What was shuffled for them is not needed any more and is removed.

        ``batch_rows`` is for Python functions over large rows: how many they get at a time.
        """
        path = f"{self.folder}/{name}"
        rows = batch_rows or self.spark.conf.get(BATCH_ROWS)
        with options(self.spark, {SHUFFLE_CLEANUP: "true", BATCH_ROWS: rows, BATCH_BYTES: LEAN_BATCH}):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        self._delete(f"{self.folder}/{name}")

    def _delete(self, path: str) -> None:
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)

    def _close(self) -> None:
        if self.spark.sparkContext._jsc is not None:
            self._delete(self.folder)


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A-Z and nothing else.

    On pure ASCII the built-in ``lower`` does just that, and much faster than ``translate``.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _files(docs: DataFrame) -> DataFrame:
    """Per file that ``docs`` reads its path, its rows and how many of them were read."""
    at = docs.metadataColumn("_metadata")
    return docs.select(at["file_path"].alias("file"), at["row_index"].alias("place")).groupBy("file").agg(
        (F.max("place") + 1).alias("size"), F.count(F.lit(1)).alias("n"))


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself if it is a table of Parquet files, each read once; otherwise a stored copy."""
    if docs._jdf.queryExecution().analyzed().children().isEmpty():
        try:
            if _files(docs).filter("n != size").isEmpty():
                return docs
        except AnalysisException:
            pass  # Other sources do not number their rows.
    return Workspace(docs.sparkSession, "documents").store(docs, "copy")


def numbered(docs: DataFrame, *columns: Column) -> DataFrame:
    """The given columns and ``row``, the row's place in the table with its files in the order of their paths.

    Every read gives a row the same number, however Spark splits the files,
    and so does every call for the same result of :func:`in_files`.
    """
    docs = in_files(docs)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: few enough for one task to sum and for all to read.
    firsts = Workspace(docs.sparkSession, "rows").store(
        _files(docs).select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first")), "files")
    at = docs.metadataColumn("_metadata")
    placed = docs.select(*columns, at["file_path"].alias("file"), at["row_index"].alias("place"))
    return placed.join(F.broadcast(firsts), "file").withColumn("row", F.col("first") + F.col("place")).drop("file", "first", "place")


#: 64-bit words of the bit table in :func:`likely_among`: 1 MB in all, whatever the input.
BIT_WORDS = 1 << 17


def likely_among(df: DataFrame, wanted: DataFrame, key: str, others: bool = False) -> DataFrame:
    """The rows whose key is in ``wanted``, and a few more; or all ``others``, whose key is certainly not.

    Before a join this keeps most other rows, and their texts, out of the
    shuffle. Keys set bits in a table of fixed size, which is broadcast. If
    more keys are wanted than it has bits, more rows pass; none is ever lost.
    """
    place = F.xxhash64(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    word = F.pmod(F.shiftright(place, 6), F.lit(BIT_WORDS))
    words = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return df.join(F.broadcast(words), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0),
                   "left_anti" if others else "left_semi")
