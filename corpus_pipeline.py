"""Make training sequences of a table of documents, stage by stage.

Junk goes first, then exact copies, then near copies; the rest is mixed to the
sources' target weights and packed into token sequences. Each stage takes the
documents that the stage before it kept, as a stored table, and returns
documents with all their columns; the last returns packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import exact_dedup, mixing, near_duplicates, packing, quality
from cardledger.llm.shared import Workspace, in_files, numbered, table


def _by_row(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents with the given row numbers, each as often as ``rows`` has it."""
    return numbered(docs, F.struct("*").alias("doc")).join(rows, "row").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return quality.good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep the document with the largest id."""
    docs = in_files(docs)
    return _by_row(docs, exact_dedup.exact_duplicates(docs).filter("kept").select("row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the first document."""
    docs = in_files(docs)
    return _by_row(docs, near_duplicates.near_duplicates(docs).filter("row = component").select("row"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its target weight.

    Documents stay whole: one is given as often as the mix takes its words, and
    a part of a time is rounded by the hash of its id, so that sources keep their weights.
    """
    docs = in_files(docs)
    taken = mixing.taken_words(docs).filter("taken > 0")
    chance = F.pmod(F.xxhash64("doc_id", "row"), F.lit(1 << 20)) / F.lit(1 << 20)
    times = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    return _by_row(docs, taken.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of fixed length."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; what each keeps is stored for the next."""
    work = Workspace(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = work.store(stage(spark, docs, sf_dir), str(number))
    return STAGES[-1][1](spark, docs, sf_dir)
