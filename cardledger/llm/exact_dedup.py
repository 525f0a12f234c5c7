"""Groups of documents whose texts are equal but for the case of A-Z.

Texts are combined in three steps, so that a text with very many copies never
gathers in one task: within each task, then per digest and salt, then per
digest. Rows are merged only when their digests and their whole texts agree.
The members then find their group by digest, in a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.shared import Workspace, ascii_lower, numbered

SALTS = 16


def _normalised(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = ascii_lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return (
        numbered(docs, F.col(id_col).alias("doc_id"), text.alias("text"))
        .select("doc_id", "text", F.unhex(F.sha2("text", 256)).alias("digest"), "row")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id, row, keep_id, group_size, kept, digest``.

    Of equal texts the row with the largest id stays; of rows that repeat id
    and text, the last one. Null text counts as empty, a null id as smaller
    than any other. ``row`` is the row's number in ``docs`` by
    :func:`~cardledger.llm.shared.numbered`. ``docs`` is read several times and
    should be a table in storage. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "exact-dedup")
    rows = _normalised(docs, id_col, text_col)
    # The salt is constant within a task, so each task sends one row per distinct text.
    salted = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "salt", "text")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("n"))
    )
    groups = salted.groupBy("digest", "text").agg(F.max("keep").alias("keep"), F.sum("n").alias("group_size"))
    groups = work.store(groups.select("digest", "keep", "group_size"), "groups")
    return rows.select("doc_id", "row", "digest").join(groups, "digest").select(
        "doc_id", "row", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("keep.row") == F.col("row")).alias("kept"), "digest",
    )
