"""One row per purchase id: the first delivery, by log position.

Producer retries repeat an id at a later ``seq`` and capture can repeat a
whole row.  Both collapse to the row with the lowest ``seq``.  Two different
ids stay two purchases even when every other field is equal.  The reduction
groups by id, so a card that carries a large share of all purchases is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Keep, for every ``key``, the row with the smallest ``order``; same columns."""
    others = [c for c in df.columns if c not in (key, order)]
    reduced = df.groupBy(key).agg(
        F.min_by(F.struct(*others), F.col(order)).alias("_row"),
        F.min(order).alias(order),
    )
    return reduced.select(key, *[F.col(f"_row.{c}").alias(c) for c in others], order).select(*df.columns)


def first_delivery(purchase_log: DataFrame, columns=("card_no", "amount", "ts"), tasks: int | None = None) -> DataFrame:
    """Purchases with redeliveries and captured copies removed.

    Only ``columns`` (besides ``id`` and ``seq``) are carried, so a report
    that needs fewer columns reads fewer from the scan.  Without ``tasks``
    Spark chooses over how many tasks the ids are spread.
    """
    rows = purchase_log.select("id", *columns, "seq")
    return first_by(rows if tasks is None else rows.repartition(tasks, "id"), "id")
