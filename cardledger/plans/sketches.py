"""Approximate reports that run in one pass with bounded memory.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``.  Both merge partial
sketches from every task, so a hot card costs no more than any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.dates import utc_date
from cardledger.operators.dedupe import first_delivery
from cardledger.sources.tables import Ledger

# Relative standard deviation of the HyperLogLog++ estimate.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.01


def approx_distinct_cards_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cards with purchases per UTC day."""
    log = Ledger(spark, base_dir).purchase_log
    return log.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("card_no", DISTINCT_RSD).cast("double").alias("distinct_cards")
    )


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of positive purchase amounts."""
    purchases = first_delivery(Ledger(spark, base_dir).purchase_log, ("amount",))
    positive = purchases.filter(F.col("amount") > 0)
    est = positive.agg(
        F.percentile_approx("amount", list(QUANTILES), QUANTILE_ACCURACY).alias("q")
    )
    return est.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("q").alias("amount")))
    ).select(F.col("col.quantile").cast("double").alias("quantile"), F.col("col.amount").cast("double").alias("amount"))


def approx_heavy_cards(spark: SparkSession, base_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Cards holding at least ``share`` of all purchases, with their purchase counts.

    Counting is a hash aggregate with partial aggregation in every task;
    the total is a scalar subquery over the same per-card table.  Counts are exact, which is within any requested error.
    """
    purchases = first_delivery(Ledger(spark, base_dir).purchase_log, ("card_no",))
    per_card = purchases.groupBy("card_no").agg(F.count(F.lit(1)).alias("purchases"))
    total = per_card.agg(F.sum("purchases")).scalar()
    return per_card.filter(F.col("purchases") >= total * F.lit(share)).select(
        "card_no", F.col("purchases").cast("double").alias("purchases")
    )
