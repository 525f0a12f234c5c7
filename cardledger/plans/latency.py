"""How far live decisions lag behind the purchases they decide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.dates import utc_date
from cardledger.operators.dedupe import first_by, first_delivery
from cardledger.operators.prefix import DEFAULT_ROWS_PER_SPLIT, Running, running
from cardledger.sources.tables import Ledger


def decided_purchases(ledger: Ledger) -> DataFrame:
    """``id, seq, decided_seq, day, lag_s`` for each purchase with a live decision; ``lag_s`` is null where a log's clock is unknown."""
    times = ledger.append_times.groupBy("seq").agg(F.first("appended_at").alias("at"))
    decided = first_by(ledger.decision_log.select("id", "seq"), "id").withColumnRenamed("seq", "decided_seq")
    pairs = first_delivery(ledger.purchase_log, ("ts",)).join(decided, "id")
    pairs = pairs.join(times.select("seq", F.col("at").alias("recorded_at")), "seq", "left")
    pairs = pairs.join(times.select(F.col("seq").alias("decided_seq"), F.col("at").alias("decided_at")), "decided_seq", "left")
    return pairs.select(
        "id", "seq", "decided_seq", utc_date(F.coalesce("recorded_at", "ts")).alias("day"),
        ((F.unix_micros("decided_at") - F.unix_micros("recorded_at")) / 1_000_000).alias("lag_s"))


def with_waiting(pairs: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """``pairs`` with ``waiting``: how many of them, itself included, were recorded and undecided when each was recorded.

    A purchase adds one to the queue at its position and takes it away at its
    decision's. The running sum over both is the queue's length; it runs in ranges of
    the log, and only the ranges' totals meet in one place. A decision that
    stands before its purchase never waits.
    """
    waits = F.when(F.col("decided_seq") > F.col("seq"), 1).otherwise(0)
    steps = pairs.select("*", waits.alias("step")).unionByName(
        pairs.filter("decided_seq > seq").select(F.col("decided_seq").alias("seq"), F.lit(-1).alias("step")), allowMissingColumns=True)
    return running(steps, [], "seq", [Running("waiting", "sum", "step")], rows_per_split).filter("id is not null").drop("step")


def decision_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day how far live decisions lag their purchases, in log positions and seconds, and how many purchases wait at most."""
    lag = F.col("decided_seq") - F.col("seq")
    return with_waiting(decided_purchases(Ledger(spark, base_dir))).groupBy("day").agg(
        F.count(F.lit(1)).alias("decisions"), F.avg(lag).alias("mean_seq_lag"), F.max(lag).alias("max_seq_lag"),
        F.avg("lag_s").alias("mean_lag_s"), F.expr("percentile_disc(0.95) within group (order by lag_s)").alias("p95_lag_s"),
        F.max("lag_s").alias("max_lag_s"), F.max("waiting").alias("max_waiting"))
