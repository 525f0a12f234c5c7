"""What credit limits let through, or would let through.

``live_overspend_report`` finds where lagging balances let cards exceed their
limits. ``backtest_limits`` replays the ledger under other limits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.operators import fold
from cardledger.operators.dedupe import first_by
from cardledger.operators.prefix import DEFAULT_ROWS_PER_SPLIT, Running, running
from cardledger.plans.ledger import ledger_events
from cardledger.sources.tables import Ledger

FACTORS = (Decimal("0.50"), Decimal("0.80"), Decimal("1.00"), Decimal("1.25"), Decimal("2.00"))


def resetting_balances(events: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """``events`` with ``balance``, a running sum of ``change`` per card that starts anew at every reset.

    ``events`` has ``card_no, seq, change`` and ``reset``, a struct with a
    field ``value`` on rows that set the balance and null on all others; a
    null value counts as zero. The balance is the plain running sum, moved by what the last reset was off
    from it. Both are running aggregates that Spark computes in ranges of ``seq``, so one busy card keeps no task busy alone.
    """
    summed = running(events, "card_no", "seq", [Running("_sum", "sum", "change")], rows_per_split)
    total = F.coalesce("_sum", F.lit(0))
    off = F.when(F.col("reset").isNotNull(), F.struct("seq", (F.coalesce("reset.value", F.lit(0)) - total).alias("off")))
    latest = running(summed.withColumn("_reset", off), "card_no", "seq", [Running("_last", "max", "_reset")], rows_per_split)
    return latest.withColumn("balance", (F.coalesce("_last.off", F.lit(0)) + total).cast(S.MONEY)).drop("_sum", "_reset", "_last")


def overspends(ledger: Ledger, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """``card_no, seq, excess`` for every live acceptance that left its card above the limit."""
    zero = F.lit(0).cast(S.MONEY)
    live = first_by(ledger.decision_log.filter(F.col("status") == S.ACCEPTED).select("id", "card_no", "amount", "seq"), "id")
    events = fold.union_events(
        ledger.limit_log.dropDuplicates(["seq"]).select("card_no", "seq", F.struct("seq", F.col("credit_limit").alias("value")).alias("limit")),
        ledger.balance_log.dropDuplicates(["seq"]).select("card_no", "seq", F.struct(F.col("balance").alias("value")).alias("reset")),
        ledger.adjustment_log.dropDuplicates(["seq"]).select("card_no", "seq", F.col("amount").alias("change")),
        live.select("card_no", "seq", F.coalesce("amount", zero).alias("change"), F.lit(True).alias("accepted")),
    )
    placed = running(resetting_balances(events, rows_per_split), "card_no", "seq", [Running("_limit", "max", "limit")], rows_per_split)
    excess = (F.col("balance") - F.col("_limit.value")).cast(S.MONEY)
    return placed.filter("accepted").select("card_no", "seq", excess.alias("excess")).filter("excess > 0")


def live_overspend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards where the live system accepted more than the limit allowed, with how often and how far."""
    return overspends(Ledger(spark, base_dir)).groupBy("card_no").agg(
        F.count(F.lit(1)).alias("overspends"), F.min("seq").alias("first_seq"), F.max("excess").alias("max_excess"))


def _backtest(factors: Sequence[Decimal]):
    """Folds each card's sorted events once for every factor, and sums up what the task's cards came to."""
    scales = [int(factor * 100) for factor in factors]

    def backtest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [[0, 0, 0, 0, 0] for _ in scales]
        card, last, states = None, None, []

        def close() -> None:
            for state, total in zip(states, totals):
                total[4] += max(0, state.balance or 0)

        for batch in batches:
            for c, seq, kind, value in zip(*(batch[name].to_pylist() for name in ("card_no", "seq", "kind", "cents"))):
                if c != card:
                    close()
                    card, last, states = c, None, [fold.CardState() for _ in scales]
                if seq == last:
                    continue
                last = seq
                for state, scale, total in zip(states, scales, totals):
                    # Balances are whole cents, so a limit that is not may be rounded down.
                    limit = kind == fold.KIND_LIMIT and value is not None
                    reason, _ = state.apply(kind, value * scale // 100 if limit else value)
                    if reason == S.OK:
                        total[0] += 1
                        total[1] += value
                    elif reason == S.OVER_LIMIT:
                        total[2] += 1
                        total[3] += value
        close()
        columns = list(zip(*totals))
        names = ("accepted", "accepted_cents", "over_limit", "over_limit_cents", "outstanding_cents")
        yield pa.record_batch({"factor": pa.array(factors, pa.decimal128(4, 2)),
                               **{name: pa.array(column, pa.int64()) for name, column in zip(names, columns)}})

    return backtest


def limits_backtest(events: DataFrame, factors: Sequence[Decimal] = FACTORS) -> DataFrame:
    """What ``events`` of the ledger come to if every credit limit is multiplied by each of ``factors``.

    All factors are folded side by side over one sorted pass, and only sums per task leave it.
    """
    if not factors:
        raise ValueError("name at least one factor")
    ordered = events.select("card_no", "seq", "kind", "cents").repartition("card_no").sortWithinPartitions("card_no", "seq")
    sums = ordered.mapInArrow(_backtest(list(factors)), "factor decimal(4,2), accepted long, accepted_cents long, over_limit long, "
                                                        "over_limit_cents long, outstanding_cents long")

    def money(cents: str):
        return fold.from_cents(F.sum(cents)).alias(cents.removesuffix("_cents") + ("" if cents.startswith("outstanding") else "_amount"))

    return sums.groupBy("factor").agg(
        F.sum("accepted").alias("accepted"), money("accepted_cents"), F.sum("over_limit").alias("over_limit"),
        money("over_limit_cents"), money("outstanding_cents"))


def backtest_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted purchases, refused ones and debt if all credit limits were scaled by common factors."""
    return limits_backtest(ledger_events(Ledger(spark, base_dir)))
