"""What cards owe: all together at the end of each day, and each card by the age of its debt."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.functions.dates import MICROS_PER_DAY, utc_date
from cardledger.operators import fold
from cardledger.operators.dedupe import first_delivery
from cardledger.operators.prefix import DEFAULT_ROWS_PER_SPLIT, Running, running
from cardledger.session import checkpoint_root
from cardledger.sources.tables import Ledger

#: Oldest age in days of each part of a card's debt; what is older still goes to ``days_over_90``.
AGES = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90}


def timed_events(ledger: Ledger) -> DataFrame:
    """All events of the ledger with the time that their sender stamped: ``card_no, seq, kind, cents, ts``."""
    def entries(log: DataFrame, kind: int, value: str) -> DataFrame:
        return log.select("card_no", "seq", F.lit(kind).alias("kind"), fold.to_cents(F.col(value)).alias("cents"), "ts")

    return fold.union_events(
        entries(ledger.limit_log, fold.KIND_LIMIT, "credit_limit"),
        entries(ledger.balance_log, fold.KIND_BALANCE, "balance"),
        entries(ledger.adjustment_log, fold.KIND_ADJUSTMENT, "amount"),
        entries(first_delivery(ledger.purchase_log), fold.KIND_PURCHASE, "amount"),
    )


def _standing(state: fold.CardState) -> tuple[int, int, int, int]:
    """What a card adds to ``owed, cards, open_credit, over_limit``."""
    owed = max(0, state.balance or 0)
    if state.balance is None or state.limit is None:
        return owed, 0, 0, 0
    return owed, 1, max(0, state.limit - state.balance), int(state.balance > state.limit)


def _daily_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds each card's sorted events and sums up, over the task's cards, what each day changed.

    A card's day ends when an event of a later day arrives, so a late event counts on the day that is then open.
    """
    changes: dict[int, list[int]] = {}
    card, last, today, state, before = None, None, None, fold.CardState(), (0, 0, 0, 0)

    def close() -> tuple[int, int, int, int]:
        now = _standing(state)
        if today is not None:
            total = changes.setdefault(today, [0, 0, 0, 0])
            for i in range(4):
                total[i] += now[i] - before[i]
        return now

    for batch in batches:
        for c, seq, kind, value, day in zip(*(batch[name].to_pylist() for name in ("card_no", "seq", "kind", "cents", "day"))):
            if c != card:
                close()
                card, last, today, state, before = c, None, day, fold.CardState(), (0, 0, 0, 0)
            if seq == last:
                continue
            if day > today:
                before, today = close(), day
            last = seq
            state.apply(kind, value)
    close()
    columns = list(zip(*changes.values())) or [()] * 4
    # Sums over many cards can pass 64 bits.
    yield pa.record_batch({"day": pa.array([date(1970, 1, 1) + timedelta(days=d) for d in changes], pa.date32()),
                           **{name: pa.array(column, pa.decimal128(38, 0)) for name, column in zip(("owed", "cards", "open_credit", "over_limit"), columns)}})


def exposure_by_day(events: DataFrame) -> DataFrame:
    """``day, owed, cards, open_credit, over_limit`` for every day from the first to the last event, quiet days included.

    Only one row per day and task leaves the fold, so what follows is as small as the calendar.
    """
    day = F.datediff(utc_date("ts"), F.lit("1970-01-01").cast("date")).alias("day")
    ordered = events.select("card_no", "seq", "kind", "cents", day).repartition("card_no").sortWithinPartitions("card_no", "seq")
    names = ["owed", "cards", "open_credit", "over_limit"]
    changes = ordered.mapInArrow(_daily_changes, "day date, " + ", ".join(f"{name} decimal(38,0)" for name in names))
    by_day = changes.groupBy("day").agg(*(F.sum(name).alias(name) for name in names))
    # Each day reaches to the next one on which anything happened.
    in_order = Window.orderBy("day")
    totals = by_day.select("day", F.lead("day").over(in_order).alias("next"), *(F.sum(name).over(in_order).alias(name) for name in names))
    until = F.coalesce(F.date_sub("next", 1), "day")

    def money(name: str) -> Column:
        return (F.col(name).cast("decimal(36,0)") / 100).cast(S.MONEY).alias(name)

    return totals.select(F.explode(F.sequence("day", until, F.expr("interval 1 day"))).alias("day"), money("owed"),
                         F.col("cards").cast("long").alias("cards"), money("open_credit"), F.col("over_limit").cast("long").alias("over_limit"))


def daily_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much all cards owe at the end of each day, and how much more they could spend."""
    return exposure_by_day(timed_events(Ledger(spark, base_dir)))


def unpaid_charges(changes: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """``card_no, seq, ts, unpaid``: what is left of each charge when payments settle the oldest debt first.

    ``changes`` has ``card_no, seq, ts, change``. Payments reach as far into a
    card's charges as their total, whenever they were made, since what one leaves over pays the next
    charge. So a running sum of the charges tells which are unpaid, and no card has to be walked through by one task.
    """
    paid = changes.groupBy("card_no").agg(
        F.coalesce(-F.sum(F.when(F.col("change") < 0, F.col("change"))), F.lit(0)).alias("paid"), F.sum("change").alias("balance"))
    owing = paid.filter("balance > 0").select("card_no", "paid")
    charges = changes.filter("change > 0").join(owing, "card_no")
    summed = running(charges, "card_no", "seq", [Running("charged", "sum", "change")], rows_per_split)
    unpaid = F.least(F.col("change"), F.col("charged") - F.col("paid")).cast(S.MONEY)
    return summed.select("card_no", "seq", "ts", unpaid.alias("unpaid")).filter("unpaid > 0")


def debt_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each owing card's balance, split by how long ago the unpaid charges were made."""
    checkpoint_root(spark)
    events = timed_events(Ledger(spark, base_dir))
    change = F.coalesce("balance_after", F.lit(0)) - F.coalesce("balance_before", F.lit(0))
    # Stored, so that the ledger is folded once.
    changes = fold.ledger_fold(events).select("card_no", "seq", "ts", change.cast(S.MONEY).alias("change")).filter("change != 0").checkpoint()
    latest = events.agg(F.max("ts").alias("latest"))
    age = F.floor((F.unix_micros("latest") - F.unix_micros("ts")) / F.lit(MICROS_PER_DAY))
    aged = unpaid_charges(changes).join(F.broadcast(latest)).withColumn("age", age)
    parts, least = [], -1
    for name, most in (AGES | {"days_over_90": None}).items():
        within = (F.col("age") > least) if most is None else F.col("age").between(least + 1, most)
        parts.append(F.coalesce(F.sum(F.when(within, F.col("unpaid"))), F.lit(0)).cast(S.MONEY).alias(name))
        least = most
    return aged.groupBy("card_no").agg(F.sum("unpaid").cast(S.MONEY).alias("balance"), *parts)
