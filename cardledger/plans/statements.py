"""Monthly card statements from the replayed ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.functions.dates import utc_month
from cardledger.operators import fold
from cardledger.operators.dedupe import first_delivery
from cardledger.session import checkpoint_root
from cardledger.sources.tables import Ledger


def monthly_changes(ledger: Ledger) -> DataFrame:
    """``card_no, month, purchases, payments, other_changes`` for months in which a card's balance was touched.

    A late event counts in the month of its own time, with the change that it made when it arrived.
    """
    events = fold.union_events(
        fold.limit_events(ledger.limit_log),
        ledger.balance_log.select(
            "card_no", "seq", F.lit(fold.KIND_BALANCE).alias("kind"), fold.to_cents(F.col("balance")).alias("cents"), "ts"),
        ledger.adjustment_log.select(
            "card_no", "seq", F.lit(fold.KIND_ADJUSTMENT).alias("kind"), fold.to_cents(F.col("amount")).alias("cents"), "ts", "type"),
        fold.purchase_events(first_delivery(ledger.purchase_log)).drop("id", "amount"),
    )
    rows = fold.ledger_fold(events)
    change = F.coalesce("balance_after", F.lit(0)) - F.coalesce("balance_before", F.lit(0))
    purchase, payment = (F.coalesce(flag, F.lit(False)) for flag in (F.col("reason") == S.OK, F.col("type") == S.PAYMENT))
    counted = rows.filter(F.col("kind").isin(fold.KIND_BALANCE, fold.KIND_ADJUSTMENT) | purchase)

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, change)), F.lit(0)).cast(S.MONEY)

    return counted.groupBy("card_no", utc_month("ts").alias("month")).agg(
        total(purchase).alias("purchases"), total(payment).alias("payments"),
        total(~purchase & ~payment).alias("other_changes"))


def card_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card's opening balance, purchases, payments, other changes and closing balance per month, quiet months included."""
    checkpoint_root(spark)
    # One row per card and active month; stored, so that the ledger is folded once.
    active = monthly_changes(Ledger(spark, base_dir)).checkpoint()
    last = active.agg(F.max("month").alias("last"))
    span = active.groupBy("card_no").agg(F.min("month").alias("first")).join(F.broadcast(last))
    months = span.select("card_no", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    zero = F.lit(0).cast(S.MONEY)
    parts = ["purchases", "payments", "other_changes"]
    dense = months.join(active, ["card_no", "month"], "left").select("card_no", "month", *(F.coalesce(c, zero).alias(c) for c in parts))
    net = F.col("purchases") + F.col("payments") + F.col("other_changes")
    # A card has one row a month, however busy it is.
    closing = F.sum(net).over(Window.partitionBy("card_no").orderBy("month"))
    return dense.select("*", closing.alias("closing")).select(
        "card_no", "month", (F.col("closing") - net).cast(S.MONEY).alias("opening_balance"), *parts,
        F.col("closing").cast(S.MONEY).alias("closing_balance"))


def run_card_statement(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: write the statements as one table; a rerun replaces it."""
    path = f"{output_dir.rstrip('/')}/statements"
    card_statement(spark, input_dir).write.mode("overwrite").parquet(path)
    return path
