"""The ordered ledger fold: each card's events applied one after another.

Authorization is not a running sum.  A rejected purchase uses no credit, so
whether a purchase fits depends on which earlier purchases were accepted.
The fold carries ``(balance, credit_limit)`` per card through the card's
events in ``seq`` order:

* a limit entry replaces the limit (null removes it);
* a balance entry replaces the balance (null removes it);
* an adjustment adds its signed amount to the balance (a missing balance
  counts as zero) with no limit check;
* a purchase is judged by the rules and, when accepted, adds its amount.

Plan: one hash exchange on ``card_no``, a sort within partitions on
``(card_no, seq)`` and a ``mapInArrow`` scan that carries the state across
Arrow batches.  Batches stream through the task, so memory stays bounded
however many events one card has; the sort spills to disk.  Money travels
through Python as int64 cents, which hold every ``DECIMAL(18, 2)`` value
exactly.  Rows equal in ``(card_no, seq)`` are captured copies of one event
and are applied once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas as S

KIND_LIMIT = 0
KIND_BALANCE = 1
KIND_ADJUSTMENT = 2
KIND_PURCHASE = 3
KIND_NAMES = ("limit", "balance", "adjustment", "purchase")

# Positions that sort before every log position, for opening state rows.
OPENING_LIMIT_SEQ = -(2**63)
OPENING_BALANCE_SEQ = -(2**63) + 1

_FOLD_FIELDS = [
    T.StructField("reason", T.StringType(), True),
    T.StructField("_before", T.LongType(), True),
    T.StructField("_after", T.LongType(), True),
    T.StructField("_limit_after", T.LongType(), True),
    T.StructField("_copy", T.BooleanType(), False),
]


def to_cents(amount: Column) -> Column:
    return (amount * F.lit(100)).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(S.MONEY)


def kind_name(kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(k) for k in KIND_NAMES]), kind + 1)


class CardState:
    """The fold state of one card: balance and limit in cents, either may be missing."""

    __slots__ = ("balance", "limit", "last_seq")

    def __init__(self, balance=None, limit=None, last_seq=None):
        self.balance = balance
        self.limit = limit
        self.last_seq = last_seq

    def apply(self, kind: int, value):
        """Apply one event; returns ``(reason, balance_before)``."""
        before = self.balance
        if kind == KIND_PURCHASE:
            bal, lim = self.balance, self.limit
            if value is None or value <= 0:
                return S.INVALID_AMOUNT, before
            if bal is None:
                return (S.UNKNOWN_CARD if lim is None else S.MISSING_BALANCE), before
            if lim is None:
                return S.MISSING_LIMIT, before
            if bal + value > lim:
                return S.OVER_LIMIT, before
            self.balance = bal + value
            return S.OK, before
        if kind == KIND_LIMIT:
            self.limit = value
        elif kind == KIND_BALANCE:
            self.balance = value
        else:
            self.balance = (0 if self.balance is None else self.balance) + (0 if value is None else value)
        return None, before


def fold_batches(batches, keys=("card_no",)):
    """Apply each key's events in order; rows must arrive sorted by key and seq."""
    import pyarrow as pa

    card = None
    state = CardState()
    for rb in batches:
        cards = [rb.column(rb.schema.get_field_index(key)).to_pylist() for key in keys]
        cards = cards[0] if len(keys) == 1 else list(zip(*cards))
        seqs = rb.column(rb.schema.get_field_index("seq")).to_pylist()
        kinds = rb.column(rb.schema.get_field_index("kind")).to_pylist()
        values = rb.column(rb.schema.get_field_index("cents")).to_pylist()
        n = len(cards)
        reasons = [None] * n
        before = [None] * n
        after = [None] * n
        limit_after = [None] * n
        copy = [False] * n
        for i in range(n):
            c = cards[i]
            if c != card:
                card = c
                state = CardState()
            s = seqs[i]
            if s == state.last_seq:
                copy[i] = True
                continue
            state.last_seq = s
            reasons[i], before[i] = state.apply(kinds[i], values[i])
            after[i] = state.balance
            limit_after[i] = state.limit
        yield pa.RecordBatch.from_arrays(
            list(rb.columns)
            + [
                pa.array(reasons, pa.string()),
                pa.array(before, pa.int64()),
                pa.array(after, pa.int64()),
                pa.array(limit_after, pa.int64()),
                pa.array(copy, pa.bool_()),
            ],
            names=list(rb.schema.names) + [f.name for f in _FOLD_FIELDS],
        )


def ledger_fold(events: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Run the fold over ``events``, per card or per distinct ``keys``.

    ``events`` has at least ``card_no``, ``seq``, ``kind`` (int) and ``cents``
    (bigint, the new value or the amount); other columns pass through.  The
    result adds ``reason`` (purchases only), ``balance_before``,
    ``balance_after`` and ``limit_after`` as money, and drops captured copies.
    Without ``tasks`` Spark chooses over how many tasks the keys are spread.
    """
    out_schema = T.StructType(events.schema.fields + _FOLD_FIELDS)
    keys = keys or ("card_no",)
    # By a hash of the keys: after a join on the keys themselves Spark leaves out a repartition by them as done,
    # and may then still turn to a broadcast join, which keeps no key together.
    place = F.xxhash64(*keys)
    folded = (
        (events.repartition(place) if tasks is None else events.repartition(tasks, place))
        .sortWithinPartitions(*keys, "seq")
        .mapInArrow(lambda batches: fold_batches(batches, keys), out_schema)
    )
    return (
        folded.filter(~F.col("_copy"))
        .withColumn("balance_before", from_cents(F.col("_before")))
        .withColumn("balance_after", from_cents(F.col("_after")))
        .withColumn("limit_after", from_cents(F.col("_limit_after")))
        .drop("_before", "_after", "_limit_after", "_copy")
    )


def limit_events(limit_log: DataFrame) -> DataFrame:
    return limit_log.select(
        "card_no", "seq", F.lit(KIND_LIMIT).alias("kind"), to_cents(F.col("credit_limit")).alias("cents")
    )


def balance_events(balance_log: DataFrame) -> DataFrame:
    return balance_log.select(
        "card_no", "seq", F.lit(KIND_BALANCE).alias("kind"), to_cents(F.col("balance")).alias("cents")
    )


def adjustment_events(adjustment_log: DataFrame) -> DataFrame:
    return adjustment_log.select(
        "card_no",
        "seq",
        F.lit(KIND_ADJUSTMENT).alias("kind"),
        to_cents(F.col("amount")).alias("cents"),
        F.col("amount"),
    )


def purchase_events(purchases: DataFrame, extra=()) -> DataFrame:
    return purchases.select(
        "card_no",
        "seq",
        F.lit(KIND_PURCHASE).alias("kind"),
        to_cents(F.col("amount")).alias("cents"),
        "id",
        "amount",
        "ts",
        *extra,
    )


def opening_events(state: DataFrame, balances: DataFrame | None = None) -> DataFrame:
    """Rows that seed each card's state before its first event.

    Either one ``state`` table with ``card_no, credit_limit, balance``
    (either may be null), or a limits table (``card_no, credit_limit``) and
    a balances table (``card_no, balance``) given separately, which needs
    no join between them.
    """
    if balances is not None:
        limits_only = state.select("card_no", "credit_limit", F.lit(None).cast(S.MONEY).alias("balance"))
        balances_only = balances.select("card_no", F.lit(None).cast(S.MONEY).alias("credit_limit"), "balance")
        return opening_events(limits_only).unionByName(opening_events(balances_only))
    limits = state.filter(F.col("credit_limit").isNotNull()).select(
        "card_no",
        F.lit(OPENING_LIMIT_SEQ).cast("bigint").alias("seq"),
        F.lit(KIND_LIMIT).alias("kind"),
        to_cents(F.col("credit_limit")).alias("cents"),
    )
    balances = state.filter(F.col("balance").isNotNull()).select(
        "card_no",
        F.lit(OPENING_BALANCE_SEQ).cast("bigint").alias("seq"),
        F.lit(KIND_BALANCE).alias("kind"),
        to_cents(F.col("balance")).alias("cents"),
    )
    return limits.unionByName(balances)


def union_events(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
