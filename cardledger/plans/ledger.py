"""Balances and the full ledger replay.

``update_balances`` and ``current_balances`` post external adjustments to
the externally set balances: a running sum in ``seq`` order from each
card's current balance (zero when missing).  The running sum uses the
skew-safe two-level scan.

``replay_ledger`` rebuilds every decision and balance change from the four
logs interleaved in ``seq`` order with the ordered fold.  The decisions,
the adjustments derived from accepted purchases and the balance changelog
are all projections of that one replay; derived adjustments are never fed
back in as input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.operators import changelog, fold
from cardledger.operators.dedupe import first_by, first_delivery
from cardledger.operators.hot_cards import BLOCK_EVENTS, balanced_fold, tasks_for
from cardledger.operators.prefix import DEFAULT_ROWS_PER_SPLIT, Running, running
from cardledger.session import checkpoint_root, scratch_dir
from cardledger.sources.tables import Ledger, read_output

LEDGER_COLUMNS = ["seq", "card_no", "kind", "id", "amount", "reason", "balance_after", "limit_after"]


def balance_updates(
    adjustment_log: DataFrame, balance_log: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """Absolute balance after every adjustment: opening plus the running sum."""
    adjustments = adjustment_log.select("seq", "card_no", "amount", "type").dropDuplicates(["seq"])
    summed = running(adjustments, "card_no", "seq", [Running("_run", "sum", "amount")], rows_per_split)
    opening = changelog.current_balances(balance_log)
    return summed.join(opening.withColumnRenamed("balance", "_open"), "card_no", "left").select(
        "seq",
        "card_no",
        "amount",
        "type",
        (F.coalesce(F.col("_open"), F.lit(0)) + F.col("_run")).cast(S.MONEY).alias("balance"),
    )


def update_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new absolute balance after each external adjustment."""
    ledger = Ledger(spark, base_dir)
    return balance_updates(ledger.adjustment_log, ledger.balance_log)


def current_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """End balance per card: current external balance (or zero) plus all adjustments."""
    ledger = Ledger(spark, base_dir)
    sums = (
        ledger.adjustment_log.dropDuplicates(["seq"])
        .groupBy("card_no")
        .agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("adjustments"))
    )
    opening = changelog.current_balances(ledger.balance_log)
    joined = opening.join(sums, "card_no", "full_outer")
    return joined.select(
        "card_no",
        (F.coalesce(F.col("balance"), F.lit(0)) + F.coalesce(F.col("_sum"), F.lit(0))).cast(S.MONEY).alias("balance"),
        F.coalesce(F.col("adjustments"), F.lit(0)).cast("bigint").alias("adjustments"),
    )


def run_update_balances(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: write the balance changelog, one absolute entry per adjustment."""
    path = f"{output_dir.rstrip('/')}/balance_changelog"
    update_balances(spark, input_dir).write.mode("overwrite").parquet(path)
    return path


def purchases_asof(ledger: Ledger, purchases: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """``purchases``, one row per id, with the limit and external balance in force when each arrived.

    Entries and purchases of a card are interleaved by seq; the latest entry
    before a purchase is the maximum of ``(seq, value)`` over earlier rows,
    which keeps tombstones (a null value) rather than skipping them.
    """
    limits = ledger.limit_log.select(
        "card_no", "seq", F.struct(F.col("seq").alias("s"), F.col("credit_limit").alias("v")).alias("_lim")
    )
    balances = ledger.balance_log.select(
        "card_no", "seq", F.struct(F.col("seq").alias("s"), F.col("balance").alias("v")).alias("_bal")
    )
    rows = fold.union_events(purchases, limits, balances)
    scanned = running(
        rows,
        "card_no",
        "seq",
        [Running("_lim_asof", "max", "_lim", inclusive=False), Running("_bal_asof", "max", "_bal", inclusive=False)],
        rows_per_split,
        fold.union_events(*(log.select("seq") for log in (ledger.purchase_log, ledger.limit_log, ledger.balance_log))),
    )
    return scanned.filter(F.col("id").isNotNull()).select(
        *purchases.columns, F.col("_bal_asof.v").alias("balance_asof"), F.col("_lim_asof.v").alias("limit_asof")
    )


def join_state_asof(spark: SparkSession, base_dir: str, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Each purchase with the limit and external balance in force when it arrived, not the final ones."""
    ledger = Ledger(spark, base_dir)
    return purchases_asof(ledger, first_delivery(ledger.purchase_log, ("card_no",)), rows_per_split).select(
        "id", "card_no", "seq", "balance_asof", "limit_asof")


def ledger_events(ledger: Ledger, purchases: DataFrame | None = None) -> DataFrame:
    """The four logs as one event stream: limit, balance, adjustment, purchase."""
    if purchases is None:
        purchases = first_delivery(ledger.purchase_log)
    return fold.union_events(
        fold.limit_events(ledger.limit_log),
        fold.balance_events(ledger.balance_log),
        fold.adjustment_events(ledger.adjustment_log),
        fold.purchase_events(purchases),
    )


def replay(events: DataFrame) -> DataFrame:
    """Fold events into ledger rows: ``seq, card_no, kind, id, amount, reason, balance_after, limit_after``."""
    return ledger_rows(fold.ledger_fold(events))


def ledger_rows(folded: DataFrame) -> DataFrame:
    return folded.select(
        "seq",
        "card_no",
        fold.kind_name(F.col("kind")).alias("kind"),
        "id",
        "amount",
        "reason",
        "balance_after",
        "limit_after",
    )


def replay_ledger(spark: SparkSession, base_dir: str, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Every event of every card replayed in log order with the state after it.

    Cards with more than ``block_events`` events are replayed in blocks, side by side.
    """
    ledger = Ledger(spark, base_dir)
    logs = [ledger.limit_log, ledger.balance_log, ledger.adjustment_log, ledger.purchase_log]
    purchases = first_delivery(ledger.purchase_log, tasks=tasks_for(logs, block_events))
    return ledger_rows(balanced_fold(ledger_events(ledger, purchases), logs, block_events))


def final_state(replayed: DataFrame) -> DataFrame:
    """Balance and limit after each card's last event."""
    return replayed.groupBy("card_no").agg(
        F.max_by(F.struct("balance_after", "limit_after"), "seq").alias("_last")
    ).select("card_no", F.col("_last.balance_after").alias("balance"), F.col("_last.limit_after").alias("credit_limit"))


def over_limit_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards whose replayed balance ends above their limit."""
    state = final_state(replay_ledger(spark, base_dir))
    return state.filter(F.col("balance") > F.col("credit_limit")).select(
        "card_no", "balance", "credit_limit", (F.col("balance") - F.col("credit_limit")).cast(S.MONEY).alias("excess")
    )


def card_ledger_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card after the replay: final balance and limit, decisions and amounts."""
    rows = replay_ledger(spark, base_dir)
    is_purchase = F.col("kind") == "purchase"
    ok = is_purchase & (F.col("reason") == S.OK)
    zero = F.lit(0).cast(S.MONEY)
    return rows.groupBy("card_no").agg(
        F.max_by(F.struct("balance_after", "limit_after"), "seq").alias("_last"),
        F.count_if(ok).alias("accepted"),
        F.coalesce(F.sum(F.when(ok, F.col("amount"))), zero).cast(S.MONEY).alias("accepted_amount"),
        F.count_if(is_purchase & ~ok).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("kind") == "adjustment", F.col("amount"))), zero)
        .cast(S.MONEY)
        .alias("adjustments_amount"),
    ).select(
        "card_no",
        F.col("_last.balance_after").alias("balance"),
        F.col("_last.limit_after").alias("credit_limit"),
        "accepted",
        "accepted_amount",
        "rejected",
        "adjustments_amount",
    )


def run_replay_ledger(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: one replay written once; decisions, adjustments and balances read from it."""
    out = output_dir.rstrip("/")
    paths = {
        "ledger": f"{out}/ledger",
        "decisions": f"{out}/decisions",
        "adjustments": f"{out}/adjustments",
        "balances": f"{out}/balances",
    }
    replayed = replay_ledger(spark, input_dir)
    replayed.write.mode("overwrite").partitionBy("kind").parquet(paths["ledger"])
    rows = spark.read.schema(replayed.schema).parquet(paths["ledger"])
    purchases = rows.filter(F.col("kind") == "purchase")
    purchases.select(
        "seq", "card_no", "id", "amount", "reason",
        F.when(F.col("reason") == S.OK, S.ACCEPTED).otherwise(S.REJECTED).alias("status"),
    ).write.mode("overwrite").parquet(paths["decisions"])
    purchases.filter(F.col("reason") == S.OK).select(
        "seq", "card_no", "amount", F.lit(S.PURCHASE).alias("type")
    ).write.mode("overwrite").parquet(paths["adjustments"])
    rows.filter((F.col("kind") != "limit") & ((F.col("kind") != "purchase") | (F.col("reason") == S.OK))).select(
        "seq", "card_no", F.col("balance_after").alias("balance")
    ).write.mode("overwrite").parquet(paths["balances"])
    return paths


def save_replay_state(spark: SparkSession, events: DataFrame, state_path: str) -> None:
    """Replay ``events`` and save each card's balance and limit after its last event."""
    final_state(replay(events)).write.mode("overwrite").parquet(state_path)


def resume_replay(spark: SparkSession, state: DataFrame, events: DataFrame) -> DataFrame:
    """Continue a replay from saved per-card ``state`` over the later ``events``."""
    return replay(fold.union_events(fold.opening_events(state), events)).filter(
        F.col("seq") > fold.OPENING_BALANCE_SEQ
    )


def median_seq(df: DataFrame) -> int:
    """The middle of the log's seq, 0 for an empty log."""
    return int(df.select(F.percentile_approx("seq", 0.5, 10000)).first()[0] or 0)


def resume_ledger_replay(spark: SparkSession, base_dir: str, cut: int | None = None) -> DataFrame:
    """Replay up to a cut, save per-card state, then resume from it past the cut.

    The result equals the full replay's rows at or after the cut.  Purchase
    ids are deduplicated over the whole log first, so a redelivery on the
    other side of the cut still counts once.
    """
    ledger = Ledger(spark, base_dir)
    purchases = first_delivery(ledger.purchase_log)
    if cut is None:
        cut = median_seq(ledger.purchase_log)
    events = ledger_events(ledger, purchases)
    state_path = f"{scratch_dir(spark, 'replay-state')}/state"
    save_replay_state(spark, events.filter(F.col("seq") < cut), state_path)
    state = spark.read.parquet(state_path).withColumnRenamed("balance", "balance").select(
        "card_no", "credit_limit", "balance"
    )
    return resume_replay(spark, state, events.filter(F.col("seq") >= cut))


def post_accepted_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted live decision (first delivery per id) as a PURCHASE adjustment."""
    log = Ledger(spark, base_dir).decision_log.filter(F.col("status") == S.ACCEPTED)
    first = first_by(log.select("id", "card_no", "amount", "ts", "seq"), "id")
    return first.select(
        F.col("id").alias("source_id"), "card_no", "amount", "ts", "seq", F.lit(S.PURCHASE).alias("type")
    )


ADJUSTMENT_ROW_SCHEMA = (
    "source_id string, card_no string, amount decimal(18,2), ts timestamp, seq bigint, type string"
)


def run_post_accepted_purchases(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: append the adjustments to a card-keyed adjustment log.

    Decisions already posted (by source id) are skipped, so a rerun after a
    stop appends no adjustment twice.  Files are clustered by card and
    sorted by seq within a card.
    """
    checkpoint_root(spark)
    path = f"{output_dir.rstrip('/')}/adjustments"
    posted = read_output(spark, path, ADJUSTMENT_ROW_SCHEMA).select("source_id")
    fresh = post_accepted_purchases(spark, input_dir).join(posted, "source_id", "left_anti").checkpoint()
    (
        fresh.repartitionByRange("card_no", "seq")
        .sortWithinPartitions("card_no", "seq")
        .write.mode("append")
        .parquet(path)
    )
    return path
