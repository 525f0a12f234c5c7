"""Purchase authorization: sequential with feedback, or against fixed balances.

``authorize_sequential`` is the flagship job.  Each card starts from its
current balance and limit and its purchases are judged in ``seq`` order; an
accepted purchase raises the balance the next one sees.  The whole job is
one exchange on ``card_no``: opening state rows are unioned with the
purchases instead of joined, so the purchase log is shuffled once.

``authorize_purchases_snapshot`` judges every purchase against the same
fixed current values; it is a left join and one column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.operators import changelog, fold, rules
from cardledger.operators.dedupe import first_delivery
from cardledger.operators.hot_cards import BLOCK_EVENTS, balanced_fold, tasks_for
from cardledger.sources.tables import Ledger

DECISION_COLUMNS = ["id", "card_no", "amount", "ts", "seq", "reason", "status", "balance_before", "balance_after"]
SNAPSHOT_COLUMNS = ["id", "card_no", "amount", "ts", "seq", "balance", "credit_limit", "reason", "status"]


def sequential_decisions(
    purchases: DataFrame, limits: DataFrame, balances: DataFrame, extra: list[str] | None = None,
    log: DataFrame | None = None, block_events: int = BLOCK_EVENTS,
) -> DataFrame:
    """Decide ``purchases`` (one row per id) card by card from opening ``limits`` and ``balances``.

    The opening values (``card_no, credit_limit`` and ``card_no, balance``)
    become state rows sorted before each card's purchases, so no join is
    needed; ``extra`` columns of the purchases pass through to the result.
    With the stored ``log`` of the purchases, cards that have more than
    ``block_events`` of them are decided in blocks, side by side.
    """
    extra = extra or []
    events = fold.union_events(fold.opening_events(limits, balances), fold.purchase_events(purchases, extra))
    folded = fold.ledger_fold(events) if log is None else balanced_fold(events, [log], block_events)
    return folded.filter(F.col("kind") == fold.KIND_PURCHASE).select(
        "id",
        "card_no",
        "amount",
        "ts",
        "seq",
        "reason",
        rules.status(F.col("reason")).alias("status"),
        "balance_before",
        "balance_after",
        *extra,
    )


def snapshot_decisions(purchases: DataFrame, state: DataFrame) -> DataFrame:
    """Judge every purchase on its own against the fixed ``state``."""
    joined = purchases.join(state, "card_no", "left")
    reason = rules.reason(F.col("amount"), F.col("balance"), F.col("credit_limit"))
    return joined.select(
        "id",
        "card_no",
        "amount",
        "ts",
        "seq",
        "balance",
        "credit_limit",
        reason.alias("reason"),
        rules.status(reason).alias("status"),
    )


def authorize_sequential(spark: SparkSession, base_dir: str, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Every purchase decided in order per card, with reason and balances before and after."""
    ledger = Ledger(spark, base_dir)
    return sequential_decisions(
        first_delivery(ledger.purchase_log, tasks=tasks_for([ledger.purchase_log], block_events)),
        changelog.current_limits(ledger.limit_log),
        changelog.current_balances(ledger.balance_log),
        log=ledger.purchase_log,
        block_events=block_events,
    )


def authorize_purchases_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase judged against the current balance and limit, no feedback."""
    ledger = Ledger(spark, base_dir)
    state = changelog.card_state(ledger.limit_log, ledger.balance_log)
    return snapshot_decisions(first_delivery(ledger.purchase_log), state)


def accepted_view(decisions: DataFrame) -> DataFrame:
    return decisions.filter(F.col("status") == S.ACCEPTED).select("id", "card_no", "amount", "ts", "seq")


def rejected_view(decisions: DataFrame) -> DataFrame:
    return decisions.filter(F.col("status") == S.REJECTED).select("id", "card_no", "amount", "ts", "seq")


def adjustments_view(decisions: DataFrame) -> DataFrame:
    """Accepted purchases as balance adjustments of type PURCHASE (id dropped)."""
    return decisions.filter(F.col("status") == S.ACCEPTED).select(
        "card_no", "amount", "ts", "seq", F.lit(S.PURCHASE).alias("type")
    )


def run_authorization(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write one decisions table and derive the other outputs from it.

    ``output_dir/decisions`` is the single result of the fold, partitioned by
    status.  Accepted, rejected and adjustment outputs are then read from
    it, never recomputed.  Every output is overwritten, so a rerun replaces
    rather than adds.
    """
    out = output_dir.rstrip("/")
    decisions_path = f"{out}/decisions"
    decided = authorize_sequential(spark, input_dir)
    decided.write.mode("overwrite").partitionBy("status").parquet(decisions_path)
    decisions = spark.read.schema(decided.schema).parquet(decisions_path)
    paths = {
        "decisions": decisions_path,
        "accepted": f"{out}/accepted",
        "rejected": f"{out}/rejected",
        "adjustments": f"{out}/adjustments",
    }
    accepted_view(decisions).write.mode("overwrite").parquet(paths["accepted"])
    rejected_view(decisions).write.mode("overwrite").parquet(paths["rejected"])
    adjustments_view(decisions).write.mode("overwrite").parquet(paths["adjustments"])
    return paths


def run_snapshot_authorization(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: split purchases judged against fixed balances into two outputs."""
    out = output_dir.rstrip("/")
    path = f"{out}/decisions"
    decided = authorize_purchases_snapshot(spark, input_dir)
    decided.write.mode("overwrite").partitionBy("status").parquet(path)
    decisions = spark.read.schema(decided.schema).parquet(path)
    paths = {"accepted": f"{out}/accepted", "rejected": f"{out}/rejected"}
    accepted_view(decisions).write.mode("overwrite").parquet(paths["accepted"])
    rejected_view(decisions).write.mode("overwrite").parquet(paths["rejected"])
    return paths
