"""Take over a ledger from the live system that decided its purchases so far.

Its decisions stand and move the balances without being judged again. What it
left undecided is judged after everything that it had seen, and from
there on purchases are judged in log order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.operators import fold
from cardledger.operators.dedupe import first_by, first_delivery
from cardledger.plans.ledger import final_state
from cardledger.session import checkpoint_root
from cardledger.sources.tables import Ledger
from cardledger.sources.versions import Tables

LIVE, BACKLOG, NEW = "LIVE", "BACKLOG", "NEW"
DECISION_COLUMNS = ["id", "card_no", "amount", "seq", "source", "status", "reason", "balance_after"]
DECISIONS = "id string, card_no string, amount decimal(18,2), seq bigint, source string, status string, reason string, " \
            "balance_after decimal(18,2), ts timestamp"
STATE = "card_no string, balance decimal(18,2), credit_limit decimal(18,2), through bigint"


def live_events(decisions: DataFrame) -> DataFrame:
    """The first decision of each id as an event: accepted amounts are added unchecked, rejected ones change nothing."""
    first = first_by(decisions.select("id", "card_no", "amount", "status", "ts", "seq"), "id")
    accepted = F.col("status") == S.ACCEPTED
    # A purchase without an amount leaves the balance as it is, also a missing one.
    return first.select(
        "card_no", "seq", F.when(accepted, fold.KIND_ADJUSTMENT).otherwise(fold.KIND_PURCHASE).alias("kind"),
        F.when(accepted, F.coalesce(fold.to_cents(F.col("amount")), F.lit(0))).alias("cents"), "id", "amount", "ts",
        F.lit(LIVE).alias("source"), "status")


def take_over(ledger: Ledger, state: DataFrame | None = None, decided: DataFrame | None = None, after: int | None = None) -> DataFrame:
    """Every event of the ledger, folded in the order of a take-over.

    Rows with a ``source`` are decisions. ``seq`` is the event's place in its
    log and ``place`` its turn: purchases left open before the last live decision come after all that
    the live system had seen. A later run names each card's ``state``, the ids already ``decided`` and the
    last ``seq`` that it went up to, and goes on ``after`` that.
    """
    def fresh(log: DataFrame) -> DataFrame:
        return log if after is None else log.filter(F.col("seq") > after)

    def undecided(rows: DataFrame) -> DataFrame:
        return rows if decided is None else rows.join(decided.select("id"), "id", "left_anti")

    live = live_events(undecided(fresh(ledger.decision_log)))
    purchases = undecided(first_delivery(fresh(ledger.purchase_log)))
    cut = fresh(ledger.decision_log).agg(F.max("seq")).first()[0]
    lowest = fresh(ledger.purchase_log).agg(F.min("seq")).first()[0]
    open_ones = fold.purchase_events(purchases.join(live.select("id"), "id", "left_anti"))
    if cut is None or lowest is None:
        shift, backlog, later = 0, F.lit(False), F.lit(False)
    else:
        # Open purchases and later events move up together, past the cut.
        shift, backlog, later = max(0, cut - lowest + 1), F.col("seq") < cut, F.col("seq") > cut
    open_ones = open_ones.withColumn("source", F.when(backlog, BACKLOG).otherwise(NEW))
    others = fold.union_events(
        fold.limit_events(fresh(ledger.limit_log)), fold.balance_events(fresh(ledger.balance_log)),
        fold.adjustment_events(fresh(ledger.adjustment_log)), live)
    events = fold.union_events(others, open_ones).withColumn(
        "place", F.col("seq") + F.when(later | F.col("source").isin(BACKLOG, NEW), shift).otherwise(0))
    if state is not None:
        events = fold.union_events(events, fold.opening_events(state).withColumn("place", F.col("seq")))
    # The fold goes by seq, so the place stands in for it meanwhile.
    folded = fold.ledger_fold(events.withColumnRenamed("seq", "log_seq").withColumnRenamed("place", "seq"))
    return folded.withColumnRenamed("seq", "place").withColumnRenamed("log_seq", "seq")


def decisions_of(folded: DataFrame) -> DataFrame:
    """``DECISIONS``: the live decisions and those made now."""
    live = F.col("source") == LIVE
    now = F.when(F.col("reason") == S.OK, S.ACCEPTED).otherwise(S.REJECTED)
    return folded.filter(F.col("source").isNotNull()).select(
        "id", "card_no", "amount", "seq", "source", F.when(live, F.col("status")).otherwise(now).alias("status"),
        F.when(~live, F.col("reason")).alias("reason"), "balance_after", "ts")


def take_over_live_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with its live decision or, where there is none, a new one, and the card's balance after it."""
    return decisions_of(take_over(Ledger(spark, base_dir))).select(*DECISION_COLUMNS)


def run_take_over(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: decide what arrived since the last run and publish ``decisions``, ``adjustments`` and ``state`` at once.

    ``adjustments`` has the newly accepted purchases only, as the live system has posted
    its own. ``state`` has a row per run and card that the run touched; the one with the highest ``through`` holds.
    Read the outputs with :class:`~cardledger.sources.versions.Tables`. A stopped run has published
    nothing, and one without new log rows publishes nothing.
    """
    checkpoint_root(spark)
    ledger, tables = Ledger(spark, input_dir), Tables(spark, output_dir)
    paths = {name: f"{tables.folder}/{name}" for name in ("decisions", "adjustments", "state")}
    saved = tables.read("state", STATE)
    after = saved.agg(F.max("through")).first()[0]
    logs = (ledger.purchase_log, ledger.decision_log, ledger.limit_log, ledger.balance_log, ledger.adjustment_log)
    through = max((last for log in logs if (last := log.agg(F.max("seq")).first()[0]) is not None), default=None)
    if through is None or (after is not None and through <= after):
        return paths
    if after is None:
        folded = take_over(ledger)
    else:
        last = F.max_by(F.struct("balance", "credit_limit"), "through").alias("last")
        state = saved.groupBy("card_no").agg(last).select("card_no", "last.credit_limit", "last.balance")
        folded = take_over(ledger, state, tables.read("decisions", DECISIONS), after)
    # Stored, so that all outputs come from one fold.
    folded = folded.checkpoint()
    run = tables.begin()
    decisions = run.write("decisions", decisions_of(folded).repartitionByRange("card_no", "seq").sortWithinPartitions("card_no", "seq"))
    run.write("adjustments", decisions.filter((F.col("source") != LIVE) & (F.col("status") == S.ACCEPTED)).select(
        F.col("id").alias("source_id"), "card_no", "amount", "ts", "seq", F.lit(S.PURCHASE).alias("type")))
    touched = folded.groupBy("card_no").agg(F.max("place").alias("place")).filter(F.col("place") > fold.OPENING_BALANCE_SEQ)
    now = final_state(folded.select("card_no", F.col("place").alias("seq"), "balance_after", "limit_after"))
    run.write("state", now.join(touched.select("card_no"), "card_no", "left_semi").withColumn("through", F.lit(through).cast("long")))
    run.publish()
    return paths
