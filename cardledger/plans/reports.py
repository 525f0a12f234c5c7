"""Reports over decisions and logs: why purchases fail, who spends, what is late.

Every report is a grouping with map-side partial aggregation, so a hot card
is pre-aggregated in every task before the shuffle.  Reports that need the
decisions recompute them with the sequential fold from the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.functions.dates import utc_date, utc_month
from cardledger.operators import changelog
from cardledger.operators.dedupe import first_by, first_delivery
from cardledger.operators.prefix import DEFAULT_ROWS_PER_SPLIT, Running, running
from cardledger.plans.authorization import authorize_sequential, sequential_decisions, snapshot_decisions
from cardledger.session import scratch_dir
from cardledger.sources.tables import Ledger

LATE_AFTER = dt.timedelta(hours=1)


def _money_sum(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0).cast(S.MONEY)).cast(S.MONEY)


def dedupe_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase log with one row per id, the first delivery."""
    return first_delivery(Ledger(spark, base_dir).purchase_log)


def decline_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, amount and distinct cards per authorization reason."""
    decisions = authorize_sequential(spark, base_dir)
    return decisions.groupBy("reason").agg(
        F.count(F.lit(1)).alias("purchases"),
        _money_sum("amount").alias("amount"),
        F.count_distinct("card_no").alias("cards"),
    )


def audited_authorization(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[str, list[tuple[str, str | None, int, object]]]:
    """Run the sequential authorization and count every stage while it runs.

    The dedupe aggregation also counts each id's deliveries and their
    amounts, so one observation on the decisions, collected by the single
    job that writes them, gives every stage: rows received, rows left after
    dropping redeliveries, and decisions per reason.  Returns the decisions
    path and ``(stage, reason, records, amount)`` tuples.
    """
    ledger = Ledger(spark, input_dir)
    log = ledger.purchase_log.select("id", "card_no", "amount", "ts", "seq")
    firsts = log.groupBy("id").agg(
        F.min_by(F.struct("card_no", "amount", "ts"), F.col("seq")).alias("_row"),
        F.min("seq").alias("seq"),
        F.count(F.lit(1)).alias("_copies"),
        F.sum("amount").alias("_copies_amount"),
    )
    purchases = firsts.select(
        "id", "_row.card_no", "_row.amount", "_row.ts", "seq", "_copies", "_copies_amount"
    )
    decided_obs = Observation("authorization_stages")
    metrics = [
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_received"),
        _money_sum("_copies_amount").alias("a_received"),
        F.count(F.lit(1)).alias("n_deduplicated"),
        _money_sum("amount").alias("a_deduplicated"),
    ]
    for r in S.REASONS:
        hit = F.col("reason") == r
        metrics += [F.count_if(hit).alias(f"n_{r}"), _money_sum(F.when(hit, F.col("amount"))).alias(f"a_{r}")]
    decisions = sequential_decisions(
        purchases,
        changelog.current_limits(ledger.limit_log),
        changelog.current_balances(ledger.balance_log),
        extra=["_copies", "_copies_amount"],
    )
    path = f"{output_dir.rstrip('/')}/decisions"
    decisions.observe(decided_obs, *metrics).drop("_copies", "_copies_amount").write.mode("overwrite").partitionBy(
        "status"
    ).parquet(path)
    m = decided_obs.get
    rows = [
        ("received", None, m["n_received"], m["a_received"]),
        ("deduplicated", None, m["n_deduplicated"], m["a_deduplicated"]),
    ]
    for r in S.REASONS:
        n = m[f"n_{r}"]
        if r == S.OK:
            rows.append(("accepted", S.OK, n, m[f"a_{r}"]))
        elif n:
            rows.append(("rejected", r, n, m[f"a_{r}"]))
    return path, rows


STAGE_SCHEMA = "stage string, reason string, records bigint, amount decimal(18,2)"


def stage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and amounts per stage, counted during the authorization job itself."""
    _, rows = audited_authorization(spark, base_dir, scratch_dir(spark, "stage-audit"))
    return spark.createDataFrame(rows, STAGE_SCHEMA)


def card_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of its limit each complete card uses after its accepted purchases."""
    ledger = Ledger(spark, base_dir)
    complete = changelog.complete_cards(ledger.limit_log, ledger.balance_log).filter(F.col("credit_limit") > 0)
    last = authorize_sequential(spark, base_dir).groupBy("card_no").agg(
        F.max_by("balance_after", "seq").alias("_final")
    )
    joined = complete.join(last, "card_no", "left")
    balance = F.coalesce(F.col("_final"), F.col("balance"))
    return joined.select(
        "card_no",
        balance.alias("balance"),
        "credit_limit",
        (balance.cast("double") / F.col("credit_limit").cast("double")).alias("utilization"),
    )


def monthly_card_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected purchases and external adjustments per card and UTC month."""
    ledger = Ledger(spark, base_dir)
    decisions = authorize_sequential(spark, base_dir).select(
        "card_no",
        utc_month("ts").alias("month"),
        (F.col("status") == S.ACCEPTED).cast("int").alias("_acc"),
        F.when(F.col("status") == S.ACCEPTED, F.col("amount")).alias("_acc_amount"),
        (F.col("status") == S.REJECTED).cast("int").alias("_rej"),
        F.lit(None).cast(S.MONEY).alias("_adj"),
    )
    adjustments = ledger.adjustment_log.select(
        "card_no",
        utc_month("ts").alias("month"),
        F.lit(0).alias("_acc"),
        F.lit(None).cast(S.MONEY).alias("_acc_amount"),
        F.lit(0).alias("_rej"),
        F.col("amount").alias("_adj"),
    )
    return decisions.unionByName(adjustments).groupBy("card_no", "month").agg(
        F.sum("_acc").cast("bigint").alias("accepted"),
        _money_sum("_acc_amount").alias("accepted_amount"),
        F.sum("_rej").cast("bigint").alias("rejected"),
        _money_sum("_adj").alias("adjustment_amount"),
    )


def daily_purchase_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, decisions, accepted amount and active cards per UTC day."""
    decisions = authorize_sequential(spark, base_dir)
    accepted = F.col("status") == S.ACCEPTED
    return decisions.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(accepted).alias("accepted"),
        _money_sum(F.when(accepted, F.col("amount"))).alias("accepted_amount"),
        F.count_if(~accepted).alias("rejected"),
        F.count_distinct("card_no").alias("cards"),
    )


def top_spending_cards(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cards with the largest accepted amount, ranked 1..k.

    Ranking is a top-k (each task keeps its best ``k`` before the merge),
    never a global sort or a window over all cards.
    """
    decisions = authorize_sequential(spark, base_dir).filter(F.col("status") == S.ACCEPTED)
    per_card = decisions.groupBy("card_no").agg(
        F.sum("amount").cast(S.MONEY).alias("accepted_amount"), F.count(F.lit(1)).alias("accepted")
    )
    top = per_card.orderBy(F.desc("accepted_amount"), F.asc("card_no")).limit(k)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.desc("accepted_amount"), F.asc("card_no")))
    return top.select(rank.cast("int").alias("rank"), "card_no", "accepted_amount", "accepted")


def card_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card: purchase count, first and last time, active days, mean and largest amount."""
    purchases = first_delivery(Ledger(spark, base_dir).purchase_log)
    return purchases.groupBy("card_no").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(utc_date("ts")).alias("active_days"),
        (F.sum("amount").cast("double") / F.count("amount").cast("double")).alias("mean_amount"),
        F.max("amount").alias("max_amount"),
    )


def snapshot_vs_sequential(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases whose reason differs between fixed balances and sequential feedback."""
    ledger = Ledger(spark, base_dir)
    purchases = first_delivery(ledger.purchase_log)
    state = changelog.card_state(ledger.limit_log, ledger.balance_log)
    snap = snapshot_decisions(purchases, state).select("id", F.col("reason").alias("snapshot_reason"))
    seq = sequential_decisions(
        purchases, changelog.current_limits(ledger.limit_log), changelog.current_balances(ledger.balance_log)
    )
    joined = seq.join(snap, "id", "inner")
    return joined.filter(F.col("snapshot_reason") != F.col("reason")).select(
        "id",
        "card_no",
        "seq",
        "amount",
        "snapshot_reason",
        F.col("reason").alias("sequential_reason"),
        F.col("balance_before").alias("sequential_balance_before"),
    )


def reconcile_live_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live decision next to the fresh sequential replay's decision for the same id."""
    ledger = Ledger(spark, base_dir)
    live = first_by(ledger.decision_log.select("id", "card_no", "status", "seq"), "id")
    replay = authorize_sequential(spark, base_dir).select(
        "id", F.col("status").alias("replay_status"), F.col("reason").alias("replay_reason")
    )
    joined = live.join(replay, "id", "left")
    return joined.select(
        "id",
        "card_no",
        F.col("status").alias("live_status"),
        "replay_status",
        "replay_reason",
        F.coalesce(F.col("replay_status") == F.col("status"), F.lit(False)).alias("agree"),
    )


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase ids delivered at two or more log positions."""
    log = Ledger(spark, base_dir).purchase_log
    per_id = log.groupBy("id").agg(
        F.min_by("card_no", "seq").alias("card_no"),
        F.count_distinct("seq").alias("deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return per_id.filter(F.col("deliveries") >= 2)


def late_purchase_report(
    spark: SparkSession, base_dir: str, late_after: dt.timedelta = LATE_AFTER,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Purchases stamped more than ``late_after`` before one that reached the card's log earlier."""
    purchases = first_delivery(Ledger(spark, base_dir).purchase_log, ("card_no", "ts"))
    scanned = running(purchases, "card_no", "seq", [Running("prior_max_ts", "max", "ts", inclusive=False)],
                      rows_per_split)
    lag_us = F.unix_micros("prior_max_ts") - F.unix_micros("ts")
    limit_us = int(late_after.total_seconds() * 1_000_000)
    return scanned.filter(lag_us > limit_us).select(
        "id", "card_no", "seq", "ts", "prior_max_ts", F.floor(lag_us / 1000).cast("bigint").alias("lag_ms")
    )


def limit_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every limit entry after a card's first, with the value before and after."""
    log = Ledger(spark, base_dir).limit_log.select(
        "card_no", "seq", "ts", "credit_limit",
        F.struct(F.col("seq").alias("s"), F.col("credit_limit").alias("v")).alias("_entry"),
    )
    scanned = running(log, "card_no", "seq", [Running("_prev", "max", "_entry", inclusive=False)])
    old = F.col("_prev.v")
    new = F.col("credit_limit")
    change = (
        F.when(new.isNull() & old.isNotNull(), "REMOVED")
        .when(old.isNull() & new.isNotNull(), "RESTORED")
        .when(new > old, "RAISED")
        .when(new < old, "LOWERED")
        .otherwise("UNCHANGED")
    )
    return scanned.filter(F.col("_prev").isNotNull()).select(
        "card_no", "seq", "ts", old.alias("old_limit"), new.alias("new_limit"), change.alias("change")
    )


HOT_SHARE = 0.05


def daily_hot_cards(spark: SparkSession, base_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Per UTC day, cards holding at least ``share`` of that day's purchases, with their decline rate.

    A card that suddenly carries a large part of the traffic is a runaway
    client or a probe.  Counts per day and card are partially aggregated in
    every task, and the day totals come from the same small per-day table.
    """
    decisions = authorize_sequential(spark, base_dir).withColumn("day", utc_date("ts"))
    per_card = decisions.groupBy("day", "card_no").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("status") == S.ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") == S.REJECTED).alias("rejected"),
    )
    per_day = per_card.groupBy("day").agg(F.sum("purchases").alias("_day_total"))
    joined = per_card.join(per_day, "day")
    return joined.filter(F.col("purchases") >= F.col("_day_total") * F.lit(share)).select(
        "day",
        "card_no",
        "purchases",
        (F.col("purchases") / F.col("_day_total")).cast("double").alias("share"),
        "accepted",
        "rejected",
        (F.col("rejected") / F.col("purchases")).cast("double").alias("decline_rate"),
    )
