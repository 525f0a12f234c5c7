"""Card state reports and point lookups over the limit and balance changelogs.

Lookups take a table of keys (the card paths of read requests) and answer
all of them in one join; "not found" is ``found = false``.  Changelogs are
reduced to one row per card before any join, so the joins are between
tables of one row per card and never fan out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import changelog
from cardledger.session import scratch_dir
from cardledger.sources.tables import Ledger
from cardledger.sources.versions import Run, Tables

DEFAULT_ASOF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
CARDS = "card_no string, credit_limit decimal(18,2), balance decimal(18,2)"
#: Parts of a stored card table that are rewritten one by one. Choose more for a table of very many cards.
CARD_BUCKETS = 16


def lookup_keys(card_queries: DataFrame) -> DataFrame:
    """Distinct non-null card paths of the read requests, as exact text."""
    return card_queries.select(F.col("card_path").alias("card_no")).filter(F.col("card_no").isNotNull()).distinct()


def latest_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card's current limit: last entry by seq, tombstones delete."""
    log = Ledger(spark, base_dir).limit_log
    return changelog.current_values(log, "credit_limit").select("card_no", "credit_limit", "seq")


def latest_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card's current externally set balance: last entry by seq, tombstones delete."""
    log = Ledger(spark, base_dir).balance_log
    return changelog.current_values(log, "balance").select("card_no", "balance", "seq")


def list_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete cards (current limit and balance both present) with both values."""
    ledger = Ledger(spark, base_dir)
    return changelog.complete_cards(ledger.limit_log, ledger.balance_log).select("card_no", "credit_limit", "balance")


def card_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-made cards: a current limit without a balance, or the reverse."""
    ledger = Ledger(spark, base_dir)
    state = changelog.card_state(ledger.limit_log, ledger.balance_log)
    half = state.filter(F.col("credit_limit").isNull() != F.col("balance").isNull())
    return half.select(
        "card_no",
        F.when(F.col("balance").isNull(), F.lit("MISSING_BALANCE")).otherwise(F.lit("MISSING_LIMIT")).alias("problem"),
        "credit_limit",
        "balance",
    )


def idle_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete cards that never appear in the purchase log."""
    ledger = Ledger(spark, base_dir)
    used = ledger.purchase_log.select("card_no").distinct()
    complete = changelog.complete_cards(ledger.limit_log, ledger.balance_log)
    return complete.join(used, "card_no", "left_anti").select("card_no", "credit_limit", "balance")


def card_state_asof(spark: SparkSession, base_dir: str, asof: dt.datetime = DEFAULT_ASOF) -> DataFrame:
    """Every card's limit and external balance as they stood at ``asof``.

    Only entries stamped at or before ``asof`` count; the filter reaches the
    Parquet scan.  A card whose counting entries end in tombstones keeps a
    row with nulls.
    """
    ledger = Ledger(spark, base_dir)
    limits = changelog.latest_entries(ledger.limit_log.filter(F.col("ts") <= F.lit(asof)), "credit_limit")
    balances = changelog.latest_entries(ledger.balance_log.filter(F.col("ts") <= F.lit(asof)), "balance")
    return limits.select("card_no", "credit_limit").join(
        balances.select("card_no", "balance"), "card_no", "full_outer"
    )


def card_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each requested number is taken, meaning it holds a current limit."""
    ledger = Ledger(spark, base_dir)
    keys = lookup_keys(ledger.card_queries)
    limits = changelog.current_limits(ledger.limit_log)
    return keys.join(limits, "card_no", "left").select("card_no", F.col("credit_limit").isNotNull().alias("taken"))


def lookup_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested card's current balance, or not found; the limit plays no part."""
    ledger = Ledger(spark, base_dir)
    keys = lookup_keys(ledger.card_queries)
    balances = changelog.current_balances(ledger.balance_log)
    return keys.join(balances, "card_no", "left").select(
        "card_no", F.col("balance").isNotNull().alias("found"), "balance"
    )


def lookup_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested card's current limit, or not found; the balance plays no part."""
    ledger = Ledger(spark, base_dir)
    keys = lookup_keys(ledger.card_queries)
    limits = changelog.current_limits(ledger.limit_log)
    return keys.join(limits, "card_no", "left").select(
        "card_no", F.col("credit_limit").isNotNull().alias("found"), "credit_limit"
    )


def lookup_card_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limit and balance together, only for cards that have both."""
    ledger = Ledger(spark, base_dir)
    keys = lookup_keys(ledger.card_queries)
    complete = changelog.complete_cards(ledger.limit_log, ledger.balance_log)
    return keys.join(complete, "card_no", "left").select(
        "card_no", F.col("credit_limit").isNotNull().alias("found"), "credit_limit", "balance"
    )


def unknown_card_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases on numbers that never had a limit or balance entry, per number."""
    from cardledger.operators.dedupe import first_delivery

    ledger = Ledger(spark, base_dir)
    known = ledger.limit_log.select("card_no").unionByName(ledger.balance_log.select("card_no")).distinct()
    per_card = (
        first_delivery(ledger.purchase_log)
        .groupBy("card_no")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return per_card.join(known, "card_no", "left_anti")


def card_table(limit_log: DataFrame, balance_log: DataFrame) -> DataFrame:
    """``card_no, credit_limit, balance`` for cards whose current limit or balance exists."""
    return changelog.card_state(limit_log, balance_log)


def merge_entries(stored: DataFrame, limit_log: DataFrame, balance_log: DataFrame) -> DataFrame:
    """Upsert newer limit and balance entries into a stored card table.

    Per card the newest entry of each log wins; a tombstone clears that
    value, and a card whose two values are both cleared is deleted.  Cards
    without new entries keep their stored row.  The updates are reduced to
    one row per card before the join, so the merge is a join of two tables
    of one row per card.
    """
    limits = changelog.latest_entries(limit_log, "credit_limit").select(
        "card_no", F.col("credit_limit").alias("_new_limit"), F.lit(True).alias("_has_limit")
    )
    balances = changelog.latest_entries(balance_log, "balance").select(
        "card_no", F.col("balance").alias("_new_balance"), F.lit(True).alias("_has_balance")
    )
    updates = limits.join(balances, "card_no", "full_outer")
    merged = stored.join(updates, "card_no", "full_outer").select(
        "card_no",
        F.when(F.col("_has_limit").isNotNull(), F.col("_new_limit")).otherwise(F.col("credit_limit")).alias(
            "credit_limit"
        ),
        F.when(F.col("_has_balance").isNotNull(), F.col("_new_balance")).otherwise(F.col("balance")).alias(
            "balance"
        ),
    )
    return merged.filter(F.col("credit_limit").isNotNull() | F.col("balance").isNotNull())


def merge_into(tables: Tables, limit_log: DataFrame, balance_log: DataFrame, buckets: int = CARD_BUCKETS) -> int:
    """Merge entries into the stored ``cards`` table and return its new version.

    The table is cut into buckets by the hash of the card number. Only buckets
    of cards with new entries are read and written anew; the next version takes over the files of all others.
    A table keeps the number of buckets that it began with.
    """
    column = f"of_{buckets}"
    stored = {run.rsplit("/", 1)[1]: run for run in tables.runs}
    if any(not name.startswith(f"{column}=") for name in stored):
        raise ValueError(f"{tables.folder} has another number of buckets than {buckets}")
    bucket = F.pmod(F.xxhash64("card_no"), F.lit(buckets)).cast("int").alias(column)

    def names(rows: DataFrame) -> list[str]:
        return [f"{column}={r[0]}" for r in rows.select(column).distinct().collect()]

    touched = names(limit_log.select(bucket).unionByName(balance_log.select(bucket)))
    if not touched:
        return tables.version
    before = tables.read("cards", CARDS, [stored[name] for name in touched if name in stored])
    run = Run(tables, [path for name, path in stored.items() if name not in touched])
    written = run.write("cards", merge_entries(before, limit_log, balance_log).select("*", bucket).hint("rebalance", column), column)
    return run.publish(names(written))


def merge_card_state(spark: SparkSession, base_dir: str, cut: int | None = None) -> DataFrame:
    """Store the card table of entries before ``cut``, then merge the later entries into it in place.

    The result does not depend on ``cut``.
    """
    ledger = Ledger(spark, base_dir)
    limits, balances = ledger.limit_log, ledger.balance_log
    if cut is None:
        cut = int(limits.select(F.percentile_approx("seq", 0.5, 10000)).first()[0] or 0)
    folder = scratch_dir(spark, "card-table")
    before = F.col("seq") < F.lit(cut)
    for part in (before, ~before):
        merge_into(Tables(spark, folder), limits.filter(part), balances.filter(part))
    return Tables(spark, folder).read("cards", CARDS)
