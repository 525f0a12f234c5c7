"""Purchase history per card and the read routes that serve it.

The history is every live decision, redeliveries included, numbered per
card in ``seq`` order.  It is kept flat, one row per decision with its
``position``; the nested list form is a view for readers that want one row
per card.  Positions come from the skew-safe running count, so a card with
a large share of all decisions is numbered in parallel ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import changelog
from cardledger.operators.dedupe import first_delivery
from cardledger.operators.prefix import DEFAULT_ROWS_PER_SPLIT, Running, running
from cardledger.plans.cards import lookup_keys
from cardledger.sources.tables import Ledger

SINGLE_CARD_ROUTES = ("balance", "limit", "card", "purchases")
LISTING_ROUTES = ("all_cards", "all_purchases")


def number_per_card(df: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add ``position`` (1, 2, 3 per card in seq order)."""
    numbered = running(df, "card_no", "seq", [Running("position", "count")], rows_per_split)
    return numbered.withColumn("position", F.col("position").cast("int"))


def purchase_history(decision_log: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Flat history: ``card_no, position, id, amount, ts, status, seq``."""
    hist = number_per_card(decision_log.select("card_no", "id", "amount", "ts", "status", "seq"), rows_per_split)
    return hist.select("card_no", "position", "id", "amount", "ts", "status", "seq")


def build_purchase_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live decision tagged with its status and numbered per card."""
    return purchase_history(Ledger(spark, base_dir).decision_log)


def list_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """All cards' histories flattened into one list."""
    return build_purchase_history(spark, base_dir).select("card_no", "position", "id", "amount", "ts", "status")


def ordered_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases (first delivery per id) numbered per card in arrival order."""
    purchases = first_delivery(Ledger(spark, base_dir).purchase_log)
    return number_per_card(purchases).select("card_no", "position", "id", "amount", "ts", "seq")


def purchase_history_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per card holding its whole history as a list ordered by seq.

    The list is unbounded by definition, so the hot card's row holds all of
    its decisions; ``collect_list`` is partially aggregated before the
    shuffle and the list is sorted by its leading ``seq`` field.
    """
    log = Ledger(spark, base_dir).decision_log
    return log.groupBy("card_no").agg(
        F.sort_array(F.collect_list(F.struct("seq", "id", "amount", "ts", "status"))).alias("purchases")
    )


def lookup_card_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows for each requested card; an empty history for an idle complete card.

    A key with history rows answers with them, even when the card is
    unknown.  A key without history answers one row: found for a complete
    card, not found otherwise.
    """
    ledger = Ledger(spark, base_dir)
    keys = lookup_keys(ledger.card_queries)
    asked = ledger.decision_log.join(keys, "card_no", "left_semi")
    hist = purchase_history(asked)
    with_history = hist.select(
        "card_no", F.lit(True).alias("found"), "position", "id", "amount", "ts", "status"
    )
    complete = changelog.complete_cards(ledger.limit_log, ledger.balance_log).select("card_no")
    no_history = keys.join(hist.select("card_no").distinct(), "card_no", "left_anti")
    empty = no_history.join(complete.withColumn("complete", F.lit(True)), "card_no", "left").select(
        "card_no",
        F.coalesce(F.col("complete"), F.lit(False)).alias("found"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("string").alias("status"),
    )
    return with_history.unionByName(empty)


def serve_card_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every single-card read request in one job over the stored tables.

    Final state is used, not the state at the time of asking.
    """
    ledger = Ledger(spark, base_dir)
    queries = ledger.card_queries.filter(F.col("route").isin(*SINGLE_CARD_ROUTES))
    state = changelog.card_state(ledger.limit_log, ledger.balance_log)
    counts = ledger.decision_log.groupBy("card_no").agg(F.count(F.lit(1)).alias("history"))
    joined = (
        queries.withColumn("card_no", F.col("card_path"))
        .join(state, "card_no", "left")
        .join(counts, "card_no", "left")
    )
    route = F.col("route")
    has_limit = F.col("credit_limit").isNotNull()
    has_balance = F.col("balance").isNotNull()
    found = (
        F.when(route == "balance", has_balance)
        .when(route == "limit", has_limit)
        .when(route == "card", has_limit & has_balance)
        .otherwise(F.col("history").isNotNull() | (has_limit & has_balance))
    )
    return joined.select(
        "query_id",
        "route",
        found.alias("found"),
        F.when(found & route.isin("limit", "card"), F.col("credit_limit")).alias("credit_limit"),
        F.when(found & route.isin("balance", "card"), F.col("balance")).alias("balance"),
        F.when(found & (route == "purchases"), F.coalesce(F.col("history"), F.lit(0))).cast("bigint").alias(
            "purchase_count"
        ),
    )


def lookup_miss_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per read route: requests, answered requests and the share that missed."""
    ledger = Ledger(spark, base_dir)
    answers = serve_card_queries(spark, base_dir).select("query_id", "found")
    per_query = ledger.card_queries.select("query_id", "route").join(answers, "query_id", "left")
    found = F.when(F.col("route").isin(*LISTING_ROUTES), F.lit(True)).otherwise(F.coalesce("found", F.lit(False)))
    out = per_query.groupBy("route").agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(found).alias("found")
    )
    return out.withColumn(
        "miss_rate", (F.col("queries") - F.col("found")).cast("double") / F.col("queries").cast("double")
    )


def run_build_purchase_history(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: write the flat history in order of card and position, a busy card in several files; a rerun replaces it."""
    path = f"{output_dir.rstrip('/')}/purchase_history"
    (
        build_purchase_history(spark, input_dir)
        .repartitionByRange("card_no", "position")
        .sortWithinPartitions("card_no", "position")
        .write.mode("overwrite")
        .parquet(path)
    )
    return path


def run_serve_card_queries(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: answer every single-card request in one job and write the answers."""
    path = f"{output_dir.rstrip('/')}/answers"
    serve_card_queries(spark, input_dir).write.mode("overwrite").parquet(path)
    return path
