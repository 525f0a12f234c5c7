"""Purchase requests from the gateway to their outcome.

A request is validated, recorded as a purchase, judged in log order among all
other events of its card, and posted to the balance when it is accepted. The requests
enter the ledger replay as purchases at their own ``seq``, so they and the
logged events affect one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.functions.ids import DEFAULT_SEED, uuid_text
from cardledger.operators import fold
from cardledger.operators.dedupe import first_by
from cardledger.plans.intake import validated_requests
from cardledger.plans.ledger import ledger_events
from cardledger.sources.tables import Ledger
from cardledger.sources.versions import Tables

REFUSED = "REFUSED"
OUTCOME_COLUMNS = ["request_id", "seq", "card_no", "amount", "outcome", "reason", "balance_after"]
OUTCOMES = "request_id string, seq bigint, card_no string, amount decimal(18,2), outcome string, reason string, " \
           "balance_after decimal(18,2), id string, ts timestamp"


def outcome(reason: Column) -> Column:
    return F.when(reason == S.OK, F.lit(S.ACCEPTED)).otherwise(F.lit(S.REJECTED))


REQUEST_COLUMNS = ["request_id", "card_path", "amount_body", "received_at", "seq"]


def request_purchases(first: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Requests, one row per id, as purchases: ``card_no, seq, kind, cents, id, amount, ts, request_id, error``.

    A refused request has an ``error`` and neither amount nor card. Its
    ``card_no`` is made of its own id, so that no task gathers all of them.
    """
    checked = validated_requests(first)
    return checked.select(
        F.coalesce("card_no", F.concat(F.lit("refused "), "request_id")).alias("card_no"), "seq", F.lit(fold.KIND_PURCHASE).alias("kind"),
        fold.to_cents(F.col("amount")).alias("cents"), uuid_text(F.col("request_id"), seed).alias("id"), "amount",
        F.date_trunc("millisecond", F.col("received_at")).alias("ts"), "request_id", "error")


def judged_requests(folded: DataFrame) -> DataFrame:
    """``OUTCOMES`` of the requests among folded events."""
    valid = F.col("error").isNull()
    return folded.filter(F.col("request_id").isNotNull()).select(
        "request_id", "seq", F.when(valid, F.col("card_no")).alias("card_no"), "amount",
        F.when(valid, outcome(F.col("reason"))).otherwise(F.lit(REFUSED)).alias("outcome"),
        F.coalesce("error", "reason").alias("reason"), F.when(valid, F.col("balance_after")).alias("balance_after"), "id", "ts")


def request_outcomes(requests: DataFrame, events: DataFrame) -> DataFrame:
    """``OUTCOMES`` of ``requests``, of which the first with each id counts, among the other ``events`` of the ledger."""
    purchases = request_purchases(first_by(requests.select(*REQUEST_COLUMNS), "request_id"))
    return judged_requests(fold.ledger_fold(fold.union_events(events, purchases)))


def process_purchase_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of every purchase request, judged in log order among all events of the ledger."""
    ledger = Ledger(spark, base_dir)
    return request_outcomes(ledger.purchase_requests, ledger_events(ledger)).select(*OUTCOME_COLUMNS)


def posted_events(outcomes: DataFrame) -> DataFrame:
    """Accepted requests of earlier runs as events. They are final, so they add to the balance without being judged again."""
    return fold.adjustment_events(outcomes.filter(F.col("outcome") == S.ACCEPTED).select("card_no", "seq", "amount"))


def derived_outputs(outcomes: DataFrame) -> dict[str, DataFrame]:
    """The other outputs, which are all parts of the outcomes."""
    accepted = outcomes.filter(F.col("outcome") == S.ACCEPTED)
    return {
        "refused": outcomes.filter(F.col("outcome") == REFUSED).select("seq", "request_id", "reason"),
        "purchases": outcomes.filter(F.col("outcome") != REFUSED).select("request_id", "id", "card_no", "amount", "ts", "seq"),
        "adjustments": accepted.select(F.col("id").alias("source_id"), "card_no", "amount", "ts", "seq", F.lit(S.PURCHASE).alias("type")),
        "balances": accepted.select("card_no", "seq", F.col("balance_after").alias("balance")),
    }


def run_process_purchase_requests(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: take all requests that have no outcome yet to theirs, and publish all outputs at once.

    ``outcomes`` has a row per request; ``refused``, ``purchases`` (new rows of
    the purchase log), ``adjustments`` and ``balances`` derive from it. Read them with
    :class:`~cardledger.sources.versions.Tables`. A run that is stopped
    anywhere has published nothing, and the next one starts over; a request with an outcome is never processed again.
    """
    ledger, tables = Ledger(spark, input_dir), Tables(spark, output_dir)
    done = tables.read("outcomes", OUTCOMES)
    new = ledger.purchase_requests.join(done.select("request_id"), "request_id", "left_anti")
    events = fold.union_events(ledger_events(ledger), posted_events(done))
    run = tables.begin()
    by_card = request_outcomes(new, events).repartitionByRange("card_no", "seq").sortWithinPartitions("card_no", "seq")
    outcomes = run.write("outcomes", by_card)
    outputs = derived_outputs(outcomes)
    for name, rows in outputs.items():
        run.write(name, rows)
    run.publish()
    return {name: f"{tables.folder}/{name}" for name in ("outcomes", *outputs)}
