"""The ledger as topic records, and the card store rebuilt from topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.operators import fold
from cardledger.operators.dedupe import first_delivery
from cardledger.sources import topics
from cardledger.sources.tables import Ledger
from cardledger.sources.versions import Tables


def _json(*fields: tuple[str, str | Column]) -> Column:
    """A JSON object with these fields in order, nulls included."""
    return F.to_json(F.struct(*((F.col(c) if isinstance(c, str) else c).alias(name) for name, c in fields)), {"ignoreNullFields": "false"})


def ledger_records(ledger: Ledger) -> DataFrame:
    """``topic, seq, record_key, record_value, type_header`` for everything that a ledger replay does.

    Limits and balances are bare numbers, or null where a value was removed;
    adjustments and purchases are objects.
    """
    def kept(log: DataFrame, kind: int, value: str, *more: str) -> DataFrame:
        return log.select("card_no", "seq", F.lit(kind).alias("kind"), fold.to_cents(F.col(value)).alias("cents"), "ts", *more)

    rows = fold.ledger_fold(fold.union_events(
        kept(ledger.limit_log, fold.KIND_LIMIT, "credit_limit"), kept(ledger.balance_log, fold.KIND_BALANCE, "balance"),
        kept(ledger.adjustment_log, fold.KIND_ADJUSTMENT, "amount", "amount", "type"),
        fold.purchase_events(first_delivery(ledger.purchase_log))))
    kind, ok = F.col("kind"), F.coalesce(F.col("reason") == S.OK, F.lit(False))
    bought, time = kind == fold.KIND_PURCHASE, F.unix_millis("ts")
    adjustment = _json(("cardNo", "card_no"), ("amount", "amount"), ("timestamp", time), ("type", F.coalesce("type", F.lit(S.PURCHASE))))
    purchase = _json(("id", "id"), ("cardNo", "card_no"), ("amount", "amount"), ("timestamp", time))

    def record(when: Column, topic: Column | str, value: Column, header: str | None) -> Column:
        name = topic if isinstance(topic, Column) else F.lit(topic)
        return F.when(when, F.struct(name.alias("topic"), value.alias("record_value"), F.lit(header).cast("string").alias("type_header")))

    records = F.array_compact(F.array(
        record(kind == fold.KIND_LIMIT, S.TOPIC_LIMITS, F.col("limit_after").cast("string"), None),
        record((kind == fold.KIND_BALANCE) | (kind == fold.KIND_ADJUSTMENT) | ok, S.TOPIC_BALANCES, F.col("balance_after").cast("string"), None),
        record((kind == fold.KIND_ADJUSTMENT) | ok, S.TOPIC_ADJUSTMENTS, adjustment, "BalanceAdjustment"),
        record(bought, F.when(ok, S.TOPIC_ACCEPTED).otherwise(S.TOPIC_REJECTED), purchase, "Purchase")))
    return rows.select("seq", F.col("card_no").alias("record_key"), F.explode(records).alias("r")).select(
        "r.topic", "seq", "record_key", "r.record_value", "r.type_header")


def publish_ledger_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replayed ledger as keyed records of five topics."""
    return ledger_records(Ledger(spark, base_dir))


def run_publish_ledger_topics(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: write one keyed log per topic; a rerun replaces them.

    Files hold ranges of keys and positions, each in order. A busy card is spread over
    several, which follow one another, so reading them by name gives its records in order.
    """
    path = f"{output_dir.rstrip('/')}/topics"
    (
        publish_ledger_topics(spark, input_dir)
        .repartitionByRange("topic", "record_key", "seq")
        .sortWithinPartitions("topic", "record_key", "seq")
        .write.mode("overwrite").partitionBy("topic").parquet(path)
    )
    return path


# ------------------------------------------------------------------ card store

STORE_TOPICS = (S.TOPIC_LIMITS, S.TOPIC_BALANCES, S.TOPIC_ACCEPTED, S.TOPIC_REJECTED)


def stored_cards(decoded: DataFrame) -> DataFrame:
    """``card_no, credit_limit, balance, accepted, rejected`` from decoded records.

    The latest record of a card decides about its limit and balance, also if it deletes them.
    Every purchase record counts, as the store keeps all it receives.
    """
    topic, landed = F.col("topic"), F.col("landed_as")
    place = F.struct("log_ts", "log_partition", "log_offset")

    def latest(name: str) -> Column:
        # The amount is wrapped, as a null in it is a value here.
        return F.max_by(F.struct("amount"), F.when(topic == name, place))["amount"]

    cards = decoded.filter(topic.isin(*STORE_TOPICS) & (landed != topics.LANDED_QUARANTINE)).groupBy("card_no").agg(
        latest(S.TOPIC_LIMITS).alias("credit_limit"), latest(S.TOPIC_BALANCES).alias("balance"),
        F.count_if(topic == S.TOPIC_ACCEPTED).alias("accepted"), F.count_if(topic == S.TOPIC_REJECTED).alias("rejected"))
    return cards.filter("credit_limit is not null or balance is not null or accepted + rejected > 0")


def restore_card_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card's limit, balance and numbers of accepted and rejected purchases, from raw topic records alone."""
    records = Ledger(spark, base_dir).topic_records.filter(F.col("topic").isin(*STORE_TOPICS))
    return stored_cards(topics.decode(topics.distinct_records(records)))


def run_restore_card_store(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the card table, the purchase history and the refused records, and publish them together.

    Readers open the folder with :class:`~cardledger.sources.versions.Tables` and always see a
    card table and a history that belong together, also while a rerun replaces them.
    """
    run = Tables(spark, output_dir).begin(replace=True)
    records = Ledger(spark, input_dir).topic_records.filter(F.col("topic").isin(*STORE_TOPICS))
    decoded = run.write("records", topics.decode(topics.distinct_records(records)))
    history = topics.purchases_of(decoded).repartitionByRange("card_no", "log_partition", "log_offset")
    run.write("history", history.sortWithinPartitions("card_no", "log_partition", "log_offset"))
    run.write("cards", stored_cards(decoded))
    run.write("quarantine", topics.quarantine_of(decoded))
    run.publish()
    return {name: f"{output_dir.rstrip('/')}/{name}" for name in ("cards", "history", "quarantine", "records")}
