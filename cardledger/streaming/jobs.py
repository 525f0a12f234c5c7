"""Continuous forms of the ledger jobs on Structured Streaming.

Every job takes streaming DataFrames (the logs as they arrive) plus output
and checkpoint locations and returns started queries.  Sinks are either the
file sink, which is exactly-once with its checkpoint, or ``foreachBatch``
writes that overwrite their own ``batch_id`` partition, so a batch replayed
after a crash replaces what it wrote instead of adding to it.  No job takes
a watermark or expires state: a late record is handled when it arrives and
a decision, once written, is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger import schemas as S
from cardledger.functions.ids import DEFAULT_SEED, uuid_text
from cardledger.operators import fold, rules
from cardledger.plans import intake
from cardledger.sources import topics
from cardledger.sources.tables import read_output
from cardledger.streaming.once import once_per
from cardledger.streaming.processors import BUCKETS, FOLDED_SCHEMA, PACKED_SCHEMA, RESULT_SCHEMA, CardFoldProcessor, pack, unpack

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
COUNT_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state of the ledger grows with the cards; keep it in RocksDB, not on the heap.

    The store does not count its rows, as it would look up every id once more for that.
    """
    spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    spark.conf.set(COUNT_CONF, "false")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing any earlier attempt."""
    writer = (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *(partition_by or []))
    )
    writer.parquet(path)


def persisted(sink):
    """Wrap a foreachBatch sink that writes several outputs: the batch is computed once.

    The micro-batch is persisted (memory, spilling to disk) for the writes
    and released afterwards.
    """
    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            sink(df, batch_id)
        finally:
            df.unpersist()

    return run


def _available_now(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)


# ------------------------------------------------------------------ ledger

def _fold_input(df: DataFrame) -> DataFrame:
    """Event rows in the processor's input layout; money as cents."""
    cols = set(df.columns)

    def opt(name, dtype):
        return (F.col(name) if name in cols else F.lit(None)).cast(dtype).alias(name)

    return df.select(
        "card_no",
        F.col("seq").cast("bigint").alias("seq"),
        F.col("kind").cast("int").alias("kind"),
        F.col("cents").cast("bigint").alias("cents"),
        opt("id", "string"),
        opt("open_balance", "bigint"),
        opt("open_limit", "bigint"),
        opt("request_id", "string"),
        opt("error", "string"),
        opt("micros", "bigint"),
    )


def fold_stream(events: DataFrame) -> DataFrame:
    """Run the card fold over a stream of events, with each purchase once, with keyed state."""
    packed = (
        _fold_input(events)
        .withColumn("bucket", F.pmod(F.xxhash64("card_no"), F.lit(BUCKETS)))
        .groupBy("bucket")
        .applyInArrow(pack, PACKED_SCHEMA)
    )
    return (
        packed.groupBy("bucket")
        .transformWithState(
            statefulProcessor=CardFoldProcessor(),
            outputStructType=RESULT_SCHEMA,
            outputMode="Append",
            timeMode="None",
        )
        .mapInArrow(unpack, FOLDED_SCHEMA)
    )


def ledger_rows(folded: DataFrame) -> DataFrame:
    return folded.select(
        "seq",
        "card_no",
        fold.kind_name(F.col("kind")).alias("kind"),
        "id",
        F.when(F.col("kind") >= fold.KIND_ADJUSTMENT, fold.from_cents(F.col("cents"))).alias("amount"),
        "reason",
        fold.from_cents(F.col("after")).alias("balance_after"),
        fold.from_cents(F.col("limit_after")).alias("limit_after"),
    )


def stream_ledger(
    purchases: DataFrame, limits: DataFrame, balances: DataFrame, adjustments: DataFrame, output: str,
    checkpoint: str,
) -> StreamingQuery:
    """The closed loop, continuously: all four logs folded per card as they arrive.

    Each micro-batch writes the ledger rows partitioned by kind; decisions
    are the purchase rows and the balance changelog the rows that moved a
    balance.
    """
    use_rocksdb_state(purchases.sparkSession)
    events = fold.union_events(
        fold.limit_events(limits),
        fold.balance_events(balances),
        fold.adjustment_events(adjustments).drop("amount"),
        once_per(fold.purchase_events(purchases).drop("amount", "ts"), "id"),
    )
    rows = ledger_rows(fold_stream(events))
    return _available_now(
        rows.writeStream.foreachBatch(lambda df, bid: write_batch(df, output, bid, ["kind"])), checkpoint
    ).start()


# ------------------------------------------------------------ authorization

def stream_authorize_snapshot(purchases: DataFrame, state: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Judge every arriving purchase against fixed current balances and limits.

    A stream-static left join; accepted and rejected purchases go to two
    outputs written per batch id.
    """
    judged = purchases.join(state, "card_no", "left")
    reason = rules.reason(F.col("amount"), F.col("balance"), F.col("credit_limit"))
    decided = judged.select(
        "id", "card_no", "amount", "ts", "seq", "balance", "credit_limit", reason.alias("reason"),
        rules.status(reason).alias("status"),
    )

    def sink(df: DataFrame, bid: int) -> None:
        write_batch(df.filter(F.col("status") == S.ACCEPTED), f"{output}/accepted", bid)
        write_batch(df.filter(F.col("status") == S.REJECTED), f"{output}/rejected", bid)

    return _available_now(decided.writeStream.foreachBatch(persisted(sink)), checkpoint).start()


def stream_stage_audit(purchases: DataFrame, state: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Running stage counts of the sequential authorization, updated per micro-batch.

    Opening balance and limit come from the static current tables; the fold
    gives feedback from each card's accepted purchases.  Each batch adds its
    counts to the previous version of the counts table and writes the next
    version, keyed by batch id, so a replayed batch rewrites its own version.
    """
    use_rocksdb_state(purchases.sparkSession)
    opening = state.select(
        "card_no",
        fold.to_cents(F.col("balance")).alias("open_balance"),
        fold.to_cents(F.col("credit_limit")).alias("open_limit"),
    )
    events = once_per(fold.purchase_events(purchases).drop("amount", "ts"), "id").join(opening, "card_no", "left")
    decided = fold_stream(events).select("reason", fold.from_cents(F.col("cents")).alias("amount"))
    # Every record that arrives, beside the decisions, which have no copies.
    received = purchases.select(F.lit(None).cast("string").alias("reason"), "amount")
    rows = received.withColumn("received", F.lit(True)).unionByName(decided.withColumn("received", F.lit(False)))
    spark = purchases.sparkSession

    def sink(df: DataFrame, bid: int) -> None:
        none = F.lit(None).cast("string")
        judged = F.when(F.col("reason") == S.OK, F.lit("accepted")).otherwise(F.lit("rejected"))
        stages = df.select(
            F.explode(
                F.when(F.col("received"), F.array(F.struct(F.lit("received").alias("stage"), none.alias("reason")))).otherwise(
                    F.array(
                        F.struct(F.lit("deduplicated").alias("stage"), none.alias("reason")),
                        F.struct(judged.alias("stage"), F.col("reason").alias("reason")),
                    )
                )
            ).alias("s"),
            "amount",
        )
        counts = stages.groupBy(F.col("s.stage").alias("stage"), F.col("s.reason").alias("reason")).agg(
            F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")
        )
        previous = _latest_counts(spark, output, bid)
        merged = (
            counts.unionByName(previous)
            .groupBy("stage", "reason")
            .agg(F.sum("records").cast("bigint").alias("records"), F.sum("amount").cast(S.MONEY).alias("amount"))
        )
        write_batch(merged.coalesce(1), output, bid)

    return _available_now(rows.writeStream.foreachBatch(sink), checkpoint).start()


COUNTS_SCHEMA = "stage string, reason string, records bigint, amount decimal(18,2), batch_id bigint"


def _latest_counts(spark: SparkSession, path: str, before_batch: int) -> DataFrame:
    """The counts table as written by the last batch before ``before_batch``."""
    versions = read_output(spark, path, COUNTS_SCHEMA).filter(F.col("batch_id") < before_batch)
    last = versions.agg(F.max("batch_id")).scalar()
    return versions.filter(F.col("batch_id") == last).drop("batch_id")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The current stage counts: the latest version written."""
    versions = spark.read.schema(COUNTS_SCHEMA).parquet(path)
    return versions.filter(F.col("batch_id") == versions.agg(F.max("batch_id")).scalar()).drop("batch_id")


# --------------------------------------------------------------- balances

def stream_running_balance(adjustments: DataFrame, opening: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keyed balance state seeded from the current balances; one row per adjustment."""
    use_rocksdb_state(adjustments.sparkSession)
    # The fold passes its id column through untouched for non-purchase rows;
    # here it carries the adjustment type to the output.
    events = adjustments.select(
        "card_no", "seq", F.lit(fold.KIND_ADJUSTMENT).alias("kind"), fold.to_cents(F.col("amount")).alias("cents"),
        F.col("type").alias("id"),
    )
    seeded = events.join(
        opening.select("card_no", fold.to_cents(F.col("balance")).alias("open_balance")), "card_no", "left"
    )
    folded = fold_stream(seeded.withColumn("open_balance", F.coalesce("open_balance", F.lit(0))))
    rows = folded.select(
        "seq", "card_no", fold.from_cents(F.col("cents")).alias("amount"), F.col("id").alias("type"),
        fold.from_cents(F.col("after")).alias("balance"),
    )
    return _available_now(rows.writeStream.format("parquet").option("path", output), checkpoint).start()


def stream_card_table(limits: DataFrame, balances: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Latest limit and balance per card, kept current as the changelogs stream in.

    A streaming aggregation in update mode keeps, per card, the value of the
    entry with the largest seq for each log, whatever order entries arrive
    in.  Updated rows are appended per batch; :func:`read_card_table` reads
    the newest row per card, so the table is readable while the stream runs.
    """
    use_rocksdb_state(limits.sparkSession)
    entries = limits.select(
        "card_no", "seq", F.lit("limit").alias("log"), F.col("credit_limit").alias("value")
    ).unionByName(balances.select("card_no", "seq", F.lit("balance").alias("log"), F.col("balance").alias("value")))
    is_limit = F.col("log") == "limit"
    table = entries.groupBy("card_no").agg(
        F.max_by("value", F.when(is_limit, F.col("seq"))).alias("credit_limit"),
        F.max(F.when(is_limit, F.col("seq"))).alias("limit_seq"),
        F.max_by("value", F.when(~is_limit, F.col("seq"))).alias("balance"),
        F.max(F.when(~is_limit, F.col("seq"))).alias("balance_seq"),
    )
    return _available_now(
        table.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, output, bid)),
        checkpoint,
    ).start()


def read_card_table(spark: SparkSession, path: str) -> DataFrame:
    """The card table: newest update per card; cards whose values are both gone are deleted."""
    updates = spark.read.parquet(path)
    latest = updates.groupBy("card_no").agg(
        F.max_by(F.struct("credit_limit", "balance"), "batch_id").alias("v")
    ).select("card_no", "v.credit_limit", "v.balance")
    return latest.filter(F.col("credit_limit").isNotNull() | F.col("balance").isNotNull())


# ---------------------------------------------------------- decisions feed

def accepted_adjustments(decisions: DataFrame) -> DataFrame:
    """Accepted decisions as PURCHASE adjustments, each purchase id once (ids kept in state)."""
    use_rocksdb_state(decisions.sparkSession)
    return (
        decisions.filter(F.col("status") == S.ACCEPTED)
        .dropDuplicates(["id"])
        .select(F.col("id").alias("source_id"), "card_no", "amount", "ts", F.lit(S.PURCHASE).alias("type"))
    )


def stream_adjustments(decisions: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Continuously post accepted decisions as adjustments (file sink, exactly once)."""
    return _available_now(
        accepted_adjustments(decisions).writeStream.format("parquet").option("path", output), checkpoint
    ).start()


def stream_exactly_once(decisions: DataFrame, output: str, checkpoint: str, fail_after_write: bool = False
                        ) -> StreamingQuery:
    """Post adjustments with a sink that is idempotent per batch id.

    Offsets and the seen ids are in the checkpoint.  A batch replayed after a
    crash overwrites its own ``batch_id`` partition, so nothing is lost or
    repeated.  ``fail_after_write`` stops the query right after the write and
    before the commit, which is how a crash at the worst moment looks.
    """
    def sink(df: DataFrame, bid: int) -> None:
        write_batch(df, output, bid)
        if fail_after_write:
            raise RuntimeError("stopped after writing batch %d" % bid)

    return _available_now(accepted_adjustments(decisions).writeStream.foreachBatch(sink), checkpoint).start()


def stream_purchase_history(decisions: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append every decision to a flat history table; positions are numbered on read."""
    return _available_now(
        decisions.select("card_no", "id", "amount", "ts", "status", "seq")
        .writeStream.format("parquet")
        .option("path", output),
        checkpoint,
    ).start()


def stream_dedupe_redeliveries(purchases: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Each purchase id is written once; seen ids live in checkpointed state and are never forgotten.

    Redeliveries carry the same card, amount and time, so any of them may pass.
    """
    use_rocksdb_state(purchases.sparkSession)
    first = purchases.dropDuplicates(["id"]).select("id", "card_no", "amount", "ts")
    return _available_now(first.writeStream.foreachBatch(lambda df, bid: write_batch(df, output, bid)), checkpoint).start()


# ------------------------------------------------------------------ intake

def stream_ingest_purchase_requests(
    requests: DataFrame, output: str, checkpoint: str, seed: str = DEFAULT_SEED
) -> StreamingQuery:
    """Validate requests as they arrive; each request id recorded once, refusals quarantined."""
    use_rocksdb_state(requests.sparkSession)
    first = requests.dropDuplicates(["request_id"])
    checked = intake.validated_requests(first)

    def sink(df: DataFrame, bid: int) -> None:
        write_batch(
            df.filter("valid").select(
                "request_id", uuid_text(F.col("request_id"), seed).alias("id"), "card_no", "amount"
            ),
            f"{output}/purchases",
            bid,
        )
        write_batch(df.filter(~F.col("valid")).select("seq", "request_id", "error"), f"{output}/refused", bid)

    return _available_now(checked.writeStream.foreachBatch(persisted(sink)), checkpoint).start()


ISSUED_SCHEMA = "application_id string, card_no string, credit_limit decimal(18,2), balance decimal(18,2), " \
                "batch_id bigint"


def stream_issue_cards(applications: DataFrame, taken: DataFrame, output: str, checkpoint: str,
                       seed: str = DEFAULT_SEED) -> StreamingQuery:
    """Issue cards as applications arrive; numbers issued by earlier batches count as taken.

    Application ids are deduplicated in state.  Each batch draws numbers
    against the taken numbers plus every number issued by earlier batches,
    and writes its cards (both entries per card in one row) and refusals
    under its own batch id, so a replayed batch redraws the same numbers.
    """
    spark = applications.sparkSession
    use_rocksdb_state(spark)
    checked = intake.validated_applications(applications.dropDuplicates(["application_id"]))

    def sink(df: DataFrame, bid: int) -> None:
        valid = df.filter("valid")
        earlier = read_output(spark, f"{output}/cards", ISSUED_SCHEMA).filter(F.col("batch_id") < bid)
        numbers = intake.draw_card_numbers(valid, taken.unionByName(earlier.select("card_no")), seed)
        cards = valid.join(numbers, "application_id").select(
            "application_id", "card_no", "credit_limit", F.lit(0).cast(S.MONEY).alias("balance")
        )
        write_batch(cards, f"{output}/cards", bid)
        write_batch(df.filter(~F.col("valid")).select("application_id", "received_at", "error"),
                    f"{output}/refused", bid)

    return _available_now(checked.writeStream.foreachBatch(persisted(sink)), checkpoint).start()


# ------------------------------------------------------------------ topics

def stream_decode_topics(records: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Decode raw records as they land; typed outputs per kind and a quarantine, per batch.

    A record captured twice lands once (its key is kept in state); a bad
    record goes to the quarantine and never stops the stream.
    """
    use_rocksdb_state(records.sparkSession)
    decoded = topics.decode(records.dropDuplicates(topics.RECORD_KEY))

    def sink(df: DataFrame, bid: int) -> None:
        write_batch(df.select("topic", "log_partition", "log_offset", "landed_as"), f"{output}/landed", bid)
        write_batch(topics.purchases_of(df), f"{output}/purchases", bid)
        write_batch(topics.adjustments_of(df), f"{output}/adjustments", bid)
        write_batch(topics.amounts_of(df), f"{output}/amounts", bid)
        write_batch(topics.quarantine_of(df), f"{output}/quarantine", bid)

    return _available_now(decoded.writeStream.foreachBatch(persisted(sink)), checkpoint).start()
