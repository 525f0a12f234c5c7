"""Raw topic records: decode, land, merge, scan in key order, export and append.

All decoders share :func:`cardledger.sources.topics.decode`, so a record's
fate is decided once and every report over the raw log agrees with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas as S
from cardledger.operators.prefix import DEFAULT_ROWS_PER_SPLIT, Running, running
from cardledger.session import scratch_dir
from cardledger.sources import topics
from cardledger.sources.tables import Ledger

# Partition and offset packed into one ordering key: offsets below 2^47.
_OFFSET_BITS = 47


def _records(spark: SparkSession, base_dir: str, topic_names=None) -> DataFrame:
    records = Ledger(spark, base_dir).topic_records
    if topic_names is not None:
        records = records.filter(F.col("topic").isin(*topic_names))
    return topics.distinct_records(records)


def decode_purchase_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase, accepted and rejected topic records as typed purchase rows."""
    return topics.purchases_of(topics.decode(_records(spark, base_dir, S.PURCHASE_TOPICS)))


def decode_adjustment_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance-adjustment topic records as typed adjustments."""
    return topics.adjustments_of(topics.decode(_records(spark, base_dir, [S.TOPIC_ADJUSTMENTS])))


def decode_amount_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limit and balance topic records as changelog rows; tombstones keep a null amount."""
    return topics.amounts_of(topics.decode(_records(spark, base_dir, S.AMOUNT_TOPICS)))


def merge_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected topics merged into one stream tagged with status."""
    decoded = topics.decode(_records(spark, base_dir, [S.TOPIC_ACCEPTED, S.TOPIC_REJECTED]))
    return topics.purchases_of(decoded)


def land_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every distinct raw record lands: a typed log, a tombstone or the quarantine."""
    decoded = topics.decode(_records(spark, base_dir))
    return decoded.select("topic", "log_partition", "log_offset", "landed_as")


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: records, decoded, tombstones and quarantined."""
    landed = land_topic_records(spark, base_dir)
    la = F.col("landed_as")
    return landed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(la.isin(topics.LANDED_PURCHASE, topics.LANDED_ADJUSTMENT, topics.LANDED_AMOUNT)).alias("decoded"),
        F.count_if(la == topics.LANDED_TOMBSTONE).alias("tombstones"),
        F.count_if(la == topics.LANDED_QUARANTINE).alias("quarantined"),
    )


def run_land_topic_records(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: one typed table per topic kind plus the quarantine, each row with a seq.

    ``seq`` follows ``(log_ts, topic, log_partition, log_offset)``: a range
    partitioned sort followed by monotonically increasing ids, so numbering
    needs no single-task pass.  Outputs are overwritten, so a rerun after a
    stop neither loses nor repeats records.
    """
    out = output_dir.rstrip("/")
    decoded = (
        topics.decode(_records(spark, input_dir))
        .orderBy("log_ts", "topic", "log_partition", "log_offset")
        .withColumn("seq", F.monotonically_increasing_id())
    )
    path = f"{out}/landed"
    decoded.write.mode("overwrite").partitionBy("landed_as").parquet(path)
    landed = spark.read.schema(decoded.schema).parquet(path)
    paths = {
        "purchases": f"{out}/purchases",
        "adjustments": f"{out}/adjustments",
        "amounts": f"{out}/amounts",
        "quarantine": f"{out}/quarantine",
    }
    landed.filter(F.col("landed_as") == topics.LANDED_PURCHASE).select(
        "seq", "topic", "log_partition", "log_offset", "id", "card_no", "amount", "ts", "status"
    ).write.mode("overwrite").parquet(paths["purchases"])
    landed.filter(F.col("landed_as") == topics.LANDED_ADJUSTMENT).select(
        "seq", "log_partition", "log_offset", "card_no", "amount", "ts", "type"
    ).write.mode("overwrite").parquet(paths["adjustments"])
    landed.filter(F.col("landed_as").isin(topics.LANDED_AMOUNT, topics.LANDED_TOMBSTONE)).select(
        "seq", "topic", "log_partition", "log_offset", "card_no", "amount"
    ).write.mode("overwrite").partitionBy("topic").parquet(paths["amounts"])
    landed.filter(F.col("landed_as") == topics.LANDED_QUARANTINE).select(
        "seq", "topic", "log_partition", "log_offset", F.col("record_value").alias("value"), "error"
    ).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def event_log_scan(spark: SparkSession, base_dir: str, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Raw records in order per key: ``position`` numbers each (topic, key) by partition and offset."""
    records = _records(spark, base_dir).filter(F.col("record_key").isNotNull())
    keyed = records.select(
        "topic", "record_key", "log_partition", "log_offset", "log_ts",
        (F.shiftleft(F.col("log_partition").cast("bigint"), _OFFSET_BITS) + F.col("log_offset")).alias("_order"),
    )
    numbered = running(keyed, ["topic", "record_key"], "_order", [Running("position", "count")], rows_per_split)
    return numbered.select(
        "topic", "record_key", F.col("position").cast("int").alias("position"), "log_partition", "log_offset", "log_ts"
    )


def export_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase log as keyed records with a JSON value and a type header."""
    purchases = Ledger(spark, base_dir).purchase_log.dropDuplicates(["seq"])
    return topics.encode_purchases(purchases)


def run_export_event_log(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: write key, value and type header as a log dataset clustered by key, a busy one in several files."""
    path = f"{output_dir.rstrip('/')}/purchases"
    (
        export_event_log(spark, input_dir)
        .repartitionByRange("record_key", "seq")
        .sortWithinPartitions("record_key", "seq")
        .write.mode("overwrite")
        .parquet(path)
    )
    return path


def append_event_log(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch to a keyed log dataset, idempotently per ``batch_id``.

    Files hold ranges of ``card_no`` and ``seq`` in order, so a busy card has several;
    the only directory level is the batch.  Writing a batch id again
    replaces that batch's partition (dynamic overwrite) instead of adding.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .repartitionByRange("card_no", "seq")
        .sortWithinPartitions("card_no", "seq")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def event_log_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the purchase log as one batch (twice, to show it adds nothing) and read it back."""
    purchases = Ledger(spark, base_dir).purchase_log.dropDuplicates(["seq"])
    path = f"{scratch_dir(spark, 'event-log')}/purchases"
    append_event_log(purchases, path, 0)
    append_event_log(purchases, path, 0)
    return spark.read.schema(T.StructType(S.PURCHASE_LOG.fields + [T.StructField("batch_id", T.LongType())])).parquet(path).select(
        "id", "card_no", "amount", "ts", "seq"
    )
