"""Idempotent sinks: a rewritten batch adds nothing; a crash after a write repeats nothing."""

import support

from cardledger.plans import topics


def test_event_log_sink_is_idempotent_per_batch(spark, tmp_path):
    base = support.data_dir("sf0.001")
    purchases = spark.read.parquet(f"{base}/purchase_log.parquet").dropDuplicates(["seq"])
    path = str(tmp_path / "log")
    topics.append_event_log(purchases, path, 0)
    topics.append_event_log(purchases, path, 0)
    assert spark.read.parquet(path).count() == purchases.count()
    topics.append_event_log(purchases.limit(5), path, 1)
    assert spark.read.parquet(path).count() == purchases.count() + 5
