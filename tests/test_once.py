"""Ids pass a stream once, whichever micro-batch or task their copies come in."""

from cardledger.streaming.jobs import use_rocksdb_state, write_batch
from cardledger.streaming.once import once_per

SCHEMA = "id string, card_no string, seq long"


def test_the_lowest_copy_passes_and_later_ones_never(spark, tmp_path):
    arriving, out = str(tmp_path / "in"), str(tmp_path / "out")
    use_rocksdb_state(spark)
    first = [(f"p{i % 300}", "hot", 1000 - i) for i in range(600)]
    for rows in (first, [("p0", "hot", 2000), ("new", "hot", 2001), ("new", "hot", 2002)], [("new", "other", 3000)]):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("append").parquet(arriving)
        stream = once_per(spark.readStream.schema(SCHEMA).parquet(arriving), "id")
        stream.writeStream.foreachBatch(lambda df, number: write_batch(df, out, number)).option(
            "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("id", "card_no", "seq").collect())
    assert got == sorted([(f"p{i}", "hot", 700 - i) for i in range(300)] + [("new", "hot", 2001)])
