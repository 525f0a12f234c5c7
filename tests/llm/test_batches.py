"""How much of a table Python functions get and keep at a time."""

import pyarrow as pa
from pyspark.sql import functions as F

from cardledger.llm import fingerprints
from cardledger.llm.shared import BATCH_BYTES, LEAN_BATCH, Workspace


def test_large_rows_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    before = spark.conf.get(BATCH_BYTES)
    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = Workspace(spark, "batches").store(texts.mapInArrow(sizes, "rows long, bytes long"), "sizes")
    assert found.agg(F.sum("rows"), F.max("bytes") < 1.1 * LEAN_BATCH).first() == (2000, True)
    assert spark.conf.get(BATCH_BYTES) == before


def test_short_data_keeps_few_powers(monkeypatch):
    monkeypatch.setattr(fingerprints, "_kept", {})
    short, long = (fingerprints._some_powers(5, n).tolist() for n in (10, 1000))
    assert long[:10] == short == [5**i for i in range(10)]
    assert long[-1] == 5**999 % 2**64
    assert len(fingerprints._kept[5]) <= 2000
