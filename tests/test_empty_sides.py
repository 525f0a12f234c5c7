"""Jobs and streams whose input leaves one side of their output without rows, and jobs that run again."""

import os

import pytest
from support import D, ts, write_tables

from cardledger.plans import authorization, ledger
from cardledger.streaming import jobs

T = ts("2026-01-05T00:00:00")
CARD = "4000000000000001"


def row(name, **values):
    """A made-up row of a ledger table; columns that are not given are null."""
    from cardledger import schemas

    schema = schemas.TABLES[name]
    names = schema.fieldNames() if hasattr(schema, "fieldNames") else [c.split()[0] for c in schema.split(", ")]
    return tuple(values.get(column) for column in names)


@pytest.fixture(scope="module")
def refused(spark, tmp_path_factory):
    """Tables in which every purchase, request and application is refused."""
    purchase = {"id": "p", "card_no": CARD, "amount": D("5.00"), "ts": T, "seq": 1}
    return write_tables(
        spark, str(tmp_path_factory.mktemp("refused")),
        purchase_log=[row("purchase_log", **purchase)],
        decision_log=[row("decision_log", **purchase, status="REJECTED")],
        purchase_requests=[row("purchase_requests", request_id="r", card_path="x", amount_body="5", received_at=T, seq=1)],
        card_applications=[row("card_applications", application_id="a", limit_text="much", received_at=T)],
    )


def test_jobs_without_purchases(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "none"))
    paths = authorization.run_authorization(spark, base, str(tmp_path / "out"))
    assert spark.read.parquet(paths["accepted"]).count() == 0
    assert ledger.resume_ledger_replay(spark, base).count() == 0


def test_redelivery_in_a_later_batch_is_not_written_again(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for seq in (1, 2):
        rows = spark.createDataFrame([("p", CARD, D("5.00"), T, seq)], "id string, card_no string, amount decimal(18,2), ts timestamp, seq long")
        rows.write.mode("append").parquet(source)
        arriving = spark.readStream.schema(rows.schema).parquet(source)
        jobs.stream_dedupe_redeliveries(arriving, out, str(tmp_path / "state")).awaitTermination()
    assert spark.read.option("basePath", out).parquet(f"{out}/batch_id=*").count() == 1
