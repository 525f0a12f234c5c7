"""Taking over a live ledger in one run, in several, and again after a stop."""

import pytest
import support
from pyspark.sql import functions as F
from support import D, ts, write_tables

from cardledger import schemas
from cardledger.plans import takeover
from cardledger.sources.versions import Run, Tables

CARD = "4000000000000001"
T0 = ts("2026-01-05T00:00:00")


def test_open_purchases_wait_for_the_last_live_decision(spark, tmp_path):
    base = write_tables(
        spark, str(tmp_path), limit_log=[(CARD, D(100), T0, 1)], balance_log=[(CARD, D(0), T0, 2)],
        purchase_log=[("open", CARD, D(50), T0, 3), ("live", CARD, D(90), T0, 4), ("new", CARD, D(5), T0, 9), ("open", CARD, D(50), T0, 10)],
        decision_log=[("live", CARD, D(90), T0, "ACCEPTED", 6), ("other", "x", D(1), T0, "REJECTED", 7)])
    got = {r["id"]: (r["source"], r["status"], r["reason"], r["balance_after"]) for r in takeover.take_over_live_ledger(spark, base).collect()}
    assert got == {"live": ("LIVE", "ACCEPTED", None, D(90)), "other": ("LIVE", "REJECTED", None, None),
                   "open": ("BACKLOG", "REJECTED", "OVER_LIMIT", D(90)), "new": ("NEW", "ACCEPTED", "OK", D(95))}


def decisions(spark, folder):
    return support.rows_of([r.asDict() for r in Tables(spark, folder).read("decisions", takeover.DECISIONS).collect()], takeover.DECISION_COLUMNS)


def test_runs_go_on_where_the_last_one_ended(spark, tmp_path, monkeypatch):
    base, early, out = support.data_dir("sf0.001"), str(tmp_path / "early"), str(tmp_path / "out")
    cut = spark.read.parquet(f"{base}/decision_log.parquet").agg(F.max("seq")).first()[0]
    for name, schema in schemas.TABLES.items():
        rows = spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
        (rows.filter(F.col("seq") <= cut + 300) if "seq" in rows.columns else rows).write.parquet(f"{early}/{name}.parquet")
    takeover.run_take_over(spark, early, out)
    assert 0 < decisions(spark, out).total()

    def stop(run):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "publish", stop)
        takeover.run_take_over(spark, base, out)
    for _ in range(2):
        takeover.run_take_over(spark, base, out)
        _, whole = support.spark_rows(takeover.take_over_live_ledger(spark, base))
        assert decisions(spark, out) == whole
    posted = [r[0] for r in Tables(spark, out).read("adjustments", "source_id string").collect()]
    made = Tables(spark, out).read("decisions", takeover.DECISIONS).filter("source != 'LIVE' and status = 'ACCEPTED'")
    assert sorted(posted) == sorted(r["id"] for r in made.collect())
    assert Tables(spark, out).version == 2
