"""Jobs with input and output locations: outputs as promised, reruns add nothing."""

import support
from pyspark.sql import functions as F

from cardledger.plans import authorization, history, ledger, topics


def test_authorization_job_derives_outputs_from_one_decisions_table(spark, tmp_path):
    base = support.data_dir("sf0.001")
    out = str(tmp_path / "auth")
    for _ in range(2):
        paths = authorization.run_authorization(spark, base, out)
    decisions = spark.read.parquet(paths["decisions"])
    accepted = spark.read.parquet(paths["accepted"])
    rejected = spark.read.parquet(paths["rejected"])
    adjustments = spark.read.parquet(paths["adjustments"])
    assert decisions.count() == accepted.count() + rejected.count()
    assert accepted.columns == ["id", "card_no", "amount", "ts", "seq"]
    assert adjustments.count() == accepted.count()
    assert adjustments.filter(F.col("type") != "PURCHASE").count() == 0


def test_replay_and_landing_jobs(spark, tmp_path):
    base = support.data_dir("sf0.001")
    paths = ledger.run_replay_ledger(spark, base, str(tmp_path / "replay"))
    rows = spark.read.parquet(paths["ledger"]).count()
    assert rows == ledger.replay_ledger(spark, base).count()
    landed = topics.run_land_topic_records(spark, base, str(tmp_path / "land"))
    total = sum(spark.read.parquet(p).count() for p in landed.values())
    assert total == topics.land_topic_records(spark, base).count()
    seqs = spark.read.parquet(f"{tmp_path}/land/landed").select("seq")
    assert seqs.distinct().count() == seqs.count()
    hist = history.run_build_purchase_history(spark, base, str(tmp_path / "hist"))
    assert spark.read.parquet(hist).count() == spark.read.parquet(f"{base}/decision_log.parquet").count()


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    import json

    from cardledger.__main__ import main

    main(["replay", support.data_dir("sf0.001"), str(tmp_path / "cli")])
    outputs = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["outputs"]
    assert spark.read.parquet(outputs["decisions"]).count() > 0
