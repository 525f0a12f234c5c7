"""Approximate reports against exact brute force, and models on held-out data."""

import support
from pyspark.sql import functions as F

from cardledger.plans import models, sketches
from cardledger.operators.dedupe import first_delivery


def test_distinct_cards_within_five_percent(spark):
    base = support.data_dir("sf0.01")
    log = spark.read.parquet(f"{base}/purchase_log.parquet")
    exact = {r.day: r.n for r in log.groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct("card_no").alias("n")).collect()}
    est = {r.day: r.distinct_cards for r in sketches.approx_distinct_cards_daily(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_two_percent(spark):
    base = support.data_dir("sf0.01")
    amounts = sorted(float(r.amount) for r in first_delivery(spark.read.parquet(f"{base}/purchase_log.parquet"))
                     .filter("amount > 0").collect())
    import math

    est = {r.quantile: r.amount for r in sketches.approx_amount_quantiles(spark, base).collect()}
    for q in (0.5, 0.9, 0.99):
        exact = amounts[math.ceil(q * len(amounts)) - 1]
        assert abs(est[q] - exact) <= 0.02 * exact


def test_heavy_cards(spark):
    base = support.data_dir("sf0.01")
    purchases = first_delivery(spark.read.parquet(f"{base}/purchase_log.parquet"))
    n = purchases.count()
    counts = {r.card_no: r["count"] for r in purchases.groupBy("card_no").count().collect()}
    got = {r.card_no: r.purchases for r in sketches.approx_heavy_cards(spark, base).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(v - counts[c]) <= 0.01 * counts[c] for c, v in got.items())


def test_risk_model_beats_chance_on_held_out_decisions(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    base = support.data_dir("sf0.01")
    live = spark.read.parquet(f"{base}/decision_log.parquet").dropDuplicates(["id"]).select(
        "id", (F.col("status") == "REJECTED").cast("double").alias("label"))
    data = models.purchase_features(spark, base).join(live, "id")
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    model = Pipeline(stages=[
        VectorAssembler(inputCols=models.RISK_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = test.withColumn("score", models.risk_score(model))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(scored)
    assert auc > 0.6
    scored = models.decline_risk_model(spark, base)
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_segments_cover_every_card_with_purchases(spark):
    base = support.data_dir("sf0.01")
    seg = models.card_spend_segments(spark, base)
    cards = spark.read.parquet(f"{base}/purchase_log.parquet").select("card_no").distinct().count()
    assert seg.count() == cards
    assert seg.select("segment").distinct().count() <= 4
