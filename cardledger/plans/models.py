"""Learned reports: decline risk and spending segments, trained with Spark MLlib.

Features are built with DataFrame aggregations and as-of joins; the models
train and score distributedly (logistic regression, k-means), so nothing is
collected to the driver except model coefficients and cluster centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.operators.dedupe import first_by, first_delivery
from cardledger.plans.ledger import purchases_asof
from cardledger.session import checkpoint_root, scratch_dir
from cardledger.sources.tables import Ledger

RISK_FEATURES = ["amount_d", "has_limit", "has_balance", "limit_d", "balance_d", "headroom", "ratio", "nonpositive"]
SEGMENT_FEATURES = ["log_purchases", "mean_ticket", "decline_rate", "payment_share", "limit_d"]
SEED = 7


def purchase_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase: amount and the limit and external balance in force when it arrived."""
    ledger = Ledger(spark, base_dir)
    return with_features(purchases_asof(ledger, first_delivery(ledger.purchase_log, ("card_no", "amount"))))


def with_features(purchases: DataFrame) -> DataFrame:
    """``purchases`` with ``RISK_FEATURES``, made of ``amount``, ``limit_asof`` and ``balance_asof``."""
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    limit_d = F.coalesce(F.col("limit_asof").cast("double"), F.lit(0.0))
    balance_d = F.coalesce(F.col("balance_asof").cast("double"), F.lit(0.0))
    return purchases.select(
        "*",
        amount.alias("amount_d"),
        F.col("limit_asof").isNotNull().cast("double").alias("has_limit"),
        F.col("balance_asof").isNotNull().cast("double").alias("has_balance"),
        limit_d.alias("limit_d"),
        balance_d.alias("balance_d"),
        (limit_d - balance_d - amount).alias("headroom"),
        F.when(limit_d > 0, (balance_d + amount) / limit_d).otherwise(F.lit(2.0)).alias("ratio"),
        (amount <= 0).cast("double").alias("nonpositive"),
    )


def decline_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on live decisions, then score the purchases that have no live decision yet.

    Label: the live status (REJECTED = 1) of the decision with the lowest
    seq per id.  Output per scored purchase: ``id, card_no, amount, seq,
    risk`` where ``risk`` is the predicted rejection probability.
    """
    ledger = Ledger(spark, base_dir)
    live = first_by(ledger.decision_log.select("id", "status", "seq"), "id").select(
        "id", (F.col("status") == S.REJECTED).cast("double").alias("label")
    )
    # Purchases feed the scaler, the solver and the scoring: find their state once, and
    # store only what the features are made of.
    path = f"{scratch_dir(spark, 'decline-risk')}/purchases"
    purchases = first_delivery(ledger.purchase_log, ("card_no", "amount")).join(live, "id", "left")
    labelled = purchases_asof(ledger, purchases)
    labelled.write.parquet(path)
    feats = with_features(spark.read.schema(labelled.schema).parquet(path))
    train = feats.filter(F.col("label").isNotNull()).select("label", *RISK_FEATURES)
    fresh = feats.filter(F.col("label").isNull())
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
        ]
    ).fit(train)
    return fresh.select("id", "card_no", "amount", "seq", risk_score(model).alias("risk"))


def risk_score(model) -> F.Column:
    """The fitted model as one column expression: a logistic function of scaled features.

    Only the coefficients and scales (one number per feature) leave the
    cluster; scoring then runs inside generated code with no Python.
    """
    scaler, lr = model.stages[1], model.stages[2]
    stds = scaler.std.toArray()
    weights = lr.coefficients.toArray()
    margin = F.lit(float(lr.intercept))
    for name, w, sd in zip(RISK_FEATURES, weights, stds):
        if sd > 0:
            margin = margin + F.col(name) * F.lit(float(w / sd))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def card_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card: volume, mean ticket, live decline rate, payment habit and limit."""
    ledger = Ledger(spark, base_dir)
    purchases = first_delivery(ledger.purchase_log, ("card_no", "amount")).groupBy("card_no").agg(
        F.count(F.lit(1)).alias("purchases"), F.avg(F.col("amount").cast("double")).alias("mean_ticket")
    )
    decisions = first_by(ledger.decision_log.select("id", "card_no", "status", "seq"), "id").groupBy("card_no").agg(
        F.avg((F.col("status") == S.REJECTED).cast("double")).alias("decline_rate")
    )
    payments = ledger.adjustment_log.groupBy("card_no").agg(
        F.avg((F.col("type") == S.PAYMENT).cast("double")).alias("payment_share")
    )
    limits = ledger.limit_log.groupBy("card_no").agg(F.max_by("credit_limit", "seq").alias("credit_limit"))
    joined = purchases.join(decisions, "card_no", "left").join(payments, "card_no", "left").join(
        limits, "card_no", "left"
    )
    return joined.select(
        "card_no",
        "purchases",
        F.log1p(F.col("purchases").cast("double")).alias("log_purchases"),
        F.coalesce("mean_ticket", F.lit(0.0)).alias("mean_ticket"),
        F.coalesce("decline_rate", F.lit(0.0)).alias("decline_rate"),
        F.coalesce("payment_share", F.lit(0.0)).alias("payment_share"),
        F.coalesce(F.col("credit_limit").cast("double"), F.lit(0.0)).alias("limit_d"),
    )


def card_spend_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Cards grouped into ``k`` spending segments with k-means on scaled features."""
    checkpoint_root(spark)
    feats = card_features(spark, base_dir).checkpoint()
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
        ]
    ).fit(feats)
    return model.transform(feats).select(
        "card_no", F.col("segment").cast("int").alias("segment"), "purchases", "mean_ticket", "decline_rate",
        "payment_share", F.col("limit_d").alias("credit_limit"),
    )
