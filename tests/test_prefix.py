"""The split running scan equals a single window, with a hot key cut into ranges."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardledger.operators.prefix import Running, in_ranges, running


def test_split_scan_equals_window(spark):
    rnd = random.Random(1)
    rows = []
    seq = 0
    for _ in range(4000):
        seq += rnd.randint(1, 3)
        card = "hot" if rnd.random() < 0.5 else f"c{rnd.randint(0, 40)}"
        value = None if rnd.random() < 0.05 else rnd.randint(-100, 100)
        rows.append((card, seq, value))
    df = spark.createDataFrame(rows, "card_no string, seq long, v long")
    specs = [Running("pos", "count"), Running("total", "sum", "v"), Running("prior", "max", "v", inclusive=False)]
    got = running(df, "card_no", "seq", specs, rows_per_split=100)
    w = Window.partitionBy("card_no").orderBy("seq")
    want = df.select(
        "card_no", "seq", "v",
        F.row_number().over(w).alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior"),
    )
    cols = ["card_no", "seq", "v", "pos", "total", "prior"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_reports_with_forced_splits_equal_unsplit(spark):
    import support

    from cardledger.plans import history, ledger, topics

    base = support.data_dir("sf0.01")
    log = spark.read.parquet(f"{base}/decision_log.parquet")
    split = history.purchase_history(log, rows_per_split=40).collect()
    plain = history.purchase_history(log).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, plain))

    scan_split = topics.event_log_scan(spark, base, rows_per_split=30).collect()
    scan_plain = topics.event_log_scan(spark, base).collect()
    assert sorted(map(tuple, scan_split)) == sorted(map(tuple, scan_plain))

    adj = spark.read.parquet(f"{base}/adjustment_log.parquet")
    bal = spark.read.parquet(f"{base}/balance_log.parquet")
    b_split = ledger.balance_updates(adj, bal, rows_per_split=20).collect()
    b_plain = ledger.balance_updates(adj, bal).collect()
    assert sorted(map(tuple, b_split)) == sorted(map(tuple, b_plain))


def test_ranges_stay_even_for_a_hot_key_with_bursty_seq(spark):
    burst = spark.range(20_000).select(F.lit("hot").alias("card_no"), F.col("id").alias("seq"))
    late = spark.createDataFrame([("hot", 10**12), ("cold", 10**12 + 1)], "card_no string, seq long")
    sizes = in_ranges(burst.union(late), "seq", rows_per_split=1000).groupBy("card_no", "_range").count()
    assert sizes.agg(F.max("count")).first()[0] <= 1100


def test_null_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(None, i) for i in range(10)] + [("a", 10)], "card_no string, seq long")
    got = running(rows, "card_no", "seq", [Running("pos", "count")], rows_per_split=3)
    assert sorted((r.seq, r.pos) for r in got.collect()) == [(i, i + 1) for i in range(10)] + [(10, 1)]
    assert running(rows.limit(0), "card_no", "seq", [Running("pos", "count")]).count() == 0


def test_ranges_measured_on_other_rows_give_the_same_sums(spark):
    df = spark.range(400).selectExpr("id % 3 AS k", "id AS seq", "id * 7 % 11 AS v")
    sums = [Running("total", "sum", "v")]
    expected = sorted(running(df, "k", "seq", sums).collect())
    assert sorted(running(df, "k", "seq", sums, 50, df.union(df.filter("seq < 90")).select("seq")).collect()) == expected
