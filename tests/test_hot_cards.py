"""Cards folded in blocks get the decisions of the plain fold."""

import random

import numpy as np
import pytest
import support
from pyspark.sql import functions as F
from support import D, ts, write_tables

from cardledger.operators import fold, hot_cards
from cardledger.plans import authorization, ledger

CARD, OTHER = "4354873037349413", "2222333344445555"


def made_up_events(seed, n, limit, payments):
    """Events of one busy card and a quiet one, with bursts that make blocks uneven, and captured copies."""
    rng, seq, rows = random.Random(seed), 0, [(CARD, 0, 0, limit), (CARD, 1, 1, 0), (OTHER, 0, 0, 500), (OTHER, 1, 1, 0)]
    for _ in range(n):
        seq += rng.choice([2, 2, 2, 500])
        kind = rng.choices([0, 1, 2, 3], [0.002, 0.002, payments, 1])[0]
        value = {0: rng.choice([None, limit, 2 * limit]), 1: rng.choice([None, 0, limit // 2]), 2: -rng.randint(-50, 900),
                 3: rng.choice([None, 0, -5, *range(1, 400)])}[kind]
        row = (CARD if rng.random() < 0.95 else OTHER, seq, kind, value)
        rows += [row] * rng.choice([1] * 20 + [2])
    return rows


@pytest.mark.parametrize("limit, payments", [(3000, 0.3), (3000, 0.0), (10**7, 0.1), (50, 0.5)])
def test_blocks_equal_the_plain_fold(spark, limit, payments):
    events = spark.createDataFrame(made_up_events(limit, 3000, limit, payments), "card_no string, seq long, kind int, cents long")
    want = sorted(map(str, fold.ledger_fold(events).collect()))
    assert sorted(map(str, hot_cards.fold_blocks(events, 170, run_events=7).select(*fold.ledger_fold(events).columns).collect())) == want


def test_summaries_settle_runs_as_single_events_do():
    rng = random.Random(5)
    for _ in range(3000):
        kinds = np.array(rng.choices([2, 3], k=rng.randint(0, 4)), dtype=np.int8)
        cents = np.array([rng.randint(1, 60) if kind == 3 else rng.randint(-60, 60) for kind in kinds], dtype=np.int64)
        limit, balance = rng.choice([None, 50, 100]), rng.choice([None, 0, 45, 100, 130])
        one, other = fold.CardState(balance, limit), fold.CardState(balance, limit)
        for kind, value in zip(kinds.tolist(), cents.tolist()):
            one.apply(kind, value)
        hot_cards.settle(other, {"kinds": kinds.tobytes(), "cents": cents.tobytes()} | hot_cards.summary(kinds, cents))
        assert (one.balance, one.limit) == (other.balance, other.limit)


def test_runs_that_all_fit_or_cannot_fit_are_settled_without_their_events():
    run = hot_cards.summary(np.array([3, 2, 3]), np.array([40, -10, 30]))
    for balance, after in ((0, 60), (200, 190)):
        state = fold.CardState(balance, 100)
        hot_cards.settle(state, run)
        assert state.balance == after


def test_amounts_whose_sum_passes_64_bits_are_applied_one_by_one():
    most = 10**18 - 1
    assert not hot_cards.summary(np.array([3] * 10), np.array([most] * 10))["plain"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", [ledger.replay_ledger, authorization.authorize_sequential])
def test_queries_do_not_depend_on_the_block_size(spark, query, scale):
    base = support.data_dir(scale)
    columns, want = support.spark_rows(query(spark, base))
    got = support.spark_rows(query(spark, base, block_events=50).select(*columns))[1]
    assert got == want, support.diff(got, want)


def test_a_hot_card_that_was_never_issued(spark, tmp_path):
    purchases = [(f"p{i}", CARD, D("1"), ts("2026-01-05T00:00:00"), i) for i in range(60)]
    base = write_tables(spark, str(tmp_path), purchase_log=purchases)
    rows = ledger.replay_ledger(spark, base, block_events=10).collect()
    assert {r.reason for r in rows} == {"UNKNOWN_CARD"} and len(rows) == 60


def test_the_fold_gathers_each_card_anew_after_a_join_by_card(spark):
    """The join may turn to a broadcast at run time, and then it no longer keeps a card's events together."""
    events = spark.range(9).selectExpr("cast(id % 3 as string) card_no", "id seq", "3 kind", "id cents")
    cards = spark.range(2).selectExpr("cast(id as string) card_no").hint("merge")
    folded = fold.ledger_fold(events.join(cards, "card_no", "left_anti"))
    assert "REPARTITION_BY_COL" in folded._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [ledger.replay_ledger, authorization.authorize_sequential])
def test_more_events_are_spread_over_more_tasks(spark, tmp_path, query):
    purchases = [(f"p{i}", f"{i % 1000:016}", D("1"), ts("2026-01-05T00:00:00"), i) for i in range(4000)]
    rows = query(spark, write_tables(spark, str(tmp_path), purchase_log=purchases), block_events=40)
    counts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == 4000 and max(counts) < 160
