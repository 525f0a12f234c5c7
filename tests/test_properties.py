"""Properties of the sequential fold on generated cards, checked against a plain loop."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardledger import schemas as S
from cardledger.plans.authorization import sequential_decisions

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
money = st.one_of(st.none(), st.integers(min_value=-500, max_value=20000).map(lambda c: Decimal(c) / 100))
card = st.sampled_from(["1111222233334444", "5555666677778888", "9999000011112222"])
purchase = st.tuples(card, money)
opening = st.one_of(st.none(), st.integers(min_value=-1000, max_value=50000).map(lambda c: Decimal(c) / 100))


def _loop(purchases, limits, balances):
    state = {c: [balances.get(c), limits.get(c)] for c in set(limits) | set(balances)}
    out = []
    for i, (c, a) in enumerate(purchases):
        bal, lim = state.get(c, [None, None])
        if a is None or a <= 0:
            r = S.INVALID_AMOUNT
        elif bal is None and lim is None:
            r = S.UNKNOWN_CARD
        elif bal is None:
            r = S.MISSING_BALANCE
        elif lim is None:
            r = S.MISSING_LIMIT
        elif bal + a > lim:
            r = S.OVER_LIMIT
        else:
            r = S.OK
            state[c] = [bal + a, lim]
        out.append((f"p{i}", r, bal))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    purchases=st.lists(purchase, min_size=1, max_size=40),
    limits=st.dictionaries(card, opening.filter(lambda v: v is not None), max_size=3),
    balances=st.dictionaries(card, opening.filter(lambda v: v is not None), max_size=3),
    partitions=st.sampled_from([1, 3, 8]),
)
def test_fold_matches_loop_for_any_partitioning(spark, purchases, limits, balances, partitions):
    rows = [(f"p{i}", c, a, T0, 100 + i) for i, (c, a) in enumerate(purchases)]
    # Shuffle row order on input: only seq decides.
    rows = rows[::-1]
    df = spark.createDataFrame(rows, S.PURCHASE_LOG).repartition(partitions)
    lim = spark.createDataFrame(list(limits.items()), "card_no string, credit_limit decimal(18,2)")
    bal = spark.createDataFrame(list(balances.items()), "card_no string, balance decimal(18,2)")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = sequential_decisions(df, lim, bal).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_id = {r.id: r for r in got}
    expect = _loop(purchases, limits, balances)
    assert len(got) == len(purchases)
    for pid, reason, before in expect:
        r = by_id[pid]
        assert r.reason == reason and r.balance_before == before
        assert (r.status == S.ACCEPTED) == (reason == S.OK)
        if reason == S.OK:
            assert r.balance_after == before + r.amount
            assert r.balance_after <= limits[r.card_no]
        else:
            assert r.balance_after == before
