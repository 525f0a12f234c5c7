"""Authorization rules, the sequential fold and the full replay on hand-made cases."""

import pytest
from support import D, ts, write_tables

from cardledger.plans import authorization, ledger

CARD = "1234567890"
T0 = ts("2026-01-05T00:00:00")


def _decide(spark, tmp_path, balance, limit, amounts, snapshot=False):
    limits = [(CARD, limit, T0, 1)] if limit is not None else []
    balances = [(CARD, balance, T0, 2)] if balance is not None else []
    purchases = [(f"p{i}", CARD, a, T0, 10 + i) for i, a in enumerate(amounts)]
    base = write_tables(spark, str(tmp_path), limit_log=limits, balance_log=balances, purchase_log=purchases)
    fn = authorization.authorize_purchases_snapshot if snapshot else authorization.authorize_sequential
    return [r.asDict() for r in fn(spark, base).orderBy("seq").collect()]


@pytest.mark.parametrize(
    "balance, limit, reason",
    [
        (D("999.99"), D("1000.00"), "OK"),  # exactly at the limit
        (D("999.99"), D("999.99"), "OVER_LIMIT"),  # one cent over
        (None, None, "UNKNOWN_CARD"),
        (None, D("1000.00"), "MISSING_BALANCE"),
        (D("999.99"), None, "MISSING_LIMIT"),
    ],
)
def test_single_purchase_cases(spark, tmp_path, balance, limit, reason):
    rows = _decide(spark, tmp_path, balance, limit, [D("0.01")])
    assert [r["reason"] for r in rows] == [reason]
    assert rows[0]["status"] == ("ACCEPTED" if reason == "OK" else "REJECTED")
    assert rows[0]["amount"] == D("0.01") and rows[0]["card_no"] == CARD


def test_invalid_amounts_rejected_even_on_unknown_card(spark, tmp_path):
    rows = _decide(spark, tmp_path, D("0"), D("100"), [D("0"), D("-5"), None])
    assert [r["reason"] for r in rows] == ["INVALID_AMOUNT"] * 3
    rows = _decide(spark, tmp_path / "u", None, None, [D("0"), None])
    assert [r["reason"] for r in rows] == ["INVALID_AMOUNT"] * 2


def test_rejection_uses_no_credit(spark, tmp_path):
    rows = _decide(spark, tmp_path, D("0"), D("100"), [D("60"), D("50"), D("40"), D("0.01")])
    assert [r["reason"] for r in rows] == ["OK", "OVER_LIMIT", "OK", "OVER_LIMIT"]
    assert [r["balance_before"] for r in rows] == [D("0"), D("60"), D("60"), D("100")]
    assert rows[-1]["balance_after"] == D("100.00")


def test_snapshot_accepts_all_against_fixed_balance(spark, tmp_path):
    rows = _decide(spark, tmp_path, D("0"), D("100"), [D("60"), D("50"), D("40"), D("0.01")], snapshot=True)
    assert [r["reason"] for r in rows] == ["OK"] * 4


def test_redelivered_purchase_decided_once(spark, tmp_path):
    limits = [(CARD, D("100"), T0, 1)]
    balances = [(CARD, D("0"), T0, 2)]
    purchases = [
        ("a", CARD, D("60"), T0, 10), ("a", CARD, D("60"), T0, 10),  # captured twice
        ("b", CARD, D("60"), T0, 11), ("a", CARD, D("60"), T0, 12),  # b is a separate purchase; a redelivered
    ]
    base = write_tables(spark, str(tmp_path), limit_log=limits, balance_log=balances, purchase_log=purchases)
    rows = authorization.authorize_sequential(spark, base).orderBy("seq").collect()
    assert [(r.id, r.seq, r.reason) for r in rows] == [("a", 10, "OK"), ("b", 11, "OVER_LIMIT")]


def test_hot_card_matches_plain_loop(spark, tmp_path):
    import random

    rnd = random.Random(3)
    amounts = [D(rnd.randint(-500, 9000)) / 100 for _ in range(3000)]
    rows = _decide(spark, tmp_path, D("10.00"), D("5000.00"), amounts)
    bal, expect = D("10.00"), []
    for a in amounts:
        if a <= 0:
            expect.append("INVALID_AMOUNT")
        elif bal + a > D("5000.00"):
            expect.append("OVER_LIMIT")
        else:
            expect.append("OK")
            bal += a
    assert [r["reason"] for r in rows] == expect
    assert rows[-1]["balance_after"] == bal


def test_replay_with_payment_and_limit_change(spark, tmp_path):
    limits = [(CARD, D("100"), T0, 1), (CARD, D("200"), T0, 7)]
    balances = [(CARD, D("0"), T0, 2)]
    adjustments = [(CARD, D("-30"), T0, "PAYMENT", 5)]
    purchases = [("p1", CARD, D("100"), T0, 3), ("p2", CARD, D("1"), T0, 4), ("p3", CARD, D("30"), T0, 6),
                 ("p4", CARD, D("100"), T0, 8)]
    base = write_tables(spark, str(tmp_path), limit_log=limits, balance_log=balances,
                        adjustment_log=adjustments, purchase_log=purchases)
    rows = ledger.replay_ledger(spark, base).orderBy("seq").collect()
    assert [r.reason for r in rows if r.kind == "purchase"] == ["OK", "OVER_LIMIT", "OK", "OK"]
    assert rows[-1].balance_after == D("200.00") and rows[-1].limit_after == D("200.00")


def test_adjustment_without_balance_starts_from_zero_and_ignores_type(spark, tmp_path):
    other = "2222333344445555"
    balances = [(other, D("10"), T0, 1)]
    adjustments = [(CARD, D("25"), T0, "PURCHASE", 2), (other, D("5"), T0, "PAYMENT", 3)]
    base = write_tables(spark, str(tmp_path), balance_log=balances, adjustment_log=adjustments)
    rows = {r.card_no: r.balance for r in ledger.update_balances(spark, base).collect()}
    assert rows == {CARD: D("25.00"), other: D("15.00")}
    ends = {r.card_no: r.balance for r in ledger.current_balances(spark, base).collect()}
    assert ends == rows


def test_asof_sees_tombstones(spark, tmp_path):
    limits = [(CARD, D("100"), T0, 1), (CARD, D("200"), T0, 3), (CARD, None, T0, 5)]
    purchases = [(f"p{s}", CARD, D("1"), T0, s) for s in (0, 2, 4, 6)]
    base = write_tables(spark, str(tmp_path), limit_log=limits, purchase_log=purchases)
    rows = ledger.join_state_asof(spark, base).orderBy("seq").collect()
    assert [r.limit_asof for r in rows] == [None, D("100.00"), D("200.00"), None]
    from cardledger.plans import cards

    assert cards.latest_limits(spark, base).count() == 0


def test_resume_equals_full_replay_at_any_cut(spark):
    import support

    base = support.data_dir("sf0.001")
    full = {r.seq: r for r in ledger.replay_ledger(spark, base).collect()}
    seqs = sorted(full)
    for cut in (seqs[0], seqs[len(seqs) // 3], seqs[-1] + 1):
        resumed = ledger.resume_ledger_replay(spark, base, cut).collect()
        assert {r.seq: r for r in resumed} == {s: r for s, r in full.items() if s >= cut}
