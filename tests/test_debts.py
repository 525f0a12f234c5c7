"""Owed amounts by day and by age, on hand-made cases and against a plain queue."""

import random
from collections import defaultdict, deque
from datetime import date

from support import D, ts, write_tables

from cardledger.plans import debts

A, B = "4000000000000001", "4000000000000002"


def test_payments_settle_the_oldest_charge_first(spark, tmp_path):
    day = [ts(f"2026-01-{d:02d}T00:00:00") for d in range(1, 32)]
    late = ts("2026-04-05T00:00:00")
    moves = [(A, D(60), day[0], "PURCHASE", 1), (A, D(50), day[9], "PURCHASE", 2), (A, D(-70), day[10], "PAYMENT", 3),
             (A, D(10), late, "PURCHASE", 4), (B, D(-5), day[0], "PAYMENT", 5), (B, D(5), day[1], "PURCHASE", 6)]
    base = write_tables(spark, str(tmp_path), adjustment_log=moves)
    assert [tuple(r) for r in debts.debt_aging(spark, base).collect()] == [(A, D(50), D(10), D(0), D(40), D(0))]


def test_unpaid_charges_equal_a_queue_on_a_card_cut_into_ranges(spark):
    rng = random.Random(8)
    start, rows = ts("2026-01-05T00:00:00"), []
    queues, credit = defaultdict(deque), defaultdict(int)
    for seq in range(800):
        card, cents = ("hot" if rng.random() < 0.9 else "other"), rng.randint(-900, 1000) or 1
        rows.append((card, seq, start, D(cents) / 100))
        queue = queues[card]
        if cents > 0:
            queue.append([seq, cents])
        else:
            credit[card] -= cents
        while queue and credit[card]:
            part = min(credit[card], queue[0][1])
            credit[card] -= part
            queue[0][1] -= part
            if not queue[0][1]:
                queue.popleft()
    changes = spark.createDataFrame(rows, "card_no string, seq long, ts timestamp, change decimal(18,2)")
    got = {(r["card_no"], r["seq"]): r["unpaid"] for r in debts.unpaid_charges(changes, rows_per_split=70).collect()}
    assert got and got == {(card, seq): D(cents) / 100 for card, queue in queues.items() for seq, cents in queue}


def test_late_events_count_on_the_day_then_open(spark, tmp_path):
    first, second, fourth = (ts(f"2026-01-0{d}T12:00:00") for d in (1, 2, 4))
    base = write_tables(
        spark, str(tmp_path), limit_log=[(A, D(100), first, 1)], balance_log=[(A, D(0), first, 2), (B, D(-3), second, 6)],
        purchase_log=[("a", A, D(30), second, 3), ("b", A, D(20), first, 4), ("c", A, D(40), fourth, 5)],
        adjustment_log=[(A, D(25), fourth, "PURCHASE", 7)])
    rows = [tuple(r) for r in debts.daily_exposure(spark, base).orderBy("day").collect()]
    assert rows == [(date(2026, 1, 1), D(0), 1, D(100), 0), (date(2026, 1, 2), D(50), 1, D(50), 0),
                    (date(2026, 1, 3), D(50), 1, D(50), 0), (date(2026, 1, 4), D(115), 1, D(0), 1)]


def test_no_events_give_no_rows(spark, tmp_path):
    base = write_tables(spark, str(tmp_path))
    assert debts.daily_exposure(spark, base).count() == debts.debt_aging(spark, base).count() == 0
