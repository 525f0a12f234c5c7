"""Reports on limits, statements, latency and published records, on hand-made cases and against plain loops."""

import random
from datetime import date, timedelta

import support
from pyspark.sql import functions as F
from support import D, ts, write_tables

from cardledger.plans import exposure, latency, ledger, publishing, statements, topics
from cardledger.sources.tables import Ledger
from cardledger.sources.versions import Tables

CARD = "4000000000000001"
T0 = ts("2026-01-05T00:00:00")


def test_a_balance_that_resets_equals_a_loop_on_a_card_cut_into_ranges(spark):
    rng = random.Random(4)
    rows, balance, expected = [], {"hot": D(0), "other": D(0)}, {}
    for seq in range(900):
        card = "hot" if rng.random() < 0.9 else "other"
        if rng.random() < 0.05:
            value = rng.choice([None, D(rng.randint(-50, 50))])
            rows.append((card, seq, None, (value,)))
            balance[card] = value or D(0)
        else:
            change = D(rng.randint(-900, 900)) / 100
            rows.append((card, seq, change, None))
            balance[card] += change
        expected[seq] = balance[card]
    events = spark.createDataFrame(rows, "card_no string, seq long, change decimal(18,2), reset struct<value:decimal(18,2)>")
    got = exposure.resetting_balances(events, rows_per_split=70)
    assert {r["seq"]: r["balance"] for r in got.collect()} == expected


def test_only_live_acceptances_overspend(spark, tmp_path):
    live = [("a", CARD, D(80), T0, "ACCEPTED", 3), ("b", CARD, D(30), T0, "ACCEPTED", 4), ("b", CARD, D(30), T0, "ACCEPTED", 9),
            ("c", CARD, D(30), T0, "REJECTED", 5), ("d", CARD, None, T0, "ACCEPTED", 6), ("e", "x", D(5), T0, "ACCEPTED", 7)]
    base = write_tables(spark, str(tmp_path), limit_log=[(CARD, D(100), T0, 1), (CARD, D(1), T0, 20)],
                        balance_log=[(CARD, D(0), T0, 2), (CARD, None, T0, 7)], decision_log=live)
    got = [tuple(r) for r in exposure.live_overspend_report(spark, base).collect()]
    assert got == [(CARD, 2, 4, D(10))]


def test_backtest_at_the_real_limits_is_the_replay(spark):
    base = support.data_dir("sf0.001")
    rows = {r["factor"]: r for r in exposure.backtest_limits(spark, base).collect()}
    replayed = ledger.replay_ledger(spark, base)
    assert rows[D("1.00")]["accepted"] == replayed.filter("reason = 'OK'").count()
    final = ledger.final_state(replayed).agg(F.sum(F.greatest("balance", F.lit(0)))).first()[0]
    assert rows[D("1.00")]["outstanding"] == final
    assert len({r["accepted"] + r["over_limit"] for r in rows.values()}) == 1 and len(rows) == 5


def test_a_limit_between_two_cents_is_exact(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), limit_log=[(CARD, D("0.05"), T0, 1)], balance_log=[(CARD, D(0), T0, 2)],
                        purchase_log=[("a", CARD, D("0.02"), T0, 3), ("b", CARD, D("0.01"), T0, 4)])
    got = exposure.limits_backtest(ledger.ledger_events(Ledger(spark, base)), [D("0.50")]).first()
    assert (got["accepted"], got["over_limit"], got["outstanding"]) == (1, 1, D("0.02"))


def test_statements_have_quiet_months_and_end_with_the_replayed_balance(spark, tmp_path):
    base = write_tables(
        spark, str(tmp_path), limit_log=[(CARD, D(100), T0, 1)], balance_log=[(CARD, D(5), T0, 2)],
        purchase_log=[("a", CARD, D(40), T0, 3), ("late", CARD, D(10), T0, 9), ("no", CARD, D(900), T0, 10)],
        adjustment_log=[(CARD, D(-20), ts("2026-03-31T23:59:59.999999"), "PAYMENT", 8), ("other", D(3), T0 + timedelta(days=1), "PURCHASE", 11)])
    got = sorted(tuple(r) for r in statements.card_statement(spark, base).collect())
    assert got == [
        (CARD, date(2026, 1, 1), D(0), D(50), D(0), D(5), D(55)), (CARD, date(2026, 2, 1), D(55), D(0), D(0), D(0), D(55)),
        (CARD, date(2026, 3, 1), D(55), D(0), D(-20), D(0), D(35)), ("other", date(2026, 1, 1), D(0), D(0), D(0), D(3), D(3)),
        ("other", date(2026, 2, 1), D(3), D(0), D(0), D(0), D(3)), ("other", date(2026, 3, 1), D(3), D(0), D(0), D(0), D(3))]
    real = support.data_dir("odd")
    last = statements.card_statement(spark, real).groupBy("card_no").agg(F.max_by("closing_balance", "month").alias("last"))
    final = ledger.final_state(ledger.replay_ledger(spark, real))
    assert last.join(final, "card_no").filter(F.col("last") != F.coalesce("balance", F.lit(0))).count() == 0


def test_the_queue_of_undecided_purchases_equals_counting_it(spark):
    rng = random.Random(6)
    places = rng.sample(range(10_000), 600)
    pairs = [(str(i), places[2 * i], places[2 * i + 1]) for i in range(300)]
    frame = spark.createDataFrame(pairs, "id string, seq long, decided_seq long")
    got = {r["id"]: r["waiting"] for r in latency.with_waiting(frame, rows_per_split=50).collect()}
    assert got == {i: sum(a <= s < b for _, a, b in pairs) for i, s, _ in pairs}


def test_published_records_decode_to_the_values_they_came_from(spark, tmp_path):
    base = support.data_dir("sf0.001")
    path = publishing.run_publish_ledger_topics(spark, base, str(tmp_path))
    records = spark.read.parquet(path)
    assert records.count() == publishing.publish_ledger_topics(spark, base).count()
    from cardledger.sources.topics import decode

    raw = records.select("topic", F.lit(0).alias("log_partition"), F.col("seq").alias("log_offset"), "record_key", "record_value",
                         F.lit(T0).alias("log_ts"), "type_header")
    decoded = decode(raw)
    assert decoded.filter("landed_as = 'quarantine'").count() == 0
    bought = decoded.filter("topic = 'accepted-purchases'").select("log_offset", "amount")
    replayed = ledger.replay_ledger(spark, base).filter("reason = 'OK'").select("seq", "amount")
    assert sorted(map(tuple, bought.collect())) == sorted(map(tuple, replayed.collect()))


def test_the_card_store_equals_a_loop_over_decoded_records(spark, tmp_path):
    base = support.data_dir("odd")
    times = {tuple(r)[:3]: r["log_ts"] for r in Ledger(spark, base).topic_records.select("topic", "log_partition", "log_offset", "log_ts").collect()}
    latest, counts = {}, {}
    for r in topics.decode_amount_changelog(spark, base).collect():
        place = (times[r["topic"], r["log_partition"], r["log_offset"]], r["log_partition"], r["log_offset"])
        key = r["card_no"], r["topic"]
        latest[key] = max(latest.get(key, (place, r["amount"])), (place, r["amount"]), key=lambda entry: entry[0])
    for r in topics.merge_decisions(spark, base).collect():
        counts[r["card_no"], r["status"]] = counts.get((r["card_no"], r["status"]), 0) + 1
    rows = {(card, *(latest.get((card, topic), (None, None))[1] for topic in ("limits", "balances")),
             *(counts.get((card, status), 0) for status in ("ACCEPTED", "REJECTED"))) for card, _ in {**latest, **counts}}
    expected = {r for r in rows if r[1] is not None or r[2] is not None or r[3] + r[4]}
    assert {tuple(r) for r in publishing.restore_card_store(spark, base).collect()} == expected
    for _ in range(2):
        publishing.run_restore_card_store(spark, base, str(tmp_path))
    cards = Tables(spark, str(tmp_path)).read("cards", publishing.restore_card_store(spark, base).schema)
    assert {tuple(r) for r in cards.collect()} == expected and cards.count() == len(expected)
