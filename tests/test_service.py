"""The purchase service: batches of any cut, copies that come late, running until stopped."""

import random
import threading
import time

import pytest
from support import D, ts, write_tables

from cardledger.plans.requests import OUTCOMES, process_purchase_requests
from cardledger.schemas import TABLES
from cardledger.sources.tables import Ledger, read_output
from cardledger.streaming import service

CARDS = ["4000000000000001", "4000000000000002"]
T0 = ts("2026-01-05T00:00:00")


def invented(seed):
    """Made-up events of two cards, with retries and redeliveries that come much later."""
    rng = random.Random(seed)
    tables = {"limit_log": [(card, D(300), T0, i) for i, card in enumerate(CARDS)], "balance_log": [(CARDS[0], D(0), T0, 5)],
              "purchase_log": [], "adjustment_log": [], "purchase_requests": []}
    for seq in range(10, 130):
        card, amount = rng.choice(CARDS), D(rng.randint(1, 90))
        kind = rng.choice(["request", "request", "request", "purchase", "adjustment", "refused"])
        if kind == "request":
            tables["purchase_requests"].append((f"r{rng.randint(0, 60)}", card, str(amount), T0, seq))
        elif kind == "refused":
            tables["purchase_requests"].append((f"bad{seq % 9}", "12", "1", T0, seq))
        elif kind == "purchase":
            tables["purchase_log"].append((f"{card}p{rng.randint(0, 15)}", card, amount, T0, seq))
        else:
            tables["adjustment_log"].append((card, -amount, T0, "PAYMENT", seq))
    # A redelivery has the card and amount of the first delivery.
    first = {}
    tables["purchase_log"] = [(i, c, first.setdefault(i, a), t, s) for i, c, a, t, s in tables["purchase_log"]]
    return tables


def rows(df):
    return sorted(tuple(r)[:7] for r in df.collect())


def append(spark, folder, tables, low, high):
    for name in service.INPUTS:
        part = [r for r in tables[name] if low <= r[-1] < high]
        spark.createDataFrame(part, TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("cuts", [[0, 200], [0, 3, 40, 41, 100, 200]])
def test_any_cut_into_batches_gives_the_batch_job_s_outcomes(spark, tmp_path, cuts):
    tables, arriving, out = invented(1), str(tmp_path / "in"), str(tmp_path / "out")
    for low, high in zip(cuts, cuts[1:]):
        append(spark, arriving, tables, low, high)
        service.run_purchase_service(spark, arriving, out)
    base = write_tables(spark, str(tmp_path / "all"), **tables)
    got = read_output(spark, f"{out}/outcomes", OUTCOMES)
    assert rows(got) == rows(process_purchase_requests(spark, base))
    accepted = got.filter("outcome = 'ACCEPTED'").select("id")
    posted = read_output(spark, f"{out}/adjustments", "source_id string")
    assert accepted.exceptAll(posted.toDF("id")).isEmpty() and posted.distinct().count() == posted.count()
    assert Ledger(spark, base).purchase_requests.count() > got.count()


def test_the_service_runs_until_it_is_stopped(spark, tmp_path):
    # Files that land one by one may fall into several batches, so only requests arrive while the service runs.
    tables = {name: rows if name == "purchase_requests" else [r for r in rows if r[-1] < 60] for name, rows in invented(2).items()}
    arriving, out = str(tmp_path / "in"), str(tmp_path / "out")
    append(spark, arriving, tables, 0, 60)
    thread = threading.Thread(target=service.run_purchase_service, args=(spark, arriving, out, "1 second"))
    thread.start()

    def until(n):
        for _ in range(90):
            if read_output(spark, f"{out}/outcomes", OUTCOMES).count() >= n:
                return
            time.sleep(1)
        raise AssertionError(f"fewer than {n} outcomes")

    first = len({r[0] for r in tables["purchase_requests"] if r[-1] < 60})
    until(first)
    late = [r for r in tables["purchase_requests"] if r[-1] >= 60]
    spark.createDataFrame(late, TABLES["purchase_requests"]).coalesce(1).write.mode("append").parquet(f"{arriving}/purchase_requests.parquet")
    until(len({r[0] for r in tables["purchase_requests"]}))
    assert thread.is_alive() and service.stop_purchase_service(spark, arriving, out) == 1
    thread.join(60)
    assert not thread.is_alive() and service.stop_purchase_service(spark, arriving, out) == 0
    base = write_tables(spark, str(tmp_path / "all"), **tables)
    assert rows(read_output(spark, f"{out}/outcomes", OUTCOMES)) == rows(process_purchase_requests(spark, base))
