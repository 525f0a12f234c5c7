"""Requests from the gateway to their outcome, in one batch job that may be stopped anywhere."""

import pytest
import support
from support import D, ts, write_tables

from cardledger.plans import requests
from cardledger.plans.ledger import replay_ledger
from cardledger.sources.versions import Run, Tables

CARD = "4000000000000001"
T0 = ts("2026-01-05T00:00:00")


def outcomes(df):
    return {r["request_id"]: (r["outcome"], r["reason"], r["balance_after"]) for r in df.collect()}


def made_up(spark, folder, reqs):
    """One card with a limit of 100 and a logged purchase of 60 at position 5."""
    return write_tables(spark, str(folder), limit_log=[(CARD, D(100), T0, 1)], balance_log=[(CARD, D(0), T0, 2)],
                        purchase_log=[("p", CARD, D(60), T0, 5)], purchase_requests=reqs)


def test_requests_and_logged_purchases_affect_one_another(spark, tmp_path):
    late = made_up(spark, tmp_path / "late", [("a", CARD, "50", T0, 6), ("b", CARD, "40", T0, 7), ("b", CARD, "40", T0, 8)])
    assert outcomes(requests.process_purchase_requests(spark, late)) == {
        "a": ("REJECTED", "OVER_LIMIT", D(60)), "b": ("ACCEPTED", "OK", D(100))}
    early = made_up(spark, tmp_path / "early", [
        ("a", CARD, "50", T0, 4), ("b", "12", "5", T0, 7), ("c", CARD, "x", T0, 8), ("d", CARD, "0", T0, 9), ("e", None, None, T0, 10)])
    assert outcomes(requests.process_purchase_requests(spark, early)) == {
        "a": ("ACCEPTED", "OK", D(50)), "b": ("REFUSED", "BAD_CARD", None), "c": ("REFUSED", "BAD_AMOUNT", None),
        "d": ("REJECTED", "INVALID_AMOUNT", D(50)), "e": ("REFUSED", "BAD_CARD", None)}


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [0, 1, 3, 5])
def test_a_run_stopped_between_two_writes_leaves_nothing_behind(spark, tmp_path, monkeypatch, writes):
    base, out = support.data_dir("sf0.001"), str(tmp_path / "out")
    left, write, publish = [writes], Run.write, Run.publish

    def stopping(self, *args):
        left[0] -= 1
        if left[0] < 0:
            raise Stopped
        return write(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Run, "write", stopping)
        patch.setattr(Run, "publish", lambda self: stopping(self))
        with pytest.raises(Stopped):
            requests.run_process_purchase_requests(spark, base, out)
    assert Tables(spark, out).version == 0
    for _ in range(2):
        requests.run_process_purchase_requests(spark, base, out)
        tables = Tables(spark, out)
        stored = tables.read("outcomes", requests.OUTCOMES)
        assert outcomes(stored) == outcomes(requests.process_purchase_requests(spark, base))
        accepted = stored.filter("outcome = 'ACCEPTED'").count()
        assert accepted == tables.read("adjustments", "source_id string").distinct().count()
        assert accepted == tables.read("balances", "seq long").count()
        assert stored.count() == tables.read("refused", "seq long").count() + tables.read("purchases", "seq long").count()


def test_outcomes_of_earlier_runs_are_final_and_use_credit(spark, tmp_path):
    out = str(tmp_path / "out")
    requests.run_process_purchase_requests(spark, made_up(spark, tmp_path / "1", [("a", CARD, "30", T0, 6)]), out)
    both = [("a", CARD, "30", T0, 6), ("b", CARD, "20", T0, 7), ("c", CARD, "10", T0, 8)]
    requests.run_process_purchase_requests(spark, made_up(spark, tmp_path / "2", both), out)
    assert outcomes(Tables(spark, out).read("outcomes", requests.OUTCOMES)) == {
        "a": ("ACCEPTED", "OK", D(90)), "b": ("REJECTED", "OVER_LIMIT", D(90)), "c": ("ACCEPTED", "OK", D(100))}


def test_of_two_runs_at_once_one_publishes(spark, tmp_path):
    first, second = (Tables(spark, str(tmp_path / "t")).begin() for _ in range(2))
    first.write("rows", spark.range(3))
    second.write("rows", spark.range(5))
    first.publish()
    with pytest.raises(RuntimeError, match="another run"):
        second.publish()
    assert Tables(spark, str(tmp_path / "t")).read("rows", "id long").count() == 3


def test_no_requests_and_no_ledger(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "none"))
    requests.run_process_purchase_requests(spark, base, str(tmp_path / "out"))
    assert Tables(spark, str(tmp_path / "out")).read("outcomes", requests.OUTCOMES).count() == 0
    assert replay_ledger(spark, base).count() == 0
