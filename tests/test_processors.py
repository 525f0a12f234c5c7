import pyarrow as pa

from cardledger.operators.fold import KIND_BALANCE, KIND_LIMIT, KIND_PURCHASE
from cardledger.streaming import processors


def bucket(*events):
    """Made-up events ``(card_no, seq, kind, cents, error)`` of one bucket."""
    names = ("card_no", "seq", "kind", "cents", "error")
    kinds = {"card_no": pa.string(), "error": pa.string(), "kind": pa.int32()}
    columns = {name: pa.array(values, kinds.get(name, pa.int64())) for name, values in zip(names, zip(*events))}
    texts = {name: pa.nulls(len(events), pa.string()) for name in ("id", "request_id")}
    numbers = {name: pa.nulls(len(events), pa.int64()) for name in ("open_balance", "open_limit", "micros")}
    return pa.table({"bucket": pa.array([7] * len(events)), **columns, **texts, **numbers})


def test_many_events_reach_the_processor_in_few_rows_by_seq(monkeypatch):
    monkeypatch.setattr(processors, "PACKED_EVENTS", 400)
    packed = processors.pack(bucket(*(("1", seq, KIND_PURCHASE, None, None) for seq in range(1000, 0, -1))))
    assert packed["bucket"].to_pylist() == [7] * 3 and packed["place"].to_pylist() == [0, 1, 2]
    events = pa.Table.from_batches(processors.unpack(packed.to_batches()))
    assert events["seq"].to_pylist() == list(range(1, 1001))


def test_packed_events_are_folded_on_from_the_state_before():
    states = {}

    def fold(*events):
        packed = processors.pack(bucket(*events))
        folded = processors.fold_events(pa.Table.from_batches(processors.unpack(packed.to_batches())), states)
        return [tuple(row[name] for name in ("seq", "reason", "after", "limit_after")) for row in folded.to_pylist()]

    assert fold(("1", 3, KIND_PURCHASE, 80, None), ("1", 2, KIND_BALANCE, 0, None), ("1", 1, KIND_LIMIT, 100, None)) == [
        (1, None, None, 100), (2, None, 0, 100), (3, "OK", 80, 100)]
    # A captured copy, purchases over the limit and without an amount, and a refused request, which leaves no state.
    assert fold(("1", 3, KIND_PURCHASE, 80, None), ("1", 4, KIND_PURCHASE, 21, None), ("1", 5, KIND_PURCHASE, None, None),
                ("refused", 6, KIND_PURCHASE, None, "Invalid amount")) == [
        (4, "OVER_LIMIT", 80, 100), (5, "INVALID_AMOUNT", 80, 100), (6, None, None, None)]
    assert list(states) == ["1"]
