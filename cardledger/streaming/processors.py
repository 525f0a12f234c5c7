"""Keyed stateful processors for the streaming ledger.

State lives in the streaming state store (RocksDB): each card's balance and
limit in cents, either may be missing, and the last applied ``seq`` (captured
copies are applied once).  A call to the store takes about as long as folding
a hundred events, so cards share entries: an entry holds the states of all
cards of a bucket and is read and written once per micro-batch.  Purchases come
here once per id, see :func:`cardledger.streaming.once.once_per`.

A row that goes through a Python processor costs far more than folding an
event.  So a bucket's events of a micro-batch are first sorted by ``seq`` and
packed, very many to a row, and the processor gives its results packed as well.
They are folded with the same step as in the batch fold
(:class:`cardledger.operators.fold.CardState`).  Events may carry opening values from
a static table; they seed the state the first time a card is seen.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cardledger.operators.fold import CardState

#: Entries of the state store that all cards share. Changing it needs a new checkpoint.
BUCKETS = 1024
#: Events in a packed row at most.
PACKED_EVENTS = 50_000

PACKED_SCHEMA = "bucket bigint, place int, events binary"
RESULT_SCHEMA = "events binary"
#: The events after the fold.
FOLDED_SCHEMA = "card_no string, seq bigint, kind int, cents bigint, id string, request_id string, error string, micros bigint, " \
                "reason string, after bigint, limit_after bigint"


def _to_bytes(events: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, events.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
        stream.write_table(events)
    return sink.getvalue().to_pybytes()


def pack(bucket: pa.Table) -> pa.Table:
    """The events of a bucket by ``seq``, up to ``PACKED_EVENTS`` to a row."""
    events = bucket.drop_columns(["bucket"]).combine_chunks()
    order = pc.sort_indices(events["seq"])
    rows = [_to_bytes(events.take(order.slice(start, PACKED_EVENTS))) for start in range(0, len(order), PACKED_EVENTS)]
    return pa.table({"bucket": bucket["bucket"].slice(0, len(rows)), "place": pa.array(range(len(rows)), pa.int32()), "events": pa.array(rows, pa.binary())})


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for events in batch["events"]:
            yield from pa.ipc.open_stream(events.as_buffer())


def fold_events(events: pa.Table, states: dict[str, CardState]) -> pa.Table:
    """Apply events in their order to the ``states`` of their cards; captured copies are left out."""
    n = len(events)
    reasons, after, limit_after, fresh = [None] * n, [None] * n, [None] * n, [True] * n
    columns = ("card_no", "seq", "kind", "cents", "error", "open_balance", "open_limit")
    for i, (card, seq, kind, cents, error, balance, limit) in enumerate(zip(*(events[name].to_pylist() for name in columns))):
        if error is not None:
            # A refused request passes by; nothing about it is kept.
            continue
        state = states.get(card)
        if state is None:
            state = states[card] = CardState(balance, limit)
        if seq == state.last_seq:
            fresh[i] = False
            continue
        state.last_seq = seq
        reasons[i], _ = state.apply(kind, cents)
        after[i], limit_after[i] = state.balance, state.limit
    folded = events.drop_columns(["open_balance", "open_limit"])
    found = {"reason": pa.array(reasons, pa.string()), "after": pa.array(after, pa.int64()), "limit_after": pa.array(limit_after, pa.int64())}
    for name, column in found.items():
        folded = folded.append_column(name, column)
    return folded.filter(pa.array(fresh, pa.bool_()))


class CardFoldProcessor(StatefulProcessor):
    """Fold each card's packed events in seq order across micro-batches; keyed by the cards' buckets."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.cards = handle.getValueState("cards", "states string")

    def handleInputRows(self, key, rows, timerValues):
        stored = self.cards.get()
        states = {card: CardState(*state) for card, *state in json.loads(stored[0])} if stored is not None else {}
        for row in sorted(rows, key=lambda row: row["place"]):
            yield Row(events=_to_bytes(fold_events(pa.ipc.open_stream(row["events"]).read_all(), states)))
        if states:
            self.cards.update((json.dumps([(card, s.balance, s.limit, s.last_seq) for card, s in states.items()]),))

    def close(self) -> None:
        pass
