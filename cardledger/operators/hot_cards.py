"""The ordered ledger fold for logs in which a few cards have very many events.

The plain fold decides all events of a card in one task.  Here the events of
hot cards are cut into blocks of ``seq`` that are folded side by side, which
needs the balance and limit at the start of each block.  They come from a
lean pass before it:

1. Each block is packed, in parallel, into short runs that keep only what can
   change a card's state, with a summary of each run.
2. One pass per hot card goes through its runs.  If the balance leaves room
   for all purchases of a run, or not even for the smallest, the summary
   gives the balance after it.  Only the other runs are applied event by event.
3. Each block is folded from the state found for it.

Decisions equal those of the plain fold.  Cards without many events take the
plain fold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.fold import (
    KIND_ADJUSTMENT, KIND_BALANCE, KIND_LIMIT, KIND_PURCHASE, OPENING_BALANCE_SEQ, OPENING_LIMIT_SEQ, CardState, ledger_fold, union_events,
)
from cardledger.operators.prefix import in_ranges
from cardledger.session import checkpoint_root

#: Events from which on a card is hot, and about as many as one task then folds.
BLOCK_EVENTS = 1_000_000
#: Events in a run.  A run is one small row, so a task never holds much of a card.
RUN_EVENTS = 1000
#: Stands for "no purchase in this run": more than any balance.
_NEVER = 2**62
#: Stands for a null amount among 64-bit numbers: less than any amount.
_NONE = -(2**63)
_SUMMARY = ("peak", "total", "low", "least", "adjusted")
_RUN_SCHEMA = "card_no string, _range double, seq long, kinds binary, cents binary, plain boolean, " + ", ".join(f"{name} long" for name in _SUMMARY)


def summary(kinds: np.ndarray, cents: np.ndarray) -> dict[str, int | bool]:
    """What a run of purchases and adjustments does to a balance if all its purchases fit, or none does.

    ``peak`` is the highest that a purchase takes the balance to if all are
    accepted, and ``total`` the change after the run.  ``low`` is the lowest
    change that adjustments alone reach, ``least`` the smallest purchase and
    ``adjusted`` the change if none is accepted.  Runs that set a limit or a
    balance, or whose sums could pass 64 bits, are not ``plain``.
    """
    if not len(kinds):
        return {"plain": True, "peak": -_NEVER, "total": 0, "low": 0, "least": _NEVER, "adjusted": 0}
    bought = kinds == KIND_PURCHASE
    if (kinds < KIND_ADJUSTMENT).any() or np.abs(cents.astype(float)).sum() >= _NEVER:
        return {"plain": False, "peak": 0, "total": 0, "low": 0, "least": 0, "adjusted": 0}
    every, none = np.cumsum(cents), np.cumsum(np.where(bought, 0, cents))
    return {
        "plain": True, "peak": int(every[bought].max(initial=-_NEVER)), "total": int(every[-1]), "low": int(none.min(initial=0)),
        "least": int(cents[bought].min(initial=_NEVER)), "adjusted": int(none[-1]),
    }


def pack(batches: Iterator[pa.RecordBatch], run_events: int) -> Iterator[pa.RecordBatch]:
    """Events sorted by card, range and ``seq`` as runs of up to ``run_events``, each of one card and range.

    Captured copies and purchases without a positive amount change nothing and are left out.  Every range gives a run,
    and its ``seq`` is that of its last event.
    """
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cards = batch["card_no"].dictionary_encode()
        card, part, seq, kind = (column.to_numpy(zero_copy_only=False) for column in (cards.indices, batch["_range"], batch["seq"], batch["kind"]))
        cents = pc.fill_null(batch["cents"], _NONE).to_numpy(zero_copy_only=False)
        changed = (card[1:] != card[:-1]) | (part[1:] != part[:-1])
        first, end = ((cards[i].as_py(), part[i], seq[i]) for i in (0, -1))
        fresh = np.concatenate([[first != before], changed | (seq[1:] != seq[:-1])])
        before = end
        used = fresh & ((kind != KIND_PURCHASE) | (cents > 0))
        cents = np.where((kind == KIND_ADJUSTMENT) & (cents == _NONE), 0, cents)
        starts = np.union1d(np.arange(0, len(seq), run_events), np.flatnonzero(changed) + 1).tolist()
        runs = []
        for start, stop in zip(starts, [*starts[1:], len(seq)]):
            kinds, values = (column[start:stop][used[start:stop]] for column in (kind, cents))
            runs.append({"card_no": cards[start].as_py(), "_range": part[start], "seq": seq[stop - 1], "kinds": kinds.astype(np.int8).tobytes(),
                         "cents": values.astype(np.int64).tobytes()} | summary(kinds, values))
        yield pa.RecordBatch.from_pylist(runs)


def settle(state: CardState, run: dict) -> None:
    """Take ``state`` past a run, by its summary if that is enough."""
    known = run["plain"] and state.balance is not None
    if known and state.limit is not None and state.balance + run["peak"] <= state.limit:
        state.balance += run["total"]
        return
    if known and (state.limit is None or state.balance + run["low"] + run["least"] > state.limit):
        state.balance += run["adjusted"]
        return
    events = zip(np.frombuffer(run["kinds"], np.int8).tolist(), np.frombuffer(run["cents"], np.int64).tolist())
    if not known:
        for kind, value in events:
            state.apply(kind, None if value == _NONE else value)
        return
    balance, limit = state.balance, state.limit
    for kind, value in events:
        if kind == KIND_ADJUSTMENT or balance + value <= limit:
            balance += value
    state.balance = balance


def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before each range, from runs sorted by card and ``seq``."""
    block, state = (None, None), CardState()
    for batch in batches:
        found = []
        for run in batch.to_pylist():
            if run["card_no"] != block[0]:
                state = CardState()
            if (run["card_no"], run["_range"]) != block:
                block = run["card_no"], run["_range"]
                found.append((*block, state.limit, state.balance))
            settle(state, run)
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.float64(), pa.int64(), pa.int64()))],
            names=["card_no", "_range", "limit", "balance"])


def tasks_for(logs: list[DataFrame], block_events: int = BLOCK_EVENTS) -> int | None:
    """Tasks that get about ``block_events`` rows of the stored ``logs`` each; None if the session has as many anyway."""
    tasks = math.ceil(sum(log.count() for log in logs) / block_events)
    return tasks if tasks > int(logs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def fold_blocks(events: DataFrame, block_events: int = BLOCK_EVENTS, run_events: int = RUN_EVENTS, tasks: int | None = None) -> DataFrame:
    """:func:`~cardledger.operators.fold.ledger_fold` with every card cut into blocks.  ``events`` is read several times."""
    ranged = in_ranges(events, "seq", block_events)
    lean = ranged.select("card_no", "_range", "seq", "kind", "cents")
    blocks = lean.repartition("card_no", "_range") if tasks is None else lean.repartition(tasks, "card_no", "_range")
    runs = blocks.sortWithinPartitions("card_no", "_range", "seq").mapInArrow(
        lambda batches: pack(batches, run_events), _RUN_SCHEMA)
    states = runs.repartition("card_no").sortWithinPartitions("card_no", "seq").mapInArrow(
        openings, "card_no string, _range double, limit long, balance long").checkpoint()
    seeds = [
        states.filter(F.col(name).isNotNull()).select(
            "card_no", "_range", F.lit(seq).cast("long").alias("seq"), F.lit(kind).alias("kind"), F.col(name).alias("cents"), F.lit(True).alias("_seed"))
        for name, seq, kind in (("limit", OPENING_LIMIT_SEQ, KIND_LIMIT), ("balance", OPENING_BALANCE_SEQ, KIND_BALANCE))
    ]
    folded = ledger_fold(union_events(ranged, *seeds), "card_no", "_range", tasks=tasks)
    return folded.filter(F.col("_seed").isNull()).drop("_seed", "_range")


def balanced_fold(events: DataFrame, logs: list[DataFrame], block_events: int = BLOCK_EVENTS) -> DataFrame:
    """:func:`~cardledger.operators.fold.ledger_fold`, with the cards that have more than ``block_events`` rows in ``logs`` cut into blocks.

    ``logs`` are the stored tables behind ``events``.  Short ones are only
    counted, of long ones ``card_no`` is read.
    """
    cards = logs[0].select("card_no")
    for log in logs[1:]:
        cards = cards.union(log.select("card_no"))
    if cards.count() <= block_events:
        return ledger_fold(events)
    checkpoint_root(events.sparkSession)
    hot = cards.groupBy("card_no").count().filter(F.col("count") > block_events).select("card_no").checkpoint()
    tasks = tasks_for(logs, block_events)
    if hot.isEmpty():
        return ledger_fold(events, tasks=tasks)
    # Stored once, as the blocks are read several times.
    events = events.checkpoint()
    # There is at most one hot card for every ``block_events`` rows.
    hot = F.broadcast(hot)
    return ledger_fold(events.join(hot, "card_no", "left_anti"), tasks=tasks).unionByName(
        fold_blocks(events.join(hot, "card_no", "left_semi"), block_events, tasks=tasks))
