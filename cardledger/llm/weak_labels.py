"""Combine the votes of overlapping labellers that are right only in most cases."""

from __future__ import annotations

import math
from collections.abc import Mapping

ROUNDS = 30
#: A vote per labeller: 1 for, -1 against, 0 for nothing.
Votes = tuple[int, ...]


def posteriors(counts: Mapping[Votes, int], rounds: int = ROUNDS) -> dict[Votes, float]:
    """The chance that items with these votes are positive, by expectation-maximisation.

    Each labeller has a rate for each of its votes on positive and on negative
    items. Rates begin at taking every labeller to be
    mostly right, above all in its votes against.
    """
    labellers = range(max(map(len, counts), default=0))
    rates = [[{-1: 0.45, 0: 0.35, 1: 0.2}, {-1: 0.1, 0: 0.35, 1: 0.55}] for _ in labellers]
    share, chances = 0.5, {}
    for _ in range(rounds):
        chances = {votes: chance(math.log(share / (1 - share)) + sum(
            math.log(rates[i][1][v] / rates[i][0][v]) for i, v in enumerate(votes))) for votes in counts}
        sums = [[{-1: 1.0, 0: 1.0, 1: 1.0} for _ in (0, 1)] for _ in labellers]
        for votes, p in chances.items():
            for i, v in enumerate(votes):
                sums[i][1][v] += counts[votes] * p
                sums[i][0][v] += counts[votes] * (1 - p)
        rates = [[{v: x / sum(side.values()) for v, x in side.items()} for side in both] for both in sums]
        share = (1 + sum(counts[v] * p for v, p in chances.items())) / (2 + sum(counts.values()))
    return chances


def chance(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
