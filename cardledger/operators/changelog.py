"""Changelog reductions: the current value per card, as of the end or of a point.

A changelog holds absolute values per card; the entry with the largest
``seq`` wins and a null value is a tombstone that deletes the key.  The
reduction is a hash aggregate with map-side partial aggregation, so a card
with many entries never gathers its entries in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_entries(log: DataFrame, value: str, key: str = "card_no", order: str = "seq") -> DataFrame:
    """The last entry of every key: ``key, value, seq``; the value may be a tombstone (null)."""
    return log.groupBy(key).agg(
        F.max_by(F.col(value), F.col(order)).alias(value),
        F.max(order).alias(order),
    )


def current_values(log: DataFrame, value: str, key: str = "card_no", order: str = "seq") -> DataFrame:
    """Keys whose last entry holds a value: ``key, value, seq``; tombstoned keys are gone."""
    return latest_entries(log, value, key, order).filter(F.col(value).isNotNull())


def current_limits(limit_log: DataFrame) -> DataFrame:
    return current_values(limit_log, "credit_limit").select("card_no", "credit_limit")


def current_balances(balance_log: DataFrame) -> DataFrame:
    return current_values(balance_log, "balance").select("card_no", "balance")


def card_state(limit_log: DataFrame, balance_log: DataFrame) -> DataFrame:
    """``card_no, credit_limit, balance`` for every card with a current limit or balance.

    Either value is null when missing.  Both inputs are reduced before the
    join, so the join is between two tables of one row per card.
    """
    return current_limits(limit_log).join(current_balances(balance_log), "card_no", "full_outer")


def complete_cards(limit_log: DataFrame, balance_log: DataFrame) -> DataFrame:
    """Cards that have both a current limit and a current balance."""
    return current_limits(limit_log).join(current_balances(balance_log), "card_no", "inner")
