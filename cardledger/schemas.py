"""Declared schemas of the ledger tables and the vocabulary of decisions.

Money is exact: ``DECIMAL(18, 2)`` everywhere.  Times are UTC timestamps.
Every log carries ``seq``, its position in the shared log numbering; a larger
``seq`` arrived later.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Authorization outcomes, in the order the rules are tried.
INVALID_AMOUNT = "INVALID_AMOUNT"
UNKNOWN_CARD = "UNKNOWN_CARD"
MISSING_BALANCE = "MISSING_BALANCE"
MISSING_LIMIT = "MISSING_LIMIT"
OVER_LIMIT = "OVER_LIMIT"
OK = "OK"
REASONS = (OK, INVALID_AMOUNT, UNKNOWN_CARD, MISSING_BALANCE, MISSING_LIMIT, OVER_LIMIT)

ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"

# Adjustment types carried by the adjustment log.
PURCHASE = "PURCHASE"
PAYMENT = "PAYMENT"
ADJUSTMENT_TYPES = (PURCHASE, PAYMENT)

# Topic names of the raw message log.
TOPIC_PURCHASES = "purchases"
TOPIC_ACCEPTED = "accepted-purchases"
TOPIC_REJECTED = "rejected-purchases"
TOPIC_ADJUSTMENTS = "balance-adjustments"
TOPIC_BALANCES = "balances"
TOPIC_LIMITS = "limits"
PURCHASE_TOPICS = (TOPIC_PURCHASES, TOPIC_ACCEPTED, TOPIC_REJECTED)
AMOUNT_TOPICS = (TOPIC_BALANCES, TOPIC_LIMITS)

# Card numbers are 16 digits drawn from [10^15, 10^16).
CARD_NO_LOW = 10**15
CARD_NO_HIGH = 10**16


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CARD_APPLICATIONS = _struct(
    ("application_id", T.StringType()),
    ("limit_text", T.StringType()),
    ("received_at", T.TimestampType()),
)

PURCHASE_REQUESTS = _struct(
    ("request_id", T.StringType()),
    ("card_path", T.StringType()),
    ("amount_body", T.StringType()),
    ("received_at", T.TimestampType()),
    ("seq", T.LongType()),
)

PURCHASE_LOG = _struct(
    ("id", T.StringType()),
    ("card_no", T.StringType()),
    ("amount", MONEY),
    ("ts", T.TimestampType()),
    ("seq", T.LongType()),
)

DECISION_LOG = _struct(
    ("id", T.StringType()),
    ("card_no", T.StringType()),
    ("amount", MONEY),
    ("ts", T.TimestampType()),
    ("status", T.StringType()),
    ("seq", T.LongType()),
)

LIMIT_LOG = _struct(
    ("card_no", T.StringType()),
    ("credit_limit", MONEY),
    ("ts", T.TimestampType()),
    ("seq", T.LongType()),
)

BALANCE_LOG = _struct(
    ("card_no", T.StringType()),
    ("balance", MONEY),
    ("ts", T.TimestampType()),
    ("seq", T.LongType()),
)

ADJUSTMENT_LOG = _struct(
    ("card_no", T.StringType()),
    ("amount", MONEY),
    ("ts", T.TimestampType()),
    ("type", T.StringType()),
    ("seq", T.LongType()),
)

TOPIC_RECORDS = _struct(
    ("topic", T.StringType()),
    ("log_partition", T.IntegerType()),
    ("log_offset", T.LongType()),
    ("record_key", T.StringType()),
    ("record_value", T.StringType()),
    ("log_ts", T.TimestampType()),
    ("type_header", T.StringType()),
)

CARD_QUERIES = _struct(
    ("query_id", T.StringType()),
    ("route", T.StringType()),
    ("card_path", T.StringType()),
    ("asked_at", T.TimestampType()),
)

APPEND_TIMES = _struct(
    ("seq", T.LongType()),
    ("appended_at", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "card_applications": CARD_APPLICATIONS,
    "purchase_requests": PURCHASE_REQUESTS,
    "purchase_log": PURCHASE_LOG,
    "decision_log": DECISION_LOG,
    "limit_log": LIMIT_LOG,
    "balance_log": BALANCE_LOG,
    "adjustment_log": ADJUSTMENT_LOG,
    "topic_records": TOPIC_RECORDS,
    "card_queries": CARD_QUERIES,
    "append_times": APPEND_TIMES,
}
