"""The authorization rules as one ordered column expression.

The first rule that applies wins: a non-positive or missing amount, then an
unknown card (no balance and no limit), a missing balance, a missing limit,
and finally the credit check, where reaching the limit exactly is allowed.
The same rules run inside the ordered fold (:mod:`cardledger.operators.fold`);
this form judges purchases against fixed balances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger import schemas as S


def reason(amount: Column, balance: Column, credit_limit: Column) -> Column:
    return (
        F.when(amount.isNull() | (amount <= 0), F.lit(S.INVALID_AMOUNT))
        .when(balance.isNull() & credit_limit.isNull(), F.lit(S.UNKNOWN_CARD))
        .when(balance.isNull(), F.lit(S.MISSING_BALANCE))
        .when(credit_limit.isNull(), F.lit(S.MISSING_LIMIT))
        .when(balance + amount > credit_limit, F.lit(S.OVER_LIMIT))
        .otherwise(F.lit(S.OK))
    )


def status(reason_col: Column) -> Column:
    return F.when(reason_col == S.OK, F.lit(S.ACCEPTED)).otherwise(F.lit(S.REJECTED))
