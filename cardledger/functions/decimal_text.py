"""Exact parsing of decimal text into money, as column expressions.

Text is accepted only when it is plain ASCII decimal syntax and its exact
value fits money without rounding: at most two decimal places and a
magnitude below 10^16.  Spark's own cast would trim spaces and round
``0.004`` to ``0.00``, which would turn an invalid purchase into a valid
one, so the decision is made on the digits themselves and the cast is only
used once the text is known to be exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.schemas import MONEY

# Optional sign, digits with optional point and fraction (or a point and a
# fraction), optional exponent.  \z rather than $ so a final newline fails.
DECIMAL_SYNTAX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Largest number of integer digits money holds (values below 10^16).
MAX_INTEGER_DIGITS = 16
MAX_SCALE = 2


def _parts(text: Column) -> dict[str, Column]:
    int_digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    frac_digits = F.regexp_extract(text, r"^[+-]?[0-9]*\.([0-9]*)", 1)
    exponent_text = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1)
    exponent = F.when(exponent_text == "", F.lit(0)).otherwise(exponent_text.try_cast("bigint"))
    mantissa = F.concat(int_digits, frac_digits)
    significant = F.regexp_replace(mantissa, r"^0+", "")
    trailing_zeros = F.length(significant) - F.length(F.regexp_replace(significant, r"0+\z", ""))
    # value = significant * 10^(-scale0)
    scale0 = F.length(frac_digits).cast("bigint") - exponent
    places = scale0 - trailing_zeros
    integer_digits = F.length(significant).cast("bigint") - scale0
    return {
        "is_zero": significant == "",
        "places": places,
        "integer_digits": integer_digits,
    }


def is_exact_money_text(text: Column) -> Column:
    """True iff ``text`` is decimal syntax whose exact value fits money.

    Null text gives false.
    """
    p = _parts(text)
    fits = p["is_zero"] | (
        p["places"].isNotNull()
        & (p["places"] <= MAX_SCALE)
        & (p["integer_digits"] <= MAX_INTEGER_DIGITS)
    )
    return F.coalesce(text.rlike(DECIMAL_SYNTAX) & fits, F.lit(False))


def parse_money_text(text: Column) -> Column:
    """The money value of ``text``, or null when it is not exact money text."""
    p = _parts(text)
    value = F.when(p["is_zero"], F.lit(0).cast(MONEY)).otherwise(text.try_cast(MONEY))
    return F.when(is_exact_money_text(text), value)


def with_money_text(df: DataFrame, text: str, ok: str, value: str) -> DataFrame:
    """Add ``ok`` (exact money text?) and ``value`` (its money value) for column ``text``.

    The same rules as :func:`is_exact_money_text`, computed in steps so each
    intermediate is evaluated once per row; wide decoders use this form to
    keep generated code small.
    """
    t = F.col(text)
    df = df.withColumn("_mt_int", F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)).withColumn(
        "_mt_frac", F.regexp_extract(t, r"^[+-]?[0-9]*\.([0-9]*)", 1)
    ).withColumn("_mt_exp_text", F.regexp_extract(t, r"[eE]([+-]?[0-9]+)\z", 1))
    df = df.withColumn(
        "_mt_sig", F.regexp_replace(F.concat(F.col("_mt_int"), F.col("_mt_frac")), r"^0+", "")
    ).withColumn(
        "_mt_scale",
        F.length("_mt_frac").cast("bigint")
        - F.when(F.col("_mt_exp_text") == "", F.lit(0)).otherwise(F.col("_mt_exp_text").try_cast("bigint")),
    )
    sig = F.col("_mt_sig")
    trailing = F.length(sig) - F.length(F.regexp_replace(sig, r"0+\z", ""))
    fits = (sig == "") | (
        F.col("_mt_scale").isNotNull()
        & (F.col("_mt_scale") - trailing <= MAX_SCALE)
        & (F.length(sig).cast("bigint") - F.col("_mt_scale") <= MAX_INTEGER_DIGITS)
    )
    df = df.withColumn(ok, F.coalesce(t.rlike(DECIMAL_SYNTAX) & fits, F.lit(False)))
    df = df.withColumn(
        value, F.when(F.col(ok), F.when(sig == "", F.lit(0).cast(MONEY)).otherwise(t.try_cast(MONEY)))
    )
    return df.drop("_mt_int", "_mt_frac", "_mt_exp_text", "_mt_sig", "_mt_scale")


def strip_enclosing_quotes(text: Column) -> Column:
    """Remove one pair of enclosing double quotes when both are present."""
    return F.regexp_replace(text, r'(?s)^"(.*)"\z', "$1")
