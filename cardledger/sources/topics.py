"""Decoders for raw topic records: keyed JSON values into typed log rows.

Values are parsed once into Spark's VARIANT type, which keeps the JSON type
of every field, so the checks are exact: an id must be a JSON string, a
timestamp a JSON integer, an amount a JSON number or a numeric string whose
exact value fits money.  Unknown fields are ignored.  A record that fails
any check is not dropped: it lands in the quarantine with its topic,
partition, offset, raw value and the first failed check as ``error``.

Every record lands exactly once, as ``purchase``, ``adjustment``,
``amount``, ``tombstone`` or ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger import schemas as S
from cardledger.functions.decimal_text import with_money_text

RECORD_KEY = ["topic", "log_partition", "log_offset"]
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# The epoch milliseconds that a timestamp, a 64-bit count of microseconds, can hold.
MAX_EPOCH_MS = (2**63 - 1) // 1000

# Follows a record's value while it is parsed.
_END = "end of value"

LANDED_PURCHASE = "purchase"
LANDED_ADJUSTMENT = "adjustment"
LANDED_AMOUNT = "amount"
LANDED_TOMBSTONE = "tombstone"
LANDED_QUARANTINE = "quarantine"


def distinct_records(records: DataFrame) -> DataFrame:
    """Rows captured twice collapse; producer retries at a new offset stay."""
    return records.dropDuplicates(RECORD_KEY)


def _whole_json(raw: Column) -> Column:
    """The text as one JSON value, null if it is none or if anything follows the value.

    The parser ignores what comes after the first value. So the text is parsed as
    the first of two elements, and the second must be found where it was put.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_END}"]')))
    ends = F.try_variant_get(pair, "$[1]", "string") == _END
    return F.when(ends, F.try_variant_get(pair, "$[0]", "variant"))


def _present(f: Column) -> Column:
    return f.isNotNull() & ~F.is_variant_null(f)


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _type_of(f: Column) -> Column:
    """The JSON type name of a field, null when the field is absent or JSON null."""
    return F.when(_present(f), F.schema_of_variant(f))


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, message in checks:
        cond = F.coalesce(failed, F.lit(True))
        expr = F.when(cond, F.lit(message)) if expr is None else expr.when(cond, F.lit(message))
    return expr


def _written_amount(raw: Column, amount: Column) -> Column:
    """The digits of a record's amount as its text has them, null if its name is written in escapes.

    The parser turns numbers with exponents into doubles, which round. A nested
    field may be called amount too, so the number must have the parsed value.
    """
    written = F.regexp_extract_all(raw, F.lit(r'"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.get(F.filter(written, lambda text: text.try_cast("double") == amount), F.lit(0))


_JSON_FIELDS = ("cardNo", "id", "amount", "timestamp", "type")


def decode(records: DataFrame) -> DataFrame:
    """Decode every record by its topic's rules in one pass.

    Adds ``landed_as``, ``error`` and the typed fields ``card_no``, ``id``,
    ``amount``, ``ts``, ``type`` and ``status`` (null where they do not apply).
    The value is parsed once; each field is extracted once into its own
    column, so the generated code stays small.
    """
    key = F.col("record_key")
    raw = F.col("record_value")
    topic = F.col("topic")
    is_purchase = topic.isin(*S.PURCHASE_TOPICS)
    is_adjustment = topic == S.TOPIC_ADJUSTMENTS
    is_amount = topic.isin(*S.AMOUNT_TOPICS)

    df = records.withColumn("_v", _whole_json(raw))
    df = df.select(
        "*",
        F.schema_of_variant("_v").alias("_t"),
        *[F.try_variant_get("_v", f"$.{name}", "variant").alias(f"_f_{name}") for name in _JSON_FIELDS],
    )
    df = df.select(
        "*",
        *[_type_of(F.col(f"_f_{name}")).alias(f"_t_{name}") for name in _JSON_FIELDS],
        *[F.try_variant_get(f"_f_{name}", "$", "string").alias(f"_s_{name}") for name in _JSON_FIELDS],
        F.try_variant_get("_f_timestamp", "$", "bigint").alias("_ms"),
        F.try_variant_get("_v", "$", "string").alias("_s_root"),
    )
    amount_type = F.when(is_amount, F.col("_t")).otherwise(F.col("_t_amount"))
    amount_text = F.when(
        (amount_type == "STRING") | _is_number(amount_type),
        F.when(is_amount & (amount_type != "STRING"), F.regexp_replace(raw, r"\s", ""))
        .when(is_amount, F.col("_s_root"))
        .when(amount_type == "DOUBLE",
              F.coalesce(_written_amount(raw, F.try_variant_get("_f_amount", "$", "double")), F.col("_s_amount")))
        .otherwise(F.col("_s_amount")),
    )
    df = with_money_text(df.withColumn("_amount_text", amount_text), "_amount_text", "_amount_ok", "_amount")

    def absent(name: str) -> Column:
        return F.col(f"_t_{name}").isNull()

    ms = F.col("_ms")
    in_range = ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS)
    object_checks = [
        (key.isNull(), "null key"),
        (F.col("_v").isNull(), "value is not JSON"),
        (~F.col("_t").startswith("OBJECT"), "value is not a JSON object"),
        (~(absent("cardNo") | ((F.col("_t_cardNo") == "STRING") & (F.col("_s_cardNo") == key))),
         "cardNo is not the record key"),
        (~(absent("amount") | F.col("_amount_ok")), "amount is not an exact money value"),
        (~(absent("timestamp") | (F.col("_t_timestamp").isin(*INTEGER_TYPES) & in_range)),
         "timestamp is not an integer in range"),
    ]
    df = df.withColumn("_obj_error", _first_error(object_checks))
    purchase_error = F.coalesce(
        F.col("_obj_error"),
        F.when(~(absent("id") | (F.col("_t_id") == "STRING")), F.lit("id is not a string")),
    )
    adjustment_error = F.coalesce(
        F.col("_obj_error"),
        F.when(
            ~(absent("type") | ((F.col("_t_type") == "STRING") & F.col("_s_type").isin(*S.ADJUSTMENT_TYPES))),
            F.lit("unknown adjustment type"),
        ),
    )
    amount_error = _first_error(
        [
            (key.isNull(), "null key"),
            (F.col("_v").isNull(), "value is not JSON"),
            (~((F.col("_t") == "STRING") | _is_number(F.col("_t"))), "value is not a number"),
            (~F.col("_amount_ok"), "value is not an exact money value"),
        ]
    )
    error = (
        F.when(is_purchase, purchase_error)
        .when(is_adjustment, adjustment_error)
        .when(is_amount & raw.isNull() & key.isNotNull(), F.lit(None))
        .when(is_amount, amount_error)
        .otherwise(F.lit("unknown topic"))
    )
    landed = (
        F.when(F.col("error").isNotNull(), F.lit(LANDED_QUARANTINE))
        .when(is_purchase, F.lit(LANDED_PURCHASE))
        .when(is_adjustment, F.lit(LANDED_ADJUSTMENT))
        .when(raw.isNull(), F.lit(LANDED_TOMBSTONE))
        .otherwise(F.lit(LANDED_AMOUNT))
    )
    status = F.when(topic == S.TOPIC_ACCEPTED, F.lit(S.ACCEPTED)).when(topic == S.TOPIC_REJECTED, F.lit(S.REJECTED))
    json_record = is_purchase | is_adjustment
    df = df.withColumn("error", error)
    decoded = F.struct(
        F.col("error").alias("error"),
        landed.alias("landed_as"),
        key.alias("card_no"),
        F.when(is_purchase & ~absent("id"), F.col("_s_id")).alias("id"),
        F.col("_amount").alias("amount"),
        F.when(json_record & in_range, F.timestamp_millis(ms)).alias("ts"),
        F.when(is_adjustment & ~absent("type"), F.col("_s_type")).alias("type"),
        status.alias("status"),
    )
    # The decoded fields come out of a generator: a later filter on
    # landed_as then runs on the decoded rows instead of being rewritten
    # into the scan's filter, which would evaluate every check twice.
    return df.select(*records.columns, F.inline(F.array(decoded)))


def purchases_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("landed_as") == LANDED_PURCHASE).select(
        "topic", "log_partition", "log_offset", "id", "card_no", "amount", "ts", "status"
    )


def adjustments_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("landed_as") == LANDED_ADJUSTMENT).select(
        "log_partition", "log_offset", "card_no", "amount", "ts", "type"
    )


def amounts_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("landed_as").isin(LANDED_AMOUNT, LANDED_TOMBSTONE)).select(
        "topic", "log_partition", "log_offset", "card_no", "amount"
    )


def quarantine_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("landed_as") == LANDED_QUARANTINE).select(
        "topic", "log_partition", "log_offset", F.col("record_value").alias("value"), "error"
    )


def encode_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases as keyed records: card key, JSON value with epoch-millisecond time, type header."""
    value = F.to_json(
        F.struct(
            F.col("id").alias("id"),
            F.col("card_no").alias("cardNo"),
            F.col("amount").alias("amount"),
            F.unix_millis("ts").alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    return purchases.select(
        "seq",
        F.col("card_no").alias("record_key"),
        value.alias("record_value"),
        F.lit("Purchase").alias("type_header"),
    )
