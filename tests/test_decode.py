"""Raw topic records: typed decoding, quarantine and the export round trip."""

import datetime as dt

from support import D, ts, write_tables

from cardledger.plans import topics

T = ts("2026-01-05T00:00:00")
KEY = "4000000000000001"

# Made-up raw records for the test, good and deliberately broken.
PURCHASE_VALUES = [
    ('{"id":"a","cardNo":"%s","amount":100.00,"timestamp":1767571200123}' % KEY, "purchase", D("100.00")),
    ('{"timestamp":1767571200123,"amount":"12.5","extra":"ü"}', "purchase", D("12.50")),
    ('{"id":"b","amount":1E+3}', "purchase", D("1000.00")),
    ('{"id":"c","amount":null,"cardNo":null}', "purchase", None),
    ('{"id":"d","amount":12.345}', "quarantine", None),
    ('{"id":"e","amount":"1,000"}', "quarantine", None),
    ('{"id":"f","amount":1e30}', "quarantine", None),
    ('{"id":"g","cardNo":"9999"}', "quarantine", None),
    ('{"id":5}', "quarantine", None),
    ('{"timestamp":1.5}', "quarantine", None),
    ('{"id":"h"', "quarantine", None),
    ("", "quarantine", None),
    ("[100]", "quarantine", None),
    ('{"id":"i","amount":5} junk', "quarantine", None),
    ('{"id":"j","amount":5}{"id":"k"}', "quarantine", None),
    ('{"id":"l","amount":5},{"id":"m"}', "quarantine", None),
    (' {"id":"n","amount":5}\n', "purchase", D("5.00")),
    ('{"id":"o","amount":1234567890123456.78E0}', "purchase", D("1234567890123456.78")),
    ('{"id":"p","amount":12.340000000000000000001e0}', "quarantine", None),
    ('{"id":"q","note":{"amount":7e0},"amount" : 1.25e1}', "purchase", D("12.50")),
    ('{"id":"r","timestamp":999999999999999}', "purchase", None),
    ('{"id":"s","timestamp":9223372036854775807}', "quarantine", None),
]
AMOUNT_VALUES = [
    ("50000", "amount", D("50000")), ("1E+3", "amount", D("1000")), ("-0.00", "amount", D("0")),
    ('"250.00"', "amount", D("250")), (None, "tombstone", None), ("abc", "quarantine", None),
    ("0.004", "quarantine", None), ("12.345", "quarantine", None), ("[100]", "quarantine", None),
    ("true", "quarantine", None), ("{", "quarantine", None), ("", "quarantine", None),
    ("12 apples", "quarantine", None), ("1 000", "quarantine", None), ("5 {", "quarantine", None),
    ("5]", "quarantine", None), ("5,6", "quarantine", None), (" 5 ", "amount", D("5")),
    ("1234567890123456.78E0", "amount", D("1234567890123456.78")), ("12.340000000000000000001e0", "quarantine", None),
]
ADJUSTMENT_VALUES = [
    ('{"cardNo":"%s","amount":-5,"timestamp":1,"type":"PAYMENT"}' % KEY, "adjustment"),
    ('{"amount":5,"type":"purchase"}', "quarantine"),
    ('{"amount":5,"type":"REFUND"}', "quarantine"),
    ('{"amount":5}', "adjustment"),
]


def test_landing_of_every_record(spark, tmp_path):
    records = []
    offset = 0
    for value, _, _ in PURCHASE_VALUES:
        records.append(("purchases", 0, offset, KEY, value, T, "Purchase"))
        offset += 1
    records.append(("purchases", 0, 0, KEY, PURCHASE_VALUES[0][0], T, "Purchase"))  # captured twice
    records.append(("accepted-purchases", 1, 0, None, PURCHASE_VALUES[0][0], T, None))  # null key
    for i, (value, _, _) in enumerate(AMOUNT_VALUES):
        records.append(("limits", 0, i, KEY, value, T, None))
    for i, (value, _) in enumerate(ADJUSTMENT_VALUES):
        records.append(("balance-adjustments", 0, i, KEY, value, T, "BalanceAdjustment"))
    base = write_tables(spark, str(tmp_path), topic_records=records)

    landed = {(r.topic, r.log_partition, r.log_offset): r.landed_as
              for r in topics.land_topic_records(spark, base).collect()}
    assert len(landed) == len(records) - 1
    for i, (_, want, _) in enumerate(PURCHASE_VALUES):
        assert landed[("purchases", 0, i)] == want, PURCHASE_VALUES[i]
    assert landed[("accepted-purchases", 1, 0)] == "quarantine"
    for i, (_, want, _) in enumerate(AMOUNT_VALUES):
        assert landed[("limits", 0, i)] == want, AMOUNT_VALUES[i]
    for i, (_, want) in enumerate(ADJUSTMENT_VALUES):
        assert landed[("balance-adjustments", 0, i)] == want, ADJUSTMENT_VALUES[i]

    purchases = {r.log_offset: r for r in topics.decode_purchase_log(spark, base).filter(
        "ts is null or year(ts) < 10000").collect()}
    for i, (_, want, amount) in enumerate(PURCHASE_VALUES):
        if want == "purchase" and i in purchases:
            assert purchases[i].amount == amount
    assert purchases[0].ts == dt.datetime(2026, 1, 5, 0, 0, 0, 123000, tzinfo=dt.timezone.utc) or \
        purchases[0].ts.replace(tzinfo=None) == dt.datetime(2026, 1, 5, 0, 0, 0, 123000)
    amounts = {r.log_offset: r.amount for r in topics.decode_amount_changelog(spark, base).collect()}
    for i, (_, want, amount) in enumerate(AMOUNT_VALUES):
        if want in ("amount", "tombstone"):
            assert amounts[i] == amount
    summary = {r.topic: r for r in topics.quarantine_summary(spark, base).collect()}
    for r in summary.values():
        assert r.decoded + r.tombstones + r.quarantined == r.records


def test_export_then_decode_is_lossless(spark):
    import support
    from pyspark.sql import functions as F

    from cardledger.sources import topics as codec

    base = support.data_dir("odd")
    exported = topics.export_event_log(spark, base)
    as_records = exported.select(
        F.lit("purchases").alias("topic"), F.lit(0).alias("log_partition"), F.col("seq").alias("log_offset"),
        "record_key", "record_value", F.current_timestamp().alias("log_ts"), "type_header",
    )
    decoded = codec.purchases_of(codec.decode(as_records))
    original = spark.read.parquet(f"{base}/purchase_log.parquet").dropDuplicates(["seq"]).select(
        "seq", "id", "card_no", "amount", F.date_trunc("millisecond", "ts").alias("ts")
    )
    back = decoded.select(F.col("log_offset").alias("seq"), "id", "card_no", "amount", "ts")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
