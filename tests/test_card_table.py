"""The stored card table: merges touch only the buckets of cards with new entries."""

import pytest
from support import D, ts

from cardledger.plans import cards
from cardledger.sources.versions import Tables

T0 = ts("2026-01-05T00:00:00")


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    folder = str(tmp_path / "cards")

    def merge(limits, balances, buckets=8):
        return cards.merge_into(
            Tables(spark, folder), spark.createDataFrame(limits, "card_no string, credit_limit decimal(18,2), ts timestamp, seq long"),
            spark.createDataFrame(balances, "card_no string, balance decimal(18,2), ts timestamp, seq long"), buckets)

    def stored():
        return {tuple(r) for r in Tables(spark, folder).read("cards", cards.CARDS).collect()}

    numbers = [str(4 * 10**15 + i) for i in range(40)]
    merge([(n, D(100), T0, i) for i, n in enumerate(numbers)], [])
    first = Tables(spark, folder)
    assert len(first.runs) == 8 and len(stored()) == 40

    merge([(numbers[0], None, T0, 50)], [(numbers[0], D(7), T0, 51)])
    second = Tables(spark, folder)
    assert len(set(first.runs) & set(second.runs)) == 7
    assert stored() == {(n, D(100), None) for n in numbers[1:]} | {(numbers[0], None, D(7))}

    # A card without either value goes, and a merge of nothing changes nothing.
    merge([], [(numbers[0], None, T0, 60)])
    assert merge([], []) == 3 and stored() == {(n, D(100), None) for n in numbers[1:]}
    merge([(n, None, T0, 70) for n in numbers], [])
    assert stored() == set()
    merge([(numbers[0], D(1), T0, 80)], [])
    with pytest.raises(ValueError, match="buckets"):
        merge([(numbers[0], D(2), T0, 90)], [], buckets=9)
    assert stored() == {(numbers[0], D(1), None)}
