"""Running aggregates per key that stay parallel when one key is hot.

A window ``PARTITION BY key ORDER BY seq`` puts every row of a key in one
task.  When one card carries a third of all rows that task is the whole job.
So all keys are cut at the same places of ``seq``, which are quantiles of the
whole input: however hot a key is and however its rows bunch up, one range
holds no more than its share of all rows.  Windows run per ``(key, range)``,
and a join adds the totals of the key's earlier ranges.  Results are
identical to the single window for any number of ranges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SPLIT = 1_000_000
#: Places of ``seq`` from which the cuts are taken, so also the finest division.
QUANTILES = 1000
_RANGE = "_range"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` is ``count``, ``sum`` or ``max``.

    ``inclusive`` counts the current row; otherwise only earlier rows count.
    """

    name: str
    how: str
    column: str | None = None
    inclusive: bool = True


def _total(spec: Running) -> Column:
    if spec.how == "count":
        return F.count(F.lit(1))
    if spec.how == "sum":
        return F.sum(spec.column)
    if spec.how == "max":
        return F.max(spec.column)
    raise ValueError(spec.how)


def _combine(spec: Running, offset: Column, within: Column) -> Column:
    if spec.how == "max":
        return F.greatest(offset, within)
    if spec.how == "count":
        return F.coalesce(offset, F.lit(0)) + within
    return F.when(within.isNull(), offset).when(offset.isNull(), within).otherwise(offset + within)


def in_ranges(df: DataFrame, order: str, rows_per_split: int, measured: DataFrame | None = None) -> DataFrame:
    """``df`` with the number of the range that each row's ``order`` falls into.

    One aggregate over ``order`` gives the cuts.  Rows of equal order share a range.
    If ``df`` is costly, ``measured`` may stand in for this aggregate: stored rows with about the same orders.
    """
    shares = [i / QUANTILES for i in range(1, QUANTILES)]
    found = (df if measured is None else measured).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(order, shares, 10 * QUANTILES).alias("cuts")).first()
    ranges = min(QUANTILES, max(1, math.ceil(found["n"] / rows_per_split)))
    cuts = [found["cuts"][i * QUANTILES // ranges - 1] for i in range(1, ranges)] if found["cuts"] else []
    splits = [-math.inf, *sorted({float(cut) for cut in cuts}), math.inf]
    if len(splits) == 2:
        return df.withColumn(_RANGE, F.lit(0.0))
    placed = df.withColumn("_order_value", F.coalesce(F.col(order).cast("double"), F.lit(-math.inf)))
    return Bucketizer(splits=splits, inputCol="_order_value", outputCol=_RANGE).transform(placed).drop("_order_value")


def running(
    df: DataFrame,
    keys: list[str] | str,
    order: str,
    specs: list[Running],
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    measured: DataFrame | None = None,
) -> DataFrame:
    """``df`` with one column per spec holding the running value in ``order`` per key.  Null keys are one key.

    ``measured`` is as in :func:`in_ranges`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ranged = in_ranges(df, order, rows_per_split, measured)
    totals = ranged.groupBy(*keys, _RANGE).agg(*[_total(s).alias(s.name) for s in specs])
    before = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.col(_RANGE).alias("_of_range"),
        *[(F.max if s.how == "max" else F.sum)(s.name).over(before).alias(f"_off_{s.name}") for s in specs],
    )

    def within(spec: Running) -> Column:
        last = Window.currentRow if spec.inclusive else -1
        window = Window.partitionBy(*keys, _RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
        return _total(spec).over(window)

    out = ranged.select("*", *[within(s).alias(f"_in_{s.name}") for s in specs])
    same = F.col(_RANGE) == F.col("_of_range")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return out.join(offsets, same, "left").select(
        *df.columns, *[_combine(s, F.col(f"_off_{s.name}"), F.col(f"_in_{s.name}")).alias(s.name) for s in specs])
