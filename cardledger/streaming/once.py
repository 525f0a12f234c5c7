"""Let each id of a stream pass once, and of its copies in a micro-batch the one with the lowest ``seq``.

A micro-batch is first reduced to a row per id, in groups of ids that any task
can take, so a card with very many purchases is spread over all tasks.  Then
Spark drops the ids that earlier micro-batches had; it keeps them in the
state store and never forgets one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of ids in a micro-batch. A task holds one group at a time.
GROUPS = 256


def once_per(rows: DataFrame, key: str) -> DataFrame:
    """The first row for every ``key`` of a stream with a ``seq``; same columns."""

    def lowest(group: pa.Table) -> pa.Table:
        placed = group.select([key, "seq"]).append_column("place", pa.array(np.arange(group.num_rows)))
        firsts = placed.sort_by("seq").group_by(key, use_threads=False).aggregate([("place", "first")])
        return group.take(firsts["place_first"])

    groups = rows.groupBy(F.pmod(F.xxhash64(key), F.lit(GROUPS)))
    return groups.applyInArrow(lowest, rows.schema).dropDuplicates([key])
