"""Connected components of a graph whose links are a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.shared import Workspace


def components(work: Workspace, links: DataFrame, name: str) -> DataFrame:
    """``row, component`` for each row in ``links`` (columns ``a, b``); a component is named by its smallest row.

    In every round each row takes the smallest name among its neighbours, and
    then the name which that one has. The rounds needed grow with the logarithm of the
    longest path, and end when no name changes.
    """
    both = work.store(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links")
    names = work.store(both.groupBy(F.col("a").alias("row")).agg(F.least("row", F.min("b")).alias("component")), f"{name}-0")
    number = 0
    while True:
        near = both.join(names, both["b"] == names["row"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = names.join(near, names["row"] == near["a"]).select("row", "component", F.least("component", "near").alias("near"))
        head = names.select(F.col("row").alias("near"), F.col("component").alias("far"))
        number += 1
        new = work.store(nearer.join(head, "near").select(
            "row", F.least("near", "far").alias("component"), (F.least("near", "far") != F.col("component")).alias("changed")),
            f"{name}-{number}")
        work.drop(f"{name}-{number - 1}")
        names = new.select("row", "component")
        if new.filter("changed").isEmpty():
            work.drop(f"{name}-links")
            return names
