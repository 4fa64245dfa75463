"""Connected components of a graph too large for one machine.

The edge list is rewritten in rounds that hang every node below ever smaller
neighbours (the large-star and small-star steps of Kiveris et al., 2014) until
each component is a star around its smallest node. The number of rounds grows
with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsilo.llm.common import saved


def _hang(pairs: DataFrame) -> DataFrame:
    """``pairs`` of (node, other) with ``top``: the smallest of the node and its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("top"))
    least = least.select(F.col("node").alias("_n"), F.least("node", "top").alias("top"))
    return pairs.join(least, F.col("node") == F.col("_n")).select("node", "other", "top")


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    return tuple(row)


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``) that isn't its component's smallest.

    Self links and repeated links are allowed. No links give an empty table.
    """
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    stars = saved(stars.where("node > other").distinct(), "components")
    before, now = None, _state(stars)
    while now != before and now[0]:
        both = stars.union(stars.select("other", "node"))
        large = _hang(both).where("other > node").select(F.col("other").alias("node"), F.col("top").alias("other")).distinct()
        small = _hang(large)
        small = small.select(F.col("other").alias("node"), F.col("top").alias("other")).union(small.select("node", "top"))
        stars = saved(small.where("node > other").distinct(), "components")
        before, now = now, _state(stars)
    return stars.select("node", F.col("other").alias("root"))
