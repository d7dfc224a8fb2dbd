"""Connected components of a graph kept as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Moves every node's neighbours (the larger ones, or the smaller and itself) to its smallest one.

    The minimum is a partial aggregate joined back, so no task holds all links of a hub.
    """
    if larger_only:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("hub"), F.least("hub", "low").alias("low"))
    joined = around.join(lowest, F.col("a") == F.col("hub"))
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select(F.col("hub").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links ``a``, ``b``; the component is its smallest node.

    Alternates between hooking larger and smaller neighbours to a node's smallest one, until only
    stars are left: a number of passes that grows with the logarithm of the graph. Each pass is
    checkpointed, so a lost executor costs one pass at most. Links of a node to itself, repeated
    and reversed links are allowed; an empty table has no components.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        count, total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not count or before == (count, total):
            break
        before = (count, total)
        links = _hook(_hook(links, larger_only=True), larger_only=False).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
