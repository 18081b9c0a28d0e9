"""Connected components of a graph given as links.

Two steps alternate. In the first, every node points its larger neighbours to the smallest node
it knows; in the second, it points its smaller neighbours and itself there. Links are moved, never
multiplied, and the number of rounds grows with the logarithm of the longest chain. There is no
limit on rounds: it ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.session import cut_lineage


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """links has a > b."""
    if larger:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    # Smallest first, joined back: a node with very many neighbours is pre-aggregated and can be split.
    least = around.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    moved = around.join(least, "node")
    if larger:
        moved = moved.filter("other > node").select(F.col("other").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b), component being the smallest node it is joined with.

    Nodes are of any type with an order. Links with a null end or with equal ends join nothing.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
    links = cut_lineage(links.filter("real").select("a", "b").distinct())
    state = None
    while True:
        links = cut_lineage(_towards_smallest(_towards_smallest(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
