"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab import storage


def _with_least(pairs: DataFrame) -> DataFrame:
    """``node``, ``other`` and the least node among a node and its others; no node is gathered in one task."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node")


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """The component of every node that has an edge: ``node``, ``component`` (its least node).

    Nodes are of any type with an order.  Stars are formed in turns: every node hands its greater
    neighbours to its least one, then its smaller ones.  So long chains shrink by a factor in each round,
    and no number of rounds is set.  Each round is written to the shared folder.  Null nodes are ignored.
    """
    folder = storage.run_dir(edges.sparkSession, "components")
    pairs = edges.select(F.col(one).alias("node"), F.col(other).alias("other")).where("node is not null and other is not null")
    alone = pairs.where("node = other").select("node", F.col("node").alias("component"))
    stars = storage.write_table(pairs.where("node <> other").distinct(), f"{folder}/round-0")
    before, number = None, 0
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            break
        before, number = state, number + 1
        both = stars.unionAll(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _with_least(large)  # each pair has the greater node first
        handed = small.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other")
        kept = small.select("node", F.col("least").alias("other"))
        stars = storage.write_table(handed.unionAll(kept).distinct(), f"{folder}/round-{number}")
    centres = stars.select(F.col("other").alias("node"), F.col("other").alias("component"))
    return stars.select("node", F.col("other").alias("component")).unionAll(centres).unionAll(alone).groupBy("node").agg(
        F.min("component").alias("component"))
