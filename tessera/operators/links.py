"""Ranking the nodes of a link graph by who links to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.tables import stored

#: A node's links are dealt over this many keys, so that no task gets all links of a busy node.
SPREAD = 64


def link_ranks(links: DataFrame, damping: float = 0.85, tolerance: float = 5e-5, max_steps: int = 200) -> DataFrame:
    """Rank of every node in ``links`` (``src``, ``dst``; repeated links count each time).

    A node passes the share ``damping`` of its rank on, split evenly over its
    links; the rest, and the rank of nodes without links, goes to all nodes
    alike.  Ranks add up to 1.  Output: ``node``, ``rank``.

    What goes to all nodes alike is the same amount for each, so it is set to
    1 while iterating and the ranks are scaled at the end.  Steps stop once no
    node's value changes by more than ``tolerance`` of itself.  No step
    broadcasts a table, as the driver would receive it again in every step.
    """
    counted = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.withColumn("part", F.pmod(F.hash("dst"), F.lit(SPREAD))), "links")
    parts = counted.groupBy("src", "part").agg(F.sum("n").alias("n"))
    totals = parts.groupBy("src").agg(F.sum("n").alias("total"))
    shares = counted.join(parts.drop("n").join(totals, "src"), ["src", "part"]).select(
        "src", "part", "dst", (F.col("n") / F.col("total") * damping).alias("share")
    )
    shares = stored(shares, "link-shares")

    # One row for each node and part of its links; a node without links has part -1.
    ends = shares.select(F.col("dst").alias("node"), F.lit(-1).alias("part"))
    nodes = shares.select(F.col("src").alias("node"), "part").unionByName(ends).distinct()
    values = stored(nodes.withColumn("value", F.lit(1.0)), "node-values")
    for _ in range(max_steps):
        given = shares.hint("merge").join(values.select(F.col("node").alias("src"), "part", "value"), ["src", "part"])
        sums = given.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("value")).alias("got"))
        new = F.coalesce(F.col("got"), F.lit(0.0)) + 1.0
        step = values.select("node", "part", F.col("value").alias("old")).hint("merge").join(sums, "node", "left")
        step = step.select("node", "part", new.alias("value"), ((new - F.col("old")) / new).alias("change"))
        values = stored(step, "node-values")
        change = values.agg(F.max("change")).first()[0]
        if change is None or change <= tolerance:
            break
    ranks = values.groupBy("node").agg(F.max("value").alias("value"))
    return ranks.select("node", (F.col("value") / ranks.agg(F.sum("value")).scalar()).alias("rank"))
