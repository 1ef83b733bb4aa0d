"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


#: A node's links are dealt over this many parts, so that no task gets all links of a busy node.
SPREAD = 64


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``m``, the smallest v of each u.

    The smallest v of each part of a node's links is known first; these few
    rows then learn the node's smallest, and pass it on to the part's links.
    """
    dealt = links.withColumn("part", F.pmod(F.hash("v"), F.lit(SPREAD)))
    parts = dealt.groupBy("u", "part").agg(F.min("v").alias("m"))
    least = parts.groupBy("u").agg(F.min("m").alias("m"))
    return dealt.join(parts.drop("m").join(least, "u"), ["u", "part"]).select("u", "v", "m")


def _state(edges: DataFrame) -> tuple:
    """Number and combined hash of the links: equal for equal sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    Alternating large-star and small-star steps: every node points its larger
    neighbours, then its smaller ones, at the smallest node it knows.  The number
    of links never grows, the links of a busy node are spread over many tasks, and
    the steps needed grow with the logarithm of the longest path.  Each step is cut off with a reliable
    checkpoint, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    x, y = F.col(a), F.col(b)
    edges = (
        links.where(x.isNotNull() & y.isNotNull() & (x != y))
        .select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = large.where("u != v").distinct()
        small = (
            _with_least(large)
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        edges, before = small, state
        state = _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
