"""Set and bag operations between two relations with the same columns.

All five operations are answered from one aggregate: tag each row with its
side, group by the row's columns (null equals null in grouping), and count
each side.  That is a single shuffle with map-side partial counts, so a
row repeated millions of times costs one partial row per task, where
``intersect``/``subtract`` would plan a join over every copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_counts(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per distinct row of either side: how often it occurs on each side."""
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("_l").alias("n_left"), F.sum("_r").alias("n_right")
    )


def union_distinct(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows occurring on either side, once."""
    return left.select(*cols).unionByName(right.select(*cols)).distinct()


def intersect_distinct(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows occurring on both sides, once."""
    counts = side_counts(left, right, cols)
    return counts.where((F.col("n_left") > 0) & (F.col("n_right") > 0)).select(*cols)


def difference_distinct(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows occurring on the left and never on the right, once."""
    counts = side_counts(left, right, cols)
    return counts.where((F.col("n_left") > 0) & (F.col("n_right") == 0)).select(*cols)


def rows_seen_n_times(df: DataFrame, cols: Sequence[str], n: int = 2) -> DataFrame:
    """Rows occurring exactly ``n`` times in one bag, once each."""
    return df.groupBy(*cols).count().where(F.col("count") == n).select(*cols)


def rows_once_only_left(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows occurring exactly once on the left and never on the right."""
    counts = side_counts(left, right, cols)
    return counts.where((F.col("n_left") == 1) & (F.col("n_right") == 0)).select(*cols)
