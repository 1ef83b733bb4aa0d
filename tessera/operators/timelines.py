"""Running values and neighbours along time lines that one task could not hold.

A window over a whole key puts all its rows into one task, which fails for a
key that holds a large part of the table.  Here a time line is cut into short
spans.  Each span is worked on for itself and leaves one summary row; the
summaries of a key, one for each span with rows, are few whatever the number
of rows, and join the spans up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_extremes(changes: DataFrame, key: str, at: str, change: str, period: Column, span: str = "minute") -> DataFrame:
    """Least and greatest running sum of ``change`` within each ``period`` of a key's time line.

    ``period`` is an expression of ``at`` whose values each cover whole spans,
    such as the day.  The sum starts at 0 in every period; changes at one
    instant apply together.  Output: ``key``, ``period``, ``low``, ``high``.
    """
    instants = changes.groupBy(key, F.date_trunc(span, at).alias("_span"), at).agg(F.sum(change).alias("_change"))
    inside = Window.partitionBy(key, "_span").orderBy(at)
    sums = instants.select(key, "_span", period.alias("period"), "_change", F.sum("_change").over(inside).alias("_sum"))
    spans = sums.groupBy(key, "_span", "period").agg(
        F.sum("_change").alias("_change"), F.min("_sum").alias("_low"), F.max("_sum").alias("_high")
    )
    earlier = Window.partitionBy(key, "period").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_change").over(earlier), F.lit(0))
    return (
        spans.select(key, "period", (start + F.col("_low")).alias("_low"), (start + F.col("_high")).alias("_high"))
        .groupBy(key, "period")
        .agg(F.min("_low").alias("low"), F.max("_high").alias("high"))
    )


def neighbours(rows: DataFrame, key: str, at: str, tie: str, left: str, right: str, span: str = "hour") -> DataFrame:
    """``left`` of every row beside ``right`` of the key's next row, in order of ``at`` and ``tie``.

    One row for each pair of neighbours; either value may be null.
    """
    rows = rows.select(key, at, tie, left, right, F.date_trunc(span, at).alias("_span"))
    inside = Window.partitionBy(key, "_span").orderBy(at, tie)
    following = F.lead(F.struct(right)).over(inside)
    within = rows.select(F.col(left).alias("left"), following.alias("_next")).where("_next IS NOT NULL")

    order = F.struct(at, tie)
    ends = rows.groupBy(key, "_span").agg(
        F.min_by(F.struct(right), order).alias("_first"), F.max_by(F.struct(left), order).alias("_last")
    )
    after = F.lead("_first").over(Window.partitionBy(key).orderBy("_span"))
    across = ends.select(F.col("_last")[left].alias("left"), after.alias("_next")).where("_next IS NOT NULL")
    return within.unionByName(across).select("left", F.col("_next")[right].alias("right"))


def running_max(
    rows: DataFrame, key: str, at: str, tie: str, value: str, out: str, own: bool = False, backwards: bool = False, span: str = "day"
) -> DataFrame:
    """``rows`` with ``out``: the greatest ``value`` of the key's earlier rows, in order of ``at`` and ``tie``.

    ``own`` counts the row itself too, ``backwards`` turns the order round, and
    ``out`` is null where no such row has a value.  ``rows`` is read twice, so
    it should be a stored table.
    """
    turn = F.desc if backwards else F.asc
    spanned = rows.withColumn("_span", F.date_trunc(span, at))
    earlier = Window.partitionBy(key).orderBy(turn("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spanned.groupBy(key, "_span").agg(F.max(value).alias("_most"))
    spans = spans.select(key, "_span", F.max("_most").over(earlier).alias("_before"))
    inside = Window.partitionBy(key, "_span").orderBy(turn(at), turn(tie)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    joined = spanned.join(spans, [key, "_span"])
    return joined.withColumn(out, F.greatest(F.max(value).over(inside), "_before")).drop("_span", "_before")
