"""Selection, projection, grouping and ranking over DataFrames.

Each function maps DataFrames to a DataFrame and leaves the physical plan to
Catalyst: filters and projections reach the Parquet scan, grouping uses
partial (map-side) aggregation before its one shuffle, and top-k is planned
as ``TakeOrderedAndProject`` without a global sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Relational selection with bag semantics: duplicates survive."""
    return df.where(predicate)


def project_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Set projection: the distinct combinations of ``cols`` (null equals null)."""
    return df.select(*cols).distinct()


def keep_values_in_set(df: DataFrame, cols: Sequence[str], values: Iterable, name: str = "ids") -> DataFrame:
    """Value-level projection: per row, the listed columns' values that lie in
    ``values`` (in column order, null never belongs), then distinct arrays."""
    allowed = list(values)
    arr = F.array(*[F.col(c) for c in cols])
    kept = F.filter(arr, lambda x: F.coalesce(x.isin(allowed), F.lit(False)))
    return df.select(kept.alias(name)).distinct()


def filter_date_range(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Keep rows whose timestamp lies in [lo, hi], both bounds inclusive."""
    return df.where(F.col(col).between(F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi))))


def having_threshold(df: DataFrame, keys: Sequence[str], agg: Column, name: str, minimum) -> DataFrame:
    """Groups whose aggregate is at least ``minimum``."""
    return df.groupBy(*keys).agg(agg.alias(name)).where(F.col(name) >= minimum)


def group_aggregate(df: DataFrame, keys: Sequence[str | Column], aggs: Sequence[Column]) -> DataFrame:
    """Apply aggregates per group; null keys form one group."""
    return df.groupBy(*keys).agg(*aggs)


def group_values(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Each key's values as a sorted array, one element per row."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias(name))


def global_max(df: DataFrame, col: Column, name: str) -> DataFrame:
    """Greatest value, null on empty input."""
    return df.agg(F.max(col).alias(name))


def global_mean(df: DataFrame, col: Column, name: str) -> DataFrame:
    """Arithmetic mean, 0.0 when there is no value."""
    return df.agg(F.coalesce(F.avg(col), F.lit(0.0)).cast("double").alias(name))


def mean_by_parity(df: DataFrame, col: str, key_name: str = "parity", name: str = "mean") -> DataFrame:
    """Mean per ``value mod 2`` (0 or 1 even for negative values)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.pmod(F.col(col), F.lit(2)).cast("int").alias(key_name))
        .agg(F.avg(col).alias(name))
    )


def count_distinct_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """Exact number of distinct keys; a null key counts as one more."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``: a bounded top-k, no global sort."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group; ties never add a row.

    ``row_number() <= n`` is planned with a per-group limit before the
    window's shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns.

    One scan computes every statistic of every column; ``stack`` then turns
    the single result row into one row per column.
    """
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).cast("bigint").alias(f"{c}__min"),
            F.max(c).cast("bigint").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    pieces = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in cols
    )
    return wide.selectExpr(
        f"stack({len(cols)}, {pieces}) as (column, n, mean, stddev, min, max)"
    )
