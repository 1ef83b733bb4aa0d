"""Running a caller's Python functions over DataFrames.

These are the library's only general-purpose Python paths.  Data crosses to
Python in Arrow batches (``pandas_udf``, ``mapInPandas``, ``applyInPandas``),
never row by row through pickled RDD rows.

Scale rules kept here:

* a map runs per Arrow batch, or per slice of one where its output may be
  much larger, so memory is bounded by the batch size;
* a combiner runs on each slice before any exchange (map-side combine) and
  again while a reducer task streams its input, so a key holding a third of
  all rows reaches the final reduce as one combined row, never as one giant
  group;
* reduce tasks (map / reduce and group reduces) stream their sorted input
  and call the caller once per key, instead of paying an Arrow round trip
  per group;
* only :func:`reduce_groups` (and :func:`map_reduce` without a combiner)
  hand a whole group to the caller, because that is their contract.
"""

from __future__ import annotations

import copy
import functools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def map_rows(
    df: DataFrame,
    fn: Callable[..., pd.Series],
    inputs: Sequence[str | Column],
    return_type: T.DataType | str,
    name: str,
) -> DataFrame:
    """Add one column computed by ``fn`` over pandas Series of ``inputs``."""
    udf = pandas_udf(fn, returnType=return_type)
    cols = [F.col(c) if isinstance(c, str) else c for c in inputs]
    return df.withColumn(name, udf(*cols))


def flat_map_rows(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Run ``fn`` on every Arrow batch; each input row may give zero or more rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Call ``fn(key, rows)`` once per group; it may yield zero or more rows.

    Rows are hash-partitioned on ``keys`` and sorted inside each task; the
    task streams its Arrow batches, re-cut so that no group spans two
    chunks, and calls ``fn`` for each group of a chunk.  A task holds one
    batch or one whole group at a time, whichever is larger: the whole
    group is what a group reduce is given.  Compared with one Arrow round
    trip per group, many small groups cost one pandas group-by per chunk.
    A null key is a group of its own.
    """
    keys = list(keys)
    out_t = _schema(schema)
    out_cols = out_t.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _sorted_chunks(_with_null_keys(batches, marks), keys):
            parts = [fn(key, g.reset_index(drop=True)) for key, g in _groups_of(chunk, keys)]
            parts = [p[out_cols] for p in parts if p is not None and len(p)]
            if parts:
                yield pd.concat(parts, ignore_index=True)

    exact, marks = _exact_keys(df, keys)
    return exact.repartition(*keys).sortWithinPartitions(*keys, *marks).mapInPandas(run, out_t)


def _exact_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with whole-number keys free of nulls, and the added columns that mark them.

    pandas turns a column of whole numbers with nulls into floats, which
    merges large keys.
    """
    whole = [k for k in keys if isinstance(df.schema[k].dataType, T.IntegralType)]
    marked = {f"_no_{k}": F.col(k).isNull() for k in whole}
    filled = {k: F.coalesce(F.col(k), F.lit(0).cast(df.schema[k].dataType)) for k in whole}
    return df.withColumns({**marked, **filled}) if whole else df, list(marked)


def _with_null_keys(batches: Iterator[pd.DataFrame], marks: list[str]) -> Iterator[pd.DataFrame]:
    """Put the nulls back, in columns of Python numbers where there are any."""
    for batch in batches:
        for mark in marks:
            missing = batch.pop(mark)
            if missing.any():
                key = mark.removeprefix("_no_")
                exact = batch[key].to_numpy(dtype=object)
                exact[missing.to_numpy()] = None
                batch[key] = pd.Series(exact, index=batch.index, dtype=object)
        yield batch


def _schema(s: T.StructType | str) -> T.StructType:
    return s if isinstance(s, T.StructType) else T._parse_datatype_string(s)


def _key_of(df: pd.DataFrame, i: int, keys: list[str]) -> tuple:
    """The key of row ``i``, read column by column: a whole row of numbers would become floats."""
    return tuple(None if pd.isna(df[k].iloc[i]) else df[k].iloc[i] for k in keys)


def _rows_with_key(df: pd.DataFrame, keys: list[str], key: tuple) -> pd.Series:
    mask = pd.Series(True, index=df.index)
    for k, v in zip(keys, key):
        mask &= df[k].isna() if v is None else (df[k] == v)
    return mask


def _sorted_chunks(
    batches: Iterator[pd.DataFrame], keys: list[str], combiner: Callable | None = None, combine_min_rows: int = 0
) -> Iterator[pd.DataFrame]:
    """Re-cut a stream of batches sorted by ``keys`` so no key spans two chunks.

    The last key of a batch may continue in the next batch, so its rows are
    carried over until the key changes.  A ``combiner`` shortens them
    whenever there are ``combine_min_rows``.
    """
    carry: list[pd.DataFrame] = []
    carry_key: tuple | None = None
    for batch in batches:
        if batch.empty:
            continue
        last = _key_of(batch, -1, keys)
        if carry and last == carry_key and _rows_with_key(batch, keys, last).all():
            carry.append(batch)
            if combiner is not None and sum(map(len, carry)) >= combine_min_rows:
                carry = [combiner(pd.concat(carry, ignore_index=True))]
            continue
        combined = pd.concat([*carry, batch], ignore_index=True) if carry else batch
        tail = _rows_with_key(combined, keys, last)
        if not tail.all():
            yield combined[~tail]
        carry, carry_key = [combined[tail]], last
    if carry:
        yield pd.concat(carry, ignore_index=True)


def _groups_of(df: pd.DataFrame, keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    codes = [pd.factorize(df[k], use_na_sentinel=False)[0] for k in keys]
    for _, g in df.groupby(codes, sort=False):
        yield _key_of(g, 0, keys), g


def _reduce_all(
    frame: pd.DataFrame, key: str, reducer: Callable, out_cols: list[str]
) -> pd.DataFrame:
    """Call ``reducer`` once per key of ``frame`` with numpy slices of its columns."""
    if frame.empty:
        return pd.DataFrame(columns=out_cols)
    codes, uniques = pd.factorize(frame[key], use_na_sentinel=False)
    order = np.argsort(codes, kind="stable")
    bounds = np.flatnonzero(np.diff(codes[order])) + 1
    columns = {c: frame[c].to_numpy()[order] for c in frame.columns}
    starts = np.concatenate([[0], bounds])
    ends = np.concatenate([bounds, [len(order)]])
    rows = []
    for lo, hi in zip(starts, ends):
        k = columns[key][lo]
        k = None if pd.isna(k) else k
        rows.extend(reducer((k,), {c: v[lo:hi] for c, v in columns.items()}))
    return pd.DataFrame(rows, columns=out_cols)


#: Pair rows that are buffered before they are combined.
COMBINE_MIN_ROWS = 100_000
#: Input that is mapped at once; the pairs may take many times its size.
SLICE_BYTES = 1 << 20


def _slices(batch: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    """``batch`` in runs of rows that take about ``size`` bytes each, one row at least."""
    if batch.empty:
        yield batch
        return
    ends = sum(batch[c].map(sys.getsizeof) for c in batch).cumsum()
    for _, piece in batch.groupby(ends // size, sort=False):
        yield piece.reset_index(drop=True)


def _combined(parts: Iterable[pd.DataFrame], combiner: Callable, rows: int) -> Iterator[pd.DataFrame]:
    """``parts`` combined each, and again whenever ``rows`` of them have come together."""
    held: list[pd.DataFrame] = []
    for part in parts:
        held.append(combiner(part))
        if sum(map(len, held)) >= rows:
            held = [combiner(pd.concat(held, ignore_index=True))]
            if len(held[0]) > rows // 2:
                yield held.pop()
    if held:
        yield combiner(pd.concat(held, ignore_index=True))


def map_reduce(
    df: DataFrame,
    mapper: Callable[[pd.DataFrame], pd.DataFrame],
    reducer: Callable[[tuple, dict[str, np.ndarray]], Iterable[tuple]],
    pair_schema: T.StructType | str,
    out_schema: T.StructType | str,
    combiner: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    combine_min_rows: int = COMBINE_MIN_ROWS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """A caller's map, optional combine and reduce as one Spark job.

    ``mapper`` turns a batch of input rows into ``(key, value)`` pairs
    (``pair_schema``; the first field is the key).  ``combiner`` takes pairs
    and returns pairs with each key at most once; it must be associative.
    It runs on every slice of the input before the exchange, and again on a
    key's pairs as they reach its reduce task in key order, so a task holds
    few pairs, however many keys there are.  ``reducer`` is
    called once per key with the key and that key's pair columns as numpy
    arrays, and returns output rows as tuples.  The result is a DataFrame,
    so it can feed a further map and reduce.
    """
    pairs_t = _schema(pair_schema)
    out_t = _schema(out_schema)
    out_cols = out_t.fieldNames()
    key = pairs_t.fields[0].name

    def run_map(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mapped = (mapper(piece) for batch in batches for piece in _slices(batch, slice_bytes))
        yield from mapped if combiner is None else _combined(mapped, combiner, combine_min_rows)

    pairs, marks = _exact_keys(df.mapInPandas(run_map, pairs_t), [key])
    pairs = pairs.repartition(key)

    def run_reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _sorted_chunks(_with_null_keys(batches, marks), [key], combiner, combine_min_rows):
            yield _reduce_all(chunk if combiner is None else combiner(chunk), key, reducer, out_cols)

    return pairs.sortWithinPartitions(key, *marks).mapInPandas(run_reduce, out_t)


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    zero,
    step: Callable,
    merge: Callable,
    acc_type: T.DataType,
    name: str = "acc",
) -> DataFrame:
    """A user-defined aggregate from a zero value, a step and a merge function.

    ``step(acc, value)`` folds one value into an accumulator; ``merge(a, b)``
    combines two accumulators and must be associative and commutative.  Each
    Arrow batch is folded on its own (partial aggregation, before the
    exchange); after the shuffle each task merges the partials of its keys
    as they stream in, holding one accumulator per key.
    """
    keys = list(keys)
    acc_schema = T.StructType([df.schema[k] for k in keys] + [T.StructField(name, acc_type)])

    def fold_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _with_null_keys(batches, marks):
            if batch.empty:
                continue
            rows = [
                (*key, functools.reduce(step, g[value].tolist(), copy.deepcopy(zero)))
                for key, g in _groups_of(batch, keys)
            ]
            yield pd.DataFrame([r[:-1] for r in rows], columns=keys, dtype=object).assign(**{name: [r[-1] for r in rows]})

    def merge_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, object] = {}
        for batch in _with_null_keys(batches, marks):
            for key, g in _groups_of(batch, keys):
                for a in g[name].tolist():
                    accs[key] = a if key not in accs else merge(accs[key], a)
        if accs:
            merged = pd.DataFrame(list(accs), columns=keys, dtype=object)
            yield merged.assign(**{name: list(accs.values())})

    exact, marks = _exact_keys(df.select(*keys, value), keys)
    partials, _ = _exact_keys(exact.mapInPandas(fold_batches, acc_schema), keys)
    return partials.repartition(*keys).mapInPandas(merge_partials, acc_schema)
