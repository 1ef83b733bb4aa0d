"""Caller-supplied functions: map/combine/reduce, folds and flat maps."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import text as tx
from tessera.operators.userfn import flat_map_rows, fold_by_key, map_reduce, map_rows, reduce_groups
from tessera.plans import text


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")


@pytest.mark.parametrize("combine", [True, False])
@pytest.mark.parametrize("slices", [1, 5])
def test_map_reduce_equals_word_count(spark, docs, combine, slices):
    src = docs.repartition(slices)
    got = map_reduce(
        src, text.map_words, text.reduce_counts, text.WORD_PAIRS_SCHEMA, text.WORD_PAIRS_SCHEMA,
        combiner=text.combine_counts if combine else None,
    )
    want = tx.word_count(docs)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_map_reduce_combines_in_steps_over_small_batches(spark, docs):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        got = map_reduce(
            docs.repartition(5), text.map_words, text.reduce_counts, text.WORD_PAIRS_SCHEMA, text.WORD_PAIRS_SCHEMA,
            combiner=text.combine_counts, combine_min_rows=1,
        )
        rows = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert rows == sorted(map(tuple, tx.word_count(docs).collect()))


def test_map_reduce_output_feeds_another_job(spark, docs):
    first = map_reduce(docs, text.map_words, text.reduce_counts, text.WORD_PAIRS_SCHEMA, text.WORD_PAIRS_SCHEMA, text.combine_counts)

    def by_length(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"word": batch["word"].str.len().astype(str), "n": batch["n"]})

    second = map_reduce(first, by_length, text.reduce_counts, text.WORD_PAIRS_SCHEMA, text.WORD_PAIRS_SCHEMA, text.combine_counts)
    want = tx.word_count(docs).groupBy(F.length("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, want.collect()))


def test_fold_by_key_matches_builtin(spark):
    df = spark.createDataFrame([(k % 3 if k % 7 else None, k) for k in range(200)], "k int, v long").repartition(4)
    folded = fold_by_key(df, ["k"], "v", 0, lambda a, v: a + int(v), lambda a, b: a + b, T.LongType())
    want = df.groupBy("k").agg(F.sum("v").alias("acc"))
    assert sorted(map(tuple, folded.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_flat_map_can_drop_and_multiply_rows(spark):
    df = spark.createDataFrame([(1, 0), (2, 2), (3, 1)], "id long, n long")

    def repeat(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.loc[batch.index.repeat(batch["n"])][["id"]]

    got = sorted(r.id for r in flat_map_rows(df, repeat, "id long").collect())
    assert got == [2, 2, 3]


def test_map_rows_and_reduce_groups(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 5.0)], "k long, x double")
    doubled = map_rows(df, lambda s: s * 2, ["x"], "double", "x2")
    assert sorted(r.x2 for r in doubled.collect()) == [4.0, 6.0, 10.0]

    def spread(key: tuple, g: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [key[0]], "spread": [g["x"].max() - g["x"].min()]})

    got = sorted(map(tuple, reduce_groups(df, ["k"], spread, "k long, spread double").collect()))
    assert got == [(1, 1.0), (2, 0.0)]


def test_reduce_groups_sees_whole_groups_across_small_batches(spark):
    rows = [(i % 5 if i % 11 else None, "a" if i % 3 else "b", i) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, tag string, v long").repartition(3)

    def summary(key: tuple, g: pd.DataFrame) -> pd.DataFrame:
        # No row for groups holding a multiple of 7 among their values; two rows for the rest.
        if (g["v"] % 7 == 0).all():
            return pd.DataFrame(columns=["k", "tag", "n", "total"])
        n, total = len(g), int(g["v"].sum())
        return pd.DataFrame({"k": [key[0]] * 2, "tag": [key[1]] * 2, "n": [n, n], "total": [total, -total]})

    want = []
    groups: dict = {}
    for k, tag, v in rows:
        groups.setdefault((k, tag), []).append(v)
    for (k, tag), vs in groups.items():
        if not all(v % 7 == 0 for v in vs):
            want += [(k, tag, len(vs), sum(vs)), (k, tag, len(vs), -sum(vs))]

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = reduce_groups(df, ["k", "tag"], summary, "k int, tag string, n long, total long")
        got = [tuple(r) for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_large_keys_next_to_a_null_key_stay_apart(spark):
    keys = [2**53, 2**53 + 1, None, 2**53 + 1, 0]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, v long").coalesce(1)
    folded = fold_by_key(df, ["k"], "v", [], lambda acc, v: acc.append(v) or acc, lambda a, b: [*a, *b], T.ArrayType(T.LongType()))
    expected = {2**53: [0], 2**53 + 1: [1, 3], None: [2], 0: [4]}
    assert {r.k: sorted(r.acc) for r in folded.collect()} == expected
    grouped = reduce_groups(df, ["k"], lambda key, rows: pd.DataFrame({"k": [key[0]], "n": [len(rows)]}, dtype=object), "k long, n long")
    assert {r.k: r.n for r in grouped.collect()} == {k: len(v) for k, v in expected.items()}

    def exact_pairs(batch):
        return pd.DataFrame({"k": [None if k is None else int(k) for k in batch.k], "v": batch.v}, dtype=object)

    counted = map_reduce(
        df.select(F.col("k").cast("string"), "v"), exact_pairs, lambda key, pairs: [(key[0], len(pairs["v"]))], "k long, v long", "k long, n long"
    )
    assert {r.k: r.n for r in counted.collect()} == {k: len(v) for k, v in expected.items()}


def test_map_reduce_holds_few_of_many_keys_at_once(spark):
    def add_up(pairs):
        assert len(pairs) <= 400, "a task holds too many pairs"
        return pairs.groupby("key", as_index=False)["n"].sum()

    rows = spark.range(0, 6000, numPartitions=2).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "100")
    try:
        total = lambda key, pairs: [(key[0], int(pairs["n"].sum()))]
        pair = "key long, n long"
        got = map_reduce(rows, lambda b: b.assign(n=1), total, pair, pair, combiner=add_up, combine_min_rows=100).collect()
    finally:
        spark.conf.set(size, before)
    assert {r.key: r.n for r in got} == {0: 2000} | {k: 1 for k in range(6000) if k % 3}
