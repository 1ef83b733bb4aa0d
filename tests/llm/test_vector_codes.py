"""Vector codes against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import vector_codes
from tessera.llm.metric_trees import MetricTree


def brute(vectors: np.ndarray):
    """Codes, errors and codebooks of whole-number vectors in order of their ids."""
    codes, books, errors = [], [], 0
    for part in np.split(vectors, 4, axis=1):
        book = part[:256].copy()
        for last in (False, False, False, False, True):
            gaps = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            near = gaps.argmin(axis=1)
            if not last:
                for entry in np.unique(near):
                    book[entry] = part[near == entry].sum(axis=0) // (near == entry).sum()
        codes.append(near)
        books.append(book)
        errors = errors + gaps.min(axis=1)
    return np.stack(codes, axis=1), errors, np.stack(books)


@pytest.mark.parametrize("n", [3, 1500])
def test_codes_match_brute_force(spark, n):
    rng = np.random.default_rng(n)
    values = rng.choice([0, 0.001, -0.25, 1.5, 3], (n, 8)) + rng.integers(0, 3, (n, 1)) * 10
    values[n // 3 : n // 2] = values[0]  # many equal vectors
    rows = [(i, [float(x) for x in v], None if i % 3 else i % 2) for i, v in enumerate(values)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 8, 1), (-3, [None] * 8, 1), (-4, [float("inf")] * 8, 1), (n, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    codes, books = vector_codes.compress(table)
    got = {r.vec_id: (list(r.code), r.error) for r in codes.collect()}
    want_codes, want_errors, want_books = brute(np.floor(1024 * values).astype(np.int64))
    assert (books == want_books).all()
    assert got == {i: (list(c), e) for i, (c, e) in enumerate(zip(want_codes.tolist(), want_errors.tolist()))}


def test_no_vectors(spark):
    codes, _ = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0


def test_balls_far_from_other_entries_are_owned_whole():
    points = np.concatenate([np.random.default_rng(0).integers(0, 9, (500, 4)) + 1000 * i for i in range(4)])
    tree = MetricTree.build(points)
    whole, mixed = tree.owners(np.array([[1000 * i + 4] * 4 for i in range(4)]))
    assert not mixed and len(whole) < 40
    assert sum(tree.end[ball] - tree.start[ball] for ball, _ in whole) == len(points)
