"""Runs of repeated words against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from tessera.llm import block_matches, periodic_runs


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    spans = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(6, 4 * period):
                spans.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted(((a, b - a, p) for (a, b), p in spans.items()), key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[list[int]]:
    rng, texts = random.Random(3), [[], [1], [1] * 5, [1] * 6, [1] * 700, [1, 2] * 40 + [1] * 9]
    for _ in range(150):
        text = []
        for _ in range(rng.randint(1, 6)):
            piece = [rng.randint(0, rng.choice([1, 3, 50])) for _ in range(rng.choice([1, 2, 3, 5, 17, 40]))]
            text += (piece * rng.choice([1, 1, 3, 4, 5, 9]))[: rng.choice([10**6, 100])]
        texts.append(text)
    return texts


def test_runs_match_brute_force():
    texts = made_up_texts()
    assert periodic_runs.word_runs([np.array(t, dtype=np.int64) for t in texts]) == [brute_runs(t) for t in texts]


def test_product_sums_are_exact():
    rng = np.random.default_rng(1)
    for size in (1, 2, 16):
        blocks, windows = rng.integers(0, 2**20, (4, size)), rng.integers(0, 2**20, (4, 2 * size))
        want = [[sum(int(x) * int(y) for x, y in zip(b, w[o:])) % block_matches.PRIME for o in range(size)] for b, w in zip(blocks, windows)]
        assert block_matches.product_sums(blocks, windows).tolist() == want


def test_texts_lose_their_runs(spark):
    rows = [(1, "a b\tc " * 5 + "d"), (2, None), (3, " "), (4, "x y x y"), (4, "no no no no no no"), (None, "z")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, runs string")
    got = {(r.doc_id, r.text, len(r.runs)) for r in periodic_runs.without_runs(docs).collect()}
    assert got == {(1, "a b c d", 1), (2, "", 0), (3, "", 0), (4, "x y x y", 0), (4, "no", 1), (None, "z", 0)}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs.where("doc_id < 3")).collect()}
    assert digests[1][1:6] == (1, 0, 15, 3, 5000)
    assert digests[2][1:6] == (0, None, None, None, None)
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 == digests[2].runs_sha256
