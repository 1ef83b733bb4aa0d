"""Personal data in texts made up for the test: every address and number here is invented."""

from __future__ import annotations

import random
import re

import numpy as np

from tessera.llm import personal_data
from tessera.llm.skip_chain import CHAIN, SKIP, SkipChain


def brute_spans(text: str) -> list[tuple[int, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)

    def check_digit(number: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and check_digit(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, good) in enumerate(rules) for m in re.finditer(pattern, text) if good(m[0]))


def test_patterns_match_plain_search():
    rng = random.Random(1)
    pieces = ["@", "a.b", "x@y", ".com", "1.2.3.4", "0300.1.2.255", "4111 1111-1111 1111", "+", "1 (017) 555-7713", " ", " ", "9", "é", "-", "\n", "4111111111111111"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert personal_data.pattern_spans(text)[0] == brute_spans(text), text


def test_long_words_are_searched_in_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000):
        personal_data.pattern_spans(text)


def test_message_passing_is_exact_without_loops():
    rng = np.random.default_rng(3)
    model = SkipChain(rng.normal(size=(2, 3)), rng.normal(size=(2, 3, 3)))
    features, links = rng.normal(size=(4, 2)), np.array([[0, 1, CHAIN], [1, 2, CHAIN], [0, 3, SKIP]])
    total = np.zeros((4, 3))
    for labels in np.ndindex(3, 3, 3, 3):
        score = sum((features[i] @ model.weights)[y] for i, y in enumerate(labels))
        score += sum(model.edges[kind][labels[a], labels[b]] for a, b, kind in links)
        for i, y in enumerate(labels):
            total[i, y] += np.exp(score)
    want = total / total.sum(axis=1, keepdims=True)
    assert np.allclose(model.marginals(features, links, steps=200), want, atol=5e-3)


def test_a_second_mention_is_found(spark):
    rng = random.Random(7)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = []
    for i in range(800):
        kind = [f"jo.{number(2)}@mail{i % 9}.example.com", f"+1 ({number(3)}) {number(3)}-{number(4)}", f"10.{i % 250}.7.{i % 99}", f"version {i % 9}.0"][i % 4]
        rows.append((i, f"some words and {kind} and more"))
    rows += [(900, "call +1 (017) 555-7713 or, at night, 555-7713."), (901, "version 3.0 of 2014, again 3.0"), (902, None), (903, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data_digests(docs).collect()}
    assert len(got) == len(rows)
    assert got[900].spans == "phone:5:22,phone:37:45" and got[900].n_phone == 1
    assert got[901].spans == got[902].spans == got[903].spans == ""


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_data_digests(docs).count() == 0
