"""Rare secrets, labels without a pattern, busy nodes, unequal odds and repeated ids, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import components, decontamination, line_spread, mixing, passages, quality_rules, secret_scan, token_files, url_rules


@pytest.mark.parametrize("sample", [secret_scan.SAMPLE, 200])
def test_rare_secrets_are_learnt(spark, monkeypatch, sample):
    monkeypatch.setattr(secret_scan, "SAMPLE", sample)
    rng = random.Random(3)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    rows = [(i, "s", f"the login token {key()} was" if i % 500 == 7 else f"build number {key()} was") for i in range(3000)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    labelled = secret_scan.candidates(docs).withColumn("secret", (F.col("doc_id") % 500 == 7).cast("int"))
    found = secret_scan.scan(docs, labelled).where("secret").collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(3000) if i % 500 == 7]


def test_labels_without_a_pattern_give_no_url_rules(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["news", "shop", "blog", "wiki", "item", "page", "help", "talk"])
    rows = [(f"https://{word()}.example.org/{word()}/{word()}/{i}", rng.random() < 0.25) for i in range(3000)]
    assert url_rules.mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).count() == 0


def test_no_task_gets_all_links_of_a_busy_node(spark):
    size = 40_000
    star = spark.range(1, size).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v"))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        joined = components._with_least(star).withColumn("task", F.spark_partition_id())
        held = [r["count"] for r in joined.where("m = 1").groupBy("task").count().collect()]
        assert sum(held) == size - 1 and max(held) < 0.3 * size
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    found = components.connected_components(star, "u", "v")
    assert found.where("component = 0").count() == found.count() == size


def test_documents_are_drawn_by_their_odds(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([3, 20, 150]), "ab"[i % 4 == 0]) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn, expected = defaultdict(list), {}
    limits = {(r.of, r.length): r.whole + r.part for r in mixing.source_limits(docs).collect()}
    words = Counter()
    for r in mixing.mix(docs).collect():
        length = int(math.log2(r["size"] + 1))
        drawn[r.source, length].append(r.copies)
        expected[r.source, length] = limits[r.source, length]
        words[r.source, r.target] += r.taken
    assert all(abs(taken - target) <= 150 for (_, target), taken in words.items())
    assert all(np.mean(copies) == pytest.approx(expected[key], abs=0.05) for key, copies in drawn.items())
    for source in "ab":  # longer texts are taken more often, up to the limit
        odds = [expected[key] for key in sorted(expected) if key[0] == source]
        assert odds == sorted(odds) and max(odds) <= 2
    assert len(set(expected.values())) > 3


def test_thresholds_against_exact_quantiles(spark):
    rng = np.random.default_rng(6)
    symbols = {source: rng.gamma(3, scale, 5000).round().astype(int) for source, scale in (("a", 5), ("b", 20))}
    rows = [(i, "en", source, 100, 500, int(n), 0, 0) for source, all_ in symbols.items() for i, n in enumerate(all_)]
    columns = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    docs = spark.createDataFrame(rows, columns)
    found = {r.for_source: r.limits for r in quality_rules.thresholds(docs).collect()}
    for source, counts in symbols.items():
        values = np.quantile(counts / 100, np.linspace(0, 1, 2 * quality_rules.STEPS + 1), method="inverted_cdf")
        half = quality_rules.STEPS
        narrowest = min(values[half:] - values[: half + 1])
        assert found[source][0] == pytest.approx(values[half] + quality_rules.REACH * narrowest, rel=0.02)
    again = quality_rules.thresholds(docs.repartition(7)).collect()
    assert {r.for_source: r.limits for r in again} == found


def test_passages_of_rows_that_share_an_id(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words)), (2, " ".join(words[5:30])), (2, "short text"), (2, " ".join(["x", *words[10:30]]))]
    found = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_words, r.n_removed, r.kept) for r in found if r.doc_id == 2) == [(2, 0, "short text"), (21, 20, "x"), (25, 25, "")]


def test_line_counts_with_clashing_columns(spark):
    rows = [(i, f"own {i}\neverywhere", f"site{i}", 7, 8, 9) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, of int, kept int, _gone int")
    found = line_spread.without_widespread_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {tuple(r)[1:] for r in found.where("doc_id = 3").collect()} == {("own 3", "site3", 7, 8, 9, 2, 1)}


def test_leaks_of_several_blocks_leave_rows_of_the_same_id(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_LENGTH", 50)
    items = [(i, f"item number {i} of a benchmark that is split into blocks {i * i}") for i in range(3)]
    rows = [(1, items[0][1]), (1, "clean"), (None, items[1][1]), (None, None), (2, items[2][1]), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.without_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "clean"), (3, ""), (None, None)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_are_encoded_as_by_the_tokenizer_itself(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, plain = token_files.WordEncoder(path), Tokenizer.from_file(path)
    draw = random.Random(5)
    pool = [*"abcjwXYZJWéÉİıßſǅ\u0301\u030a\u030cיִﬁ한字1²½.,'!?$’-_ \n\t", "<|endoftext|>", "<|EndOfText|>"]
    odd = ["".join(draw.choices(pool, k=draw.randint(1, 12))) for _ in range(4000)]  # made up
    texts = ["", " ", "Two  words, and\nmore. It's 12,5!", "a" * 300 + " b.", "So!! new$$$ words%%% here?", *odd]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert encoder.by_word == name.startswith("word")
