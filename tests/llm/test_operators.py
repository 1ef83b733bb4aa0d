"""The corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    components, decontamination, fm_index, line_spread, mixing, passages, quality_net, quality_rules, secret_scan, simhash,
    token_files, url_rules, wavelet,
)
from tessera.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, fp string, key string, gone string, n_lines int"


def made_up(seed: int = 3, n: int = 60) -> list[tuple]:
    """Documents with copies, near copies, shared passages, shared lines, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    shared = rng.choices(vocabulary, k=30)
    texts = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(0, 90))
        if i % 4 == 1:
            words = WORD.findall(texts[-1] or "")
            words[len(words) // 2 : len(words) // 2 + 1] = rng.choices(vocabulary, k=1)
        if i % 5 == 2:
            words[3:3] = shared
        texts.append(" ".join(words[:20]) + "\n" + " ".join(words[20:]) + "\nterms of use\n")
    texts += [texts[0], None, "", " \t\n", "one", "x " * 3000, texts[2], texts[2]]
    return [(i, t, ("en", None)[i % 7 == 0], ("a", "b", "c", None)[i % 4], "x", "y", "z", 9) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS).repartition(3).cache()


def texts() -> list[tuple]:
    return [(r[0], r[1]) for r in made_up()]


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_fingerprint_groups(docs, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    prints = {d: simhash.fingerprint(t) for d, t in texts()}
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(30)}


def test_targets_are_filled_by_weight_up_to_the_limit(spark):
    sizes = {f"s{i:02}": n for i, n in enumerate([10, 1000, 500, 3, 0, 800, 70, 5000, 20])}
    left, weights = dict(sizes), {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(sizes)}
    target, rest = {}, mixing.SHARE * sum(sizes.values())
    while True:  # cap what is above the limit and share the excess anew
        level = rest / sum(weights[s] for s in left)
        above = [s for s in left if level * weights[s] > 2 * sizes[s]]
        if not above:
            break
        for s in above:
            target[s] = 2.0 * left.pop(s)
            rest -= target[s]
    target |= {s: level * weights[s] for s in left}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in found.collect()} == pytest.approx(target)


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), None if i % 5 == 0 else f"s{i % 5}") for i in range(3000)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(rows).collect()
    assert len(found) == 3000 and all(r.taken in (0, r.size, 2 * r.size) for r in found)
    taken = Counter()
    for r in found:
        taken[r.source, r.target] += r.taken
    assert all(abs(words - target) <= 40 for (_, target), words in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(rows.repartition(5)).collect()))
    assert mixing.mixed_documents(rows).count() == sum(r.copies for r in found)


def test_edit_distance_against_the_plain_algorithm():
    rng = random.Random(5)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(*k))) for k in ((1, 12), (0, 30)))
        row, best = list(range(len(pattern) + 1)), len(pattern)
        for c in text:
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(row[i] + (p != c), row[i + 1] + 1, new[-1] + 1))
            row, best = new, min(best, new[-1])
        assert decontamination.nearest(pattern, text, 4)[0] == min(best, 5)


def test_leaks_within_the_budget(spark):
    item = "the quick brown fox jumps over the lazy dog while nobody in the whole wide garden looks at it"
    texts = [f"A B. {item.upper()}! c", item.replace("lazy", "lzay"), item.replace("whole wide garden", "street"), item[:50], None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item)], "item_id long, text string")
    found = decontamination.leaks(rows, items).collect()
    assert [(r.doc_id, r.item_id, r.distance) for r in sorted(found)] == [(0, 7, 0), (1, 7, 2)]
    assert decontamination.without_leaks(rows, items).count() == 4
    assert decontamination.without_leaks(rows, items.limit(0)).count() == 6


def test_short_items_count_as_whole_words():
    index = decontamination.ItemIndex([(1, "what is the capital of france"), (2, "two words")])
    texts = ["Q: What is the capital of France?", "what is the capital of frances", "what is a capital of france", "two wordss two words", "two words"]
    assert [[(x["item_id"], x["distance"], x["start"]) for x in index.leaks(t)] for t in texts] == [[(1, 0, 2)], [], [], [(2, 0, 11)], [(2, 0, 0)]]


def test_short_items_of_a_table_are_looked_for(spark):
    rows = spark.createDataFrame([(1, "So: what is the capital of France?"), (2, "of France"), (3, "...")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "?!"), (3, "")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.without_leaks(rows, items).collect()) == [2, 3]


def test_blocks_of_items_are_searched_one_after_the_other(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_LENGTH", 60)
    items = [(i, f"item number {i} of a benchmark that is split into many blocks {i * i}") for i in range(5)]
    rows = spark.createDataFrame([(i, f"so {text}!") for i, text in items] + [(9, "none"), (10, None)], "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    sent, held = [], []
    broadcast = type(spark.sparkContext).broadcast

    def noted(context, block):
        held.append(sum(os.path.exists(b._path) for b in sent))
        sent.append(broadcast(context, block))
        return sent[-1]

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", noted)
    exact = decontamination.leaks(rows, items).where("distance = 0")
    assert sorted((r.doc_id, r.item_id) for r in exact.collect()) == [(i, i) for i in range(5)]
    assert held == [0] * 5
    assert sorted(r.doc_id for r in decontamination.without_leaks(rows, items).collect()) == [9, 10]


def test_wavelet_matrix():
    values = np.random.default_rng(1).integers(0, 50, 5000).astype(np.uint16)
    matrix, plain = wavelet.WaveletMatrix.of(values, 7), values.tolist()
    assert (matrix.values(np.uint16) == values).all()
    for i in range(0, 5000, 333):
        before = plain[:i].count(plain[i])
        assert (matrix.access(i), matrix.count(plain[i], i), matrix.locate(plain[i], before)) == (plain[i], before, i)
    assert matrix.count(99) == matrix.count(300) == 0
    with pytest.raises(IndexError):
        matrix.locate(99, 0)


def test_token_files_read_back(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    odd = [(1000, "A<|endoftext|>. It's.. OK,\u00a0İx Σ, 12, e\u0301"), (1001, "end,")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in texts() + odd:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_digests(rows, path).collect())) == expected


def test_quality_on_held_out_labels(spark, sf001):
    scored = quality_net.document_quality(spark, sf001).where("held_out")
    found = scored.join(load(spark, sf001, "labels"), "doc_id").select("quality", "predicted", "score").collect()
    assert all(0 <= r.score <= 1 for r in found)
    right = defaultdict(list)
    for r in found:
        right[r.quality].append(r.quality == r.predicted)
    assert all(np.mean(r) >= 0.85 for r in right.values())


def test_quality_without_labels_rejects_nothing(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert quality_net.without_poor_quality(docs, labels).count() == docs.count()


@pytest.mark.parametrize("symbols, size", [(3, 1500), (40, 700), (2, 1), (5, 0)])
def test_matching_statistics(symbols, size):
    draw = np.random.default_rng(symbols)
    indexed, streamed = draw.integers(0, symbols, size).astype(np.uint32), draw.integers(0, symbols + 1, 300).astype(np.uint32)
    streamed[100:150] = indexed[20:70] if size > 70 else 1
    labels, longest = draw.integers(0, 1000, size), 6
    places = defaultdict(list)
    for length in range(1, longest + 1):
        for i in range(size - length + 1):
            places[tuple(indexed[i : i + length])].append(labels[i])
    lengths, least = fm_index.FMIndex(indexed, labels, longest).statistics(streamed)
    for i in range(len(streamed)):
        parts = [tuple(streamed[i : i + n]) for n in range(1, min(longest, len(streamed) - i) + 1)]
        matches = [p for p in parts if 0 not in p and p in places]
        assert lengths[i] == len(matches)
        if len(matches) == longest:
            assert least[i] == min(places[matches[-1]])


@pytest.mark.parametrize("most", [passages.ANCHOR_WORDS, 50, 0])
def test_repeated_passages(docs, monkeypatch, most):
    monkeypatch.setattr(passages, "ANCHOR_WORDS", most)
    size, first = passages.WINDOW, {}
    for doc_id, text in texts():
        words = WORD.findall(text or "")
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), doc_id)
    expected = []
    for doc_id, text in texts():
        words = WORD.findall(text or "")
        gone = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < doc_id for k in range(size)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(map(tuple, passages.without_repeated_passages(docs).collect())) == expected


def test_no_shard_gets_all_passages_of_a_common_phrase(spark, monkeypatch, tmp_path):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(n))
    phrase = words(15)
    rows = spark.createDataFrame([(i, f"{words(20)} {phrase} {words(20)}") for i in range(300)], "doc_id long, text string")
    search = passages.first_holders

    def noted(shard):
        (tmp_path / str(shard["key"][0])).write_text(str(shard.num_rows))
        return search(shard)

    monkeypatch.setattr(passages, "first_holders", noted)
    monkeypatch.setattr(passages, "ANCHOR_WORDS", 1000)
    found = passages.without_repeated_passages(rows).collect()
    assert {r.doc_id: r.n_removed for r in found} == {i: 15 if i else 0 for i in range(300)}
    assert all(int(p.read_text()) < 100 for p in tmp_path.iterdir())


def test_lines_on_many_sites(spark):
    rows = [(i, f"own {i}\neverywhere\n\n" + ("often" if i % 12 < 10 else "seldom") + "\nonce", f"site{i % 12}", "x") for i in range(48)]
    rows += [(99, None, "site1", "x"), (100, "everywhere", None, "x")]
    found = line_spread.without_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string, _x string"))
    kept = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()}
    assert kept[0] == ("own 0\n", 5, 3) and kept[11] == ("own 11\n\nseldom", 5, 2)
    assert kept[99] == (None, 0, 0) and kept[100] == ("", 1, 1)


def test_text_counts(docs):
    for row in quality_rules.judge(docs).collect():
        text = dict(texts())[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (row.base_failed and row.kept)


def test_unusual_texts_of_a_source_fail(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdef", k=5))
    plain = [(i, " ".join(word() + "#" * (i % 2) for _ in range(80)), "en", f"s{i % 2}") for i in range(600)]
    odd = [(1000 + i, " ".join(word() + "#" for _ in range(80)), "en", f"s{i}") for i in range(2)]
    found = quality_rules.judge(spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in found.where("NOT kept").collect()] == [1000]


@pytest.mark.parametrize("short", [0, 60])
def test_unusual_texts_fail_when_a_source_has_many(spark, short):
    rng = random.Random(6)
    text = lambda size, end: " ".join("".join(rng.choices("abcdef", k=size + rng.randint(0, 2))) + end for _ in range(80))
    kinds = [(5, "")] * (400 - short) + [(1, "")] * short + [(5, "#$%")] * 100 + [(25, "")] * 100
    rows = [(i, text(*kind), "en", "s") for i, kind in enumerate(kinds)]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in found.where("NOT kept AND NOT base_failed").collect()) == list(range(400, 600))


def test_thresholds_do_not_jump_as_a_source_grows(spark):
    counts = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    found = {}
    for size in (20, 199, 200, 201):
        rows = [(i, "en", "plain", 100, 500, 0, 0, 0) for i in range(900)] + [(i, "en", "marked", 100, 600, 100, 0, 0) for i in range(size)]
        limits = quality_rules.thresholds(spark.createDataFrame(rows, counts)).where("for_source = 'marked'")
        found[size] = limits.head().limits[0]
    assert found[20] == pytest.approx(0.22) and found[199] == pytest.approx(1.115)
    assert found[200] == found[201] == pytest.approx(1.12)


def test_url_parts_and_listed_rules(spark):
    urls = {
        "http://a.COM/x?y": ("a.com", "/x", "com/", "allow"),
        "https://example.com/en/1#t": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "x://a.net/es/?q=://b": ("a.net", "/es/", "net/es/", "block"),
        "x://notcom?/en/": ("notcom", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    nothing = spark.createDataFrame([], "url string, bad boolean")
    found = sorted(map(tuple, url_rules.judge(pages, nothing).collect()))
    assert found == [(i, *parts) for i, parts in enumerate(urls.values())]


def test_url_rules_learnt_from_labels(spark):
    kinds = [("https://pills.example.org/shop/", True), ("https://pills.example.org/news/", False), ("https://books.example.org/shop/", False)]
    labelled = spark.createDataFrame([(f"{url}{i}", bad) for i in range(200) for url, bad in kinds], "url string, bad boolean")
    rules = {tuple(r.tokens) for r in url_rules.mine_rules(labelled).collect()}
    assert rules == {("host=pills", "path=shop")}
    pages = spark.createDataFrame([(i, f"{url}new-{i}") for i, (url, _) in enumerate(kinds)], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge(pages, labelled).collect()} == {0: "block", 1: "allow", 2: "allow"}


def test_secrets_are_told_from_other_findings(spark):
    rng = random.Random(4)
    secret = lambda: "password=" + "".join(rng.choices("0123456789abcdef", k=20))  # made up
    number = lambda: "".join(rng.choices("0123456789", k=16))
    rows = [(i, "s", f"some words {(secret, number)[i % 2]()} and more") for i in range(400)] + [(999, None, None), (998, "s", "")]
    rows = spark.createDataFrame(rows, "doc_id long, source string, text string")
    labelled = secret_scan.candidates(rows.where("doc_id < 200")).withColumn("secret", (F.col("doc_id") % 2 == 0).cast("int"))
    found = secret_scan.scan(rows, labelled).collect()
    assert len(found) == 400 and all(r.secret == (r.doc_id % 2 == 0) and r.place == 2 for r in found)
    assert secret_scan.scan(rows, labelled.limit(0)).where("score = 1 AND secret").count() == 400


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    for result in (
        simhash.near_duplicates(none), simhash.without_near_duplicates(none), mixing.mix(none), mixing.mixed_documents(none),
        passages.without_repeated_passages(none), line_spread.without_widespread_lines(none), quality_rules.judge(none),
        quality_net.without_poor_quality(none, labels), decontamination.without_leaks(none, items), token_files.token_digests(none, path),
        url_rules.judge(none.selectExpr("doc_id AS page_id", "text AS url"), none.selectExpr("text AS url", "true AS bad")),
        secret_scan.scan(none, secret_scan.candidates(none).withColumn("secret", F.lit(1))),
    ):
        assert result.count() == 0
