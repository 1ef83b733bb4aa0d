"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns with checks (a card's check digit, an address's range) find the
complete cases.  A skip-chain random field (:mod:`tessera.llm.skip_chain`) adds
what they miss, such as a phone number that is written without its country code
the second time.

The field learns from the patterns' own findings.  A third of them are hidden
from it during training, so that it has to tell them from their shape, their
neighbours, and the same or a similar token elsewhere in the document.  For that,
some words are given a second mention that stands alone.

Its nodes are the words that hold a digit or an at sign.  A word is linked to
the one before it, and to the last word in the document with the same letters
and digits or the same last seven digits.

Null texts count as empty; rows with equal ids are worked on one by one; whole
texts of any length are searched; columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.skip_chain import CHAIN, SKIP, SkipChain
from tessera.tables import load

KINDS = ("email", "ip", "card", "phone")
#: The field learns from at most so many documents, those with the smallest hashes.
SAMPLE = 20_000
#: Share of the patterns' findings that training hides.
HIDDEN = 1 / 3
#: The field's findings need this probability.
SURE = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_REST = re.compile(r"[^ \t-\r]*")
_NO_DIGIT = re.compile(r"[^0-9]+")
_BEFORE, _BEHIND = "\"'<[{,;:.!?*#$%&|", "\"'>]},;:.!?*#$%&|"
_NO_SIGN = re.compile(r"[\W_]+")

Span = tuple[int, int, int]  # start, kind, end


def passes_check_digit(digits: str) -> bool:
    """The Luhn test."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int, bool]]:
    """Found from their at signs, since a search from the left would try every letter of a long word."""
    last, at = 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), True
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that match a kind's pattern: those that pass its check, and those that fail."""
    passed, failed = [], []

    def note(kind: int, start: int, end: int, good: bool) -> None:
        (passed if good else failed).append((start, kind, end))

    for start, end, good in _emails(text):
        note(0, start, end, good)
    for m in _IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        note(1, m.start(), m.end(), all(len(p) < 4 and int(p or 0) < 256 for p in parts))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if len(digits) > 9:
            note(2, m.start(), m.end(), 14 <= len(digits) <= 19 and passes_check_digit(digits))
    for m in _PHONE.finditer(text):
        note(3, m.start(), m.end(), 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15)
    return sorted(passed), sorted(failed)


def _words(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every word that holds a digit or an at sign, without punctuation around it."""
    last, mark = 0, _MARK.search(text)
    while mark:
        start = mark.start()
        while start > last and text[start - 1] not in " \t\n\x0b\x0c\r":
            start -= 1
        last = _REST.match(text, mark.start()).end()
        word = text[start:last]
        yield last - len(word.lstrip(_BEFORE)), start + len(word.rstrip(_BEHIND))
        mark = _MARK.search(text, last)


def _shape(word: str, digits: str, beside: bool) -> list[bool]:
    n, at = len(digits), word.find("@")
    letters = len(_NO_SIGN.sub("", word)) - n
    sizes = [n == k for k in range(5)] + [5 <= n < 7, 7 <= n < 10, 10 <= n < 14, 14 <= n < 20, n >= 20]
    signs = [word.count(".") == k for k in (1, 2, 3)] + [c in word for c in "-(+"]
    return [True, *sizes, *signs, 0 < at < len(word) - 1, letters == 0, letters > n, beside]


#: Features of a word: its shape (last, whether it stands beside another), what a pattern found there, whether a check failed.
_SHAPE = len(_shape("", "", False))
_FEATURES = _SHAPE + len(KINDS) + 1


def graph(text: str, spans: tuple[list[Span], list[Span]]) -> tuple[list, list, list, list]:
    """Words, features, links and labels (0 for none, else 1 + kind) of one text."""
    words, features, links, labels, seen = [], [], [], [], {}
    at = [0, 0]
    for start, end in _words(text):
        word, here = text[start:end], len(words)
        digits = _NO_DIGIT.sub("", word)
        beside = here > 0 and start - words[-1][1] == 1
        evidence = np.zeros((2, len(KINDS)), bool)
        for which, found in enumerate(spans):
            while at[which] < len(found) and found[at[which]][2] <= start:
                at[which] += 1
            for first, kind, last in found[at[which] : at[which] + len(KINDS)]:
                evidence[which, kind] |= first < end and last > start
        if beside:
            links.append((here - 1, here, CHAIN))
        for key in {_NO_SIGN.sub("", word).lower(), digits[-7:] if len(digits) >= 7 else ""} - {""}:
            if key in seen and len(key) > 3:
                links.append((seen[key], here, SKIP))
            seen[key] = here
        words.append((start, end))
        features.append([*_shape(word, digits, beside), *evidence[0], evidence[1].any() and not evidence[0].any()])
        labels.append(1 + int(evidence[0].argmax()) if evidence[0].any() else 0)
    return words, features, links, labels


def _joined(graphs: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, links and labels of several documents as one graph."""
    sizes = np.cumsum([0, *(len(g[0]) for g in graphs)])
    features = np.array([row for g in graphs for row in g[1]], dtype=np.float64).reshape(-1, _FEATURES)
    links = [(a + size, b + size, kind) for size, g in zip(sizes, graphs) for a, b, kind in g[2]]
    return features, np.array(links, dtype=np.int64).reshape(-1, 3), np.array([y for g in graphs for y in g[3]], dtype=np.int64)


def train(docs: DataFrame) -> SkipChain:
    """Learn the field from the patterns' findings in a bounded sample of ``docs``."""
    draw = F.xxhash64("doc_id")
    last = docs.where(F.col("text").rlike("[0-9@]")).select(draw.alias("draw")).orderBy("draw").limit(SAMPLE).agg(F.max("draw")).scalar()

    def graphs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (graph(text, pattern_spans(text)) for text in batch["text"])
            rows = [(_packed(features), [x for link in links for x in link], labels) for _, features, links, labels in found]
            yield pd.DataFrame(rows, columns=["features", "links", "labels"])

    chosen = docs.where(F.col("text").rlike("[0-9@]") & (draw <= last)).select("text")
    rows = chosen.mapInPandas(graphs, "features array<long>, links array<long>, labels array<long>").limit(SAMPLE).collect()
    sample = [(r.labels, _unpacked(r.features), np.array(r.links, dtype=np.int64).reshape(-1, 3).tolist(), r.labels) for r in rows]
    features, links, labels = _joined(sorted(sample, key=repr))
    return fit(features, links, labels)


def fit(features: np.ndarray, links: np.ndarray, labels: np.ndarray) -> SkipChain:
    """The field for words with these labels, with some evidence hidden and some words mentioned again."""
    draw = np.random.default_rng(0)
    again = np.flatnonzero(draw.random(len(labels)) < HIDDEN)
    mentions = features[again]
    mentions[:, _SHAPE - 1 : _SHAPE + len(KINDS)] = 0
    features[draw.random(len(labels)) < HIDDEN, _SHAPE : _SHAPE + len(KINDS)] = 0
    new = np.stack([again, len(labels) + np.arange(len(again)), np.full(len(again), SKIP)], axis=1)
    return SkipChain.fit(np.concatenate([features, mentions]), np.concatenate([links, new]), np.concatenate([labels, labels[again]]), 1 + len(KINDS))


def _packed(features: list) -> list[int]:
    """Each word's features as the bits of one number."""
    return [sum(1 << i for i, on in enumerate(row) if on) for row in features]


def _unpacked(numbers: list[int]) -> list:
    return [[number >> i & 1 for i in range(_FEATURES)] for number in numbers]


def added_spans(text: str, base: list[Span], words: list, chances: np.ndarray) -> list[Span]:
    """Spans of words that the field is sure of and no pattern found; neighbours of one kind form one span."""
    spans = []
    for (start, end), chance in zip(words, chances):
        kind = int(chance.argmax()) - 1
        if kind < 0 or chance[kind + 1] < SURE or any(a < end and b > start for a, _, b in base):
            continue
        if spans and spans[-1][1] == kind and start - spans[-1][2] == 1:
            spans[-1] = (spans[-1][0], kind, end)
        else:
            spans.append((start, kind, end))
    return spans


def personal_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """``doc_id`` and ``spans`` by start and kind: kind, start, end (code points, end exclusive) and whether a pattern found it."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            found = [pattern_spans(text) for text in texts]
            graphs = [graph(text, spans) for text, spans in zip(texts, found)]
            features, links, _ = _joined(graphs)
            chances = np.split(model.marginals(features, links), np.cumsum([len(g[0]) for g in graphs])[:-1]) if graphs else []
            rows = []
            for text, (base, _), (words, *_), chance in zip(texts, found, graphs, chances):
                spans = [(*s, True) for s in base] + [(*s, False) for s in added_spans(text, base, words, chance)]
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "base": own} for a, k, b, own in sorted(spans)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": rows})

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, base: boolean>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, schema)


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """For each document: the patterns' findings counted by kind and as a digest, and all spans as text."""
    found = personal_data(docs, train(docs))
    base = F.filter("spans", lambda s: s.base)
    kinds = F.transform(base, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _listed(spans: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    return personal_data_digests(load(spark, root, "documents"))
