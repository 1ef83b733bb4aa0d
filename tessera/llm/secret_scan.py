"""Secrets in documents: candidates from a broad pattern, judged by a random forest.

The pattern finds every word that could hold a secret, so most of its findings
are harmless: addresses, long words, numbers.  A forest trained on findings that
people have labelled tells them apart by how a candidate looks and where it stands.
Which character follows which in a secret, and which words stand around one or in its
source's name, is learnt from the same findings.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored

#: A candidate has at least this many characters, and a digit or a symbol used in keys.
LEAST_LENGTH = 12
_CANDIDATE = r"^(?=.*[0-9+/_=]).*[A-Za-z0-9+/_=\-]{12}.*$"
_SPACE = r"[\x20\x09-\x0D]+"
#: Labelled findings of each kind learnt from at most.
SAMPLE = 10_000
TREES, DEPTH, SEED = 20, 6, 11
#: Frequent words that make up the dictionary, and the texts' words of at least this length.
DICTIONARY, WORD_LENGTH = 300, 3
#: Places where one kind of character follows another.
_TRANSITIONS = {
    "letter_digit": r"[A-Za-z](?=[0-9])",
    "digit_letter": r"[0-9](?=[A-Za-z])",
    "case": r"[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    "symbol": r"[^A-Za-z0-9](?=[A-Za-z0-9])",
}
#: Signs kept of each sort that is learnt, the most frequent ones, and findings' worth of doubt about each.
SIGNS, DOUBT = 1_000, 5
_LEARNT = ("pairs", "words", "source_words")
_FEATURES = ("length", *_TRANSITIONS, "digits", "capitals", "covered", "assigned", "quoted", *_LEARNT)


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, source, place, found, before): each word of ``docs`` that could hold a secret, with the two words before it.

    ``place`` is the word's number in its text.  Null and empty texts have none.
    """
    words = F.split("text", _SPACE)

    def finding(word: Column, i: Column) -> Column:
        near = F.concat_ws(" ", F.get("_words", i - 2), F.get("_words", i - 1))
        could = (F.length(word) >= LEAST_LENGTH) & word.rlike(_CANDIDATE)
        return F.when(could, F.struct(i.alias("place"), word.alias("found"), near.alias("before")))

    found = docs.where("text IS NOT NULL").select("doc_id", "source", words.alias("_words"))
    found = found.select("doc_id", "source", F.filter(F.transform("_words", finding), lambda f: f.isNotNull()).alias("all"))
    return found.select("doc_id", "source", F.explode("all").alias("f")).select("doc_id", "source", "f.*")


def frequent_words(docs: DataFrame) -> list[str]:
    """The ``DICTIONARY`` most frequent plain words of ``docs``."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= WORD_LENGTH)
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY)
    return [r.word for r in top.collect()]


def signs(sort: str) -> Column:
    """What a finding shows of one of the sorts that are learnt: an array of texts.

    ``pairs`` are neighbouring characters, with all digits alike; ``words`` stand
    before the candidate or in it before an equals sign or colon; ``source_words``
    are those of its source's name.
    """
    if sort == "pairs":
        plain = F.regexp_replace(F.lower("found"), "[0-9]", "0")
        return F.transform(F.sequence(F.lit(1), F.length("found") - 1), lambda i: F.substring(plain, i, 2))
    named = F.regexp_extract("found", "^([^=:]*)[=:]", 1)
    text = F.concat_ws(" ", "before", named) if sort == "words" else F.coalesce("source", F.lit(""))
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != ""))


def learn_signs(known: DataFrame) -> dict[str, dict[str, float]]:
    """For each sort, the logarithm of how much more often a sign goes with secrets than with other findings."""
    learnt = {}
    for sort in _LEARNT:
        shown = known.select("secret", F.explode(signs(sort)).alias("sign"))
        counts = shown.groupBy("sign").agg(F.sum("secret").alias("yes"), F.count("*").alias("all"))
        total = counts.agg(F.sum("yes"), F.sum("all")).first()
        rows = counts.orderBy(F.desc("all"), "sign").limit(SIGNS).collect()
        learnt[sort] = {r.sign: _log_ratio(r.yes, r["all"], *total) for r in rows}
    return learnt


def _log_ratio(yes: float, both: float, all_yes: float, all_both: float) -> float:
    expected = DOUBT * both / all_both
    return math.log((yes + expected) / (all_yes + DOUBT)) - math.log((both - yes + expected) / (all_both - all_yes + DOUBT))


def with_features(found: DataFrame, dictionary: list[str], learnt: dict[str, dict[str, float]]) -> DataFrame:
    """``found`` with one column for each of the forest's features."""
    size = F.length("found")
    covered = F.lit(0)
    if dictionary:
        known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w)))
        covered = size - F.length(F.regexp_replace(F.lower("found"), known, ""))

    def mean(sort: str) -> Column:
        odds = F.from_json(F.lit(json.dumps(learnt[sort])), "map<string, double>")
        total = F.aggregate(signs(sort), F.lit(0.0), lambda sum_, sign: sum_ + F.coalesce(F.try_element_at(odds, sign), F.lit(0.0)))
        return total / F.greatest(F.size(signs(sort)), F.lit(1))

    columns = {
        "length": size,
        **{name: F.regexp_count("found", F.lit(pattern)) / size for name, pattern in _TRANSITIONS.items()},
        "digits": F.regexp_count("found", F.lit("[0-9]")) / size,
        "capitals": F.regexp_count("found", F.lit("[A-Z]")) / size,
        "covered": covered / size,
        "assigned": F.col("found").contains("=") | F.col("before").rlike("[=:]$"),
        "quoted": F.col("found").rlike("[\"']"),
        **{sort: mean(sort) for sort in _LEARNT},
    }
    return found.withColumns({f"f_{name}": column.cast("double") for name, column in columns.items()})


class Judge(NamedTuple):
    """What is learnt from labelled findings: the signs of secrets, and the forest."""

    dictionary: list[str]
    learnt: dict[str, dict[str, float]]
    forest: RandomForestClassificationModel

    def score(self, found: DataFrame) -> DataFrame:
        """``found`` with ``score``, the probability of a secret if both kinds were equally frequent."""
        judged = self.forest.transform(_vectors(found, self.dictionary, self.learnt))
        return judged.withColumn("score", vector_to_array("probability")[1])


def _vectors(found: DataFrame, dictionary: list[str], learnt: dict[str, dict[str, float]]) -> DataFrame:
    features = with_features(found, dictionary, learnt)
    return VectorAssembler(inputCols=[f"f_{n}" for n in _FEATURES], outputCol="features").transform(features)


def train(labelled: DataFrame, dictionary: list[str]) -> Judge | None:
    """Learn from ``labelled``: candidates with the column ``secret`` (1 or 0).

    At most ``SAMPLE`` findings of each kind are used, chosen by hash, and both
    kinds weigh the same, however rare one is.  None without both kinds.
    """
    order = F.xxhash64("found", "doc_id"), "doc_id", "place"
    kinds = [labelled.where(F.col("secret") == kind).orderBy(*order).limit(SAMPLE) for kind in (0, 1)]
    known = kinds[0].union(kinds[1]).withColumn("secret", F.col("secret").cast("double"))
    known = stored(known, "labelled-findings")
    sizes = {r.secret: r["count"] for r in known.groupBy("secret").count().collect()}
    if len(sizes) < 2:
        return None
    learnt = learn_signs(known)
    known = known.withColumn("weight", F.when(F.col("secret") == 1, 1 / sizes[1]).otherwise(1 / sizes[0]))
    forest = RandomForestClassifier(labelCol="secret", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return Judge(dictionary, learnt, forest.fit(_vectors(known, dictionary, learnt)))


def scan(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, place, found, score, secret) for each candidate in ``docs`` (doc_id, source, text).

    ``score`` is the forest's probability that the candidate is a secret, both kinds counted as equally frequent;
    ``secret`` is true from one half on.  Without findings of both kinds to learn
    from, nothing is ruled out: every candidate has the score 1.
    """
    judge = train(labelled, frequent_words(docs))
    found = candidates(docs)
    judged = judge.score(found) if judge else found.withColumn("score", F.lit(1.0))
    return judged.select("doc_id", "place", "found", "score", (F.col("score") >= 0.5).alias("secret"))
