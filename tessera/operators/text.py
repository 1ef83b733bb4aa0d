"""Text jobs: word count, vocabulary, inverted index, line splitting.

Tokenising is a built-in ``split`` + ``explode`` (a ``Generate`` node inside
whole-stage code generation); counting uses partial aggregation, so a
frequent word costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import SPACE, WORD_SEPARATORS, split_lines, split_tokens


def tokens(docs: DataFrame, text: str = "text", pattern: str = WORD_SEPARATORS, name: str = "word") -> DataFrame:
    """One row per token; null text gives none, empty tokens are kept."""
    return docs.select(F.explode(split_tokens(text, pattern)).alias(name))


def word_count(docs: DataFrame, text: str = "text", pattern: str = WORD_SEPARATORS) -> DataFrame:
    """Occurrences of each token across all documents: ``(word, n)``."""
    return tokens(docs, text, pattern).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def distinct_words(docs: DataFrame, text: str = "text", pattern: str = WORD_SEPARATORS) -> DataFrame:
    """The vocabulary: every distinct token once."""
    return tokens(docs, text, pattern).distinct()


def postings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", pattern: str = SPACE) -> DataFrame:
    """Flat inverted index: one ``(word, doc_id)`` row per document holding the word."""
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.explode(F.array_distinct(split_tokens(text, pattern))).alias("word"),
    )


def inverted_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", pattern: str = SPACE) -> DataFrame:
    """Per word, the ascending array of documents that contain it.

    Built on :func:`postings`; a word's array holds each document once.
    """
    return postings(docs, doc_id, text, pattern).groupBy("word").agg(
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids")
    )


def document_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line: ``(doc_id, line_no from 0, line)``; empty lines kept."""
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.posexplode(split_lines(text)).alias("line_no", "line")
    ).select("doc_id", F.col("line_no").cast("int"), "line")
