"""Text jobs over the ``documents`` table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as tx
from tessera.operators.userfn import map_reduce
from tessera.tables import load


def documents_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "documents").select("doc_id", "text")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return tx.word_count(documents_table(spark, root))


_TOKENS_SQL = "(SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS word FROM documents WHERE text IS NOT NULL)"
WORD_COUNT_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS n FROM {_TOKENS_SQL} GROUP BY word"


def distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return tx.distinct_words(documents_table(spark, root))


DISTINCT_WORDS_SQL = f"SELECT DISTINCT word FROM {_TOKENS_SQL}"


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return tx.inverted_index(documents_table(spark, root))


INVERTED_INDEX_SQL = """
SELECT word, list_sort(list(DISTINCT doc_id)) AS doc_ids FROM (
  SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""


def word_postings(spark: SparkSession, root: str) -> DataFrame:
    """The inverted index in flat form: one ``(word, doc_id)`` row per
    document holding the word, tokens split at spaces as in the index.

    Unlike the array form, no row grows with the corpus: a word found in
    every document is as many rows, spread over the tasks that read them.
    """
    return tx.postings(documents_table(spark, root)).select("word", "doc_id")


WORD_POSTINGS_SQL = """
SELECT DISTINCT word, doc_id FROM (
  SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
"""


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    return tx.document_lines(documents_table(spark, root))


DOCUMENT_LINES_SQL = """
SELECT doc_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS line_no, unnest(parts) AS line
FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text IS NOT NULL)
"""


# --- word count through caller-supplied map, combine and reduce ------------------

WORD_PAIRS_SCHEMA = "word string, n bigint"


def map_words(batch: pd.DataFrame) -> pd.DataFrame:
    """Map: each document to ``(token, 1)`` pairs, tokens as in word count."""
    texts = batch["text"].dropna().str.replace("\n", " ", regex=False)
    words = texts.str.split(" ", regex=False).explode()
    return pd.DataFrame({"word": words.to_numpy(dtype=object), "n": 1})


def combine_counts(pairs: pd.DataFrame) -> pd.DataFrame:
    """Combine: add up the pairs of each token within one slice of the input."""
    return pairs.groupby("word", sort=False, as_index=False)["n"].sum()


def reduce_counts(key: tuple, values: dict) -> list[tuple]:
    """Reduce: the total of one token."""
    return [(key[0], int(values["n"].sum()))]


def map_reduce_word_count(spark: SparkSession, root: str, use_combiner: bool = True) -> DataFrame:
    """Word count written as a caller's map, combine and reduce functions."""
    return map_reduce(
        documents_table(spark, root),
        map_words,
        reduce_counts,
        WORD_PAIRS_SCHEMA,
        WORD_PAIRS_SCHEMA,
        combiner=combine_counts if use_combiner else None,
    )


MAP_REDUCE_WORD_COUNT_SQL = WORD_COUNT_SQL
