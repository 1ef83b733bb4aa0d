"""Quality rules whose thresholds follow each language and source.

Measures of every text are counted in quantile sketches for each language and
source: fixed buckets whose counts add up, so that the order of the rows and the cut
into tasks never change a threshold.  What lies far above its own group's usual values fails, so no cutoff
has to suit all groups.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.tables import load

#: Texts below this many words, or with more than this percentage of words in repeated windows, fail anyway.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Groups with fewer documents mix their thresholds with those of their whole language.
LEAST_DOCUMENTS = 200
#: A measure fails above its median by this many times the width of the narrowest range that holds half of the texts.
REACH = 6.0
#: Steps from the lowest value to the median, at which such ranges may begin.
STEPS = 10
#: Relative width of a sketch's buckets.
PRECISION = 0.002
#: Measures of a text, with the least width of that range that is taken for a usual one.
MEASURES = {
    "n_symbols / n_words": 0.02,
    "word_chars / n_words": 0.1,
    "n_dup_lines / n_words": 0.005,
    "n_repeat_words / n_words": 0.02,
}
_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNT_TYPE = f"struct<{', '.join(f'{c}: long' for c in _COUNTS)}>"


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    _, pairs = np.unique(ids[:-2] * len(numbers) + ids[1:-1], return_inverse=True)
    _, windows, counts = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    covered = np.zeros(len(ids), bool)
    for i in range(3):
        covered[i : len(ids) - 2 + i] |= again
    return int(covered.sum())


def count_parts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    text = text or ""
    octets = text.encode()
    words = octets.split()
    lines = [line for line in octets.split(b"\n") if line.strip()]
    spaces = len(octets) - len(octets.translate(None, _SPACE))
    symbols = len(octets) - len(octets.translate(None, _SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def _counts(texts: pa.Array) -> pa.Array:
    rows = np.array([count_parts(t.as_py()) for t in texts], np.int64).reshape(-1, len(_COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=_COUNTS)


def _values(counts: DataFrame, *group: str) -> DataFrame:
    """(group, measure, n, values): the quantiles of each measure at even steps, from sketches (group, measure, bucket, n)."""
    merged = counts.groupBy(*group, "measure", "bucket").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group, "measure")
    ranked = merged.withColumn("upto", F.sum("n").over(whole.orderBy("bucket"))).withColumn("total", F.sum("n").over(whole))
    # Zero has the lowest bucket, which null stands for.
    value = F.coalesce(F.exp(F.col("bucket") * PRECISION), F.lit(0.0))
    at = [F.min(F.when(F.col("upto") >= F.greatest(F.col("total") * (k / (2 * STEPS)), F.lit(1)), value)) for k in range(2 * STEPS + 1)]
    return ranked.groupBy(*group, "measure").agg(F.max("total").alias("n"), F.array(*at).alias("values"))


def thresholds(passing: DataFrame) -> DataFrame:
    """(for_lang, for_source, limits): the highest value of each of ``MEASURES`` that is usual.

    Sketches are built for each language and source, and merged for the
    language.  The smaller a group, the nearer its thresholds are to those of
    the merged ones, without a jump at any size.  Unusual texts, with high values
    or low ones, do not widen the narrowest range that holds half of a group
    beyond the values of its usual texts, as long as these are the majority.
    """
    measures = F.array(*(F.expr(m).cast("double") for m in MEASURES))
    each = passing.select("lang", "source", F.posexplode(measures).alias("measure", "value"))
    bucket = F.when(F.col("value") > 0, F.round(F.log("value") / PRECISION).cast("int"))
    sketches = stored(each.groupBy("lang", "source", "measure", bucket.alias("bucket")).agg(F.count("*").alias("n")), "quantile-sketches")
    whole = _values(sketches, "lang").select(F.col("lang").alias("of"), F.col("measure").alias("what"), F.col("values").alias("all"))
    least = F.get(F.array(*map(F.lit, MEASURES.values())), F.col("measure"))

    def highest(values: str) -> Column:
        starts, ends = F.slice(values, 1, STEPS + 1), F.slice(values, STEPS + 1, STEPS + 1)
        widths = F.zip_with(ends, starts, lambda high, low: high - low)
        return F.col(values)[STEPS] + REACH * F.greatest(F.array_min(widths), least)

    share = F.least(F.col("n") / LEAST_DOCUMENTS, F.lit(1.0))
    limit = F.struct("measure", (share * highest("values") + (1 - share) * highest("all")).alias("limit"))
    both = _values(sketches, "lang", "source").join(whole, F.col("lang").eqNullSafe(F.col("of")) & (F.col("measure") == F.col("what")))
    limits = both.groupBy(F.col("lang").alias("for_lang"), F.col("source").alias("for_source")).agg(F.sort_array(F.collect_list(limit)).alias("limits"))
    return limits.withColumn("limits", F.col("limits.limit"))


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept).

    ``base_failed`` marks texts that are too short or mostly repeated; they are
    left out of the sketches.  ``kept`` is false for them and for texts with a
    measure above the threshold of their language and source, each of which may
    be null and then is a group of its own.
    """
    counted = stored(
        docs.select("doc_id", "lang", "source", F.arrow_udf(_counts, _COUNT_TYPE)("text").alias("c")).select("doc_id", "lang", "source", "c.*"),
        "text-counts",
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    marked = counted.withColumn("base_failed", failed)
    limits = stored(thresholds(marked.where("NOT base_failed")), "thresholds")
    same = F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source"))
    usual = reduce(and_, (F.expr(m) <= F.col("limits")[i] for i, m in enumerate(MEASURES)))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(usual)
    return marked.join(limits, same, "left").select("doc_id", *_COUNTS, "base_failed", kept.alias("kept"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    return judge(load(spark, root, "documents"))
