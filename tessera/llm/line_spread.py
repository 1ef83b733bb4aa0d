"""Removing boilerplate lines: those that stand on many sites.

The sites of each line are counted with HyperLogLog sketches, which merge in the
aggregation; where the estimate is near the threshold, they are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.tables import load

#: Lines on at least this many sites are removed.
LEAST_SITES = 10
#: Binary logarithm of a sketch's size; its standard error is about 1.04 / sqrt(2 ** LOG_SIZE).
LOG_SIZE = 10
#: Standard errors around the threshold within which sites are counted exactly.
DOUBT = 4
_WORD = r"[^\x20\x09-\x0D]"


def widespread_lines(docs: DataFrame) -> DataFrame:
    """(line): hashes of the lines in ``docs`` (text, source) on at least ``LEAST_SITES`` sources.

    Lines without a word do not count, nor do rows without a source.
    """
    lines = docs.where("source IS NOT NULL").select("source", F.explode(F.split("text", "\n")).alias("text"))
    lines = lines.where(F.col("text").rlike(_WORD)).select("source", F.xxhash64("text").alias("line"))
    margin = DOUBT * 1.04 / (1 << LOG_SIZE) ** 0.5
    estimates = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", LOG_SIZE)).alias("sites"))
        .where(F.col("sites") >= LEAST_SITES * (1 - margin)),
        "line-sites",
    )
    sure = F.col("sites") > LEAST_SITES * (1 + margin)
    exact = (
        lines.join(estimates.where(~sure).select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= LEAST_SITES)
    )
    return estimates.where(sure).select("line").union(exact.select("line"))


def without_widespread_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with lines removed from ``text``, and the counts ``n_lines`` and ``n_removed``.

    Columns of these names are replaced.  A null text stays null with 0 lines.  Lines are compared by their 64-bit
    hash; only hashes travel to find them, each text moves once.
    """
    found = stored(widespread_lines(docs), "widespread-lines")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
    lines = lines.where(F.col("text").rlike(_WORD)).select("doc_id", F.xxhash64("text").alias("line"))
    of_document = lines.join(found, "line").groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("found"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column of it clashes with another
    rows = rows.join(of_document, F.col("row.doc_id").eqNullSafe(F.col("of")), "left")
    gone = F.coalesce("found", F.array().cast("array<long>"))
    split = F.split("row.text", "\n")
    kept = rows.select("row", F.filter(split, lambda line: ~F.array_contains(gone, F.xxhash64(line))).alias("kept"))
    n_lines = F.coalesce(F.size(split), F.lit(0))
    text = F.array_join("kept", "\n").alias("text")
    own = [text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return kept.select(*own, n_lines.alias("n_lines"), (n_lines - F.coalesce(F.size("kept"), F.lit(0))).alias("n_removed"))


def document_lines_kept(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_lines, n_removed, text) for every stored document."""
    docs = load(spark, root, "documents").select("doc_id", "source", "text")
    return without_widespread_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
