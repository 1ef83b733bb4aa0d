"""Mixing sources to target weights by Pareto order sampling.

A document's expected number of copies grows with its length class, so that long
texts, which show more connected language, are taken more often than short ones.  Its
whole part is certain; for the rest, documents are ranked by the odds of a
random number over the odds of that fraction, and taken in this order until the
source's remaining words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.tables import load

#: Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
#: Words in the mix, as a share of all words.
SHARE = 1.5
#: No source, and so no document, is taken more than this many times over.
MAX_COPIES = 2
SEED = 2024
#: Steps in which each source's order is summed up before single documents are ranked.
_STEPS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def length_class(size: Column | str) -> Column:
    """Binary logarithm of a text's words: 0 for none, 1 for 1 or 2, 2 for 3 to 6, and so on."""
    return F.floor(F.log2((F.col(size) if isinstance(size, str) else size) + F.lit(1.0))).cast("int")


def _with_level(rows: DataFrame, group: list[str], tie: Column) -> DataFrame:
    """``rows`` (total, most, weight) with ``level``, at which each group's total is filled.

    A row takes ``level`` times its weight, ``most`` at the highest.  With rows
    in the order in which they reach that limit, the level follows from the
    running sums: it is the largest that its own row can take.
    """
    everything = Window.partitionBy(*group)
    filling = everything.orderBy(F.try_divide("most", "weight"), tie)
    level = F.try_divide(F.col("total") - F.col("full"), F.col("rest"))
    return (
        rows.withColumn("full", F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(level * F.col("weight") <= F.col("most"), level)).over(everything))
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size).

    Targets share ``SHARE`` of all words by weight.  No target exceeds
    ``MAX_COPIES`` times its source; what is cut off goes to the others by
    weight.  There is one row for each source, so the windows without partitions
    stay small.
    """
    tie = F.col("source").asc_nulls_last()
    by_name = F.row_number().over(Window.orderBy(tie))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(by_name - 1, F.lit(len(WEIGHTS))) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(MAX_COPIES)) * F.col("source_size"))
    rows = rows.withColumn("total", F.lit(SHARE) * F.sum("source_size").over(Window.partitionBy()))
    target = F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most")
    return _with_level(rows, [], tie).select("source", "source_size", target.alias("target"))


def expected_copies(classes: DataFrame) -> DataFrame:
    """``classes`` (of, length, words, target) with ``expected``, the copies of a document of this length class.

    They grow by the same step with each class, up to ``MAX_COPIES``, and make up the source's target.
    """
    step = F.col("length") + 1
    rows = classes.withColumn("weight", F.col("words") * step).withColumn("most", F.lit(float(MAX_COPIES)) * F.col("words"))
    copies = F.least(F.coalesce(F.col("level") * step, F.lit(float(MAX_COPIES))), F.lit(float(MAX_COPIES)))
    filled = _with_level(rows.withColumn("total", F.col("target")), ["of"], F.col("length").desc())
    return filled.select(*classes.columns, F.when(F.col("target") > 0, copies).otherwise(0.0).alias("expected"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _draw() -> Column:
    """A document's random number between 0 and 1, always the same for its doc_id."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _rank() -> Column:
    """Random odds over the odds of ``part``, mapped from 0..infinity to 0..1."""
    ratio = _odds(_draw()) / _odds(F.col("part"))
    return F.when(F.col("part") > 0, ratio / (1 + ratio)).otherwise(F.lit(1.0))


def source_limits(docs: DataFrame) -> DataFrame:
    """(of, length, source_size, target, whole, part, cutoff): what the mix takes of each source and length class.

    Every document of source ``of`` and that length is taken ``whole`` times, and once
    more if it has a ``part`` and its rank is at most the source's ``cutoff``.
    Documents are never ranked in one group per source: each source's order is
    cut into fixed steps, whose word counts tell in which step the target is
    reached; only the documents in that step are ranked one by one.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    sized = stored(sized.withColumn("length", length_class("size")), "sizes")
    classes = stored(sized.groupBy(F.col("source").alias("of"), "length").agg(F.sum("size").alias("words")), "length-classes")
    targets = source_targets(classes.groupBy(F.col("of").alias("source")).agg(F.sum("words").alias("source_size")))
    classes = classes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    taken = F.sum(F.col("whole") * F.col("words")).over(Window.partitionBy("of"))
    limits = stored(
        expected_copies(classes)
        .withColumn("whole", F.floor("expected"))
        .withColumn("part", F.col("expected") - F.col("whole"))
        .withColumn("rest", F.col("target") - taken),
        "targets",
    )
    ranked = (
        _limited(sized, limits)
        .where("part > 0")
        .select("of", "doc_id", "size", "rest", _rank().alias("rank"))
        .withColumn("step", F.floor(F.col("rank") * _STEPS))
    )
    steps = Window.partitionBy("of").orderBy("step")
    reached = (
        ranked.groupBy("of", "step", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(steps) - F.col("words"))
        .where("before <= rest AND before + words > rest")
        .select(F.col("of").alias("ends"), F.col("step").alias("last"), "before")
    )
    one_by_one = Window.partitionBy("of").orderBy("rank")
    cutoffs = (
        ranked.join(reached, F.col("of").eqNullSafe(F.col("ends")) & (F.col("step") == F.col("last")))
        .withColumn("through", F.col("before") + F.sum("size").over(one_by_one))
        .groupBy("ends", "last")
        .agg(F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("rest"), F.col("rank"))).alias("rank"))
        .select("ends", F.coalesce("rank", F.col("last") / _STEPS).alias("cutoff"))
    )
    # A source that its parts do not fill takes them all.
    return stored(
        limits.join(cutoffs, F.col("of").eqNullSafe(F.col("ends")), "left").select(
            "of", "length", "source_size", "target", "whole", "part", F.coalesce("cutoff", F.lit(1.0)).alias("cutoff")
        ),
        "limits",
    )


def _limited(sized: DataFrame, limits: DataFrame) -> DataFrame:
    """``sized`` (source, length) with the limits of its source and length class."""
    limits = limits.withColumnRenamed("length", "of_length")
    return sized.join(limits, F.col("source").eqNullSafe(F.col("of")) & (F.col("length") == F.col("of_length")))


def with_copies(sized: DataFrame, limits: DataFrame) -> DataFrame:
    """``sized`` (doc_id, source, size) with its limits and ``copies``, how often the mix takes each row."""
    more = F.when((F.col("part") > 0) & (_rank() <= F.col("cutoff")), F.lit(1)).otherwise(F.lit(0))
    return _limited(sized.withColumn("length", length_class("size")), limits).withColumn("copies", (F.col("whole") + more).cast("long"))


def mix(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for each row of ``docs``.

    ``size`` counts a text's words (null: 0), ``copies`` says how often the mix
    takes the document and ``taken`` how many words that makes.  The random number
    of a document comes from its doc_id, so reruns agree and repeated rows of one
    doc_id are taken alike.  A null source is a source of its own; a source
    without words has the target 0.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    return with_copies(sized, source_limits(docs)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: absent, once, or in repeated rows."""
    own = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count("text").alias("size"))
    taken = with_copies(own, source_limits(docs)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each stored document."""
    return mix(load(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
