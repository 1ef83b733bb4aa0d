"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Two 64-bit fingerprints with up to two differing bits agree, in at least one
32-bit half, on all bits but one at most.  So each half is indexed once as it is
and once with each of its bits masked out; an equality join on these keys finds
every such pair, and the distance of the whole fingerprints is then checked.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.store import stored
from tessera.session import checkpoint_root
from tessera.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Buckets with more fingerprints than this are linked through shared neighbours.
CROWD = 200
_HALF = 32
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), _BLOCK):
        hashes = [xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[i : i + _BLOCK], ends[i : i + _BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint's 64 bits as a signed long."""

    @F.arrow_udf("long")
    def fp(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fp("text").alias("fp"))


def _half_variants() -> list:
    """Keys of a fingerprint: (half and masked bit, remaining bits), with the masked bit's value."""
    keys = []
    for half in (0, 1):
        bits = F.shiftrightunsigned("fp", _HALF * half).bitwiseAND(F.lit(0xFFFFFFFF))
        for i in range(_HALF + 1):
            mask = 0xFFFFFFFF & ~(1 << i) if i < _HALF else 0xFFFFFFFF
            name = F.lit((half * (_HALF + 1) + i) << _HALF)
            keys.append(name.bitwiseOR(bits.bitwiseAND(F.lit(mask))))
    return keys


def _differing_bits(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join every two fingerprints of ``fp`` differing in 1 or 2 bits.

    Buckets of up to ``CROWD`` fingerprints are joined with themselves and each
    pair is checked.  Members of a larger bucket are linked without pairs: all
    fingerprints that share a neighbour at one bit or none are within two bits
    of each other, so linking each to its neighbour's smallest member keeps
    every connection.
    """
    # A few small partitions hold all fingerprints, but not all of their keys.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = distinct.repartition(tasks, F.xxhash64("fp")).select("fp", F.explode(F.array(*_half_variants())).alias("key"))
    shared = stored(indexed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    sized = stored(indexed.join(shared, "key"), "fingerprint-buckets")
    few = sized.where(F.col("n") <= CROWD)
    pairs = (
        few.select("key", F.col("fp").alias("a"))
        .join(few.select("key", F.col("fp").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (_differing_bits("a", "b") <= MAX_BITS))
        .select("a", "b")
    )
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    crowded = (
        sized.where(F.col("n") > CROWD)
        .select("fp")
        .distinct()
        .select("fp", F.explode(flips).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"))
    )
    hubs = crowded.groupBy("near").agg(F.min("fp").alias("first"), F.max("fp").alias("last")).where("first < last")
    through = crowded.join(hubs, "near").where("fp != first").select(F.col("first").alias("a"), F.col("fp").alias("b"))
    return pairs.union(through).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at most two
    differing bits.  Null and wordless texts have fingerprint zero and link like
    any other; a null doc_id is never a component's id unless it has no other.
    Equal texts are one fingerprint from the first aggregation on, so a group of
    copies of any size costs one row.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    first = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(close_pairs(first.select("fp")))
    named = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "component").select("fp", "component_id")
    return marked.join(names, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group: the one whose doc_id names it.

    Repeated rows of one doc_id become one row; rows without a doc_id stay, as
    no group can name them.
    """
    kept = near_duplicates(docs, shingle_words).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return near_duplicates(load(spark, root, "documents"))
