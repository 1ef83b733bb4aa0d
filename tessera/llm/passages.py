"""Removing passages that an earlier document already holds.

Each window of ``WINDOW`` words has an anchor, the smallest hash among its short
word groups.  Equal windows have equal anchors, so what is shared between
documents can be looked for anchor by anchor: windows whose anchor stands in one
document only are done, the others go, as short passages around their anchor, to
the shard that the anchor names.  Each shard builds a compressed FM-index of its
passages and streams them through it: matching statistics tell where a whole
window matches, and the first document that holds it.  Passages of an anchor that
has too many for a shard are compared window by window instead.
"""

from __future__ import annotations

from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.fm_index import FMIndex
from tessera.llm.store import stored
from tessera.tables import load

#: Words in a window, and in the groups among which its anchor is chosen.
WINDOW, GROUP = 13, 4
#: Passages in a shard, on average; an index of this size stays in a processor's cache.
SHARD_PASSAGES = 4_000
#: Words in the different passages of one anchor, at most, for them to go to a shard.
ANCHOR_WORDS = 100_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_GAPS = np.isin(np.arange(256), (*range(9, 14), 32))
_LETTERS = np.array([xxh64_intdigest(bytes([i])) for i in range(256)], np.uint64)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and those of its inverse, modulo 2 ** 64."""
    bases = int(_MIX), pow(int(_MIX), -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.full(size, b, np.uint64)) for b in bases)


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word, never 0.

    A word's hash is a polynomial of its bytes, the difference of two running
    sums over the text, divided by the power at which the word starts.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    gaps = np.concatenate(([True], _GAPS[data], [True]))
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * powers[: len(data)], out=sums[1:])
    codes = (sums[ends] - sums[starts]) * inverses[starts]
    codes = (codes ^ codes >> np.uint64(32)) * _MIX
    return codes ^ codes >> np.uint64(29) | np.uint64(1)


def window_anchors(codes: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each word, as signed numbers; none if the text is too short."""
    if len(codes) < WINDOW:
        return np.zeros(0, np.int64)
    size = len(codes) - GROUP + 1
    groups = np.zeros(size, np.uint64)
    for i in range(GROUP):
        groups = groups * _MIX + codes[i : i + size]
    groups = (groups ^ groups >> np.uint64(29)) * _MIX
    groups ^= groups >> np.uint64(32)
    width, choices = 1, WINDOW - GROUP + 1
    while width < choices:
        step = min(width, choices - width)
        groups, width = np.minimum(groups[:-step], groups[step:]), width + step
    return groups.view(np.int64)


def _anchor_sets(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(window_anchors(word_codes(t.as_py()))) for t in texts], pa.list_(pa.int64()))


_PASSAGES = "array<struct<anchor: long, start: int, words: binary>>"
_PASSAGE_KIND = pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("words", pa.binary())]))


def _passages(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """The words under each run of windows with one shared anchor."""
    rows = []
    for text, wanted in zip(texts, shared):
        codes = word_codes(text.as_py())
        anchors = window_anchors(codes)
        if not len(anchors):  # too short, beside a longer text of the same doc_id
            rows.append([])
            continue
        cuts = np.flatnonzero(np.diff(anchors)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(anchors)]))
        kept = np.flatnonzero(np.isin(anchors[starts], wanted.values.to_numpy()))
        small = codes.astype("<u4") | np.uint32(1)
        rows.append(
            [{"anchor": anchors[a], "start": a, "words": small[a : b + WINDOW - 1].tobytes()} for a, b in zip(starts[kept], ends[kept])]
        )
    return pa.array(rows, _PASSAGE_KIND)


def first_holders(passages: pa.Table) -> pa.Table:
    """The first document that holds each window of a shard's passages (anchor, key, words, first, last).

    Passages whose ``last`` document has no earlier holder for any window are left out.
    """
    texts = [np.frombuffer(w.as_py(), "<u4") for w in passages["words"].combine_chunks()]
    sizes = np.array([len(t) for t in texts])
    symbols = np.concatenate([part for t in texts for part in (t, np.zeros(1, np.uint32))])  # 0 parts the passages
    index = FMIndex(symbols, np.repeat(passages["first"].to_numpy(), sizes + 1), WINDOW)
    lengths, holders = index.statistics(symbols)
    holders = holders[lengths == WINDOW]  # each passage matches itself at least, so all of its windows are here
    counts = sizes - WINDOW + 1
    ends = np.cumsum(counts)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(holders))
    repeated = np.minimum.reduceat(holders, ends - counts) < passages["last"].to_numpy()
    return pa.table({"anchor": passages["anchor"], "key": passages["key"], "holders": lists}).filter(pa.array(repeated))


def crowded_holders(passages: DataFrame) -> DataFrame:
    """The same as ``first_holders``, for any number of passages of one anchor.

    Each window is a row, and Spark finds the first holder of equal ones, so no
    task needs all passages of an anchor.
    """
    size = 4 * WINDOW
    starts = F.sequence(F.lit(1), F.length("words") - size + 1, F.lit(4))
    parts = F.transform(starts, lambda i: F.substring("words", i, size))
    windows = passages.select("anchor", "key", "first", "last", F.posexplode(parts).alias("i", "window"))
    earliest = windows.groupBy("window").agg(F.min("first").alias("holder"), F.count("*").alias("times")).where("times > 1")
    found = windows.join(stored(earliest.drop("times"), "crowded-windows"), "window", "left")
    holder = F.struct("i", F.coalesce("holder", "first").alias("holder"))
    found = found.groupBy("anchor", "key").agg(F.first("last").alias("last"), F.sort_array(F.collect_list(holder)).alias("all"))
    found = found.select("anchor", "key", F.col("all.holder").alias("holders"), "last")
    return found.where(F.array_min("holders") < F.col("last")).drop("last")


_KEPT = "struct<n_words: long, n_removed: long, kept: string>"


def _without(texts: pa.Array, windows: pa.Array) -> pa.Array:
    """Texts without the words under the given windows."""
    n_words, n_removed, kept = [], [], []
    for text, starts in zip(texts, windows):
        words = (text.as_py() or "").encode().split()
        n_words.append(len(words))
        if starts.is_valid:
            at = np.unique(starts.values.to_numpy())
            covers = np.zeros(len(words) + 1, np.int64)
            covers[at] += 1
            np.subtract.at(covers, at + WINDOW, 1)
            words = list(compress(words, (np.cumsum(covers)[:-1] == 0).tolist()))
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, windows): the first words of all windows that a document with a smaller doc_id holds too."""
    anchors = stored(docs.select("doc_id", F.arrow_udf(_anchor_sets, "array<long>")("text").alias("anchors")), "anchors")
    anchors = anchors.select("doc_id", F.explode("anchors").alias("anchor"))
    ends = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = stored(ends.where("first < last").select("anchor"), "shared-anchors")
    wanted = stored(
        anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "anchors-by-document"
    )
    found = docs.join(wanted, "doc_id").select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.arrow_udf(_passages, _PASSAGES)("text", "anchors")).alias("p"))
    found = stored(found.select("doc_id", "text_hash", "p.*", F.xxhash64("p.words").alias("key")), "passages")
    distinct = stored(
        found.groupBy("anchor", "key").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.first("words").alias("words")
        ),
        "distinct-passages",
    )
    words = distinct.groupBy("anchor").agg(F.sum(F.length("words") / 4).alias("n"))
    crowded = stored(words.where(F.col("n") > ANCHOR_WORDS).select("anchor"), "crowded-anchors")
    shards = max(1, distinct.count() // SHARD_PASSAGES)
    holders = (
        distinct.join(crowded, "anchor", "left_anti")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .applyInArrow(first_holders, "anchor long, key long, holders array<long>")
    )
    if not crowded.isEmpty():
        holders = holders.union(crowded_holders(distinct.join(crowded, "anchor")))
    held = F.transform("holders", lambda first, i: F.when(first < F.col("doc_id"), F.col("start") + i))
    windows = F.filter(held, lambda w: w.isNotNull())
    repeated = found.drop("words").join(holders, ["anchor", "key"]).select("doc_id", "text_hash", windows.alias("windows")).where(F.size("windows") > 0)
    return repeated.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("windows")).alias("windows"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs`` (doc_id, text).

    ``kept`` is the text's words, joined by one space, without those inside a
    window that a document with a smaller doc_id holds too.  Windows are judged
    on the texts as given.  Null texts have no words; rows without a doc_id are
    neither earlier nor later than others and stay whole, and rows that share a
    doc_id are neither to each other.
    """
    windows = stored(repeated_windows(docs.where("doc_id IS NOT NULL")), "repeated-windows").withColumnRenamed("doc_id", "of")
    joined = docs.select("doc_id", "text").join(windows, (F.col("doc_id") == F.col("of")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    return joined.select("doc_id", F.arrow_udf(_without, _KEPT)("text", "windows").alias("k")).select("doc_id", "k.*")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every stored document."""
    kept = without_repeated_passages(load(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
