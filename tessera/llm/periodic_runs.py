"""Runs of repeated words, such as a passage pasted ten times in a row.

A run is a stretch of a document that repeats with a period of q words, at
least four times and over at least six words, and that no neighbouring word
extends.  Periods are looked for at scales that double: a run with a period from
B to 2B - 1 words holds two neighbouring blocks of B words that each occur again
one period later (see :mod:`tessera.llm.block_matches`).  Each such distance is a
seed, from which the run is extended to its full length.

Null texts count as empty, rows with equal ids are worked on one by one, and
columns other than ``doc_id`` and ``text`` are ignored.  A text of any length is
searched as a whole; it is held by one task, with about 100 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.block_matches import next_places, repeats

LEAST_WORDS, LEAST_TIMES = 6, 4
#: Documents are searched together until they have so many words.
GROUP_WORDS = 1 << 17
_RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text binary"


def word_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as numbers of its words, by start and period.

    Texts are laid end to end, with numbers between and behind them that occur nowhere else.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    line = np.empty(starts[-1], np.int64)
    for start, i in zip(starts, order):
        line[start : start + len(texts[i])] = texts[i]
    line[starts[1:] - 1] = -1
    line[starts[1:] - 1] = line.max(initial=0) + 1 + np.arange(len(order))
    again = next_places(line)

    found = [{} for _ in order]  # (start, end) -> period
    covered_to, covered_by = np.zeros(len(line), np.int64), np.ones(len(line), np.int64)
    size = 1
    while len(sizes) and LEAST_TIMES * size <= sizes[0]:
        # Only texts that are long enough for this scale, the first ones.
        end = starts[np.searchsorted(-sizes, -LEAST_TIMES * size, side="right")]
        behind = line.max() + 1 + np.arange(3 * size)
        far = np.full(3 * size, 2**32)
        places, periods = repeats(np.concatenate([line[:end], behind]), np.concatenate([again[:end], far]), size)
        # A seed inside a run whose period divides its distance finds nothing new.
        new = (covered_to[places] < places + periods + size) | (periods % covered_by[places] != 0)
        owners = np.searchsorted(starts, places[new], side="right") - 1
        for owner, period in sorted(set(zip(owners.tolist(), periods[new].tolist())), key=lambda seed: seed[1]):
            first = starts[owner]
            for start, stop in _stretches(line[first : first + sizes[owner]], period):
                if (start, stop) in found[owner]:
                    continue  # the same stretch with a smaller period
                found[owner][start, stop] = period
                inside = slice(first + start, first + stop)
                longer = covered_to[inside] < first + stop
                covered_by[inside][longer] = period
                covered_to[inside][longer] = first + stop
        size *= 2
    runs = [[] for _ in texts]
    for i, spans in zip(order, found):
        runs[i] = sorted(((a, b - a, period) for (a, b), period in spans.items()), key=lambda run: (run[0], run[2]))
    return runs


def _stretches(words: np.ndarray, period: int) -> list[tuple[int, int]]:
    """Start and end of every stretch that keeps ``period`` for long enough."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    start, stop = np.flatnonzero(np.diff(same.astype(np.int8))).reshape(-1, 2).T
    stop = stop + period
    long_enough = stop - start >= max(LEAST_WORDS, LEAST_TIMES * period)
    return list(zip(start[long_enough].tolist(), stop[long_enough].tolist()))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def searched(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        words = np.empty(sum(map(len, texts)), object)
        words[:] = [word for text in texts for word in text]
        numbers = np.split(pd.factorize(words)[0], np.cumsum([len(text) for text in texts])[:-1])
        runs = word_runs(numbers)
        rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        collapsed = [_collapsed(text, found) for text, found in zip(texts, runs)]
        columns = [pa.array(ids, pa.int64()), pa.array(rows, kind), pa.array(collapsed, pa.binary())]
        return pa.record_batch(columns, names=["doc_id", "runs", "text"])

    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append((text.as_py() or b"").split())  # bytes are split at the six ASCII white spaces only
            size += len(texts[-1])
            if size >= GROUP_WORDS:
                yield searched(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield searched(ids, texts)


def without_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` found in each text, and the ``text`` with each run cut down to its first period.

    The words of the new text are joined by one space.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_search, _RUNS)
    return found.withColumn("text", F.col("text").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document: the number of runs, the longest one, and digests of all runs and of the text without them.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    return without_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
