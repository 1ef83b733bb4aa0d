"""Vectors compressed to one code byte for each of their parts.

A vector is cut into equal parts.  Each part position has a codebook of up to
256 entries, refined by rounds in which every part is assigned to its nearest
entry and every entry moves to the mean of its parts.  All values are whole
numbers, so results do not depend on how the table is split over tasks.

The vectors are stored once as shards of metric trees (see
:mod:`tessera.llm.metric_trees`).  A round reads the trees with the present
codebooks and adds up one number and one sum for each entry; only these, never
vectors, reach the driver.

Vectors that are null, hold null or non-finite components, have no id, or are not as long
as the vector with the smallest id are left out.  An empty table gives no rows,
repeated rows are coded each time, an empty label counts as none, and other columns are ignored.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.metric_trees import MetricTree
from tessera.llm.store import stored
from tessera.tables import load

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Vectors in one set of trees.
SHARD = 4096
_SHARDS = "ids binary, labels binary, trees array<binary>"


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64)


def _packed(array: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, array, allow_pickle=False)
    return out.getvalue()


def _tree_bytes(points: np.ndarray) -> bytes:
    small = np.int16 if np.abs(points).max() < 2**15 else np.int32 if np.abs(points).max() < 2**31 else np.int64
    tree, out = MetricTree.build(points.astype(small)), io.BytesIO()
    np.savez(out, **{name: getattr(tree, name) for name in MetricTree.FIELDS})
    return out.getvalue()


def _tree(data: bytes) -> MetricTree:
    return MetricTree(**np.load(io.BytesIO(data), allow_pickle=False))


def _to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), SHARD):
            rows = batch.iloc[start : start + SHARD]
            parts = np.split(_whole(np.stack(rows["vector"].to_numpy())), PARTS, axis=1)
            labels = rows["label"].fillna("").to_numpy(dtype="U")
            ids = _packed(rows["vec_id"].to_numpy(dtype=np.int64))
            yield pd.DataFrame({"ids": [ids], "labels": [_packed(labels)], "trees": [[_tree_bytes(p) for p in parts]]})


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that can be coded."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return rows.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))


def first_codebooks(rows: DataFrame) -> np.ndarray:
    """Parts of the vectors with the smallest ids: part, entry, component."""
    firsts = [r.vector for r in rows.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").collect()]
    firsts = [v for v in firsts if len(v) == len(firsts[0])]
    if firsts and len(firsts[0]) % PARTS:
        raise ValueError(f"vectors of {len(firsts[0])} components cannot be cut into {PARTS} equal parts")
    vectors = _whole(np.array(firsts, dtype=np.float64)) if firsts else np.zeros((0, PARTS), np.int64)
    return np.stack(np.split(vectors, PARTS, axis=1))


def refined(shards: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries that no part is nearest to stay."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, data in enumerate(trees):
                    n, total = _tree(data).totals(books[part])
                    counts[part] += n
                    sums[part] += total
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

    width = books.shape[2]
    partial = shards.select("trees").mapInPandas(add_up, "part int, entry int, n long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    books = books.copy()
    for part, entry, n, *sums in totals.collect():  # one row for each entry
        books[part, entry] = np.array(sums) // n
    return books


def coded(shards: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte a part) and ``error``, the squared distance to the entries."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"]):
                ids, labels = (np.load(io.BytesIO(data), allow_pickle=False) for data in (ids, labels))
                codes, error = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(map(_tree, trees)):
                    codes[:, part] = tree.nearest(books[part])
                    gaps = tree.points.astype(np.int64) - books[part][codes[tree.order, part]]
                    error[tree.order] += (gaps**2).sum(axis=1)
                yield pd.DataFrame({"vec_id": ids, "label": np.where(labels == "", None, labels), "code": [c.tobytes() for c in codes], "error": error})

    return shards.mapInPandas(assign, "vec_id long, label string, code binary, error long")


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable rows of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks."""
    rows = usable(vectors)
    books = first_codebooks(rows)
    rows = rows.where(F.size("vector") == books.shape[2] * PARTS)
    shards = stored(rows.mapInPandas(_to_shards, _SHARDS), "vector-trees")
    if books.shape[1]:
        for _ in range(ROUNDS):
            books = refined(shards, books)
    return stored(coded(shards, books), "vector-codes"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector's code and error, and the error of all vectors with its label."""
    codes, books = compress(load(spark, root, "embeddings"))
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
    code = F.lower(F.hex("code"))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
