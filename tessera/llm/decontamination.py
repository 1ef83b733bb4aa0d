"""Finding benchmark items in documents, with a budget of edits.

An item with a budget of k edits is cut into k + 1 pieces: wherever a document
holds the item with at most k edits, one piece is unchanged.  One automaton finds
all pieces of all items; around each hit, Myers' bit-parallel algorithm gives the
smallest edit distance between the item and the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.tables import load

#: Edits allowed, as a share of an item's length.
EDIT_SHARE = 0.05
#: Items shorter than this count only where a text holds them unchanged and as whole words.
LEAST_LENGTH = 32
#: Length of the items searched for in one pass over the documents.
BLOCK_LENGTH = 4_000_000

_LEAKS = "array<struct<item_id: long, distance: int, start: int>>"
_KINDS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int32())]))
_APART = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))


def normal(text: str | None) -> str:
    """Lower-cased words joined by one space, without ASCII punctuation, a character for each UTF-8 byte."""
    return b" ".join((text or "").lower().encode().translate(_APART).split()).decode("latin-1")


def nearest(pattern: str, text: str, budget: int) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` nearest to ``pattern``; distance ``budget + 1`` if none is within it.

    Bit i of ``up`` and ``down`` says whether the distance grows or shrinks from
    row i to i + 1 of the edit matrix, so a column of it takes a few operations.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, distance, best = full, 0, size, (min(size, budget + 1), 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        grows, shrinks = down | (full & ~(across | up)), up & across
        distance += bool(grows & top) - bool(shrinks & top)
        grows, shrinks = grows << 1 & full, shrinks << 1 & full
        up, down = shrinks | (full & ~((same | down) | grows)), grows & (same | down)
        if distance < best[0]:
            best = distance, end
    return best


class ItemIndex:
    """Pieces of a block of items, and the search for the items in a text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(items):
            pieces = self.budget(text) + 1
            cuts = [len(text) * i // pieces for i in range(pieces + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((n, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    @staticmethod
    def budget(text: str) -> int:
        return int(len(text) * EDIT_SHARE) if len(text) >= LEAST_LENGTH else 0

    def leaks(self, text: str | None) -> list[dict]:
        """The items that ``text`` holds, each with its smallest distance and about where it starts."""
        text = normal(text)
        found: dict[int, tuple[int, int]] = {}
        seen: set[tuple[int, int]] = set()
        for last, where in self.pieces.iter(text):
            for n, piece_end in where:
                start, item = last + 1 - piece_end, self.items[n][1]
                if found.get(n, (1,))[0] == 0 or (n, start) in seen:
                    continue
                seen.add((n, start))
                if len(item) < LEAST_LENGTH:
                    if text[max(start - 1, 0) : start] in ("", " ") and text[last + 1 : last + 2] in ("", " "):
                        found[n] = 0, start
                    continue
                budget = self.budget(item)
                if text.startswith(item, max(start, 0)):
                    found[n] = 0, start
                    continue
                distance, _ = nearest(item, text[max(start - budget, 0) : start + len(item) + budget], budget)
                if distance <= budget:
                    found[n] = min(found.get(n, (distance, start)), (distance, start))
        return [{"item_id": self.items[n][0], "distance": d, "start": max(s, 0)} for n, (d, s) in sorted(found.items())]


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded length, read one after the other."""
    block, length = [], 0
    for item_id, text in items.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        text = normal(text)
        if text:
            block.append((item_id, text))
            length += len(text)
        if length >= BLOCK_LENGTH:
            yield block
            block, length = [], 0
    if block:
        yield block


def _search(items: Broadcast) -> Callable[[str], Column]:
    """A column function that finds a block of items in texts."""

    @F.arrow_udf(_LEAKS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items.value)
        for texts in batches:
            yield pa.array([index.leaks(t.as_py()) for t in texts], _KINDS)

    return search


def _passes(items: DataFrame) -> Iterator[tuple[Callable[[str], Column], bool]]:
    """A search for each block of items, and whether another one follows.

    If so, the search must have run when the next one is asked for: its items
    are then taken back from the driver and the tasks.
    """
    context, blocks = items.sparkSession.sparkContext, _blocks(items)
    block = next(blocks, None)
    while block:
        sent, block = context.broadcast(block), next(blocks, None)
        yield _search(sent), block is not None
        if block:
            sent.destroy()


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, start): the benchmark items that each text of ``docs`` holds.

    An item counts if the text holds it with at most ``EDIT_SHARE`` of its length
    in edits, after lower-casing and dropping punctuation and extra white space.
    Items shorter than ``LEAST_LENGTH`` must stand there unchanged, as whole words.
    Null and empty texts hold none.  Items without an id, or of nothing but
    punctuation and white space, are not looked for.  Documents are not moved:
    each block of items, about ``BLOCK_LENGTH`` characters, is sent to the tasks
    for a pass of its own, and all results but the last are stored.
    """

    def rows(of: DataFrame, found: Column) -> DataFrame:
        return of.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")

    all_found = rows(docs.where("false"), F.array().cast(_LEAKS))
    for search, more in _passes(items):
        found = rows(docs, search("text"))
        all_found = all_found.union(stored(found, "leaks") if more else found)
    return all_found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    The last block of items filters the documents as they are read.  Of earlier
    blocks only the leaking documents' ids and text hashes are stored, and
    these documents are removed in one join.
    """
    kept, leaking = docs, None
    for search, more in _passes(items):
        found = F.size(search("text")) > 0
        if more:
            keys = stored(docs.where(found).select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash")), "leaking-documents")
            leaking = leaking.union(keys) if leaking else keys
        else:
            kept = docs.where(~found)
    if leaking is None:
        return kept
    row = kept.select(F.struct(*kept.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash"))
    return row.join(leaking, same, "left_anti").select("row.*")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, distance, start): each benchmark item that a stored document holds."""
    return leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))
