"""Joins: natural join, co-grouping, dictionary match.

No join counts rows to pick its plan: Spark broadcasts a side if its size in
bytes is below the session's threshold, and shuffles both otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tag_list

def natural_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on shared attribute names; each key appears once in the output."""
    return left.join(right, list(on), how)


def cogroup(
    parts: dict[str, DataFrame],
    key: str,
    ts_cols: dict[str, str],
    entries: str = "entries",
) -> DataFrame:
    """Gather every row of several relations under its key, unmatched ones too.

    ``parts`` maps an origin name to a relation; ``ts_cols`` names each
    relation's time column.  Output: key, a sorted array of
    ``struct(rel, ts)`` with one element per input row, and one count column
    ``n_<origin>s`` per relation.
    """
    tagged = None
    for rel, df in parts.items():
        piece = df.select(F.col(key), F.struct(F.lit(rel).alias("rel"), F.col(ts_cols[rel]).alias("ts")).alias("_e"))
        tagged = piece if tagged is None else tagged.unionByName(piece)
    counts = [F.sum(F.when(F.col("_e.rel") == rel, 1).otherwise(0)).cast("bigint").alias(f"n_{rel}s") for rel in parts]
    return tagged.groupBy(key).agg(F.sort_array(F.collect_list("_e")).alias(entries), *counts)


def first_dictionary_match(
    items: DataFrame,
    item_key: str,
    tags: str,
    dictionary: DataFrame,
    ord_col: str = "ord",
    name_col: str = "name",
    out_col: str = "language",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Label each item with the first dictionary entry named in its tags.

    An entry matches when ``'<' + lower(name) + '>'`` occurs in the item's
    lower-cased tags; the match with the smallest ``ord`` wins and is
    output with the dictionary's spelling.  Items without a match are left
    out.  Instead of testing every item against every name, the tags are
    exploded and equi-joined with the dictionary.
    That is exact for names free of ``<`` and ``>``; the rare names holding
    those characters keep the substring test.  ``carry`` names columns
    determined by the item key that should travel with the label.
    ``ord`` must be unique (it is the entry's position in the dictionary).
    """
    keep = [item_key, *carry]
    entries = dictionary.select(F.col(ord_col).alias("_ord"), F.col(name_col).alias("_name"))
    angled = F.col("_name").contains("<") | F.col("_name").contains(">")
    plain = entries.where(~angled).select("_ord", F.lower("_name").alias("_tag"))
    tagged = items.select(*keep, F.explode(F.array_distinct(tag_list(tags))).alias("_tag"))
    matches = tagged.join(plain, "_tag").select(*keep, "_ord")

    odd = entries.where(angled)
    if odd.limit(1).count() > 0:
        wrapped = F.concat(F.lit("<"), F.lower("_name"), F.lit(">"))
        extra = items.join(odd, F.instr(F.lower(F.col(tags)), wrapped) > 0).select(*keep, "_ord")
        matches = matches.unionByName(extra)

    # The smallest ord is an integer aggregate (hash-based, map-side partial);
    # the winning name is looked up afterwards in the dictionary.
    first = matches.groupBy(*keep).agg(F.min("_ord").alias("_ord"))
    names = entries.select("_ord", F.col("_name").alias(out_col))
    return first.join(names, "_ord").select(*keep, out_col)


def null_safe_semi(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals (null-safely) a value in ``keys``.

    ``keys`` must be a few rows by construction, such as a top-k winner: it is
    broadcast without counting it first.  A null key matches null values.
    """
    k = keys.select(F.col(col).alias("_k"))
    cond: Column = F.col(col).eqNullSafe(F.col("_k"))
    return df.join(F.broadcast(k), cond, "left_semi")
