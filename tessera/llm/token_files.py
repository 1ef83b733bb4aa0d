"""Token ids of documents in succinct binary files.

Documents are sorted by doc_id, encoded, and packed into shards of about
``SHARD_TOKENS`` ids.  A shard is one row of a compressed Parquet file: its
documents' ids and ends, and its token ids as the bit planes of a wavelet
matrix, which answers single accesses, counts and searches without decoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.wavelet import WaveletMatrix
from tessera.session import fresh_path
from tessera.tables import load

SHARD_TOKENS = 1 << 20
#: Appended to every document.
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
#: Encoded words that a Python worker remembers.
WORDS_KEPT = 1_000_000
_TRIAL = " Some words, (in \"quotes\")  and it's\t12.5 of x.y -\nE.g. the end, A, b. So!! c$$$ d%%% e&&& f*** g?: h;., "
#: Characters whose words are looked up together.
LOOKUP_CHARACTERS = 1 << 18
#: A mark behind a Latin letter or digit, where such tokenizers begin a new piece.  The letter U+0130 is left out,
#: as its small form ends in an accent, which is no letter.
_MARK = re.compile(r"[!-&(-/:-@](?<=[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ].)")
#: First bytes of combining accents; some of these join small letters but not capitals.
_ACCENTS = b"\xcc", b"\xcd"

_SHARD = (
    "part int, shard int, doc_ids binary, no_id binary, ends binary, n_tokens long, bits int, "
    "zeros array<long>, ranks array<binary>, planes array<binary>"
)
_DOCUMENT = "part int, shard int, doc_id long, before long, ids binary"


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space and parts letters from punctuation.

    Such a tokenizer never joins characters across white space, so a text's ids
    are those of its words in turn, and each word needs encoding only once.  A
    trial text shows whether the tokenizer is of this kind; another one gets
    whole texts.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bits = max(self.tokenizer.get_vocab_size() - 1, END_ID).bit_length()
        self.dtype = np.uint16 if self.bits <= 16 else np.uint32
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(1 << self.bits, bool)  # ids that end a piece of letters
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [_MARK.sub(r" \g<0>", t.content).encode().lower() for t in added]
        self.ignores_case = self._whole(_TRIAL) == self._whole(_TRIAL.lower())
        self.by_word = True
        self.by_word = [*self.encode([_TRIAL])] == [self._whole(_TRIAL)]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def _letters(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters alone.

        They are encoded as one text, which takes half the time, and parted again
        behind the ids that end a piece, unless a word falls into several pieces.
        """
        ids = self._whole(" ".join(words))
        size = self.dtype().itemsize
        ends = ((np.flatnonzero(self.last[np.frombuffer(ids, self.dtype)]) + 1) * size).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(words) else [*map(self._whole, words)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words."""
        texts = b" ".join(words).decode().split(" ")
        alone = [t.isalpha() for t in texts]
        self.known.update(zip(compress(words, alone), self._letters([*compress(texts, alone)])))
        self.known.update((w, self._whole(t)) for w, t, letters in zip(words, texts, alone) if not letters)

    def _words(self, text: str) -> list[bytes] | None:
        """The words of a text in a form that gives the same ids and that more words share.

        None if it may hold one of the tokenizer's special tokens.
        """
        octets = _MARK.sub(r" \g<0>", text).encode()
        small = octets.lower()
        if any(token in small for token in self.special):
            return None
        return (small if self.ignores_case and not any(a in octets for a in _ACCENTS) else octets).split()

    def _looked_up(self, texts: list[str]) -> Iterator[bytes]:
        split = [self._words(t) if self.by_word else None for t in texts]
        words = [*chain.from_iterable(filter(None, split))]
        found = [*map(self.known.get, words)]
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            new = {words[i] for i in missing}
            if len(self.known) + len(new) > WORDS_KEPT:
                self.known.clear()
            self._learn([*new])
            for i in missing:
                found[i] = self.known[words[i]]
        start = 0
        for text, own in zip(texts, split):
            if own is None:
                yield self._whole(text)
            else:
                yield b"".join(found[start : start + len(own)])
                start += len(own)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian numbers of ``dtype``."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= LOOKUP_CHARACTERS:
                yield from self._looked_up(group)
                group, size = [], 0
        yield from self._looked_up(group)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    return WordEncoder(tokenizer_file)


def _packed(part: int, shard: int, doc_ids: list[int | None], texts: list[bytes], encoder: WordEncoder) -> pa.RecordBatch:
    ends = np.cumsum([len(t) // encoder.dtype().itemsize for t in texts], dtype=np.int64)
    matrix = WaveletMatrix.of(np.frombuffer(b"".join(texts), encoder.dtype), encoder.bits)
    row = {
        "part": part,
        "shard": shard,
        "doc_ids": np.array([i or 0 for i in doc_ids], np.int64).tobytes(),
        "no_id": np.array([i is None for i in doc_ids]).tobytes(),
        "ends": ends.tobytes(),
        "n_tokens": matrix.size,
        "bits": encoder.bits,
        "zeros": matrix.zeros,
        "ranks": [r.tobytes() for r in matrix.ranks],
        "planes": [p.tobytes() for p in matrix.planes],
    }
    kinds = [pa.int32()] * 2 + [pa.binary()] * 3 + [pa.int64(), pa.int32(), pa.list_(pa.int64())] + [pa.list_(pa.binary())] * 2
    return pa.record_batch([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards under ``path``.

    A null text counts as empty; every document ends with ``END_ID``.  Documents
    without a doc_id come first, repeated rows stay.  ``path/shards`` holds the
    shards in doc_id order, ``path/starts`` the number of ids before each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        end = encoder.dtype(END_ID).tobytes()
        shard, size, doc_ids, texts = 0, 0, [], []
        for batch in batches:
            encoded = encoder.encode(t.as_py() for t in batch.column(1))
            for doc_id, ids in zip(batch.column(0), encoded):
                doc_ids.append(doc_id.as_py())
                texts.append(ids + end)
                size += len(texts[-1])
                if size >= SHARD_TOKENS * len(end):
                    yield _packed(part, shard, doc_ids, texts, encoder)
                    shard, size, doc_ids, texts = shard + 1, 0, [], []
        if texts:
            yield _packed(part, shard, doc_ids, texts, encoder)

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, _SHARD).write.option("compression", "zstd").parquet(f"{path}/shards")
    shards = spark.read.parquet(f"{path}/shards").select("part", "shard", "n_tokens")
    before = F.sum("n_tokens").over(Window.orderBy("part", "shard")) - F.col("n_tokens")  # one small row for each shard
    shards.select("part", "shard", before.alias("start")).write.parquet(f"{path}/starts")


def open_shard(row) -> WaveletMatrix:
    """The wavelet matrix of one row of ``path/shards``."""
    planes = [np.frombuffer(p, np.uint8) for p in row["planes"]]
    return WaveletMatrix(row["n_tokens"], planes, list(row["zeros"]), [np.frombuffer(r, np.uint32) for r in row["ranks"]])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) for every document in the files under ``path``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers, ``start``
    the number of ids in all documents before.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = open_shard(row).values(np.uint32 if row["bits"] > 16 else np.uint16).astype("<u4")
                ends = np.frombuffer(row["ends"], np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                doc_ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["no_id"], bool))
                texts = pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                own = [pa.array([row[k]] * len(ends), pa.int32()) for k in ("part", "shard")]
                names = ["part", "shard", "doc_id", "before", "ids"]
                yield pa.record_batch([*own, doc_ids, pa.array(starts), texts], names=names)

    found = spark.read.parquet(f"{path}/shards").mapInArrow(unpack, _DOCUMENT)
    starts = spark.read.parquet(f"{path}/starts")
    return found.join(starts, ["part", "shard"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and describe each document as read back.

    Columns: doc_id, start, n_tokens (with the end id) and ids_crc32, the CRC-32 of
    the ids as little-endian unsigned 32-bit numbers.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_file)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the stored documents, with the tokenizer in ``TOKENIZER_DIR``."""
    return token_digests(load(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
