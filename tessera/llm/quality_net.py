"""Document quality from a small convolutional network over bytes.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.  In
each chunk, learned filters slide over embedded bytes and keep their strongest
response; a hidden layer reads these, its mean over all chunks gives one
probability.  The network is plain numpy, trained on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import load

#: Bytes in a chunk, and from one chunk's start to the next.
CHUNK, STEP = 512, 480
#: Labelled documents of each class to learn from at most, and chunks of each.
SAMPLE, SAMPLE_CHUNKS = 2000, 4
#: Texts with a lower score are rejected.
LEAST_SCORE = 0.7
WIDTH, DEPTH, FILTERS, HIDDEN = 5, 8, 32, 16
EPOCHS, BAGS, RATE, SEED = 12, 32, 0.005, 7
#: Share of the training documents shown as one short piece, so that short texts are judged well too.
SHORT_SHARE = 0.3
_BLOCK = 128


@dataclass
class QualityNet:
    """Weights: byte embedding, filters, hidden layer and output."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, random: np.random.Generator) -> QualityNet:
        def weights(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        net = cls(
            weights(256, DEPTH, scale=0.5), weights(WIDTH * DEPTH, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32),
            weights(FILTERS + 1, HIDDEN, scale=0.25), np.zeros(HIDDEN, np.float32),
            weights(HIDDEN, scale=0.25), np.zeros(1, np.float32),
        )
        net.embed[0] = 0  # padding
        return net

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """The embedded bytes under each filter position: (chunks, positions, WIDTH * DEPTH)."""
        embedded = self.embed.take(chunks, axis=0).reshape(len(chunks), -1)
        return np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * DEPTH, axis=1)[:, ::DEPTH]

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk with the share of the chunk in use, and its position."""
        windows = self.windows(chunks)
        responses = (windows.reshape(-1, WIDTH * DEPTH) @ self.filters).reshape(len(chunks), -1, FILTERS)
        strongest = np.maximum(responses.max(1) + self.bias, 0)
        used = np.count_nonzero(chunks, axis=1, keepdims=True) / np.float32(CHUNK)
        return np.hstack((strongest, used.astype(np.float32))), responses

    def features(self, chunks: np.ndarray) -> np.ndarray:
        """The hidden layer's values for each chunk."""
        return np.maximum(self.pooled(chunks)[0] @ self.hidden + self.hidden_bias, 0)


def chunk_table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a batch, and for every chunk its text's number, start and end; an empty text has one empty chunk."""
    data = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    _, offsets, content = data.buffers()
    bounds = np.frombuffer(offsets, np.int64)[data.offset : data.offset + len(data) + 1]
    octets = np.frombuffer(content, np.uint8) if content and content.size else np.zeros(0, np.uint8)
    sizes = np.diff(bounds)
    counts = 1 + np.maximum(sizes - CHUNK + STEP - 1, 0) // STEP
    of = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    starts = bounds[of] + (np.arange(len(of)) - first[of]) * STEP
    return octets, of, starts, bounds[of + 1]


def cut(octets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of some chunks, with zeros after a text's end."""
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < ends[:, None]
    return np.where(inside, octets.take(np.where(inside, at, 0), mode="clip"), 0) if octets.size else np.zeros(at.shape, np.uint8)


def score(net: QualityNet, texts: pa.Array) -> np.ndarray:
    """Probability of good quality for every text, from all of its chunks."""
    octets, of, starts, ends = chunk_table(texts)
    sums = np.zeros((len(texts), HIDDEN))
    for i in range(0, len(of), _BLOCK):
        part = slice(i, i + _BLOCK)
        np.add.at(sums, of[part], net.features(cut(octets, starts[part], ends[part])))
    means = sums / np.bincount(of, minlength=len(texts))[:, None]
    return 1 / (1 + np.exp(-(means @ net.out + net.out_bias[0])))


def _piece(bag: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A random short piece of a document's chunks, as a chunk of its own."""
    chunk = bag[random.integers(len(bag))]
    used = np.count_nonzero(chunk)
    size = min(used, int(2 ** random.uniform(4, 8)))
    start = random.integers(used - size + 1)
    return np.pad(chunk[start : start + size], (0, CHUNK - size))[None]


def train(bags: list[np.ndarray], good: np.ndarray) -> QualityNet:
    """Fit the network to documents given as some of their chunks; ``good`` holds 1 or 0 for each.

    Adam on the cross-entropy of whole documents, both classes weighing the same.
    """
    random = np.random.default_rng(SEED)
    net = QualityNet.fresh(random)
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    names = list(vars(net))
    moments = {n: (np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))) for n in names}
    rounds = max(EPOCHS, -(-600 * BAGS // len(bags)))
    steps = 0
    for epoch in range(rounds):
        order = random.permutation(len(bags))
        for i in range(0, len(order), BAGS):
            picked = order[i : i + BAGS]
            seen = [_piece(bags[n], random) if random.random() < SHORT_SHARE else bags[n] for n in picked]
            chunks, counts = np.concatenate(seen), np.array([len(b) for b in seen])
            grads = _gradients(net, chunks, counts, good[picked], weight[picked])
            steps += 1
            rate = RATE * (1 - epoch / rounds)
            for n in names:
                first, second = moments[n]
                first += 0.1 * (grads[n] - first)
                second += 0.001 * (grads[n] ** 2 - second)
                getattr(net, n)[...] -= rate * (first / (1 - 0.9**steps)) / (np.sqrt(second / (1 - 0.999**steps)) + 1e-8)
    return net


def _gradients(net: QualityNet, chunks: np.ndarray, counts: np.ndarray, good: np.ndarray, weight: np.ndarray) -> dict:
    of = np.repeat(np.arange(len(counts)), counts)
    pooled, responses = net.pooled(chunks)
    hidden = np.maximum(pooled @ net.hidden + net.hidden_bias, 0)
    means = np.add.reduceat(hidden, np.cumsum(counts) - counts) / counts[:, None]
    error = (1 / (1 + np.exp(-(means @ net.out + net.out_bias[0]))) - good) * weight / len(counts)
    to_hidden = (error / counts)[of, None] * net.out * (hidden > 0)
    to_filters = (to_hidden @ net.hidden.T)[:, :FILTERS] * (pooled[:, :FILTERS] > 0)
    at = responses.argmax(1)
    windows = net.windows(chunks)[np.arange(len(chunks))[:, None], at]  # chunks, filters, WIDTH * DEPTH
    to_bytes = (to_filters[:, :, None] * net.filters.T).reshape(-1, DEPTH)
    octets = chunks[np.arange(len(chunks))[:, None, None], at[:, :, None] + np.arange(WIDTH)].ravel()
    embed = np.stack([np.bincount(octets, to_bytes[:, d], 256) for d in range(DEPTH)], axis=1)
    embed[0] = 0
    return {
        "embed": embed,
        "filters": np.einsum("cf,cfw->wf", to_filters, windows),
        "bias": to_filters.sum(0),
        "hidden": pooled.T @ to_hidden,
        "hidden_bias": to_hidden.sum(0),
        "out": means.T @ error,
        "out_bias": error.sum(keepdims=True),
    }


def some_chunks(texts: pa.Array) -> pa.Array:
    """Up to ``SAMPLE_CHUNKS`` chunks of each text, spread over all of it."""
    octets, of, starts, ends = chunk_table(texts)
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    picked = [np.unique(np.linspace(a, b - 1, SAMPLE_CHUNKS).astype(int)) for a, b in zip(bounds, bounds[1:])]
    return pa.array([cut(octets, starts[p], ends[p]).astype(np.uint8).tobytes() for p in picked], pa.binary())


def fit(docs: DataFrame, labels: DataFrame) -> QualityNet | None:
    """A network fitted to the texts of ``docs`` that ``labels`` (doc_id, quality) marks with 1 or 0.

    At most ``SAMPLE`` documents of each class are read, chosen by a hash of
    their doc_id, and ``SAMPLE_CHUNKS`` chunks of each reach the driver.  None if
    a class is missing: there is nothing to tell apart then.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for q in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # 2 * SAMPLE rows at most
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "quality", F.arrow_udf(some_chunks, "binary")("text").alias("chunks"))
    found = sorted(rows.collect())
    good = np.array([r.quality for r in found])
    if len(set(good.tolist())) < 2:
        return None
    return train([np.frombuffer(r.chunks, np.uint8).reshape(-1, CHUNK) for r in found], good)


def quality_score(net: QualityNet | None, text: Column | str) -> Column:
    """Score of a text between 0 and 1; null and empty texts are scored like others, and all get 1 without a network."""
    if net is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score(net, texts), pa.float64())

    return scores(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept for checking: a quarter of all, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def without_poor_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that the network scores below ``LEAST_SCORE``."""
    net = fit(docs, labels.where(~held_out("doc_id")))
    return docs.where(quality_score(net, "text") >= LEAST_SCORE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every stored document."""
    docs = load(spark, root, "documents")
    net = fit(docs, load(spark, root, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(net, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
