"""Quality of documents, judged by a small convolutional network over bytes.

A text is read as symbols: kinds of bytes, each in two versions, one for words
that repeat the word before them.  Learned filters slide over overlapping
chunks that cover the whole text.  A chunk's response to a filter is the mean
over its positions, a document's the highest of its chunks, so a bad passage
shows however long the text is.  One logistic unit turns the responses into
the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.llm.text_bytes import SpanHasher, Texts, pieces
from stallworks.llm.training import in_fold, labelled_sample

SAMPLE_ROWS = 3_000
FILTERS = 8
TAPS = 3
STEP = 128  # a chunk is two steps long and overlaps the next by one
EPOCHS = 12
BATCH_ROWS = 32

_KIND = np.zeros(256, np.uint8)
for _n, _members in enumerate([range(97, 123), range(65, 91), range(48, 58), range(128, 192), range(192, 256), b" \t", b"\n\r"], 1):
    _KIND[list(_members)] = _n
for _n, _byte in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", 8):
    _KIND[_byte] = _n
KINDS = int(_KIND.max()) + 1


def symbols(texts: Texts) -> np.ndarray:
    """The symbol of every byte of a batch of texts."""
    kinds = _KIND[texts.data]
    starts, ends, owner = texts.words()
    if len(starts) > 1:
        hashes = SpanHasher(texts.data)(starts, ends)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
        change = np.zeros(len(kinds) + 1, np.int8)
        change[starts[again]] += 1
        change[ends[again]] -= 1
        kinds = kinds + KINDS * np.cumsum(change[:-1], dtype=np.uint8)
    return kinds


class Network:
    """Filters ``w`` (taps x symbols x filters) with offsets ``c``, and the
    logistic unit ``v``, ``b``."""

    def __init__(self, w: np.ndarray, c: np.ndarray, v: np.ndarray, b: np.ndarray):
        self.params = [w, c, v, b]

    @classmethod
    def fresh(cls) -> Network:
        rng = np.random.default_rng(5)
        w = rng.normal(0, 0.3, (TAPS, 2 * KINDS, FILTERS)).astype(np.float32)
        return cls(w, np.zeros(FILTERS, np.float32), rng.normal(0, 0.5, FILTERS).astype(np.float32), np.ones(1, np.float32))

    def responses(self, texts: Texts, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The highest chunk response of every text to every filter, with the
        start and end of that chunk, and which positions each filter fires at."""
        w, c, _, _ = self.params
        n = len(seen)
        fired = np.tile(c, (n, 1))
        for k in range(TAPS):
            fired[: n - k] += w[k].take(seen[k:], axis=0)
        np.maximum(fired, 0, out=fired)
        sizes = np.diff(texts.offsets)
        blocks = np.maximum(1, -(-sizes // STEP))
        blocks[sizes == 0] = 0
        first = np.cumsum(blocks) - blocks
        owner = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(owner)) - first[owner]
        start = texts.offsets[owner] + nth * STEP
        best = np.zeros((len(texts), FILTERS), fired.dtype)
        at = np.zeros((2, len(texts), FILTERS), np.int64)
        if len(owner):
            sums = np.add.reduceat(fired, start, axis=0)
            more = nth + 1 < blocks[owner]
            pair = sums.copy()
            pair[:-1][more[:-1]] += sums[1:][more[:-1]]
            end = np.minimum(start + 2 * STEP, texts.offsets[owner + 1])
            start = np.where(more | (nth == 0), start, start - STEP)  # the last step joins the one before
            lone = ~more & (nth > 0)
            pair[lone] = pair[np.flatnonzero(lone) - 1]
            pair /= (end - start)[:, None]
            full = np.flatnonzero(blocks)
            best[full] = np.maximum.reduceat(pair, first[full], axis=0)
            top = np.where(pair == best[owner], np.arange(len(owner))[:, None], len(owner))
            chunk = np.minimum.reduceat(top, first[full], axis=0)
            at[0][full], at[1][full] = start[chunk], end[chunk]
        return best, at[0], at[1], fired

    def __call__(self, texts: Texts) -> np.ndarray:
        best = self.responses(texts, symbols(texts))[0]
        return 1 / (1 + np.exp(-(best @ self.params[2] + self.params[3]).astype(float)))

    def gradients(self, texts: Texts, seen: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss.  Only the positions of the highest
        chunks that fired pass them back to the filters."""
        w, _, v, b = self.params
        best, start, end, fired = self.responses(texts, seen)
        error = (1 / (1 + np.exp(-(best @ v + b))) - labels) / len(labels)
        dw, dc = np.zeros_like(w), np.zeros(FILTERS, np.float32)
        for f in range(FILTERS):
            length = end[:, f] - start[:, f]
            text = np.repeat(np.arange(len(labels)), length)
            at = np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length) + start[text, f]
            on = fired[at, f] > 0
            at, text = at[on], text[on]
            slope = error[text] * v[f] / length[text]
            dc[f] = slope.sum()
            for k in range(TAPS):
                there = at + k < len(seen)
                dw[k, :, f] = np.bincount(seen[at[there] + k], slope[there], 2 * KINDS)
        return [dw, dc, best.T @ error + 1e-4 * v, error.sum(keepdims=True)]


def train(rows: list[tuple[Texts, np.ndarray]]) -> Network:
    """Fit a network to batches of texts and labels."""
    net = Network.fresh()
    rng = np.random.default_rng(6)
    read = [symbols(t) for t, _ in rows]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in net.params]
    step = 0
    for epoch in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            step += 1
            for p, m, g in zip(net.params, moments, net.gradients(rows[k][0], read[k], rows[k][1])):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.98 * m[1] + 0.02 * g * g
                rate = 0.03 * (1 - 0.9 * epoch / EPOCHS)
                p -= (rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.98**step)) + 1e-6)).astype(np.float32)
    return net


def fit(sample: DataFrame) -> Network:
    """Train in one task on a bounded sample of ``text`` and ``label``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                rows.append((Texts(part.column("text")), part.column("label").to_numpy(zero_copy_only=False)))
        params = [pa.array([p.tobytes()], pa.binary()) for p in (train(rows) if rows else Network.fresh()).params]
        yield pa.RecordBatch.from_arrays(params, ["w", "c", "v", "b"])

    row = sample.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(run, "w binary, c binary, v binary, b binary").first()
    net = Network.fresh()
    if row:
        net.params = [np.frombuffer(x, np.float32).reshape(p.shape) for x, p in zip(row, net.params)]
    return net


def score(docs: DataFrame, net: Network) -> DataFrame:
    """All columns of ``docs`` with ``quality``, the probability (0 to 1) that a
    text is good.  Null and empty texts all get the same, that of no response.
    A column of that name is replaced."""
    docs = docs.drop("quality")
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            quality = pa.array(net(Texts(batch.column(text_at))))
            yield pa.RecordBatch.from_arrays([*batch.columns, quality], [*batch.schema.names, "quality"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, quality double")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality, learning from the labelled documents
    outside the held-out fifth; ``predicted`` is 1 from a score of 0.3."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 5, 0)
    net = fit(labelled_sample(docs, labels, "quality", ~held_out, SAMPLE_ROWS))
    return score(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted")
    )
