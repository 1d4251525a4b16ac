"""Toxicity of documents and the sentences that cause it.

Labels mark whole documents, while the offence is in single sentences.  Every
sentence gets a probability from its words, and a document is toxic if at
least one sentence is: one minus the product of the sentences' complements.
Training that combination on document labels teaches the sentence scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.llm.text_bytes import BYTE_VALUES, LETTER, LOWER, SpanHasher, Texts, pieces
from stallworks.llm.training import in_fold, labelled_sample

WEIGHTS = 1 << 20
PREFIXES = (4, 5, 6, 7, 8)  # bytes; compounds and inflections share their beginning
SAMPLE_ROWS = 12_000
STEPS = 40
BIAS = -9.0
LEAST_DOCUMENTS = 3
LEAST_ODDS = 1.5

_WORD = LETTER.copy()
_WORD[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True


class Sentences:
    """The words of a batch of texts as feature numbers, with the sentence of
    each word and the text of each sentence.  An empty text has no sentence."""

    def __init__(self, texts: Texts):
        starts, ends, _ = texts.spans(~_WORD[texts.data])
        hasher = SpanHasher(texts.data, BYTE_VALUES[LOWER])
        cuts = [ends, *(np.minimum(starts + n, ends) for n in PREFIXES)]
        salts = np.arange(len(cuts), dtype=np.uint64) << np.uint64(40)
        hashes = [(hasher(starts, end) ^ salt) % np.uint64(WEIGHTS) for end, salt in zip(cuts, salts)]
        self.features = np.stack(hashes, axis=1).astype(np.int32)
        starts_at = np.concatenate([texts.offsets[:-1], np.flatnonzero(_STOP[texts.data]) + 1])
        self.starts = np.unique(starts_at[starts_at < len(texts.data)])
        self.word_sentence = np.searchsorted(self.starts, starts, "right") - 1
        self.text = np.searchsorted(texts.offsets, self.starts, "right") - 1
        self.n_texts = len(texts)


def document_counts(s: Sentences, labels: np.ndarray) -> np.ndarray:
    """How many clean and how many toxic documents hold each feature."""
    texts = s.text[s.word_sentence].repeat(s.features.shape[1])
    held = np.unique(texts * WEIGHTS + s.features.ravel())
    kind = (labels[held // WEIGHTS] > 0).astype(np.int64)
    return np.bincount(kind * WEIGHTS + held % WEIGHTS, minlength=2 * WEIGHTS).reshape(2, -1)


def train(sentences: list[Sentences], labels: np.ndarray) -> np.ndarray:
    """Weights of all features.  Only features that toxic documents hold clearly
    more often than clean ones get a weight; gradient steps over the whole sample
    start from their smoothed log odds."""
    first_text = np.cumsum([0, *(s.n_texts for s in sentences)])
    first_sentence = np.cumsum([0, *(len(s.starts) for s in sentences)])
    clean, toxic = sum(document_counts(s, labels[n : n + s.n_texts]) for s, n in zip(sentences, first_text))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    odds = np.log((toxic + share) / (clean + 1 - share) * (1 - share) / share)
    chosen = (toxic >= LEAST_DOCUMENTS) & (odds > LEAST_ODDS)
    weights = np.where(chosen, odds, 0)

    at, sentence = [], []
    for s, n in zip(sentences, first_sentence):
        word, column = np.nonzero(chosen[s.features])
        at.append(s.features[word, column])
        sentence.append(s.word_sentence[word] + n)
    at, sentence = np.concatenate(at), np.concatenate(sentence)
    text = np.concatenate([s.text + n for s, n in zip(sentences, first_text)])
    moment, square = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for step in range(1, STEPS + 1):
        z = BIAS + np.bincount(sentence, weights[at], first_sentence[-1])
        calm = np.exp(-np.bincount(text, np.logaddexp(0, z), first_text[-1])).clip(1e-12, 1 - 1e-7)
        slope = np.where(labels > 0, -calm / (1 - calm), 1.0)[text] * np.exp(-np.logaddexp(0, -z))
        grad = np.bincount(at, slope[sentence], WEIGHTS) + 0.02 * weights
        moment, square = 0.9 * moment + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        weights -= 0.15 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
    return weights.astype(np.float32)


def fit(sample: DataFrame) -> np.ndarray:
    """Train in one task on a bounded sample of ``text`` and ``label``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentences, labels = [], [np.zeros(0)]
        for batch in pieces(batches, "text"):
            sentences.append(Sentences(Texts(batch.column("text"))))
            labels.append(batch.column("label").to_numpy(zero_copy_only=False))
        if sentences:
            weights = train(sentences, np.concatenate(labels))
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    row = sample.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(run, "weights binary").first()
    return np.frombuffer(row.weights, np.float32) if row else np.zeros(WEIGHTS, np.float32)


def score(docs: DataFrame, weights: np.ndarray, offending: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with ``toxicity`` (0 to 1) and
    ``offending_sentences``, those whose own probability reaches ``offending``,
    in order of the text.  A null or empty text scores 0.  Columns of these names
    are replaced."""
    docs = docs.drop("toxicity", "offending_sentences")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in pieces(batches, "text"):
            texts = Texts(batch.column(text_at))
            s = Sentences(texts)
            z = BIAS + np.bincount(s.word_sentence, table[s.features].sum(1), len(s.starts))
            toxicity = 1 - np.exp(-np.bincount(s.text, np.logaddexp(0, z), len(texts)))
            found: list[list[str]] = [[] for _ in range(len(texts))]
            bounds = np.append(s.starts, len(texts.data))
            for k in np.flatnonzero(z >= np.log(offending / (1 - offending))):
                found[s.text[k]].append(texts.data[bounds[k] : bounds[k + 1]].tobytes().decode().strip())
            columns = [*batch.columns, pa.array(toxicity), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "toxicity", "offending_sentences"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, toxicity double, offending_sentences array<string>")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, learning from the labelled documents
    outside the held-out third; ``predicted`` is 1 from a score of 0.7."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 3, 1)
    weights = fit(labelled_sample(docs, labels, "toxic", ~held_out, SAMPLE_ROWS))
    return score(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "offending_sentences",
    )
