"""Languages of documents, also of documents that mix several.

Each language is a table of how often it uses every run of three bytes within
words.  A document is taken as a mixture: each of its words comes from one
language, and expectation-maximisation estimates the proportions.  A further
language always fits a little better, so one is only taken into the mixture if
it raises the log likelihood by more than a penalty that grows with the number
of words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.llm.text_bytes import LETTER, LOWER, PIECE_BYTES, Texts, pieces
from stallworks.llm.training import in_fold

TABLE = 1 << 14
ROUNDS = 6
PENALTY = 3.0
UNKNOWN = "und"


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte the number of the run of three that it ends, ``TABLE``
    outside words; with the starts of the words and their text numbers."""
    letter = LETTER[texts.data]
    starts, _, owner = texts.spans(~letter)
    now = np.where(letter, LOWER[texts.data], 0).astype(np.uint32)
    before = np.zeros((2, len(now)), np.uint32)
    before[0][1:], before[1][2:] = now[:-1], now[:-2]
    before[:, starts] = 0
    second = starts[starts + 1 < len(now)] + 1
    before[1][second] = 0
    code = (now | before[0] << np.uint32(8) | before[1] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(18)
    return np.where(letter, code, TABLE), starts, owner


def learn(docs: DataFrame, keep: Column) -> tuple[list[str], np.ndarray]:
    """The languages named in ``lang`` of the documents that meet ``keep``, in
    order, and for each the log shares of all byte runs over all their texts.

    Tasks send one count for each language and run that they met.  The model
    takes 64 KB a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(TABLE, np.int64))
        for batch in pieces(batches, "text"):
            texts = Texts(batch.column("text"))
            code = grams(texts)[0]
            names = batch.column("lang").dictionary_encode()
            of = np.repeat(names.indices.to_numpy(zero_copy_only=False), np.diff(texts.offsets))
            for k, name in enumerate(names.dictionary.to_pylist()):
                counts[name] += np.bincount(code[of == k], minlength=TABLE + 1)[:TABLE]
        for name, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(found[at])], ["lang", "gram", "n"])

    used = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & keep).select("lang", "text")
    table = used.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    found = table.column("lang").to_pylist()
    languages = sorted(set(found))
    counts = np.full((TABLE, len(languages)), 0.5)
    place = {name: k for k, name in enumerate(languages)}
    counts[table.column("gram").to_numpy(), [place[name] for name in found]] += table.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(0)).astype(np.float32)


def mixture(fit: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the ``allowed`` languages in every text and the log
    likelihood, from the likelihoods ``fit`` of its words, which are sorted by
    their text number ``owner``; every text has words."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        part = share[owner] * fit
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0)
        share /= share.sum(1, keepdims=True)
    return share, np.add.reduceat(np.log((share[owner] * fit).sum(1)), first)


def predict(texts: Texts, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of all languages in every text (zeros without words)."""
    code, starts, owner = grams(texts)
    out = np.zeros((len(texts), model.shape[1]))
    if not len(starts):
        return out
    table = np.vstack([model, np.zeros(model.shape[1], np.float32)])
    fit = np.add.reduceat(table[code], starts, axis=0).astype(float)
    fit = np.exp(np.maximum(fit - fit.max(1, keepdims=True), -50))
    full, at = np.unique(owner, return_inverse=True)
    share, most = mixture(fit, at, np.ones((len(full), model.shape[1])))
    order = np.argsort(-share, axis=1, kind="stable")
    first = np.flatnonzero(np.diff(at, prepend=-1))
    kept = np.eye(model.shape[1])[order[:, 0]]
    reached = np.add.reduceat(np.log(fit[np.arange(len(at)), order[at, 0]]), first)
    penalty = PENALTY * np.log(1 + np.bincount(at))
    rank = np.argsort(order, axis=1)
    open_ = most - reached > penalty
    for size in range(2, model.shape[1] + 1):
        todo = np.flatnonzero(open_)
        if not len(todo):
            break
        words = np.flatnonzero(open_[at])
        share, likelihood = mixture(fit[words], np.searchsorted(todo, at[words]), (rank[todo] < size).astype(float))
        better = likelihood - reached[todo] > penalty[todo]
        kept[todo[better]], reached[todo[better]] = share[better], likelihood[better]
        open_[todo] = better & (most[todo] - likelihood > penalty[todo])
    out[full] = kept
    return out


def identify(docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` (the language with the largest share of the
    words, the first by name of equals), ``score`` (that share) and
    ``mixture``, the shares of all languages found.

    A null text, one without letters, or a model without languages gives
    ``und``, a score of 0 and an empty mixture."""
    shared = docs.sparkSession.sparkContext.broadcast((languages, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in pieces(batches, "text", max(1 << 16, 4 * PIECE_BYTES // max(4, len(names)))):
            share = predict(Texts(batch.column("text")), table) if names else np.zeros((batch.num_rows, 1))
            share[~batch.column("readable").to_numpy(zero_copy_only=False)] = 0
            best, score = share.argmax(1), share.max(1)
            found = pa.array([names[k] if s > 0 else UNKNOWN for k, s in zip(best, score)], pa.string())
            mixed = pa.array([[(names[k], row[k]) for k in np.flatnonzero(row)] for row in share], pa.map_(pa.string(), pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, pa.array(score), mixed], ["doc_id", "lang_pred", "score", "mixture"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    schema = "doc_id long, lang_pred string, score double, mixture map<string,double>"
    return docs.select(F.col("doc_id").cast("long"), "text", readable).mapInArrow(run, schema)


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Identify the language of every document, learning from those outside the
    held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    return identify(docs, *learn(docs, ~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")
