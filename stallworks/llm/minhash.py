"""MinHash fingerprints of documents.

A text is the set of its five-word shingles.  Each of many random permutations
of all hashes picks the smallest shingle of a text, and two texts share a pick
as often as their shingles overlap, so fingerprints estimate the Jaccard
similarity of texts of any length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.llm.links import components
from stallworks.llm.text_bytes import BYTE_VALUES, LOWER, SpanHasher, Texts, pieces, shingles
from stallworks.operators.batches import materialize

WIDTH = 5
PERMUTATIONS = 128
BANDS = 25
TILE = 1024  # documents compared at a time within one group of candidates

NO_ID = -(1 << 63)  # stands for a null id while rows are ordered
EDIT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
EDIT_COLUMNS = [field.split()[0] for field in EDIT_SCHEMA.split(", ")]

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, (PERMUTATIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint32)


def shingle_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a batch of texts, and where those of each text
    begin.  Case and the kind of white space don't matter."""
    starts, ends, owner = texts.words()
    words = SpanHasher(texts.data, BYTE_VALUES[LOWER])(starts, ends)
    hashes, owner = shingles(words, owner, WIDTH, len(texts))
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(texts: Texts) -> np.ndarray:
    """The smallest permuted shingle hash of every text for each permutation;
    texts without words share one signature."""
    hashes, first = shingle_hashes(texts)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(texts), PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    for i in range(len(texts)):
        for start in range(first[i], first[i + 1], 4096):
            part = hashes[start : min(start + 4096, first[i + 1])]
            np.minimum(out[i], (part * _FACTORS + _OFFSETS).min(axis=1), out=out[i])
    return out


def fingerprint(signature: np.ndarray) -> str:
    """A signature as text: the low 16 bits of every pick."""
    return base64.b64encode(signature.astype("<u2").tobytes()).decode()


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``component_id`` of every document: the smallest id
    reachable over pairs of texts whose shingles overlap by ``similarity``.

    Signature bands that agree join documents to groups of candidates.  Within
    a group the shingles themselves are compared, in tiles of bounded size.
    Null texts count as empty, and texts without words form one group.  Rows
    without an id link nothing and get the group of an equal text, else null."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = Texts(batch.column("text"))
            hashes, first = shingle_hashes(texts)
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first, first[1:])]
            rows = PERMUTATIONS // BANDS
            bands = signatures(texts)[:, : BANDS * rows].reshape(len(texts), BANDS, rows).tolist()
            keys = [[hash((k, *band)) for k, band in enumerate(own)] for own in bands]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "shingles", "bands"],
            )

    spark = docs.sparkSession
    signed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, shingles array<long>, bands array<long>")
    signed = materialize(spark, signed.withColumn("same", F.xxhash64("shingles")))
    distinct = signed.where("doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    distinct = materialize(spark, distinct)
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    groups = components(banded.join(leaders, "band").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    sizes = groups.groupBy("component").count()
    members = (
        groups.join(sizes, "component")
        .withColumn("tiles", F.ceil(F.col("count") / TILE).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def verify(table: pa.Table) -> pa.Table:
        links = similar(table.column("doc_id").to_numpy(), table.column("shingles").to_pylist(), similarity)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    sets = members.join(signed.select("doc_id", "shingles").dropDuplicates(["doc_id"]), "doc_id")
    found = components(sets.groupBy("component", "i", "j").applyInArrow(verify, "a long, b long"))
    named = distinct.join(found, distinct.doc_id == found.node, "left").select("same", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.select("doc_id", "same").join(materialize(spark, named), "same", "left").select("doc_id", "component_id")


def similar(ids: np.ndarray, sets: list[list[int]], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets connected by a Jaccard similarity of at least
    ``similarity``, fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, flat = np.unique(np.concatenate([np.array(s, np.int64) for s in sets]), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    left, links = np.arange(len(sets)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            mine = np.zeros(len(flat) + 1, bool)
            mine[flat[first[one] : first[one] + sizes[one]]] = True
            shared = np.bincount(owner[mine[flat]], minlength=len(sets))[left]
            near = left[shared >= similarity * (sizes[left] + sizes[one] - shared)]
            links += [(int(ids[one]), int(ids[k])) for k in near]
            queue.extend(near)
            left = np.setdiff1d(left, near, assume_unique=True)
    return links


def edit_stability(docs: DataFrame) -> DataFrame:
    """How fingerprints follow edits: every document against itself with the last
    third of its characters replaced by the start of the next document, and
    against that next document, by descending id with the first after the last.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (shares of equal
    picks).  Null texts count as empty, null ids come last, and rows with equal
    ids follow each other by text.

    Texts are shuffled once, into ranges of ids.  The first rows of each range
    are also sent to the range before it, as the next of its last document."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    shares = [k / n for k in range(n)]
    cuts = np.unique(np.array(docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), "right"))

    heads = docs.groupBy(range_of("doc_id").alias("range")).agg(F.max("doc_id").alias("doc_id")).orderBy("range").collect()
    also = {h.doc_id: heads[(k + 1) % len(heads)].range for k, h in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy(), "right").tolist()
        return pd.Series([[r, also[i]] if i in also else [r] for i, r in zip(ids, own)])

    placed = docs.select("doc_id", "text", F.posexplode(ranges_of("doc_id")).alias("copy", "range"))
    ordered = placed.repartitionById(len(cuts) + 1, F.col("range")).sortWithinPartitions("copy", F.desc("doc_id"), "text")
    return ordered.drop("range").mapInArrow(_against_next, EDIT_SCHEMA).withColumn("doc_id", F.expr(f"nullif(doc_id, {NO_ID})"))


def _against_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every row that is no copy with the row after it."""
    held = None
    for batch in pieces(batches, "text"):
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        held = rows.slice(rows.num_rows - 1)
        own = int(np.sum(rows.column("copy").to_numpy()[:-1] == 0))
        if not own:
            continue
        texts = [t or "" for t in rows.column("text").slice(0, own + 1).to_pylist()]
        edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, texts[1:])]
        signed, resigned = signatures(Texts(pa.array(texts))), signatures(Texts(pa.array(edited)))
        columns = [
            rows.column("doc_id").slice(0, own),
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([fingerprint(x) for x in signed[:-1]]),
            pa.array([fingerprint(x) for x in resigned]),
            pa.array((signed[:-1] == resigned).mean(axis=1)),
            pa.array((signed[:-1] == signed[1:]).mean(axis=1)),
        ]
        yield pa.RecordBatch.from_arrays(columns, EDIT_COLUMNS)


def edit_stability_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_stability(spark.read.parquet(f"{root}/documents.parquet"))
