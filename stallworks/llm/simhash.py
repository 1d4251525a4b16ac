"""Near-duplicate documents by SimHash fingerprints and covering anchors.

The 64 bits of a fingerprint are cut into two halves.  Two fingerprints that
differ in up to d bits differ in up to d // 2 bits in one half, and then some
value lies midway between them there.  The anchors are the words of a perfect
Hamming code over the halves: each value is at most one bit from its anchor.
Every fingerprint is sent to the anchors of all values within half that
distance, that is to the anchors within the covering radius plus half the
distance, so the two meet at the anchor of the midway value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.llm.links import components
from stallworks.operators.batches import materialize

SEED = 42
TILE = 4096  # fingerprints compared at a time around one anchor
SMALL_GROUP = 8


def simhash(text: bytes, width: int = 4) -> int:
    """The fingerprint of a text: each of the 64 bits is set if it is set in
    more than half of the hashes of its ``width``-word shingles, repeats
    included.  Fewer words make one shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in zip(starts, ends[width - 1 :].tolist())]
    if not hashes:
        hashes = [xxhash.xxh64_intdigest(line, SEED)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(bits.sum(0, dtype=np.int64) * 2 > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and ``simhash`` (its 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.array([simhash(t.as_py() or b"", width) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, simhash long")


def _anchor(half: np.ndarray) -> np.ndarray:
    """The nearest code word: bits 1 to 31 form a perfect Hamming code, in which
    the xor of the set bits' numbers names the wrong bit; bit 0 is kept."""
    wrong = np.zeros_like(half)
    for k in range(5):
        members = np.uint64(sum(1 << i for i in range(1, 32) if i >> k & 1))
        wrong |= (np.bitwise_count(half & members).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
    return np.where(wrong > 0, half ^ (np.uint64(1) << wrong), half)


def anchors(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of all anchors of each fingerprint."""
    reach = (distance // 2 + 1) // 2
    flips = [sum(1 << i for i in c) for n in range(reach + 1) for c in combinations(range(32), n)]
    rows, keys = [], []
    for side, half in enumerate((values >> np.uint64(32), values & np.uint64(0xFFFFFFFF))):
        near = np.sort(_anchor(half[:, None] ^ np.array(flips, np.uint64)), axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        rows.append(np.nonzero(new)[0])
        keys.append(near[new] | np.uint64(side << 32))
    return np.concatenate(rows), np.concatenate(keys)


def _links_in(values: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what is connected in one group, one fewer than it has
    members at most."""
    left, a, b = np.arange(len(values)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(values[left] ^ values[one]) <= distance
            if near.any():
                b.append(left[near])
                a.append(np.full(len(b[-1]), one))
                queue.extend(left[near])
                left = left[~near]
    return a, b


def _compare(keys: np.ndarray, values: np.ndarray, ids: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links among rows sorted by key: small groups by comparing each row with
    the next few, larger ones group by group."""
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edge)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for lag in range(1, SMALL_GROUP):
        at = np.flatnonzero(small[:-lag] & (keys[:-lag] == keys[lag:]))
        at = at[np.bitwise_count(values[at] ^ values[at + lag]) <= distance]
        a.append(at)
        b.append(at + lag)
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        for out, found in zip((a, b), _links_in(values[edge[k] : edge[k + 1]], distance)):
            out.extend(edge[k] + x for x in found)
    pairs = np.unique(np.stack([ids[np.concatenate(a)], ids[np.concatenate(b)]]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64())], ["a", "b"])


def links(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` of ids in ``distinct(doc_id, simhash)`` that connect all
    fingerprints within ``distance`` bits of each other.  The members of a
    crowded anchor are dealt into tiles, each pair of tiles compared by itself."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                values = part.column("simhash").to_numpy(zero_copy_only=False).view(np.uint64)
                rows, keys = anchors(values, distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), part.column("doc_id").take(pa.array(rows)), pa.array(values[rows].view(np.int64))],
                    ["anchor", "doc_id", "simhash"],
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            held = [np.concatenate([h, batch.column(k).to_numpy(zero_copy_only=False)]) for k, h in enumerate(held)]
            same = (held[0] == held[0][-1]) & (held[1] == held[1][-1]) if len(held[0]) else np.zeros(0, bool)
            whole = len(same) - int(same.sum())
            if whole:
                yield found(*[h[:whole] for h in held])
            held = [h[whole:] for h in held]
        if len(held[0]):
            yield found(*held)

    def found(anchor, tile, ids, values):
        key = np.cumsum(np.concatenate([[0], (anchor[1:] != anchor[:-1]) | (tile[1:] != tile[:-1])]))
        return _compare(key, values.view(np.uint64), ids, distance)

    spark = distinct.sparkSession
    members = materialize(spark, distinct.mapInArrow(spread, "anchor long, doc_id long, simhash long"))
    sizes = members.groupBy("anchor").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("simhash"), F.col("tiles")).cast("int")
    dealt = (
        members.join(sizes, "anchor")
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("anchor", (F.least("own", "other") * F.col("tiles").cast("long") + F.greatest("own", "other")).alias("tile"), "doc_id", "simhash")
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(n, "anchor", "tile").sortWithinPartitions("anchor", "tile").mapInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every
    document: the smallest id reachable over fingerprints that differ in up to
    ``distance`` bits, its own included.

    A null text counts as empty, and texts without words (fingerprint 0) link
    like any other.  Repeated rows are kept.  Documents without an id link
    nothing; they get the group of their fingerprint, null if it has no id."""
    spark = docs.sparkSession
    prints = materialize(spark, fingerprints(docs, width))
    distinct = materialize(spark, prints.groupBy("simhash").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null"))
    groups = components(links(distinct, distance))
    named = distinct.join(groups, distinct.doc_id == groups.node, "left").select(
        "simhash", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(materialize(spark, named), "simhash", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups of all documents (4-word shingles, 4 bits)."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
