"""Removal of lines that several documents share.

The lines that occur in more than one document are indexed in shards.  In each
shard a minimal perfect hash gives every line a place in plain arrays: a
fingerprint, the number of documents and the first document, which keeps the
line.  Documents look their lines up in those arrays, streamed past the shard,
so no table of lines is joined and no line gathers its documents in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.llm.text_bytes import BYTE_VALUES, LOWER, SPACE, SpanHasher, Texts, mix, pieces
from stallworks.operators.batches import materialize

SHARD_LINES = 2_000_000
NO_ID = (1 << 63) - 1  # stands for a null id: such documents come last

_OTHER_VALUES = mix(BYTE_VALUES)


class PerfectHash:
    """Places 0 to n - 1 for n distinct 64-bit keys.  On each level the keys that
    fall on a bit of their own are settled, the others go on to the next."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        totals = [np.cumsum(np.bitwise_count(words), dtype=np.int64) for words in levels]
        before = np.cumsum([0, *(t[-1] for t in totals)])
        self.ranks = [np.concatenate([[0], t[:-1]]) + b for t, b in zip(totals, before)]

    @staticmethod
    def _bits(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
        return mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(64 * n_words)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            n_words = len(keys) // 32 + 1
            bits = cls._bits(keys, len(levels), n_words)
            alone = np.bincount(bits.astype(np.int64), minlength=64 * n_words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[bits]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; keys that were not indexed get any place or -1."""
        places, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, ranks) in enumerate(zip(self.levels, self.ranks)):
            bits = self._bits(keys[left], level, len(words))
            word, bit = (bits >> np.uint64(6)).astype(np.int64), bits & np.uint64(63)
            hit = words[word] >> bit & np.uint64(1) > 0
            below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            places[left[hit]] = (ranks[word] + below)[hit]
            left = left[~hit]
        return places


def read_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """The lines of all documents whose key (trimmed, in ASCII lower case) has at
    least ``least_chars`` characters: two hashes of the key, the line's number,
    and whether it is the first of its key in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = Texts(batch.column("text"))
            breaks = np.flatnonzero(texts.data == 10)
            starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
            ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]), kind="stable")
            owner = np.repeat(np.arange(len(texts)), np.bincount(np.searchsorted(texts.offsets, breaks, "right") - 1, minlength=len(texts)) + 1)
            nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
            solid = np.append(np.flatnonzero(~SPACE[texts.data]), len(texts.data))
            first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
            chars = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)])
            full = np.flatnonzero(last > first)
            begin, end = solid[first[full]], solid[last[full] - 1] + 1
            long = chars[end] - chars[begin] >= least_chars
            begin, end, owner, nth = begin[long], end[long], owner[full[long]], nth[full[long]]
            key, check = (SpanHasher(texts.data, values[LOWER])(begin, end) for values in (BYTE_VALUES, _OTHER_VALUES))
            fresh = np.zeros(len(key), bool)
            fresh[np.unique(key ^ mix(owner.astype(np.uint64)), return_index=True)[1]] = True
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(check.view(np.int64)), batch.column("doc_id").take(rows), batch.column("row").take(rows), pa.array(nth.astype(np.int32)), pa.array(fresh)],
                ["key", "check", "doc_id", "row", "line", "fresh"],
            )

    return docs.mapInArrow(run, "key long, check long, doc_id long, row long, line int, fresh boolean")


def build_index(shared: DataFrame, shards: int) -> DataFrame:
    """One row of arrays for each shard of ``shared(key, check, docs, keeper)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(found)
            keys, at = np.unique(table.column("key").to_numpy().view(np.uint64), return_index=True)
            places = (index := PerfectHash.build(keys))(keys)
            arrays = []
            for name in ("check", "docs", "keeper"):
                values = np.zeros(len(keys), np.int64)
                values[places] = table.column(name).to_numpy()[at]
                arrays.append(pa.array([values.tobytes()], pa.binary()))
            levels = pa.array([[words.tobytes() for words in index.levels]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([table.column("shard").slice(0, 1).combine_chunks(), levels, *arrays], ["shard", "levels", "checks", "counts", "keepers"])

    placed = shared.select(F.pmod("check", F.lit(shards)).cast("int").alias("shard"), "key", "check", "docs", "keeper")
    return placed.repartitionById(shards, F.col("shard")).mapInArrow(run, "shard int, levels array<binary>, checks binary, counts binary, keepers binary")


def look_up(lines: DataFrame, index: DataFrame, shards: int, least_docs: int) -> DataFrame:
    """The ``row`` and ``line`` of all lines to drop.

    Each shard's lines go to as many tasks as their number asks for, each with a
    copy of the arrays, so a line that fills a third of the corpus is spread."""
    shard = F.pmod("check", F.lit(shards)).cast("int")
    loads = dict(lines.groupBy(shard.alias("shard")).count().collect())
    fair = max(1, sum(loads.values()) // shards)
    copies = [max(1, round(loads.get(k, 0) / fair)) for k in range(shards)]
    first = np.cumsum([0, *copies]).tolist()
    copies_of, first_of = (F.array(*map(F.lit, x)) for x in (copies, first[:-1]))

    probes = lines.select(
        (F.get(first_of, shard) + F.pmod(F.hash("row"), F.get(copies_of, shard))).alias("task"), "key", "check", "doc_id", "row", "line"
    )
    arrays = index.withColumn("task", F.explode(F.sequence(F.get(first_of, "shard"), F.get(first_of, "shard") + F.get(copies_of, "shard") - 1)))
    stream = arrays.drop("shard").unionByName(probes, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            if batch.num_rows and batch.column("levels")[0].is_valid:
                levels = [np.frombuffer(x, "<u8") for x in batch.column("levels")[0].as_py()]
                checks, counts, keepers = (np.frombuffer(batch.column(c)[0].as_py(), np.int64) for c in ("checks", "counts", "keepers"))
                index, batch = PerfectHash(levels), batch.slice(1)
            if index and batch.num_rows:
                key, check, doc_id = (batch.column(c).to_numpy() for c in ("key", "check", "doc_id"))
                place = index(key.view(np.uint64))
                drop = (place >= 0) & (checks[place] == check) & (counts[place] >= least_docs) & (keepers[place] != doc_id)
                yield batch.select(["row", "line"]).filter(pa.array(drop))

    return stream.repartitionById(first[-1], F.col("task")).sortWithinPartitions(F.col("levels").isNull()).mapInArrow(run, "row long, line int")


def drop_shared_lines(docs: DataFrame, least_chars: int = 10, least_docs: int = 2) -> DataFrame:
    """All columns of ``docs``, its ``text`` without the lines that at least
    ``least_docs`` documents share, and the numbers ``n_lines`` (before) and
    ``n_dropped``.  The smallest ``doc_id`` with such a line keeps all of them.

    Lines are equal if they are so without surrounding ASCII spaces and in ASCII
    lower case; those under ``least_chars`` characters always stay.  A null or
    empty text is one empty line and becomes empty.  Documents without an id
    come after all others.  Rows with the same id are versions of one document:
    they keep their lines alike.  Columns of the new names are replaced."""
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    row = F.xxhash64("doc_id", "text")
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), row.alias("row"), "text")
    lines = materialize(spark, read_lines(ids, least_chars))
    shared = lines.groupBy("key", "check").agg(F.sum(F.col("fresh").cast("long")).alias("docs"), F.min("doc_id").alias("keeper"))
    shared = materialize(spark, shared.where(F.col("docs") >= least_docs))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shared.count() // SHARD_LINES + 1)
    dropped = look_up(lines, build_index(shared, shards), shards, least_docs)
    dropped = materialize(spark, dropped.groupBy("row").agg(F.collect_set("line").alias("__lines")))

    joined = docs.withColumn("__row", row).join(dropped.withColumnRenamed("row", "__row"), "__row", "left").drop("__row")
    @F.pandas_udf("string")
    def kept(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([t if g is None else _without(t, set(g)) for t, g in zip(texts, gone)])

    before = F.coalesce("text", F.lit(""))
    n_dropped = F.coalesce(F.size("__lines"), F.lit(0)).cast("long")
    out = joined.withColumns({"n_lines": F.regexp_count(before, F.lit("\n")).cast("long") + 1, "n_dropped": n_dropped})
    return out.withColumn("text", kept(before, "__lines")).drop("__lines")


def _without(text: str, gone: set[int]) -> str:
    return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that others had before."""
    out = drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
