"""Removal of long passages that occur more than once in the corpus.

Equal strings of ``LENGTH`` bytes have their smallest hash of 32 bytes, their
anchor, at the same place.  So the corpus is cut into contexts, each the bytes
of all strings with the same anchor, and only contexts whose anchors have equal
bytes can share strings.  Contexts that are all equal are copies as a whole; the
others are sorted by their suffixes, to the depth of the wanted length, and equal
ones by their place in the corpus.  In that order the previous smaller place of a
string, its longest earlier factor, is the one just before it, if that agrees to
the whole depth; a later match is the one just after.  All copies can go, or all
but the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.llm.text_bytes import SpanHasher, Texts, pieces
from stallworks.operators.batches import materialize
from stallworks.operators.ranking import join_small_groups

LENGTH = 200
GRAM = 32
CROWDED = 20_000  # contexts of one anchor beyond which its strings are counted one by one
SORTED_BYTES = 1 << 21


def contexts(texts: Texts) -> tuple[np.ndarray, ...]:
    """Text number, start, length, anchor hash and hash of every context."""
    n = len(texts.data)
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    hasher = SpanHasher(texts.data)
    grams = hasher.windows(GRAM)
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    start = np.arange(len(least))
    text = texts.owners()[: len(start)]
    whole = start + LENGTH <= texts.offsets[text + 1]
    start, text, anchor = start[whole], text[whole], (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1) != 0)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    start, end, text, anchor = start[first], start[last] + LENGTH, text[first], anchor[first]
    return text, start - texts.offsets[text], end - start, grams[anchor], hasher(start, end)


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix of ``data``, cut to ``depth`` bytes (at least 8), how many are
    smaller; equal ones share a rank.  Zeros follow the end.

    The compared length doubles in each step, which sorts only the suffixes that
    still equal another one."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = sum(padded[k : k + n].astype(np.uint64) << np.uint64(56 - 8 * k) for k in range(8))
    ranks, tied, base, reached = np.zeros(n + depth, np.int64), np.arange(n), 0, 8
    while True:
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        head = np.flatnonzero(first)
        sizes = np.diff(np.append(head, len(keys)))
        if reached > 8:  # count from the first suffix that shared the old rank
            old = ranks[tied] - 1
            group = np.flatnonzero(np.diff(old, prepend=-1))
            base = old[head] - np.repeat(group, np.diff(np.append(group, len(old))))[head]
        ranks[tied] = np.repeat(head + base, sizes) + 1  # 0 is left to what follows the end
        tied = tied[np.repeat(sizes > 1, sizes)]
        if reached == depth or not len(tied):
            return ranks[:n] - 1
        step = min(reached, depth - reached)
        keys, reached = ranks[tied] * (n + 1) + ranks[tied + step], reached + step


def matches(texts: Texts, several: np.ndarray, keep_first: bool = False) -> np.ndarray:
    """Whether the string at each byte of a batch of contexts has a match: an
    equal one earlier or later in the batch, or all of its context elsewhere.
    With ``keep_first``, only earlier ones in the batch count."""
    text = texts.owners()
    start = np.flatnonzero(np.arange(len(texts.data)) + LENGTH <= texts.offsets[text + 1])
    ranks = suffix_ranks(texts.data, LENGTH)[start]
    order = np.argsort(ranks, kind="stable")  # by suffix, equal ones by position
    same = ranks[order][1:] == ranks[order][:-1]
    found = np.zeros(len(texts.data), bool)
    found[start[order[1:][same]]] = True
    if not keep_first:
        found[start[order[:-1][same]]] = True
        found[start[several[text[start]]]] = True
    return found


def _runs(found: np.ndarray, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of the stretches that matched strings cover."""
    at = np.flatnonzero(found)
    text = np.searchsorted(texts.offsets, at, "right") - 1
    first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    base = texts.offsets[text[first]]
    return text[first], at[first] - base, at[last] - base + LENGTH


def repeated_spans(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """``row``, ``begin`` and ``end`` of stretches of ``docs(row, text)`` covered by
    strings that occur twice; they may overlap.  With ``keep_first``, the first place
    of a string, by row and position, doesn't count."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            text, start, length, anchor, context = contexts(Texts(batch.column("text")))
            columns = [batch.column("row").take(pa.array(text)), *map(pa.array, (start, length, anchor.view(np.int64), context.view(np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "length", "anchor", "context"])

    places = docs.mapInArrow(cut, "row long, start long, length long, anchor long, context long")
    differ = (F.min("context") != F.max("context")).alias("differ")
    first = [F.min(F.struct("row", "start")).alias("first")] if keep_first else []
    repeated = materialize(spark, places.groupBy("anchor").agg(F.count("*").alias("n"), differ, *first).where("n > 1").drop("n"))
    places = materialize(spark, places.join(repeated, "anchor"))
    copied = places.where("not differ")
    if keep_first:
        copied = copied.where(F.struct("row", "start") != F.col("first"))
    copied = copied.select("row", F.col("start").alias("begin"), (F.col("start") + F.col("length")).alias("end"))
    places = places.where("differ")
    distinct = places.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "length")).alias("one"))
    wanted = materialize(spark, distinct.select("anchor", "context", "n", "one.*"))
    firsts = wanted
    crowded = wanted.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    wanted = join_small_groups(wanted, crowded, ["anchor"]).fillna(False, ["crowded"])
    asked = wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "context", "n", "crowded", "start", "length")).alias("asked"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts, asked = Texts(batch.column("text")), batch.column("asked")
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(asked).to_numpy(zero_copy_only=False))
            anchor, context, n, crowded, start, length = (f.to_numpy(zero_copy_only=False) for f in asked.flatten().flatten())
            begin = texts.offsets[owner] + start
            cuts = [texts.data[a : a + b].tobytes() for a, b in zip(begin, length)]
            columns = [batch.column("row").take(pa.array(owner)), *map(pa.array, (start, anchor, context, n > 1, crowded)), pa.array(cuts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "anchor", "context", "several", "crowded", "bytes"])

    texts = docs.join(asked, "row").select("row", "text", "asked").mapInArrow(read, "row long, start long, anchor long, context long, several boolean, crowded boolean, bytes binary")
    texts = materialize(spark, texts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_batches([held, batch]) if held else batch
            anchor = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if held.slice(0, whole).nbytes > SORTED_BYTES:
                yield found(held.slice(0, whole))
                held = held.slice(whole)
        if held and held.num_rows:
            yield found(held)

    def found(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(rows.column("bytes"))
        text, begin, end = _runs(matches(texts, rows.column("several").to_numpy(zero_copy_only=False), keep_first), texts)
        at = pa.array(text)
        return pa.RecordBatch.from_arrays([rows.column("anchor").take(at), rows.column("context").take(at), pa.array(begin), pa.array(end)], ["anchor", "context", "begin", "end"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                rows = batch.slice(k, 1000)
                texts = Texts(rows.column("bytes"))
                sizes = np.diff(texts.offsets) - LENGTH + 1
                text = np.repeat(np.arange(len(texts)), sizes)
                begin = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                start = texts.offsets[text] + begin
                at, hashes = pa.array(text), SpanHasher(texts.data)(start, start + LENGTH)
                columns = [*(rows.column(c).take(at) for c in ("row", "start", "anchor", "context", "several")), pa.array(begin), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "start", "anchor", "context", "several", "begin", "string"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = "anchor long, context long, begin long, end long"
    usual = texts.where("not crowded").drop("crowded").repartition(n, "anchor")
    usual = usual.sortWithinPartitions("anchor", *(["row", "start"] if keep_first else [])).mapInArrow(compare, spans)
    strings = texts.where("crowded").mapInArrow(single, "row long, start long, anchor long, context long, several boolean, begin long, string long")
    place = F.struct("row", "start")
    twice = strings.groupBy("string").agg(F.sum(F.when(F.col("several"), 2).otherwise(1)).alias("n"), *([F.min(place).alias("first")] if keep_first else []))
    other = strings.join(twice.where("n > 1").drop("n"), "string")
    if keep_first:
        other = other.where(place != F.col("first"))
    other = other.select("anchor", "context", "begin", (F.col("begin") + LENGTH).alias("end"))
    found_spans = materialize(spark, usual.unionByName(other))
    if keep_first:  # matches inside the first place of each context; its other places are copies as a whole
        later = places.join(firsts.select("anchor", "context", "row", "start"), ["anchor", "context", "row", "start"], "left_anti")
        copied = copied.unionByName(later.select("row", F.col("start").alias("begin"), (F.col("start") + F.col("length")).alias("end")))
        places = firsts
    inside = places.join(found_spans, ["anchor", "context"])
    return copied.unionByName(inside.select("row", *[(F.col("start") + F.col(c)).alias(c) for c in ("begin", "end")]))


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows numbered by document id, those without one last; equal rows share a number."""
    ids = rows.select("doc_id", "row").distinct().orderBy(F.col("doc_id").asc_nulls_last(), "row")
    numbers = materialize(rows.sparkSession, ids.select("row", F.monotonically_increasing_id().alias("number")))
    return rows.join(numbers, "row").withColumn("row", F.col("number")).drop("number")


def drop_repeats(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that
    are left) of every document, without any byte that lies in a string of 200
    bytes found elsewhere too, in the same document or another.

    All copies go, judged on the texts as they came.  A null text counts as
    empty.  Repeated rows are copies of each other.

    With ``keep_first``, a string stays where it comes first, by document id and
    position, so each passage is left once.  Repeated rows then count as one document."""
    spark = docs.sparkSession
    row = F.xxhash64("doc_id", "text").alias("row")
    rows = docs.select("doc_id", row, F.coalesce("text", F.lit("")).alias("text"))
    if keep_first:
        rows = _in_order(rows)
    judged = rows.select("row", "text")
    spans = repeated_spans(judged.dropDuplicates(["row"]) if keep_first else judged, keep_first).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def left(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t.encode(), s) for t, s in zip(texts, spans)], columns=["n_removed", "n_spans", "kept"])

    out = rows.join(materialize(spark, spans), "row", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), left("text", "spans").alias("left"))
    return out.select("doc_id", "n_bytes", "left.*")


def _without(text: bytes, spans: list | None) -> tuple[int, int, bytes]:
    kept, n, end = [], 0, -1
    for span in sorted((s["begin"], s["end"]) for s in (spans if spans is not None else [])):
        if span[0] > end:
            kept.append(text[max(end, 0) : span[0]])
            n += 1
        end = max(end, span[1])
    kept.append(text[max(end, 0) :])
    left = b"".join(kept)
    return len(text) - len(left), n, left


def repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without passages of 200 bytes found twice."""
    out = drop_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
