"""Shards of nearly equal size that keep alike documents together.

A k-d tree over the documents' metadata is cut again and again, along the dimension
in which a node is widest, at the weighted median: where the bytes on both sides are
in proportion to the shards that they become.  So a shard holds documents of similar
length, source and language, and a reader who wants some of them opens few shards.

The medians come from histograms.  Each dimension has a bounded number of codes, and
documents that share the code at a cut are told apart by a hash of their id, so a
source that holds a third of all documents is cut like any other.  What a level of
the tree gathers is bounded by its nodes, never by the documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallworks.operators.batches import materialize
from stallworks.operators.ranking import rank_within

SHARDS = 40
ROW_BYTES = 16  # what a document takes besides its text
CODES = 4096  # of each dimension
TIES = 1 << 14  # steps in which documents of one code are told apart
SEED = 11


def document_size() -> Column:
    """The UTF-8 bytes of ``text``, none for null, and ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def shard_count(docs: DataFrame, target_bytes: int) -> int:
    """How many shards of up to ``target_bytes`` all documents take, on average."""
    return math.ceil((docs.agg(F.sum(document_size())).first()[0] or 1) / target_bytes)


def _places() -> dict[str, Column]:
    """Where a document lies: a code in each dimension, and its place among
    documents of the same codes."""
    name = lambda c: F.pmod(F.xxhash64(F.lit(SEED), c), F.lit(CODES)).cast("int")
    length = F.least(F.floor(F.log2(document_size()) * 64), F.lit(CODES - 1)).cast("int")  # steps of one percent
    return {"codes": F.array(length, name("source"), name("lang")), "tie": F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(TIES)).cast("int")}


def _cuts(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """One row for each node of ``rows(first, leaves, size, codes, tie)`` that becomes
    several shards: the dimension ``dim`` of its cut, and the ``code`` and ``upto``
    there.  Smaller codes go left, and so do ties under ``upto`` of that code."""
    rows = rows.where("leaves > 1")
    node = ["first", "leaves"]
    bins = rows.select(*node, "size", F.posexplode("codes").alias("dim", "code")).groupBy(*node, "dim", "code").agg(F.sum("size").alias("bytes"))
    bins = bins.join(F.broadcast(shares), ["dim", "code"])  # up to CODES rows a dimension
    width = F.struct((F.max("before") - F.min("before")).alias("width"), (-F.col("dim")).alias("minus"))
    widest = bins.groupBy(*node, "dim").agg(width.alias("width")).groupBy(*node).agg((-F.max("width").getField("minus")).alias("dim"))
    running = Window.partitionBy(*node).orderBy("code")
    goal = F.sum("bytes").over(Window.partitionBy(*node)) * F.floor(F.col("leaves") / 2) / F.col("leaves")
    ranked = bins.join(widest, [*node, "dim"]).withColumn("rest", goal - F.sum("bytes").over(running) + F.col("bytes"))
    cut = ranked.where("rest > 0").groupBy(*node, "dim").agg(F.max("code").alias("code"), F.min("rest").alias("rest"))

    ties = _at_cut(rows, cut).where(_code() == F.col("code")).groupBy(*node, "tie").agg(F.sum("size").alias("bytes"), F.first("rest").alias("rest"))
    middle = F.sum("bytes").over(Window.partitionBy(*node).orderBy("tie")) - F.col("bytes") / 2
    upto = ties.where("rest > 0").withColumn("left", middle <= F.col("rest")).groupBy(*node).agg(F.coalesce(F.max(F.when(F.col("left"), F.col("tie") + 1)), F.lit(0)).alias("upto"))
    return cut.join(upto, node).select(*node, "dim", "code", "upto")


def _code() -> Column:
    return F.get("codes", F.col("dim"))


def _at_cut(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rows with the cut of their node; there are fewer cuts than shards."""
    return rows.join(F.broadcast(cuts), ["first", "leaves"], "left")


def _descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Move each row to its half of the node; those in finished shards stay."""
    left = (_code() < F.col("code")) | ((_code() == F.col("code")) & (F.col("tie") < F.col("upto")))
    half = F.floor(F.col("leaves") / 2).cast("int")
    first = F.when(F.col("dim").isNull() | left, F.col("first")).otherwise(F.col("first") + half)
    leaves = F.when(F.col("dim").isNull(), F.col("leaves")).when(left, half).otherwise(F.col("leaves") - half)
    return _at_cut(rows, cuts).withColumns({"first": first, "leaves": leaves}).drop("dim", "code", "upto")


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of ``docs`` with ``size`` (bytes) and ``shard``, from 0.

    A shard differs from the average by one document's size at most for each cut
    above it, halved with every further one.  Null texts, sources and languages
    are values like any other.  Rows with the same id, source, language and
    length stay together.  With fewer documents than shards, some stay empty.
    Columns of the new names are replaced."""
    spark = docs.sparkSession
    docs = docs.drop("size", "shard")
    start = {"first": F.lit(0), "leaves": F.lit(shards)}
    rows = materialize(spark, docs.select(document_size().alias("size"), *(c.alias(n) for n, c in _places().items())))
    bins = rows.select("size", F.posexplode("codes").alias("dim", "code")).groupBy("dim", "code").agg(F.sum("size").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("dim").orderBy("code")) - F.col("bytes")
    shares = materialize(spark, bins.select("dim", "code", before.alias("before")))
    rows, levels = rows.withColumns(start), []
    for _ in range((shards - 1).bit_length()):
        levels.append(materialize(spark, _cuts(rows, shares)))
        rows = _descend(rows, levels[-1])
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    placed = docs.select(kept, document_size().alias("size"), *(c.alias(n) for n, c in _places().items())).withColumns(start)
    for cuts in levels:
        placed = _descend(placed, cuts)
    return placed.select("doc.*", "size", F.col("first").alias("shard"))


def slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``: the place of each row in its shard, in random order from 0."""
    order = [F.xxhash64(F.lit(SEED), "doc_id"), F.col("doc_id")]
    return rank_within(sharded, ["shard"], order, "slot").withColumn("slot", F.col("slot").cast("long") - 1)


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, and its place there."""
    docs = shard(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source", "lang"))
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    placed = slots(docs.select("doc_id", "size", crc, F.lit("bytes").alias("law"), "shard"))
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))
