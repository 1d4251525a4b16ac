"""Mixing documents of several sources to target weights.

The documents of a source are dealt at random into numbered blocks.  Its
target, in words, says how many blocks it gives to the mix: the first ones of a
last pass, after as many passes over all of them as fit.  Documents too long for
the room left there are left out, and shorter ones from behind fill it.  The blocks of all
sources then go to equally long output shards.  A tree halves the shards again
and again, and at each node the number of blocks that each source sends left is
drawn as if all were shuffled together (a multivariate hypergeometric draw).
So every shard gets a fair sample of the mix, planned from counts alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallworks.operators.batches import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCKS = 1024  # of each source, at least
SHARDS = 64  # at least
SHARD_WORDS = 20_000_000  # in a shard at most, on average
SEED = 17


def word_count(text: Column) -> Column:
    """Words between ASCII spaces; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``: the sum of all sizes dealt
    out by weight.  The weights repeat over the sources in order of their code
    points, null last.  No target exceeds ``most`` times its source; what is cut
    off goes to the others by weight.

    With the sources in order of (limit / weight), those at their limit come
    first, and the rest share what is left; one pass over running sums finds
    where that turns.  One row for each source is ranked, never a document."""
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, after, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    share = F.max("level").over(all_rows) * F.col("weight")
    return levelled.select("source", "source_size", F.least(F.coalesce(share, F.col("limit")), F.col("limit")).alias("target"))


def _unit(*parts: Column | str) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """``source`` and ``ends``, for ``quotas(source, n)``: how many of its blocks go
    to the first shard, the first two, and so on.  ``shards`` is a power of two.

    A node is one row with the number of blocks of each source.  It is halved by
    dealing its blocks one after the other: each goes left with a chance of the
    free places there over all places still free."""
    node = quotas.where("n > 0").agg(F.array_sort(F.collect_list(F.struct("source", F.col("n").cast("long").alias("n")))).alias("quotas"))
    node = node.select(F.lit(0).cast("long").alias("node"), "quotas")
    for _ in range(shards.bit_length() - 1):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q.n)

        def deal(state: Column, quota: Column) -> Column:
            def one(s: Column, k: Column) -> Column:
                left = (_unit("node", quota.source, k) * s.places < s.free).cast("long")
                return F.struct((s.free - left).alias("free"), (s.places - 1).alias("places"), (s.sent + left).alias("sent"))

            start = F.struct(state.free, state.places, F.lit(0).cast("long").alias("sent"))
            end = F.when(quota.n > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(quota.n, F.lit(1))), start, one)).otherwise(start)
            return F.struct(end.free.alias("free"), end.places.alias("places"), F.concat(state.sent, F.array(end.sent)).alias("sent"))

        start = F.struct(F.floor((total + 1) / 2).alias("free"), total.alias("places"), F.array().cast("array<bigint>").alias("sent"))
        left = F.aggregate("quotas", start, deal, lambda s: s.sent)
        halves = F.array(
            F.zip_with("quotas", "sent", lambda q, x: F.struct(q.source.alias("source"), x.alias("n"))),
            F.zip_with("quotas", "sent", lambda q, x: F.struct(q.source.alias("source"), (q.n - x).alias("n"))),
        )
        sent = node.select("node", "quotas", F.explode(F.array(left)).alias("sent"))  # computed once for both halves
        node = sent.select("node", F.posexplode(halves).alias("side", "quotas")).select((F.col("node") * 2 + F.col("side")).alias("node"), "quotas")
    parts = node.select("node", F.inline("quotas"))
    listed = parts.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("node", "n"))).alias("parts"))
    running = F.aggregate(
        "parts", F.array(F.lit(0).cast("long")), lambda s, p: F.concat(s, F.array(F.element_at(s, -1) + p.n)), lambda s: F.slice(s, 2, shards)
    )
    return listed.select("source", running.alias("ends"))


def shard_count(words: int) -> int:
    """How many shards a mix of so many words takes: a power of two."""
    return max(SHARDS, 1 << (max(words, 1) // SHARD_WORDS).bit_length())


def block_count(shards: int) -> int:
    """How many blocks each source is dealt into."""
    return max(BLOCKS, 16 * shards)


def plan(docs: DataFrame, shards: int) -> DataFrame:
    """One row for each source of ``docs(source, size, place, block)``: its size and
    target, the number of full passes, the ``steps`` of its last pass, and its
    blocks' shards."""
    spark = docs.sparkSession
    sizes = targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sizes = sizes.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    sizes = materialize(spark, sizes)

    first, steps = last_pass(docs, sizes.select("source", "rest"))
    last_block = F.when(F.col("rest") >= 1, F.coalesce(F.col("stop.block"), F.lit(block_count(shards) - 1)) + 1).otherwise(0)
    quotas = _with(sizes, first.select("source", "stop")).select("source", (F.col("passes") * block_count(shards) + last_block).alias("n"))
    return materialize(spark, _with(_with(sizes, steps), split_quotas(quotas, shards)))


def last_pass(docs: DataFrame, rests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How ``rests(source, rest)``, in words, are filled along the permutation, leaving
    out each document that is larger than the room left: the first step, and all
    ``steps`` of each source.

    A step takes the documents between its ``start`` and ``stop`` that have from
    ``least`` to ``room`` words.  It stops at the first one that doesn't fit any more;
    the next step goes on behind it with the room left, until no document fits."""
    spark = docs.sparkSession
    docs = docs.withColumn("at", F.struct("block", "place"))
    start = F.struct(F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("place"))
    todo = rests.where("rest >= 1").select("source", start.alias("start"), F.lit(0).alias("least"), F.col("rest").alias("room"))
    done = []
    while not done or not todo.isEmpty():
        fitting = _with(docs, todo).where("at > start and size between least and room")
        running = Window.partitionBy("source").orderBy("block")
        blocks = fitting.groupBy("source", "block", "room").agg(F.sum("size").alias("words")).withColumn("reached", F.sum("words").over(running))
        cut = blocks.where("reached > room").groupBy("source").agg(F.min(F.struct("block", F.col("reached") - F.col("words"))).alias("cut"))
        cut = cut.select("source", F.col("cut.block").alias("cut_block"), F.col("cut.col2").alias("before"))
        inside = _with(fitting, cut).where("block = cut_block")
        inside = inside.withColumn("reached", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place")))
        fits = F.col("reached") <= F.col("room")
        stops = inside.groupBy("source").agg(
            F.min(F.when(~fits, F.col("at"))).alias("stop"), F.coalesce(F.max(F.when(fits, F.col("reached"))), F.first("before")).alias("filled")
        )
        done.append(materialize(spark, _with(todo, stops)))
        ahead = done[-1].where("stop is not null and room - filled >= 1")
        todo = ahead.select("source", F.col("stop").alias("start"), F.lit(1).alias("least"), (F.col("room") - F.col("filled")).alias("room"))
    steps = reduce(DataFrame.unionByName, done).groupBy("source").agg(F.collect_list(F.struct("start", "stop", "least", "room")).alias("steps"))
    return done[0], steps


def _with(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the source, where null equals null."""
    right = right.withColumnRenamed("source", "__source")
    return left.join(right, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")


def _in_last_pass() -> Column:
    at = F.struct("block", "place")
    within = lambda s: (at > s.start) & (s.stop.isNull() | (at < s.stop)) & F.col("size").between(s.least, s.room)
    return F.coalesce(F.exists("steps", within), F.lit(False))


def mix(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """All columns of ``docs`` with ``size`` (words), ``source_size``, ``target`` (of
    its source, in words), ``taken`` (words that the mix takes of it, repeats
    counted) and ``shards``, one for each time that it is taken.  ``shards`` is a
    power of two; by default there are as many as the words need.

    Null and empty texts have no words; they are taken as often as others of
    their source.  A null source is a source of its own, the last.  Rows with
    the same id share their fate, unless only the shorter ones fit the end of the
    last pass.  Columns of the new names are replaced."""
    docs = docs.drop("size", "source_size", "target", "taken", "shards")
    place = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    sized = docs.select("source", word_count(F.col("text")).alias("size"), place.alias("place"))
    sized = materialize(docs.sparkSession, sized)
    shards = shards or shard_count(sized.agg(F.sum("size")).first()[0] or 0)
    block = F.pmod(F.hash("place"), F.lit(block_count(shards))).cast("long")
    plans = plan(sized.withColumn("block", block), shards)

    own = docs.withColumns({"size": word_count(F.col("text")), "place": place}).withColumn("block", block)
    times = F.col("passes") + _in_last_pass().cast("long")
    nth = F.transform(F.sequence(F.lit(1).cast("long"), F.lit(MOST_REPEATS + 1).cast("long")), lambda k: (k - 1) * block_count(shards) + F.col("block"))
    any_shard = F.floor(_unit("place") * shards).cast("int")  # for documents behind the last block, which fill what was left
    dealt = lambda u: F.when(u < F.element_at("ends", -1), F.size(F.filter("ends", lambda e: e <= u))).otherwise(any_shard)
    shard = F.transform(F.slice(nth, 1, F.col("times").cast("int")), dealt)
    out = _with(own, plans).withColumn("times", times).withColumn("taken", F.col("times") * F.col("size"))
    return out.withColumn("shards", shard).select(*docs.columns, "size", "source_size", "target", "taken", "shards")


def mixture(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, with its
    ``shard``; every shard is one partition in random order."""
    shards = shards or shard_count(docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 0)
    taken = mix(docs, shards).select(*docs.columns, F.posexplode("shards").alias("__nth", "shard"))
    return taken.repartitionById(shards, F.col("shard")).sortWithinPartitions(_unit("doc_id", "__nth")).drop("__nth")


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """What a mix as large as all documents takes of each of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "shards")
