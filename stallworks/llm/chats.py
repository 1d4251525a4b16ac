"""Training texts from logged conversations, each told once.

A conversation is often logged again and again while it grows.  Every turn gets
a rolling hash of the conversation up to there; a conversation whose last hash
occurs within a longer one is an earlier snapshot of it and is left out, and of
equal conversations one stays.  The others are rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallworks.operators.batches import materialize

BLOCK_TURNS = 256  # turns whose hashes are summed up together

_HASHES = ("a", "b")  # two, as 64 bits are too few for all prefixes of a large log


def _turn_hash(salt: int) -> Column:
    return F.xxhash64(F.lit(salt), "turn", F.col("turn").isNull(), "role", F.col("role").isNull(), "text", F.col("text").isNull())


def maximal(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``copies`` of the conversations that no longer one begins
    with: the smallest id of equal ones, and how many there are.

    A turn is its number, role and text; repeated rows count once.  The running
    hash is the exclusive or of the turns' hashes, summed up first within blocks
    of turns and then over them, so a very long conversation is spread."""
    spark = conversations.sparkSession
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(1 << 62)).alias("block")  # turns without a number come last
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", block, _turn_hash(1).alias("a"), _turn_hash(2).alias("b"))
    turns = materialize(spark, turns.distinct())
    blocks = turns.groupBy("conv_id", "block").agg(*(F.bit_xor(h).alias(f"{h}_all") for h in _HASHES))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(f"{h}_all").over(before), F.lit(0)).alias(f"{h}_before") for h in _HASHES))
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = turns.join(blocks, ["conv_id", "block"]).select("conv_id", *(F.bit_xor(h).over(so_far).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in _HASHES))
    whole = materialize(spark, turns.groupBy("conv_id").agg(*(F.bit_xor(h).alias(h) for h in _HASHES)))
    inner = prefixes.join(whole, ["conv_id", "a", "b"], "left_anti").select("a", "b").distinct()
    distinct = whole.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return distinct.join(inner, ["a", "b"], "left_anti").select("conv_id", "copies")


def render(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of every conversation, its turns in order
    between role markers, those without a number last.

    A null role is ``user``, a null text empty.  Markers within a text are broken
    up by a space, so that it can't end its own turn."""
    clean = lambda c: F.regexp_replace(c, r"<\|", "< |")
    role, text = clean(F.coalesce("role", F.lit("user"))), clean(F.coalesce("text", F.lit("")))
    turn = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n")).alias("turn_text")
    ordered = F.struct(F.col("turn").isNull().alias("last"), "turn", turn)
    whole = conversations.select("conv_id", ordered.alias("one")).groupBy("conv_id").agg(F.array_sort(F.collect_set("one")).alias("turns"))
    return whole.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", lambda t: t.turn_text), "").alias("text"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """The maximal conversations, rendered, with the number of equal ones."""
    kept = materialize(conversations.sparkSession, maximal(conversations))
    return render(conversations.join(kept, "conv_id", "left_semi")).join(kept, "conv_id")


def chat_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of all logged conversations."""
    return chat_texts(spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text"))
