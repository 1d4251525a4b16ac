"""Groups of records that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallworks.operators.batches import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every
    node of ``links(a, b)``.  Nulls link nothing; repeats and loops are allowed.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour, until only stars are left.  A round keeps about as
    many links as it got, and all its groups are reduced to minimums before
    they are shuffled, so a node with very many links stays cheap."""
    spark = links.sparkSession
    pairs = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    pairs = materialize(spark, pairs.distinct())
    while not _only_stars(pairs):
        both = pairs.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            pairs.select(F.col("high").alias("node"), F.col("low").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (
            both.join(lowest, "node")
            .where("other > node")
            .select(F.least("low", "node").alias("low"), F.col("other").alias("high"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(lowest, "high").where("root < low").select(F.col("root").alias("low"), F.col("low").alias("high"))
        pairs = materialize(spark, small.union(lowest.select("root", "high")).distinct())
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct()
    )


def _only_stars(pairs: DataFrame) -> bool:
    """Whether every node hangs on one other at most, and nothing on it then."""
    ends = pairs.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        pairs.select("low", F.lit(0), F.lit(1)).distinct()
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where("up > 1 or up = 1 and down > 0").isEmpty()
