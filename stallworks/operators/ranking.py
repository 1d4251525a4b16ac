"""Row numbering over a whole table without a single-task window.

``global_row_number`` range-sorts the table (Spark samples the sort key,
so even a hot key is spread over several partitions), numbers rows inside
each sorted partition, and adds the row counts of the partitions before
it.  The per-partition counts are one row per partition, so broadcasting
them is bounded by the partition count, not by the data.
``rank_within`` numbers rows inside groups the same way, so one group
holding a third of the table does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallworks.operators.batches import materialize

# Values of the further join column in ``join_small_groups``; few, so that it packs well.
SIDES = 16

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    spark = df.sparkSession
    sorted_df = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    )
    sorted_df = materialize(spark, sorted_df)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), _ROW_BITS)
    out = sorted_df.join(F.broadcast(offsets), "__pid")
    return out.select(*df.columns, (F.col("__off") + within + 1).cast("bigint").alias(name))


def join_small_groups(df: DataFrame, groups: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``groups``, one short row per key, to the rows of ``df``.

    Adaptive execution splits a hot key only if both sides are shuffled for the
    join, but an aggregate by the same keys is not shuffled again.  A further join
    column, computed from the keys, makes it so.  There may be as many groups as
    rows, and sizes guessed from compressed files hide that, so they are merged and
    never broadcast through the driver."""
    side = F.pmod(F.hash(*keys), F.lit(SIDES))
    spread = groups.withColumn("__side", side).hint("merge")
    return df.withColumn("__side", side).join(spread, [*keys, "__side"], how).drop("__side")


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1, 2, 3... inside each group of ``keys`` by ``order``; skew-safe."""
    numbered = global_row_number(df, [F.col(k) for k in keys] + order, "__rn")
    first = numbered.groupBy(*keys).agg(F.min("__rn").alias("__first"))
    out = join_small_groups(numbered, first, keys, "inner")
    ranked = out.withColumn(name, (F.col("__rn") - F.col("__first") + 1).cast("int"))
    return ranked.select(*df.columns, name)


def count_before_within(df: DataFrame, keys: list[str], order: str, flag: Column, name: str) -> DataFrame:
    """For each row, how many rows of its ``keys`` group with a lower
    ``order`` have ``flag`` set (skew-safe, see ``sum_before_within``)."""
    flagged = df.withColumn("__flag", F.coalesce(flag, F.lit(False)).cast("long"))
    return sum_before_within(flagged, keys, order, "__flag", name).drop("__flag")


def with_group_min(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Add the minimum of ``value`` over each ``keys`` group to every row.

    A grouped aggregation (partial on the map side, so a hot key costs one
    row per task) joined back on the keys, instead of a window that sorts
    a whole group in one task.  NULL keys form no group and get NULL."""
    agg = df.groupBy(*keys).agg(F.min(value).alias(name))
    return join_small_groups(df, agg, keys)


def sum_before_within(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """For each row, the sum of ``value`` over the earlier rows (by ``order``)
    of its ``keys`` group (skew-safe, see ``sums_before_within``)."""
    return sums_before_within(df, keys, order, {name: F.col(value)})


def sums_before_within(df: DataFrame, keys: list[str], order: str, values: dict[str, Column]) -> DataFrame:
    """For each row, the sums of several ``values`` over the earlier rows (by
    ``order``) of its ``keys`` group, under their names.

    Skew-safe: a prefix sum over the range-sorted table (per-partition
    running sums plus the totals of the partitions before), minus the
    prefix at the group's first row, so a hot group spans several tasks."""
    spark = df.sparkSession
    zero = lambda c: F.coalesce(c, F.lit(0))
    base = df.withColumns({f"__v_{n}": zero(v).cast("long") for n, v in values.items()})
    sorted_df = base.orderBy(*[F.col(k) for k in keys], F.col(order)).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    )
    sorted_df = materialize(spark, sorted_df)
    totals = sorted_df.groupBy("__pid").agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in values])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[zero(F.sum(f"__t_{n}").over(before)).alias(f"__o_{n}") for n in values])
    inside = Window.partitionBy("__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
    prefixed = sorted_df.join(F.broadcast(offsets), "__pid").withColumns(
        {f"__p_{n}": F.col(f"__o_{n}") + zero(F.sum(f"__v_{n}").over(inside)) for n in values}
    )
    # Values may be negative, so the start is the prefix at the first row, not the least one.
    first = prefixed.groupBy(*keys).agg(F.min_by(F.struct(*[f"__p_{n}" for n in values]), F.struct("__pid", "__mid")).alias("__start"))
    out = join_small_groups(prefixed, first, keys, "inner")
    return out.select(*df.columns, *[(F.col(f"__p_{n}") - F.col(f"__start.__p_{n}")).cast("bigint").alias(n) for n in values])
