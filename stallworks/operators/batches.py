"""Kernels shared by the jobs that apply a batch of requests to tables.

A batch is decided once, materialised with a reliable checkpoint in the
shared folder (so the outcome rows and the next tables are not computed
twice and a lost executor does not replay the whole lineage), and then
published as one snapshot: next tables and outcomes together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.session import shared_dir
from stallworks.sources.tables import SnapshotStore


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage (reliable checkpoint)."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def max_key(df: DataFrame, col: str) -> int:
    """The largest value of an id column, 0 for an empty table; new ids are
    numbered above it so they never collide with stored ones."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def publish_batch(
    spark: SparkSession, job: str, outcomes: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Publish next tables and outcomes as one snapshot; return the outcomes
    as written."""
    store = SnapshotStore.for_job(spark, job)
    frames = dict(tables)
    frames["outcomes"] = outcomes
    pub = store.publish(frames, list(tables) + ["outcomes"])
    return store.read("outcomes", pub.path)


def latest_per_key(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """The row with the highest ``order`` per key (last change wins)."""
    best = df.groupBy(key).agg(F.max(order).alias("__best"))
    return df.join(best, (df[key] == best[key]) & (df[order] == best["__best"]), "left_semi")
