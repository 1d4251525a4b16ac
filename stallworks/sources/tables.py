"""Typed scans of the stored tables and atomically published snapshots.

``read_table`` checks a Parquet dataset against its declared schema
before it is used, so a wrong column or type fails the job instead of
being cast or guessed.  ``SnapshotStore`` writes a set of tables as one
snapshot folder that becomes visible only once every table in it has
been written: readers take the newest folder carrying a manifest, so a
job stopped midway leaves nothing visible and the previous snapshot
stays readable.  A long-running job can expire the snapshots it made
itself; a snapshot held by a reader stays until it is let go.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stallworks.schemas import SCHEMAS, LOAD_ORDER
from stallworks.session import shared_dir


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    def norm(dt: T.DataType) -> str:
        if isinstance(dt, T.StructType):
            return "struct<" + ",".join(f"{f.name}:{norm(f.dataType)}" for f in dt.fields) + ">"
        if isinstance(dt, T.ArrayType):
            return f"array<{norm(dt.elementType)}>"
        if isinstance(dt, T.MapType):
            return f"map<{norm(dt.keyType)},{norm(dt.valueType)}>"
        return dt.simpleString()

    return [(f.name, norm(f.dataType)) for f in schema.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one stored table, refusing a file whose schema differs."""
    declared = schema or SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    found = _shape(df.schema)
    want = _shape(declared)
    if found != want:
        raise SchemaMismatch(f"{name}: expected {want}, found {found}")
    return df


class Tables:
    """Lazy, typed access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        """A table without a declared schema (the shared benchmark tables)."""
        return self.spark.read.parquet(table_path(self.root, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p, jvm


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder or file that the calling job made itself."""
    fs, p, _ = _hadoop_fs(spark, path)
    fs.delete(p, True)


MANIFEST, HOLDS = "_manifest", "_holds"
# Tables of one snapshot written at the same time.
WRITERS = 4


@dataclass
class Published:
    """A snapshot: its folder and the row count of each dataset in it."""

    spark: SparkSession = field(repr=False)
    path: str
    rows: dict[str, int] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame, format: str = "parquet", partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write one dataset into the snapshot's folder and return it as read back."""
        target = f"{self.path}/{name}"
        df.write.mode("errorifexists").partitionBy(*partition_by).format(format).save(target)
        written = self.spark.read.format(format).load(target)
        self.rows[name] = written.count()
        return written


class SnapshotStore:
    """Versioned snapshots of a set of datasets under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "SnapshotStore":
        return cls(spark, f"{shared_dir(spark)}/stallworks/{job}")

    def _exists(self, path: str) -> bool:
        fs, p, _ = _hadoop_fs(self.spark, path)
        return fs.exists(p)

    def _visible(self, path: str) -> bool:
        return self._exists(f"{path}/{MANIFEST}/_SUCCESS")

    def snapshots(self) -> list[str]:
        """Folders of the published snapshots, oldest first."""
        fs, p, _ = _hadoop_fs(self.spark, self.root)
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        paths = [f"{self.root}/{name}" for name in sorted(names) if name.startswith("snap-")]
        return [path for path in paths if self._visible(path)]

    def latest(self) -> str | None:
        paths = self.snapshots()
        return paths[-1] if paths else None

    def read(self, name: str, snapshot: str | None = None) -> DataFrame:
        snap = snapshot or self.latest()
        if snap is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        return self.spark.read.parquet(f"{snap}/{name}")

    @contextmanager
    def draft(self) -> Iterator[Published]:
        """A new snapshot to write datasets of any format into.

        The manifest is written when the block ends without an error; until
        it exists the folder is not a snapshot, so a stopped job leaves
        nothing visible."""
        new = Published(self.spark, f"{self.root}/snap-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")
        yield new
        manifest = self.spark.createDataFrame(list(new.rows.items()), "table_name string, rows_written bigint")
        manifest.coalesce(1).write.mode("errorifexists").json(f"{new.path}/{MANIFEST}")
        self._made.append(new.path)

    def publish(self, frames: dict[str, DataFrame], order: list[str] | None = None) -> Published:
        """Write every frame into one new snapshot, several at a time."""
        names = [n for n in (order or []) if n in frames] + [n for n in frames if n not in (order or [])]
        with self.draft() as new, ThreadPoolExecutor(max_workers=WRITERS) as pool:
            list(pool.map(lambda name: new.write(name, frames[name]), names))
        return new

    @contextmanager
    def hold(self, snapshot: str | None = None) -> Iterator[str]:
        """Keep a snapshot (the latest by default) from expiring while it is read.

        The mark lies in the snapshot's folder, so it counts for every job
        that shares the folder.  A reader that is lost leaves its mark, and
        the snapshot stays."""
        snap = snapshot or self.latest()
        if snap is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        mark = f"{snap}/{HOLDS}/{uuid.uuid4().hex}"
        fs, p, _ = _hadoop_fs(self.spark, mark)
        fs.create(p).close()
        try:
            if not self._visible(snap):
                raise FileNotFoundError(f"{snap} has expired")
            yield snap
        finally:
            delete_folder(self.spark, mark)

    def _held(self, snapshot: str) -> bool:
        fs, p, _ = _hadoop_fs(self.spark, f"{snapshot}/{HOLDS}")
        return fs.exists(p) and len(fs.listStatus(p)) > 0

    def expire(self, keep: int = 2) -> list[str]:
        """Delete the snapshots that this store published, but for the newest
        ``keep`` of the folder and those being read; return the deleted ones.

        Snapshots of other jobs and earlier runs are never touched.  The
        manifest goes first: whoever takes hold of the snapshot after that
        finds it expired, and whoever did before is seen by the second look."""
        if keep < 1:
            raise ValueError("keep at least one snapshot")
        spared = self.snapshots()[-keep:]
        gone = []
        for snap in [s for s in self._made if s not in spared and not self._held(s)]:
            delete_folder(self.spark, f"{snap}/{MANIFEST}")
            if not self._held(snap):
                delete_folder(self.spark, snap)
                self._made.remove(snap)
                gone.append(snap)
        return gone


LOAD_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, count(*) AS rows_written FROM {name}" for name in LOAD_ORDER
)


def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load all twelve tables with their declared schemas into one new snapshot.

    Rows are copied unchanged, repeats included.  Returns one row per table
    with the rows read and the rows written.
    """
    frames = {name: read_table(spark, root, name) for name in LOAD_ORDER}
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        read_counts = dict(zip(LOAD_ORDER, pool.map(lambda n: frames[n].count(), LOAD_ORDER)))
    store = SnapshotStore.for_job(spark, "snapshots")
    pub = store.publish(frames, LOAD_ORDER)
    data = [(n, read_counts[n], pub.rows[n]) for n in LOAD_ORDER]
    return spark.createDataFrame(data, "table_name string, rows bigint, rows_written bigint")
