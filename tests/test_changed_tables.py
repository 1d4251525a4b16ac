"""Tables kept as changes of each batch."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallworks.sources.tables import Tables
from stallworks.streaming.table_changes import KEYS, changed_tables, stream_changes


def test_a_batch_writes_only_what_it_changes(spark, sf001, tmp_path):
    source, home = f"{tmp_path}/source", f"{tmp_path}/home"
    os.mkdir(source)
    for path in glob.glob(f"{sf001}/*.parquet"):
        if "_log" not in path:
            os.symlink(path, f"{source}/{os.path.basename(path)}")
    requests = pq.read_table(f"{sf001}/change_log.parquet")
    half = requests.num_rows // 2
    for k, (low, high) in enumerate([(0, half), (half - 20, requests.num_rows)]):  # some are delivered again
        pq.write_table(requests.slice(low, high - low), f"{source}/change_log-{k}.parquet")
        outcomes = stream_changes(spark, source, home, log="change_log")
    assert outcomes.count() == outcomes.select("seq").distinct().count() == len(set(requests["seq"].to_pylist()))

    ok = outcomes.where("outcome = 'ok'")
    t = Tables(spark, sf001)
    for name, table in changed_tables(spark, source, home).items():
        key, now = KEYS[name], table.before(2)
        assert now.count() == now.select(key).distinct().count()
        touched = {r.id for r in ok.where(F.col("table_name") == name).select("id").collect()}
        written = {r[0] for r in spark.read.parquet(f"{home}/tables/{name}/changes").select(key).collect()}
        assert touched <= written
        if name != "hygiene_grades":  # grades also follow their inspections
            assert touched == written
        before = {} if name == "complaints" else {r[key]: r for r in getattr(t, name).collect()}
        after = {r[key]: r for r in now.collect()}
        assert {i for i in before.keys() | after.keys() if before.get(i) != after.get(i)} <= written
