"""Approximate reports within their stated errors; typed loads and snapshots."""

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallworks.plans import reports
from stallworks.sources.tables import SchemaMismatch, SnapshotStore, load_snapshot, read_table
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_customers_within_five_percent_and_exact_when_small(spark, root):
    got = {(r.stall_id, r.month): r.customers_est for r in reports.approx_distinct_customers_job(spark, root).collect()}
    exact = dict(
        ((s, m), n)
        for s, m, n in duck(root).execute(
            """WITH l AS (SELECT o.user_id, o.created_at, unnest(o.lines, recursive := true) FROM order_headers o
                          WHERE o.status = 'paid')
               SELECT stall_id, CAST(date_trunc('month', created_at) AS DATE), count(DISTINCT user_id)
               FROM l WHERE stall_id IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_daily_users_within_three_percent(spark, root):
    got = {r.day: (r.requests, r.users_est) for r in reports.approx_daily_active_users_job(spark, root).collect()}
    exact = {
        d: (q, u)
        for d, q, u in duck(root).execute(
            """SELECT CAST(received_at AS DATE), count(DISTINCT seq), count(DISTINCT user_id)
               FROM request_log WHERE user_id IS NOT NULL GROUP BY 1"""
        ).fetchall()
    }
    assert set(got) == set(exact)
    for d, (q, u) in exact.items():
        assert got[d][0] == q
        assert abs(got[d][1] - u) <= 0.03 * u


def test_quantiles_within_one_percent_rank(spark, root):
    rows = reports.approx_order_total_quantiles_job(spark, root).collect()
    con = duck(root)
    for r in rows:
        totals = sorted(
            t for (t,) in con.execute(
                "SELECT total FROM order_headers WHERE status = 'paid' AND CAST(date_trunc('month', created_at) AS DATE) = ?",
                [r.month],
            ).fetchall()
        )
        assert r.orders == len(totals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in totals
            want = math.ceil(q * len(totals))
            lo = sum(1 for t in totals if t < v) + 1
            hi = sum(1 for t in totals if t <= v)
            slack = 0.01 * len(totals)
            assert lo - slack <= want <= hi + slack


def test_read_table_refuses_a_wrong_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up stall rows whose stall_id is text instead of a number.
    pq.write_table(pa.table({"stall_id": ["1"], "center_id": [1], "center_name": ["c"], "center_location": [None],
                             "center_description": [None], "center_image_path": [None], "name": ["n"],
                             "image_path": [None]}), os.path.join(folder, "stalls.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "stalls")


def test_snapshot_is_visible_only_when_complete(spark, sf001):
    out = {r.table_name: (r.rows, r.rows_written) for r in load_snapshot(spark, sf001).collect()}
    assert len(out) == 12 and all(a == b for a, b in out.values())
    counts = dict(duck(sf001).execute("SELECT 'request_log', count(*) FROM request_log").fetchall())
    assert out["request_log"][0] == counts["request_log"]
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert store.latest() is None
    df = spark.range(3)
    # A folder without a manifest (a stopped job) is not a snapshot.
    df.write.parquet(f"{store.root}/snap-0000000000000-partial/t")
    assert store.latest() is None
    pub = store.publish({"t": df})
    assert store.latest() == pub.path and store.read("t").count() == 3


def new_store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_a_stopped_write_leaves_nothing_visible(spark):
    store, rows = new_store(spark), spark.range(3)
    with pytest.raises(RuntimeError):
        with store.draft() as new:
            new.write("t", rows)
            raise RuntimeError("stopped midway, as a test")
    assert store.latest() is None
    with store.draft() as new:
        assert new.write("lines", rows.selectExpr("string(id) AS value"), "text").count() == 3
        assert store.latest() is None
    assert store.latest() == new.path and new.rows == {"lines": 3}


def test_expiry_spares_the_newest_and_those_being_read(spark):
    store, rows = new_store(spark), spark.range(2)
    others = SnapshotStore(spark, store.root).publish({"t": rows}).path
    made = [store.publish({"t": rows}).path for _ in range(4)]
    with store.hold(made[0]) as held:
        assert store.expire(keep=2) == [made[1]]
        assert store.read("t", held).count() == 2
    assert store.snapshots() == [others, made[0], made[2], made[3]]
    assert store.expire(keep=2) == [made[0]]
    assert store.snapshots() == [others, made[2], made[3]]  # another store's snapshot is never deleted
    with pytest.raises(FileNotFoundError):
        with store.hold(made[0]):
            pass
