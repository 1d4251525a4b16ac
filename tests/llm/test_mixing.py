import random
import re

import pytest
from pyspark.sql import functions as F

from stallworks.llm.mixing import mix, mixture, shard_count, split_quotas, targets


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Deal the total out by weight, again and again over those below their limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        out = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if out[s] > most * sizes[s]]
        if not over:
            return full | out
        full |= {s: most * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(full.values())


@pytest.mark.parametrize("seed", range(4))
def test_targets_follow_the_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([3, 50, 400, 9000]) + rng.randrange(9) for s in ["b", "a", "Z", "é", "", None, "a1", "c"]}
    out = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in out} == pytest.approx(shared_out(sizes))


def test_shards_get_equal_shares_of_blocks(spark):
    quotas = {"a": 700, "b": 200, None: 123, "none": 0}
    out = {r.source: r.ends for r in split_quotas(spark.createDataFrame(list(quotas.items()), "source string, n long"), 8).collect()}
    assert {s: e[-1] for s, e in out.items()} == {s: n for s, n in quotas.items() if n}
    parts = {s: [b - a for a, b in zip([0, *e], e)] for s, e in out.items()}
    assert all(min(p) >= 0 for p in parts.values())
    assert {sum(p[k] for p in parts.values()) for k in range(8)} <= {127, 128}
    assert max(parts["a"]) - min(parts["a"]) < 40 and len(set(parts["b"])) > 1


def test_mix_reaches_its_targets(spark):
    rng = random.Random(7)
    rows = []
    for source, n in (("a", 40), ("b", 2000), ("c", 700), (None, 300)):
        rows += [(len(rows) + k, source, " ".join("w" * rng.choice([1, 2, 20, 90, 400]))) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mix(docs, 8).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["size"] == len(re.findall(r"\w+", r.text)) and r.taken == r["size"] * len(r.shards) and len(r.shards) <= 3
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sorted(map(str, out)) == sorted(map(str, mix(docs.repartition(5), 8).collect()))
    shards = {r.shard: r.words for r in mixture(docs, 8).groupBy("shard").agg(F.sum(F.size(F.split("text", " "))).alias("words")).collect()}
    assert sum(shards.values()) == sum(r.taken for r in out) and set(shards) == set(range(8))
    assert max(shards.values()) < 1.5 * min(shards.values())


def test_short_documents_fill_the_room_that_a_long_one_leaves(spark):
    sizes = ([30] * 200 + [5000] * 2) * 12
    rows = [(k, f"s{k // 202}", "w " * n) for k, n in enumerate(sizes)]
    out = mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), 8).collect()
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        room, passes = own[0].target - sum(r.taken for r in own), own[0].target // own[0].source_size
        assert room >= 0 and all(r["size"] > room for r in own if len(r.shards) == passes)
    shards = [k for r in out for k in r.shards]
    assert max(map(shards.count, range(8))) < len(shards) / 4


def test_odd_documents(spark, odd_docs):
    out = mix(odd_docs).collect()
    assert len(out) == 8 and all(r.taken <= 3 * r["size"] for r in out)
    assert {r["size"] for r in out if not (r.text or "").strip()} == {0}
    assert mix(odd_docs.limit(0)).count() == 0 and mixture(odd_docs.limit(0)).count() == 0


def test_the_number_of_shards_grows_with_the_words():
    assert [shard_count(n) for n in (0, 10**9, 10**10, 10**13)] == [64, 64, 512, 2**19]
