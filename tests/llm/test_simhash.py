import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stallworks.llm.links import components
from stallworks.llm.simhash import anchors, links, near_duplicates, simhash


def slow_simhash(text, width=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\x0b", " ").split(" ") if w]
    grams = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("text", ["", "one", "Two words", "A b C d", "a b c d e f g a b c d", "É é x y  z\x0bw"])
def test_fingerprint_follows_its_definition(text):
    assert simhash(text.encode()) == slow_simhash(text)


def test_close_fingerprints_share_an_anchor():
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(300)]
    near = [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for v in values]
    rows, keys = anchors(np.array(values + near, np.uint64), 4)
    found = [set() for _ in range(600)]
    for row, key in zip(rows.tolist(), keys.tolist()):
        found[row].add(key)
    assert all(found[i] & found[i + 300] for i in range(300))


@pytest.mark.parametrize("tile", [16, 4096])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, tile):
    monkeypatch.setattr("stallworks.llm.simhash.TILE", tile)
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):  # chains and dense clusters
        values.append(rng.choice(values[-60:]) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    pairs = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    found = links(spark.createDataFrame(list(enumerate(signed)), "doc_id long, simhash long"), 4).collect()
    assert {tuple(sorted(p)) for p in found} <= {tuple(sorted(p)) for p in pairs}
    assert groups(len(values), found) == groups(len(values), pairs)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    pairs += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    rng.shuffle(pairs)
    expected = groups(300, [p for p in pairs if p[0] is not None])
    rows = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    nodes = {x for p in pairs if None not in p and p[0] != p[1] for x in p}
    assert {r.node: r.component for r in rows} == {n: expected[n] for n in nodes} and len(rows) == len(nodes)


def test_groups_of_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    near = text.replace("word1500 ", "other ")
    rows = [(5, text), (2, text), (9, near), (3, None), (4, ""), (8, " \n"), (7, "alone here"), (7, "alone here"), (None, text), (None, "nobody")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"anchor": F.lit(1), "component_id": F.lit(2)})
    out = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(out, key=str) == sorted([(5, 2), (2, 2), (9, 2), (3, 3), (4, 3), (8, 3), (7, 7), (7, 7), (None, 2), (None, None)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
