import random

import numpy as np
import pytest

from stallworks.llm.line_dedup import PerfectHash, drop_shared_lines

SPACES = " \t\n\x0b\x0c\r"


def expected(rows, least=10):
    """Brute force: (doc_id, lines before, lines dropped, text left)."""
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    index = PerfectHash.build(keys)
    assert sorted(index(keys)) == list(range(len(keys)))
    others = index(keys + np.uint64(1))
    assert others.min() >= -1 and others.max() < len(keys)
    assert PerfectHash.build(keys[:0])(keys[:3]).tolist() == [-1] * 3


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_lines_match_brute_force(spark, partitions):
    rng = random.Random(2)
    pool = ["", " ", "short", "Nine char", "ten chars!", "  TEN chars!\t", "éééé éééé", "ééééé ééééÉ", "a line that many hold", "A line that many HOLD \r", *(f"line number {k}" for k in range(40))]
    rows = [(k, "\n".join(rng.choices(pool, k=rng.randrange(1, 9)))) for k in range(120)]
    rows += [(200 + k, f"a line that many hold\nown words of {k}") for k in range(200)] + [(500, None), (501, ""), (502, "\n\n"), (503, "one\x85two three\n" * 2)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    out = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_lines", "n_dropped", "text").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(r) for r in out) == expected(rows)


def test_odd_documents(spark, odd_docs):
    out = drop_shared_lines(odd_docs)
    rows = out.collect()
    assert len(rows) == 8 and sum(r.n_dropped for r in rows) == 0
    assert {r.text for r in rows if r.doc_id in (1, 2)} == {""}
    assert set(odd_docs.columns) < set(out.columns)
    assert drop_shared_lines(odd_docs.limit(0)).count() == 0


def test_rows_without_id_lose_to_others(spark):
    rows = [(None, "the very same line"), (4, "the very same line"), (None, "another same line"), (None, "another same line")]
    out = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == [(0, ""), (0, "another same line"), (0, "another same line"), (4, "the very same line")]
