import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallworks.llm.minhash import edit_stability, near_duplicates, signatures, similar
from stallworks.llm.text_bytes import Texts


def grams(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def random_texts(n, seed):
    """Made-up texts, many of them copies of others with some words changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 2, 8])):
                words[rng.randrange(len(words))] = f"x{rng.random():.6f}"
        else:
            words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 200, 600]))]
        texts.append(" ".join(words))
    return texts


def test_equal_picks_estimate_the_overlap():
    texts = random_texts(40, 1)
    signed = signatures(Texts(pa.array(texts)))
    errors = [np.mean(signed[i] == signed[j]) - jaccard(grams(a), grams(b)) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    assert max(map(abs, errors)) < 0.2 and abs(np.mean(errors)) < 0.01


@pytest.mark.parametrize("tile", [5, 1024])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr("stallworks.llm.minhash.TILE", tile)
    texts = [*random_texts(120, 2), "", None, " "]
    sets = [grams(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if jaccard(sets[i], sets[j]) >= 0.8 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(near_duplicates(docs).collect()) == dict(enumerate(root))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_similar_sets_by_shares():
    assert similar(np.array([7, 8, 9]), [[1, 2, 3, 4], [2, 3, 4, 5], [9]], 0.6) == [(7, 8)]


@pytest.mark.parametrize("partitions", ["1", "3", "8"])
def test_edits_take_the_start_of_the_next_document(spark, partitions):
    texts = [*random_texts(30, 3), "", None, "é€ß", "ab", "a b c d e f g h i"]
    ids = random.Random(5).sample(range(-50, 900), len(texts))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    out = {r.doc_id: r for r in edit_stability(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = sorted(zip(ids, texts), reverse=True)
    assert len(out) == len(rows)
    for (i, text), (j, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert out[i].n_chars == len(text)
        assert out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert out[i].near_edited == pytest.approx(jaccard(grams(text), grams(edited)), abs=0.2)
        assert out[i].near_next == pytest.approx(jaccard(grams(text), grams(following)), abs=0.2)
        assert (out[i].fingerprint == out[j].fingerprint) == (grams(text) == grams(following))


def test_edits_of_odd_documents(spark, odd_docs):
    out = edit_stability(odd_docs).collect()
    assert sorted(r.doc_id or 0 for r in out) == [0, 1, 2, 3, 4, 5, 5, 6]
    assert edit_stability(odd_docs.limit(0)).count() == 0
    one = edit_stability(odd_docs.where(F.col("doc_id") == 6)).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
