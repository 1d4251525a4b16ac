import random
from collections import Counter

import pytest

from stallworks.llm.repeats import drop_repeats


def expected(texts, keep_first=False, length=200):
    """Brute force over all strings of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter() if keep_first else Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            seen[d[k : k + length]] += keep_first  # then only the strings up to here are counted
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowded", [2, 20_000])
def test_repeats_match_brute_force(spark, monkeypatch, crowded, keep_first):
    monkeypatch.setattr("stallworks.llm.repeats.CROWDED", crowded)
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [letters(n) for n in (150, 190, 199, 200, 201, 260, 500, 900)]
    texts = []
    for _ in range(120):
        parts = [letters(rng.randrange(0, 300)) for _ in range(2)]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(0, 60)
            parts.insert(1, p[a:] if rng.random() < 0.5 else p)
        texts.append("".join(parts))
    texts += [texts[3], texts[3], None, "", "x" * 1000, "ab" * 300, "y" * 200, "y" * 201, letters(150) * 3]
    out = drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep_first).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out] == expected(texts, keep_first)


def test_odd_documents(spark, odd_docs):
    out = {r.doc_id: r for r in drop_repeats(odd_docs).collect()}
    assert out[4].kept == b"" and out[4].n_spans == 1 and out[5].n_removed == 0 and out[1].n_bytes == out[2].n_bytes == 0
    assert drop_repeats(odd_docs.limit(0)).count() == 0


def test_the_first_copy_stays_in_odd_documents(spark, odd_docs):
    out = drop_repeats(odd_docs, keep_first=True).collect()
    assert len(out) == odd_docs.count() and all(r.n_removed + len(r.kept) == r.n_bytes for r in out)
    assert drop_repeats(odd_docs.limit(0), keep_first=True).count() == 0
