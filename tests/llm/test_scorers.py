import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallworks.llm import quality, toxicity
from stallworks.llm.text_bytes import Texts


def held_out_accuracy(scored, labels, label):
    """Share of right predictions among held-out documents of each class."""
    rows = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    return dict(rows.collect())


@pytest.fixture(scope="module")
def sf1(data_dir):
    return f"{data_dir}/sf0.1"


def test_toxicity_of_held_out_documents(spark, sf1):
    out = toxicity.toxicity_job(spark, sf1).cache()
    right = held_out_accuracy(out, spark.read.parquet(f"{sf1}/labels.parquet"), "toxic")
    assert right[0] > 0.98 and right[1] > 0.85
    assert out.count() == spark.read.parquet(f"{sf1}/documents.parquet").count()


def test_quality_of_held_out_documents(spark, sf1):
    out = quality.quality_job(spark, sf1)
    right = held_out_accuracy(out, spark.read.parquet(f"{sf1}/labels.parquet"), "quality")
    assert right[0] > 0.95 and right[1] > 0.97


def test_offending_sentence_is_found(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("mo", "ri", "ta", "lu", "ke") for b in ("san", "dor", "vel", "nim")]
    calm = lambda: " ".join(rng.choices(words, k=8))
    rows = [(f"{calm()}. {calm()}{' vilegrub' * (i % 4 == 0)} {calm()}. {calm()}.", float(i % 4 == 0)) for i in range(200)]
    weights = toxicity.fit(spark.createDataFrame(rows, "text string, label double"))
    docs = spark.createDataFrame([(1, "mosan ridor. You Vilegrub, tavel! lunim kesan."), (2, "mosan ridor tavel.")], "doc_id long, text string")
    bad, good = toxicity.score(docs, weights).orderBy("doc_id").collect()
    assert bad.offending_sentences == ["You Vilegrub, tavel!"] and bad.toxicity > 0.7
    assert good.offending_sentences == [] and good.toxicity < 0.1


def test_scores_of_odd_documents(spark, odd_docs):
    none = spark.createDataFrame([], "text string, label double")
    for out, name in (
        (toxicity.score(odd_docs, toxicity.fit(none)), "toxicity"),
        (quality.score(odd_docs, quality.fit(none)), "quality"),
    ):
        rows = out.collect()
        assert len(rows) == odd_docs.count() and all(0 <= r[name] <= 1 for r in rows)
        assert len({r[name] for r in rows if not r.text}) == 1
    assert toxicity.score(odd_docs.limit(0), toxicity.fit(none)).count() == 0


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(1)
    texts = Texts(pa.array(["ab ab ab, Cd! " * 30, "short", "", "x | y | z " * 40]))
    seen, labels = quality.symbols(texts), np.array([1.0, 0.0, 1.0, 0.0])
    net = quality.Network.fresh()
    net.params = [p.astype(np.float64) for p in net.params]

    def loss():
        p = net(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads = net.gradients(texts, seen, labels)
    for param, grad in zip(net.params, grads):
        for _ in range(12):
            at = tuple(rng.integers(0, n) for n in param.shape)
            old = param[at]
            param[at] = old + 1e-3
            up = loss()
            param[at] = old - 1e-3
            down = loss()
            param[at] = old
            assert grad[at] == pytest.approx((up - down) / 2e-3, abs=2e-3)


def test_chunks_cover_the_whole_text():
    net = quality.Network.fresh()
    plain = "calm words follow each other here and " * 300
    base = net.responses(t := Texts(pa.array([plain])), quality.symbols(t))[0]
    for at in (0, len(plain) // 2, len(plain) - 120):
        noisy = plain[:at] + "!|" * 60 + plain[at + 120 :]
        t = Texts(pa.array([noisy]))
        assert (net.responses(t, quality.symbols(t))[0] > base + 1e-3).any()
