import numpy as np
import pytest
from pyspark.sql import functions as F

from stallworks.llm.language import identify, language_job, learn

TEXTS = {
    "en": "the quick brown fox jumps over the lazy dog while the children watch from the window with their mother",
    "de": "der schnelle braune fuchs springt über den faulen hund während die kinder mit ihrer mutter aus dem fenster schauen",
    "fr": "le rapide renard brun saute par dessus le chien paresseux pendant que les enfants regardent par la fenêtre avec leur mère",
}


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(TEXTS.items())], "doc_id long, text string, lang string")
    return learn(docs, F.lit(True))


def test_counts_cover_all_documents(spark, model):
    names, table = model
    assert names == ["de", "en", "fr"]
    assert np.allclose(np.exp(table).sum(0), 1, atol=1e-3)


def test_mixture_of_two_languages(spark, model):
    en, de = TEXTS["en"].split(), TEXTS["de"].split()
    rows = [(1, TEXTS["en"].upper()), (2, " ".join(en[:14] + de[:6])), (3, " ".join(de))]
    out = {r.doc_id: r for r in identify(spark.createDataFrame(rows, "doc_id long, text string"), *model).collect()}
    assert (out[1].lang_pred, out[1].score) == ("en", 1.0) and (out[3].lang_pred, out[3].score) == ("de", 1.0)
    assert out[2].lang_pred == "en" and set(out[2].mixture) == {"en", "de"}
    assert out[2].mixture["en"] == pytest.approx(0.7, abs=0.15)


def test_odd_documents(spark, odd_docs, model):
    rows = identify(odd_docs, *model).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3, 6}
    assert all(r.score == 0 and r.mixture == {} for r in rows if r.lang_pred == "und")
    names, table = learn(odd_docs.limit(0), F.lit(True))
    assert names == [] and {r.lang_pred for r in identify(odd_docs, names, table).collect()} == {"und"}


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = language_job(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 1500
