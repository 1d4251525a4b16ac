from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_does_its_part(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    counts = [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf01).cache()
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.dtypes == docs.dtypes
        counts.append(out.count())
        docs = out
    assert counts[0] > counts[1] >= counts[2] > counts[3] > counts[4] > 0
    assert docs.where(F.col("text").isNull()).isEmpty()


def test_unlike_documents_stay_without_an_id_or_with_a_shared_one(spark, odd_docs):
    other = odd_docs.where("doc_id = 5").limit(1).withColumn("text", F.lit("Quite another text under the same number."))
    out = corpus_pipeline.drop_near_duplicates(spark, odd_docs.unionByName(other), "").collect()
    assert [r.text for r in out if r.doc_id is None] == ["No id at all."]
    assert sorted(r.text for r in out if r.doc_id == 5) == ["Plain words here.", "Quite another text under the same number."]
    assert [r.doc_id for r in out if not (r.text or "").strip()] == [1]


def test_odd_documents_pass_all_stages(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0


def test_leaks_go_by_id_and_text(spark, odd_docs, tmp_path):
    question = "Which bakery sells more loaves before noon, and how many of them are left when it closes?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    row = odd_docs.where("doc_id = 5").limit(1)
    leaks = row.withColumn("text", F.lit(f"So. {question}")).unionByName(row.withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(question)}))
    out = corpus_pipeline.drop_leaks(spark, odd_docs.unionByName(leaks), str(tmp_path))
    assert sorted(map(str, out.collect())) == sorted(map(str, odd_docs.select(out.columns).collect()))
