import random

from pyspark.sql import functions as F

from stallworks.llm.sharding import document_size, shard, shard_count, sharding_job, slots

SCHEMA = "doc_id long, text string, source string, lang string"


def made_up(n, seed=4):
    """Documents of which a third come from one source and are copies of one text."""
    rng = random.Random(seed)
    row = lambda k: (k, "x" * 900, "hot", "en") if k % 3 == 0 else (k, "y" * rng.randrange(3000), f"src{rng.randrange(9)}", rng.choice(["en", "de", None]))
    return [row(k) for k in range(n)]


def shard_bytes(placed, shards):
    found = {r.shard: r.bytes for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    assert set(found) <= set(range(shards))
    return [found.get(k, 0) for k in range(shards)]


def test_shards_are_nearly_equal(spark):
    docs = spark.createDataFrame(made_up(3000), SCHEMA).repartition(6)
    for shards in (1, 2, 7, 40):
        sizes = shard_bytes(shard(docs, shards), shards)
        mean = sum(sizes) / shards
        assert max(abs(s - mean) for s in sizes) <= 3000


def test_one_source_falls_into_few_shards(spark):
    docs = spark.createDataFrame(made_up(3000), SCHEMA)
    per_source = shard(docs, 32).groupBy("source").agg(F.countDistinct("shard").alias("n"))
    found = {r.source: r.n for r in per_source.collect()}
    assert found["hot"] < 20 and max(n for s, n in found.items() if s != "hot") < 20


def test_the_number_of_shards_follows_the_target(spark):
    docs = spark.createDataFrame(made_up(300), SCHEMA)
    total = docs.agg(F.sum(document_size())).first()[0]
    assert shard_count(docs, total) == 1 and shard_count(docs, total // 10) in (10, 11) and shard_count(docs.limit(0), 10) == 1


def test_odd_documents(spark, odd_docs):
    odd = odd_docs.withColumns({"size": F.lit("s"), "shard": F.lit("s"), "codes": F.lit(1), "first": F.lit(2), "doc": F.lit(3)})
    placed = slots(shard(odd, 4))
    assert placed.count() == odd.count() and set(odd.columns) < set(placed.columns)
    assert placed.where("shard is null or slot is null").count() == 0
    assert {r["n"] for r in placed.groupBy("doc_id", "text").agg(F.countDistinct("shard").alias("n")).collect()} == {1}
    assert slots(shard(odd.limit(0), 4)).count() == 0


def test_all_documents_get_a_slot(spark, sf01):
    placed = sharding_job(spark, sf01).cache()
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    assert placed.count() == placed.select("doc_id").distinct().count() == docs.count()
    ends = placed.groupBy("shard").agg(F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("n"))
    assert ends.where("low <> 0 or high <> n - 1").count() == 0
    sizes = shard_bytes(placed, 40)
    assert max(sizes) - sum(sizes) / 40 <= placed.agg(F.max("size")).first()[0]
