"""From raw documents to a training mix.

Five stages, each over everything that the one before kept: toxic documents go,
then lines that documents share, then near-duplicates, then documents that leak
benchmark questions; the rest is mixed to the target weights of its sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.llm import decontamination, line_dedup, mixing, simhash, toxicity
from stallworks.operators.batches import materialize
from stallworks.session import shared_dir
from stallworks.sources.tables import delete_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity under 0.7, learned from all labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = toxicity.fit(toxicity.labelled_sample(docs, labels, "toxic", F.lit(True), toxicity.SAMPLE_ROWS))
    return toxicity.score(docs.select(COLUMNS), weights).where("toxicity < 0.7").select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without any
    words by that go."""
    out = line_dedup.drop_shared_lines(docs.select(COLUMNS)).where(r"n_dropped = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return out.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, one
    without an id only where no other has one.  Rows are told apart by id and text,
    so different texts that share an id, or have none, are documents of their own."""
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("row")
    kept = groups.join(rows.select("row", "doc_id").distinct(), "row").groupBy("component_id").agg(first).select("row")
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question.  Rows are told apart by id and text,
    as for near-duplicates."""
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    found = decontamination.leaks(rows.select(F.col("row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(materialize(spark, found.select(F.col("doc_id").alias("row")).distinct()), "row", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each time that a document is taken."""
    return mixing.mixture(docs.select(COLUMNS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, writing what each one
    keeps to the shared folder before the next one reads it.  Only the last
    stage's files stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{spark.sql('select uuid()').first()[0]}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if k:
            delete_folder(spark, f"{folder}/{k - 1}")
    return docs
