"""Engagement: review and complaint feeds and per-stall ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.functions.parsing import js_trim
from stallworks.functions.rules import option_price_label, rating_stars
from stallworks.operators.ranking import global_row_number
from stallworks.sources.tables import Tables


def feedback_feed(feedback: DataFrame, stalls: DataFrame) -> DataFrame:
    """Reviews of existing stalls with stall and centre names, newest first."""
    s = stalls.select("stall_id", F.col("name").alias("stall_name"), "center_id", "center_name")
    j = feedback.join(s, "stall_id")
    ranked = global_row_number(j, [F.col("created_at").desc(), F.col("feedback_id").desc()])
    return ranked.select(
        "feedback_id", "stall_id", "stall_name", "center_id", "center_name", "user_id", "rating", "comment",
        "created_at", F.col("rank").cast("int").alias("rank"),
    )


def feedback_feed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feedback_feed(t.feedback, t.stalls)


FEEDBACK_FEED_SQL = """
SELECT f.feedback_id, f.stall_id, s.name AS stall_name, s.center_id, s.center_name, f.user_id, f.rating,
       f.comment, f.created_at,
       CAST(row_number() OVER (ORDER BY f.created_at DESC, f.feedback_id DESC) AS INTEGER) AS rank
FROM feedback f JOIN stalls s ON s.stall_id = f.stall_id
"""


def complaint_feed(complaints: DataFrame, stalls: DataFrame) -> DataFrame:
    """Complaints about existing stalls, newest first; a blank category reads
    'General'."""
    s = stalls.select("stall_id", F.col("name").alias("stall_name"), "center_id", "center_name")
    category = F.when(F.col("category").isNull() | (js_trim(F.col("category")) == ""), "General").otherwise(
        F.col("category")
    )
    ranked = global_row_number(complaints.join(s, "stall_id"), [F.col("created_at").desc(), F.col("complaint_id").desc()])
    return ranked.select(
        "complaint_id", "stall_id", "stall_name", "center_id", "center_name", "user_id",
        category.alias("category"), "status", "created_at", F.col("rank").cast("int").alias("rank"),
    )


def complaint_feed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return complaint_feed(t.complaints, t.stalls)


COMPLAINT_FEED_SQL = """
SELECT c.complaint_id, c.stall_id, s.name AS stall_name, s.center_id, s.center_name, c.user_id,
       CASE WHEN regexp_matches(coalesce(c.category, ''), '^\\s*$') THEN 'General' ELSE c.category END AS category,
       c.status, c.created_at,
       CAST(row_number() OVER (ORDER BY c.created_at DESC, c.complaint_id DESC) AS INTEGER) AS rank
FROM complaints c JOIN stalls s ON s.stall_id = c.stall_id
"""


def stall_ratings(feedback: DataFrame, stalls: DataFrame) -> DataFrame:
    per = feedback.groupBy("stall_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating")
    )
    j = stalls.select("stall_id").join(per, "stall_id", "left")
    return j.select(
        "stall_id", F.coalesce("reviews", F.lit(0).cast("bigint")).alias("reviews"),
        F.col("mean_rating").cast("double").alias("mean_rating"),
    )


def stall_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stall_ratings(t.feedback, t.stalls)


STALL_RATINGS_SQL = """
SELECT s.stall_id, count(f.feedback_id) AS reviews, avg(f.rating) AS mean_rating
FROM stalls s LEFT JOIN feedback f ON f.stall_id = s.stall_id GROUP BY s.stall_id
"""


def page_labels(feedback: DataFrame, addon_options: DataFrame) -> DataFrame:
    """The star bar of every review and the priced label of every menu option.

    A rating outside 1 to 5 has no bar, a free option no price."""
    stars = F.when(F.col("rating").between(1, 5), rating_stars(F.col("rating")))
    price = option_price_label(F.col("price"))
    priced = F.when(price != "", F.concat("label", F.lit(" "), price)).otherwise(F.col("label"))
    return feedback.select(F.lit("review").alias("kind"), F.col("feedback_id").alias("id"), stars.alias("label")).unionByName(
        addon_options.select(F.lit("option").alias("kind"), F.col("option_id").alias("id"), priced.alias("label")))


def page_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return page_labels(t.feedback, t.addon_options)


PAGE_LABELS_SQL = """
SELECT 'review' AS kind, feedback_id AS id,
       CASE WHEN rating BETWEEN 1 AND 5 THEN repeat('★', rating) || repeat('☆', 5 - rating) END AS label FROM feedback
UNION ALL
SELECT 'option', option_id, label || CASE WHEN price > 0 THEN ' (+$' || CAST(price AS VARCHAR) || ')' ELSE '' END
FROM addon_options
"""
