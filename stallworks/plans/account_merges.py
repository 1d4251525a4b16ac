"""Merging of accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.functions.parsing import js_trim
from stallworks.operators.batches import materialize, publish_batch
from stallworks.sources.tables import Tables

# The tables whose rows follow a merged account, and what the result calls their number.
OWNED = {"cart_items": "cart_lines", "order_headers": "orders", "feedback": "reviews", "complaints": "complaints"}


def shared_emails(accounts: DataFrame) -> DataFrame:
    """Accounts whose email, apart from case and outer white space, others have too.

    The oldest one is 'kept' and the others 'merged' into it, unless their roles
    or stalls differ: then all are left for 'review'.  Accounts without an email
    share none."""
    keyed = accounts.where(F.col("email").isNotNull()).withColumn("address", F.lower(js_trim(F.col("email"))))
    place = F.struct("role", "stall_id")
    groups = keyed.groupBy("address").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("created_at", "user_id"))["user_id"].alias("oldest"),
        F.min(place).eqNullSafe(F.max(place)).alias("agree"),
    ).where("n > 1")
    kept_id = F.when(F.col("agree"), F.col("oldest")).otherwise(F.col("user_id"))
    status = F.when(~F.col("agree"), "review").when(F.col("user_id") == F.col("oldest"), "kept").otherwise("merged")
    return keyed.join(groups, "address").select("user_id", status.alias("status"), kept_id.alias("kept_id"))


def merge_duplicate_accounts(spark: SparkSession, t: Tables) -> DataFrame:
    """Merge duplicate accounts and publish the accounts with their carts, orders,
    reviews and complaints, merged accounts' rows under the id that stays."""
    merges = materialize(spark, shared_emails(t.accounts))
    merged = merges.where("status = 'merged'")
    moves = merged.select(F.col("user_id").cast("string").alias("user_id"), F.col("kept_id").cast("string").alias("new_id"))
    tables = {"accounts": t.accounts.join(merged, "user_id", "left_anti")}
    out = merges.withColumn("id_text", F.col("user_id").cast("string"))
    for name, count in OWNED.items():
        table = getattr(t, name)
        owned = table.groupBy(F.col("user_id").alias("id_text")).agg(F.count(F.lit(1)).alias(count))
        out = out.join(owned, "id_text", "left").fillna(0, [count])
        tables[name] = table.join(moves, "user_id", "left").withColumn(
            "user_id", F.coalesce("new_id", "user_id")).select(table.columns)
    return publish_batch(spark, "merge_duplicate_accounts", out.drop("id_text"), tables)


def merge_duplicate_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_accounts(spark, Tables(spark, root))


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH a AS (
  SELECT *, lower(trim(email, ' \t\n\r')) AS address, coalesce(role, '') || '/' || coalesce(stall_id::VARCHAR, '') AS place
  FROM accounts WHERE email IS NOT NULL
), g AS (
  SELECT *, count(*) OVER w AS n, min(place) OVER w = max(place) OVER w AS agree,
         first_value(user_id) OVER (PARTITION BY address ORDER BY created_at, user_id) AS oldest
  FROM a WINDOW w AS (PARTITION BY address)
)
SELECT user_id, CASE WHEN NOT agree THEN 'review' WHEN user_id = oldest THEN 'kept' ELSE 'merged' END AS status,
       CASE WHEN agree THEN oldest ELSE user_id END AS kept_id,
       (SELECT count(*) FROM cart_items x WHERE x.user_id = g.user_id::VARCHAR) AS cart_lines,
       (SELECT count(*) FROM order_headers x WHERE x.user_id = g.user_id::VARCHAR) AS orders,
       (SELECT count(*) FROM feedback x WHERE x.user_id = g.user_id::VARCHAR) AS reviews,
       (SELECT count(*) FROM complaints x WHERE x.user_id = g.user_id::VARCHAR) AS complaints
FROM g WHERE n > 1
"""
