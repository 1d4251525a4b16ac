"""Promo codes: checking attempts, list badges and the code list.

Discounts are never applied and usage never rises here; a check only
says whether a code would apply and why not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.functions.parsing import js_trim
from stallworks.functions.rules import AS_OF, discount_text
from stallworks.sources.requests import distinct_log, percent_decode
from stallworks.sources.tables import Tables

VALIDATE_ROUTE = "GET /api/promos/validate/:code"


def promo_attempts(log: DataFrame) -> DataFrame:
    r = distinct_log(log, [VALIDATE_ROUTE], ["seq", "path_param"])
    code = F.upper(js_trim(percent_decode(F.col("path_param"), False)))
    return r.select("seq", code.alias("code"))


def check_codes(attempts: DataFrame, promo_codes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """First failure wins: unknown, inactive, expired, used up; else valid."""
    codes = promo_codes.groupBy("code").agg(
        F.min_by(
            F.struct("is_active", "expiry_date", "times_used", "usage_limit", "discount_type", "discount_value"),
            F.col("promo_id"),
        ).alias("p")
    )
    j = attempts.join(codes, "code", "left")
    today = F.lit(as_of).cast("date")
    failure = (
        F.when(F.col("p").isNull(), "Invalid promo code")
        .when(~F.col("p.is_active"), "Code is inactive")
        .when(F.col("p.expiry_date") < today, "Code expired")
        .when(F.col("p.times_used") >= F.col("p.usage_limit"), "Code usage limit reached")
    )
    valid = failure.isNull()
    message = F.coalesce(
        failure,
        F.concat(F.col("code"), F.lit(" applied: "), discount_text(F.col("p.discount_type"), F.col("p.discount_value"))),
    )
    return j.select(
        "seq",
        "code",
        valid.alias("valid"),
        message.alias("message"),
        F.when(valid, F.col("p.discount_type")).alias("discount_type"),
        F.when(valid, F.col("p.discount_value")).alias("discount_value"),
    )


def check_promo_codes(log: DataFrame, promo_codes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return check_codes(promo_attempts(log), promo_codes, as_of)


def check_promo_codes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return check_promo_codes(t.request_log, t.promo_codes)


CHECK_PROMO_CODES_SQL = """
WITH req AS (
  SELECT DISTINCT seq, upper(trim(url_decode(replace(path_param, '+', '%2B')))) AS code
  FROM request_log WHERE route = 'GET /api/promos/validate/:code'
), j AS (
  SELECT r.seq, r.code, p.promo_id, p.is_active, p.expiry_date, p.times_used, p.usage_limit,
         p.discount_type, p.discount_value,
         CASE WHEN p.promo_id IS NULL THEN 'Invalid promo code'
              WHEN NOT p.is_active THEN 'Code is inactive'
              WHEN p.expiry_date < DATE '2026-07-01' THEN 'Code expired'
              WHEN p.times_used >= p.usage_limit THEN 'Code usage limit reached' END AS failure
  FROM req r LEFT JOIN promo_codes p ON p.code = r.code
)
SELECT seq, code, failure IS NULL AS valid,
       coalesce(failure, code || ' applied: ' ||
         CASE WHEN discount_type = 'percent'
              THEN regexp_replace(regexp_replace(CAST(discount_value AS VARCHAR), '(\\.[0-9]*[1-9])0+$', '\\1'), '\\.0+$', '') || '% off'
              ELSE '$' || regexp_replace(regexp_replace(CAST(discount_value AS VARCHAR), '(\\.[0-9]*[1-9])0+$', '\\1'), '\\.0+$', '') || ' off' END) AS message,
       CASE WHEN failure IS NULL THEN discount_type END AS discount_type,
       CASE WHEN failure IS NULL THEN discount_value END AS discount_value
FROM j
"""


def promo_status(promo_codes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    status = (
        F.when(~F.col("is_active"), "inactive")
        .when(F.col("expiry_date") < F.lit(as_of).cast("date"), "expired")
        .otherwise("active")
    )
    return promo_codes.select(
        "promo_id", "code", status.alias("status"),
        discount_text(F.col("discount_type"), F.col("discount_value")).alias("discount_text"),
    )


def promo_status_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_status(Tables(spark, root).promo_codes)


PROMO_STATUS_SQL = """
SELECT promo_id, code,
       CASE WHEN NOT is_active THEN 'inactive' WHEN expiry_date < DATE '2026-07-01' THEN 'expired' ELSE 'active' END AS status,
       CASE WHEN discount_type = 'percent'
            THEN regexp_replace(regexp_replace(CAST(discount_value AS VARCHAR), '(\\.[0-9]*[1-9])0+$', '\\1'), '\\.0+$', '') || '% off'
            ELSE '$' || regexp_replace(regexp_replace(CAST(discount_value AS VARCHAR), '(\\.[0-9]*[1-9])0+$', '\\1'), '\\.0+$', '') || ' off' END AS discount_text
FROM promo_codes
"""


def promo_list(promo_codes: DataFrame) -> DataFrame:
    return promo_codes.orderBy(F.col("promo_id").desc())


def promo_list_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_list(Tables(spark, root).promo_codes)


PROMO_LIST_SQL = "SELECT * FROM promo_codes"
