"""Compliance: agreement expiry, inspections, hygiene grades and the
per-stall watchlist.

"Today" is always an argument (``as_of``), never the clock, so a report
can be rerun for any date and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallworks.functions.parsing import field, real_date, whole_number
from stallworks.functions.rules import (
    AS_OF,
    INSPECTION_STATUSES,
    agreement_display_status,
    date_label,
    days_to_expiry,
    one_year_later,
    score_to_grade,
)
from stallworks.operators.batches import materialize, max_key, publish_batch
from stallworks.operators.ranking import global_row_number, with_group_min
from stallworks.sources.requests import requests
from stallworks.sources.tables import Tables


def agreement_status(agreements: DataFrame, as_of: str = AS_OF) -> DataFrame:
    days = days_to_expiry(F.col("expiry_date"), as_of)
    w = Window.partitionBy("stall_id").orderBy("expiry_date", "agreement_id")
    return agreements.select(
        "agreement_id", "stall_id", "name", "agreement_type", "expiry_date", "status",
        days.alias("days_to_expiry"),
        agreement_display_status(F.col("status"), days).alias("display_status"),
        F.row_number().over(w).alias("rank"),
    )


def agreement_status_job(spark: SparkSession, root: str) -> DataFrame:
    return agreement_status(Tables(spark, root).agreements)


AGREEMENT_STATUS_SQL = """
SELECT agreement_id, stall_id, name, agreement_type, expiry_date, status,
       CAST(expiry_date - DATE '2026-07-01' AS INTEGER) AS days_to_expiry,
       CASE WHEN status = 'Terminated' THEN 'Terminated'
            WHEN expiry_date - DATE '2026-07-01' < 0 THEN 'Expired'
            WHEN expiry_date - DATE '2026-07-01' <= 30 THEN 'Expiring Soon' ELSE 'Active' END AS display_status,
       CAST(row_number() OVER (PARTITION BY stall_id ORDER BY expiry_date, agreement_id) AS INTEGER) AS rank
FROM agreements
"""


def agreement_report_labels(agreements: DataFrame, as_of: str = AS_OF) -> DataFrame:
    s = agreement_status(agreements, as_of).select("agreement_id", "display_status", "days_to_expiry")
    j = agreements.select("agreement_id", "start_date", "expiry_date", "agreement_type", "monthly_rent").join(
        s, "agreement_id"
    )
    days = F.col("days_to_expiry")
    return j.select(
        "agreement_id",
        "display_status",
        date_label(F.col("start_date")).alias("start_label"),
        date_label(F.col("expiry_date")).alias("expiry_label"),
        F.when(
            (F.col("agreement_type") == "Rental") & F.col("monthly_rent").isNotNull(),
            F.concat(F.lit("S$"), F.col("monthly_rent").cast("string")),
        ).alias("rent_label"),
        F.when(
            F.col("display_status") == "Expiring Soon",
            F.concat(days.cast("string"), F.when(days == 1, F.lit(" day left")).otherwise(F.lit(" days left"))),
        ).alias("days_label"),
    )


AGREEMENT_REPORT_LABELS_SQL = """
WITH a AS (
  SELECT *, CAST(expiry_date - DATE '2026-07-01' AS INTEGER) AS d,
         CASE WHEN status = 'Terminated' THEN 'Terminated' WHEN expiry_date - DATE '2026-07-01' < 0 THEN 'Expired'
              WHEN expiry_date - DATE '2026-07-01' <= 30 THEN 'Expiring Soon' ELSE 'Active' END AS display_status
  FROM agreements
)
SELECT agreement_id, display_status,
       CAST(day(start_date) AS VARCHAR) || ' ' || strftime(start_date, '%b %Y') AS start_label,
       CAST(day(expiry_date) AS VARCHAR) || ' ' || strftime(expiry_date, '%b %Y') AS expiry_label,
       CASE WHEN agreement_type = 'Rental' AND monthly_rent IS NOT NULL THEN 'S$' || CAST(monthly_rent AS VARCHAR) END AS rent_label,
       CASE WHEN display_status = 'Expiring Soon' THEN CAST(d AS VARCHAR) || CASE WHEN d = 1 THEN ' day left' ELSE ' days left' END END AS days_label
FROM a
"""


def agreement_report_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return agreement_report_labels(Tables(spark, root).agreements)


def _stall_names(stalls: DataFrame) -> DataFrame:
    return stalls.select("stall_id", F.col("name").alias("stall_name"))


def inspection_list(inspections: DataFrame, stalls: DataFrame, stall_id: int | None = None,
                    status: str | None = None) -> DataFrame:
    """Inspections of existing stalls, latest scheduled first."""
    if status is not None and status not in INSPECTION_STATUSES:
        raise ValueError(f"unknown inspection status {status!r}; expected one of {INSPECTION_STATUSES}")
    df = inspections
    if stall_id is not None:
        df = df.where(F.col("stall_id") == F.lit(stall_id))
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    j = df.join(_stall_names(stalls), "stall_id")
    ranked = global_row_number(j, [F.col("scheduled_date").desc(), F.col("inspection_id").desc()])
    return ranked.select(
        "inspection_id", "stall_id", "stall_name", "officer_name", "scheduled_date", "status", "score",
        "completed_date", F.col("rank").cast("int").alias("rank"),
    )


def inspection_list_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inspection_list(t.inspections, t.stalls)


INSPECTION_LIST_SQL = """
SELECT i.inspection_id, i.stall_id, s.name AS stall_name, i.officer_name, i.scheduled_date, i.status, i.score,
       i.completed_date,
       CAST(row_number() OVER (ORDER BY i.scheduled_date DESC, i.inspection_id DESC) AS INTEGER) AS rank
FROM inspections i JOIN stalls s ON s.stall_id = i.stall_id
"""


def grade_history(grades: DataFrame, stalls: DataFrame, stall_id: int | None = None) -> DataFrame:
    df = grades if stall_id is None else grades.where(F.col("stall_id") == F.lit(stall_id))
    j = df.join(_stall_names(stalls), "stall_id")
    ranked = global_row_number(j, [F.col("valid_from").desc(), F.col("grade_id").desc()])
    return ranked.select(
        "grade_id", "stall_id", "stall_name", "inspection_id", "grade", "valid_from", "valid_to",
        F.col("rank").cast("int").alias("rank"),
    )


def grade_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grade_history(t.hygiene_grades, t.stalls)


GRADE_HISTORY_SQL = """
SELECT g.grade_id, g.stall_id, s.name AS stall_name, g.inspection_id, g.grade, g.valid_from, g.valid_to,
       CAST(row_number() OVER (ORDER BY g.valid_from DESC, g.grade_id DESC) AS INTEGER) AS rank
FROM hygiene_grades g JOIN stalls s ON s.stall_id = g.stall_id
"""


def latest_grades(grades: DataFrame) -> DataFrame:
    """Per stall, the grade with the latest valid_from, lowest grade_id on a tie."""
    pick = F.max_by(
        F.struct("grade_id", "grade", "valid_from", "valid_to"),
        F.struct(F.col("valid_from"), (-F.col("grade_id")).alias("neg_id")),
    )
    g = grades.groupBy("stall_id").agg(pick.alias("g"))
    return g.select("stall_id", "g.grade_id", "g.grade", "g.valid_from", "g.valid_to")


def current_grades(grades: DataFrame, stalls: DataFrame) -> DataFrame:
    j = latest_grades(grades).join(_stall_names(stalls), "stall_id")
    return j.select("stall_id", "stall_name", "grade_id", "grade", "valid_from", "valid_to")


def current_grades_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return current_grades(t.hygiene_grades, t.stalls)


CURRENT_GRADES_SQL = """
WITH g AS (
  SELECT stall_id, arg_max(grade_id, (valid_from, -grade_id)) AS grade_id FROM hygiene_grades GROUP BY stall_id
)
SELECT s.stall_id, s.name AS stall_name, h.grade_id, h.grade, h.valid_from, h.valid_to
FROM g JOIN hygiene_grades h ON h.grade_id = g.grade_id AND h.stall_id = g.stall_id
JOIN stalls s ON s.stall_id = g.stall_id
"""


def grade_inspections(inspections: DataFrame) -> DataFrame:
    done = inspections.where((F.col("status") == "Completed") & F.col("score").isNotNull())
    start = F.coalesce(F.col("completed_date"), F.col("scheduled_date"))
    return done.select(
        "inspection_id", "stall_id", "score",
        score_to_grade(F.col("score")).alias("grade"),
        start.alias("valid_from"),
        one_year_later(start).alias("valid_to"),
    )


def grade_inspections_job(spark: SparkSession, root: str) -> DataFrame:
    return grade_inspections(Tables(spark, root).inspections)


GRADE_INSPECTIONS_SQL = """
SELECT inspection_id, stall_id, score,
       CASE WHEN score >= 85 THEN 'A' WHEN score >= 70 THEN 'B' WHEN score >= 55 THEN 'C' ELSE 'D' END AS grade,
       coalesce(completed_date, scheduled_date) AS valid_from,
       CAST(date_trunc('month', coalesce(completed_date, scheduled_date)) + INTERVAL 12 MONTH
            + (day(coalesce(completed_date, scheduled_date)) - 1) * INTERVAL 1 DAY AS DATE) AS valid_to
FROM inspections WHERE status = 'Completed' AND score IS NOT NULL
"""


def agreement_counts(agreements: DataFrame, as_of: str = AS_OF) -> DataFrame:
    s = agreement_status(agreements, as_of)
    d = F.col("display_status")
    return s.groupBy("stall_id").agg(
        F.count(F.when(d == "Expired", 1)).alias("expired"),
        F.count(F.when(d == "Expiring Soon", 1)).alias("expiring_soon"),
        F.count(F.when(d == "Terminated", 1)).alias("terminated"),
    )


def compliance_watchlist(stalls: DataFrame, grades: DataFrame, agreements: DataFrame,
                         as_of: str = AS_OF) -> DataFrame:
    today = F.lit(as_of).cast("date")
    validity = grades.groupBy("stall_id").agg(
        F.bool_or((F.col("valid_from") <= today) & (today < F.col("valid_to"))).alias("grade_valid")
    )
    cur = latest_grades(grades).select("stall_id", F.col("grade").alias("current_grade"))
    j = (
        stalls.select("stall_id")
        .join(cur, "stall_id", "left")
        .join(validity, "stall_id", "left")
        .join(agreement_counts(agreements, as_of), "stall_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    gv = F.coalesce(F.col("grade_valid"), F.lit(False))
    expired = F.coalesce(F.col("expired"), zero)
    return j.select(
        "stall_id",
        "current_grade",
        gv.alias("grade_valid"),
        expired.alias("expired"),
        F.coalesce(F.col("expiring_soon"), zero).alias("expiring_soon"),
        F.coalesce(F.col("terminated"), zero).alias("terminated"),
        (~gv | F.coalesce(F.col("current_grade") == "D", F.lit(False)) | (expired > 0)).alias("flagged"),
    )


COMPLIANCE_WATCHLIST_SQL = """
WITH cur AS (
  SELECT stall_id, arg_max(grade, (valid_from, -grade_id)) AS current_grade,
         bool_or(valid_from <= DATE '2026-07-01' AND DATE '2026-07-01' < valid_to) AS grade_valid
  FROM hygiene_grades GROUP BY stall_id
), ag AS (
  SELECT stall_id,
         count(*) FILTER (WHERE status <> 'Terminated' AND expiry_date < DATE '2026-07-01') AS expired,
         count(*) FILTER (WHERE status <> 'Terminated' AND expiry_date >= DATE '2026-07-01'
                          AND expiry_date - DATE '2026-07-01' <= 30) AS expiring_soon,
         count(*) FILTER (WHERE status = 'Terminated') AS terminated
  FROM agreements GROUP BY stall_id
)
SELECT s.stall_id, cur.current_grade, coalesce(cur.grade_valid, false) AS grade_valid,
       coalesce(ag.expired, 0) AS expired, coalesce(ag.expiring_soon, 0) AS expiring_soon,
       coalesce(ag.terminated, 0) AS terminated,
       NOT coalesce(cur.grade_valid, false) OR coalesce(cur.current_grade = 'D', false) OR coalesce(ag.expired, 0) > 0 AS flagged
FROM stalls s LEFT JOIN cur ON cur.stall_id = s.stall_id LEFT JOIN ag ON ag.stall_id = s.stall_id
"""


def compliance_watchlist_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return compliance_watchlist(t.stalls, t.hygiene_grades, t.agreements)


COMPLETE_ROUTE = "PUT /api/inspections/:id/complete"


def decide_completions(log: DataFrame, inspections: DataFrame, as_of: str = AS_OF) -> DataFrame:
    r = requests(log, [COMPLETE_ROUTE])
    p = F.col("payload")
    score_txt = field(p, "score")
    score = F.when(score_txt.rlike("^[0-9]+$"), score_txt.try_cast("int"))
    r = r.select(
        "seq", "received_at", "malformed",
        whole_number(F.col("path_param")).alias("inspection_id"),
        score.alias("score_in"),
        field(p, "remarks").alias("remarks_in"),
        F.coalesce(real_date(field(p, "completedDate")), F.lit(as_of).cast("date")).alias("date_in"),
    )
    insp = inspections.select("inspection_id", F.col("status").alias("stored_status"), "stall_id")
    j = r.join(insp, "inspection_id", "left")
    bad_score = F.col("malformed") | F.col("score_in").isNull() | (F.col("score_in") > 100)
    missing = F.col("stored_status").isNull()
    eligible = ~bad_score & ~missing & (F.col("stored_status") != "Completed")
    j = with_group_min(j.withColumn("eligible", eligible), ["inspection_id"], F.when(F.col("eligible"), F.col("seq")),
                       "first")
    outcome = (
        F.when(bad_score, "invalid")
        .when(missing, "not_found")
        .when(~F.col("eligible") | (F.col("seq") != F.col("first")), "invalid")
        .otherwise("ok")
    )
    ok = outcome == "ok"
    return j.select(
        "seq", "received_at", "inspection_id", "stall_id", "remarks_in",
        outcome.alias("outcome"),
        F.when(ok, F.col("score_in")).alias("score"),
        F.when(ok, F.col("date_in")).alias("completed_date"),
        F.when(ok, score_to_grade(F.col("score_in"))).alias("grade"),
        F.when(ok, F.col("date_in")).alias("valid_from"),
        F.when(ok, one_year_later(F.col("date_in"))).alias("valid_to"),
    )


COMPLETION_OUTCOME = ["seq", "inspection_id", "outcome", "score", "completed_date", "grade", "valid_from", "valid_to"]


COMPLETE_INSPECTIONS_SQL = """
WITH r AS (
  SELECT DISTINCT seq,
         CASE WHEN regexp_full_match(path_param, '[0-9]+') THEN TRY_CAST(path_param AS BIGINT) END AS inspection_id,
         (body IS NOT NULL AND NOT CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END) AS malformed,
         CASE WHEN json_valid(body) AND regexp_full_match(json_extract_string(body, '$.score'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.score') AS INTEGER) END AS score_in,
         coalesce(CASE WHEN json_valid(body) AND regexp_full_match(json_extract_string(body, '$.completedDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(json_extract_string(body, '$.completedDate') AS DATE) END, DATE '2026-07-01') AS d
  FROM request_log WHERE route = 'PUT /api/inspections/:id/complete'
), j AS (
  SELECT r.*, i.status,
         (r.malformed OR r.score_in IS NULL OR r.score_in > 100) AS bad,
         i.inspection_id IS NULL AS missing
  FROM r LEFT JOIN inspections i ON i.inspection_id = r.inspection_id
), k AS (
  SELECT *, min(CASE WHEN NOT bad AND NOT missing AND status <> 'Completed' THEN seq END)
            OVER (PARTITION BY inspection_id) AS first_ok
  FROM j
), o AS (
  SELECT *, CASE WHEN bad THEN 'invalid' WHEN missing THEN 'not_found'
                 WHEN status = 'Completed' OR seq <> first_ok THEN 'invalid' ELSE 'ok' END AS outcome
  FROM k
)
SELECT seq, inspection_id, outcome,
       CASE WHEN outcome = 'ok' THEN score_in END AS score,
       CASE WHEN outcome = 'ok' THEN d END AS completed_date,
       CASE WHEN outcome = 'ok' THEN CASE WHEN score_in >= 85 THEN 'A' WHEN score_in >= 70 THEN 'B'
                                          WHEN score_in >= 55 THEN 'C' ELSE 'D' END END AS grade,
       CASE WHEN outcome = 'ok' THEN d END AS valid_from,
       CASE WHEN outcome = 'ok' THEN CAST(date_trunc('month', d) + INTERVAL 12 MONTH + (day(d) - 1) * INTERVAL 1 DAY AS DATE) END AS valid_to
FROM o
"""


def completions_next(decided: DataFrame, inspections: DataFrame, grades: DataFrame, grade_base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The inspections with their results, and the grades with those earned,
    numbered by their request above ``grade_base``, or the largest id."""
    grade_base = max_key(grades, "grade_id") if grade_base is None else grade_base
    ok = decided.where(F.col("outcome") == "ok")
    upd = ok.select(
        "inspection_id", F.col("score").alias("new_score"), F.col("remarks_in").alias("new_remarks"),
        F.col("completed_date").alias("new_date"), F.lit(True).alias("done"),
    )
    i = inspections.join(upd, "inspection_id", "left")
    done = F.coalesce(F.col("done"), F.lit(False))
    next_insp = i.select(
        "inspection_id", "stall_id", "officer_name", "scheduled_date",
        F.when(done, F.lit("Completed")).otherwise(F.col("status")).alias("status"),
        F.when(done, F.col("new_date")).otherwise(F.col("completed_date")).alias("completed_date"),
        F.when(done, F.col("new_score")).otherwise(F.col("score")).alias("score"),
        F.when(done, F.col("new_remarks")).otherwise(F.col("remarks")).alias("remarks"),
        "created_at",
    )
    issued = ok.select(
        (F.lit(grade_base) + F.col("seq")).alias("grade_id"), "stall_id", "inspection_id", "grade",
        "valid_from", "valid_to", F.col("received_at").alias("created_at"),
    )
    return next_insp, grades.unionByName(issued)


def complete_inspections_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    decided = materialize(spark, decide_completions(t.request_log, t.inspections))
    next_insp, next_grades = completions_next(decided, t.inspections, t.hygiene_grades)
    return publish_batch(
        spark, "complete_inspections", decided.select(*COMPLETION_OUTCOME),
        {"inspections": next_insp, "hygiene_grades": next_grades},
    )
